"""Corpus operators against brute force and exact round trips, on rows invented for the test."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import (
    byte_bpe, embedding_dedup, inner_products, secret_scan, simhash, source_mix, surrogates, token_counts, toxicity, url_trust,
)

DOCS = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and a column that clashes with results."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("etaoinshrdlu", k=rnd.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rnd.choices(words, k=60)) for _ in range(40)]
    texts += [None, "", " \t\n", "x" * 3000, " ".join(rnd.choices(words, k=20000)), "é  漢字 it's <|endoftext|> 12", texts[0], texts[1] + " end"]
    rows = [(n, t, "en", None if n % 7 == 0 else f"s{n % 3}") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).withColumn("score", F.lit("x"))


def test_byte_bpe_equals_the_library_and_decodes(spark, odd_docs):
    ranks = byte_bpe.parse_ranks(open(byte_bpe.default_ranks(), "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, byte_bpe.default_ranks()), byte_bpe.default_ranks()).collect()
    assert len(coded) == odd_docs.count()
    for row in coded:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "")


def test_encoding_and_decoding_in_one_step(odd_docs, monkeypatch):
    monkeypatch.setattr(byte_bpe, "ROWS_AT_ONCE", 3)
    path = byte_bpe.default_ranks()
    coded = byte_bpe.encode_texts(byte_bpe.encode_and_decode(odd_docs, path), path).collect()
    assert len(coded) == odd_docs.count()
    assert all(r["coded"]["token_ids"] == r["token_ids"] and r["coded"]["decoded"].decode() == (r["text"] or "") for r in coded)


def test_token_counts_equal_the_library(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in token_counts.token_counts(odd_docs, path).collect():
        text = texts[row["doc_id"]]
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode())


def test_simhash_groups_equal_brute_force(odd_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in found}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in found} == group


def test_anchors_bring_all_close_patterns_together():
    rnd = np.random.default_rng(3)
    half = rnd.integers(0, 2**31, 500, dtype=np.uint32)
    other = half ^ (np.uint32(1) << rnd.integers(0, 31, 500, dtype=np.uint32))
    own, (near, use) = simhash.anchors(half)[0][:, 0], simhash.anchors(other)
    assert ((near == own[:, None]) & use).any(axis=1).all()


def _vectors(spark):
    rnd = np.random.default_rng(1)
    base = rnd.standard_normal((300, 16)).astype(np.float32)
    base[200:260] = base[:60] + 0.05 * rnd.standard_normal((60, 16))
    base[270:280] = base[5]
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(base)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16)]
    return base.astype(np.float64), spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")


def test_vector_links_equal_brute_force_across_many_leaves(spark):
    base, frame = _vectors(spark)
    unit = base / np.linalg.norm(base, axis=1)[:, None]
    near = unit @ unit.T >= 0.95 - 1e-12
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(frame, leaf_rows=100).collect()}
    links = np.array([found[n]["n_links"] for n in range(len(base))])
    true = near.sum(axis=1) - 1
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum()
    assert all(found[n]["n_links"] == 0 and found[n]["kept"] for n in (900, 901, 902, 903))


def test_vectors_along_one_direction_are_one_group(spark):
    rows = [(n, [float(n + 1), 0.5 * (n + 1), 0.0]) for n in range(3000)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), leaf_rows=500).collect()
    assert len(found) == 3000 and all(r["n_links"] == 2999 and r["component_id"] == 0 for r in found)


def test_top_inner_products_equal_brute_force(spark):
    base, frame = _vectors(spark)
    whole = np.floor(base * 64)
    found = inner_products.top_inner_products(frame.where("vec_id % 20 = 0"), frame, k=5).orderBy("query_id", "rank").collect()
    for query in range(0, 300, 20):
        order = sorted((n for n in range(300) if n != query), key=lambda n: (-(whole[n] @ whole[query]), n))[:5]
        zero = [(r["vec_id"], r["score"]) for r in found if r["query_id"] == query]
        assert zero == [(n, int(whole[n] @ whole[query])) for n in order]


def test_repeated_vectors_take_one_place(spark):
    base, frame = _vectors(spark)
    near = frame.where("vec_id in (5, 270)")  # the best matches of vector 271
    other = frame.where("vec_id = 5").select("vec_id", F.transform("embedding", lambda x: x * F.lit(0.9).cast("float")).alias("embedding"))
    repeated = frame.unionByName(other)
    for _ in range(7):
        repeated = repeated.unionByName(near)
    asked = frame.where("vec_id = 271")
    rows = lambda candidates: inner_products.top_inner_products(asked, candidates, k=5).orderBy("rank").collect()
    assert rows(repeated) == rows(frame) and len(rows(repeated)) == 5


def test_source_mix_meets_targets_and_repeats(odd_docs):
    mixed = source_mix.mix_sources(odd_docs)
    rows = mixed.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed.collect())) and len(rows) == odd_docs.count()
    assert all(0 <= r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] + 1e-6 for r in rows)


def test_secrets_shared_by_many_owners_are_examples(spark):
    copied, own = "Ab3dEf6hIj9lMn2pQr5t", "Zy8xWv7uTs6rQp5oNm4l"  # invented credentials
    rows = [(n, f"use {copied} here", "en", f"s{n}") for n in range(4)] + [(9, f"é {own} password = abcdefgh1", "en", "s1"), (10, None, None, None)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, DOCS), F.col("source"), F.col("source")).collect()
    spans = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["secrets"]] for r in found}
    assert spans == {0: [], 1: [], 2: [], 3: [], 9: [("random", 2), ("assign", 23)], 10: []}


def test_surrogates_keep_format_and_identity(spark):
    text = "Mrs. Anna Smith, +1 (017) 555-7713 or 017 555 7713, a.b@mail.example.org, 10.2.3.4, on 2024-01-05."  # invented
    docs = spark.createDataFrame([(1, text, "en", "a"), (2, None, "en", "a"), (3, "", "en", "a"), (4, text, "en", "b")], DOCS)
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs).collect()}
    assert new[2] is None and new[3] == "" and new[1] == new[4]
    assert new[1].startswith("Mrs. ") and new[1].endswith(", on 2024-01-05.")
    assert not any(old in new[1] for old in ("Anna", "Smith", "555", "a.b@", "10.2.3.4"))


def test_later_mentions_of_a_name_get_the_same_surrogate(spark):
    text = "Mrs. Anna Smith called. Anna Smith said that Smith's car, not Annabel's, is here. Prof. Dr. Jo Reed saw Reed."  # invented
    new = surrogates.replace_personal_data(spark.createDataFrame([(1, text, "en", "a")], DOCS)).first()["text"]
    given, family = new.split()[1], new.split()[2]
    assert new.startswith(f"Mrs. {given} {family} called. {given} {family} said that {family}'s car, not Annabel's, is here. Prof. Dr. ")
    assert not any(old in new for old in ("Anna ", "Smith", "Jo ", "Reed")) and new.split()[-1] == new.split()[-3] + "."


def test_surrogates_change_only_personal_data(spark):
    same = [  # invented
        "Miss You Much is a song. You know it.", "In 2019 2020 2021 2022 it rained.", "card 4111 1111 1111 1112", "a." * 20000, "1 " * 9000, None, "",
    ]
    changed = {  # text with a mark for each entity
        "Mr. Smith called us yesterday about the order. Smith!": "Mr. # called us yesterday about the order. #!",
        "Call +45 12 34 56 78 or +4512345678.": "Call +45 # or +45#.",
        "card 4111 1111 1111 1111 ok": "card # ok",
        f"Mr. A{'a' * 20000} x": "Mr. # x",
        f"x@{'a.' * 4000}com end": "# end",
    }
    docs = spark.createDataFrame(list(enumerate([*same, *changed])), "doc_id int, text string")
    new = [r["text"] for r in surrogates.replace_personal_data(docs).orderBy("doc_id").collect()]
    assert new[: len(same)] == same
    for old, found, pattern in zip(changed, new[len(same) :], changed.values()):
        assert found != old and re.fullmatch(re.escape(pattern).replace(r"\#", r"[\w@. ]+"), found)


def test_toxic_words_are_learned(spark):
    rnd = random.Random(2)
    plain = lambda: " ".join("".join(rnd.choices("aeioubcdfg", k=6)) for _ in range(30))
    rows = [(n, plain() + (" scoundrel" if n % 4 == 0 else ""), "en", "a") for n in range(400)] + [(900, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 300")
    scored = toxicity.score_texts(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all((r["toxicity"]["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored if r["doc_id"] != 900)


def test_few_labels_teach_rare_toxic_words(spark):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(300)]
    plain = lambda: " ".join(rnd.choices(words, k=30))
    insults = {n: ("scoundrel", "rascal")[n % 8 == 0] for n in range(0, 80, 4)}  # ten texts each, invented like all others
    docs = spark.createDataFrame([(n, f"{plain()} {insults.get(n, '')}", "en", "a") for n in range(80)], DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 48")
    scored = toxicity.score_texts(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 48").collect()
    assert all((r["toxicity"]["score"] >= 0.5) == (r["doc_id"] in insults) for r in scored)


def test_blocked_host_stays_blocked_wherever_it_links(spark):
    pages = [(n, f"http://farm{n}.org/", "<a href='http://bad.org/'>") for n in range(50)]
    pages += [(100, "http://bad.org/1", "<a href='http://good.org/'> <a href='http://fine.org/'>"), (101, "http://good.org/", "<a href='http://fine.org/'>")]
    pages = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("trust", F.lit("clash"))
    found = {r["page_id"]: (r["verdict"], r["distrust"]) for r in url_trust.judge_urls(pages, [("bad.org", "/", "block")]).collect()}
    assert found[100] == ("block", 1.0) and found[101][0] == "allow" and all(found[n][0] == "block" for n in range(50))


def test_longest_url_rule_wins(spark):
    urls = ["http://A.example.com/en/1?x", "http://www.example.com/en/1", "https://b.net/es/2#t", "http://c.org", None, "nothing"]
    pages = spark.createDataFrame([(n, u, "<a href='/x'>") for n, u in enumerate(urls)], "page_id bigint, url string, html string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_trust.judge_urls(pages).collect()}
    assert found[0] == ("a.example.com", "example.com/en/", "block")
    assert found[1] == ("www.example.com", "www.example.com/en/", "allow")
    assert found[2][1:] == ("net/es/", "block") and found[3][1:] == (None, "allow") and found[4] == found[5] == ("", None, "allow")


def test_hosts_that_point_to_a_blocked_host_are_blocked(spark):
    farm = [(n, f"http://farm{n}.org/", "<a href='http://bad.org/'>") for n in range(200)]
    lone = [(1000 + n, f"http://lone.org/{'x' if n else 'y'}/{n}", "no links") for n in range(5)]
    pages = spark.createDataFrame([*farm, *lone, (2000, "http://bad.org/", None), (2001, "http://good.org/", "<a href='/x'>")], "page_id bigint, url string, html string")
    found = {r["page_id"]: r["verdict"] for r in url_trust.judge_urls(pages, [("bad.org", "/", "block"), ("lone.org", "/x/", "block")]).collect()}
    assert found.pop(2001) == "allow" and set(found.values()) == {"block"}
