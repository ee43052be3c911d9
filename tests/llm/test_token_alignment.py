"""Token alignment against a plain comparison of whole texts, on texts invented for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import token_alignment as alignment

DOCS = "doc_id bigint, text string, n_a string"
PIECES = list("abcdeéßñ  \n\t.,'|#0129漢字ЯΩ ▁\x1c\x85 😀<>s") + ["<s>", "<|endoftext|>", "  ", "\n\n", "\r\n", "the ", "ing", "'s"]


@pytest.fixture(scope="module")
def tokenizers():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]


def _spans(tokens):
    ends = [sum(map(len, tokens[: n + 1])) for n in range(len(tokens))]
    return list(zip([0, *ends], ends))


def _compare(text, a_tokenizer, b_tokenizer):
    """Counts, written groups and linked ids of one text."""
    a, b = a_tokenizer.encode(" " + text, add_special_tokens=False).ids, b_tokenizer.encode(text)
    alphabet = alignment.byte_alphabet()
    a_bytes = [bytes(alphabet[c] for c in a_tokenizer.id_to_token(i)) for i in a]
    pieces = [b_tokenizer.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, 0, "", []
    a_spans, b_spans = _spans(a_bytes), _spans(b_bytes)
    cuts = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
    inside = lambda ids, spans, low, high: ",".join(str(i) for i, (start, _) in zip(ids, spans) if low <= start < high)
    groups = [inside(a, a_spans, *c) + "|" + inside(b, b_spans, *c) for c in zip([0, *cuts], cuts)]
    links = [(i, j) for i, x in zip(a, a_spans) for j, y in zip(b, b_spans) if x[0] < y[1] and y[0] < x[1]]
    return len(a), len(b), len(groups), ";".join(groups), links


def test_alignment_equals_comparing_all_tokens(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 200)
    rnd = random.Random(7)
    texts = ["".join(rnd.choices(PIECES, k=rnd.randint(0, 40))) for _ in range(300)] + [None, "", " ", "x" * 3000, "a b ", "a b "]
    rows = [(n, t, "other") for n, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], DOCS)
    a = Tokenizer.from_file(tokenizers[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizers[1])
    expected = [(n, *_compare(t or "", a, b)) for n, t, _ in [*rows, rows[5]]]
    counts = Counter(link for row in expected for link in row[5])
    most = {}
    for (_, piece), n in counts.items():
        most[piece] = max(n, most.get(piece, 0))
    expected = [
        (n, n_a, n_b, n_groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for n, n_a, n_b, n_groups, groups, links in expected
    ]
    assert sorted(map(tuple, alignment.align_tokens(docs, *tokenizers).collect())) == sorted(expected)


def test_no_documents_align_to_nothing(spark, tokenizers):
    assert alignment.align_tokens(spark.createDataFrame([], DOCS), *tokenizers).count() == 0
