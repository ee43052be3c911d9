"""Property tests: the column rules agree with plain-Python statements of them."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import clean_label, parse_number
from starmart.functions.text import MISSING_TOKENS

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
SPACE = " \t "

number_texts = st.one_of(
    st.from_regex(NUMBER, fullmatch=True),
    st.text(alphabet="0123456789.,eE+-$?d " + SPACE, max_size=8),
    st.sampled_from(MISSING_TOKENS),
).map(lambda s: s[:12])

label_texts = st.one_of(
    st.text(alphabet="abcXYZ-' 3é\t ", max_size=12),
    st.sampled_from(MISSING_TOKENS),
)


def _python_number(text):
    s = text.strip(SPACE)
    if not NUMBER.fullmatch(s):
        return None
    return float(s)


def _python_label(text):
    if text in MISSING_TOKENS:
        return None
    s = text.strip(SPACE)
    if not s:
        return None
    parts = re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s)
    return "".join(p[:1].upper() + p[1:].lower() if p[:1].isalpha() else p for p in parts)


@settings(max_examples=6, deadline=None)
@given(st.lists(number_texts, min_size=1, max_size=150))
def test_parse_number_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [_python_number(t) for t in texts]


@settings(max_examples=6, deadline=None)
@given(st.lists(label_texts, min_size=1, max_size=150))
def test_clean_label_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_label("t").alias("c"))
    rows = once.select("c", clean_label(F.col("c")).alias("cc")).collect()
    assert [r["c"] for r in rows] == [_python_label(t) for t in texts]
    assert all(r["c"] == r["cc"] for r in rows)
