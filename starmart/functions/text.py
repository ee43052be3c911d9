"""Text cleaning expressions.

All functions take and return ``Column`` objects, so they run inside Spark's
generated code and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that delivered files use for "no value"; matched exactly, with no
# trimming and case as written.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>")

# Leading or trailing white space of any kind: with (?U), \s also covers tabs,
# non-breaking spaces and the other Unicode space characters.
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# Alternating runs of letters (any script) and of everything else.
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the cell is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The text, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_space(c: Column | str) -> Column:
    """Remove white space of every kind (tabs, non-breaking spaces) at both ends.

    Spark's ``trim`` removes only the ASCII space, so a regular expression is used.
    """
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def title_letter_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``south-west`` becomes ``South-West`` and ``o'neil 3rd`` becomes ``O'Neil 3Rd``:
    any non-letter ends a word, unlike ``initcap``, which splits on spaces only.
    """
    parts = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 0)
    return F.array_join(F.transform(parts, lambda p: F.initcap(p)), "")


def clean_label(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Missing tokens to null, outer white space removed, letter runs title-cased.

    Tokens count in any letter case and with any padding, so that cleaning twice changes
    nothing: `` none`` would otherwise become the token ``None``.  Empty text is null.
    """
    stripped = strip_space(c)
    missing = F.lower(stripped).isin(*sorted({t.lower() for t in tokens}))
    return F.when(~missing & (stripped != ""), title_letter_runs(stripped))
