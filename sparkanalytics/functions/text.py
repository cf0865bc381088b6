"""Column expressions for tokenizing and cleaning text.

The patterns are plain Java regular expressions that RE2 (and so DuckDB) reads the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw tokens are split at exactly these five characters: space, tab, line feed,
# carriage return and form feed. Vertical tab, no-break and zero-width spaces are
# token characters.
TOKEN_SPLIT_PATTERN = r"[ \t\n\r\f]+"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Cleaning deletes ASCII digits and every character of Unicode general category P
# (Pc, Pd, Ps, Pe, Pi, Pf, Po), joining the neighbours: "I'll" -> "ill".
CLEAN_DELETE_PATTERN = r"[0-9\p{P}]+"

# Minimum length of a counted clean word, in code points.
MIN_WORD_LENGTH = 3


def tokens(text: Column) -> Column:
    """Array of the raw white-space separated tokens of ``text``; never holds ''."""
    return F.array_remove(F.split(text, TOKEN_SPLIT_PATTERN), "")


def token_count(text: Column) -> Column:
    """Number of raw tokens of ``text`` as bigint (0 for an empty or blank line)."""
    return F.size(tokens(text)).cast("bigint")


def clean_text(text: Column, lowercase: bool = True) -> Column:
    """Lower-case (optionally), then delete ASCII digits and Unicode punctuation."""
    if lowercase:
        text = F.lower(text)
    return F.regexp_replace(text, CLEAN_DELETE_PATTERN, "")


def normalize(text: Column, lowercase: bool = True, strip_digits: bool = True,
              strip_punct: bool = True) -> Column:
    """The cleaning steps one by one: lower-case, delete ASCII digits, delete Unicode
    punctuation (category P). ``clean_text`` applies the last two together."""
    if lowercase:
        text = F.lower(text)
    if strip_digits:
        text = F.regexp_replace(text, r"[0-9]+", "")
    if strip_punct:
        text = F.regexp_replace(text, r"\p{P}+", "")
    return text


def is_blank(text: Column) -> Column:
    """True when ``text`` has no raw token."""
    return ~F.regexp_like(text, F.lit(TOKEN_PATTERN))
