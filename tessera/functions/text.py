"""Column expressions for words, tokens, trimming and keyword tests.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation (higher-order array functions stay in the JVM too).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a maximal run of Unicode letters (general category L).
LETTER_RUN = r"\p{L}+"

#: Characters removed by a Java-style trim: every code point up to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

#: Default earthquake keywords used by the tweet filters, matched as literal,
#: case-insensitive substrings.
EARTHQUAKE_KEYWORDS = ("terremoto", "temblor", "sismo", "quake")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Strip every character up to U+0020 from both ends (tabs included)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def letter_words(c) -> Column:
    """Array of lower-cased letter words of a string.

    Splitting comes first, then lower-casing with full Unicode rules, so a
    capital dotted I yields ``i`` plus a combining mark inside the word.
    """
    return F.transform(F.regexp_extract_all(_col(c), F.lit(LETTER_RUN), 0),
                       lambda w: F.lower(w))


def space_tokens(c, keep_trailing: bool = False) -> Column:
    """Split on the single space character.

    By default trailing empty tokens are dropped (an empty string gives one
    empty token, a string of spaces gives none); ``keep_trailing`` keeps every
    token, as a plain ``str.split(' ')`` does.
    """
    s = _col(c)
    if keep_trailing:
        return F.split(s, " ", -1)
    stripped = F.regexp_replace(s, r" +\z", "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def ngrams_of(words: Column, n: int) -> Column:
    """All runs of ``n`` consecutive words of an array, joined by spaces."""
    if n < 1:
        raise ValueError("n must be at least 1")
    size = F.size(words)
    return F.when(size >= n, F.transform(
        F.sequence(F.lit(1), size - n + 1),
        lambda i: F.array_join(F.slice(words, i, n), " ")),
    ).otherwise(F.array().cast("array<string>"))


def contains_any(c, keywords: Iterable[str]) -> Column:
    """True when the lower-cased value contains any keyword literally."""
    low = F.lower(_col(c))
    cond = None
    for k in keywords:
        term = F.contains(low, F.lit(k.lower()))
        cond = term if cond is None else (cond | term)
    if cond is None:
        return F.lit(False)
    return F.coalesce(cond, F.lit(False))


def tab_fields(c) -> Column:
    """All tab-separated fields of a line, trailing empty ones included."""
    return F.split(_col(c), "\t", -1)


def field_width(c) -> Column:
    """Number of tab-separated fields, not counting trailing empty fields."""
    s = _col(c)
    stripped = F.regexp_replace(s, r"\t+\z", "")
    return (F.when(s == "", F.lit(1))
            .when(stripped == "", F.lit(0))
            .otherwise(F.size(F.split(stripped, "\t", -1)))).cast("int")


def strict_long(c) -> Column:
    """Parse an optional minus sign and decimal digits as a 64-bit integer.

    Anything else, including blanks, a plus sign and out-of-range values,
    gives null.
    """
    s = _col(c)
    return F.when(s.rlike(r"^-?[0-9]+\z"), s.try_cast("bigint"))


def java_int(c) -> Column:
    """Parse like ``Integer.parseInt``: optional sign, ASCII digits, 32 bits."""
    s = _col(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))


def decimal_number(c) -> Column:
    """Parse a plain decimal number such as ``7.8`` or ``-3`` as a double."""
    s = _col(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"),
                  s.try_cast("double"))


def zero_padded(c, width: int = 10) -> Column:
    """Decimal text left-padded with zeros; longer numbers stay whole."""
    return F.format_string(f"%0{width}d", _col(c))
