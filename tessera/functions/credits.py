"""Parsing of free-form film credits into typed columns.

A credit looks like ``Title (1999/II) (TV)  [Role]  <3>`` or
``"Series" (2001) {Episode}``.  The rules, applied to the trimmed string:

1. The year token is the last ``(YYYY[/num])`` with a plausible year; failing
   that, the first ``(????...)`` with an unknown year; with neither the credit
   is rejected.
2. The title is the text before the token less its last character (the
   separating blank); the details are the text after it.
3. A leading double quote marks television: the quotes are dropped and the
   type is ``TV_MINI_SERIES`` when the string contains ``(mini``, else
   ``TV_SERIES``.  Otherwise ``(TV)``, ``(V)`` and ``(VG)`` in the details give
   ``TV_MOVIE``, ``VIDEO_MOVIE`` and ``VIDEO_GAME``; the default is
   ``THEATRICAL_MOVIE``.
4. In the details the first ``{...}`` is the episode (series only), the first
   ``<...>`` the billing when it is an integer, the first ``[...]`` the role.
5. A token longer than six characters carries a Roman disambiguator ``num``.

Everything is a single projection of regular expressions, so parsing runs
inside generated code with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import java_int

#: Title types in their natural order (the order used when sorting credits).
TITLE_TYPES = ("THEATRICAL_MOVIE", "TV_SERIES", "TV_MINI_SERIES", "TV_MOVIE",
               "VIDEO_MOVIE", "VIDEO_GAME")

#: Year token with a known year, e.g. ``(1999)`` or ``(2005/VIII)``.
KNOWN_YEAR_TOKEN = r"\([12][890]\d{2}/?[IVX]*\)"
#: Year token with an unknown year, e.g. ``(????)`` or ``(????/I)``.
UNKNOWN_YEAR_TOKEN = r"\(\?{4}[^)]*\)"

# Greedy prefix: the last known-year token.
_KNOWN = r"(?s)^(?:(.*).)?(" + KNOWN_YEAR_TOKEN + r")(.*)$"
# Lazy prefix: the first unknown-year token.
_UNKNOWN = r"(?s)^(?:(.*?).)??(" + UNKNOWN_YEAR_TOKEN + r")(.*)$"


def _first_between(details: Column, open_: str, close: str) -> Column:
    """Text between the first ``open_`` and the next ``close`` after it."""
    o, c = "\\" + open_, "\\" + close
    pattern = f"(?s)^[^{o}]*{o}([^{c}]*){c}"
    return F.when(details.rlike(pattern), F.regexp_extract(details, pattern, 1))


def parse_credit(credit: Column) -> Column:
    """Struct of the parsed credit, or null when it has no year token.

    Fields: title, year, num, type, episode, billing, role.
    """
    known = credit.rlike(_KNOWN)
    unknown = credit.rlike(_UNKNOWN)
    prefix = F.when(known, F.regexp_extract(credit, _KNOWN, 1)).when(
        unknown, F.regexp_extract(credit, _UNKNOWN, 1))
    token = F.when(known, F.regexp_extract(credit, _KNOWN, 2)).when(
        unknown, F.regexp_extract(credit, _UNKNOWN, 2))
    details = F.when(known, F.regexp_extract(credit, _KNOWN, 3)).when(
        unknown, F.regexp_extract(credit, _UNKNOWN, 3))
    tv = credit.startswith('"')
    found = known | unknown
    # television titles lose their enclosing quotes
    title = F.when(tv, F.substr(prefix, F.lit(2),
                                F.greatest(F.length(prefix) - 2, F.lit(0)))
                   ).otherwise(prefix)
    ctype = (F.when(tv & credit.contains("(mini"), F.lit("TV_MINI_SERIES"))
             .when(tv, F.lit("TV_SERIES"))
             .when(details.contains("(TV)"), F.lit("TV_MOVIE"))
             .when(details.contains("(V)"), F.lit("VIDEO_MOVIE"))
             .when(details.contains("(VG)"), F.lit("VIDEO_GAME"))
             .otherwise(F.lit("THEATRICAL_MOVIE")))
    year = F.when(known, F.substr(token, F.lit(2), F.lit(4)).cast("int"))
    num = F.when(F.length(token) > 6,
                 F.substr(token, F.lit(7), F.length(token) - 7))
    episode = F.when(tv, _first_between(details, "{", "}"))
    billing = java_int(_first_between(details, "<", ">"))
    role = _first_between(details, "[", "]")
    parsed = F.struct(title.alias("title"), year.alias("year"), num.alias("num"),
                      ctype.alias("type"), episode.alias("episode"),
                      billing.alias("billing"), role.alias("role"))
    return F.when(found, parsed)


def type_ordinal(c) -> Column:
    """1-based position of a title type in :data:`TITLE_TYPES`."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(t) for t in TITLE_TYPES]), col)
