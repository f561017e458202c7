"""Lenient casts, fixed-layout timestamp parsing and text rendering, all as built-in expressions.

Every function takes and returns a Column, so Catalyst keeps them inside whole-stage codegen and
nothing crosses into Python. Parsers are strict about their layout and return NULL for anything
else, which is how the loaders treat bad feed values. ANSI mode stays on: each cast is guarded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.schemas import RATING_WORDS

_INT_TEXT = r"^-?[0-9]+\z"
_NUMBER_TEXT = r"^(-?[0-9]+)(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    """Text that is an optional minus sign and digits, within 32-bit range, as int; else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def lenient_int(c) -> Column:
    """Digits with an optional fraction as an int truncated toward zero ("120.0" is 120); else NULL."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER_TEXT), F.regexp_extract(c, _NUMBER_TEXT, 1).try_cast("int"))


def strict_long(c) -> Column:
    """Text that is an optional minus sign and digits, within 64-bit range, as bigint; else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("bigint"))


def clean_rating(c, allowed: list[str] = RATING_WORDS) -> Column:
    """Keep the rating text only when it is exactly one of the allowed words (case-sensitive)."""
    c = _col(c)
    return F.when(c.isin(*allowed), c)


def rating_score(c, words: list[str] = RATING_WORDS) -> Column:
    """Score rating words 1..n in the order given; anything else is NULL."""
    c = _col(c)
    expr = None
    for score, word in enumerate(words, start=1):
        expr = (F.when(c == word, F.lit(score)) if expr is None
                else expr.when(c == word, F.lit(score)))
    return expr.cast("int")


_LAYOUT_TOKENS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def parse_fixed_timestamp(c, layout: str) -> Column:
    """Parse text in a fixed-width layout such as ``MMddyyyyHHmmss`` into a TIMESTAMP_NTZ.

    The text must match the layout exactly (digits where the layout has fields, the same literal
    separators elsewhere) and name a real calendar date and time, else the result is NULL. The
    session time zone plays no part, so daylight-saving gaps cannot shift a value.
    """
    c = _col(c)
    pattern, positions, pos = "^", {}, 1
    i = 0
    while i < len(layout):
        for token, width in _LAYOUT_TOKENS.items():
            if layout.startswith(token, i):
                pattern += "[0-9]{%d}" % width
                positions[token] = (pos, width)
                pos += width
                i += len(token)
                break
        else:
            pattern += re.escape(layout[i])
            pos += 1
            i += 1
    pattern += r"\z"

    def part(token):
        start, width = positions[token]
        return F.substring(c, start, width).try_cast("int")

    hour, minute, second = part("HH"), part("mm"), part("ss")
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(c.rlike(pattern) & in_range,
                  F.try_make_timestamp_ntz(part("yyyy"), part("MM"), part("dd"), hour, minute, second))


def hms_to_seconds(c) -> Column:
    """``H:MM:SS`` text to whole seconds; any other form is NULL."""
    c = _col(c)
    rx = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"
    hours = F.regexp_extract(c, rx, 1).try_cast("int")
    total = (hours.try_cast("bigint") * 3600 + F.regexp_extract(c, rx, 2).cast("int") * 60
             + F.regexp_extract(c, rx, 3).cast("int"))
    return F.when(c.rlike(rx), total.try_cast("int"))


def seconds_to_hms(c) -> Column:
    """Whole seconds rendered as ``H:MM:SS``."""
    c = _col(c)
    return F.format_string("%d:%02d:%02d", F.floor(c / 3600), F.floor(c % 3600 / 60), c % 60)


def format_ntz(c, layout: str) -> Column:
    """Render a timestamp in a Spark datetime layout (for feed text such as ``MMddyyyyHHmmss``)."""
    return F.date_format(_col(c), layout)


def elapsed_seconds_text(start, end) -> Column:
    """Seconds between two timestamps with two decimals, followed by `` seconds`` (62.86 seconds)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.format_string("%.2f seconds", micros / F.lit(1_000_000.0))


def seconds_between(start, end) -> Column:
    """Whole seconds from one timestamp to another, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def null_safe_text(c) -> Column:
    """Text form used by hashes: the value as a string, or the word NULL when absent."""
    return F.coalesce(_col(c).cast("string"), F.lit("NULL"))


def row_hash(*cols) -> Column:
    """Lower-case hex MD5 of the values joined by ``||``, NULL written as the word NULL."""
    return F.md5(F.concat_ws("||", *[null_safe_text(c) for c in cols]))


def business_key(prefix: str, c) -> Column:
    """``<prefix><id>``; a NULL id gives a NULL key."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))
