"""Text and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Lower-case the text, then upper-case each letter that starts it or follows a
    non-letter (digits, blanks, apostrophes and hyphens all count as non-letters).

    ``initcap`` restarts only after a blank, so the text is split into runs of
    letters and runs of non-letters, and each letter run gets its first letter
    upper-cased: "st. brigid's college" becomes "St. Brigid'S College".  A letter whose upper
    case is two letters (``ß``) stays, so that a text in title case doesn't change again.
    """
    def upper(letter: Column) -> Column:
        return F.when(F.length(F.upper(letter)) == 1, F.upper(letter)).otherwise(letter)

    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(upper(F.substring(r, 1, 1)), F.substr(r, F.lit(2))))
        .otherwise(r))
    return F.array_join(cased, "")


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove ``prefix`` when the text starts with it, as a whole string."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def after_first(c: Column | str, sep: str) -> Column:
    """Text after the first ``sep``; NULL when ``sep`` does not occur."""
    return F.get(F.split(_col(c), _regex_literal(sep), 2), 1)


def remove_line_breaks(c: Column | str) -> Column:
    """Drop every CR and LF."""
    return F.translate(_col(c), "\r\n", "")


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


# month/day/year hour:minute:second, each field with or without a leading zero.
SHEET_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)\z"


def sheet_time(c: Column | str) -> Column:
    """Read a sheet time like ``9/14/2024 18:02:11`` as TIMESTAMP_NTZ.

    Any other shape, an impossible date (``2/30/2024``) or hour, and NULL give NULL.
    One pattern check, then the six fields come from a single split.
    """
    c = _col(c)
    fields = F.split(c, "[/ :]")

    def part(i: int) -> Column:
        return F.get(fields, i).try_cast("int")

    return F.when(
        c.rlike(SHEET_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(2), part(0), part(1), part(3), part(4), part(5)))


def platform_time(c: Column | str) -> Column:
    """Read a time like ``2024-12-18 09:00:00`` as TIMESTAMP_NTZ; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), c.try_cast("timestamp_ntz"))


def _regex_literal(text: str) -> str:
    """Escape ``text`` for use as a Java regular expression."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
