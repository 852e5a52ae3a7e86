"""Column-level cleansing: text, dates, timestamps, cents and graph node ids.

Every function takes and returns a :class:`~pyspark.sql.Column`, so the work
stays inside Spark's generated code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from settlr.functions.types import MONEY, OUT

# Every whitespace character (Python's definition, which includes tabs,
# newlines and the Unicode space separators); trimmed from both ends of text.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?( UTC)?$"
# A plain decimal number written with a point, such as 980.00 or -12.5.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (a character-set trim, no regex)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def clean_text(c: Column | str, upper: bool = False, null_tokens: tuple[str, ...] = ()) -> Column:
    """Trim; empty text becomes NULL; optionally upper-case; extra NULL tokens."""
    t = F.nullif(trim_ws(c), F.lit(""))
    for token in null_tokens:
        t = F.nullif(t, F.lit(token))
    return F.upper(t) if upper else t


def parse_date(c: Column | str) -> Column:
    """Trimmed ``YYYY-MM-DD`` text as a date; anything else is NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def parse_timestamp(c: Column | str) -> Column:
    """Trimmed ``YYYY-MM-DD HH:MM:SS[.f][ UTC]`` text read as UTC; else NULL.

    The zone is appended to the text, so the result does not depend on the
    session time zone.
    """
    t = trim_ws(c)
    bare = F.when(t.endswith(" UTC"), t.substr(F.lit(1), F.length(t) - F.lit(4))).otherwise(t)
    return F.when(t.rlike(TIMESTAMP_TEXT), F.concat(bare, F.lit("Z")).try_cast("timestamp"))


def parse_decimal_text(c: Column | str) -> Column:
    """Trimmed plain decimal text (``'980.00'``) as ``decimal(38,9)``; else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), F.round(t.try_cast(DecimalType(38, 12)), 9).try_cast(OUT))


def to_decimal(c: Column | str) -> Column:
    """A number as ``decimal(38,9)``, rounded half up to 9 places."""
    return _col(c).try_cast(OUT)


def cents_to_money(c: Column | str, truncate: bool = False) -> Column:
    """Integer cents as exact currency; ``truncate`` drops the cents (legacy)."""
    cents = _col(c).cast(DecimalType(20, 0))
    if truncate:
        return (cents / F.lit(100)).cast("bigint")
    return (cents / F.lit(100)).cast(OUT)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def node_type(c: Column | str) -> Column:
    """Lower-cased text before the first ``#`` (the whole text when none)."""
    return F.lower(F.substring_index(_col(c), "#", 1))


def node_id(c: Column | str) -> Column:
    """All text after the first ``#`` (the whole text when there is none)."""
    c = _col(c)
    at = F.instr(c, "#")
    return F.when(at > 0, c.substr(at + F.lit(1), F.length(c))).otherwise(c)


def extract_suffix(c: Column | str, pattern: str, to_type: str) -> Column:
    """The trailing match of ``pattern`` cast to ``to_type``; NULL when absent or unparseable.

    For example the trailing date of a billing id: pattern ``\\d{4}-\\d{2}-\\d{2}``, type ``date``.
    """
    return F.regexp_extract(_col(c), f"({pattern})$", 1).try_cast(to_type)


def trailing_number(c: Column | str) -> Column:
    """Trailing digits of a name as a bigint, NULL when there are none."""
    return extract_suffix(c, r"\d+", "bigint")


def money_or_zero(c: Column) -> Column:
    return F.coalesce(c.cast(MONEY), F.lit(0).cast(MONEY))
