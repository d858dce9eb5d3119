"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.

Rounding comes in two kinds, and both are needed:

* ``r1``/``r2`` scale, round half to even and unscale (``rint(x * 10) / 10``):
  the rounding applied to figures that later feed thresholds and sorts.
* ``one_decimal_text`` formats the exact binary value with one decimal, so
  0.15 (stored as 0.1499999...) prints as ``0.1``; used for text headlines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardscope.config import OPEN_STATUSES, RESOLVED_STATUS

_MAX_LEN = 2147483647


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_resolved(status: str | Column = "status") -> Column:
    """True for status exactly 'resolved' (case-sensitive, untrimmed); null-safe false."""
    return F.coalesce(col_of(status) == F.lit(RESOLVED_STATUS), F.lit(False))


def is_open(status: str | Column = "status") -> Column:
    """True for status exactly 'pending' or 'in_progress'; null-safe false."""
    return F.coalesce(col_of(status).isin(*OPEN_STATUSES), F.lit(False))


def _scaled_rint(c: str | Column, places: int) -> Column:
    scale = float(10 ** places)
    return F.rint(col_of(c).cast("double") * F.lit(scale)) / F.lit(scale)


def r0(c: str | Column) -> Column:
    """Round to a whole number, half to even."""
    return F.rint(col_of(c).cast("double"))


def r1(c: str | Column) -> Column:
    """Round to one decimal: rint(x * 10) / 10 (half to even on the scaled value)."""
    return _scaled_rint(c, 1)


def r2(c: str | Column) -> Column:
    """Round to two decimals: rint(x * 100) / 100."""
    return _scaled_rint(c, 2)


def r1_exact(c: str | Column) -> Column:
    """r1 of a decimal value, half to even on the exact value; returned as a double."""
    return F.bround(col_of(c), 1).cast("double")


def one_decimal_text(c: str | Column) -> Column:
    """Text with one decimal that rounds the exact binary value, without grouping commas."""
    return F.call_function("format_number", col_of(c).cast("double"), F.lit("0.0"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when either is null or den is 0."""
    return F.try_divide(col_of(num).cast("double"), F.nullif(col_of(den).cast("double"), F.lit(0.0)))


def lower_equals(c: str | Column, value: str) -> Column:
    """Case-insensitive, untrimmed equality; null values never match."""
    return F.lower(col_of(c)) == F.lower(F.lit(value))


def usable_days(c: str | Column) -> Column:
    """A duration that can be added up exactly; NaN and a billion days or more, either way, count as missing."""
    return F.when(F.abs(col_of(c)) < F.lit(1e9), col_of(c))


def json_object(text: str | Column) -> Column:
    """The text if it is one JSON object and nothing else, otherwise null.

    Spark's parser stops after the first value it reads. The text is therefore also read as the
    only item of one array and as the first of two items of another: text that goes on after the
    object fails there, or closes both arrays after equally many items.
    """
    c = col_of(text)
    alone, followed = (F.size(F.from_json(F.concat(F.lit("["), c, F.lit(end)), "array<string>")) for end in ("]", ",0]"))
    is_object = F.schema_of_variant(F.try_parse_json(c)).startswith("OBJECT")
    return F.when(is_object & (alone == 1) & (followed == 2), c)


def has_error_key(result: str | Column) -> Column:
    """True when a JSON text is an object with an 'error' key."""
    return F.coalesce(F.array_contains(F.json_object_keys(json_object(result)), "error"), F.lit(False))


def tidy_spaces(c: str | Column) -> Column:
    """Text without Unicode white space at its ends, each inner run of it made one space."""
    return F.trim(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def title_words(c: str | Column) -> Column:
    """'_' to ' ', then each run of letters gets an upper-case first letter and a lower-case rest.

    'road_damage' gives 'Road Damage'; 'a-b' gives 'A-B' (plain ``initcap`` would
    give 'A-b'). Letter runs are split out with a regex and rebuilt with ``transform``.
    """
    spaced = F.translate(col_of(c), "_", " ")
    parts = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|\P{L}+)"), F.lit(1))
    cased = F.transform(
        parts,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, _MAX_LEN))),
    )
    return F.when(col_of(c).isNotNull(), F.array_join(cased, ""))


def wall_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ's wall-clock value, read as UTC.

    Unlike a cast to TIMESTAMP, this does not depend on the session time zone,
    so orderings and day windows built on it agree in every session.
    """
    ts = col_of(c)
    day = F.unix_date(F.to_date(ts)).cast("long")
    clock = (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60) * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return day * 86_400_000_000 + clock + seconds
