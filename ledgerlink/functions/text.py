"""Column expressions for text cleaning; all are built-in Spark functions.

Everything here stays inside whole-stage code generation: no Python runs
per row.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters stripped from both ends of a value: Unicode white space
# (tab, line feed, vertical tab, form feed, carriage return, the separators
# U+001C..U+001F, space, next line, no-break space, ogham space mark, the
# spaces U+2000..U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space).
WHITE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))


@lru_cache(maxsize=256)
def literal(value) -> Column:
    """A literal column, made once per value (literals are immutable)."""
    return F.lit(value)


def blank_if_null(c: Column) -> Column:
    return F.coalesce(c, literal(""))


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(c, literal(WHITE_SPACE))


def normalize_text(c: Column, case_sensitive: bool = False) -> Column:
    """Strip outer white space and, unless case-sensitive, lowercase; null gives blank."""
    out = strip_text(blank_if_null(c))
    return out if case_sensitive else F.lower(out)


def utc_date_text(ts: Column, fmt: str = "yyyy/MM/dd") -> Column:
    """The UTC calendar date of a timestamp as text, independent of the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    return F.date_format(F.date_from_unix_date(days.cast("int")), fmt)


def to_text(c: Column, dtype: T.DataType, decimals: int | None = None) -> Column:
    """Render a typed value as text the way an export file would hold it.

    Strings are unchanged, integers are decimal digits, timestamps and dates
    become their date as ``yyyy/MM/dd`` (time of day dropped), and numbers with
    a declared number of decimals are written with exactly that many, with no
    grouping or exponent.  Null becomes blank.
    """
    if isinstance(dtype, T.StringType):
        out = c
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        out = utc_date_text(c) if isinstance(dtype, T.TimestampType) else F.date_format(c, "yyyy/MM/dd")
    elif isinstance(dtype, T.DateType):
        out = F.date_format(c, "yyyy/MM/dd")
    elif decimals is not None and isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType, T.IntegralType)):
        out = c.cast(T.DecimalType(38, decimals)).cast("string")
    elif isinstance(dtype, T.BinaryType):
        out = F.decode(c, "UTF-8")
    else:
        out = c.cast("string")
    return blank_if_null(out)


def concat_fields(parts: list[Column]) -> Column:
    """Join the non-blank parts with one space; all blank gives blank."""
    return F.concat_ws(" ", *[F.nullif(blank_if_null(p), F.lit("")) for p in parts])


def group_in_fours(c: Column) -> Column:
    """Put a space after every fourth character except at the end."""
    return F.regexp_replace(c, r"(.{4})(?!$)", "$1 ")


def strip_phone_punctuation(c: Column) -> Column:
    """Remove every '(', ')' and '-'."""
    return F.translate(c, "()-", "")


def pair_key(left_id: Column, right_id: Column) -> Column:
    """Display key of an ID pair: left ID, '-', right ID."""
    return F.concat(left_id, F.lit("-"), right_id)


def truncated_ratio(matched: Column, compared: Column, digits: int = 3) -> Column:
    """matched / compared truncated (not rounded) to ``digits`` decimals; null when compared is 0."""
    scale = 10**digits
    whole = F.floor(matched.cast("double") * F.lit(scale) / F.nullif(compared, F.lit(0)).cast("double"))
    return whole / F.lit(float(scale))


def ratio_band(ratio: Column) -> Column:
    """Quality band of an agreement ratio: perfect, good, wrong or miss; null stays null."""
    return (F.when(ratio.isNull(), F.lit(None).cast("string"))
            .when(ratio >= 1, "perfect")
            .when(ratio >= 0.8, "good")
            .when(ratio >= 0.3, "wrong")
            .otherwise("miss"))
