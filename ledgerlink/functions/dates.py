"""Date text normalisation with built-in Spark functions.

Date fields are compared as ``yyyy-MM-dd`` text.  A side declares its format
as a ``strptime`` pattern; it is translated into an anchored regular
expression whose groups give year, month and day.  Parsing runs in three
projections so every regular expression is evaluated once per value:

1. each candidate format rewrites a matching value to ``year-month-day``
   with one ``regexp_replace`` (a value that does not match comes back
   unchanged);
2. ``try_to_date`` turns the first rewritten candidate into a date, which
   rejects impossible dates such as 2001-02-30;
3. the date is formatted, or the unparsed rule applies.

Keeping the steps in separate projections matters: Catalyst does not inline
a non-trivial expression that a later projection uses twice, whereas one
nested expression would re-run each regular expression in every branch.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIME = r"(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?"

# Directives of a strptime pattern: the part of the date they give (none for parts that
# are only checked) and the text they accept.
_DIRECTIVES = {
    "%Y": ("Y", r"(\d{4})"),
    "%y": ("y", r"(\d{2})"),
    "%m": ("m", r"(\d{1,2})"),
    "%d": ("d", r"(\d{1,2})"),
    "%b": ("b", r"([A-Za-z]{3})"),
    "%B": ("B", r"([A-Za-z]{3,9})"),
    "%H": ("", r"(?:[01]?\d|2[0-3])"),
    "%I": ("", r"(?:0?[1-9]|1[0-2])"),
    "%M": ("", r"[0-5]?\d"),
    "%S": ("", r"(?:[0-5]?\d|6[01])"),
    "%f": ("", r"\d{1,6}"),
    "%p": ("", r"[AaPp][Mm]"),
    "%a": ("", r"[A-Za-z]{3}"),
    "%A": ("", r"[A-Za-z]{6,9}"),
    "%z": ("", r"(?:[+-]\d\d:?\d\d(?::?\d\d)?|[Zz])"),
    "%%": ("", "%"),
}
# Directives that stand for several others.
_SHORTHANDS = {"%F": "%Y-%m-%d", "%D": "%m/%d/%y", "%T": "%H:%M:%S", "%R": "%H:%M"}
# How Spark writes each part.
_SPARK_PARTS = {"Y": "yyyy", "y": "yy", "m": "M", "b": "MMM", "B": "MMMM", "d": "d"}

# The fallback every side gets after its own format: four-digit year, month
# and day of one or two digits, two '/' or two '-' between, optional time of day.
FALLBACK = (r"^(\d{4})([/-])(\d{1,2})\2(\d{1,2})" + _TIME + "$", "$1-$3-$4", "yyyy-M-d")
# Side formats that the fallback already covers.
_COVERED = ("%Y/%m/%d", "%Y-%m-%d")
# Two-digit years up to this one are in the 2000s, later ones in the 1900s.
LAST_YEAR_OF_2000S = 68


MATCHED = "="


class DateFormatError(ValueError):
    """A strptime pattern with a directive this module does not support."""


def _compile(fmt: str, allow_time: bool) -> tuple[str, list[str]]:
    """Regular expression and the part of the date that each of its groups gives, for a strptime pattern."""
    for short, long in _SHORTHANDS.items():
        fmt = fmt.replace(short, long)
    pattern, roles = "", []
    for piece in re.findall(r"%.?|[^%]+", fmt, re.DOTALL):
        if piece[0] != "%":
            pattern += re.escape(piece)
        elif piece not in _DIRECTIVES:
            raise DateFormatError(f"unsupported date directive {piece!r} in {fmt!r}")
        else:
            role, accepted = _DIRECTIVES[piece]
            pattern += accepted
            roles += [role] if role else []
    if sorted(r.lower() for r in roles) not in (["d", "m", "y"], ["b", "d", "y"]):
        raise DateFormatError(f"date pattern {fmt!r} needs a year, a month and a day, each once")
    return "^" + pattern + (_TIME if allow_time else "") + "$", roles


def candidate(fmt: str, allow_time: bool = False) -> tuple[str, str, str]:
    """(regex, replacement giving year-month-day, Spark date pattern of the result) for a strptime pattern.

    A time of day, a weekday and a zone are checked for their form and dropped.
    """
    rx, roles = _compile(fmt, allow_time)
    ordered = sorted(roles, key=lambda r: "yYmbBd".index(r))
    return rx, "-".join(f"${roles.index(r) + 1}" for r in ordered), "-".join(_SPARK_PARTS[r] for r in ordered)


def side_candidates(fmt: str) -> list[tuple[str, str, str]]:
    """The side's own format (unless the fallback covers it), then the fallback."""
    return [FALLBACK] if fmt in _COVERED else [candidate(fmt), FALLBACK]


# Candidate formats when a side declares none, in the order they are tried:
# year-month-day with '/' or '-' and an optional time, then day-month-year
# with a three-letter English month.
LENIENT = [FALLBACK, candidate("%d-%b-%Y")]


def _read_date(marked: Column, pattern: str) -> Column:
    """The date of rewritten text, null for an impossible one."""
    if pattern.startswith("yyyy"):
        return F.try_to_date(marked, f"'{MATCHED}'{pattern}")
    # Spark puts two-digit years into the 2000s.  The century goes in front, so that 29 February is judged by its own year.
    short = F.substring(marked, len(MATCHED) + 1, 2)
    century = F.when(short.cast("int") > LAST_YEAR_OF_2000S, "19").otherwise("20")
    return F.try_to_date(F.concat(century, F.substring(marked, len(MATCHED) + 1, 99)), "yy" + pattern)


def add_parsed_dates(df: DataFrame, columns: Mapping[str, list[tuple[str, str, str]]], prefix: str = "_date_") -> DataFrame:
    """Add ``<prefix><column>``: the date from the first matching candidate, else null."""
    cols = list(columns)
    # The leading mark tells a match from text that the rewrite would leave as it is.
    rewrites = [F.regexp_replace(F.col(f"`{c}`"), rx, MATCHED + rep).alias(f"_rw{i}_{c}")
                for c in cols for i, (rx, rep, _) in enumerate(columns[c])]
    out = df.select("*", *rewrites)
    parsed = []
    for c in cols:
        tries = [F.when(F.col(f"_rw{i}_{c}") != F.col(f"`{c}`"), _read_date(F.col(f"_rw{i}_{c}"), pat))
                 for i, (_, _, pat) in enumerate(columns[c])]
        parsed.append(F.coalesce(*tries).alias(f"{prefix}{c}"))
    return out.select(*[F.col(f"`{n}`") for n in df.columns], *parsed)


def normalize_date_columns(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Replace each date column by ``yyyy-MM-dd`` text.

    Blank stays blank; text that no candidate parses keeps only what precedes
    its first space.
    """
    if not formats:
        return df
    parsed = add_parsed_dates(df, {c: side_candidates(f) for c, f in formats.items()})
    out = []
    for n in df.columns:
        c = F.col(f"`{n}`")
        if n in formats:
            p = F.col(f"_date_{n}")
            out.append(F.when(c == "", F.lit("")).when(p.isNotNull(), F.date_format(p, "yyyy-MM-dd"))
                       .otherwise(F.substring_index(c, " ", 1)).alias(n))
        else:
            out.append(c)
    return parsed.select(*out)


def unparsed_flags(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Add ``_parsed_<column>``: true when the side's format or the fallback parses the value."""
    parsed = add_parsed_dates(df, {c: side_candidates(f) for c, f in formats.items()})
    return parsed.select(*[F.col(f"`{n}`") for n in df.columns],
                         *[F.col(f"_date_{c}").isNotNull().alias(f"_parsed_{c}") for c in formats])


def lenient_dates(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a date column per ``{input: output}`` parsed without a declared format (null when nothing fits)."""
    parsed = add_parsed_dates(df, {c: LENIENT for c in columns})
    return parsed.select(*[F.col(f"`{n}`") for n in df.columns],
                         *[F.col(f"_date_{c}").alias(o) for c, o in columns.items()])
