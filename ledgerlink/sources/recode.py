"""Recode tables: value dictionaries, one per column, named by the file stem."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.text import normalize_text


def stem(file_name) -> F.Column:
    """File name without directories and without its final extension."""
    base = F.regexp_extract(file_name, r"([^/\\]*)$", 1)
    return F.regexp_replace(base, r"\.[^.]*$", "")


def recode_table_scan(rules: DataFrame, left_columns: Iterable[str], right_columns: Iterable[str],
                      case_sensitive: bool = False) -> DataFrame:
    """Resolve raw recode lines into one rule per (side, field, src).

    ``rules`` has ``file_name, line_no, side, src, dest``.  The field is the
    file stem as a column name (lowercased unless case-sensitive); rules for a field the side
    does not have are dropped; when a src repeats within a side and field the
    later line wins (greatest ``line_no``, then greatest ``file_name``).
    """
    field = F.translate(stem(F.col("file_name")), ". ", "__")
    if not case_sensitive:
        field = F.lower(field)
    cleaned = rules.select(
        F.lower(F.trim(F.col("side"))).alias("side"), field.alias("field"),
        normalize_text(F.col("src"), case_sensitive).alias("src"),
        normalize_text(F.col("dest"), case_sensitive).alias("dest"),
        F.col("line_no"), F.col("file_name"))
    known = ((F.col("side") == "left") & F.col("field").isin(list(left_columns))) | (
        (F.col("side") == "right") & F.col("field").isin(list(right_columns)))
    best = (cleaned.where(known)
                   .groupBy("side", "field", "src")
                   .agg(F.max_by("dest", F.struct("line_no", "file_name")).alias("dest")))
    return best


def side_rules(scanned: DataFrame, side: str) -> DataFrame:
    return scanned.where(F.col("side") == side).select("field", "src", "dest")


def recode_lines(rows: DataFrame, side: str) -> DataFrame:
    """Raw rule lines of ``src;dest`` files, parsed to ``file_name, line_no, src, dest``, for one side."""
    return rows.select("file_name", "line_no", F.lit(side).alias("side"), "src", "dest")
