"""Comparison of matched pairs and the report tables built on it.

All per-field measures are computed in a single aggregation over the wide
pair table (one ``count_if`` per field, partial aggregation before the
shuffle) and reshaped to long form with ``inline``; per-cell differences are
an ``inline`` of a filtered array, which needs no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.text import ratio_band, truncated_ratio
from ledgerlink.operators.prepare import q
from ledgerlink.spec import ComparedField, column_name


def side_names(f: ComparedField, left_prefix: str = "src_", right_prefix: str = "dest_") -> tuple[str, str]:
    return left_prefix + column_name(f.left_col), right_prefix + column_name(f.right_col)


def pair_rows(pairs: DataFrame, left_rows: DataFrame, right_rows: DataFrame, fields: Sequence[ComparedField],
              left_id: str, right_id: str, keep: Sequence[str], left_prefix: str = "src_",
              right_prefix: str = "dest_", left_order: str | None = None, right_order: str | None = None) -> DataFrame:
    """Pairs joined to both sides' rows, compared values interleaved under side prefixes.

    ``pairs`` carries ``left_id`` and ``right_id``; IDs are unique among the
    rows, so each pair gets at most one row per side.  Values that ``pairs``
    already holds under their prefixed name are taken from there.  Pairs with
    ``left_row`` or ``right_row`` find that side's row by its position instead.
    """
    names = [side_names(f, left_prefix, right_prefix) for f in fields]
    lcols = [q(f.left_col).alias(n) for f, (n, _) in zip(fields, names) if n not in pairs.columns]
    rcols = [q(f.right_col).alias(n) for f, (_, n) in zip(fields, names) if n not in pairs.columns]
    joined = pairs
    for rows, side, main_id, order, cols in ((left_rows, "left", left_id, left_order, lcols), (right_rows, "right", right_id, right_order, rcols)):
        if f"{side}_row" in pairs.columns:
            joined = joined.join(rows.select(q(order).alias("_key"), *cols), F.col(f"{side}_row") == F.col("_key"), "inner").drop("_key")
        else:
            place = [q(order).alias(f"{side}_row")] if order else []
            joined = joined.join(rows.select(q(main_id).alias("_key"), *place, *cols), F.col(f"{side}_id") == F.col("_key"), "inner").drop("_key")
    interleaved = []
    for a, b in names:
        interleaved += [q(a), q(b)]
    return joined.select(*[q(k) for k in keep], *interleaved)


def same_flags(wide: DataFrame, fields: Sequence[ComparedField], keep: Sequence[str], left_prefix: str = "src_",
               right_prefix: str = "dest_") -> DataFrame:
    """One boolean per field, ``<field>_same``: the two prepared texts are equal (blank equals blank)."""
    flags = []
    for f in fields:
        a, b = side_names(f, left_prefix, right_prefix)
        flags.append(q(a).eqNullSafe(q(b)).alias(column_name(f.field) + "_same"))
    return wide.select(*[q(k) for k in keep], *flags)


def cell_differences(wide: DataFrame, fields: Sequence[ComparedField], keep: Sequence[str] = ("left_id", "right_id"),
                     left_prefix: str = "src_", right_prefix: str = "dest_") -> DataFrame:
    """One row per pair and field whose two prepared texts differ."""
    cells = []
    for f in fields:
        a, b = side_names(f, left_prefix, right_prefix)
        cells.append(F.struct(F.lit(f.field).alias("field"), F.lit(f.right_field).alias("right_field"),
                              q(a).alias("left_value"), q(b).alias("right_value")))
    differing = F.filter(F.array(*cells), lambda c: ~c["left_value"].eqNullSafe(c["right_value"]))
    return wide.select(*[q(k) for k in keep], F.inline(differing))


def equal_cells(wide: DataFrame, fields: Sequence[ComparedField], keep: Sequence[str], left_prefix: str = "src_",
                right_prefix: str = "dest_") -> DataFrame:
    """Columns ``keep`` and for each field, by its place, whether the two prepared texts are equal."""
    names = [side_names(f, left_prefix, right_prefix) for f in fields]
    return wide.select(*[q(k) for k in keep], *[q(a).eqNullSafe(q(b)).alias(f"_e{i}") for i, (a, b) in enumerate(names)])


def field_metrics(wide: DataFrame, fields: Sequence[ComparedField], group: Sequence[str] = (),
                  left_prefix: str = "src_", right_prefix: str = "dest_") -> DataFrame:
    """Per (group and) field: pairs compared, pairs equal and the truncated ratio.

    One aggregation computes every field; ``inline`` turns the wide result
    into one row per field.  With no pairs, compared and matched are 0 and
    the ratio is null.
    """
    return cell_metrics(equal_cells(wide, fields, group, left_prefix, right_prefix), fields, group)


def cell_metrics(cells: DataFrame, fields: Sequence[ComparedField], group: Sequence[str] = ()) -> DataFrame:
    """``field_metrics`` from the result of ``equal_cells``."""
    aggs = [F.count(F.lit(1)).alias("_compared"), *[F.count_if(F.col(f"_e{i}")).alias(f"_m{i}") for i in range(len(fields))]]
    agg = cells.groupBy(*[q(g) for g in group]).agg(*aggs) if group else cells.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.pos).alias("pos"), F.lit(f.field).alias("field"),
                              F.lit(f.right_field).alias("right_field"),
                              F.col("_compared").cast("long").alias("compared"),
                              F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("long").alias("matched"))
                     for i, f in enumerate(fields)])
    long = agg.select(*[q(g) for g in group], F.inline(rows))
    return long.withColumn("ratio", truncated_ratio(F.col("matched"), F.col("compared")))


def with_band(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("band", ratio_band(F.col("ratio")))


def difference_patterns(diffs: DataFrame) -> DataFrame:
    """How often each (field, left value, right value) difference occurs."""
    return diffs.groupBy("field", "left_value", "right_value").agg(F.count(F.lit(1)).alias("pairs"))


def key_profile(keys: DataFrame, null_tokens: Sequence[str] = ("", "nan")) -> DataFrame:
    """One row: initial_rows, null_keys, duplicate_rows (surplus rows), distinct_keys."""
    per_key = keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("key_value").isNull() | F.col("key_value").isin(list(null_tokens))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("initial_rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(~is_null, F.col("n") - 1)), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(~is_null).cast("long").alias("distinct_keys"))


def approx_key_profile(keys: DataFrame, null_tokens: Sequence[str] = ("", "nan"), rsd: float = 0.01) -> DataFrame:
    """One row with exact row and null counts and an HLL++ estimate of distinct non-null keys.

    A single pass with no shuffle of the keys: each task keeps a fixed-size
    sketch, whatever the number of distinct values.
    """
    is_null = F.col("key_value").isNull() | F.col("key_value").isin(list(null_tokens))
    agg = keys.agg(F.count(F.lit(1)).cast("long").alias("initial_rows"),
                   F.count_if(is_null).cast("long").alias("null_keys"),
                   F.approx_count_distinct(F.when(~is_null, F.col("key_value")), rsd).cast("long").alias("approx_distinct_keys"))
    return agg.withColumn("approx_duplicate_rows",
                          F.col("initial_rows") - F.col("null_keys") - F.col("approx_distinct_keys"))
