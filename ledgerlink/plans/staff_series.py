"""Successive exports of two systems, reconciled date by date, and the life of every difference.

All dates are linked in one pass: IDs and join keys carry their snapshot date, so rows of different
dates never meet, and the number of jobs doesn't grow with the number of dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.functions.text import normalize_text, truncated_ratio
from ledgerlink.operators import link as L
from ledgerlink.operators.compare import with_band
from ledgerlink.operators.prepare import ID_ROWS, dealt_anew, id_groups
from ledgerlink.plans.staff import read_table
from ledgerlink.session import new_run_dir, stage
from ledgerlink.spec import Pivot

FIELDS = ("staff_id", "full_name", "mail", "phone", "city", "status", "grade", "manager_id")
PIVOTS = (Pivot("staff_id", "staff_id", "staff_id_match"), Pivot("mail", "mail", "mail_match"))


def dated(column: str) -> Column:
    """A value that is only equal to itself at the same date; blank and null tokens stay as they are."""
    value = F.col(column)
    return F.when(L.null_key(value), value).otherwise(F.concat("snapshot", F.lit("|"), value))


def prepared_snapshots(rows: DataFrame) -> DataFrame:
    """Clean rows of all dates that both sides have, copies collapsed, with ``id`` and the rows that share it."""
    both = rows.groupBy("snapshot").agg(F.count_distinct("side").alias("n")).where("n = 2").select("snapshot")
    clean = rows.join(both, "snapshot", "left_semi").select("side", "snapshot", "snap_row", *[normalize_text(F.col(f)).alias(f) for f in FIELDS])
    distinct = clean.groupBy("side", "snapshot", *FIELDS).agg(F.min("snap_row").alias("snap_row"))
    # Sides are told apart too, as their IDs are counted together.
    return distinct.withColumn("id", F.when(F.col("staff_id") == "", "").otherwise(F.concat("side", F.lit("|"), "snapshot", F.lit("|"), "staff_id")))


def follow_differences(cells: DataFrame, finals: DataFrame, runs: DataFrame) -> DataFrame:
    """Spells of differences: ``cells`` has the differing fields of ``finals``, the final pairs, by ``snapshot``; ``runs`` has a row per date with its number and the ``newest`` one."""
    pair = ["left_id", "right_id"]
    one = Window.partitionBy(*pair, "field").orderBy("run")
    spells = cells.join(F.broadcast(runs), "snapshot").withColumn("spell", F.col("run") - F.row_number().over(one)).groupBy(*pair, "field", "spell").agg(
        F.min("snapshot").alias("first_run"), F.max("snapshot").alias("last_run"), F.count(F.lit(1)).cast("int").alias("runs"),
        F.max_by("left_value", "run").alias("left_value"), F.max_by("right_value", "run").alias("right_value"), (F.max("run") + 1).alias("next"), F.first("newest").alias("newest"))
    later = finals.join(F.broadcast(runs), "snapshot").select(*pair, F.col("run").alias("next"), F.lit(True).alias("there"))
    judged = spells.join(dealt_anew(later), [*pair, "next"], "left")
    outcome = F.when(F.col("next") > F.col("newest"), "open").when(F.col("there"), "repaired").otherwise("unlinked")
    return judged.select(*pair, "field", "first_run", "last_run", "runs", "left_value", "right_value", outcome.alias("outcome"))


def reconcile_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell in which a linked pair differs in a field, and how it ended.

    The final matches, field metrics, unmatched rows and rows set aside of all runs are written as tables with a
    folder for each snapshot date.
    """
    rows = stage(prepared_snapshots(read_table(spark, folder, "staff_snapshots")), name="snapshots")
    flagged = stage(id_groups(rows, "id"), name="snapshot-ids")
    kept = flagged.where(F.col(ID_ROWS) == 1).withColumn("mail_key", dated("mail")).withColumn("id_key", dated("staff_id"))
    left, right = kept.where("side = 'left'"), kept.where("side = 'right'")
    keys = [Pivot("id_key", "id_key", PIVOTS[0].name), Pivot("mail_key", "mail_key", PIVOTS[1].name)]
    crosswalk = stage(L.crosswalk(L.multi_pivot_match(left, right, keys, "snap_row", "id_key", "snap_row", "id_key")), name="snapshot-links")
    finals = L.final_pairs(crosswalk).select("left_id", "right_id", "matching_source")
    sides = [df.select(F.col("id_key").alias(f"{side}_id"), *(["snapshot"] if side == "left" else []), *[F.col(f).alias(f"{side}_{f}") for f in FIELDS])
             for side, df in (("left", left), ("right", right))]
    wide = finals.join(sides[0], "left_id").join(sides[1], "right_id")
    matches = stage(wide.select("snapshot", F.col("left_staff_id").alias("left_id"), F.col("right_staff_id").alias("right_id"), "matching_source",
                                *[f"{side}_{f}" for f in FIELDS for side in ("left", "right")]), name="snapshot-matches")
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"left_{f}").alias("left_value"), F.col(f"right_{f}").alias("right_value")) for f in FIELDS])
    compared = matches.select("snapshot", "left_id", "right_id", F.inline(cells))
    same = F.count_if(F.col("left_value") == F.col("right_value"))
    metrics = compared.groupBy("snapshot", "field").agg(F.count(F.lit(1)).alias("compared"), same.alias("matched")).withColumn(
        "ratio", truncated_ratio(F.col("matched"), F.col("compared")))
    linked = [crosswalk.select(F.col(f"{side}_id").alias("id_key")).distinct() for side in ("left", "right")]
    unmatched = left.join(linked[0], "id_key", "left_anti").unionByName(right.join(linked[1], "id_key", "left_anti"))
    plain = ["snapshot", "side", "snap_row", *FIELDS]
    root = new_run_dir(spark, "series")
    for name, table in {"matches": matches, "metrics": with_band(metrics), "unmatched": unmatched.select(*plain), "missing_ids": rows.where("id = ''").select(*plain),
                        "duplicate_ids": flagged.where(F.col(ID_ROWS) > 1).select(*plain)}.items():
        table.write.partitionBy("snapshot").parquet(f"{root}/{name}")
    # One row per date.
    dates = rows.select("snapshot").distinct().withColumn("run", F.row_number().over(Window.orderBy("snapshot")))
    runs = dates.withColumn("newest", F.max("run").over(Window.partitionBy()))
    return follow_differences(compared.where("left_value <> right_value"), matches.select("snapshot", "left_id", "right_id"), stage(runs, name="runs"))
