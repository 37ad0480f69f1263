"""Staff reports for people to review and complete: suggested links and mappings, and the merged master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators import suggest
from ledgerlink.operators.prepare import dealt_anew, q, text_columns
from ledgerlink.plans.reconcile import Reconciliation, write_set_aside
from ledgerlink.plans.staff import LEFT_TABLE, RIGHT_TABLE, read_table, staff_run
from ledgerlink.session import new_run_dir

#: Columns that say where a row came from, not what it holds.
LEFT_ORIGIN = ("row_pos", "source_file")
RIGHT_ORIGIN = ("sheet_row", "workbook", "loaded_at")
#: Columns of the master table that both systems can fill.
MASTER_FIELDS = ("full_name", "email", "supervisor_email", "card_no", "birthdate", "phone_number", "employee_status", "matrimony",
                 "city_of_birth", "hire_date", "salary")


def real_date(text: Column) -> Column:
    """The date of prepared text, null for text that is no date."""
    return F.try_to_date(F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), text), "yyyy-MM-dd")


def suggest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Unlinked rows of both sides with the same birth date and nearly the same name."""
    run = staff_run(spark, folder)
    left = run.unmatched("left").select("id", real_date(F.col("birth_date")).alias("day"), F.col("full_name").alias("name"))
    right = run.unmatched("right").select(F.col("employee_id").alias("id"), real_date(F.col("birthdate")).alias("day"), F.col("full_name").alias("name"))
    found = suggest.suggest_links(left, right)
    return found.withColumnRenamed("day", "birth_date")


def suggest_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Column pairs of the two raw tables that share values, best first for each legacy column."""
    left, right = read_table(spark, folder, LEFT_TABLE).drop(*LEFT_ORIGIN), read_table(spark, folder, RIGHT_TABLE).drop(*RIGHT_ORIGIN)
    return suggest.suggest_mapping(text_columns(left), text_columns(right, decimals={"salary": 2}))


def _paired(run: Reconciliation, which: str) -> DataFrame:
    """Remaining rows with ``_partner``, the other ID of their final pair, and ``_ambiguous``."""
    side, own, other = (run.left, "left_id", "right_id") if which == "left" else (run.right, "right_id", "left_id")
    unclear = F.max(F.col("left_ambiguous") | F.col("right_ambiguous"))
    # An ID outside ambiguous pairs is in one pair at most, so least and only partner are the same.
    links = run.crosswalk_flagged.groupBy(F.col(own).alias("_own")).agg(unclear.alias("_ambiguous"), F.when(~unclear, F.min(other)).alias("_partner"))
    return side.remaining.join(dealt_anew(links), q(side.main_id) == F.col("_own"), "left").drop("_own")


def master_records(spark: SparkSession, folder: str) -> DataFrame:
    """Both systems as one table: each remaining row of either side is in exactly one output row.

    Values come from the new system, and from the legacy field mapped to them where it has none.
    Rows with a missing or repeated main ID are no part of it; they are written beside it.
    """
    run = staff_run(spark, folder)
    run.left, run.right = run.left.stored(), run.right.stored()
    write_set_aside(run, new_run_dir(spark, "master_set_aside"))
    left, right = _paired(run, "left"), _paired(run, "right")
    both = (left.where(F.col("_partner").isNotNull()).select(F.struct("*").alias("l"), F.col("_partner").alias("_right"))
            .join(right.where(F.col("_partner").isNotNull()).select(F.struct("*").alias("r"), F.col("employee_id").alias("_right")), "_right"))
    status = F.coalesce("_ambiguous", F.lit(False))
    lone = [rows.where(F.col("_partner").isNull()).select(F.when(status, "ambiguous").otherwise(name).alias("origin"), F.struct("*").alias(own),
                                                          F.lit(None).cast(other_rows.schema).alias(other))
            for rows, name, own, other, other_rows in ((left, "left_only", "l", "r", right), (right, "right_only", "r", "l", left))]
    rows = both.select(F.lit("matched").alias("origin"), "l", "r").unionByName(lone[0]).unionByName(lone[1])
    dates = {f.right_col for f in run.fields if f.type == "date"}
    partner = {f.right_col: f.left_col for f in run.fields}

    def value(side: str, column: str, is_date: bool):
        text = F.col(f"{side}.{column}")
        return F.nullif(F.date_format(real_date(text), "yyyy-MM-dd") if is_date else text, F.lit(""))

    merged = [F.coalesce(value("r", c, c in dates), value("l", partner[c], c in dates), F.lit("")).alias(c) for c in MASTER_FIELDS]
    alone = [F.coalesce(F.col(f"{side}.{c}"), F.lit("")).alias(c) for side, c in (("r", "alt_email"), ("r", "cost_center"), ("l", "gender"), ("l", "office"))]
    return rows.select("origin", F.col("l.id").alias("left_id"), F.col("r.employee_id").alias("right_id"), *merged, *alone)
