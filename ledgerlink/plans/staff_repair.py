"""Staff reports that help to repair the data: lost IDs, unclear links, and reporting lines that differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators import compare as C
from ledgerlink.operators.chains import follow_up
from ledgerlink.operators.prepare import dealt_anew
from ledgerlink.operators.settle import settle_pairs
from ledgerlink.plans.staff import staff_run
from ledgerlink.plans.staff_review import real_date
from ledgerlink.session import new_run_dir, stage

#: Fields that tell people apart besides their ID: name on either side.
EVIDENCE = (("full_name", "full_name"), ("birth_date", "birthdate"), ("mail_address", "email"), ("card_number", "card_no"), ("phone", "phone_number"))
LEAST_EVIDENCE = 3
#: Whichever three of the five fields are equal, one of these pairs is among them.
EVIDENCE_PAIRS = ((0, 1), (2, 3), (2, 4), (3, 4))


def _evidence(rows: DataFrame, side: int, *keep: Column) -> DataFrame:
    """Rows with ``e0`` to ``e4``, null where a text can't count as equal."""
    texts = [F.col(pair[side]) for pair in EVIDENCE]
    usable = [F.when(~t.isin("", "nan") & (real_date(t).isNotNull() if i == 1 else F.lit(True)), t).alias(f"e{i}") for i, t in enumerate(texts)]
    return rows.select(*keep, *usable)


def _by_pairs(rows: DataFrame) -> DataFrame:
    """Each row once for every pair of fields that it has, under their hash."""
    keys = [F.when(F.col(f"e{a}").isNotNull() & F.col(f"e{b}").isNotNull(), F.xxhash64(F.lit(a), F.lit(b), f"e{a}", f"e{b}")) for a, b in EVIDENCE_PAIRS]
    return rows.select("*", F.explode(F.array_compact(F.array(*keys))).alias("key"))


def restore_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy rows set aside for their ID, with the ID of the new-system row that agrees with them best."""
    run = staff_run(spark, folder)
    run.left = run.left.stored()
    aside = run.left.missing.select("*", F.lit("missing_id").alias("reason")).unionByName(
        run.left.duplicates.select(*run.left.missing.columns, F.lit("duplicate_id").alias("reason")))
    left = stage(_evidence(aside, 0, F.col("row_pos"), F.col("id").alias("given_id"), F.col("reason")), name="set-aside")
    right = _evidence(run.right.rows, 1, F.col("employee_id")).select("employee_id", *[F.col(f"e{i}").alias(f"r{i}") for i in range(5)], *[f"e{i}" for i in range(5)])
    equal = sum((F.coalesce(F.col(f"e{i}") == F.col(f"r{i}"), F.lit(False)).cast("int") for i in range(5)), F.lit(0))
    found = _by_pairs(left).join(_by_pairs(right).drop(*[f"e{i}" for i in range(5)]), "key").where(equal >= LEAST_EVIDENCE)
    found = found.select("row_pos", "employee_id", equal.alias("equal_fields")).distinct()
    ranked = found.groupBy("row_pos", "equal_fields").agg(F.count(F.lit(1)).alias("n"), F.min("employee_id").alias("found_id"))
    best = ranked.groupBy("row_pos").agg(F.max(F.struct("equal_fields", "n", "found_id")).alias("best")).where("best.n = 1")
    best = best.select("row_pos", "best.found_id", "best.equal_fields")
    linked = run.crosswalk.select(F.col("right_id").alias("found_id")).distinct().withColumn("linked", F.lit(True))
    known = best.join(dealt_anew(linked), "found_id", "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    return left.join(known, "row_pos", "left").select("row_pos", "given_id", "reason", "found_id", "equal_fields", "linked")


def settle_ambiguous(spark: SparkSession, folder: str) -> DataFrame:
    """Ambiguous links with the verdict on each.  The kept ones and the final pairs are written as one match table."""
    run = staff_run(spark, folder)
    wide = run.pair_values(run.ambiguous_pairs, ["left_id", "right_id", "matching_source"])
    sides = [[F.col(f"`{c}`") for c in C.side_names(f, run.left_prefix, run.right_prefix)] for f in run.fields]
    agreed = sum((((a == b) & (a != "")).cast("int") for a, b in sides), F.lit(0))
    scored = stage(wide.select("left_id", "right_id", "matching_source", agreed.alias("agreed")), name="ambiguous")
    settled = settle_pairs(scored)
    kept = settled.where("verdict = 'kept'").join(scored.select("left_id", "right_id", "matching_source"), ["left_id", "right_id"])
    matches = run.final_pairs.select("left_id", "right_id", "matching_source", F.lit("final").alias("status")).unionByName(
        kept.select("left_id", "right_id", "matching_source", F.lit("settled").alias("status")))
    matches.write.parquet(new_run_dir(spark, "settled_matches"))
    return settled


def reporting_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each final pair, how far its line of superiors goes in both systems and where the two part."""
    run = staff_run(spark, folder)
    kept = stage(run.left.kept.select("id", "supervisor_id"), name="legacy-superiors")
    right = stage(run.right.rows.select("sheet_row", "employee_id", "email", "supervisor_email"), name="target-superiors")
    ids = kept.select(F.col("id").alias("up"))
    left = kept.select("id", F.col("supervisor_id").alias("up")).where("up not in ('', id)").join(dealt_anew(ids), "up", "left_semi")
    named = right.where("email <> ''").groupBy(F.col("email").alias("supervisor_email")).agg(F.min_by("employee_id", "sheet_row").alias("up"))
    led = right.where("supervisor_email <> ''").join(dealt_anew(named), "supervisor_email").where("up <> employee_id").select(F.col("employee_id").alias("id"), "up")
    ups = [stage(rows.select("id").join(links, "id", "left"), name="superiors")
           for rows, links in ((kept, left), (right.select(F.col("employee_id").alias("id")), led))]
    pairs = stage(run.final_pairs.select("left_id", "right_id"), name="final-pairs")
    steps = pairs.join(ups[0].select(F.col("id").alias("left_id"), F.col("up").alias("left_up")), "left_id").join(
        ups[1].select(F.col("id").alias("right_id"), F.col("up").alias("right_up")), "right_id")
    # A pair leads to the pair of its superiors.  Where these are none, the line parts, unless both sides end.
    above = pairs.select(F.col("left_id").alias("left_up"), F.col("right_id").alias("right_up"), F.lit(True).alias("_pair"))
    steps = stage(steps.join(dealt_anew(above), ["left_up", "right_up"], "left").select(
        F.col("left_id").alias("id"), F.when(F.col("_pair"), F.col("left_up")).alias("up"),
        (F.col("_pair").isNull() & (F.col("left_up").isNotNull() | F.col("right_up").isNotNull())).alias("parts")), name="pair-steps")
    common = follow_up(steps.select("id", "up")).join(dealt_anew(steps.where("parts").select(F.col("id").alias("top"), "parts")), "top", "left")
    lines = common.select(F.col("id").alias("left_id"), F.when(F.col("parts"), F.col("levels") + 1).alias("break_at"),
                          F.when(F.col("parts"), F.col("top")).alias("broken_id"))
    levels = [follow_up(up).select(F.col("id").alias(f"{side}_id"), F.col("levels").alias(f"{side}_levels")) for side, up in zip(("left", "right"), ups)]
    return pairs.join(levels[0], "left_id").join(levels[1], "right_id").join(lines, "left_id").select(
        "left_id", "right_id", "left_levels", "right_levels", "break_at", "broken_id")
