"""The staff reconciliation: a legacy HR export against the new system's rows.

Inputs live in one folder as Parquet tables:

* ``hr_legacy`` - left side, input order ``row_pos``, main ID ``id``;
* ``hr_target`` - right side, input order ``sheet_row``, main ID ``employee_id``;
* ``field_map`` - the comparison mapping (``pos, src, dest, type, info``);
* ``recode_rules`` - value recode tables per side and column;
* ``prior_links`` - a crosswalk kept from earlier runs.

The job is case-insensitive and links on the main IDs first, then on the
mail address.  Each function below takes ``(spark, folder)`` and returns one
report table as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators import compare as C
from ledgerlink.operators import link as L
from ledgerlink.operators.prepare import ID_ROWS, dealt_anew, lookup_conflicts as _lookup_conflicts, q
from ledgerlink.plans.reconcile import Reconciliation, reconcile, write_run, write_set_aside
from ledgerlink.sources.export_files import snapshot_tag as file_snapshot_tag
from ledgerlink.sources.recode import recode_table_scan as _scan_rules, side_rules
from ledgerlink.session import new_run_dir, stage
from ledgerlink.spec import FieldPair, JobSpec, Lookup, Pivot, SideSpec, SqlRule, resolve_mapping, resolve_side

LEFT_TABLE = "hr_legacy"
RIGHT_TABLE = "hr_target"

# Join keys in order, with the labels their matches carry.
STAFF_PIVOTS = (Pivot("id", "employee_id", "employee_id_match"), Pivot("mail_address", "email", "email_match"))

CARD_GROUPING = SqlRule("card_number", "regexp_replace(card_number, '(.{4})(?!$)', '$1 ')")
PHONE_RULE = SqlRule("phone_number", "translate(phone_number, '()-', '')")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_mapping(spark: SparkSession, folder: str) -> tuple[FieldPair, ...]:
    """The field mapping, collected to the driver: it decides every output schema."""
    rows = read_table(spark, folder, "field_map").collect()
    return tuple(FieldPair(int(r["pos"]), r["src"] or "", r["dest"] or "", r["type"] or "", r["info"] or "")
                 for r in sorted(rows, key=lambda r: r["pos"]))


def staff_spec(mapping: tuple[FieldPair, ...], simple: bool = False, priority: bool = False) -> JobSpec:
    """The staff job.  ``simple`` drops concatenation, derived columns and the self-lookup."""
    left = SideSpec(
        order_col="row_pos", main_id="id", date_format="%Y/%m/%d",
        concat=() if simple else (((("first_name", "last_name"), "full_name"),)),
        rules=() if simple else (CARD_GROUPING,),
        lookup=None if simple else Lookup("supervisor_id", "mail_address", "id"),
        priority=("status", "active") if priority else None,
        prefix="src_")
    right = SideSpec(
        order_col="sheet_row", main_id="employee_id", date_format="%d-%b-%Y",
        rules=() if simple else (PHONE_RULE,),
        priority=("employee_status", "active") if priority else None,
        decimals=(("salary", 2),), prefix="dest_")
    return JobSpec(mapping=mapping, left=left, right=right, pivots=STAFF_PIVOTS)


def scanned_rules(spark: SparkSession, folder: str, spec: JobSpec) -> DataFrame:
    lcols = [f.column for f in resolve_side(spec, "left")]
    rcols = [f.column for f in resolve_side(spec, "right")]
    return _scan_rules(read_table(spark, folder, "recode_rules"), lcols, rcols, spec.case_sensitive)


def split_rules(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Left and right recode rules, scanned once."""
    scanned = stage(rules.select("side", "field", "src", "dest"), name="rules")
    return side_rules(scanned, "left"), side_rules(scanned, "right")


def staff_run(spark: SparkSession, folder: str, simple: bool = False, priority: bool = False) -> Reconciliation:
    spec = staff_spec(read_mapping(spark, folder), simple, priority)
    left_rules, right_rules = split_rules(scanned_rules(spark, folder, spec))
    return reconcile(read_table(spark, folder, LEFT_TABLE), read_table(spark, folder, RIGHT_TABLE), spec,
                     left_rules, right_rules)


def _side(run: Reconciliation, which: str):
    return run.left if which == "left" else run.right


# ----- preparation ---------------------------------------------------------

def prepare_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Clean legacy rows: one per remaining row, with every mapped column.

    Rows with a missing or repeated main ID are written to tables of their own.
    """
    run = staff_run(spark, folder)
    run.left = run.left.stored()
    write_set_aside(run, new_run_dir(spark, "legacy_set_aside"), ("left",))
    return run.left.remaining.select(*[q(c) for c in run.left.out_columns])


def prepare_target(spark: SparkSession, folder: str) -> DataFrame:
    """Clean new-system rows: one per remaining row, with every mapped column.

    Rows with a missing or repeated main ID are written to tables of their own.
    """
    run = staff_run(spark, folder)
    run.right = run.right.stored()
    write_set_aside(run, new_run_dir(spark, "target_set_aside"), ("right",))
    return run.right.remaining.select(*[q(c) for c in run.right.out_columns])


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy rows collapsed on every mapped column, with the number of copies."""
    run = staff_run(spark, folder)
    return run.left.distinct.select("row_pos", "id", F.col("_copies").alias("copies"))


def missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of either side whose main ID is blank."""
    run = staff_run(spark, folder)
    parts = [_side(run, w).missing.select(F.lit(w).alias("side"), q(_side(run, w).order_col).alias("row_no"))
             for w in ("left", "right")]
    return parts[0].unionByName(parts[1])


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows whose main ID is shared with another distinct row of the same side."""
    run = staff_run(spark, folder)
    parts = []
    for w in ("left", "right"):
        s = _side(run, w)
        parts.append(s.duplicates.select(F.lit(w).alias("side"), q(s.order_col).alias("row_no"),
                                         q(s.main_id).alias("main_id"), F.col(ID_ROWS).cast("long").alias("id_rows")))
    return parts[0].unionByName(parts[1])


def priority_survivor(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate-ID groups resolved by the priority value 'active': the single survivor of each group."""
    run = staff_run(spark, folder, priority=True)
    parts = []
    for w in ("left", "right"):
        s = _side(run, w)
        parts.append(s.survivors.select(F.lit(w).alias("side"), q(s.order_col).alias("row_no"),
                                        q(s.main_id).alias("main_id")))
    return parts[0].unionByName(parts[1])


def self_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Supervisor IDs resolved to the supervisor's mail address among the remaining rows."""
    run = staff_run(spark, folder)
    return run.left.slim.select("row_pos", "id", "supervisor_id")


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """IDs that carry two or more distinct mail addresses among the distinct legacy rows."""
    run = staff_run(spark, folder)
    out = _lookup_conflicts(run.left.recoded, "id", "mail_address")
    return out.select(F.col("key").alias("id"), F.col("values").cast("long").alias("mail_values"))


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Supervisor references the self-lookup cannot resolve, and why."""
    run = staff_run(spark, folder)
    kept = run.left.kept
    refs = kept.where(F.col("supervisor_id") != "").select("row_pos", "id", "supervisor_id")
    misses = refs.join(dealt_anew(kept.select(F.col("id").alias("supervisor_id"))), "supervisor_id", "left_anti")
    aside = (run.left.missing.select("id").unionByName(run.left.duplicates.select("id"))
             .distinct().select(F.col("id").alias("_aside_id")))
    out = misses.join(dealt_anew(aside), F.col("supervisor_id") == F.col("_aside_id"), "left")
    reason = F.when(F.col("_aside_id").isNotNull(), "set_aside").otherwise("absent")
    return out.select("row_pos", "id", "supervisor_id", reason.alias("reason"))


def unrecoded_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of recoded fields that no recode rule of their side covers, with the distinct rows holding them."""
    run = staff_run(spark, folder)
    rules = scanned_rules(spark, folder, run.spec)
    fields = [(r["side"], r["field"]) for r in rules.select("side", "field").distinct().collect()]
    parts = []
    for side, field in sorted(fields):
        rows = _side(run, side).distinct
        counts = rows.groupBy(q(field).alias("value")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
        srcs = rules.where((F.col("side") == side) & (F.col("field") == field)).select(F.col("src").alias("value"))
        parts.append(counts.join(srcs, "value", "left_anti")
                     .select(F.lit(side).alias("side"), F.lit(field).alias("field"), "value", "rows"))
    out = spark.createDataFrame([], "side string, field string, value string, rows long")
    for p in parts:
        out = out.unionByName(p)
    return out


def recode_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The recode rules in force: one per side, field and source value."""
    spec = staff_spec(read_mapping(spark, folder))
    return scanned_rules(spark, folder, spec).select("side", "field", "src", "dest")


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each mapping row with whether both prepared sides carry its columns."""
    return staff_run(spark, folder).mapping_coverage(spark)


def virtual_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The mapping resolved into column names per side."""
    spec = staff_spec(read_mapping(spark, folder))
    rows = [(f.pos, ln, rn, spec.norm((f.type or "").strip())) for f, ln, rn in resolve_mapping(spec)]
    return spark.createDataFrame(rows, "pos int, left_field string, right_field string, type string")


# ----- linking -------------------------------------------------------------

def null_pivots(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).null_pivots


def duplicate_pivots(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).duplicate_pivots.withColumn("key_rows", F.col("key_rows").cast("long"))


def first_per_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).first_per_pivot


def pivot_match(spark: SparkSession, folder: str) -> DataFrame:
    """One-to-one pairs on the mail address pivot alone."""
    run = staff_run(spark, folder)
    p = STAFF_PIVOTS[1]
    lf = L.first_per_key(run.keys("left", p), run.spec.null_tokens)
    rf = L.first_per_key(run.keys("right", p), run.spec.null_tokens)
    return L.pivot_match(lf, rf, p.name)


def multi_pivot_match(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).multi_matches.select("matching_source", "key_value", "left_id", "right_id")


def crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).crosswalk.select("left_id", "right_id", "id_key", "matching_source")


def pair_key(spark: SparkSession, folder: str) -> DataFrame:
    return L.pair_key_collisions(staff_run(spark, folder).crosswalk)


def ambiguous_matches(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).ambiguous_pairs.select(
        "left_id", "right_id", "id_key", "matching_source", "left_ambiguous", "right_ambiguous")


def ambiguous_report(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).ambiguous


def attach_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    run = staff_run(spark, folder)
    parts = []
    for w in ("left", "right"):
        s = _side(run, w)
        parts.append(run.attach(w).select(F.lit(w).alias("side"), q(s.order_col).alias("row_no"),
                                          q(s.main_id).alias("main_id"), "id_key", "matching_source"))
    return parts[0].unionByName(parts[1])


def final_match(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).final_match


def unmatched_records(spark: SparkSession, folder: str) -> DataFrame:
    run = staff_run(spark, folder)
    parts = []
    for w in ("left", "right"):
        s = _side(run, w)
        parts.append(run.unmatched(w).select(F.lit(w).alias("side"), q(s.order_col).alias("row_no"),
                                             q(s.main_id).alias("main_id")))
    return parts[0].unionByName(parts[1])


def record_disposition(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).record_disposition


def _side_ids(run: Reconciliation, which: str) -> DataFrame:
    s = _side(run, which)
    return s.slim.select(q(s.main_id).alias("id"))


def external_crosswalk_match(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the kept crosswalk that link remaining rows one-to-one."""
    run = staff_run(spark, folder)
    links = L.earliest_links(read_table(spark, folder, "prior_links"), run.spec.case_sensitive)
    return L.external_crosswalk_match(links, _side_ids(run, "left"), _side_ids(run, "right"))


def crosswalk_gaps(spark: SparkSession, folder: str) -> DataFrame:
    run = staff_run(spark, folder)
    links = L.clean_links(read_table(spark, folder, "prior_links"), run.spec.case_sensitive)
    links = links.select("left_id", "right_id").distinct()
    return L.crosswalk_gaps(links, _side_ids(run, "left"), _side_ids(run, "right"))


def link_drift(spark: SparkSession, folder: str) -> DataFrame:
    run = staff_run(spark, folder)
    earlier = L.clean_links(read_table(spark, folder, "prior_links"), run.spec.case_sensitive)
    return L.link_drift(earlier, run.crosswalk)


def partner_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per left ID, every right ID it was linked to in the kept links and in this run's crosswalk."""
    run = staff_run(spark, folder)
    earlier = L.clean_links(read_table(spark, folder, "prior_links"), run.spec.case_sensitive)
    return L.partner_history(earlier, run.crosswalk)


def pair_key_collisions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Only the crosswalk pairs whose display key is shared, for review of IDs holding '-'."""
    return L.shared_pair_keys(staff_run(spark, folder).crosswalk)


# ----- comparison ----------------------------------------------------------

def compare_fields(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).compare_flags


def cell_differences(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).differences


def field_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).metrics.select("field", "right_field", "compared", "matched", "ratio")


def ratio_bands(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).metrics.select("field", "ratio", "band")


def reconcile_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Per mapped field, how often the two systems agree over the final pairs; all other report tables are written beside it."""
    _, written = write_run(spark, staff_run(spark, folder), new_run_dir(spark, "reconcile"))
    return spark.read.parquet(f"{written}/metrics")


def simple_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The same measure with sides prepared in simple mode (no derived, merged or looked-up fields)."""
    return staff_run(spark, folder, simple=True).metrics


def pivot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).pivot_metrics.select("pivot", "field", "right_field", "compared", "matched", "ratio")


def grouped_field_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Field agreement per recoded legacy status."""
    m = staff_run(spark, folder).grouped_metrics("status")
    return m.select("status", "field", "compared", "matched", "ratio")


def field_metrics_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Field agreement per snapshot tag of the legacy export file each final pair came from.

    A pair counts under the file of the legacy row kept for it (the earliest
    copy when exact copies were collapsed); files without a date tag group
    under a blank tag.  The tag is looked up by input position, which is
    unique in the legacy table.  Only that position and which fields agree are
    shuffled for it, not the pair's values.
    """
    run = staff_run(spark, folder)
    tags = read_table(spark, folder, LEFT_TABLE).select(
        F.col(run.left.order_col).alias("_tag_row"), file_snapshot_tag(F.col("source_file")).alias("snapshot"))
    cells = C.equal_cells(run.final_wide, run.fields, ("left_row",), run.left_prefix, run.right_prefix)
    m = C.cell_metrics(cells.join(tags, F.col("left_row") == F.col("_tag_row"), "inner"), run.fields, ("snapshot",))
    return m.select("snapshot", "field", "right_field", "compared", "matched", "ratio")


def difference_patterns(spark: SparkSession, folder: str) -> DataFrame:
    d = C.difference_patterns(staff_run(spark, folder).differences)
    return d.withColumn("pairs", F.col("pairs").cast("long"))


def side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).pivot_matches


def pivot_profile(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).pivot_profile


def approx_pivot_profile(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).approx_pivot_profile()


def recap(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).recap


def matches_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return staff_run(spark, folder).matches_by_source


def ambiguous_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Ambiguous crosswalk pairs grouped into connected clusters of IDs."""
    from ledgerlink.operators.clusters import pair_clusters
    run = staff_run(spark, folder)
    return pair_clusters(run.ambiguous_pairs.select("left_id", "right_id"))
