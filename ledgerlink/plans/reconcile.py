"""The end-to-end reconciliation of two tables, as lazy report tables.

``reconcile`` prepares both sides, links them on the ordered pivots, builds
the crosswalk and exposes every report table as a property.  Nothing runs
until a table is written or collected.  ``materialize()`` stores what most
tables reuse, and ``write_run`` writes all of them as one new version of a run folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.operators import compare as C
from ledgerlink.operators import link as L
from ledgerlink.operators.prepare import ID_ROWS, PreparedSide, prepare_side, q
from ledgerlink.session import PARQUET_OPTIONS, stage_packed as stage
from ledgerlink.sources.sinks import write_tables
from ledgerlink.sources.versions import new_folder, switch_to
from ledgerlink.spec import JobSpec, compared_fields, resolve_mapping


RECAP_METRICS = ("raw_rows", "distinct_rows", "missing_id_rows", "duplicate_id_rows", "remaining_rows",
                 "matched_rows", "ambiguous_rows", "unmatched_rows", "ambiguous_pairs")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pivots_found(matches: DataFrame) -> DataFrame:
    """Each pair of IDs once, with the pivots and keys that found it as ``_found``."""
    return matches.groupBy("left_id", "right_id").agg(F.collect_list(F.struct("matching_source", "key_value")).alias("_found"))


@dataclass
class Reconciliation:
    spec: JobSpec
    left_raw: DataFrame
    right_raw: DataFrame
    left: PreparedSide
    right: PreparedSide
    left_recode: DataFrame | None = None
    right_recode: DataFrame | None = None
    staged: bool = True

    # ----- mapping -------------------------------------------------------
    @cached_property
    def fields(self):
        return compared_fields(self.spec, self.left.columns, self.right.columns)

    @property
    def left_prefix(self) -> str:
        return self.spec.left.prefix or "src_"

    @property
    def right_prefix(self) -> str:
        return self.spec.right.prefix or "dest_"

    def mapping_coverage(self, spark) -> DataFrame:
        """Each mapping row with whether its columns exist on the prepared sides."""
        lset, rset = set(self.left.columns), set(self.right.columns)
        from ledgerlink.spec import column_name
        rows = []
        for f, ln, rn in resolve_mapping(self.spec):
            lp, rp = column_name(ln) in lset, column_name(rn) in rset
            rows.append((f.pos, ln, rn, lp, rp, lp and rp))
        return spark.createDataFrame(rows, "pos int, left_field string, right_field string, left_present boolean, "
                                           "right_present boolean, compared boolean")

    # ----- linking -------------------------------------------------------
    def keys(self, which: str, pivot) -> DataFrame:
        side = self.left if which == "left" else self.right
        col = self.spec.column(pivot.left if which == "left" else pivot.right)
        return L.pivot_keys(side.slim, col, side.order_col, side.main_id)

    @cached_property
    def multi_matches(self) -> DataFrame:
        """Pairs of each pivot, ambiguity not removed: matching_source, key_value, left_id, right_id, rank."""
        return L.multi_pivot_match(
            self.left.slim, self.right.slim,
            [type(p)(self.spec.column(p.left), self.spec.column(p.right), p.name) for p in self.spec.pivots],
            self.left.order_col, self.left.main_id, self.right.order_col, self.right.main_id, self.spec.null_tokens)

    @cached_property
    def crosswalk(self) -> DataFrame:
        cw = L.crosswalk(self.multi_matches)
        return self.left._stage(cw) if self.staged else cw

    @cached_property
    def crosswalk_flagged(self) -> DataFrame:
        return L.flag_ambiguous(self.crosswalk)

    @property
    def ambiguous_pairs(self) -> DataFrame:
        return self.crosswalk_flagged.where(F.col("left_ambiguous") | F.col("right_ambiguous"))

    @property
    def final_pairs(self) -> DataFrame:
        return (self.crosswalk_flagged.where(~F.col("left_ambiguous") & ~F.col("right_ambiguous"))
                    .drop("left_ambiguous", "right_ambiguous"))

    # ----- wide pair tables ---------------------------------------------
    def pair_values(self, pairs: DataFrame, keep, rows: bool = False) -> DataFrame:
        """Pairs with the compared values of both sides, and with ``rows`` both positions."""
        names = [(f, *C.side_names(f, self.left_prefix, self.right_prefix)) for f in self.fields]
        pairs, right = self.right.to_pair(pairs, "right_id", [n for f, _, n in names if f.right_col == self.right.looked_up])
        pairs, left = self.left.to_pair(pairs, "left_id", [n for f, n, _ in names if f.left_col == self.left.looked_up])
        return C.pair_rows(pairs, left, right, self.fields, self.left.main_id, self.right.main_id,
                           [*keep, *(["left_row", "right_row"] if rows else [])], self.left_prefix, self.right_prefix,
                           self.left.order_col, self.right.order_col)

    @cached_property
    def final_wide(self) -> DataFrame:
        """Final pairs with left_id, right_id, id_key, matching_source, left_row, right_row and both values."""
        return self.pair_values(self.final_pairs, ["left_id", "right_id", "id_key", "matching_source"], rows=True)

    @property
    def matches(self) -> DataFrame:
        """The final match table: id_key, matching_source and interleaved values."""
        names = [c for f in self.fields for c in C.side_names(f, self.left_prefix, self.right_prefix)]
        return self.final_wide.select("id_key", "matching_source", *[q(c) for c in names])

    @property
    def final_match(self) -> DataFrame:
        return self.final_wide.select("left_id", "right_id", "id_key", "matching_source", "left_row", "right_row")

    @property
    def pivot_matches(self) -> DataFrame:
        """Per pivot, its pairs side by side (ambiguity not removed)."""
        return self.pivot_wide

    @cached_property
    def pivot_wide(self) -> DataFrame:
        """The pairs of each pivot with both values.  A pair that several pivots found is put together once."""
        return self._per_pivot(self.pair_values(pivots_found(self.multi_matches), ["_found"]))

    def _per_pivot(self, wide: DataFrame) -> DataFrame:
        values = [q(c) for f in self.fields for c in C.side_names(f, self.left_prefix, self.right_prefix)]
        return wide.select(F.inline("_found"), *values)

    @property
    def ambiguous(self) -> DataFrame:
        """Ambiguous pairs once each, side by side, sorted by pair key."""
        return self.ambiguous_wide.orderBy("id_key")

    @cached_property
    def ambiguous_wide(self) -> DataFrame:
        return self.pair_values(self.ambiguous_pairs, ["id_key", "matching_source"])

    # ----- comparison ----------------------------------------------------
    @property
    def compare_flags(self) -> DataFrame:
        return C.same_flags(self.final_wide, self.fields, ["left_id", "right_id"], self.left_prefix, self.right_prefix)

    @property
    def differences(self) -> DataFrame:
        return C.cell_differences(self.final_wide, self.fields, ("left_id", "right_id"), self.left_prefix,
                                  self.right_prefix)

    @property
    def metrics(self) -> DataFrame:
        m = C.field_metrics(self.final_wide, self.fields, (), self.left_prefix, self.right_prefix)
        return C.with_band(m).select("field", "right_field", "compared", "matched", "ratio", "band")

    def grouped_metrics(self, by: str) -> DataFrame:
        """Field agreement per value of a left-side column (taken from the final pair table when compared)."""
        carried = {f.left_col: C.side_names(f, self.left_prefix, self.right_prefix)[0] for f in self.fields}
        if by in carried:
            wide, group = self.final_wide, carried[by]
        else:
            left = self.left.rows.select(q(self.left.main_id).alias("_g_id"), q(by).alias(f"_g_{by}"))
            wide, group = self.final_wide.join(left, F.col("left_id") == F.col("_g_id"), "inner"), f"_g_{by}"
        m = C.field_metrics(wide, self.fields, (group,), self.left_prefix, self.right_prefix)
        return m.withColumnRenamed(group, by)

    @property
    def pivot_metrics(self) -> DataFrame:
        wide = self.pivot_wide
        m = C.field_metrics(wide, self.fields, ("matching_source",), self.left_prefix, self.right_prefix)
        # A pivot that found no pair still has a row per field.
        rows = [(p.name, f.pos, f.field, f.right_field) for p in self.spec.pivots for f in self.fields]
        every = wide.sparkSession.createDataFrame(rows, "pivot string, pos int, field string, right_field string")
        found = m.select(F.col("matching_source").alias("pivot"), "pos", "compared", "matched", "ratio")
        return every.join(found, ["pivot", "pos"], "left").select(
            "pivot", "pos", "field", "right_field", F.coalesce("compared", F.lit(0)).cast("long").alias("compared"),
            F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), "ratio")

    # ----- per-pivot profile ---------------------------------------------
    def pivot_side_keys(self):
        for p in self.spec.pivots:
            for which in ("left", "right"):
                yield p, which, self.keys(which, p)

    @property
    def null_pivots(self) -> DataFrame:
        parts = [L.null_pivots(k, self.spec.null_tokens).select(F.lit(p.name).alias("pivot"), F.lit(w).alias("side"),
                                                                 "row_no", "main_id")
                 for p, w, k in self.pivot_side_keys()]
        return _union_all(parts)

    @property
    def duplicate_pivots(self) -> DataFrame:
        parts = [L.duplicate_pivots(k, self.spec.null_tokens).select(F.lit(p.name).alias("pivot"),
                                                                      F.lit(w).alias("side"), "row_no", "main_id",
                                                                      "key_value", "key_rows")
                 for p, w, k in self.pivot_side_keys()]
        return _union_all(parts)

    @property
    def first_per_pivot(self) -> DataFrame:
        parts = [L.first_per_key(k, self.spec.null_tokens).select(F.lit(p.name).alias("pivot"), F.lit(w).alias("side"),
                                                                   "key_value", "row_no", "main_id")
                 for p, w, k in self.pivot_side_keys()]
        return _union_all(parts)

    @property
    def pivot_profile(self) -> DataFrame:
        matches = (self.multi_matches.groupBy(F.col("matching_source").alias("pivot"))
                       .agg(F.count(F.lit(1)).cast("long").alias("matches")))
        parts = [C.key_profile(k, self.spec.null_tokens).select(F.lit(p.name).alias("pivot"), F.lit(w).alias("side"), "*")
                 for p, w, k in self.pivot_side_keys()]
        prof = _union_all(parts)
        return (prof.join(matches, "pivot", "left")
                    .select("pivot", "side", "initial_rows", "null_keys", "duplicate_rows", "distinct_keys",
                            F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))

    def approx_pivot_profile(self, rsd: float = 0.01) -> DataFrame:
        parts = [C.approx_key_profile(k, self.spec.null_tokens, rsd).select(F.lit(p.name).alias("pivot"),
                                                                             F.lit(w).alias("side"), "*")
                 for p, w, k in self.pivot_side_keys()]
        return _union_all(parts)

    # ----- dispositions --------------------------------------------------
    def id_status(self, which: str) -> DataFrame:
        """Per crosswalk ID of one side: whether it is in an ambiguous pair."""
        cw_id = "left_id" if which == "left" else "right_id"
        amb = F.col("left_ambiguous") | F.col("right_ambiguous")
        return self.crosswalk_flagged.groupBy(F.col(cw_id).alias("_s_id")).agg(F.max(amb).alias("_s_amb"))

    def disposition(self, which: str) -> DataFrame:
        """Every distinct row of one side with its status: missing_id, duplicate_id, matched, ambiguous, unmatched."""
        side = self.left if which == "left" else self.right
        o, i = side.order_col, side.main_id
        missing = side.missing.select(q(o).alias("row_no"), q(i).alias("main_id"), F.lit("missing_id").alias("status"))
        dups = side.duplicates.select(q(o).alias("row_no"), q(i).alias("main_id"), F.lit("duplicate_id").alias("status"))
        rem = side.slim.select(q(o).alias("row_no"), q(i).alias("main_id"))
        st = rem.join(self.id_status(which), F.col("main_id") == F.col("_s_id"), "left")
        status = (F.when(F.col("_s_id").isNull(), "unmatched").when(F.col("_s_amb"), "ambiguous").otherwise("matched"))
        rem = st.select("row_no", "main_id", status.alias("status"))
        return missing.unionByName(dups).unionByName(rem)

    @property
    def record_disposition(self) -> DataFrame:
        statuses = ["missing_id", "duplicate_id", "matched", "ambiguous", "unmatched"]
        parts = []
        for which in ("left", "right"):
            d = self.disposition(which)
            agg = d.agg(*[F.count_if(F.col("status") == s).cast("long").alias(s) for s in statuses])
            parts.append(agg.select(F.lit(which).alias("side"),
                                    F.inline(F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("rows"))
                                                       for s in statuses]))))
        return _union_all(parts)

    @property
    def recap(self) -> DataFrame:
        """Per metric, the left and right counts of the run.

        Each count is a small aggregate emitted as long rows (side, metric,
        value); one final ``groupBy(metric)`` puts the sides next to each other.
        """
        statuses = (("missing_id", "missing_id_rows"), ("duplicate_id", "duplicate_id_rows"),
                    ("matched", "matched_rows"), ("ambiguous", "ambiguous_rows"), ("unmatched", "unmatched_rows"))
        parts = []
        n_amb = self.ambiguous_pairs.agg(F.count(F.lit(1)).cast("long").alias("v"))
        for which in ("left", "right"):
            raw = self.left_raw if which == "left" else self.right_raw
            parts.append(raw.agg(F.count(F.lit(1)).cast("long").alias("v"))
                            .select(F.lit(which).alias("side"), F.lit("raw_rows").alias("metric"), "v"))
            st = self.disposition(which).agg(
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                F.count_if(F.col("status").isin("matched", "ambiguous", "unmatched")).cast("long").alias("remaining_rows"),
                *[F.count_if(F.col("status") == s).cast("long").alias(n) for s, n in statuses])
            names = ["distinct_rows", "remaining_rows", *[n for _, n in statuses]]
            parts.append(st.select(F.lit(which).alias("side"),
                                   F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("v"))
                                                      for n in names]))))
            parts.append(n_amb.select(F.lit(which).alias("side"), F.lit("ambiguous_pairs").alias("metric"), "v"))
        long = _union_all(parts)
        wide = long.groupBy("metric").agg(
            F.sum(F.when(F.col("side") == "left", F.col("v"))).cast("long").alias("left_count"),
            F.sum(F.when(F.col("side") == "right", F.col("v"))).cast("long").alias("right_count"))
        order = F.array_position(F.array(*[F.lit(m) for m in RECAP_METRICS]), F.col("metric"))
        return wide.orderBy(order).select("metric", "left_count", "right_count")

    @property
    def matches_by_source(self) -> DataFrame:
        labels = self.multi_matches.sparkSession.createDataFrame([(p.name,) for p in self.spec.pivots],
                                                                 "matching_source string")
        counts = self.final_pairs.groupBy("matching_source").agg(F.count(F.lit(1)).cast("long").alias("pairs"))
        return labels.join(counts, "matching_source", "left").select(
            "matching_source", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"))

    # ----- side tables ---------------------------------------------------
    def unmatched(self, which: str) -> DataFrame:
        side = self.left if which == "left" else self.right
        cw_id = "left_id" if which == "left" else "right_id"
        return L.unmatched(side.rows, self.crosswalk, side.main_id, cw_id) if side.unlinked is None else side.unlinked

    def attach(self, which: str) -> DataFrame:
        side = self.left if which == "left" else self.right
        cw_id = "left_id" if which == "left" else "right_id"
        return L.attach_crosswalk(side.rows, self.crosswalk, side.main_id, cw_id)

    # ----- whole run -----------------------------------------------------
    def report_tables(self, spark) -> dict[str, DataFrame]:
        """Every report table by name, each with a stable schema even when empty."""
        return {
            "matches": self.matches,
            "metrics": self.metrics,
            "differences": self.differences,
            "crosswalk": self.crosswalk.drop("rank"),
            "pivot_matches": self.pivot_matches,
            "pivot_metrics": self.pivot_metrics.select("pivot", "field", "right_field", "compared", "matched", "ratio"),
            "pivot_profile": self.pivot_profile,
            "null_pivots": self.null_pivots,
            "duplicate_pivots": self.duplicate_pivots,
            "ambiguous": self.ambiguous,
            "unmatched_left": self.unmatched("left"),
            "unmatched_right": self.unmatched("right"),
            "missing_ids_left": self.left.missing,
            "missing_ids_right": self.right.missing,
            "duplicate_ids_left": self.left.duplicates.drop(ID_ROWS),
            "duplicate_ids_right": self.right.duplicates.drop(ID_ROWS),
            "recap": self.recap,
            "mapping_coverage": self.mapping_coverage(spark),
        }

    def materialize(self, spark, root: str) -> Reconciliation:
        """Write the prepared sides, the crosswalk and the wide pairs under ``root`` and continue from there.

        Each side is written once as its distinct rows with their disposition
        (missing ID, duplicate ID or remaining), which cuts the lineage: later
        tables read these datasets instead of recomputing the preparation, and
        a lost executor costs a re-read, not a rerun.
        """
        def write(name: str):
            def to(df: DataFrame) -> DataFrame:
                df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(f"{root}/{name}")
                return spark.read.schema(df.schema).parquet(f"{root}/{name}")
            return to

        matches = write("staged_multi_matches")(self.multi_matches)
        crosswalk = write("staged_crosswalk")(L.crosswalk(matches))
        left, right = (side.stored(write(f"prepared_{side.name}"), crosswalk.select(F.col(own).alias("id")))
                       for side, own in ((self.left, "left_id"), (self.right, "right_id")))
        out = Reconciliation(self.spec, self.left_raw, self.right_raw, left, right, self.left_recode, self.right_recode, False)
        out.__dict__.update(multi_matches=matches, crosswalk=crosswalk)
        # The tables of final, ambiguous and per-pivot pairs hold the same rows side by side, so these are joined once.
        found = pivots_found(matches)
        keep = ["left_id", "right_id", "id_key", "matching_source"]
        wide = write("staged_pairs")(out.pair_values(out.crosswalk_flagged.join(found, ["left_id", "right_id"]),
                                               [*keep, "left_ambiguous", "right_ambiguous", "_found"], rows=True))
        unclear = F.col("left_ambiguous") | F.col("right_ambiguous")
        values = [q(c) for f in self.fields for c in C.side_names(f, self.left_prefix, self.right_prefix)]
        out.__dict__.update(final_wide=wide.where(~unclear).select(*keep, "left_row", "right_row", *values),
                            ambiguous_wide=wide.where(unclear).select("id_key", "matching_source", *values),
                            pivot_wide=self._per_pivot(wide))
        return out


def write_run(spark, run: Reconciliation, root: str, label: str = "run", more: dict[str, DataFrame] | None = None) -> tuple[Reconciliation, str]:
    """Write every report table, and ``more``, into a new folder under ``root`` that then replaces the run before it as a whole.

    The folder's name starts with ``label``.  Returns the run, continued from the written data, and the folder.
    """
    folder = new_folder(root, label)
    run = run.materialize(spark, folder)
    write_tables(spark, {**run.report_tables(spark), **(more or {})}, folder)
    switch_to(spark, root, [folder])
    return run, folder


def write_set_aside(run: Reconciliation, root: str, sides: tuple[str, ...] = ("left", "right")) -> None:
    """Write the rows set aside for a missing or repeated main ID, a table for each reason and side under ``root``."""
    for which in sides:
        side = run.left if which == "left" else run.right
        side.missing.write.mode("overwrite").parquet(f"{root}/missing_ids_{which}")
        side.duplicates.drop(ID_ROWS).write.mode("overwrite").parquet(f"{root}/duplicate_ids_{which}")


def reconcile(left_raw: DataFrame, right_raw: DataFrame, spec: JobSpec, left_recode: DataFrame | None = None,
              right_recode: DataFrame | None = None, staged: bool = True) -> Reconciliation:
    """Prepare both sides and link them; every report table is a lazy property.

    With ``staged`` (the default) the collapsed rows and the remaining rows of
    each side and the crosswalk are checkpointed on first use, so the many
    tables built on them do not recompute the preparation.
    """
    spec.validate()
    st = stage if staged else None
    left = prepare_side(left_raw, spec, "left", left_recode, stage=st)
    right = prepare_side(right_raw, spec, "right", right_recode, stage=st)
    return Reconciliation(spec, left_raw, right_raw, left, right, left_recode, right_recode, staged)
