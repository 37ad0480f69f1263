"""Linking: join keys, pivot matches, the ID crosswalk and ambiguity.

Linking works on narrow ``(key, position, main ID)`` projections of the
prepared sides; wide rows are joined once, through the crosswalk, at the end.

Scale notes:

* "first row per key" is ``min(struct(position, id))`` in a ``groupBy``, so the
  aggregation is partial before the shuffle and a placeholder key held by a
  large share of the rows (such as ``unknown``) costs one row per task;
* after that each side has one row per key value, so the pivot join cannot
  multiply rows or skew;
* a main ID is in at most one row per side after preparation, so a crosswalk
  ID is in at most one pair per pivot and the ambiguity windows are bounded
  by the number of pivots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.text import normalize_text, pair_key
from ledgerlink.operators.prepare import dealt_anew, q
from ledgerlink.spec import Pivot


def null_key(key: Column, null_tokens: Sequence[str] = ("", "nan")) -> Column:
    """True when a join key is blank or one of the null tokens."""
    return key.isNull() | key.isin(list(null_tokens))


def pivot_keys(rows: DataFrame, key_col: str, order_col: str, id_col: str) -> DataFrame:
    """The narrow projection linking works on: key_value, row_no, main_id."""
    return rows.select(q(key_col).alias("key_value"), q(order_col).alias("row_no"), q(id_col).alias("main_id"))


def null_pivots(keys: DataFrame, null_tokens: Sequence[str] = ("", "nan")) -> DataFrame:
    """Rows whose key is blank or a null token; they take no part in this key's matching."""
    return keys.where(null_key(F.col("key_value"), null_tokens))


def valid_keys(keys: DataFrame, null_tokens: Sequence[str] = ("", "nan")) -> DataFrame:
    return keys.where(~null_key(F.col("key_value"), null_tokens))


def key_counts(keys: DataFrame) -> DataFrame:
    """Rows per key value (partial aggregation before the shuffle)."""
    return keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("key_rows"))


def duplicate_pivots(keys: DataFrame, null_tokens: Sequence[str] = ("", "nan")) -> DataFrame:
    """All rows sharing a non-null key value, the one kept included, with the row count of that value."""
    valid = valid_keys(keys, null_tokens)
    dup = key_counts(valid).where(F.col("key_rows") > 1)
    return valid.join(dealt_anew(dup), "key_value", "inner").select("row_no", "main_id", "key_value", "key_rows")


def first_per_key(keys: DataFrame, null_tokens: Sequence[str] = ("", "nan")) -> DataFrame:
    """The least-position row of each non-null key value: key_value, row_no, main_id.

    The choice depends only on the position column, never on physical order.
    """
    first = (valid_keys(keys, null_tokens)
             .groupBy("key_value")
             .agg(F.min(F.struct("row_no", "main_id")).alias("_first")))
    return first.select("key_value", F.col("_first.row_no").alias("row_no"), F.col("_first.main_id").alias("main_id"))


def pivot_match(left_first: DataFrame, right_first: DataFrame, label: str) -> DataFrame:
    """One-to-one pairs on a key: each side already holds one row per key value."""
    l = left_first.select("key_value", F.col("main_id").alias("left_id"))
    r = right_first.select("key_value", F.col("main_id").alias("right_id"))
    return l.join(r, "key_value", "inner").select("key_value", "left_id", "right_id", F.lit(label).alias("matching_source"))


def multi_pivot_match(left: DataFrame, right: DataFrame, pivots: Sequence[Pivot], left_order: str, left_id: str,
                      right_order: str, right_id: str, null_tokens: Sequence[str] = ("", "nan")) -> DataFrame:
    """Pairs of every pivot over the full prepared sides, with the pivot's rank.

    A row matched by one pivot stays eligible for the next, so each pivot is an
    independent join and the plan order is free; ``rank`` keeps the order.
    """
    parts = []
    for rank, p in enumerate(pivots):
        lf = first_per_key(pivot_keys(left, p.left, left_order, left_id), null_tokens)
        rf = first_per_key(pivot_keys(right, p.right, right_order, right_id), null_tokens)
        parts.append(pivot_match(lf, rf, p.name).withColumn("rank", F.lit(rank)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crosswalk(matches: DataFrame) -> DataFrame:
    """One row per distinct (left_id, right_id), labelled by the earliest pivot that found it."""
    best = matches.groupBy("left_id", "right_id").agg(F.min(F.struct("rank", "matching_source")).alias("_b"))
    return best.select("left_id", "right_id", pair_key(F.col("left_id"), F.col("right_id")).alias("id_key"),
                       F.col("_b.matching_source").alias("matching_source"), F.col("_b.rank").alias("rank"))


def flag_ambiguous(cw: DataFrame) -> DataFrame:
    """Add left_ambiguous / right_ambiguous: the ID is also in another pair.

    Each ID is in at most one pair per pivot, so these windows are small.
    """
    wl = Window.partitionBy("left_id")
    wr = Window.partitionBy("right_id")
    return (cw.withColumn("left_ambiguous", F.count(F.lit(1)).over(wl) > 1)
              .withColumn("right_ambiguous", F.count(F.lit(1)).over(wr) > 1))


def ambiguous_matches(cw: DataFrame) -> DataFrame:
    flagged = flag_ambiguous(cw)
    return flagged.where(F.col("left_ambiguous") | F.col("right_ambiguous"))


def final_pairs(cw: DataFrame) -> DataFrame:
    """Crosswalk pairs that are not ambiguous: a one-to-one subset."""
    flagged = flag_ambiguous(cw)
    return flagged.where(~F.col("left_ambiguous") & ~F.col("right_ambiguous")).drop("left_ambiguous", "right_ambiguous")


def pair_key_collisions(cw: DataFrame) -> DataFrame:
    """Each pair with its display key and whether another pair shares that key."""
    shared = cw.groupBy("id_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return cw.join(dealt_anew(shared), "id_key", "left").select("left_id", "right_id", "id_key", F.col("_n").isNotNull().alias("collides"))


def attach_crosswalk(rows: DataFrame, cw: DataFrame, id_col: str, cw_id: str) -> DataFrame:
    """Every row with the pairs holding its main ID; no pair gives blanks, two pairs give two rows."""
    links = cw.select(F.col(cw_id).alias("_cw_id"), "id_key", "matching_source")
    out = rows.join(links, q(id_col) == F.col("_cw_id"), "left").drop("_cw_id")
    return out.withColumn("id_key", F.coalesce("id_key", F.lit(""))).withColumn(
        "matching_source", F.coalesce("matching_source", F.lit("")))


def unmatched(rows: DataFrame, cw: DataFrame, id_col: str, cw_id: str) -> DataFrame:
    """Rows whose main ID is in no crosswalk pair."""
    return rows.join(cw.select(F.col(cw_id).alias("_cw_id")).distinct(), q(id_col) == F.col("_cw_id"), "left_anti")


def clean_links(links: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """A supplied crosswalk with IDs stripped (and lowercased); blank or null IDs dropped."""
    out = (links.withColumn("left_id", normalize_text(F.col("left_id"), case_sensitive))
                .withColumn("right_id", normalize_text(F.col("right_id"), case_sensitive)))
    return out.where((F.col("left_id") != "") & (F.col("right_id") != ""))


def earliest_links(links: DataFrame, case_sensitive: bool = False, carry: Sequence[str] = ("matching_source",)) -> DataFrame:
    """One row per supplied pair, from its earliest ``linked_at`` (ties: least ``link_id``)."""
    cleaned = clean_links(links, case_sensitive)
    best = cleaned.groupBy("left_id", "right_id").agg(
        F.min(F.struct(F.col("linked_at").isNull().alias("_nl"), "linked_at", "link_id", *carry)).alias("_e"))
    return best.select("left_id", "right_id", *[F.col(f"_e.{c}").alias(c) for c in ("linked_at", "link_id", *carry)])


def external_crosswalk_match(links: DataFrame, left_ids: DataFrame, right_ids: DataFrame) -> DataFrame:
    """Link the sides through a supplied crosswalk, keeping only one-to-one pairs.

    ``links`` holds one row per pair (see ``earliest_links``); ``left_ids`` and
    ``right_ids`` hold the main IDs of the remaining rows as column ``id``.
    """
    kept = (links.join(dealt_anew(left_ids.select(F.col("id").alias("left_id"))), "left_id", "left_semi")
                 .join(dealt_anew(right_ids.select(F.col("id").alias("right_id"))), "right_id", "left_semi"))
    one = F.count(F.lit(1)) == 1
    by_left = kept.groupBy("left_id").agg(one.alias("_one"), F.min(F.struct("right_id", "matching_source")).alias("_p")).where("_one")
    by_right = kept.groupBy("right_id").agg(one.alias("_one")).where("_one").select("right_id")
    out = by_left.select("left_id", "_p.*").join(dealt_anew(by_right), "right_id", "left_semi")
    return out.select("left_id", "right_id", pair_key(F.col("left_id"), F.col("right_id")).alias("id_key"),
                      "matching_source")


def crosswalk_gaps(links: DataFrame, left_ids: DataFrame, right_ids: DataFrame) -> DataFrame:
    """Per side, IDs the supplied crosswalk lacks and IDs whose linked partner is missing.

    ``links`` holds cleaned distinct (left_id, right_id) pairs; the ID frames
    hold column ``id``.
    """
    parts = []
    for side, ids, own, other, other_ids in (("left", left_ids, "left_id", "right_id", right_ids),
                                             ("right", right_ids, "right_id", "left_id", left_ids)):
        link_ids = links.select(F.col(own).alias("id")).distinct()
        absent = ids.join(link_ids, "id", "left_anti").select(F.lit(side).alias("side"), F.col("id").alias("main_id"),
                                                              F.lit("absent").alias("gap"))
        dangling = (links.join(other_ids.select(F.col("id").alias(other)), other, "left_anti")
                         .select(F.col(own).alias("id")).distinct()
                         .join(ids, "id", "left_semi")
                         .select(F.lit(side).alias("side"), F.col("id").alias("main_id"),
                                 F.lit("partner_absent").alias("gap")))
        parts += [absent, dangling]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_links(earlier: DataFrame, current: DataFrame, run_tag: str = "current") -> DataFrame:
    """Current crosswalk pairs that the earlier links lack, tagged with the run."""
    return (current.join(earlier.select("left_id", "right_id"), ["left_id", "right_id"], "left_anti")
                   .select("left_id", "right_id", "matching_source",
                           F.lit(None).cast("timestamp").alias("linked_at"), F.lit(run_tag).alias("run_tag")))


def append_links(earlier: DataFrame, current: DataFrame, run_tag: str = "current") -> DataFrame:
    """Earlier links plus the current pairs they lack; the earlier row wins per ID pair.

    ``earlier`` has one row per pair with ``matching_source, linked_at,
    run_tag``; ``current`` is a crosswalk.  Applying it again to its own output
    adds nothing.
    """
    cols = ["left_id", "right_id", "matching_source", "linked_at", "run_tag"]
    return earlier.select(*cols).unionByName(new_links(earlier, current, run_tag).select(*cols))


def link_drift(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Pairs kept, new and dropped between earlier links and the current crosswalk.

    ``partner_changed`` is true when the pair's left ID has a pair with a
    different right ID in the other set.
    """
    e = earlier.select("left_id", "right_id").distinct().withColumn("_in_e", F.lit(1))
    c = current.select("left_id", "right_id").distinct().withColumn("_in_c", F.lit(1))
    both = e.join(c, ["left_id", "right_id"], "full_outer").fillna(0, ["_in_e", "_in_c"])
    per_left = both.groupBy("left_id").agg(F.sum("_in_e").alias("_n_e"), F.sum("_in_c").alias("_n_c"))
    out = both.join(dealt_anew(per_left), "left_id", "inner")
    changed = (((F.col("_in_c") == 1) & ((F.col("_n_e") - F.col("_in_e")) > 0))
               | ((F.col("_in_e") == 1) & ((F.col("_n_c") - F.col("_in_c")) > 0)))
    status = (F.when((F.col("_in_e") == 1) & (F.col("_in_c") == 1), "kept")
               .when(F.col("_in_c") == 1, "new").otherwise("dropped"))
    return out.select("left_id", "right_id", status.alias("status"), changed.alias("partner_changed"))


def partner_history(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Every right ID each left ID was linked to, in earlier runs or this one.

    One row per (left_id, right_id) seen anywhere, with the number of earlier
    runs that held the pair, the first and last of their run tags (null when
    only this run found it), whether this run holds it, and how many
    different right IDs the left ID has had in total.  Per-left counts are a
    ``groupBy`` with partial aggregation joined back, not a window, so a left
    ID with very many links is combined before the shuffle.
    """
    e = earlier.groupBy("left_id", "right_id").agg(
        F.count_distinct("run_tag").alias("earlier_runs"),
        F.min("run_tag").alias("first_run_tag"), F.max("run_tag").alias("last_run_tag"))
    c = current.select("left_id", "right_id").distinct().withColumn("in_current_run", F.lit(True))
    both = e.join(c, ["left_id", "right_id"], "full_outer")
    partners = both.groupBy("left_id").agg(F.count(F.lit(1)).alias("partners"))
    out = both.join(dealt_anew(partners), "left_id", "inner")
    return out.select("left_id", "right_id",
                      F.coalesce("earlier_runs", F.lit(0)).cast("long").alias("earlier_runs"),
                      F.col("first_run_tag").cast("string").alias("first_run_tag"),
                      F.col("last_run_tag").cast("string").alias("last_run_tag"),
                      F.coalesce("in_current_run", F.lit(False)).alias("in_current_run"),
                      F.col("partners").cast("long").alias("partners"))


def shared_pair_keys(cw: DataFrame) -> DataFrame:
    """The crosswalk pairs whose display key another pair also has, with the number sharing it.

    Display keys join the two IDs with '-', so IDs that contain '-' can give
    two different pairs one key.  The count per key is a ``groupBy`` joined
    back, so a key shared by very many pairs is combined before the shuffle.
    """
    shared = cw.groupBy("id_key").agg(F.count(F.lit(1)).alias("pairs_sharing")).where(F.col("pairs_sharing") > 1)
    out = cw.join(dealt_anew(shared), "id_key", "inner")
    return out.select("id_key", "left_id", "right_id", "matching_source",
                      F.col("pairs_sharing").cast("long").alias("pairs_sharing"))
