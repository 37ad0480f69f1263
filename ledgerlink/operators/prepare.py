"""Preparation of one side: raw rows to clean, comparable rows.

The stages run in a fixed order, because the order is part of the meaning:

1. every value becomes text (null as blank), is stripped and, unless the job
   is case-sensitive, lowercased;
2. value filters, derived columns and concatenations see those values;
3. the mapped columns are projected in mapping order (clones for fields
   mapped twice, blank virtual columns for one-sided fields);
4. date fields become ``yyyy-MM-dd`` text and rows equal on every mapped
   column collapse into one, keeping the least input position;
5. recode tables replace coded values, one hop;
6. rows with a blank main ID are set aside, then every row whose main ID
   repeats (unless a priority rule picks one survivor);
7. an optional self-lookup resolves references within the remaining rows.

Every stage is a lazy DataFrame transformation.  Grouping by the main ID is
an aggregate joined back rather than a window.  ``dealt_anew`` lets AQE split that
join, so one ID carried by a large share of the rows does not land in a single task.
Steps 6 and 7 look at few columns, so they run on those alone (``PreparedSide.slim``).
Where every input position names one row, whole rows are stored once as they are and
found again by their position; a digest then stands for the row in steps 4 and 6.
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from functools import cached_property, lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlink.functions.dates import normalize_date_columns
from ledgerlink.functions.text import concat_fields, normalize_text, to_text
from ledgerlink.spec import JobSpec, Lookup, PythonRule, SideField, SideSpec, SqlRule, resolve_side

COPIES = "_copies"
DIGEST = "_digest"
ID_ROWS = "_id_rows"
PRIORITY_HITS = "_priority_hits"
PRIORITY_HIT = "_priority_hit"
DISPOSITION = "_disposition"
LINKED = "_linked"


@lru_cache(maxsize=8192)
def q(name: str) -> Column:
    """Column by exact name; names may hold spaces, dots or '?'.

    Unresolved column references are immutable, so one object per name is
    reused: building a plan makes thousands of them, each a JVM round trip.
    """
    return F.col(f"`{name}`")


def dealt_anew(df: DataFrame) -> DataFrame:
    """The same rows, spread evenly.  For the small side of a join with a hot key.

    Rows that were just aggregated or joined by the key already lie in its
    partitions, so the join would not shuffle them again.  AQE only splits a hot key
    where both sides come from a shuffle of the join's own.
    """
    return df.hint("rebalance")


def text_columns(df: DataFrame, keep: tuple[str, ...] = (), decimals: dict[str, int] | None = None) -> DataFrame:
    """Every column except ``keep`` rendered as text, null as blank."""
    decimals = decimals or {}
    cols = []
    for f in df.schema.fields:
        if f.name in keep:
            cols.append(q(f.name))
        else:
            cols.append(to_text(q(f.name), f.dataType, decimals.get(f.name)).alias(f.name))
    return df.select(*cols)


def normalize_columns(df: DataFrame, case_sensitive: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strip (and lowercase) every string column; headers are lowercased too when case-insensitive."""
    cols = []
    for f in df.schema.fields:
        name = f.name if case_sensitive else f.name.lower()
        if f.name in keep or not isinstance(f.dataType, T.StringType):
            cols.append(q(f.name).alias(name))
        else:
            cols.append(normalize_text(q(f.name), case_sensitive).alias(name))
    return df.select(*cols)


def filter_values(df: DataFrame, filters: tuple[tuple[str, tuple[str, ...]], ...], case_sensitive: bool = False) -> DataFrame:
    """Keep rows whose value is in the list for every filtered field (fields ANDed)."""
    for name, values in filters:
        allowed = [v if case_sensitive else str(v).strip().lower() for v in values]
        df = df.where(q(name).isin(allowed))
    return df


def _python_rule_udf(rule: PythonRule):
    func = rule.func
    names = list(rule.inputs)

    @F.pandas_udf(T.StringType())
    def apply(batch: pd.DataFrame) -> pd.Series:
        values = batch.fillna("").astype(str)
        out = [func(**dict(zip(names, row))) for row in values.itertuples(index=False, name=None)]
        return pd.Series(["" if v is None else str(v) for v in out], index=batch.index, dtype=object)

    return apply


def derive_columns(df: DataFrame, rules: tuple[SqlRule | PythonRule, ...], case_sensitive: bool = False) -> DataFrame:
    """Apply ordered derivation rules; each sees the row and the results of earlier rules.

    SQL rules stay JVM-side.  Python rules run as Arrow-batched pandas UDFs over
    only the columns they declare, so column pruning still applies.
    """
    for rule in rules:
        if isinstance(rule, SqlRule):
            value = F.expr(rule.expr)
        else:
            value = _python_rule_udf(rule)(F.struct(*[q(c) for c in rule.inputs]))
        df = df.withColumn(rule.column, normalize_text(value.cast("string"), case_sensitive))
    return df


def concat_columns(df: DataFrame, concat: tuple[tuple[tuple[str, ...], str], ...]) -> DataFrame:
    for parts, output in concat:
        present = [q(p) for p in parts if p in df.columns]
        df = df.withColumn(output, concat_fields(present))
    return df


def project_mapped(df: DataFrame, fields: list[SideField], keep: tuple[str, ...] = ()) -> DataFrame:
    """The mapped columns that exist, in mapping order; absent ones are skipped silently.

    A field mapped several times is cloned (``name``, ``name_1``, ...) and a
    virtual field becomes an all-blank column.
    """
    present = set(df.columns)
    cols = [q(k) for k in keep]
    for f in fields:
        if f.virtual:
            cols.append(F.lit("").alias(f.column))
        elif f.source in present:
            cols.append(q(f.source).alias(f.column))
    return df.select(*cols)


def normalize_dates(df: DataFrame, fields: list[SideField], fmt: str, case_sensitive: bool = False) -> DataFrame:
    """Date fields as ``yyyy-MM-dd`` text, by the side's format and the fallback."""
    formats = {f.column: fmt for f in fields if f.type == "date" and not f.virtual and f.column in df.columns}
    return normalize_date_columns(df, formats)


def collapse_rows(df: DataFrame, order_col: str) -> DataFrame:
    """One row per group of rows equal on every other column, keeping the least position.

    ``_copies`` counts the input rows of each group.  Partial aggregation runs
    before the shuffle, so many exact copies of one row cost one row each.
    """
    cols = [c for c in df.columns if c != order_col]
    out = df.groupBy(*[q(c) for c in cols]).agg(F.min(q(order_col)).alias(order_col), F.count(F.lit(1)).alias(COPIES))
    return out.select(q(order_col), *[q(c) for c in cols], q(COPIES))


def row_digest(columns: list[str]) -> Column:
    """16 bytes that are equal for rows equal on all these columns only."""
    values = F.to_json(F.struct(*[q(c).alias(f"c{i}") for i, c in enumerate(columns)], F.lit(0).alias("end")))
    return F.substring(F.unhex(F.sha2(values, 256)), 1, 16)


def recode_values(df: DataFrame, rules: DataFrame | None) -> DataFrame:
    """Replace values through recode tables, one hop; unknown values pass through.

    ``rules`` has ``field, src, dest`` with one row per (field, src).  Each field
    is joined with its rules, whatever their number.
    """
    if rules is None:
        return df
    fields = {r["field"] for r in rules.where(F.col("field").isin(list(df.columns))).select("field").distinct().collect()}
    for name in [c for c in df.columns if c in fields]:
        table = rules.where(F.col("field") == name).select(F.col("src").alias("_rc_src"), F.col("dest").alias("_rc_dest"))
        df = (df.join(table, q(name) == F.col("_rc_src"), "left")
                .withColumn(name, F.coalesce(F.col("_rc_dest"), q(name)))
                .drop("_rc_src", "_rc_dest"))
    return df


def id_groups(df: DataFrame, main_id: str, priority: tuple[str, str] | None = None) -> DataFrame:
    """Rows with a non-blank main ID, each with the number of rows sharing its ID.

    With a priority rule, ``_priority_hit`` marks rows holding the priority value
    and ``_priority_hits`` counts them per ID.
    """
    named = df.where(q(main_id) != "")
    aggs = [F.count(F.lit(1)).alias(ID_ROWS)]
    if priority is not None:
        pf, pv = priority
        named = named.withColumn(PRIORITY_HIT, q(pf) == F.lit(pv))
        aggs.append(F.sum(F.col(PRIORITY_HIT).cast("long")).alias(PRIORITY_HITS))
    repeated = named.groupBy(q(main_id)).agg(*aggs).where(F.col(ID_ROWS) > 1)
    out = named.join(dealt_anew(repeated), main_id, "left").withColumn(ID_ROWS, F.coalesce(ID_ROWS, F.lit(1)))
    if priority is not None:
        out = out.withColumn(PRIORITY_HITS, F.coalesce(PRIORITY_HITS, F.col(PRIORITY_HIT).cast("long")))
    return out


def lookup_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Lookup keys that would resolve to two or more distinct values (blank counts as a value)."""
    return (df.where(q(key) != "")
              .select(q(key).alias("key"), q(value).alias("value")).distinct()
              .groupBy("key").agg(F.count(F.lit(1)).alias("values"))
              .where(F.col("values") > 1))


def self_lookup(df: DataFrame, lookup: Lookup, unique_key: bool = False) -> DataFrame:
    """Resolve ``ref`` to ``value`` of the row whose ``key`` equals it; a miss gives blank.

    When the key is not known to be unique, keys with conflicting values are
    checked first (a bounded ``isEmpty`` probe) and the lookup is skipped if
    any exist; ``lookup_conflicts`` reports them.  Rows with a blank reference
    bypass the join, so a blank reference held by many rows is no hot key.
    """
    output = lookup.output or lookup.ref
    if not unique_key and not lookup_conflicts(df, lookup.key, lookup.value).isEmpty():
        return df if lookup.output is None else df.withColumn(output, F.lit(""))
    cols = df.columns + ([output] if output not in df.columns else [])
    table = df.where(q(lookup.key) != "").select(q(lookup.key).alias("_lk_key"), q(lookup.value).alias("_lk_value"))
    if not unique_key:
        table = table.distinct()
    blank = df.where(q(lookup.ref) == "").withColumn(output, F.lit(""))
    found = (df.where(q(lookup.ref) != "")
               .join(dealt_anew(table), q(lookup.ref) == F.col("_lk_key"), "left")
               .withColumn(output, F.coalesce(F.col("_lk_value"), F.lit(""))))
    return blank.select(*[q(c) for c in cols]).unionByName(found.select(*[q(c) for c in cols]))


class PreparedSide:
    """The stages of one side, computed on first use.

    ``distinct`` holds the collapsed rows before recoding, with ``_copies``;
    ``flagged`` holds the recoded rows with a non-blank ID and their ID group
    size; ``slim`` holds the clean rows with the columns that linking needs;
    ``rows`` and ``remaining`` are the clean output.  ``distinct``, ``slim`` and
    ``remaining`` feed several later steps and are staged (checkpointed) once;
    ``rows`` is for a single use, which then reads only the columns it needs.
    """

    def __init__(self, name: str, order_col: str, main_id: str, columns: list[str], fields: list[SideField],
                 normalized: DataFrame, mapped: DataFrame, recode: DataFrame | None,
                 priority: tuple[str, str] | None, lookup: Lookup | None,
                 stage: Callable[[DataFrame], DataFrame] | None = None, keys: tuple[str, ...] = ()):
        self.name, self.order_col, self.main_id = name, order_col, main_id
        self.columns, self.fields = columns, fields
        self.normalized, self.mapped = normalized, mapped
        self.recode, self.priority, self.lookup = recode, priority, lookup
        self._stage = stage
        self.keys = keys
        self.unlinked: DataFrame | None = None

    def _stored(self, df: DataFrame) -> DataFrame:
        return df if self._stage is None else self._stage(df)

    @property
    def out_columns(self) -> list[str]:
        return [self.order_col, *self.columns]

    def _out(self, df: DataFrame, *extra: str) -> DataFrame:
        return df.select(*[q(c) for c in self.out_columns], *[F.col(e) for e in extra])

    @cached_property
    def distinct(self) -> DataFrame:
        if self.whole is None:
            return self._stored(collapse_rows(self.mapped, self.order_col))
        return self._first_copies(self.whole).select(*[q(c) for c in self.out_columns], COPIES)

    @cached_property
    def recoded(self) -> DataFrame:
        if self.whole is None:
            return recode_values(self.distinct.drop(COPIES), self.recode)
        return self._first_copies(self.whole_recoded).select(*[q(c) for c in self.out_columns])

    @cached_property
    def missing(self) -> DataFrame:
        return self.recoded.where(q(self.main_id) == "")

    @cached_property
    def flagged(self) -> DataFrame:
        return id_groups(self.recoded, self.main_id, self.priority)

    @property
    def _survives(self) -> Column:
        return (F.col(ID_ROWS) > 1) & (F.col(PRIORITY_HITS) == 1) & F.col(PRIORITY_HIT)

    @property
    def _kept_cond(self) -> Column:
        single = F.col(ID_ROWS) == 1
        return single if self.priority is None else single | self._survives

    @cached_property
    def survivors(self) -> DataFrame | None:
        return None if self.priority is None else self._out(self.flagged.where(self._survives))

    @cached_property
    def duplicates(self) -> DataFrame:
        return self._out(self.flagged.where(~self._kept_cond), ID_ROWS)

    @cached_property
    def kept(self) -> DataFrame:
        return self._out(self.flagged.where(self._kept_cond))

    @property
    def looked_up(self) -> str | None:
        """The column that the self-lookup fills."""
        return None if self.lookup is None else self.lookup.output or self.lookup.ref

    @property
    def _linking_columns(self) -> list[str]:
        needed = {self.main_id, *self.keys, *(self.priority or ())[:1]}
        if self.lookup is not None:
            needed |= {self.lookup.ref, self.lookup.value, self.lookup.key}
        return [c for c in self.columns if c in needed]

    @property
    def mapped_for_linking(self) -> DataFrame:
        """``mapped`` with the columns that ``slim`` needs, and a digest of all others in their place.

        Rows are equal here exactly when they are equal on every mapped column, so they collapse alike.
        """
        own = self._linking_columns
        digest = row_digest([c for c in self.columns if c not in own])
        return self.mapped.select(q(self.order_col), *[q(c) for c in own], digest.alias(DIGEST))

    @cached_property
    def whole(self) -> DataFrame | None:
        """Every mapped row with a digest of it, stored once.

        None where these rows are not for storing, or where a position is missing or repeats and so can't name a row.
        """
        if self._stage is None or self.priority is not None:
            return None
        rows = self._stored(self.mapped.select("*", row_digest(self.columns).alias(DIGEST)))
        places = rows.groupBy(q(self.order_col).alias("place")).agg(F.count(F.lit(1)).alias("n"))
        if places.where("place is null or n > 1").isEmpty():
            return rows
        self.mapped = rows.drop(DIGEST)
        return None

    @cached_property
    def whole_recoded(self) -> DataFrame:
        return recode_values(self.whole.drop(DIGEST), self.recode)

    @cached_property
    def _first_places(self) -> DataFrame:
        """The position of each distinct row's first copy, with the number of copies."""
        found = self.whole.groupBy(DIGEST).agg(F.min(q(self.order_col)).alias("_first_row"), F.count(F.lit(1)).alias(COPIES))
        return self._stored(found.drop(DIGEST))

    def _first_copies(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._first_places, q(self.order_col) == F.col("_first_row"), "inner")

    def _single_rows(self, whole: DataFrame) -> DataFrame:
        """The rows whose ID no different row has, from their first copy, with the columns that linking needs."""
        place, others = self.order_col, [c for c in self._linking_columns if c != self.main_id]
        rows = recode_values(whole.select(q(place), *[q(c) for c in self._linking_columns], DIGEST), self.recode)
        found = rows.where(q(self.main_id) != "").groupBy(q(self.main_id)).agg(
            F.min(F.struct(q(place), *[q(c) for c in others])).alias("_first"), F.min(DIGEST).alias("_least"), F.max(DIGEST).alias("_most"))
        row = F.col("_first")
        return found.where("_least = _most").select(row[place].alias(place), *[q(c) if c == self.main_id else row[c].alias(c) for c in self._linking_columns])

    @cached_property
    def slim(self) -> DataFrame:
        """The clean rows with their position, main ID, join keys and looked-up value."""
        if self.whole is not None:
            rows = self._single_rows(self.whole)
        else:
            rows = self.recoded.select(q(self.order_col), *[q(c) for c in self._linking_columns])
            rows = id_groups(rows, self.main_id, self.priority).where(self._kept_cond).drop(ID_ROWS, PRIORITY_HIT, PRIORITY_HITS)
        if self.lookup is not None:
            rows = self_lookup(rows, self.lookup, unique_key=(self.lookup.key == self.main_id))
        return self._stored(rows)

    def sorted_out(self, linked: DataFrame | None = None) -> DataFrame:
        """Every distinct row with its ``_disposition``: missing_id, duplicate_id (with ``_id_rows``) or remaining.

        What is known of an ID is put together first, so whole rows are shuffled only once.
        ``linked`` holds IDs as column ``id``; ``_linked`` then marks the remaining rows that have one of them.
        """
        found = self.slim.select(q(self.main_id).alias("_s_id"), *([q(self.looked_up).alias("_s_value")] if self.looked_up else []))
        if linked is not None:
            found = found.join(linked.select(F.col("id").alias("_s_id"), F.lit(True).alias(LINKED)).distinct(), "_s_id", "left")
        repeated = (self.recoded.where(q(self.main_id) != "").groupBy(q(self.main_id).alias("_s_id"))
                        .agg(F.count(F.lit(1)).alias(ID_ROWS)).where(F.col(ID_ROWS) > 1))
        known = found.withColumn("_s_kept", F.lit(True)).join(repeated, "_s_id", "full")
        if self.whole is None:
            rows = self.recoded.join(dealt_anew(known), q(self.main_id) == F.col("_s_id"), "left")
        else:
            places = self.recoded.select(q(self.order_col).alias("_s_row"), q(self.main_id).alias("_own_id"))
            places = places.join(dealt_anew(known), F.col("_own_id") == F.col("_s_id"), "left").drop("_own_id")
            rows = self.whole_recoded.join(places, q(self.order_col) == F.col("_s_row"), "inner")
        kept = F.coalesce("_s_kept", F.lit(False))
        if self.priority is not None:
            field, value = self.priority
            kept &= F.col(ID_ROWS).isNull() | (q(field) == F.lit(value))
        rows = rows.withColumn(DISPOSITION, F.when(q(self.main_id) == "", "missing_id").when(kept, "remaining").otherwise("duplicate_id"))
        remaining = F.col(DISPOSITION) == "remaining"
        if self.looked_up:
            before = q(self.looked_up) if self.looked_up in self.columns else F.lit("")
            rows = rows.withColumn(self.looked_up, F.when(remaining, F.col("_s_value")).otherwise(before))
        flag = [] if linked is None else [F.coalesce(LINKED, F.lit(False)).alias(LINKED)]
        return rows.where(q(self.main_id).isNotNull()).select(
            *[q(c) for c in self._clean_columns], DISPOSITION, F.when(~remaining, F.col(ID_ROWS)).alias(ID_ROWS), *flag)

    @property
    def _clean_columns(self) -> list[str]:
        return self.out_columns + [c for c in [self.looked_up] if c and c not in self.columns]

    @cached_property
    def rows(self) -> DataFrame:
        if self.priority is not None:
            return self.sorted_out().where(F.col(DISPOSITION) == "remaining").select(*[q(c) for c in self._clean_columns])
        slim = self.slim
        found = slim.select(q(self.main_id).alias("_s_id"), q(self.order_col).alias("_s_row"), *([q(self.looked_up).alias("_s_value")] if self.looked_up else []))
        if self.whole is not None:
            rows = self.whole_recoded.join(found, q(self.order_col) == F.col("_s_row"), "inner")
        else:
            rows = self.recoded.join(dealt_anew(found.drop("_s_row")), q(self.main_id) == F.col("_s_id"), "inner")
        return rows.select(*[F.col("_s_value").alias(c) if c == self.looked_up else q(c) for c in self._clean_columns])

    def to_pair(self, pairs: DataFrame, own: str, names: list[str]) -> tuple[DataFrame, DataFrame]:
        """Pairs, and rows in which an ``own`` ID of theirs finds its clean row.

        No ID of a clean row repeats, so the rows set aside can stay among the others.  The looked-up
        value, which these lack, then comes with the pairs, as columns ``names``.  Where rows are found by
        their position, that comes with the pairs too, as ``left_row`` or ``right_row``.
        """
        if self.priority is not None or "rows" in self.__dict__:
            return pairs, self.rows
        slim = self.slim
        if self.whole is not None:
            found = slim.select(q(self.main_id).alias("_s_id"), q(self.order_col).alias(own.replace("_id", "_row")), *[q(self.looked_up).alias(n) for n in names])
            return pairs.join(found, F.col(own) == F.col("_s_id"), "inner").drop("_s_id"), self.whole_recoded
        if names:
            found = self.slim.select(q(self.main_id).alias("_s_id"), *[q(self.looked_up).alias(n) for n in names])
            pairs = dealt_anew(pairs.join(found, F.col(own) == F.col("_s_id"), "inner").drop("_s_id"))
        return pairs, self.recoded

    @cached_property
    def remaining(self) -> DataFrame:
        return self._stored(self.rows)

    def stored(self, write: Callable[[DataFrame], DataFrame] | None = None, linked: DataFrame | None = None) -> PreparedSide:
        """This side continued from one stored table of all its distinct rows, for uses of both clean rows and rows set aside."""
        back = (write or self._stored)(self.sorted_out(linked))
        part = {d: back.where(F.col(DISPOSITION) == d).drop(DISPOSITION) for d in ("missing_id", "duplicate_id", "remaining")}
        return self.with_frames(missing=self._out(part["missing_id"]), duplicates=self._out(part["duplicate_id"], ID_ROWS),
                                remaining=part["remaining"].drop(ID_ROWS, LINKED),
                                unlinked=None if linked is None else part["remaining"].where(~F.col(LINKED)).drop(ID_ROWS, LINKED))

    def with_frames(self, **frames: DataFrame) -> PreparedSide:
        """A copy whose named stages are replaced (for example by data read back from storage)."""
        out = copy.copy(self)
        if "remaining" in frames:
            frames = {"slim": frames["remaining"], "rows": frames["remaining"]} | frames
        out.__dict__.update(frames)
        return out


def prepare_side(raw: DataFrame, spec: JobSpec, which: str, recode: DataFrame | None = None,
                 lookup: bool = True, stage: Callable[[DataFrame], DataFrame] | None = None) -> PreparedSide:
    """Raw rows of one side to clean rows plus the rows set aside (computed on first use)."""
    side: SideSpec = spec.side(which)
    cs = spec.case_sensitive
    order = side.order_col
    main_id = spec.column(side.main_id)
    fields = resolve_side(spec, which)
    text = text_columns(raw, keep=(order,), decimals=dict(side.decimals))
    normalized = normalize_columns(text, cs, keep=(order,))
    shaped = filter_values(normalized, side.filters, cs)
    shaped = derive_columns(shaped, side.rules, cs)
    shaped = concat_columns(shaped, side.concat)
    mapped = project_mapped(shaped, fields, keep=(order,))
    columns = [c for c in mapped.columns if c != order]
    mapped = normalize_dates(mapped, fields, side.date_format, cs)
    priority = None
    if side.priority is not None and spec.column(side.priority[0]) in columns:
        pf, pv = side.priority
        priority = (spec.column(pf), pv if cs else str(pv).strip().lower())
    lk = None
    if lookup and side.lookup is not None:
        cand = Lookup(spec.column(side.lookup.ref), spec.column(side.lookup.value), spec.column(side.lookup.key),
                      spec.column(side.lookup.output) if side.lookup.output else None)
        if {cand.ref, cand.value, cand.key} <= set(columns):
            lk = cand
    keys = tuple(spec.column(getattr(p, which)) for p in spec.pivots)
    return PreparedSide(which, order, main_id, columns, fields, normalized, mapped, recode, priority, lk, stage, keys)
