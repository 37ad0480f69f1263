"""Physical plan checks: no Cartesian or nested-loop joins, no single-partition exchange, no Python in the hot path."""

import contextlib
import io
import os
import re
import tempfile
import time
from collections import Counter
from glob import glob

import pytest
from pyspark.sql import functions as F

from ledgerlink.plans import reconcile as reconciling, staff
from ledgerlink.session import stage
from helpers import tiny_run, tiny_spec
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def single_partition_inputs(text: str) -> list[str]:
    """The operator under each exchange into one partition."""
    ids = re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: [^\n]*\nArguments: SinglePartition", text)
    tree = text.split("\n\n")[0].splitlines()
    below = []
    for n in ids:
        for i, line in enumerate(tree):
            if re.search(rf"Exchange \({n}\)", line) and i + 1 < len(tree):
                below.append(re.sub(r"[\s:+-]+", " ", tree[i + 1]).strip())
    return below


def test_pivot_without_pairs_still_reports_every_field(spark):
    run = tiny_run(spark, [(1, "a", "", "", "", "x", "")], [])
    found = run.pivot_metrics.collect()
    assert len(found) == len(run.spec.pivots) * len(run.fields)
    assert all((r["compared"], r["matched"], r["ratio"]) == (0, 0, None) for r in found)


# Made up: an ID that repeats, an exact copy, a blank ID, a superior, an ambiguous pair and a pair found by the mail address alone.
LEFT = [(1, "a", "a@x", "", "n1", "on", ""), (2, "b", "b@x", "a", "n2", "on", ""), (3, "b2", "b2@x", "b", "n3", "off", ""), (4, "d", "d@x", "a", "n4", "on", ""),
        (5, "d", "e@x", "a", "n5", "off", ""), (6, "", "f@x", "", "n6", "on", ""), (7, "a", "a@x", "", "n1", "on", ""), (8, "g", "g@x", "b", "n8", "on", "")]
RIGHT = [(1, "a", "a@x", "", "n1", "on"), (2, "b", "b2@x", "a@x", "n2", "on"), (3, "h", "g@x", "b@x", "other", "on"), (4, "d", "d@x", "", "n4", "on"), (5, "z", "z@x", "", "", "")]


@pytest.fixture()
def stored_columns(monkeypatch):
    """Columns of every intermediate result that a run stores."""
    seen = []
    monkeypatch.setattr(reconciling, "stage", lambda df: seen.append(df.columns) or stage(df))
    return seen


def test_whole_rows_are_stored_once_for_each_side(spark, stored_columns):
    run = tiny_run(spark, LEFT, RIGHT, staged=True)
    found = {r["field"]: (r["compared"], r["matched"]) for r in run.metrics.collect()}
    assert found == {"id": (2, 1), "mail": (2, 2), "boss": (2, 2), "note": (2, 1), "status": (2, 2)}
    assert [sum(column in columns for columns in stored_columns) for column in ("note", "remark")] == [1, 1]


def test_whole_rows_are_stored_without_a_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(reconciling, "stage", lambda df: plans.append((df.columns, plan_text(df))) or stage(df))
    tiny_run(spark, LEFT, RIGHT, staged=True).compare_flags.collect()
    whole = [plan for columns, plan in plans if {"note", "remark"} & set(columns)]
    assert len(whole) == 2 and not any("Exchange" in plan for plan in whole)


def test_values_of_a_pair_are_joined_once_for_all_pivots(spark):
    run = tiny_run(spark, LEFT, RIGHT, staged=True)
    joined = plan_text(run.pivot_matches).split("\n\n")[0]
    assert joined.index("Generate") < joined.index("Join")


def test_snapshot_tags_are_joined_to_flags_only(spark, small, monkeypatch):
    seen, count = [], staff.C.cell_metrics
    monkeypatch.setattr(staff.C, "cell_metrics", lambda cells, *args: seen.append(cells.columns) or count(cells, *args))
    staff.field_metrics_by_snapshot(spark, small)
    assert len(seen) == 1 and {"left_row", "snapshot", "_e0"} <= set(seen[0])
    assert not any(column.startswith(("src_", "dest_")) for column in seen[0])


@pytest.mark.parametrize("places", [None, 1, "same"], ids=["own", "missing", "repeated"])
def test_stored_rows_give_the_same_tables_whatever_their_positions(spark, places):
    # An exact copy at the same position too, where positions repeat.
    left = LEFT if places is None else [(None if places == 1 and row[0] == 2 else row[0], *row[1:]) for row in LEFT]
    left = left + left[:3] if places == "same" else left
    tables = [tiny_run(spark, left, RIGHT, staged=staged).report_tables(spark) for staged in (False, True)]
    for name in ("matches", "metrics", "pivot_matches", "ambiguous", "unmatched_left", "missing_ids_left", "duplicate_ids_left", "recap"):
        plain, stored = (Counter(t[name].collect()) for t in tables)
        assert plain == stored, name


@pytest.mark.parametrize("priority", [None, (("status", "on"), ("state", "on"))], ids=["plain", "priority"])
def test_stored_run_has_the_same_tables(spark, scratch, priority):
    run = tiny_run(spark, LEFT, RIGHT, tiny_spec(priority), staged=True)
    tables, before = run.materialize(spark, scratch).report_tables(spark), run.report_tables(spark)
    for name in ("matches", "pivot_matches", "ambiguous", "unmatched_left", "unmatched_right", "missing_ids_left", "duplicate_ids_left"):
        table, expected = tables[name], before[name]
        assert table.columns == expected.columns
        assert Counter(table.collect()) == Counter(expected.collect()), name
    assert len([f for f in os.listdir(scratch) if {"src_note", "dest_remark"} <= set(spark.read.parquet(f"{scratch}/{f}").columns)]) == 1


def test_a_stored_result_leaves_no_shuffle_files(spark):
    def files():
        return set(glob(os.path.join(tempfile.gettempdir(), "blockmgr-*", "*", "shuffle_*.data")))

    before = files()
    rows = stage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # they are removed in the background
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert {tuple(r) for r in rows.collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}
