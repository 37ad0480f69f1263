"""Preparation rules on rows built here."""

from helpers import tiny_run, tiny_spec

from ledgerlink.operators.prepare import lookup_conflicts, recode_values


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rows_equal_on_mapped_columns_collapse(spark):
    left = [(1, "7", "a@x", "", "n", "a", "one"), (2, " 7 ", "A@X", "", "N", "a", "two")]
    run = tiny_run(spark, left, [])
    assert rows(run.left.distinct, "pos", "id", "_copies") == [(1, "7", 2)]
    assert rows(run.left.remaining, "pos") == [(1,)]
    assert run.left.duplicates.count() == 0


def test_missing_and_duplicate_ids(spark):
    left = [(1, "", "a", "", "", "", ""), (2, "  ", "b", "", "", "", ""), (3, "nan", "c", "", "", "", ""),
            (4, "9", "d", "", "", "", ""), (5, "9", "e", "", "", "", ""), (6, "8", "f", "", "", "", "")]
    run = tiny_run(spark, left, [])
    assert rows(run.left.missing, "pos") == [(1,), (2,)]
    assert rows(run.left.duplicates, "pos", "_id_rows") == [(4, 2), (5, 2)]
    assert rows(run.left.remaining, "pos") == [(3,), (6,)]


def test_priority_survivor_needs_exactly_one_hit(spark):
    left = [(1, "a", "", "", "", "active", ""), (2, "a", "", "", "", "left", ""),
            (3, "b", "", "", "", "active", ""), (4, "b", "", "", "other", "ACTIVE ", "x"),
            (5, "c", "", "", "", "left", ""), (6, "c", "", "", "", "gone", "")]
    spec = tiny_spec(priority=(("status", "active"), ("state", "active")))
    run = tiny_run(spark, left, [], spec=spec)
    assert rows(run.left.survivors, "pos") == [(1,)]
    assert rows(run.left.remaining, "pos") == [(1,)]
    assert rows(run.left.duplicates, "pos") == [(2,), (3,), (4,), (5,), (6,)]


def test_recode_is_one_hop_and_unknown_values_pass(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), ("",)], "status string")
    rules = spark.createDataFrame([("status", "a", "b"), ("status", "b", "c")], "field string, src string, dest string")
    assert [r[0] for r in recode_values(df, rules).collect()] == ["b", "c", "z", ""]
    assert recode_values(df, rules.where("field = 'none'")).collect() == df.collect()


def test_self_lookup_misses_give_blank(spark):
    left = [(1, "1", "boss@x", "", "", "", ""), (2, "2", "p@x", "1", "", "", ""), (3, "3", "q@x", "404", "", "", ""),
            (4, "4", "r@x", "5", "", "", ""), (5, "5", "s@x", "", "", "", ""), (6, "5", "t@x", "", "", "", ""),
            (7, "7", "u@x", "7", "", "", "")]
    run = tiny_run(spark, left, [])
    assert rows(run.left.remaining, "id", "boss") == [("1", ""), ("2", "boss@x"), ("3", ""), ("4", ""), ("7", "u@x")]


def test_lookup_conflicts_report_keys_with_two_values(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c"), ("2", "c"), ("", "d"), ("", "e")],
                               "id string, mail string")
    assert rows(lookup_conflicts(df, "id", "mail"), "key", "values") == [("1", 2)]


def test_repartitioned_input_changes_nothing(spark):
    left = [(i, str(i % 7), f"m{i % 5}", "", f"n{i % 3}", "a", str(i)) for i in range(60)]
    a = tiny_run(spark, left, []).left.remaining
    df = spark.createDataFrame(left, "pos long, id string, mail string, boss string, note string, status string, "
                                     "extra string").repartition(5)
    from ledgerlink.plans.reconcile import reconcile
    b = reconcile(df, spark.createDataFrame([], "row long, emp string, email string, boss_mail string, "
                                                 "remark string, state string"), tiny_spec(), staged=False).left.remaining
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
