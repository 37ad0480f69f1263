"""Linking rules on rows built here."""

from helpers import tiny_run, tiny_spec

from ledgerlink.operators import link as L
from ledgerlink.spec import Pivot


def pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_row_per_key_and_duplicate_report(spark):
    keys = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("", 4, "d"), ("nan", 5, "e")],
                                 "key_value string, row_no long, main_id string")
    assert pairs(L.first_per_key(keys), "key_value", "row_no", "main_id") == [("k", 1, "a")]
    assert pairs(L.duplicate_pivots(keys), "row_no", "key_rows") == [(1, 3), (2, 3), (3, 3)]
    assert pairs(L.null_pivots(keys), "row_no") == [(4,), (5,)]


def test_pair_found_by_both_pivots_is_one_row_labelled_first(spark):
    left = [(1, "1", "a@x", "", "", "", "")]
    right = [(1, "1", "a@x", "", "", "")]
    run = tiny_run(spark, left, right)
    assert pairs(run.crosswalk, "left_id", "right_id", "matching_source", "id_key") == [("1", "1", "emp_match", "1-1")]
    assert run.multi_matches.count() == 2


def test_ambiguous_pairs_are_never_final(spark):
    cw = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "b"), ("3", "c")], "left_id string, right_id string")
    assert pairs(L.ambiguous_matches(cw), "left_id", "right_id") == [("1", "a"), ("1", "b"), ("2", "b")]
    assert pairs(L.final_pairs(cw), "left_id", "right_id") == [("3", "c")]


def test_final_match_compares_exact_text(spark):
    left = [(1, "1", "a@x", "", "1.0", "", ""), (2, "2", "b@x", "", "", "", "")]
    right = [(1, "1", "a@x", "", "1", ""), (2, "2", "b@x", "", "", "")]
    run = tiny_run(spark, left, right)
    m = {r["field"]: (r["compared"], r["matched"]) for r in run.metrics.collect()}
    assert m["note"] == (2, 1)
    assert m["status"] == (2, 2)
    diffs = pairs(run.differences, "left_id", "field", "left_value", "right_value")
    assert diffs == [("1", "note", "1.0", "1")]


def test_pivot_order_changes_only_provenance(spark):
    left = [(1, "1", "a@x", "", "", "", ""), (2, "2", "b@x", "", "", "", ""), (3, "3", "c@x", "", "", "", "")]
    right = [(1, "1", "zz@x", "", "", ""), (2, "9", "b@x", "", "", ""), (3, "3", "c@x", "", "", "")]
    a = tiny_run(spark, left, right)
    b = tiny_run(spark, left, right, spec=tiny_spec(pivots=(Pivot("mail", "email", "email_match"),
                                                            Pivot("id", "emp", "emp_match"))))
    assert pairs(a.crosswalk, "left_id", "right_id") == pairs(b.crosswalk, "left_id", "right_id")
    assert pairs(a.multi_matches, "matching_source", "key_value") == pairs(b.multi_matches, "matching_source", "key_value")
    assert dict(pairs(a.crosswalk, "id_key", "matching_source"))["3-3"] == "emp_match"
    assert dict(pairs(b.crosswalk, "id_key", "matching_source"))["3-3"] == "email_match"


def test_link_drift_and_append(spark):
    earlier = spark.createDataFrame([("1", "a"), ("2", "b"), ("4", "d")], "left_id string, right_id string")
    current = spark.createDataFrame([("1", "a", "emp_match"), ("2", "x", "emp_match"), ("3", "c", "email_match")],
                                    "left_id string, right_id string, matching_source string")
    drift = pairs(L.link_drift(earlier, current), "left_id", "right_id", "status", "partner_changed")
    assert drift == [("1", "a", "kept", False), ("2", "b", "dropped", True), ("2", "x", "new", True),
                     ("3", "c", "new", False), ("4", "d", "dropped", False)]
    stored = earlier.selectExpr("left_id", "right_id", "'old' AS matching_source",
                                "CAST(NULL AS timestamp) AS linked_at", "'prior' AS run_tag")
    merged = L.append_links(stored, current)
    assert merged.count() == 5
    again = L.append_links(merged, current)
    assert again.count() == 5


def test_partner_history_spans_earlier_runs_and_this_one(spark):
    earlier = spark.createDataFrame(
        [("1", "a", "20250101"), ("1", "a", "20250201"), ("1", "a", "20250201"), ("1", "b", "20250301"),
         ("2", "c", "20250101"), ("4", "d", None)],
        "left_id string, right_id string, run_tag string")
    current = spark.createDataFrame([("1", "b"), ("3", "e"), ("3", "e")], "left_id string, right_id string")
    got = pairs(L.partner_history(earlier, current), "left_id", "right_id", "earlier_runs", "first_run_tag",
                "last_run_tag", "in_current_run", "partners")
    assert got == [("1", "a", 2, "20250101", "20250201", False, 2),
                   ("1", "b", 1, "20250301", "20250301", True, 2),
                   ("2", "c", 1, "20250101", "20250101", False, 1),
                   ("3", "e", 0, None, None, True, 1),
                   ("4", "d", 0, None, None, False, 1)]


def test_shared_pair_keys_lists_every_pair_of_a_shared_key(spark):
    # IDs holding '-' make two different pairs display as the same key.
    cw = spark.createDataFrame(
        [("a-b", "c", "a-b-c", "emp_match"), ("a", "b-c", "a-b-c", "mail_match"), ("x", "y", "x-y", "emp_match")],
        "left_id string, right_id string, id_key string, matching_source string")
    got = pairs(L.shared_pair_keys(cw), "id_key", "left_id", "right_id", "matching_source", "pairs_sharing")
    assert got == [("a-b-c", "a", "b-c", "mail_match", 2), ("a-b-c", "a-b", "c", "emp_match", 2)]


def test_partner_history_equals_brute_force_with_a_hot_left_id(spark):
    import random
    rng = random.Random(7)
    # Left ID "hot" carries a third of all links; rows and tags repeat on purpose.
    earlier = [("hot" if i % 3 == 0 else f"l{rng.randrange(40)}", f"r{rng.randrange(60)}",
                f"2025{rng.randrange(1, 13):02d}01") for i in range(600)]
    current = [("hot" if i % 3 == 0 else f"l{rng.randrange(40)}", f"r{rng.randrange(60)}") for i in range(300)]
    want = {}
    for left, right, tag in earlier:
        want.setdefault((left, right), set()).add(tag)
    for pair in current:
        want.setdefault(pair, set())
    now = set(current)
    partners = {}
    for left, _ in want:
        partners[left] = partners.get(left, 0) + 1
    expected = sorted((l, r, len(t), min(t) if t else None, max(t) if t else None, (l, r) in now, partners[l])
                      for (l, r), t in want.items())
    e = spark.createDataFrame(earlier, "left_id string, right_id string, run_tag string")
    c = spark.createDataFrame(current, "left_id string, right_id string")
    got = pairs(L.partner_history(e, c), "left_id", "right_id", "earlier_runs", "first_run_tag", "last_run_tag",
                "in_current_run", "partners")
    assert got == expected


def test_shared_pair_keys_equals_brute_force_with_a_hot_key(spark):
    import collections
    # One display key is held by a third of the pairs; the rest are unique or shared by two.
    rows = [(f"a{i}", f"b{i}", "hot-key", "emp_match") for i in range(200)]
    rows += [(f"c{i}", f"d{i}", f"k{i // 2}" if i < 100 else f"u{i}", "mail_match") for i in range(400)]
    counts = collections.Counter(r[2] for r in rows)
    expected = sorted((k, l, r, s, counts[k]) for l, r, k, s in rows if counts[k] > 1)
    cw = spark.createDataFrame(rows, "left_id string, right_id string, id_key string, matching_source string")
    got = pairs(L.shared_pair_keys(cw), "id_key", "left_id", "right_id", "matching_source", "pairs_sharing")
    assert got == expected
