"""Laws that hold for any input, checked on the smallest staff tables."""

import pytest

from ledgerlink.plans import staff


@pytest.fixture(scope="module")
def run(spark, small):
    return staff.staff_run(spark, small)


def test_recap_laws(run):
    r = {row["metric"]: (row["left_count"], row["right_count"]) for row in run.recap.collect()}
    for i in (0, 1):
        assert r["distinct_rows"][i] == r["missing_id_rows"][i] + r["duplicate_id_rows"][i] + r["remaining_rows"][i]
        assert r["remaining_rows"][i] == r["matched_rows"][i] + r["ambiguous_rows"][i] + r["unmatched_rows"][i]
    assert r["matched_rows"][0] == r["matched_rows"][1]
    assert r["ambiguous_pairs"][0] == r["ambiguous_pairs"][1]


def test_differences_equal_compared_minus_matched(run):
    m = {row["field"]: row["compared"] - row["matched"] for row in run.metrics.collect()}
    d = {}
    for row in run.differences.collect():
        d[row["field"]] = d.get(row["field"], 0) + 1
    assert {k: v for k, v in m.items() if v} == d


def test_final_pairs_are_one_to_one_subset_of_crosswalk(run):
    final = [(r["left_id"], r["right_id"]) for r in run.final_match.collect()]
    assert len({l for l, _ in final}) == len(final) == len({r for _, r in final})
    cw = {(r["left_id"], r["right_id"]) for r in run.crosswalk.collect()}
    assert set(final) <= cw


def test_every_distinct_row_has_one_disposition(run):
    counts = {(r["side"], r["status"]): r["rows"] for r in run.record_disposition.collect()}
    assert len(counts) == 10
    assert sum(v for (s, _), v in counts.items() if s == "left") == run.left.distinct.count()
    assert sum(v for (s, _), v in counts.items() if s == "right") == run.right.distinct.count()
    assert counts[("left", "matched")] == counts[("right", "matched")]


def test_copies_sum_to_input_rows(spark, small, run):
    total = run.left.distinct.groupBy().sum("_copies").first()[0]
    assert total == spark.read.parquet(f"{small}/hr_legacy.parquet").count()


def test_profile_law(run):
    for r in run.pivot_profile.collect():
        assert r["initial_rows"] == r["null_keys"] + r["duplicate_rows"] + r["distinct_keys"]


def test_approx_profile_close_to_exact(run):
    exact = {(r["pivot"], r["side"]): r["distinct_keys"] for r in run.pivot_profile.collect()}
    for r in run.approx_pivot_profile().collect():
        e = exact[(r["pivot"], r["side"])]
        assert abs(r["approx_distinct_keys"] - e) <= 0.05 * e


def test_every_ambiguous_pair_is_in_a_cluster(spark, small, run):
    clusters = {(r["left_id"], r["right_id"]) for r in staff.ambiguous_clusters(spark, small).collect()}
    ambiguous = {(r["left_id"], r["right_id"]) for r in run.ambiguous_pairs.collect()}
    assert clusters == ambiguous
