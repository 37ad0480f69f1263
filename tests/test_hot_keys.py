"""A third of all rows on one key: AQE splits the joins, and the results stay exact."""

import pytest
from pyspark.sql import functions as F

from ledgerlink.operators import link as L
from ledgerlink.operators.prepare import ID_ROWS, id_groups, self_lookup
from ledgerlink.spec import Lookup

ROWS = 60_000
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    n = F.col("id")
    yield spark.range(0, ROWS, 1, 8).select(
        n.alias("n"), F.when(n % 3 == 0, "hot").otherwise(n.cast("string")).alias("key"), F.sha2(n.cast("string"), 256).alias("value"))
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def split_rows(df):
    """Result rows, after a check that AQE has split a join."""
    rows = df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    return rows


def test_id_groups(skewed):
    rows = split_rows(id_groups(skewed, "key"))
    assert len(rows) == ROWS
    assert all(r[ID_ROWS] == (ROWS // 3 if r["key"] == "hot" else 1) for r in rows)


def test_self_lookup(skewed):
    people = skewed.withColumn("ref", F.when(F.col("n") % 3 == 0, "1").otherwise("none")).withColumn("key", F.col("n").cast("string"))
    kept = id_groups(people, "key").drop(ID_ROWS)
    rows = split_rows(self_lookup(kept, Lookup("ref", "value", "key"), unique_key=True))
    found = next(r["value"] for r in rows if r["key"] == "1")
    assert len(rows) == ROWS
    assert all(r["ref"] == (found if r["n"] % 3 == 0 else "") for r in rows)


def test_duplicate_pivots(skewed):
    rows = split_rows(L.duplicate_pivots(L.pivot_keys(skewed, "key", "n", "value")))
    assert {(r["key_value"], r["key_rows"]) for r in rows} == {("hot", ROWS // 3)} and len(rows) == ROWS // 3


def test_link_reports(skewed):
    links = skewed.select(F.col("key").alias("left_id"), F.col("value").alias("right_id"), F.lit("r1").alias("run_tag"))
    none = links.limit(0)
    history = split_rows(L.partner_history(links, none))
    assert all(r["partners"] == (ROWS // 3 if r["left_id"] == "hot" else 1) for r in history) and len(history) == ROWS
    assert {r["partner_changed"] for r in split_rows(L.link_drift(links, none))} == {False}
