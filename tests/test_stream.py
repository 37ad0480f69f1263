"""The crosswalk stream on arrivals built here equals the batch crosswalk."""

import os

from helpers import RIGHT_SCHEMA, tiny_run

from ledgerlink.streaming.crosswalk import crosswalk_table, read_crosswalk, stage_left, start_crosswalk_stream

LEFT = [(1, "1", "a@x", "", "", "", ""), (2, "2", "b@x", "", "", "", ""), (3, "3", "c@x", "", "", "", "")]
# Made-up arrivals; the third batch repeats ID 2, which removes it from the crosswalk.
BATCHES = [[(10, "1", "a@x", "", "", "")], [(11, "2", "zz@x", "", "", ""), (12, "9", "c@x", "", "", "")],
           [(13, "2", "other@x", "", "", "")]]


def test_stream_matches_batch_after_every_restart(spark, scratch):
    run = tiny_run(spark, LEFT, [])
    left = stage_left(spark, run.left, os.path.join(scratch, "left"))
    feed = os.path.join(scratch, "feed")
    schema = spark.createDataFrame([], RIGHT_SCHEMA).schema
    seen = []
    for i, batch in enumerate(BATCHES):
        spark.createDataFrame(batch, RIGHT_SCHEMA).write.parquet(os.path.join(feed, f"chunk{i}"))
        seen += batch
        arrivals = spark.readStream.schema(schema).parquet(feed + "/*")
        start_crosswalk_stream(spark, arrivals, left, run.spec, None, os.path.join(scratch, "store"),
                               os.path.join(scratch, "ckpt")).awaitTermination()
        got = sorted(map(tuple, read_crosswalk(spark, os.path.join(scratch, "store")).collect()))
        want = sorted(map(tuple, crosswalk_table(left, spark.createDataFrame(seen, RIGHT_SCHEMA), run.spec, None).collect()))
        assert got == want
    assert ("3", "9", "3-9", "email_match", False) in got
    assert not [r for r in got if r[1] == "2"]


def test_arrivals_keep_what_linking_needs_and_tell_copies_from_changed_rows(spark, scratch):
    """Made-up arrivals: ID 1 comes twice unchanged, ID 2 with another remark, which sets both its rows aside."""
    run = tiny_run(spark, LEFT, [])
    feed, store = os.path.join(scratch, "feed"), os.path.join(scratch, "store")
    rows = [(10, "1", "a@x", "", "same", ""), (11, "1", "a@x", "", "same", ""), (12, "2", "b@x", "", "one", ""), (13, "2", "b@x", "", "two", "")]
    spark.createDataFrame(rows, RIGHT_SCHEMA).write.parquet(os.path.join(feed, "chunk"))
    arrivals = spark.readStream.schema(spark.read.parquet(feed + "/*").schema).parquet(feed + "/*")
    start_crosswalk_stream(spark, arrivals, stage_left(spark, run.left, os.path.join(scratch, "left")), run.spec, None, store,
                           os.path.join(scratch, "ckpt")).awaitTermination()
    assert [tuple(r)[:2] for r in read_crosswalk(spark, store).collect()] == [("1", "1")]
    assert set(spark.read.parquet(store + "/arrived").columns) == {"row", "emp", "email", "_digest", "batch"}
