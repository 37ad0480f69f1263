"""Keep the ID crosswalk current while right-side rows arrive as a stream.

Arriving rows are cleaned once and appended to a stored table, one folder per micro-batch id.
It keeps the columns that linking needs and a digest of the others, which tells exact copies.
Each micro-batch then collapses and links all stored rows against the (static, already
prepared) left side, and a new version of the crosswalk table replaces the last one; readers
always find a whole table.  A later row that repeats an ID or a join key therefore changes
earlier results, as it would in a batch run.

Exactly-once: the arrivals folder of a batch id is overwritten on replay and
the crosswalk is a pure function of all arrivals, so a restart from the
streaming checkpoint neither loses nor repeats rows.  Rows are never dropped
for arriving late: there is no event-time watermark on the arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.operators.prepare import PreparedSide, prepare_side, q
from ledgerlink.plans.reconcile import Reconciliation
from ledgerlink.session import PARQUET_OPTIONS
from ledgerlink.sources.versions import read_stored, replace_stored
from ledgerlink.spec import JobSpec


def crosswalk_table(left: PreparedSide, right_raw: DataFrame, spec: JobSpec,
                    right_recode: DataFrame | list | None, mapped: DataFrame | None = None) -> DataFrame:
    """The crosswalk with ambiguity flags for the current right rows against a prepared left side.

    ``mapped`` holds the cleaned rows where they are stored already, see ``mapped_for_linking``.
    """
    right = prepare_side(right_raw, spec, "right", right_recode)
    if mapped is not None:
        right = right.with_frames(mapped=mapped)
    run = Reconciliation(spec, left.remaining, right_raw, left, right, staged=False)
    flagged = run.crosswalk_flagged
    return flagged.select("left_id", "right_id", "id_key", "matching_source",
                          (F.col("left_ambiguous") | F.col("right_ambiguous")).alias("ambiguous"))


def start_crosswalk_stream(spark: SparkSession, arrivals: DataFrame, left: PreparedSide, spec: JobSpec,
                           right_recode: DataFrame | list | None, store: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream; the crosswalk is kept at ``store/crosswalk``.

    ``arrivals`` is a streaming DataFrame of raw right-side rows; ``left`` is
    a prepared left side (ideally read from a written table, see
    ``stage_left``).
    """
    arrived_root = f"{store}/arrived"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = prepare_side(batch, spec, "right", right_recode).mapped_for_linking
        cleaned.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(f"{arrived_root}/batch={batch_id}")
        mapped = spark.read.parquet(arrived_root).where(F.col("batch") <= batch_id).select(*[q(c) for c in cleaned.columns])
        replace_stored(crosswalk_table(left, batch, spec, right_recode, mapped), f"{store}/crosswalk")

    writer = arrivals.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stage_left(spark: SparkSession, left: PreparedSide, path: str) -> PreparedSide:
    """Write the prepared left rows once and continue from the written table."""
    left.remaining.select(*[q(c) for c in left.out_columns]).write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    return left.with_frames(remaining=back, kept=back)


def read_crosswalk(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/crosswalk")
