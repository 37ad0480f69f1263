"""Where jobs keep intermediate and output data.

Jobs that write (sinks, lineage cuts, streaming state) use the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage.
Only a local session without that setting gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    found = named or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    local = tempfile.mkdtemp(prefix="ledgerlink-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run used, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


#: For tables of a reconciliation: they hold much repeated text, which Zstandard packs closer than Parquet's default.
PARQUET_OPTIONS = {"compression": "zstd"}
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries started within give back the disk space of their shuffles as soon as they end.

    For results that are stored whole: nothing reads those shuffles again.
    """
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)


def stage(df: DataFrame, parquet: bool = True, name: str = "stage", options: dict[str, str] | None = None) -> DataFrame:
    """Compute a DataFrame once and continue from the stored result.

    Used where a result feeds several later steps: without it each use would
    re-read and re-aggregate the input.  Large results are written as Parquet
    to the shared folder, which keeps column pruning and file statistics (AQE
    uses them to pick join strategies); small ones use a reliable
    ``checkpoint()`` there, which has less fixed cost.  Either way a lost
    executor costs a re-read, not a recomputation.  ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    if not parquet:
        shared_dir(spark)
        return df.checkpoint(eager=True)
    path = new_run_dir(spark, name)
    with shuffles_dropped(spark):
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_packed(df: DataFrame) -> DataFrame:
    """``stage`` for a table of a reconciliation."""
    return stage(df, options=PARQUET_OPTIONS)
