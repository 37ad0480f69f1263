"""Chains of references, such as supervisors of supervisors, followed to their end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.operators.prepare import dealt_anew
from ledgerlink.session import stage


def follow_up(links: DataFrame) -> DataFrame:
    """``id, top, levels`` for every row of ``id, up``: the end of its chain and the steps to it.

    ``up`` is another row's id, or null where a chain ends.  For a chain that runs into a loop both are
    null.  Every round doubles the steps taken.  Rows on the way to an end have all lengths below their
    own, so once a round completes no chain, those left never end.
    """
    ends = F.col("up").isNull()
    reached = stage(links.select("id", F.coalesce("up", "id").alias("top"), F.when(ends, 0).otherwise(1).alias("levels"), ends.alias("ended")), name="chains")
    left = reached.where("not ended").count()
    while left:
        ahead = reached.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("levels").alias("more"), F.col("ended").alias("ends"))
        moved = reached.where("not ended").join(dealt_anew(ahead), "top").select(
            "id", F.col("next").alias("top"), (F.col("levels") + F.col("more")).alias("levels"), F.col("ends").alias("ended"))
        reached = stage(reached.where("ended").unionByName(moved), name="chains")
        before, left = left, reached.where("not ended").count()
        if left == before:
            break
    return reached.select("id", F.when(F.col("ended"), F.col("top")).alias("top"), F.when(F.col("ended"), F.col("levels")).alias("levels"))
