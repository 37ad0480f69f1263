"""Ambiguous links settled by how well the linked records agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.session import stage


def settle_pairs(pairs: DataFrame) -> DataFrame:
    """``left_id, right_id, agreed, verdict`` for pairs ``left_id, right_id, agreed``.

    Pairs that share an ID are rivals.  A pair that agrees better than each undecided rival is kept, and its
    rivals are rejected; this repeats until nothing changes.  The pairs then left are tied.  A decision needs a
    higher ``agreed`` than the next one's, so there are no more rounds than different values of it.
    """
    state = stage(pairs.select("left_id", "right_id", "agreed", F.lit(None).cast("string").alias("verdict")), name="verdicts")
    by_id = [Window.partitionBy(side) for side in ("left_id", "right_id")]
    while True:
        open_score = F.when(F.col("verdict").isNull(), F.col("agreed"))
        tops = state.withColumn("score", open_score).withColumns({f"top{i}": F.max("score").over(w) for i, w in enumerate(by_id)})
        rows = tops.withColumns({f"best{i}": F.count_if(F.col("score") == F.col(f"top{i}")).over(w) == 1 for i, w in enumerate(by_id)})
        wins = F.col("score").isNotNull()
        for i in range(2):
            wins = wins & (F.col("score") == F.col(f"top{i}")) & F.col(f"best{i}")
        decided = rows.withColumn("wins", wins).withColumns({f"beaten{i}": F.max("wins").over(w) for i, w in enumerate(by_id)})
        verdict = F.when(F.col("verdict").isNotNull(), F.col("verdict")).when(F.col("wins"), "kept").when(F.col("beaten0") | F.col("beaten1"), "rejected")
        following = stage(decided.select("left_id", "right_id", "agreed", verdict.alias("verdict"), F.col("wins").alias("_wins")), name="verdicts")
        state = following.drop("_wins")
        if following.where("_wins").isEmpty():
            return state.withColumn("verdict", F.coalesce("verdict", F.lit("tied")))
