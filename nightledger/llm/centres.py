"""Texts beside the one that they are compared with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts that stand beside one copy of their centre; a centre with more of them gets more copies.
MEMBERS = 500


def beside_centres(pairs: DataFrame, docs: DataFrame, key: str, column: str) -> DataFrame:
    """(centre, part, place, key, text) for pairs (member, centre), each part whole in one partition.

    A part begins with the centre's own text, at place 0, and its members' texts
    follow at place 1. A task thus needs only the centre's text in memory while the
    members stream past, however many a centre has.
    """
    size = pairs.groupBy("centre").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"))
    members = pairs.join(size, "centre").select("centre", F.pmod(F.xxhash64("member"), "parts").cast("int").alias("part"), F.lit(1).alias("place"), F.col("member").alias("key"))
    centres = size.select("centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("place"), F.col("centre").alias("key"))
    texts = docs.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text"))
    # Pairs that fit a broadcast today may not tomorrow, so the join is the same at every size.
    return (
        members.union(centres).hint("merge").join(texts, "key").select("centre", "part", "place", "key", "text")
        .repartition("centre", "part").sortWithinPartitions("centre", "part", "place")
    )
