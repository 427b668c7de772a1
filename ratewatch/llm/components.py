"""Connected components of a graph of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.texts import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``item, component`` for every item with a link; the component is its smallest item.

    ``edges`` has two long columns ``a`` and ``b``. Each round points every
    item's neighbours at the smallest of them, first the larger ones, then
    the smaller ones, until each component is a star around its smallest item.
    The number of rounds grows with the logarithm of a component's size, and
    a round's rows never exceed the links by more than a constant factor.
    """
    edges = stored(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(spark, small.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct())
