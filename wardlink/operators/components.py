"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.session import store


def connect(links: DataFrame) -> DataFrame:
    """The least node (`root`) of each linked `node`'s group; `links` has columns a and b of one orderable type.

    Groups shrink to stars around their least node: each node in turn hands its greater
    neighbours, then its lesser ones, to the least node it knows (Kiveris et al., *Connected
    Components in MapReduce and Beyond*, 2014). The number of steps grows with the logarithm
    of the longest chain, not with its length. Each step is written to the shared folder.
    The least node of a group has no row of its own.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars, before = store(ordered.distinct(), "links"), None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return stars
        before = now
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        known = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        raised = both.where("other > node").join(known, "node").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
        known = raised.groupBy("node").agg(F.min("root").alias("least"))
        lowered = raised.join(known, "node").where("root <> least").select("root", "least")
        stars = store(lowered.union(known).toDF("node", "root").distinct(), "links")
