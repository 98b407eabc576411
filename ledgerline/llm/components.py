"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``links`` (``a``, ``b``, in any order).

    Returns ``id``, ``component_id`` for ids that have a link to another id.

    Each round ties all neighbours of an id to the smallest of them, first the
    larger neighbours, then the smaller ones, until every id is tied to its
    component's smallest.  Rounds grow with the logarithm of the number of ids;
    each is checkpointed, so plans stay short and a lost executor costs one round.
    """
    checkpoint_root(links.sparkSession)
    ties = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    state = None
    while True:
        both = ties.unionByName(ties.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        large = both.where("low > high").join(smallest, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        up = large.unionByName(smallest.where("root < high").select("high", F.col("root").alias("low"))).distinct()

        lowest = up.groupBy("high").agg(F.min("low").alias("root"))
        small = up.join(lowest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        ties = small.unionByName(lowest.select("high", F.col("root").alias("low"))).distinct().checkpoint()

        now = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = ties.select(F.col("low").alias("id")).distinct()
    return ties.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionByName(roots.select("id", F.col("id").alias("component_id")))
