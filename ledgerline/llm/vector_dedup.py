"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction; a vector passes the filters whose cosine with it
exceeds a bound that few directions reach.  Vectors close to each other pass
mostly the same filters, so only vectors that share one are compared.

Millions of directions come from a product code: the (randomly rotated)
vector is cut into blocks, each block has a small code of random directions,
and every combination of one direction per block is a filter.  A vector's
filters are listed without trying them all, since a combination's score is
the sum of its blocks' scores.  The bound is each vector's own, such that
``FILTERS`` directions exceed it: under one bound for all, many vectors would
pass no filter and others thousands.  Several codes even out chance; two vectors at a cosine of 0.9
share about twenty filters, so a missed link is improbable.

Equal vectors form one class and are compared once.  The similarity of each
candidate pair is computed in double precision, so no false link stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.session import scratch_dir

BLOCKS = 4
CODES = 4
FILTERS = 30


class CapFilters:
    """A product code for vectors of one dimension, the same in every task."""

    def __init__(self, dimension: int, per_block: int, seed: int) -> None:
        random = np.random.default_rng([seed, dimension])
        self.rotation = np.linalg.qr(random.standard_normal((dimension, dimension)))[0]
        self.cuts = [round(k * dimension / BLOCKS) for k in range(BLOCKS + 1)]
        self.codes = []
        for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True):
            code = random.standard_normal((per_block, b - a))
            self.codes.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12))
        self.per_block = per_block

    def passed(self, vector: np.ndarray) -> np.ndarray:
        """Numbers of the ``FILTERS`` directions closest to ``vector``."""
        turned = vector @ self.rotation
        scores = [code @ turned[a:b] for code, a, b in zip(self.codes, self.cuts[:-1], self.cuts[1:], strict=True)]
        left, right = np.add.outer(scores[0], scores[1]).ravel(), np.add.outer(scores[2], scores[3]).ravel()
        # The best sums use only the best of either half.
        left_best, right_best = np.argpartition(-left, FILTERS)[:FILTERS], np.argpartition(-right, FILTERS)[:FILTERS]
        best = np.argpartition(-np.add.outer(left[left_best], right[right_best]).ravel(), FILTERS)[:FILTERS]
        return left_best[best // FILTERS] * self.per_block**2 + right_best[best % FILTERS]


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Links and components among ``vectors`` (``vec_id``, ``embedding`` array).

    Null, empty and zero vectors, those with null or non-finite components and
    rows without an id link with nothing.  Vectors of different dimensions
    never link.  Rows with equal ids each count as a vector.  Other columns are ignored.

    Returns a row per row: ``vec_id``, ``n_links`` (other vectors within the
    similarity), ``component_id`` (smallest id reachable by links, or its own)
    and ``kept`` (whether the row represents its component).
    """
    spark = vectors.sparkSession
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", F.when(finite & F.col("vec_id").isNotNull(), doubles).alias("v"))
    largest = F.array_max(F.transform("v", F.abs))
    scaled = F.when(largest > 0, F.transform("v", lambda x: x / largest))  # keeps squares of extreme components finite
    rows = rows.select("vec_id", scaled.alias("v"))
    classes = rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    path = scratch_dir(spark, "distinct-vectors")
    classes.withColumn("norm", F.sqrt(dot(F.col("v"), F.col("v")))).write.parquet(path)
    classes = spark.read.parquet(path)

    # The number of filters grows with that of vectors, so a filter's list stays short.
    per_block = int(np.ceil(64 * max(1.0, classes.count() / 50_000) ** (1 / BLOCKS)))

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, list[CapFilters]] = {}
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                passed = []
                for v, norm in zip(part["v"], part["norm"], strict=True):
                    if len(v) not in codes:
                        codes[len(v)] = [CapFilters(len(v), per_block, seed) for seed in range(CODES)]
                    unit = np.asarray(v) / norm
                    passed += [code.passed(unit) for code in codes[len(v)]]
                yield pd.DataFrame({
                    "rep": np.repeat(part["rep"].to_numpy(), CODES * FILTERS), "dimension": np.repeat([len(v) for v in part["v"]], CODES * FILTERS),
                    "code": np.tile(np.repeat(np.arange(CODES), FILTERS), len(part)), "filter": np.concatenate(passed),
                })

    path = scratch_dir(spark, "vector-filters")
    classes.select("rep", "v", "norm").mapInPandas(filters, "rep long, dimension int, code int, filter long").write.parquet(path)
    passed = spark.read.parquet(path)
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("filter", "code", "dimension")]
    together = passed.alias("x").join(passed.alias("y"), [*same, F.col("x.rep") < F.col("y.rep")])
    candidates = together.select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct()

    side = lambda name: classes.select(F.col("rep").alias(name), F.col("v").alias(f"{name}_v"), F.col("norm").alias(f"{name}_norm"), F.col("copies").alias(f"{name}_copies"))
    compared = candidates.join(side("a"), "a").join(side("b"), "b")
    path = scratch_dir(spark, "vector-links")
    compared.where(dot(F.col("a_v"), F.col("b_v")) / (F.col("a_norm") * F.col("b_norm")) >= least_cosine).select("a", "b", "a_copies", "b_copies").write.parquet(path)
    links = spark.read.parquet(path)

    each_way = links.select(F.col("a").alias("rep"), F.col("b_copies").alias("n")).unionByName(links.select(F.col("b").alias("rep"), F.col("a_copies").alias("n")))
    linked = each_way.groupBy("rep").agg(F.sum("n").alias("others"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("id", "rep")
    by_class = classes.join(linked, "rep", "left").join(components, "rep", "left")
    by_class = by_class.select("v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id"))
    result = rows.join(by_class, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
