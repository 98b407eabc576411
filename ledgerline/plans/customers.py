"""Customer tables beyond the plain load: one table from two sources, and the history of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.conform import valid_rows, validate_snapshot
from ledgerline.operators.contracts import CUSTOMERS, EntityContract
from ledgerline.operators.dedup import contract_order, keep_first_per_key
from ledgerline.plans.ingest import loaded_rows
from ledgerline.session import scratch_dir
from ledgerline.sinks.tables import read_snapshot, write_snapshot
from ledgerline.sources.files import read_source

TRACKED = ["segment", "kyc_status", "branch_id"]


def merge_sources(snapshot: DataFrame, database: DataFrame, contract: EntityContract) -> DataFrame:
    """Loaded rows of two sources as one table; the snapshot wins wherever it has a value.

    ``origin`` tells where the key was found, ``filled`` names the columns
    taken from the database, ``conflicts`` those in which both have different values.
    """
    others = sorted(set(contract.columns) - {contract.key})
    side = lambda df, name: df.select(contract.key, F.struct(*others).alias(name))
    both = side(snapshot, "s").join(side(database, "d"), contract.key, "full")
    s, d = (lambda c: F.col(f"s.{c}")), (lambda c: F.col(f"d.{c}"))
    named = lambda when: F.array_compact(F.array(*[F.when(when(c), F.lit(c)) for c in others]))
    origin = F.when(F.col("d").isNull(), "snapshot").when(F.col("s").isNull(), "database").otherwise("both")
    return both.select(
        *[F.col(c) if c == contract.key else F.coalesce(s(c), d(c)).alias(c) for c in contract.columns],
        origin.alias("origin"),
        named(lambda c: s(c).isNull() & d(c).isNotNull()).alias("filled"),
        named(lambda c: s(c) != d(c)).alias("conflicts"),
    )


def versions(valid: DataFrame, contract: EntityContract, tracked: list[str]) -> DataFrame:
    """The periods in which a key's ``tracked`` columns kept their values.

    Of rows with equal key and ``updated_at``, the one a load prefers counts.
    They are reduced before the shuffle, so only a key's distinct times are sorted together.
    """
    moment = F.struct(contract.key, "updated_at")
    rows = keep_first_per_key(valid, moment, contract_order(valid, contract.key, contract.prefer)).select(contract.key, "updated_at", F.struct(*tracked).alias("state"))
    by_time = Window.partitionBy(contract.key).orderBy(F.col("updated_at").asc_nulls_first())
    starts = rows.withColumn("place", F.row_number().over(by_time)).withColumn("before", F.lag("state").over(by_time))
    starts = starts.where((F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        contract.key,
        F.row_number().over(by_time).alias("version"),
        "state.*",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_time).alias("valid_to"),
        F.lead("place").over(by_time).isNull().alias("is_current"),
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    write_snapshot(df, path)
    return read_snapshot(df.sparkSession, path, df.schema)


def merge_customer_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one customer table from the snapshot and its database copy, and read it back."""
    snapshot, database = (loaded_rows(read_source(spark, source_dir, name), CUSTOMERS) for name in ("customers", "customers_db"))
    return _written(merge_sources(snapshot, database, CUSTOMERS), "merged-customers")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every customer's segments, KYC statuses and branches with their periods, and read them back."""
    valid = valid_rows(validate_snapshot(read_source(spark, source_dir, "customers"), CUSTOMERS, keep_original=False), CUSTOMERS)
    return _written(versions(valid, CUSTOMERS, TRACKED), "customer-history")
