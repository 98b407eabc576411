"""The transaction consumer: topic -> dead letters + duplicate-free raw table.

A Structured Streaming query reads the topic in bounded micro-batches and runs
``foreachBatch`` with two sinks per batch:

1. **Dead letters.** Invalid messages, unchanged, with their reason, written
   with overwrite to ``dead_letters/batch_id=<n>``.  A retried batch has the
   same id and the same messages (the offset log is written before the batch
   runs), so it replaces its own output and each invalid message is stored
   exactly once.
2. **Merge.** Valid messages are cleaned, reduced to the earliest delivery per
   ``transaction_id`` within the batch, and merged into the raw transactions
   table by a left anti join on the stored ids, so redelivery, replays and a
   retry after a failure between the two sinks add nothing.  An index by id
   tells which ids are stored, so a batch doesn't read the whole history.

Stream progress lives in the checkpoint folder; restarting the query with the
same checkpoint resumes after the last committed batch.  No watermark is used:
a transaction published weeks late is still stored.

The raw table carries the winning message's topic position
(``_published_at``, ``_msg_partition``, ``_msg_offset``) for lineage; readers
use ``read_raw_transactions``, which returns the ten transaction columns.

The earliest delivery of an id wins even when it arrives in a later batch
(offsets need not follow publication): a valid message that is published
earlier than the stored version of its id is written to
a small revisions table, once per batch id, as a pair of signed rows (+1 for
the new version, -1 for the one it replaces).  ``read_raw_transactions``
overlays the revisions, and the running totals add the signed rows, so both
stay exact.  Without revisions (the usual case) reads are plain scans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ledgerline.functions.text import PAD_CHARS
from ledgerline.operators.dedup import keep_first_per_key
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.lookup import get_by_id
from ledgerline.session import adaptive_execution
from ledgerline.sinks.key_index import FILE, KeyIndex
from ledgerline.sinks.tables import append, child_names, ensure_table, path_exists
from ledgerline.streaming.events import TOPIC_COLUMNS, TOPIC_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA, cleaned_transactions, dead_letter_rows, rows_for_sinks, with_reason

LINEAGE = [("_published_at", TimestampType()), ("_msg_partition", IntegerType()), ("_msg_offset", LongType())]
RAW_SCHEMA = TRANSACTION_SCHEMA + ", _published_at timestamp, _msg_partition int, _msg_offset bigint"
RAW_COLUMNS = TRANSACTION_COLUMNS + [c for c, _ in LINEAGE]
REVISION_FILE_SCHEMA = RAW_SCHEMA + ", _sign int"
REVISION_SCHEMA = REVISION_FILE_SCHEMA + ", batch_id int"
DEAD_LETTER_SCHEMA = TOPIC_SCHEMA + ", reason string"
MERGE_PARTITION_ROWS = 100_000


@dataclass(frozen=True)
class ConsumerPaths:
    """Where the consumer keeps its tables and stream progress."""

    raw_transactions: str
    dead_letters: str
    checkpoint: str
    revisions: str
    transaction_index: str

    @classmethod
    def under(cls, root: str) -> "ConsumerPaths":
        root = root.rstrip("/")
        return cls(
            f"{root}/raw/transactions",
            f"{root}/dead_letters/transactions",
            f"{root}/_checkpoints/consumer",
            f"{root}/raw/transaction_revisions",
            f"{root}/raw/transaction_index",
        )


def transaction_index(paths: ConsumerPaths) -> KeyIndex:
    """Stored transaction ids with the topic position and the file of their row."""
    schema = StructType([StructField("transaction_id", StringType()), *[StructField(c, t) for c, t in LINEAGE]])
    return KeyIndex(paths.raw_transactions, paths.transaction_index, schema)


BatchHook = Callable[[int], None]


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The topic stored as Parquet segment files, read as a bounded stream.

    Each micro-batch takes at most ``max_files_per_trigger`` new segments.
    """
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int) -> DataFrame:
    """The topic read from Kafka, mapped to the consumer's five columns.

    Requires the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .load()
    )
    return from_kafka_records(raw)


def from_kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) as the consumer's five columns."""
    return raw.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("published_at"),
    )


@dataclass(frozen=True)
class BatchHooks:
    """Callbacks around a micro-batch's sinks, for monitoring and failure drills."""

    before_batch: BatchHook | None = None
    after_dead_letters: BatchHook | None = None


def process_batch(batch: DataFrame, batch_id: int, paths: ConsumerPaths, hooks: BatchHooks | None = None) -> None:
    """Both sinks of one micro-batch; safe to run again for the same batch id."""
    hooks = hooks or BatchHooks()
    if hooks.before_batch is not None:
        hooks.before_batch(batch_id)
    validated = rows_for_sinks(with_reason(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dead_letter_rows(validated).write.mode("overwrite").parquet(f"{paths.dead_letters}/batch_id={batch_id}")
        if hooks.after_dead_letters is not None:
            hooks.after_dead_letters(batch_id)
        cleaned = cleaned_transactions(validated).select(
            *TRANSACTION_COLUMNS,
            F.col("published_at").alias("_published_at"),
            F.col("msg_partition").alias("_msg_partition"),
            F.col("msg_offset").alias("_msg_offset"),
        )
        merge_batch(cleaned, batch_id, paths)
    finally:
        validated.unpersist()


def _lineage_key(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}") for c, _ in LINEAGE])


def _revisions(spark: SparkSession, paths: ConsumerPaths, exclude_batch: int | None = None) -> DataFrame | None:
    """Rows that replaced stored ones, with lineage; None where there have never been any."""
    if not path_exists(spark, paths.revisions):
        return None
    revisions = spark.read.schema(REVISION_SCHEMA).parquet(paths.revisions)
    if exclude_batch is not None:
        revisions = revisions.filter(F.col("batch_id") != exclude_batch)
    return revisions.filter(F.col("_sign") == 1).select(*RAW_COLUMNS)


def current_versions(spark: SparkSession, paths: ConsumerPaths, exclude_batch: int | None = None, files: list[str] | None = None) -> DataFrame:
    """The stored version of every id (raw rows overlaid with revisions), with lineage.

    ``files`` limits the raw rows to those of some files of the table.
    """
    raw = spark.read.schema(RAW_SCHEMA).parquet(*([paths.raw_transactions] if files is None else files))
    added = _revisions(spark, paths, exclude_batch)
    if added is None:
        return raw
    revised_ids = added.select("transaction_id").distinct()
    ids_side, _ = broadcast_if_small(revised_ids)
    untouched = raw.join(ids_side, "transaction_id", "left_anti")
    candidates = raw.join(ids_side, "transaction_id", "left_semi").unionByName(added)
    resolved = keep_first_per_key(candidates, "transaction_id", [(F.col(c), t, False) for c, t in LINEAGE])
    return untouched.unionByName(resolved.select(*raw.columns))


def stored_transaction(spark: SparkSession, paths: ConsumerPaths, transaction_id: str | None) -> DataFrame:
    """One stored transaction by its id, read from the file that the index names; writes nothing."""
    wanted = (transaction_id or "").strip(PAD_CHARS)
    files = transaction_index(paths).files_with(spark.createDataFrame([(wanted,)], "transaction_id string")) if wanted else []
    if not files:
        return spark.createDataFrame([], TRANSACTION_SCHEMA)
    return get_by_id(current_versions(spark, paths, files=files), "transaction_id", transaction_id).select(*TRANSACTION_COLUMNS)


def stored_positions(first: DataFrame, keys: DataFrame, batch_id: int, paths: ConsumerPaths) -> DataFrame:
    """Topic position and file of the stored ids among ``keys`` (the ids of ``first``, perhaps marked for broadcast).

    A revised id has the position of its last revision, which is its earliest.
    """
    entries = transaction_index(paths).entries(first.select("transaction_id")).join(keys, "transaction_id", "left_semi")
    added = _revisions(first.sparkSession, paths, batch_id)
    if added is None:
        return entries
    revised = added.join(keys, "transaction_id", "left_semi").groupBy("transaction_id").agg(F.min(_lineage_key()).alias("r"))
    latest = F.coalesce(F.col("r"), _lineage_key())
    return entries.join(revised, "transaction_id", "left").select("transaction_id", latest.alias("at"), FILE).select("transaction_id", "at.*", FILE)


def merge_batch(cleaned: DataFrame, batch_id: int, paths: ConsumerPaths) -> None:
    """Merge one batch's valid transactions into the raw table.

    The earliest delivery per id in the batch is compared with the stored
    positions of the batch's ids, looked up once in the index by id (the batch
    keys are broadcast after a bounded count, so nothing is shuffled): ids not
    stored yet are appended, and stored ids whose earlier delivery arrives now
    get a signed revision pair, for which alone whole stored rows are read, from
    the files that hold them.  Revisions
    of this same batch id are ignored in the lookup and written only once, so
    a retried batch appends and records nothing twice.
    """
    spark = cleaned.sparkSession
    first = keep_first_per_key(cleaned, "transaction_id", [(F.col(c), t, False) for c, t in LINEAGE])
    # Every step below runs a task per partition of these rows, so their number follows the batch's size.
    partitions = max(spark.sparkContext.defaultParallelism, cleaned.count() // MERGE_PARTITION_ROWS)
    first = first.coalesce(partitions).persist(StorageLevel.MEMORY_AND_DISK)
    stored = None
    try:
        keys, small = broadcast_if_small(first.select("transaction_id"))
        stored = stored_positions(first, keys, batch_id, paths).persist(StorageLevel.MEMORY_AND_DISK)
        any_stored = not stored.isEmpty()
        new_rows = first
        if any_stored:  # otherwise, as in a first load, all rows are new and none is shuffled to find that out
            stored_ids = stored.select("transaction_id")
            new_rows = first.join(F.broadcast(stored_ids) if small else stored_ids, "transaction_id", "left_anti")
        # Files follow the batch's size, not the number of shuffle partitions: later batches and streams open each one.
        append(new_rows.select(*RAW_COLUMNS).hint("rebalance").sortWithinPartitions("transaction_id"), paths.raw_transactions)
        target = f"{paths.revisions}/batch_id={batch_id}"
        # Only an id stored before this batch can be revised.
        if not any_stored or path_exists(spark, f"{target}/_SUCCESS"):
            return
        # Equal content counts too: its position decides against deliveries still to come.
        earlier = first.alias("n").join(stored.alias("o"), "transaction_id").filter(_lineage_key("n.") < _lineage_key("o.")).select("transaction_id", FILE)
        files = [f"{paths.raw_transactions}/{r[0]}" for r in earlier.select(FILE).distinct().collect()]
        if not files:
            return
        earlier_ids, _ = broadcast_if_small(earlier.select("transaction_id"))
        replaced = current_versions(spark, paths, batch_id, files).join(earlier_ids, "transaction_id", "left_semi")
        pairs = first.alias("n").join(replaced.alias("o"), "transaction_id").select(
            "transaction_id",
            F.explode(
                F.array(
                    F.struct(F.lit(1).alias("_sign"), *[F.col(f"n.{c}").alias(c) for c in RAW_COLUMNS[1:]]),
                    F.struct(F.lit(-1).alias("_sign"), *[F.col(f"o.{c}").alias(c) for c in RAW_COLUMNS[1:]]),
                )
            ).alias("r"),
        ).select("transaction_id", "r.*")
        pairs.select(*RAW_COLUMNS, "_sign").hint("rebalance").write.mode("overwrite").parquet(target)
    finally:
        first.unpersist()
        if stored is not None:
            stored.unpersist()


def start_consumer(
    spark: SparkSession,
    topic: DataFrame,
    paths: ConsumerPaths,
    hooks: BatchHooks | None = None,
    available_now: bool = True,
):
    """Start the consumer query over a streaming topic DataFrame."""
    ensure_table(spark, paths.raw_transactions, spark.createDataFrame([], RAW_SCHEMA).schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        with adaptive_execution(batch.sparkSession):
            process_batch(batch, batch_id, paths, hooks)

    writer = topic.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def load_topic_batch(spark: SparkSession, messages: DataFrame, paths: ConsumerPaths) -> None:
    """Consume a static slice of the topic with the same code as one micro-batch.

    Streamed batches count up from 0, static ones down from -2, so neither replaces the other's output.
    """
    used = [int(name.partition("=")[2]) for name in child_names(spark, paths.dead_letters) if name.startswith("batch_id=")]
    batch_id = min([-1, *used]) - 1
    ensure_table(spark, paths.raw_transactions, spark.createDataFrame([], RAW_SCHEMA).schema)
    process_batch(messages, batch_id, paths)


def run_consumer_until_drained(spark: SparkSession, topic: DataFrame, paths: ConsumerPaths, hooks: BatchHooks | None = None) -> None:
    """Run the consumer over everything available now and wait for it to finish."""
    query = start_consumer(spark, topic, paths, hooks)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_raw_transactions(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    """The stored transactions: one row per transaction id, ten columns."""
    return current_versions(spark, paths).select(*TRANSACTION_COLUMNS)


def read_signed_changes(spark: SparkSession, paths: ConsumerPaths, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of stored transactions as signed rows: +1 per first stored
    version, and the +1/-1 pairs of every revision."""
    raw = (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(paths.raw_transactions)
        .select(*TRANSACTION_COLUMNS, F.lit(1).alias("_sign"))
    )
    if not path_exists(spark, paths.revisions):
        ensure_table(spark, f"{paths.revisions}/batch_id=-1", spark.createDataFrame([], REVISION_FILE_SCHEMA).schema)
    revisions = (
        spark.readStream.schema(REVISION_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(paths.revisions)
        .select(*TRANSACTION_COLUMNS, "_sign")
    )
    return raw.unionByName(revisions)


def read_dead_letters(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    """Every dead-lettered message once, with its reason, also if several loads read it."""
    if not path_exists(spark, paths.dead_letters):
        return spark.createDataFrame([], DEAD_LETTER_SCHEMA)
    return spark.read.parquet(paths.dead_letters).select(*TOPIC_COLUMNS, "reason").dropDuplicates(["msg_partition", "msg_offset"])
