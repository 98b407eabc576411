"""Batch loading of the six static entity snapshots into the raw layer.

One load is a single lazy chain per entity:

    read text by name -> clean -> type -> validate -> split
        rejected rows (original text + broken rules) -> rejects table
        valid rows -> one survivor per key -> raw table

The validated frame is persisted (memory, spilling to disk) because both
writes consume it; a lost executor only means recomputing its partitions from
the source.  Deduplication is a grouped aggregate with map-side combining (see
``operators.dedup``), so a hot key does not serialise the load.

Every snapshot load satisfies: input rows = loaded + rejected + dropped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, StringType

from ledgerline.functions.parse import parse_date
from ledgerline.functions.text import clean_cell, is_blank_key, trim_pad
from ledgerline.operators.conform import (
    ERRORS,
    clean_snapshot,
    errors_column,
    rejected_rows,
    rule_checks,
    select_by_name,
    valid_rows,
    validate_snapshot,
)
from ledgerline.operators.contracts import ACCOUNTS, BRANCHES, CARDS, CUSTOMERS, ENTITIES, LOANS, MERCHANTS, EntityContract
from ledgerline.operators.dedup import contract_order, count_copies, keep_first_per_key
from ledgerline.session import scratch_dir
from ledgerline.sinks.tables import read_snapshot, write_snapshot
from ledgerline.sources.files import read_source


def survivors(valid: DataFrame, contract: EntityContract) -> DataFrame:
    """One row per key of valid, typed rows, chosen by the contract's preference."""
    return keep_first_per_key(valid, contract.key, contract_order(valid, contract.key, contract.prefer))


def loaded_rows(snapshot: DataFrame, contract: EntityContract) -> DataFrame:
    """The rows a load would write to the raw table, computed lazily without writing."""
    validated = validate_snapshot(snapshot, contract, keep_original=False)
    return survivors(valid_rows(validated, contract), contract)


@dataclass
class LoadResult:
    entity: str
    input_rows: int
    loaded_rows: int
    rejected_rows: int
    dropped_rows: int
    raw_path: str
    rejects_path: str


def load_snapshot(snapshot: DataFrame, contract: EntityContract, raw_root: str, rejects_root: str) -> LoadResult:
    """Validate, deduplicate and write one snapshot; return its row accounting.

    The raw table is replaced as a whole (a new committed snapshot version), and
    rejected rows keep their original text with the broken rule names.
    """
    validated = validate_snapshot(snapshot, contract).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw_path = f"{raw_root.rstrip('/')}/{contract.entity}"
        rejects_path = f"{rejects_root.rstrip('/')}/{contract.entity}"
        write_snapshot(rejected_rows(validated, contract), rejects_path)
        # Sorted by key, so that a lookup by id reads one row group of a file.
        write_snapshot(survivors(valid_rows(validated, contract), contract).sortWithinPartitions(contract.key), raw_path)
        counts = validated.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size(ERRORS) > 0).alias("rej")).first()
    finally:
        validated.unpersist()
    spark = snapshot.sparkSession
    loaded = read_snapshot(spark, raw_path).count()
    total, rejected = counts["n"], counts["rej"]
    return LoadResult(contract.entity, total, loaded, rejected, total - rejected - loaded, raw_path, rejects_path)


def ingest_entity(spark: SparkSession, source_dir: str, contract: EntityContract, warehouse_root: str | None = None) -> LoadResult:
    """Load one entity snapshot from ``source_dir`` into ``warehouse_root``."""
    root = warehouse_root or scratch_dir(spark, "warehouse")
    snapshot = select_by_name(read_source(spark, source_dir, contract.entity), contract.columns)
    return load_snapshot(snapshot, contract, f"{root}/raw", f"{root}/rejects")


def _ingest_and_read(spark: SparkSession, source_dir: str, contract: EntityContract) -> DataFrame:
    result = ingest_entity(spark, source_dir, contract)
    return read_snapshot(spark, result.raw_path)


def ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customers snapshot; returns the raw customers table as written."""
    return _ingest_and_read(spark, source_dir, CUSTOMERS)


def ingest_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the accounts snapshot; account ids keep their leading zeros."""
    return _ingest_and_read(spark, source_dir, ACCOUNTS)


def ingest_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the cards snapshot, keeping the latest issue of a reissued card."""
    return _ingest_and_read(spark, source_dir, CARDS)


def ingest_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the loans snapshot; interest rates become percent."""
    return _ingest_and_read(spark, source_dir, LOANS)


def ingest_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the merchants snapshot; long names are kept whole."""
    return _ingest_and_read(spark, source_dir, MERCHANTS)


def ingest_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the branches snapshot."""
    return _ingest_and_read(spark, source_dir, BRANCHES)


LOAD_REPORT_SCHEMA = "entity string, input_rows bigint, loaded_rows bigint, rejected_rows bigint, dropped_rows bigint"


def ingest_all(spark: SparkSession, source_dir: str, warehouse_root: str) -> dict[str, LoadResult | Exception]:
    """Run the six entity loads independently and concurrently.

    Each load is submitted from its own thread, so Spark schedules their jobs
    side by side and small entities do not leave the cluster idle.  One load
    failing does not stop the others; its exception is returned in its place.
    """

    def load(name: str) -> LoadResult | Exception:
        try:
            return ingest_entity(spark, source_dir, ENTITIES[name], warehouse_root)
        except Exception as exc:  # a failed entity is reported, the rest still load
            return exc

    names = sorted(ENTITIES)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(load, names)))


def ingest_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, loaded, rejected and dropped per entity in one batch load."""
    results = ingest_all(spark, source_dir, scratch_dir(spark, "warehouse"))
    rows = []
    for name, r in results.items():
        if isinstance(r, Exception):
            rows.append((name, None, None, None, None))
        else:
            rows.append((name, r.input_rows, r.loaded_rows, r.rejected_rows, r.dropped_rows))
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def ingest_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The correction queue of one batch load of all six entities.

    One row per rejected input row: the entity, the row's original key text,
    the whole original row as JSON (null cells kept), and the broken rules.
    """
    results = ingest_all(spark, source_dir, scratch_dir(spark, "warehouse"))
    parts = []
    for name, result in sorted(results.items()):
        if isinstance(result, Exception):
            raise result
        contract = ENTITIES[name]
        rejects = read_snapshot(spark, result.rejects_path)
        parts.append(
            rejects.select(
                F.lit(name).alias("entity"),
                F.col(contract.key).alias("key_text"),
                F.to_json(F.struct(*contract.columns), {"ignoreNullFields": "false"}).alias("original_row"),
                F.col(ERRORS).alias("errors"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Single-operator views of the load, each over the whole snapshot.


def entity_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers snapshot cleaned: trimmed, tokens nulled, NFC names, code case."""
    return clean_snapshot(read_source(spark, source_dir, "customers"), CUSTOMERS)


def cast_to_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accounts snapshot cleaned (no case change) and cast to contract types."""
    snapshot = select_by_name(read_source(spark, source_dir, "accounts"), ACCOUNTS.columns)
    return snapshot.select(*[f.typed(clean_cell(F.col(f.name))).alias(f.name) for f in ACCOUNTS.fields])


def entity_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customers row's cleaned key and dates with the list of broken rules."""
    snapshot = select_by_name(read_source(spark, source_dir, "customers"), CUSTOMERS.columns)
    cleaned = snapshot.select(*[clean_cell(F.col(c)).alias(c) for c in CUSTOMERS.columns])
    cmap = {c: F.col(c) for c in CUSTOMERS.columns}
    tmap = {f.name: f.typed(F.col(f.name)) for f in CUSTOMERS.fields}
    return cleaned.select(
        "customer_id", "birth_date", "created_at", "updated_at", errors_column(rule_checks(CUSTOMERS, cmap, tmap)).alias("errors")
    )


def ingest_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the accounts snapshot breaking each rule, and breaking any ('*')."""
    snapshot = select_by_name(read_source(spark, source_dir, "accounts"), ACCOUNTS.columns)
    cleaned = snapshot.select(*[clean_cell(F.col(c)).alias(c) for c in ACCOUNTS.columns])
    cmap = {c: F.col(c) for c in ACCOUNTS.columns}
    tmap = {f.name: f.typed(F.col(f.name)) for f in ACCOUNTS.fields}
    checks = rule_checks(ACCOUNTS, cmap, tmap)
    any_broken = checks[0][1]
    for _, broken in checks[1:]:
        any_broken = any_broken | broken
    counts = cleaned.agg(*[F.count_if(b).alias(f"c{i}") for i, (_, b) in enumerate(checks)], F.count_if(any_broken).alias("all"))
    pairs = [F.struct(F.lit(name).alias("rule"), F.col(f"c{i}").alias("n_rows")) for i, (name, _) in enumerate(checks)]
    pairs.append(F.struct(F.lit("*").alias("rule"), F.col("all").alias("n_rows")))
    return counts.select(F.explode(F.array(*pairs)).alias("x")).select("x.rule", F.col("x.n_rows").cast("long").alias("n_rows"))


def entity_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per trimmed card key as stored text: the latest issue of each card.

    The latest valid ``issued_on`` wins (missing or invalid ranks lowest), then
    the greatest ``updated_at`` text, then the row smallest in all columns.
    """
    cards = read_source(spark, source_dir, "cards").select(*CARDS.columns)
    keyed = cards.filter(~is_blank_key("card_id"))
    order = [(parse_date(F.col("issued_on")), DateType(), True), (F.col("updated_at"), StringType(), True)]
    order += [(F.col(c), StringType(), False) for c in CARDS.columns]
    return keep_first_per_key(keyed, trim_pad(F.col("card_id")), order, key_name="card_id")


def exact_row_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers rows as stored, with how many input rows equal each."""
    return count_copies(read_source(spark, source_dir, "customers").select(*CUSTOMERS.columns))


def entity_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the merchants snapshot into its raw table twice; read the table back.

    Each load replaces the table's contents as a new committed version, so the
    second load does not double any row.
    """
    raw = f"{scratch_dir(spark, 'raw')}/merchants"
    snapshot = read_source(spark, source_dir, "merchants").select(*MERCHANTS.columns)
    write_snapshot(snapshot, raw)
    write_snapshot(snapshot, raw)
    return read_snapshot(spark, raw)
