"""Staging, dimension, fact and mart tables of the warehouse.

Layers run raw -> staging -> warehouse (dimensions, fact) -> marts.  Each
builder is a ``DataFrame -> DataFrame`` function; ``refresh_warehouse`` writes
every layer in order and reads each layer back from storage before building
the next, which cuts lineage and lets a failed refresh restart from the last
written layer.

Scale notes:

* Aggregations group with map-side partial aggregation, so the hot merchant
  (about a tenth of all transactions) and hot accounts are pre-aggregated per
  task before the shuffle.  Distinct counts are planned by Spark as a
  two-level aggregation keyed by (group, value), which is equally skew-safe.
* Dimension joins go through ``operators.joins.join_dimension``: broadcast
  only after a bounded row count, otherwise a shuffled join with hot keys
  split off.
* The fact and staging tables are partitioned by ``txn_date`` so date filters
  prune whole folders.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.parse import MONEY, month_start, utc_date
from ledgerline.operators.contracts import ENTITIES
from ledgerline.operators.joins import join_dimension
from ledgerline.operators.positions import with_positions
from ledgerline.plans.ingest import loaded_rows
from ledgerline.session import scratch_dir
from ledgerline.sinks.tables import read_snapshot, write_snapshot
from ledgerline.sources.files import read_source
from ledgerline.streaming.events import TRANSACTION_COLUMNS, stored_transactions

# Money direction by transaction type (compared exactly, case-sensitive).
MONEY_IN_TYPES = ("deposit", "transfer_in", "refund")
MONEY_OUT_TYPES = ("purchase", "transfer_out", "withdrawal", "fee")

STAGING_COLUMNS = TRANSACTION_COLUMNS + ["txn_date", "direction"]


@dataclass
class Inputs:
    """Loaded entities and stored transactions computed from a source folder.

    Loaded entities are persisted (memory, spilling to disk) on first use,
    because a dimension is read once for its size check and again by its join;
    they are the small side of every join.
    """

    spark: SparkSession
    source_dir: str
    _entities: dict = field(default_factory=dict)

    def entity(self, name: str) -> DataFrame:
        if name not in self._entities:
            loaded = loaded_rows(read_source(self.spark, self.source_dir, name), ENTITIES[name])
            self._entities[name] = loaded.persist(StorageLevel.MEMORY_AND_DISK)
        return self._entities[name]

    def transactions(self, reused: bool = False) -> DataFrame:
        """Stored transactions; persisted only when the caller reads them more than once."""
        stored = stored_transactions(read_source(self.spark, self.source_dir, "txn_messages"))
        return stored.persist(StorageLevel.MEMORY_AND_DISK) if reused else stored


def _sum_money(c: str = "amount") -> F.Column:
    return F.sum(c).cast(MONEY)


# Staging


def staging_transactions_df(raw_transactions: DataFrame) -> DataFrame:
    """Raw transactions plus the UTC ``txn_date`` and the money ``direction``."""
    direction = F.when(F.col("txn_type").isin(*MONEY_IN_TYPES), F.lit("in")).when(
        F.col("txn_type").isin(*MONEY_OUT_TYPES), F.lit("out")
    )
    return raw_transactions.select(*TRANSACTION_COLUMNS, utc_date("txn_ts").alias("txn_date"), direction.alias("direction"))


# Dimensions


def dim_customer_df(customers: DataFrame, branches: DataFrame) -> DataFrame:
    branch_cols = branches.select("branch_id", "branch_name", "region")
    return join_dimension(customers.select("customer_id", "full_name", "segment", "kyc_status", "branch_id"), branch_cols, "branch_id").select(
        "customer_id", "full_name", "segment", "kyc_status", "branch_id", "branch_name", "region"
    )


def dim_account_df(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Each account with its customer's segment and that customer's branch name."""
    customer_branch = join_dimension(
        customers.select("customer_id", "segment", F.col("branch_id").alias("_branch")),
        branches.select(F.col("branch_id").alias("_branch"), "branch_name"),
        "_branch",
    ).select("customer_id", "segment", "branch_name")
    base = accounts.select("account_id", "customer_id", "account_type", "currency", "status", "balance", "opened_on")
    return join_dimension(base, customer_branch, "customer_id").select(
        "account_id", "customer_id", "account_type", "currency", "status", "balance", "opened_on", "segment", "branch_name"
    )


def dim_card_df(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    base = cards.select("card_id", "account_id", "card_type", "network", "status", "credit_limit", "issued_on")
    return join_dimension(base, accounts.select("account_id", "customer_id", "currency"), "account_id").select(
        "card_id", "account_id", "card_type", "network", "status", "credit_limit", "issued_on", "customer_id", "currency"
    )


def dim_merchant_df(merchants: DataFrame) -> DataFrame:
    return merchants.select("merchant_id", "merchant_name", "mcc", "category", "country", "status")


# Fact


def fact_transaction_df(staging: DataFrame, dim_account: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per staged transaction with account, customer, branch and merchant attributes."""
    with_account = join_dimension(staging, dim_account.select("account_id", "customer_id", "segment", "branch_name"), "account_id")
    with_merchant = join_dimension(with_account, merchants.select("merchant_id", "merchant_name"), "merchant_id")
    return with_merchant.select(*STAGING_COLUMNS, "customer_id", "segment", "branch_name", "merchant_name")


# Marts


def daily_segment_df(fact: DataFrame) -> DataFrame:
    return fact.groupBy("txn_date", "segment", "currency").agg(
        F.count(F.lit(1)).alias("txn_count"), _sum_money().alias("total_amount")
    )


def segment_totals_df(daily_segment: DataFrame) -> DataFrame:
    return daily_segment.groupBy("segment", "currency").agg(
        F.sum("txn_count").cast("long").alias("txn_count"), _sum_money("total_amount").alias("total_amount")
    )


def mart_read_df(daily_segment: DataFrame, segment: str, start: date, end: date) -> DataFrame:
    """A consumer's slice of the daily segment mart: one segment, an inclusive date range."""
    return daily_segment.filter(
        (F.col("segment") == F.lit(segment)) & F.col("txn_date").between(F.lit(start), F.lit(end))
    ).select("txn_date", "currency", "txn_count", "total_amount")


def merchant_daily_volume_df(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("merchant_id").isNotNull())
        .groupBy("txn_date", "merchant_id", "currency")
        .agg(
            F.max("merchant_name").alias("merchant_name"),
            F.count(F.lit(1)).alias("txn_count"),
            _sum_money().alias("total_amount"),
            F.countDistinct("account_id").alias("n_accounts"),
        )
    )


def branch_monthly_activity_df(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_start("txn_date").alias("month"), "branch_name", "currency").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_money().alias("total_amount"),
        F.countDistinct("customer_id").alias("n_customers"),
    )


def account_monthly_summary_df(staging: DataFrame) -> DataFrame:
    """Completed money movements per account, month and currency: in, out and net."""
    done = staging.filter((F.col("status") == "completed") & F.col("txn_date").isNotNull())
    zero = F.lit(0).cast(MONEY)
    agg = done.groupBy("account_id", month_start("txn_date").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.coalesce(F.sum(F.when(F.col("direction") == "in", F.col("amount"))), zero).alias("_in"),
        F.coalesce(F.sum(F.when(F.col("direction") == "out", F.col("amount"))), zero).alias("_out"),
    )
    return agg.select(
        "account_id",
        "month",
        "currency",
        "n_txn",
        F.col("_in").cast(MONEY).alias("total_in"),
        F.col("_out").cast(MONEY).alias("total_out"),
        (F.col("_in") - F.col("_out")).cast(MONEY).alias("net"),
    )


def account_balances_df(accounts: DataFrame, staging: DataFrame) -> DataFrame:
    """Every account's balance rolled forward by the completed transactions since its ``updated_at``.

    Only transactions in the account's own currency count.  Without a balance or
    an ``updated_at`` there is no current balance.
    """
    done = staging.where((F.col("status") == "completed") & F.col("direction").isNotNull() & F.col("amount").isNotNull())
    since = accounts.select("account_id", F.col("currency").alias("_currency"), F.col("updated_at").alias("_since"))
    later = join_dimension(done.select("account_id", "currency", "direction", "amount", "txn_ts"), since, "account_id", how="inner")
    later = later.where((F.col("currency") == F.col("_currency")) & (F.col("txn_ts") > F.col("_since")))
    moved = lambda direction: F.sum(F.when(F.col("direction") == direction, F.col("amount")))
    sums = later.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_since"), moved("in").alias("_in"), moved("out").alias("_out"), F.max("txn_ts").alias("last_txn_ts"))
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY)
    balance = F.when(F.col("updated_at").isNotNull(), F.col("balance") + total("_in") - total("_out"))
    return accounts.join(sums, "account_id", "left").select(
        "account_id",
        "currency",
        "balance",
        "updated_at",
        F.coalesce("n_since", F.lit(0)).cast("long").alias("n_since"),
        total("_in").alias("total_in"),
        total("_out").alias("total_out"),
        "last_txn_ts",
        balance.cast(MONEY).alias("current_balance"),
    )


def customer_portfolio_df(customers: DataFrame, accounts: DataFrame, cards: DataFrame, loans: DataFrame) -> DataFrame:
    """Accounts, cards and loans per loaded customer; every input is pre-aggregated by key."""
    acc = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    cards_per_account = cards.groupBy("account_id").agg(F.count(F.lit(1)).alias("_cards"))
    card = (
        join_dimension(cards_per_account, accounts.select("account_id", "customer_id"), "account_id", how="inner")
        .groupBy("customer_id")
        .agg(F.sum("_cards").cast("long").alias("n_cards"))
    )
    loan = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_loans"), _sum_money("principal").alias("total_principal"))
    out = customers.select("customer_id").join(acc, "customer_id", "left").join(card, "customer_id", "left").join(loan, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"),
        F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards"),
        F.coalesce("n_loans", F.lit(0)).cast("long").alias("n_loans"),
        "total_principal",
    )


def loan_book_by_product_df(loans: DataFrame) -> DataFrame:
    return loans.groupBy("product", "status").agg(
        F.count(F.lit(1)).alias("n_loans"),
        _sum_money("principal").alias("total_principal"),
        F.avg(F.col("interest_rate").cast("double")).alias("avg_interest_rate"),
        F.avg(F.col("term_months").cast("double")).alias("avg_term_months"),
    )


def top_merchants_by_month_df(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` merchants by completed amount per month and currency.

    Amounts are first aggregated per merchant (map-side combined); the ranking
    window then holds at most one row per merchant for each month and currency.
    """
    done = fact.filter((F.col("status") == "completed") & F.col("merchant_id").isNotNull() & F.col("txn_date").isNotNull())
    per_merchant = done.groupBy(month_start("txn_date").alias("month"), "currency", "merchant_id").agg(
        F.max("merchant_name").alias("merchant_name"),
        F.coalesce(_sum_money(), F.lit(0).cast(MONEY)).alias("total_amount"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    rank = F.row_number().over(Window.partitionBy("month", "currency").orderBy(F.col("total_amount").desc(), F.col("merchant_id").asc()))
    return per_merchant.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top_n).select(
        "month", "currency", "rank", "merchant_id", "merchant_name", "total_amount", "txn_count"
    )


def merchant_concentration_df(staging: DataFrame) -> DataFrame:
    """Per day, the busiest merchant's share of the transactions that name a merchant.

    Counted per (day, merchant) first and then per day, both combined
    map-side, so the hot merchant never gathers in one task; the busiest
    merchant is a grouped minimum over (-count, merchant_id), ties going to the
    smallest id.
    """
    per_merchant = (
        staging.filter(F.col("merchant_id").isNotNull() & F.col("txn_date").isNotNull())
        .groupBy("txn_date", "merchant_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = per_merchant.groupBy("txn_date").agg(
        F.sum("n").cast("long").alias("n_txn"),
        F.count(F.lit(1)).alias("n_merchants"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("merchant_id"))).alias("top"),
    )
    return per_day.select(
        "txn_date",
        "n_txn",
        "n_merchants",
        F.col("top.merchant_id").alias("top_merchant_id"),
        (-F.col("top.neg")).alias("top_txn"),
        ((-F.col("top.neg")) / F.col("n_txn")).alias("top_share"),
    )


def mart_totals_check_df(staging: DataFrame, segment_totals: DataFrame) -> DataFrame:
    """Per currency, staged raw totals against segment mart totals."""
    raw = staging.groupBy("currency").agg(F.count(F.lit(1)).alias("raw_count"), _sum_money().alias("raw_total"))
    mart = segment_totals.groupBy(F.col("currency").alias("_currency")).agg(
        F.sum("txn_count").cast("long").alias("mart_count"), _sum_money("total_amount").alias("mart_total")
    )
    joined = raw.join(mart, raw["currency"].eqNullSafe(mart["_currency"]), "full")
    return joined.select(
        F.coalesce("currency", "_currency").alias("currency"),
        "raw_count",
        "raw_total",
        "mart_count",
        "mart_total",
        (F.col("raw_count").eqNullSafe(F.col("mart_count")) & F.col("raw_total").eqNullSafe(F.col("mart_total"))).alias("matches"),
    )


def assert_mart_totals(check: DataFrame) -> None:
    """Fail the load when any currency's mart totals differ from the staged totals."""
    bad = check.filter(~F.col("matches")).limit(20).collect()
    if bad:
        raise AssertionError(f"mart totals do not match staged totals: {[r.asDict() for r in bad]}")


def account_transactions_df(staging: DataFrame, account_id: str, start: date, end: date) -> DataFrame:
    """One account's staged transactions in a date range, numbered newest first.

    Numbering uses distributed row positions, so even the busiest account is
    never gathered into one task.
    """
    rows = staging.filter((F.col("account_id") == F.lit(account_id)) & F.col("txn_date").between(F.lit(start), F.lit(end)))
    numbered = with_positions(rows, [F.col("txn_ts").desc_nulls_last(), F.col("transaction_id").asc_nulls_last()], "_pos")
    return numbered.select(*STAGING_COLUMNS, (F.col("_pos") + 1).alias("seq"))


# Query entry points over a source folder.


def cluster_key(df: DataFrame) -> list[str] | None:
    """Within-folder clustering of date-partitioned transaction tables."""
    return ["transaction_id"] if "transaction_id" in df.columns else None


def _write_read(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    write_snapshot(df, path, partition_by, cluster_key(df))
    return read_snapshot(spark, path, df.schema)


def _staging(inputs: Inputs) -> DataFrame:
    return staging_transactions_df(inputs.transactions())


def _dim_account(inputs: Inputs) -> DataFrame:
    dims = dim_account_df(inputs.entity("accounts"), inputs.entity("customers"), inputs.entity("branches"))
    return dims.persist(StorageLevel.MEMORY_AND_DISK)


def _fact(inputs: Inputs) -> DataFrame:
    """The fact rows for one job, built lazily from the layers below.

    A single job only writes the table it is asked for; the scheduled refresh
    (``plans.refresh``) writes and re-reads every layer.
    """
    return fact_transaction_df(_staging(inputs), _dim_account(inputs), inputs.entity("merchants"))


def staging_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the staging transactions table (partitioned by ``txn_date``) and read it back."""
    return _write_read(_staging(Inputs(spark, source_dir)), "staging_transactions", ["txn_date"]).select(*STAGING_COLUMNS)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _write_read(dim_customer_df(i.entity("customers"), i.entity("branches")), "dim_customer")


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_read(_dim_account(Inputs(spark, source_dir)), "dim_account")


def dim_card(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _write_read(dim_card_df(i.entity("cards"), i.entity("accounts")), "dim_card")


def dim_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_read(dim_merchant_df(Inputs(spark, source_dir).entity("merchants")), "dim_merchant")


def fact_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table partitioned by ``txn_date`` and read it back."""
    fact = _write_read(_fact(Inputs(spark, source_dir)), "fact_transaction", ["txn_date"])
    return fact.select(*STAGING_COLUMNS, "customer_id", "segment", "branch_name", "merchant_name")


def daily_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_read(daily_segment_df(_fact(Inputs(spark, source_dir))), "daily_segment")


def segment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_read(segment_totals_df(daily_segment_df(_fact(Inputs(spark, source_dir)))), "segment_totals")


def mart_read(spark: SparkSession, source_dir: str, segment: str = "retail", start: date = date(2024, 3, 1), end: date = date(2024, 3, 31)) -> DataFrame:
    """Read a slice of the written daily segment mart; the filter reaches the Parquet scan."""
    return mart_read_df(daily_segment(spark, source_dir), segment, start, end)


def merchant_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_read(merchant_daily_volume_df(_fact(Inputs(spark, source_dir))), "merchant_daily_volume")


def branch_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_monthly_activity_df(_fact(Inputs(spark, source_dir)))


def account_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_monthly_summary_df(_staging(Inputs(spark, source_dir)))


def account_current_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return account_balances_df(i.entity("accounts"), _staging(i))


def customer_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return customer_portfolio_df(i.entity("customers"), i.entity("accounts"), i.entity("cards"), i.entity("loans"))


def loan_book_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_book_by_product_df(Inputs(spark, source_dir).entity("loans"))


def top_merchants_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_merchants_by_month_df(_fact(Inputs(spark, source_dir)))


def merchant_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return merchant_concentration_df(_staging(Inputs(spark, source_dir)))


def mart_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    staging = staging_transactions_df(i.transactions(reused=True))
    totals = segment_totals_df(daily_segment_df(fact_transaction_df(staging, _dim_account(i), i.entity("merchants"))))
    check = mart_totals_check_df(staging, totals).persist()
    assert_mart_totals(check)
    return check


def lookup_account_transactions(
    spark: SparkSession, source_dir: str, account_id: str = "000000000001", start: date = date(2024, 1, 1), end: date = date(2024, 3, 31)
) -> DataFrame:
    return account_transactions_df(_staging(Inputs(spark, source_dir)), account_id, start, end)


# Referential integrity

RELATIONS = [
    ("customers.branch_id→branches", "customers", "branch_id", "branches", "branch_id"),
    ("accounts.customer_id→customers", "accounts", "customer_id", "customers", "customer_id"),
    ("cards.account_id→accounts", "cards", "account_id", "accounts", "account_id"),
    ("loans.customer_id→customers", "loans", "customer_id", "customers", "customer_id"),
    ("loans.account_id→accounts", "loans", "account_id", "accounts", "account_id"),
    ("transactions.account_id→accounts", "transactions", "account_id", "accounts", "account_id"),
    ("transactions.merchant_id→merchants", "transactions", "merchant_id", "merchants", "merchant_id"),
]


def orphan_counts(relation: str, child: DataFrame, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """References, orphaned references and distinct missing values of one relation.

    References are first counted per distinct value (combined map-side), so the
    join to the parent keys sees each value once however skewed the child is.
    """
    refs = child.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_ref"), F.lit(True).alias("_found")).dropDuplicates(["_ref"])
    matched = refs.join(keys, "_ref", "left")
    return matched.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_refs"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_orphans"),
        F.count_if(F.col("_found").isNull()).alias("n_missing_values"),
    ).select(F.lit(relation).alias("relation"), "n_refs", "n_orphans", "n_missing_values")


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    tables = {name: i.entity(name) for name in ENTITIES}
    tables["transactions"] = i.transactions(reused=True)
    parts = [orphan_counts(rel, tables[c], ref, tables[p], key) for rel, c, ref, p, key in RELATIONS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
