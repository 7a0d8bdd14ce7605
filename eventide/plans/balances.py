"""Account-balance records bound for the ledger table: validation, ids, deduplication, parsing and reports.

The target table declares ``accounting_item_code`` as at most 32 characters, both account columns as at most 64,
and ``financial_date`` as ``yyyy-MM-dd HH:mm:ss`` (or the compact ``yyyyMMdd HH:mm:ss``) in UTC+8 wall time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.ids import content_hex_id, random_hex_id
from eventide.functions.time import (COMPACT_FORMAT, DASHED_FORMAT, DAY_MS, UTC8, UTC8_DAY_OFFSET_MS, parse_wall_time_ms,
                                     window_start)
from eventide.operators.keyed import first_per_key, map_state_probe
from eventide.operators.quarantine import with_reason
from eventide.plans.common import LOCAL_DAY, keyed, transactions
from eventide.session import ensure_checkpoint_dir
from eventide.sources.tables import read_table

# Column limits of the account-balance table, in characters.
ITEM_CODE_MAX_CHARS = 32
ACCOUNT_MAX_CHARS = 64
BALANCE_COLUMNS = ["account_balance_id", "accounting_item_code", "interbank_account", "internal_account",
                   "balance", "financial_date", "gmt_modify", "gmt_correct"]
BUSINESS_COLUMNS = ["accounting_item_code", "interbank_account", "internal_account", "balance", "financial_date"]


def balance_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The balance records bound for the ledger table."""
    return read_table(spark, base_dir, "balance_records")


def financial_ms(text: str | Column = "financial_date") -> Column:
    """Epoch ms of a financial date text (either layout, UTC+8), or null when it does not parse strictly."""
    return parse_wall_time_ms(text, formats=(DASHED_FORMAT, COMPACT_FORMAT), zone=UTC8)


def too_long() -> Column:
    """True for rows over the target's column lengths (nulls pass)."""
    return F.coalesce(
        (F.char_length("accounting_item_code") > ITEM_CODE_MAX_CHARS)
        | (F.char_length("interbank_account") > ACCOUNT_MAX_CHARS)
        | (F.char_length("internal_account") > ACCOUNT_MAX_CHARS), F.lit(False))


def _fits(df: DataFrame) -> DataFrame:
    c = F.col
    return df.where(F.coalesce(F.char_length(c("accounting_item_code")) <= ITEM_CODE_MAX_CHARS, F.lit(True))
                    & F.coalesce(F.char_length(c("interbank_account")) <= ACCOUNT_MAX_CHARS, F.lit(True))
                    & F.coalesce(F.char_length(c("internal_account")) <= ACCOUNT_MAX_CHARS, F.lit(True)))


def balance_record_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with the first failing check of the target's limits and date format, or null."""
    df = balance_records(spark, base_dir)
    date = F.col("financial_date")
    return with_reason(df, [
        ("item_code_length", F.char_length("accounting_item_code") > ITEM_CODE_MAX_CHARS),
        ("account_length", (F.char_length("interbank_account") > ACCOUNT_MAX_CHARS)
         | (F.char_length("internal_account") > ACCOUNT_MAX_CHARS)),
        ("financial_date", date.isNotNull() & financial_ms(date).isNull()),
    ]).select(*BALANCE_COLUMNS, "reason")


def balance_record_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows a plain insert appends: each fitting record with a fresh 32-hex id and null audit times.

    Write them with :func:`eventide.sources.jdbc.append` (credentials supplied by the caller).
    """
    df = _fits(balance_records(spark, base_dir))
    return df.select(random_hex_id().alias("account_balance_id"), *BUSINESS_COLUMNS,
                     F.lit(None).cast("timestamp").alias("gmt_modify"),
                     F.lit(None).cast("timestamp").alias("gmt_correct"))


def with_content_ids(df: DataFrame) -> DataFrame:
    """Distinct business content with an id derived from it (equal content, equal id)."""
    distinct = _fits(df).select(*BUSINESS_COLUMNS).dropDuplicates(BUSINESS_COLUMNS)
    return distinct.select(content_hex_id(BUSINESS_COLUMNS).alias("account_balance_id"), *BUSINESS_COLUMNS,
                           F.lit(None).cast("timestamp").alias("gmt_modify"),
                           F.lit(None).cast("timestamp").alias("gmt_correct"))


def new_rows_for(target: DataFrame | None, records: DataFrame) -> DataFrame:
    """Rows of ``records`` (with content ids) not yet in ``target``: appending them makes a replay a no-op."""
    rows = with_content_ids(records)
    if target is None:
        return rows
    return rows.join(target.select("account_balance_id"), "account_balance_id", "left_anti")


def balance_append_idempotent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance rows keyed by content-derived ids, so a retried or replayed append adds no duplicates."""
    return with_content_ids(balance_records(spark, base_dir)).select(*BALANCE_COLUMNS)


def balance_retry_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retried duplicates removed: rows equal in all eight columns collapse to one."""
    return balance_records(spark, base_dir).select(*BALANCE_COLUMNS).distinct()


BALANCE_RETRY_DEDUP_SQL = "SELECT DISTINCT * FROM balance_records"


def balance_by_item_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger report per accounting item code after retry deduplication: records and exact total balance."""
    distinct = balance_records(spark, base_dir).select(*BALANCE_COLUMNS).distinct()
    return distinct.groupBy("accounting_item_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance").cast("decimal(38,2)").alias("total"))


BALANCE_BY_ITEM_CODE_SQL = """
SELECT accounting_item_code, count(*) AS n, CAST(sum(balance) AS DECIMAL(38,2)) AS total
FROM (SELECT DISTINCT * FROM balance_records) GROUP BY 1
"""


def financial_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's financial date text and its instant (epoch ms), null when it does not parse strictly."""
    df = balance_records(spark, base_dir)
    return df.select("financial_date", financial_ms().alias("financial_ms"))


def unparseable_financial_dates(df: DataFrame) -> DataFrame:
    """Records set aside because their non-null financial date does not parse."""
    return df.where(F.col("financial_date").isNotNull() & financial_ms().isNull())


def latest_balance_per_internal_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each internal account's most recent balance by financial date."""
    df = balance_records(spark, base_dir).withColumn("financial_ms", financial_ms())
    df = df.where(F.col("internal_account").isNotNull() & F.col("financial_ms").isNotNull())
    return df.groupBy("internal_account").agg(
        F.max("financial_ms").alias("financial_ms"), F.max_by("balance", "financial_ms").alias("balance"))


def balance_state_probe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records keyed by id, each probing entry "1" of its key's map state (nothing writes it), passed on."""
    df = balance_records(spark, base_dir).select(*BALANCE_COLUMNS)
    return map_state_probe(df, keys=["account_balance_id"], entry="1", write=None)


BALANCE_STATE_PROBE_SQL = "SELECT *, false AS state_hit FROM balance_records"


def write_validated(spark: SparkSession, base_dir: str, valid_path: str, quarantine_path: str) -> None:
    """Valid balance records onward; failing ones with their reason to the quarantine table."""
    from eventide.operators.quarantine import split

    valid, quarantined = split(balance_record_validate(spark, base_dir))
    valid.write.mode("errorifexists").parquet(valid_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)


def insert_records(spark: SparkSession, base_dir: str, conn, table: str = "Position_Account_Balance",
                   rejected_path: str | None = None) -> None:
    """Plain INSERT of every fitting record with a fresh id into ``table`` over JDBC (credentials in ``conn``).

    Records over the table's column lengths are not inserted; they go to ``rejected_path`` if given.
    """
    from eventide.sources.jdbc import append

    if rejected_path:
        balance_records(spark, base_dir).where(too_long()).write.mode("errorifexists").parquet(rejected_path)
    append(balance_record_insert(spark, base_dir), conn, table)


def append_idempotent(spark: SparkSession, records: DataFrame, target_path: str,
                      rejected_path: str | None = None) -> int:
    """Append content-keyed balance rows to the table at ``target_path``, skipping ids already present.

    Each append is a new version holding the previous rows plus the new ones; replaying the same records leaves the
    content unchanged. Records over the table's column lengths are not appended; they are added to
    ``rejected_path`` if given. Returns the version written.
    """
    from eventide.sources.store import merge_into

    if rejected_path:
        records.where(too_long()).write.mode("append").parquet(rejected_path)

    def merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        new = new_rows_for(current, incoming).select(*BALANCE_COLUMNS)
        return new if current is None else current.select(*BALANCE_COLUMNS).unionByName(new)

    return merge_into(spark, target_path, records, merge)


def daily_closing_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's closing balance for every UTC+8 day from its first transaction to the last day of any account.

    Redeliveries of a transaction count once. ``n`` is 0 on quiet days, which carry the balance forward. Amounts are
    minor units; the balance has two decimal places.
    """
    txn = transactions(spark, base_dir).select("seq", "txn_id", "account_key", "amount", "event_ms")
    day = window_start("event_ms", **LOCAL_DAY)
    daily = (keyed(first_per_key(txn, keys=["txn_id"], order="seq")).groupBy("account_key", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col("amount").cast("long")), F.lit(0)).alias("total")))
    # Account-days are read twice: for the last day of all, and for the balances.
    ensure_checkpoint_dir(spark)
    daily = daily.checkpoint()
    last = daily.select(F.max("day")).scalar()
    by_day = Window.partitionBy("account_key").orderBy("day")  # at most one row for each day
    held = daily.select("account_key", "day", "n", F.sum("total").over(by_day).alias("balance"),
                        F.coalesce(F.lead("day").over(by_day) - DAY_MS, last).alias("until"))
    days = held.select("account_key", "day", "n", "balance", F.explode(F.sequence("day", "until", F.lit(DAY_MS))).alias("on"))
    date = F.date_from_unix_date(((F.col("on") - UTC8_DAY_OFFSET_MS) / DAY_MS + 1).cast("int"))
    return days.select(F.col("account_key").alias("internal_account"),
                       F.concat(date.cast("string"), F.lit(" 00:00:00")).alias("financial_date"),
                       F.when(F.col("on") == F.col("day"), F.col("n")).otherwise(F.lit(0)).alias("n"),
                       (F.col("balance").cast("decimal(19,0)") / 100).cast("decimal(19,2)").alias("balance"))


DAILY_CLOSING_BALANCES_SQL = """
WITH d AS (SELECT account_key, amount, CAST(floor((event_ms + 28800000) / 86400000) AS INTEGER) AS day
           FROM (SELECT * FROM txn_events QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1)
           WHERE account_key IS NOT NULL),
g AS (SELECT account_key, unnest(range(min(day), (SELECT max(day) FROM d) + 1)) AS day FROM d GROUP BY 1),
t AS (SELECT account_key, day, count(*) AS n, sum(amount) AS total FROM d GROUP BY 1, 2)
SELECT g.account_key AS internal_account,
       strftime(DATE '1970-01-01' + CAST(g.day AS INTEGER), '%Y-%m-%d') || ' 00:00:00' AS financial_date,
       coalesce(n, 0) AS n,
       CAST(CAST(coalesce(sum(total) OVER (PARTITION BY g.account_key ORDER BY g.day), 0) AS DECIMAL(19,0))
            * 0.01 AS DECIMAL(19,2)) AS balance
FROM g LEFT JOIN t ON g.account_key = t.account_key AND g.day = t.day
"""


def post_closing_balances(spark: SparkSession, base_dir: str, target_path: str) -> int:
    """Merge the closing balances into the table at ``target_path``; returns the version written.

    A row replaces that of the same account and date, so a repeated run adds no second one.
    """
    from eventide.sources.store import merge_into

    key = ["internal_account", "financial_date"]

    def merge(current: DataFrame | None, posted: DataFrame) -> DataFrame:
        return posted if current is None else current.join(posted, key, "left_anti").unionByName(posted)

    return merge_into(spark, target_path, daily_closing_balances(spark, base_dir), merge)
