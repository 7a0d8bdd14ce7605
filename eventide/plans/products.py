"""The polled product table: row encoding, snapshot packing, polling and change feeds.

In production the table is relational and read with :mod:`eventide.sources.jdbc`; these jobs take the table as a
DataFrame, so the same code runs on a JDBC read, a landed columnar copy or a stream of polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.ids import content_hex_id
from eventide.functions.text import EMPTY_PACK, encode_row, pack
from eventide.session import scratch_path
from eventide.sources.jdbc import poll_times
from eventide.sources.tables import read_table

# Snapshot messages pack products in blocks of this many ids.
PACK_BLOCK_IDS = 100
# Number of polls in a bounded polling run.
DEFAULT_POLLS = 3
PRODUCT_COLUMNS = ["id", "name", "price"]


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product table as polled."""
    return read_table(spark, base_dir, "products")


def encoded(df: DataFrame, *others: str) -> DataFrame:
    """``id`` and ``line``: every column as ``name_value:`` in column order, null as ``null``, no escaping."""
    return df.select(*others, "id", encode_row(df, PRODUCT_COLUMNS).alias("line"))


def product_row_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product row encoded as the polling source emits it."""
    return encoded(products(spark, base_dir))


PRODUCT_ROW_ENCODE_SQL = """
SELECT id, 'id_' || id || ':name_' || coalesce(name, 'null') || ':price_' || coalesce(CAST(price AS VARCHAR), 'null')
       || ':' AS line
FROM products
"""


def packed_snapshot(df: DataFrame, *others: str) -> DataFrame:
    """One bracketed list record per block of 100 ids: ``bucket``, ``n`` and ``packed``; a block has equal ``others``.

    A block holds at most 100 rows (ids are unique), so collecting a block is bounded by construction.
    """
    blocks = encoded(df, *others).withColumn("bucket", F.floor(F.col("id") / PACK_BLOCK_IDS).cast("long"))
    return blocks.groupBy(*others, "bucket").agg(F.count(F.lit(1)).alias("n"), pack(F.col("line"), F.col("id")).alias("packed"))


def _empty_snapshot(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The single ``[]`` record of an empty snapshot; no rows when ``df`` has rows (a scalar subquery)."""
    is_empty = df.select((F.count(F.lit(1)) == 0).alias("e")).scalar()
    return spark.range(1).where(is_empty).select(
        F.lit(None).cast("long").alias("bucket"), F.lit(0).cast("long").alias("n"), F.lit(EMPTY_PACK).alias("packed"))


def product_snapshot_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded product rows packed into one list record per block of 100 ids."""
    df = products(spark, base_dir)
    return packed_snapshot(df).select("bucket", "n", "packed").unionByName(_empty_snapshot(spark, df))


PRODUCT_SNAPSHOT_PACK_SQL = """
WITH e AS (SELECT id, 'id_' || id || ':name_' || coalesce(name, 'null') || ':price_' ||
                  coalesce(CAST(price AS VARCHAR), 'null') || ':' AS line FROM products)
SELECT CAST(floor(id / 100) AS BIGINT) AS bucket, count(*) AS n, '[' || string_agg(line, ', ' ORDER BY id) || ']' AS packed
FROM e GROUP BY 1
"""


def product_polls(spark: SparkSession, base_dir: str, n_polls: int = DEFAULT_POLLS) -> DataFrame:
    """``n_polls`` snapshots of the product table, one each second, numbered by ``poll_id`` from 0."""
    return poll_times(spark, lambda session: products(session, base_dir), scratch_path(spark, "product-polls"), n_polls)


def product_table_poll(spark: SparkSession, base_dir: str, n_polls: int = DEFAULT_POLLS) -> DataFrame:
    """Each poll's snapshot rows encoded as text (unchanged rows are emitted again)."""
    polled = product_polls(spark, base_dir, n_polls)
    return polled.select("poll_id", "id", encode_row(polled, PRODUCT_COLUMNS).alias("line"))


def product_poll_packed(spark: SparkSession, base_dir: str, n_polls: int = DEFAULT_POLLS) -> DataFrame:
    """Each poll's snapshot as packed list records, one per block of 100 ids; an empty snapshot is one empty list."""
    packed = packed_snapshot(product_polls(spark, base_dir, n_polls), "poll_id").select("poll_id", "bucket", "packed")
    empty = spark.range(n_polls).toDF("poll_id").join(packed.select("poll_id").distinct(), "poll_id", "left_anti")
    return packed.unionByName(empty.withColumn("packed", F.lit(EMPTY_PACK)), allowMissingColumns=True)


def change_feed(previous: DataFrame | None, current: DataFrame, key: str = "id") -> DataFrame:
    """Rows inserted, changed or deleted between two snapshots: ``op`` plus the row (the old one for deletes).

    Rows are compared by a content hash of all columns, which are joined whole.
    """
    cols = current.columns
    cur = current.withColumn("_h", content_hex_id(cols))
    if previous is None:
        return cur.drop("_h").withColumn("op", F.lit("insert"))
    prev = previous.select(*cols).withColumn("_h", content_hex_id(cols))
    joined = cur.alias("c").join(prev.alias("p"), F.col(f"c.{key}") == F.col(f"p.{key}"), "full_outer")
    op = (F.when(F.col(f"p.{key}").isNull(), F.lit("insert"))
          .when(F.col(f"c.{key}").isNull(), F.lit("delete"))
          .when(F.col("c._h") != F.col("p._h"), F.lit("update")))
    picked = joined.withColumn("op", op).where(F.col("op").isNotNull())
    return picked.select(*[F.when(F.col("op") == "delete", F.col(f"p.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
                           for c in cols], "op")


def _landed_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the landed polls, copies removed, each beside the polls ``before`` and ``after`` its own."""
    polled = read_table(spark, base_dir, "product_polls").select("poll_id", *PRODUCT_COLUMNS)
    in_turn = Window.orderBy("poll_id")  # one row for each poll
    turns = polled.select("poll_id").distinct().select(
        "poll_id", F.lag("poll_id").over(in_turn).alias("before"), F.lead("poll_id").over(in_turn).alias("after"))
    return polled.dropDuplicates(["poll_id", "id"]).join(turns, "poll_id")


def product_poll_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed from each landed poll to the next: ``op`` is insert, update or delete.

    The first poll inserts every row. A deleted row has the content that it had last. Each product is compared with
    itself in the neighbouring polls, so all polls take one shuffle together.
    """
    by_product = Window.partitionBy("id").orderBy("poll_id")  # at most one row for each poll
    there_before = F.coalesce(F.lag("poll_id").over(by_product) == F.col("before"), F.lit(False))
    same = (F.lag("name").over(by_product).eqNullSafe(F.col("name"))
            & F.lag("price").over(by_product).eqNullSafe(F.col("price")))
    gone_after = F.col("after").isNotNull() & ~F.lead("poll_id").over(by_product).eqNullSafe(F.col("after"))
    rows = _landed_polls(spark, base_dir).select(*PRODUCT_COLUMNS, F.array(
        F.struct(F.col("poll_id"), F.when(~there_before, "insert").when(~same, "update").alias("op")),
        F.struct(F.col("after").alias("poll_id"), F.when(gone_after, "delete").alias("op"))).alias("changes"))
    return rows.select(*PRODUCT_COLUMNS, F.inline("changes")).where(F.col("op").isNotNull()).select(
        "poll_id", "op", *PRODUCT_COLUMNS)


PRODUCT_POLL_CHANGE_FEED_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id, id) poll_id, id, name, price FROM product_polls),
o AS (SELECT poll_id, lag(poll_id) OVER (ORDER BY poll_id) AS before FROM (SELECT DISTINCT poll_id FROM product_polls)),
c AS (SELECT p.*, before FROM p JOIN o USING (poll_id)),
b AS (SELECT o.poll_id, p.id, p.name, p.price FROM o JOIN p ON p.poll_id = o.before)
SELECT c.poll_id, CASE WHEN b.id IS NULL THEN 'insert' ELSE 'update' END AS op, c.id, c.name, c.price
FROM c LEFT JOIN b ON b.poll_id = c.poll_id AND b.id = c.id
WHERE b.id IS NULL OR b.name IS DISTINCT FROM c.name OR b.price IS DISTINCT FROM c.price
UNION ALL
SELECT b.poll_id, 'delete', b.id, b.name, b.price FROM b ANTI JOIN c ON b.poll_id = c.poll_id AND b.id = c.id
"""


def products_partitioned_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the product table unchanged as a columnar table under the shared folder, and read it back."""
    path = scratch_path(spark, "products_landed")
    products(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


PRODUCTS_PARTITIONED_SCAN_SQL = "SELECT id, name, price FROM products"


def sql_select_rows(spark: SparkSession, base_dir: str, sql: str = "select * from product") -> DataFrame:
    """Run a SELECT over the product table (as view ``product``) and encode every result row as text.

    Column names must be unique; an invalid query raises instead of returning a short result.
    """
    from eventide.sources.jdbc import encode_result

    products(spark, base_dir).createOrReplaceTempView("product")
    return encode_result(spark.sql(sql)).select("id", "line")


SQL_SELECT_ROWS_SQL = PRODUCT_ROW_ENCODE_SQL


def product_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every product: the polls between which it was present with one name and price.

    ``end_poll`` is the first poll without the version, or null if it still holds. A product that vanishes and returns
    starts a new version.
    """
    by_product = Window.partitionBy("id").orderBy("poll_id")  # at most one row for each poll
    unchanged = ((F.lag("poll_id").over(by_product) == F.col("before"))
                 & F.lag("name").over(by_product).eqNullSafe(F.col("name"))
                 & F.lag("price").over(by_product).eqNullSafe(F.col("price")))
    rows = _landed_polls(spark, base_dir).withColumn("changed", F.when(unchanged, 0).otherwise(1))
    runs = rows.withColumn("version", F.sum("changed").over(by_product))
    return runs.groupBy("id", "version").agg(
        F.min("poll_id").alias("first_poll"), F.max_by("after", "poll_id").alias("end_poll"),
        F.min_by("name", "poll_id").alias("name"), F.min_by("price", "poll_id").alias("price")).drop("version")


PRODUCT_VERSION_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id, id) poll_id, id, name, price FROM product_polls),
o AS (SELECT poll_id, row_number() OVER (ORDER BY poll_id) AS turn, lead(poll_id) OVER (ORDER BY poll_id) AS after
      FROM (SELECT DISTINCT poll_id FROM product_polls)),
r AS (SELECT p.*, turn, after, turn - row_number() OVER (PARTITION BY id, name, price ORDER BY turn) AS run
      FROM p JOIN o USING (poll_id))
SELECT id, min(poll_id) AS first_poll, arg_max_null(after, turn) AS end_poll, name, price
FROM r GROUP BY id, name, price, run
"""
