"""Loading feed files continuously as they land, with exactly-once results.

Each delivered file lands in a folder as a Parquet file of its numbered lines
(``file_name``, ``line_no``, ``line``). The file source takes files oldest
first, so they are processed in arrival order. A file that lands alone is a
micro-batch of its own; those that wait together are taken together up to a
size, as each micro-batch has a fixed cost. Progress lives in the checkpoint folder:
a restart resumes after the last committed micro-batch.

Sinks are idempotent per micro-batch: the staging and quarantine tables, and
the star tables, are partitioned by ``batch_id`` and a re-run of a batch
overwrites its own partition, so every parsed line is stored exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import key_name, text_key
from starmart.model import DIMENSIONS, STAR_TABLES, Star
from starmart.operators import maintenance
from starmart.operators.keys import materialize
from starmart.operators.quality import convert_date_column
from starmart.schemas import BUSINESS_COLUMNS, DIM_DATE, FACT_ORDERS, FEED_LINES, TEXT_COLUMNS
from starmart.sources.feed import loaded_rows, parse_lines, rejected_lines
from starmart.sources.tables import table_path

BATCH_COLUMN = "batch_id"

# Stored size of the waiting files that one micro-batch takes. Lines unfold to about ten times as much.
BYTES_PER_TRIGGER = 256 << 20


def feed_stream(
    spark: SparkSession, landing_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER, max_file_age: str = "100000d"
) -> DataFrame:
    """Stream of feed lines from the files landing in ``landing_dir``, oldest first.

    A micro-batch takes whole files of up to ``bytes_per_trigger`` together, and one at least.
    ``max_file_age`` is long so that a backfilled file, landed with an old
    timestamp, is still picked up (the file source's default is seven days).
    """
    return (
        spark.readStream.schema(FEED_LINES)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", max_file_age)
        .parquet(landing_dir)
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this micro-batch's partition of the table at ``path``."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def start_ingest(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving lines; store parsed rows in ``staging`` and rejects in ``quarantine``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            _write_batch(loaded_rows(parsed), table_path(folder, "staging"), batch_id)
            _write_batch(rejected_lines(parsed), table_path(folder, "quarantine"), batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def distinct_rows(lines: DataFrame) -> DataFrame:
    """Distinct order rows of a stream of feed lines.

    Equal rows follow the de-duplication rule (text ignoring case and accents,
    NULL equal to NULL). The state keeps one key per distinct row ever seen and
    survives restarts through the checkpoint; each distinct row is emitted once,
    with the spelling of its first arrival.
    """
    rows = convert_date_column(loaded_rows(parse_lines(lines)).select(*BUSINESS_COLUMNS))
    keys = [key_name(c) for c in BUSINESS_COLUMNS]
    keyed = rows.select(
        *BUSINESS_COLUMNS,
        *[(text_key(c) if c in TEXT_COLUMNS else F.col(c)).alias(key_name(c)) for c in BUSINESS_COLUMNS],
    )
    return keyed.dropDuplicates(keys).select(*BUSINESS_COLUMNS)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: the distinct-row state grows with the data."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def start_dedup(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new distinct order row to the Parquet table at ``path`` (exactly once)."""
    use_rocksdb_state(lines.sparkSession)
    writer = (
        distinct_rows(lines).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of the order date, over all rows so far.

    No month is ever closed, so a late row updates its own month; the state holds
    one row per month.
    """
    rows = convert_date_column(loaded_rows(parse_lines(lines)).select(*BUSINESS_COLUMNS))
    dated = rows.filter(F.col("order_date").isNotNull())
    return dated.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("total_orders"), F.sum("price_inr").cast("decimal(20,2)").alias("revenue"))


# Parts of the state of monthly totals. Each micro-batch opens and commits all of them, for a row per month.
MONTHLY_STATE_PARTS = 4


def start_monthly(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``path`` equal to the monthly totals of every row so far.

    The result has one row per calendar month, so each micro-batch rewrites it whole.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (
        monthly_totals(lines).writeStream.outputMode("complete").foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query takes the session's settings as they are when it starts, and keeps its number of parts at a restart.
    conf, parts = lines.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(parts)
    conf.set(parts, min(MONTHLY_STATE_PARTS, int(before)))
    try:
        return writer.start()
    finally:
        conf.set(parts, before)


_STAR_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_location": T.StructType([T.StructField("location_id", T.LongType()), *[
        T.StructField(c, T.StringType()) for c in ("state", "city", "location")]]),
    "dim_restaurant": T.StructType([T.StructField("restaurant_id", T.LongType()),
                                    T.StructField("restaurant_name", T.StringType())]),
    "dim_category": T.StructType([T.StructField("category_id", T.LongType()),
                                  T.StructField("category", T.StringType())]),
    "dim_dish": T.StructType([T.StructField("dish_id", T.LongType()), T.StructField("dish_name", T.StringType())]),
    "fact_orders": FACT_ORDERS,
    # One row per micro-batch: the largest order id stored once it committed.
    "key_marks": T.StructType([T.StructField("max_order_id", T.LongType())]),
}


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])


def init_star_tables(spark: SparkSession, folder: str) -> None:
    """Create the empty star tables in ``folder`` unless they exist."""
    for name, schema in _STAR_SCHEMAS.items():
        empty = spark.createDataFrame([], _with_batch(schema))
        empty.write.mode("ignore").partitionBy(BATCH_COLUMN).parquet(table_path(folder, name))


def _before(spark: SparkSession, folder: str, name: str, batch_id: int) -> DataFrame:
    """Table ``name`` as of the end of micro-batch ``batch_id - 1``."""
    stored = spark.read.schema(_with_batch(_STAR_SCHEMAS[name])).parquet(table_path(folder, name))
    return stored.filter(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)


def _star_before(spark: SparkSession, folder: str, batch_id: int) -> Star:
    """The stored star as of the end of micro-batch ``batch_id - 1``."""
    return Star(**{name: _before(spark, folder, name, batch_id) for name in STAR_TABLES})


def start_star_facts(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append new dimension members and new facts for each new distinct order row.

    Keys, once given, never change: new members and facts are keyed above the
    largest key stored by earlier micro-batches.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Each dimension and the facts read the batch; unless stored, its lines are parsed and looked up anew each time.
        batch = materialize(batch)
        star = _star_before(spark, folder, batch_id)
        marks = _before(spark, folder, "key_marks", batch_id)
        floor = marks.agg(F.coalesce(F.max("max_order_id"), F.lit(0)).cast("long").alias("_floor"))
        # Earlier batches' rows are all the star holds for this batch: its inputs are stable.
        added, new_facts = maintenance.append_batch(batch, star, stable_inputs=True, order_id_floor=floor)
        for spec in DIMENSIONS:
            _write_batch(added[spec.name], table_path(folder, spec.name), batch_id)
        new_facts = materialize(new_facts)
        _write_batch(new_facts.select(*FACT_ORDERS.fieldNames()), table_path(folder, "fact_orders"), batch_id)
        _write_batch(new_facts, table_path(folder, "facts_resolved"), batch_id)
        mark = new_facts.agg(F.max("order_id").alias("_new")).crossJoin(F.broadcast(floor)).select(
            F.coalesce(F.col("_new"), F.col("_floor")).alias("max_order_id")
        )
        _write_batch(mark, table_path(folder, "key_marks"), batch_id)

    use_rocksdb_state(lines.sparkSession)
    init_star_tables(lines.sparkSession, folder)
    writer = distinct_rows(lines).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A batch-partitioned table without its ``batch_id`` column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


