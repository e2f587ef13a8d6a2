"""Per-day order and line counts kept current while order lines stream in.

Lines may arrive in any order, long after the rest of their day, and copies
of a line may arrive again. No day is ever closed, so exact distinct counts
need to remember every line seen. ``foreachBatch`` keeps their keys in a table
with one folder per month: a micro-batch is compared with the keys of its own
months, and only first sightings are added. Memory therefore doesn't grow with
the length of the stream. The new keys become per-day increments, which are
folded into a small result table (one row per day).

Both tables are versioned by batch id. Replaying a batch after a failure
recomputes the same versions from the earlier ones, so a restart neither
loses nor double counts lines. Every ``MERGE_EVERY`` batches the keys are written
as a whole, so a batch never reads many versions. A run removes the versions it
wrote once no batch needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.exprs import order_date_of, order_time_ok, round_div
from slicewise.sources.storage import numbered_folders, remove_folder
from slicewise.sources.tables import TABLE_SCHEMAS

RESULT_SCHEMA = "order_date date, orders bigint, lines bigint"
VERSION = "batch_id="
LINE = ["order_date", "order_id", "item_id"]
MONTH = "order_month"
KEY_SCHEMA = f"order_date date, order_id string, item_id string, first_batch bigint, {MONTH} string, batch_id bigint"
MERGE_EVERY = 20


def _line_keys(lines: DataFrame) -> DataFrame:
    """The distinct lines with a readable order time, as day, order and item."""
    valid = lines.where(order_time_ok("created_at"))
    return valid.select(order_date_of("created_at").alias("order_date"), "order_id", "item_id").distinct()


def _keys(spark: SparkSession, keys_dir: str, versions: list[int]) -> DataFrame:
    paths = [f"{keys_dir}/{VERSION}{n}" for n in versions]
    return spark.read.schema(KEY_SCHEMA).option("basePath", keys_dir).parquet(*paths).drop("batch_id")


def _without(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The lines whose key isn't known; missing values are equal to each other."""
    same = [lines[c].eqNullSafe(known[c]) for c in LINE]
    return lines.join(known, same, "left_anti")


def _add_keys(batch: DataFrame, batch_id: int, keys_dir: str) -> DataFrame:
    """Write the keys that a batch is the first to bring; its lines and new orders per day."""
    spark = batch.sparkSession
    # The last version that holds all keys, and those after it.
    whole = (batch_id - 1) // MERGE_EVERY * MERGE_EVERY
    versions = [n for n in numbered_folders(spark, keys_dir, VERSION) if whole <= n < batch_id]
    new, known = _line_keys(batch), None
    if versions:
        known = _keys(spark, keys_dir, versions)
        month = F.date_format(order_date_of("created_at"), "yyyy-MM")
        # One value per calendar month.
        months = [row[0] for row in batch.where(order_time_ok("created_at")).select(month).distinct().collect()]
        of_months = known.where(F.col(MONTH).isin(months))
        new = _without(new, of_months.select(*LINE))
    new = new.withColumn("first_batch", F.lit(batch_id).cast("bigint")).withColumn(MONTH, F.date_format("order_date", "yyyy-MM"))
    kept = new.unionByName(known) if versions and batch_id % MERGE_EVERY == 0 else new
    kept.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(f"{keys_dir}/{VERSION}{batch_id}")
    added = _keys(spark, keys_dir, [batch_id]).where(F.col("first_batch") == batch_id)
    orders = added.groupBy("order_date", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    is_new = F.col("order_id").isNotNull()
    if versions:
        seen = of_months.select("order_date", "order_id").distinct().withColumn("seen", F.lit(True))
        orders = orders.join(seen, ["order_date", "order_id"], "left")
        is_new = is_new & F.col("seen").isNull()
    return orders.groupBy("order_date").agg(F.count_if(is_new).alias("orders"), F.sum("lines").alias("lines"))


def _version(spark: SparkSession, result_dir: str, before: int | None = None) -> DataFrame | None:
    """The latest version of the result, or the latest one before a batch; only that one is read."""
    versions = [n for n in numbered_folders(spark, result_dir, VERSION) if before is None or n < before]
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{result_dir}/{VERSION}{versions[-1]}") if versions else None


def _fold(result_dir: str, keys_dir: str):
    written: list[int] = []
    kept_keys: list[int] = []

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = _add_keys(batch, batch_id, keys_dir)
        previous = _version(spark, result_dir, before=batch_id)
        if previous is not None:
            delta = delta.unionByName(previous).groupBy("order_date").agg(
                F.sum("orders").cast("bigint").alias("orders"), F.sum("lines").cast("bigint").alias("lines")
            )
        delta.repartition(1).write.mode("overwrite").parquet(f"{result_dir}/{VERSION}{batch_id}")
        written.append(batch_id)
        # A batch can only be replayed until the next one is committed, so two versions are enough.
        while len(written) > 2:
            remove_folder(spark, f"{result_dir}/{VERSION}{written.pop(0)}")
        kept_keys.append(batch_id)
        while kept_keys[0] < (batch_id - 1) // MERGE_EVERY * MERGE_EVERY:
            remove_folder(spark, f"{keys_dir}/{VERSION}{kept_keys.pop(0)}")

    return fold


def run_order_throughput_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every order-line file available under ``source`` and stop."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["order_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(_fold(f"{out_dir}/result", f"{out_dir}/keys"))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_throughput(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest per-day counts, shaped like the batch ``order_throughput`` report."""
    latest = _version(spark, f"{out_dir}/result")
    if latest is None:
        latest = spark.createDataFrame([], RESULT_SCHEMA)
    return latest.select(
        "order_date",
        "orders",
        "lines",
        round_div("lines", "orders", 2).cast("double").alias("lines_per_order"),
        F.col("orders").alias("order_velocity"),
    )
