"""Reorder alerts for daily stock snapshots as they arrive.

Each snapshot is joined to the fixed stock-level lookup (a stream-static
join) and labelled OK, REORDER or IN_TRANSIT with the same rule as the batch
``reorder_flags`` report. Alerts are appended to a Parquet table through the
file sink, whose commit log makes every batch land exactly once, so a
restart from the checkpoint neither loses nor repeats alerts. The operator
is stateless, so nothing grows with the length of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators.costing import reorder_flags
from slicewise.sources.tables import TABLE_SCHEMAS


def run_stock_alert_stream(
    spark: SparkSession,
    source: str,
    stock_levels: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    threshold=60,
) -> None:
    """Label every snapshot file available under ``source`` and append the alerts; then stop."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["stock_snapshots"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = reorder_flags(reader.parquet(source), stock_levels, threshold)
    query = (
        alerts.writeStream.format("parquet")
        .option("path", f"{out_dir}/alerts")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts committed so far."""
    return spark.read.parquet(f"{out_dir}/alerts")
