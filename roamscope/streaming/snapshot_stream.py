"""Keep the daily snapshot table current as telemetry responses land.

Responses land continuously, days late, and are corrected by later
re-fetches, so a day's snapshot is never final.  The stream reads newly
landed payload files (Parquet with the payload table's columns) and, for
each micro-batch, rebuilds the snapshot of every day the batch touches
from *all* landed responses of those days, then replaces just those day
partitions.  Rebuilding a whole day keeps the "latest usable fetch per
page" rule exact however late a re-fetch arrives; replacing whole days
makes each batch idempotent, so a batch retried after a failure writes
the same result (exactly-once output on top of the checkpointed source
offsets).

The landed store should be partitioned by ``observed_date`` so that
re-reading a day prunes to that day's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamscope.plans.snapshot_days import rebuild_days
from roamscope.sources.payloads import METRIC
from roamscope.sources.tables import PAYLOADS, SCHEMAS

PAYLOAD_SCHEMA = SCHEMAS[PAYLOADS]


def refresh_days(spark: SparkSession, landed_dir: str, snapshot_dir: str, touched: DataFrame) -> None:
    """Rebuild and replace the snapshots of the days listed in ``touched``
    (column ``observed_date``) from everything landed for those days."""
    days = [row[0] for row in touched.select("observed_date").distinct().collect()]
    rebuild_days(spark.read.schema(PAYLOAD_SCHEMA).parquet(landed_dir), snapshot_dir, days)


def start_snapshot_stream(
    spark: SparkSession,
    landed_dir: str,
    snapshot_dir: str,
    checkpoint_location: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has landed and stops."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrivals = reader.parquet(landed_dir).where(F.col("metric_type") == METRIC).select("observed_date")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            refresh_days(batch.sparkSession, landed_dir, snapshot_dir, batch)

    writer = arrivals.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
