"""Processing-time windows that close on time even when the topic is idle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wordtide.settings import positive_duration_ms

_READ_METRIC = "records_read"
_POLL_SECONDS = 0.2


def with_processing_time(records: DataFrame) -> DataFrame:
    """Set ``arrival_ts`` to the processing time and add an empty heartbeat row every second.

    The watermark only advances when rows arrive. Without heartbeats, the last window before an idle period
    would stay open until input resumes. The result can feed any job that uses arrival-time windows.
    """
    heartbeats = (
        records.sparkSession.readStream.format("rate")
        .options(rowsPerSecond=1, numPartitions=1)
        .load()
    )
    observed_records = records.observe(_READ_METRIC, F.count(F.lit(1)).alias("records"))
    with_heartbeats = observed_records.unionByName(
        heartbeats.select(), allowMissingColumns=True
    )
    return with_heartbeats.withColumn("arrival_ts", F.current_timestamp())


def stop_when_quiet(query: StreamingQuery, window_seconds: float) -> None:
    """Stop a query that uses :func:`with_processing_time` once the window of the last record read is published."""
    window_ms = positive_duration_ms(window_seconds)
    last_read_ms = watermark_ms = 0
    try:
        while watermark_ms // window_ms <= last_read_ms // window_ms:
            if query.awaitTermination(_POLL_SECONDS):
                return
            for progress in query.recentProgress:
                read_metrics = progress.observedMetrics.get(_READ_METRIC)
                if read_metrics and read_metrics["records"]:
                    last_read_ms = _event_time_ms(progress, "max")
                watermark_ms = _event_time_ms(progress, "watermark")
    finally:
        query.stop()


def _event_time_ms(progress: StreamingQueryProgress, name: str) -> int:
    iso_timestamp = progress.eventTime.get(name)
    return (
        int(datetime.fromisoformat(iso_timestamp).timestamp() * 1000)
        if iso_timestamp
        else 0
    )
