"""Structured Streaming: exactly-once trip ingest and running daily totals."""

from hailyard.streaming.trips import (
    read_stream_result,
    stream_daily_demand,
    stream_daily_revenue,
    stream_ingest,
    streamed_batch_counts,
    streamed_staging,
)

__all__ = [
    "read_stream_result",
    "stream_daily_demand",
    "stream_daily_revenue",
    "stream_ingest",
    "streamed_batch_counts",
    "streamed_staging",
]
