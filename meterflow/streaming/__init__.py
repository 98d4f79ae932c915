"""Structured Streaming jobs over the landed trip feed."""

from meterflow.streaming.feed_stream import feed_gap_alerts, feed_stream, stream_feed_to_store, stream_hourly_demand

__all__ = ["feed_gap_alerts", "feed_stream", "stream_feed_to_store", "stream_hourly_demand"]
