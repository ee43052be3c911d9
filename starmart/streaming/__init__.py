"""Incremental loads and running reports with Structured Streaming."""

from starmart.streaming.ingest import read_ingested, start_first_arrival_load

__all__ = [
    "read_ingested",
    "start_first_arrival_load",
]
