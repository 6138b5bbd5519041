"""Streaming refresh of landed downloads."""

from tallyspark.streaming.refresh import (
    RefreshStore,
    current_pointers,
    governor_sheet_turnout,
    latest_live_turnout,
    stream_live_turnout,
    stream_tally_refresh,
)

__all__ = [
    "RefreshStore",
    "current_pointers",
    "governor_sheet_turnout",
    "latest_live_turnout",
    "stream_live_turnout",
    "stream_tally_refresh",
]
