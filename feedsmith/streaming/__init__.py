"""Structured Streaming forms of the feed's stateful parts."""

from feedsmith.streaming.changelog import compact_changelog, current_table, start_changelog
from feedsmith.streaming.names import variant_name_updates
from feedsmith.streaming.sources import read_table_stream
from feedsmith.streaming.stock import stock_pick_updates

__all__ = [
    "compact_changelog",
    "current_table",
    "read_table_stream",
    "start_changelog",
    "stock_pick_updates",
    "variant_name_updates",
]
