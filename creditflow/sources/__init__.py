"""Readers of the two logs: typed tables, raw CSV files and raw feed lines."""

from creditflow.sources.tables import (
    read_events,
    read_impressions,
    read_table,
    conform_events,
    conform_impressions,
)
from creditflow.sources.feeds import (
    EVENT_FEED_LAYOUT,
    IMPRESSION_FEED_LAYOUT,
    FeedLayout,
    parse_feed_lines,
    reject_feed_lines,
    split_feed_lines,
)
from creditflow.sources.csv_files import read_events_csv, read_impressions_csv

__all__ = [
    "read_events",
    "read_impressions",
    "read_table",
    "conform_events",
    "conform_impressions",
    "EVENT_FEED_LAYOUT",
    "IMPRESSION_FEED_LAYOUT",
    "FeedLayout",
    "parse_feed_lines",
    "reject_feed_lines",
    "split_feed_lines",
    "read_events_csv",
    "read_impressions_csv",
]
