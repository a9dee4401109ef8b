"""Table schemas and the constants the history table is defined by."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Open versions end at this instant instead of NULL.
OPEN_END = _dt.datetime(9999, 12, 31, 23, 59, 59)
OPEN_END_TEXT = "9999-12-31 23:59:59"

# A cap strictly above this marks an asset as high value.
HIGH_VALUE_CAP = 100_000_000_000

# Trend labels, from the strongest rise to the strongest fall.
STRONG_BULLISH = "Strong Bullish"
BULLISH = "Bullish"
NEUTRAL = "Neutral"
BEARISH = "Bearish"
STRONG_BEARISH = "Strong Bearish"
TREND_LABELS = (STRONG_BULLISH, BULLISH, NEUTRAL, BEARISH, STRONG_BEARISH)
# A 24 h change beyond +/- this many percent is a strong move.
STRONG_MOVE_PCT = 5

# Character limits of the history's text columns.
LENGTH_LIMITS = {"id": 50, "symbol": 20, "name": 100, "trend": 20}

# Keys a feed record must carry (a null value counts as present).
REQUIRED_KEYS = ("id", "symbol", "current_price")

# The seven feed fields the job keeps, in output order.
FEED_FIELDS = (
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "last_updated",
    "price_change_percentage_24h",
)
# JSON type each feed field must have: text or number.
FEED_TEXT_FIELDS = ("id", "symbol", "name", "last_updated")
FEED_NUMBER_FIELDS = ("current_price", "market_cap", "price_change_percentage_24h")

# Tracked columns: a change in one of them opens a new version.
TRACKED_COLUMNS = ("current_price", "trend")

QUOTES = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("market_cap_rank", T.IntegerType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("circulating_supply", T.DoubleType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("price_change_percentage_24h", T.DoubleType()),
    ]
)

FEED_BODIES = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("last_updated", T.TimestampNTZType()),
        T.StructField("price_change_percentage_24h", T.DoubleType()),
        T.StructField("is_high_value", T.BooleanType()),
        T.StructField("trend", T.StringType()),
        T.StructField("load_timestamp", T.TimestampNTZType()),
        T.StructField("eff_start_date", T.TimestampNTZType()),
        T.StructField("eff_end_date", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY.fields)
# The ten columns a merge takes from a staged row.
STAGED_COLUMNS = HISTORY_COLUMNS[:10]

STAGED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("price_change_percentage_24h", T.DoubleType()),
        T.StructField("is_high_value", T.BooleanType()),
        T.StructField("trend", T.StringType()),
        T.StructField("load_timestamp", T.StringType()),
    ]
)

# Staged batches that wait for their merges, one per merge time.
BACKLOG = T.StructType([T.StructField("merge_ts", T.TimestampNTZType()), *STAGED.fields])

SCHEMAS = {
    "quotes": QUOTES,
    "feed_bodies": FEED_BODIES,
    "feed_failures": FEED_BODIES,
    "stg_backlog": BACKLOG,
    "price_history": HISTORY,
    "stg_prices": STAGED,
}
