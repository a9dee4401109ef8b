"""Enrichment of feed records: the transform stage of the daily run.

All functions return Column expressions, so the whole enrichment is one
projection inside whole-stage codegen with no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteledger.schemas import (
    BEARISH,
    BULLISH,
    HIGH_VALUE_CAP,
    NEUTRAL,
    STRONG_BEARISH,
    STRONG_BULLISH,
    STRONG_MOVE_PCT,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values (infinity included) pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def _extended(c: Column) -> Column:
    """ISO-8601 basic form (``20250102T030405Z``) in extended form; other text unchanged."""
    basic = F.regexp_replace(c, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})?", "$1-$2-$3T$4:$5:$6")
    dated = F.regexp_replace(F.regexp_replace(basic, r":(?=$|[Z+-])", ""), r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3")
    return F.when(c.rlike(r"^\d{8}(T|$)"), dated).otherwise(c)


def parse_feed_time(c) -> Column:
    """ISO-8601 text as a wall-clock timestamp: any offset is dropped unconverted.

    ``2026-05-15T01:02:03.999+02:00`` reads as ``2026-05-15 01:02:03.999``.
    Unparseable text raises under ANSI mode.
    """
    return _extended(_col(c)).cast("timestamp_ntz")


def try_parse_feed_time(c) -> Column:
    """As :func:`parse_feed_time`, but NULL for text that is not a timestamp."""
    return _extended(_col(c)).try_cast("timestamp_ntz")


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 text, with its fraction if there is one.

    The cast to text reads the wall clock as it is; ``date_format`` would move times that the session's zone skips.
    """
    return F.replace(ts.cast("string"), F.lit(" "), F.lit("T"))


def normalize_timestamp(c) -> Column:
    """Feed time printed to whole seconds with a literal ``Z``; NULL stays NULL."""
    return F.concat(F.substring(iso_text(parse_feed_time(c)), 1, 19), F.lit("Z"))


def whole_seconds(c) -> Column:
    """Feed time as a timestamp cut to whole seconds, offset dropped unconverted."""
    return normalize_timestamp(c).cast("timestamp_ntz")


def high_value_flag(cap) -> Column:
    """Cap strictly above 10^11; a missing (NULL or NaN) cap is not high value."""
    cap = nan_to_null(cap)
    return F.coalesce(cap > F.lit(HIGH_VALUE_CAP), F.lit(False))


def trend_label(change) -> Column:
    """Five-band label of the 24 h change; NULL and NaN are Neutral, never NULL."""
    c = nan_to_null(change)
    return (
        F.when(c > STRONG_MOVE_PCT, F.lit(STRONG_BULLISH))
        .when(c > 0, F.lit(BULLISH))
        .when(c < -STRONG_MOVE_PCT, F.lit(STRONG_BEARISH))
        .when(c < 0, F.lit(BEARISH))
        .otherwise(F.lit(NEUTRAL))
    )


def clock_literal(ts) -> Column:
    """A run clock as a TIMESTAMP_NTZ literal; accepts datetime or ISO text."""
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    if isinstance(ts, _dt.datetime):
        ts = ts.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(ts)).cast("timestamp_ntz")


def enrich(df: DataFrame, load_timestamp, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Normalize and enrich feed records (one row out per row in, no shuffle).

    The symbol is upper-cased, NaN becomes NULL in the three numeric fields,
    the feed time is printed to whole seconds, and ``is_high_value``, ``trend``
    and ``load_timestamp`` are added.  NaN is removed before the comparisons
    because ``NaN > 5`` is true in Spark.  ``keep`` lists extra leading columns
    passed through unchanged; ``load_timestamp`` may be a literal or a column.
    """
    return df.select(
        *[F.col(k) for k in keep],
        F.col("id"),
        F.upper("symbol").alias("symbol"),
        F.col("name"),
        nan_to_null("current_price").alias("current_price"),
        nan_to_null("market_cap").alias("market_cap"),
        normalize_timestamp("last_updated").alias("last_updated"),
        nan_to_null("price_change_percentage_24h").alias("price_change_percentage_24h"),
        high_value_flag("market_cap").alias("is_high_value"),
        trend_label("price_change_percentage_24h").alias("trend"),
        clock_literal(load_timestamp).alias("load_timestamp"),
    )
