"""Jobs over the quotes table: enrichment, daily views, rankings and quote reports.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteledger.operators import quotes as Q
from quoteledger.operators import sequences as S
from quoteledger.sources.tables import read_quotes

# The run clock stamped on enriched quotes when no merge time applies.
ENRICH_RUN_CLOCK = _dt.datetime(2025, 4, 1, 0, 0, 0)


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote normalized and enriched, stamped with the run clock."""
    return Q.enrich_quotes(read_quotes(spark, data_dir), ENRICH_RUN_CLOCK)


def daily_close_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last quote of each asset per calendar day, enriched as a daily run sees it."""
    return Q.daily_close_quotes(read_quotes(spark, data_dir))


def top_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest assets by cap in every snapshot."""
    return Q.top_by_market_cap(read_quotes(spark, data_dir))


def market_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot's assets by market cap, in pages of ten."""
    return Q.market_listing_pages(read_quotes(spark, data_dir))


def market_dominance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total market cap per day and the shares of the leading and the high-value assets."""
    return Q.market_dominance_daily(read_quotes(spark, data_dir))


def trend_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved on the day after each trend label."""
    return Q.trend_signal_backtest(read_quotes(spark, data_dir))


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each asset's reported 24 h change lies from the change its own quotes show."""
    return S.reported_change_audit(read_quotes(spark, data_dir))


def top10_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids entering and leaving the top ten from one snapshot to the next."""
    return S.top10_turnover(read_quotes(spark, data_dir))


def trend_distribution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and distinct assets per poll day and trend band (repeats once)."""
    return Q.trend_distribution_daily(read_quotes(spark, data_dir))


def high_value_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll day, distinct assets quoted above the high-value cap, and all distinct assets."""
    return Q.high_value_counts_daily(read_quotes(spark, data_dir))


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive quotes of an asset with one trend label, with their first and last poll."""
    return S.trend_streaks(read_quotes(spark, data_dir))


def latest_quote_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's newest quote by poll time, unchanged."""
    return Q.latest_quote_per_asset(read_quotes(spark, data_dir))


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close price per asset and poll day."""
    return Q.daily_ohlc(read_quotes(spark, data_dir))


def asset_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last poll of each asset, with its poll and row counts."""
    return Q.asset_first_last_seen(read_quotes(spark, data_dir))


def high_value_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes where an asset's high-value flag flips from its previous quote."""
    return S.high_value_crossings(read_quotes(spark, data_dir))


def stale_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes whose feed update time is older than one already seen for the asset in an earlier poll."""
    return S.stale_record_report(read_quotes(spark, data_dir))


def quotes_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quotes table with identical repeated rows removed."""
    return Q.quotes_dedupe(read_quotes(spark, data_dir))


def late_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls whose rows finished landing more than an hour after the poll."""
    return Q.late_snapshot_report(read_quotes(spark, data_dir))


def quote_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and NaNs per column of the quotes table."""
    return Q.quote_null_profile(read_quotes(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker symbols (trimmed, case-folded) used by more than one asset."""
    return Q.symbol_collisions(read_quotes(spark, data_dir))


def id_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets quoted under more than one symbol or name, which the history does not version."""
    return Q.id_attribute_drift(read_quotes(spark, data_dir))


def approx_distinct_assets_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct assets per poll day, estimated with HyperLogLog++ (1 % relative error)."""
    return Q.approx_distinct_assets_daily(read_quotes(spark, data_dir))


def approx_price_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th price percentiles per day and trend band."""
    return Q.approx_price_quantiles_daily(read_quotes(spark, data_dir))


def approx_frequent_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets holding at least one percent of all quote rows, with their row counts."""
    return Q.approx_frequent_assets(read_quotes(spark, data_dir))


# Expected-result SQL (DuckDB) for the jobs above whose result SQL states exactly; the tests compare them.
TREND_CASE = """CASE WHEN isnan(price_change_percentage_24h) OR price_change_percentage_24h IS NULL THEN 'Neutral'
  WHEN price_change_percentage_24h > 5 THEN 'Strong Bullish' WHEN price_change_percentage_24h > 0 THEN 'Bullish'
  WHEN price_change_percentage_24h < -5 THEN 'Strong Bearish' WHEN price_change_percentage_24h < 0 THEN 'Bearish'
  ELSE 'Neutral' END"""

TREND_DISTRIBUTION_DAILY_SQL = f"""
SELECT CAST(snapshot_ts AS DATE) AS day, {TREND_CASE} AS trend, count(*) AS quotes, count(DISTINCT id) AS assets
FROM (SELECT DISTINCT * FROM quotes) GROUP BY ALL
"""

HIGH_VALUE_COUNTS_DAILY_SQL = """
SELECT CAST(snapshot_ts AS DATE) AS day,
       count(DISTINCT CASE WHEN market_cap > 100000000000 AND NOT isnan(market_cap) THEN id END) AS high_value_assets,
       count(DISTINCT id) AS assets
FROM (SELECT DISTINCT * FROM quotes) WHERE id IS NOT NULL GROUP BY ALL
"""

# What decides between quotes of an asset that share poll, position and price.
OTHER_COLUMNS_DESC = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("landed_at", "symbol", "name", "market_cap", "market_cap_rank", "total_volume", "circulating_supply", "last_updated", "price_change_percentage_24h")
)

LATEST_QUOTE_PER_ASSET_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, snapshot_id DESC, position ASC,
                                current_price DESC NULLS LAST, {OTHER_COLUMNS_DESC}) AS rn
  FROM quotes WHERE id IS NOT NULL) WHERE rn = 1
"""

DAILY_OHLC_SQL = """
SELECT id, CAST(snapshot_ts AS DATE) AS day,
       arg_min(current_price, (snapshot_ts, snapshot_id, position, current_price)) AS open,
       max(current_price) AS high, min(current_price) AS low,
       arg_max(current_price, (snapshot_ts, snapshot_id, position, current_price)) AS close,
       count(*) AS quotes
FROM (SELECT DISTINCT * FROM quotes)
WHERE id IS NOT NULL AND current_price IS NOT NULL AND NOT isnan(current_price)
GROUP BY ALL
"""

ASSET_FIRST_LAST_SEEN_SQL = """
SELECT id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT snapshot_id) AS snapshots, count(*) AS rows
FROM quotes WHERE id IS NOT NULL GROUP BY id
"""

QUOTES_DEDUPE_SQL = "SELECT DISTINCT * FROM quotes"

LATE_SNAPSHOT_REPORT_SQL = """
SELECT snapshot_id, min(snapshot_ts) AS snapshot_ts, count(*) AS rows,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       CAST(trunc(date_diff('microsecond', min(snapshot_ts), max(landed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM quotes GROUP BY snapshot_id
HAVING date_diff('microsecond', min(snapshot_ts), max(landed_at)) > CAST(3600000000 AS BIGINT)
"""

TOP_BY_MARKET_CAP_SQL = """
SELECT snapshot_id, CAST(rank AS INTEGER) AS rank, id, market_cap FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id
     ORDER BY CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END DESC NULLS LAST,
              id ASC NULLS LAST, position ASC) AS rank
  FROM (SELECT DISTINCT * FROM quotes)) WHERE rank <= 10
"""

SYMBOL_COLLISIONS_SQL = """
SELECT symbol, list_sort(list(id)) AS ids, count(*) AS id_count FROM (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, id FROM quotes WHERE id IS NOT NULL AND symbol IS NOT NULL)
GROUP BY symbol HAVING count(*) >= 2
"""

ENRICHED_QUOTE_COLUMNS = f"""
  id, upper(symbol) AS symbol, name,
  CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price,
  CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
  strftime(CAST(substr(last_updated, 1, 19) AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ') AS last_updated,
  CASE WHEN isnan(price_change_percentage_24h) THEN NULL ELSE price_change_percentage_24h END
    AS price_change_percentage_24h,
  coalesce(market_cap > 100000000000 AND NOT isnan(market_cap), false) AS is_high_value,
  {TREND_CASE} AS trend"""

ENRICH_QUOTES_SQL = f"""
SELECT snapshot_id, snapshot_ts, {ENRICHED_QUOTE_COLUMNS}, TIMESTAMP '2025-04-01 00:00:00' AS load_timestamp
FROM quotes
"""

DAILY_CLOSE_QUOTES_SQL = f"""
SELECT day, snapshot_id, snapshot_ts, {ENRICHED_QUOTE_COLUMNS}, CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS load_timestamp
FROM (SELECT *, CAST(snapshot_ts AS DATE) AS day,
             row_number() OVER (PARTITION BY id, CAST(snapshot_ts AS DATE)
                                ORDER BY snapshot_ts DESC, snapshot_id DESC, position ASC,
                                         current_price DESC NULLS LAST, {OTHER_COLUMNS_DESC}) AS rn
      FROM (SELECT DISTINCT * FROM quotes) WHERE id IS NOT NULL)
WHERE rn = 1
"""

TOP10_TURNOVER_SQL = f"""
WITH top AS ({TOP_BY_MARKET_CAP_SQL}),
sets AS (SELECT t.snapshot_id, any_value(q.ts) AS ts,
                coalesce(list_sort(list(DISTINCT t.id) FILTER (WHERE t.id IS NOT NULL)), []::VARCHAR[]) AS ids
         FROM top t JOIN (SELECT snapshot_id, min(snapshot_ts) AS ts FROM quotes GROUP BY snapshot_id) q
           USING (snapshot_id)
         GROUP BY t.snapshot_id),
l AS (SELECT *, lag(ids) OVER (ORDER BY ts, snapshot_id) AS prev FROM sets)
SELECT snapshot_id, ts AS snapshot_ts,
       list_sort(list_filter(ids, lambda x: NOT list_contains(prev, x))) AS entered,
       list_sort(list_filter(prev, lambda x: NOT list_contains(ids, x))) AS "left"
FROM l WHERE prev IS NOT NULL
"""

TREND_STREAKS_SQL = f"""
WITH e AS (SELECT *, {TREND_CASE} AS trend FROM (SELECT DISTINCT * FROM quotes) WHERE id IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(trend) OVER w = trend THEN 0 ELSE 1 END AS brk, row_number() OVER w AS n
      FROM e WINDOW w AS (PARTITION BY id ORDER BY snapshot_ts, snapshot_id, position, CASE WHEN NOT isnan(current_price) THEN current_price END ASC NULLS FIRST,
                 landed_at NULLS FIRST, symbol NULLS FIRST, name NULLS FIRST, market_cap NULLS FIRST, market_cap_rank NULLS FIRST,
                 total_volume NULLS FIRST, circulating_supply NULLS FIRST, last_updated NULLS FIRST, price_change_percentage_24h NULLS FIRST)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY n ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT id, any_value(trend) AS trend, min(snapshot_ts) AS streak_start, max(snapshot_ts) AS streak_end,
       count(*) AS quotes
FROM r GROUP BY id, run
"""

HIGH_VALUE_CROSSINGS_SQL = """
WITH e AS (SELECT *, coalesce(market_cap > 100000000000 AND NOT isnan(market_cap), false) AS hv
           FROM (SELECT DISTINCT * FROM quotes) WHERE id IS NOT NULL),
o AS (SELECT *, lag(hv) OVER (PARTITION BY id ORDER BY snapshot_ts, snapshot_id, position, CASE WHEN NOT isnan(current_price) THEN current_price END ASC NULLS FIRST,
                 landed_at NULLS FIRST, symbol NULLS FIRST, name NULLS FIRST, market_cap NULLS FIRST, market_cap_rank NULLS FIRST,
                 total_volume NULLS FIRST, circulating_supply NULLS FIRST, last_updated NULLS FIRST, price_change_percentage_24h NULLS FIRST) AS p FROM e)
SELECT snapshot_id, snapshot_ts, position, id, hv AS is_high_value FROM o WHERE p <> hv
"""

STALE_RECORD_REPORT_SQL = """
WITH e AS (SELECT *, CAST(substr(last_updated, 1, 19) AS TIMESTAMP) AS lu
           FROM (SELECT DISTINCT * FROM quotes) WHERE id IS NOT NULL AND last_updated IS NOT NULL),
s AS (SELECT id, min(snapshot_ts) AS snapshot_ts, snapshot_id, max(lu) AS m FROM e GROUP BY id, snapshot_id),
p AS (SELECT id, snapshot_id, max(m) OVER (PARTITION BY id ORDER BY snapshot_ts, snapshot_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM s)
SELECT e.snapshot_id, e.position, e.id, e.lu AS last_updated, p.pm AS previous_max,
       CAST(date_diff('second', e.lu, p.pm) AS BIGINT) AS lag_seconds
FROM e JOIN p ON e.id = p.id AND e.snapshot_id = p.snapshot_id WHERE e.lu < p.pm
"""

ID_ATTRIBUTE_DRIFT_SQL = """
SELECT * FROM (
  SELECT id,
         coalesce(list_sort(list(DISTINCT symbol) FILTER (WHERE symbol IS NOT NULL)), []::VARCHAR[]) AS symbols,
         coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []::VARCHAR[]) AS names
  FROM quotes WHERE id IS NOT NULL GROUP BY id)
WHERE len(symbols) > 1 OR len(names) > 1
"""

QUOTE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan(\"{c}\"))" if t == "double" else "CAST(NULL AS BIGINT)")
    + " AS nans FROM quotes"
    for c, t in [
        ("snapshot_id", "bigint"), ("snapshot_ts", "timestamp"), ("landed_at", "timestamp"), ("position", "int"),
        ("id", "string"), ("symbol", "string"), ("name", "string"), ("current_price", "double"),
        ("market_cap", "double"), ("market_cap_rank", "int"), ("total_volume", "double"),
        ("circulating_supply", "double"), ("last_updated", "string"), ("price_change_percentage_24h", "double"),
    ]
)

STREAM_CURRENT_VIEW_SQL = f"""
SELECT snapshot_id, snapshot_ts, {ENRICHED_QUOTE_COLUMNS}, arrival AS load_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival DESC, snapshot_id DESC, position ASC,
                                                   current_price DESC NULLS LAST) AS rn
      FROM (SELECT *, max(landed_at) OVER (PARTITION BY snapshot_id) AS arrival FROM (SELECT DISTINCT * FROM quotes))
      WHERE id IS NOT NULL)
WHERE rn = 1
"""

STREAM_HOURLY_TREND_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, snapshot_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, snapshot_ts) + INTERVAL 1 HOUR AS window_end,
       {TREND_CASE} AS trend, count(*) AS quotes, count(DISTINCT id) AS assets
FROM (SELECT DISTINCT * FROM quotes) GROUP BY ALL
"""

STREAM_LATE_ARRIVALS_SQL = """
SELECT snapshot_id, position, id, snapshot_ts, landed_at,
       CAST(trunc(date_diff('microsecond', snapshot_ts, landed_at) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT * FROM quotes)
WHERE date_diff('microsecond', snapshot_ts, landed_at) > CAST(3600000000 AS BIGINT)
"""

REPORTED_CHANGE_AUDIT_SQL = """
WITH q AS (
  SELECT DISTINCT * FROM quotes WHERE id IS NOT NULL AND isfinite(current_price) AND current_price > 0),
checked AS (
  SELECT q.id, q.price_change_percentage_24h AS reported, (q.current_price - b.current_price) / b.current_price * 100 AS shown
  FROM q, LATERAL (
    SELECT p.current_price FROM q p
    WHERE p.id = q.id AND p.snapshot_ts <= q.snapshot_ts - INTERVAL 24 HOUR AND p.snapshot_ts > q.snapshot_ts - INTERVAL 48 HOUR
    ORDER BY p.snapshot_ts DESC, p.snapshot_id DESC, p.position, p.current_price DESC LIMIT 1) b
  WHERE isfinite(q.price_change_percentage_24h))
SELECT id, count(*) AS checked, count(*) FILTER (WHERE sign(reported) * sign(shown) < 0) AS wrong_direction,
       avg(abs(reported - shown)) AS mean_gap
FROM checked GROUP BY id
"""
