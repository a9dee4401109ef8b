"""Jobs that build, merge into, or report on the version history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteledger.functions.conform import conform
from quoteledger.operators import history as H
from quoteledger.operators import scd2
from quoteledger.plans import backfill as B
from quoteledger.plans.backlog import merge_backlog
from quoteledger.plans.merge_run import merge_staged
from quoteledger.plans.store import HistoryStore, run_dir
from quoteledger.schemas import HISTORY_COLUMNS, STAGED_COLUMNS
from quoteledger.sources.tables import read_history, read_quotes, read_staged, read_table

# Merge time of the staged batch.
STAGED_MERGE_TIME = _dt.datetime(2025, 4, 1, 0, 5, 0)
# Point in time of the as-of view.
AS_OF_TIME = _dt.datetime(2025, 2, 15, 12, 0, 0)
# The change-feed week.
CHANGES_FROM = _dt.datetime(2025, 3, 1)
CHANGES_TO = _dt.datetime(2025, 3, 8)
# Merges since then are undone and replaced.
REWIND_TO = _dt.datetime(2025, 3, 1)
# The calendar span of the daily panel.
PANEL_FIRST_DAY = _dt.date(2025, 1, 1)
PANEL_LAST_DAY = _dt.date(2025, 3, 31)


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """History left by merging every quotes snapshot in time order, built in one pass."""
    return B.publish(spark, B.backfill_from_snapshots(read_quotes(spark, data_dir)), "history_backfill")


def top10_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """History the daily job keeps when each snapshot contributes only its top ten by cap."""
    return B.publish(spark, B.backfill_top(read_quotes(spark, data_dir)), "top10_history_backfill")


def daily_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-grain history from daily closing quotes, one merge at each midnight."""
    return B.publish(spark, B.backfill_daily(read_quotes(spark, data_dir)), "daily_history_backfill")


def history_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history brought up to date with every newer quotes snapshot."""
    history = read_history(spark, data_dir)
    return B.publish(spark, B.catch_up(history, read_quotes(spark, data_dir)), "history_catch_up")


def history_rewind(spark: SparkSession, data_dir: str, since: _dt.datetime = REWIND_TO) -> DataFrame:
    """The stored history without its merges since a date, rebuilt from the quotes since then."""
    store = HistoryStore(spark, f"{run_dir(spark, 'history_rewind')}/history")
    store.publish(read_history(spark, data_dir))
    return B.publish_rebuilt(store, read_quotes(spark, data_dir), since)


def merge_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged batch merged into the stored history, published as a new version."""
    store = HistoryStore(spark, f"{run_dir(spark, 'merge_staged_batch')}/history")
    store.publish(read_history(spark, data_dir))
    return merge_staged(spark, store, read_staged(spark, data_dir), STAGED_MERGE_TIME, "merge_staged_batch")


def history_version_at_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history after a backlog of staged batches, merged one after another."""
    root = run_dir(spark, "history_version_at_scale")
    store = HistoryStore(spark, f"{root}/history")
    store.publish(read_history(spark, data_dir))
    return merge_backlog(spark, store, read_table(spark, data_dir, "stg_backlog"), f"{root}/rejected")


def change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged row against each open version of its asset, with the three-valued change flag."""
    return scd2.change_detect(read_history(spark, data_dir), read_staged(spark, data_dir))


def scd2_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions the staged batch closes, as they look after the merge."""
    return scd2.expire(read_history(spark, data_dir), read_staged(spark, data_dir), STAGED_MERGE_TIME)


def scd2_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """New open versions the staged batch adds, typed for the history."""
    rows = scd2.insert(read_history(spark, data_dir), read_staged(spark, data_dir), STAGED_MERGE_TIME)
    return rows.select(*HISTORY_COLUMNS)


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows typed for the history table, with a length-limit check per row."""
    return conform(read_staged(spark, data_dir).select(*STAGED_COLUMNS))


def batch_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged or open asset as new, changed, unchanged or absent for the staged batch."""
    return H.batch_change_classification(read_history(spark, data_dir), read_staged(spark, data_dir))


def stuck_null_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions with a NULL price facing a priced staged row the merge will not record."""
    return H.stuck_null_prices(read_history(spark, data_dir), read_staged(spark, data_dir))


def current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open versions: what every asset looks like now."""
    return H.current_view(read_history(spark, data_dir))


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions valid at a point in time (start inclusive, end exclusive)."""
    return H.history_as_of(read_history(spark, data_dir), AS_OF_TIME)


def history_changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions opened in a week, each with the version it replaced."""
    return H.history_changes_between(read_history(spark, data_dir), CHANGES_FROM, CHANGES_TO)


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: versions, open versions, first and latest opening time."""
    return H.version_counts(read_history(spark, data_dir))


def trend_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the stored trend moved from one label to another between consecutive versions."""
    return H.trend_transitions(read_history(spark, data_dir))


def price_change_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative price move of each version from the one before it."""
    return H.price_change_between_versions(read_history(spark, data_dir))


def version_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest, mean and longest lifetime of each asset's closed versions, in hours."""
    return H.version_durations(read_history(spark, data_dir))


def daily_history_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per asset and day with the version valid at the end of that day."""
    return H.daily_history_panel(read_history(spark, data_dir), PANEL_FIRST_DAY, PANEL_LAST_DAY)


def high_value_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of consecutive high-value versions per asset."""
    return H.high_value_periods(read_history(spark, data_dir))


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with consecutive versions of equal price and trend merged."""
    return H.history_compaction(read_history(spark, data_dir))


def history_current_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per asset (its newest open version) and its count of open versions."""
    return H.history_current_by_asset(read_history(spark, data_dir))


def history_version_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions opened and closed per day, and distinct assets opened."""
    return H.history_version_counts_daily(read_history(spark, data_dir))


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets whose versions have several or no open rows, bad end dates, gaps or overlaps."""
    return H.history_integrity_check(read_history(spark, data_dir))


def quotes_as_of_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote with the stored version of its asset valid at the poll time."""
    return H.quotes_as_of_history(read_quotes(spark, data_dir), read_history(spark, data_dir))


def stale_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions of assets missing from the feed for over a day before its newest poll."""
    return H.stale_open_versions(read_history(spark, data_dir), read_quotes(spark, data_dir))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with one open version per asset and no gaps or overlaps; rows left out go to a quarantine table."""
    root = run_dir(spark, "history_repair")
    ranked = H.rank_versions(read_history(spark, data_dir)).checkpoint(eager=True)
    H.left_out_versions(ranked).write.parquet(f"{root}/quarantine")
    store = HistoryStore(spark, f"{root}/history")
    return store.read(store.publish(H.repaired_versions(ranked)))


# Expected-result SQL (DuckDB) for the jobs whose result SQL states exactly; the tests compare them.
CURRENT_VIEW_SQL = "SELECT * FROM price_history WHERE is_current"

HISTORY_AS_OF_SQL = """
SELECT * FROM price_history
WHERE eff_start_date <= TIMESTAMP '2025-02-15 12:00:00' AND TIMESTAMP '2025-02-15 12:00:00' < eff_end_date
"""

VERSION_COUNTS_SQL = """
SELECT id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_versions,
       min(eff_start_date) AS first_start, max(eff_start_date) AS last_start
FROM price_history WHERE id IS NOT NULL GROUP BY id
"""

VERSION_DURATIONS_SQL = """
SELECT id, count(*) AS closed_versions,
       min(date_diff('microsecond', eff_start_date, eff_end_date) / 3600000000.0) AS min_hours,
       avg(date_diff('microsecond', eff_start_date, eff_end_date) / 3600000000.0) AS avg_hours,
       max(date_diff('microsecond', eff_start_date, eff_end_date) / 3600000000.0) AS max_hours
FROM price_history WHERE id IS NOT NULL AND NOT is_current GROUP BY id
"""

CHANGE_DETECT_SQL = """
SELECT h.id, h.current_price AS stored_price, s.current_price AS staged_price, h.trend AS stored_trend,
       s.trend AS staged_trend, h.eff_start_date AS stored_start,
       (h.current_price <> s.current_price OR h.trend <> s.trend) AS changed
FROM price_history h JOIN stg_prices s ON h.id = s.id WHERE h.is_current
"""

SCD2_EXPIRE_SQL = """
SELECT h.* REPLACE (TIMESTAMP '2025-04-01 00:05:00' AS eff_end_date, false AS is_current)
FROM price_history h
WHERE h.is_current AND EXISTS (SELECT 1 FROM stg_prices s
  WHERE s.id = h.id AND (h.current_price <> s.current_price OR h.trend <> s.trend))
"""

STUCK_NULL_PRICES_SQL = """
SELECT h.id, h.trend, h.eff_start_date AS stored_start, s.current_price AS staged_price
FROM price_history h JOIN stg_prices s ON h.id = s.id AND h.trend = s.trend
WHERE h.is_current AND h.current_price IS NULL AND s.current_price IS NOT NULL
"""

TREND_TRANSITIONS_SQL = """
SELECT from_trend, to_trend, count(*) AS transitions FROM (
  SELECT lag(trend) OVER w AS from_trend, trend AS to_trend, row_number() OVER w AS n
  FROM price_history WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY eff_start_date, eff_end_date, current_price ASC NULLS FIRST, trend))
WHERE n > 1 GROUP BY ALL
"""

HISTORY_VERSION_COUNTS_DAILY_SQL = """
WITH o AS (SELECT CAST(eff_start_date AS DATE) AS day, 1 AS o, 0 AS c, id FROM price_history),
     e AS (SELECT CAST(eff_end_date AS DATE) AS day, 0 AS o, CASE WHEN NOT is_current THEN 1 ELSE 0 END AS c,
                  NULL AS id FROM price_history WHERE eff_end_date <> TIMESTAMP '9999-12-31 23:59:59')
SELECT day, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed, count(DISTINCT id) AS assets_opened
FROM (SELECT * FROM o UNION ALL SELECT * FROM e) GROUP BY day
"""


def history_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history as JSON lines with every column present, written to a folder."""
    from quoteledger.sources.export import export_json_lines

    return export_json_lines(read_history(spark, data_dir), f"{run_dir(spark, 'history_export_json')}/json")

_VERSION_WINDOW = "PARTITION BY id ORDER BY eff_start_date, eff_end_date, current_price ASC NULLS FIRST, trend"

_CHANGED = "(h.current_price <> s.current_price OR h.trend <> s.trend)"


def _cut(col: str, limit: int) -> str:
    return f"CASE WHEN length({col}) > {limit} THEN substr({col}, 1, greatest({limit}, length(rtrim({col})))) ELSE {col} END"


_CONFORMED = f"""
  {_cut('id', 50)} AS id, {_cut('symbol', 20)} AS symbol, {_cut('name', 100)} AS name, current_price,
  CAST(round_even(market_cap, 0) AS BIGINT) AS market_cap,
  CAST(replace(rtrim(last_updated, 'Z'), 'T', ' ') AS TIMESTAMP) AS last_updated,
  price_change_percentage_24h, is_high_value, {_cut('trend', 20)} AS trend,
  CAST(replace(rtrim(load_timestamp, 'Z'), 'T', ' ') AS TIMESTAMP) AS load_timestamp"""

CONFORM_TO_TARGET_SQL = f"""
SELECT *, coalesce(length(id) <= 50, true) AND coalesce(length(symbol) <= 20, true)
          AND coalesce(length(name) <= 100, true) AND coalesce(length(trend) <= 20, true) AS length_ok
FROM (SELECT {_CONFORMED} FROM stg_prices)
"""

_SURVIVORS = f"""SELECT h.* FROM price_history h WHERE h.is_current
  AND NOT EXISTS (SELECT 1 FROM stg_prices s WHERE s.id = h.id AND {_CHANGED})"""

SCD2_INSERT_SQL = f"""
SELECT {_CONFORMED}, TIMESTAMP '2025-04-01 00:05:00' AS eff_start_date,
       TIMESTAMP '9999-12-31 23:59:59' AS eff_end_date, true AS is_current
FROM stg_prices s
WHERE s.id IS NULL OR NOT EXISTS (SELECT 1 FROM ({_SURVIVORS}) v WHERE v.id = s.id)
"""

MERGE_STAGED_BATCH_SQL = f"""
SELECT * FROM price_history WHERE NOT is_current
UNION ALL
({SCD2_EXPIRE_SQL})
UNION ALL
({_SURVIVORS})
UNION ALL
({SCD2_INSERT_SQL})
"""

BATCH_CHANGE_CLASSIFICATION_SQL = f"""
WITH o AS (SELECT id, count(*) AS open_rows FROM price_history WHERE is_current AND id IS NOT NULL GROUP BY id),
st AS (SELECT id, count(*) AS staged_rows FROM stg_prices WHERE id IS NOT NULL GROUP BY id),
ex AS (SELECT DISTINCT h.id FROM price_history h JOIN stg_prices s ON h.id = s.id WHERE h.is_current AND {_CHANGED})
SELECT coalesce(st.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'new' WHEN st.id IS NULL THEN 'absent'
            WHEN ex.id IS NOT NULL THEN 'changed' ELSE 'unchanged' END AS status,
       coalesce(staged_rows, 0) AS staged_rows, coalesce(open_rows, 0) AS open_rows
FROM st FULL JOIN o ON st.id = o.id LEFT JOIN ex ON ex.id = coalesce(st.id, o.id)
"""

PRICE_CHANGE_BETWEEN_VERSIONS_SQL = f"""
SELECT id, eff_start_date, previous_price, current_price,
       CASE WHEN previous_price <> 0 THEN (current_price - previous_price) / previous_price * 100 END AS pct_change
FROM (SELECT *, lag(current_price) OVER w AS previous_price, row_number() OVER w AS n
      FROM price_history WHERE id IS NOT NULL WINDOW w AS ({_VERSION_WINDOW}))
WHERE n > 1
"""

DAILY_HISTORY_PANEL_SQL = """
SELECT CAST(d AS DATE) AS day, h.id, h.current_price, h.trend, h.is_high_value
FROM price_history h
JOIN range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) t(d)
  ON h.eff_start_date <= d + INTERVAL '23:59:59' AND d + INTERVAL '23:59:59' < h.eff_end_date
WHERE h.id IS NOT NULL
"""

HIGH_VALUE_PERIODS_SQL = f"""
WITH o AS (SELECT *, row_number() OVER w AS n,
                  CASE WHEN lag(is_high_value) OVER w = is_high_value THEN 0 ELSE 1 END AS brk
           FROM price_history WHERE id IS NOT NULL WINDOW w AS ({_VERSION_WINDOW})),
r AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY n ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT id, arg_min(eff_start_date, n) AS period_start, arg_max(eff_end_date, n) AS period_end, count(*) AS versions
FROM r WHERE is_high_value GROUP BY id, run
"""

HISTORY_COMPACTION_SQL = f"""
WITH o AS (SELECT *, row_number() OVER w AS n, lag(trend) OVER w AS pt, lag(current_price) OVER w AS pp
           FROM price_history WHERE id IS NOT NULL WINDOW w AS ({_VERSION_WINDOW})),
r AS (SELECT *, sum(CASE WHEN n > 1 AND pt IS NOT DISTINCT FROM trend AND pp IS NOT DISTINCT FROM current_price
                         THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY n ROWS UNBOUNDED PRECEDING) AS run
      FROM o),
g AS (SELECT id, run, min(n) AS fn, max(n) AS ln FROM r GROUP BY id, run)
SELECT f.id, f.symbol, f.name, f.current_price, f.market_cap, f.last_updated, f.price_change_percentage_24h,
       f.is_high_value, f.trend, f.load_timestamp, f.eff_start_date, l.eff_end_date, l.is_current
FROM g JOIN r f ON f.id = g.id AND f.n = g.fn JOIN r l ON l.id = g.id AND l.n = g.ln
UNION ALL
SELECT * FROM price_history WHERE id IS NULL
"""

HISTORY_CURRENT_BY_ASSET_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS open_rows,
         row_number() OVER (PARTITION BY id ORDER BY eff_start_date DESC, load_timestamp DESC,
                                                     current_price DESC NULLS FIRST) AS rn
  FROM price_history WHERE is_current AND id IS NOT NULL)
WHERE rn = 1
"""

QUOTES_AS_OF_HISTORY_SQL = """
SELECT q.snapshot_id, q.position, q.id, q.current_price, h.eff_start_date,
       h.current_price AS stored_price, h.trend AS stored_trend
FROM (SELECT DISTINCT * FROM quotes WHERE id IS NOT NULL) q
LEFT JOIN price_history h
  ON h.id = q.id AND h.eff_start_date <= q.snapshot_ts AND q.snapshot_ts < h.eff_end_date
"""

HISTORY_INTEGRITY_CHECK_SQL = """
WITH s AS (SELECT *, lead(eff_start_date) OVER (PARTITION BY id ORDER BY eff_start_date, eff_end_date) AS ns
           FROM price_history WHERE id IS NOT NULL),
g AS (SELECT id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_rows,
             bool_or(is_current AND eff_end_date <> TIMESTAMP '9999-12-31 23:59:59') AS ons,
             bool_or(NOT is_current AND eff_end_date = TIMESTAMP '9999-12-31 23:59:59') AS cas,
             bool_or(eff_end_date < eff_start_date) AS ebs,
             bool_or(ns IS NOT NULL AND eff_end_date <> ns) AS nc
      FROM s GROUP BY id),
p AS (SELECT id, list_filter([CASE WHEN open_rows > 1 THEN 'several_open' END,
                              CASE WHEN open_rows = 0 THEN 'no_open' END,
                              CASE WHEN ons THEN 'open_not_sentinel' END,
                              CASE WHEN cas THEN 'closed_at_sentinel' END,
                              CASE WHEN ebs THEN 'end_before_start' END,
                              CASE WHEN nc THEN 'not_contiguous' END], lambda x: x IS NOT NULL) AS problems,
             versions, open_rows FROM g)
SELECT * FROM p WHERE len(problems) > 0
"""

HISTORY_CHANGES_BETWEEN_SQL = """
WITH o AS (SELECT * FROM price_history WHERE id IS NOT NULL
             AND eff_start_date >= TIMESTAMP '2025-03-01' AND eff_start_date < TIMESTAMP '2025-03-08'),
p AS (SELECT * FROM (
        SELECT id, eff_end_date, current_price, trend,
               row_number() OVER (PARTITION BY id, eff_end_date
                                  ORDER BY eff_start_date DESC, current_price DESC NULLS FIRST, trend DESC) AS rn
        FROM price_history WHERE id IS NOT NULL AND NOT is_current) WHERE rn = 1)
SELECT o.id, o.eff_start_date, o.current_price, o.trend, p.current_price AS previous_price,
       p.trend AS previous_trend, p.id IS NULL AS first_version
FROM o LEFT JOIN p ON p.id = o.id AND p.eff_end_date = o.eff_start_date
"""

STALE_OPEN_VERSIONS_SQL = """
WITH seen AS (SELECT id, max(snapshot_ts) AS last_quoted FROM quotes WHERE id IS NOT NULL GROUP BY id),
newest AS (SELECT max(snapshot_ts) AS t FROM quotes),
o AS (SELECT h.id, h.eff_start_date, h.current_price, h.trend, s.last_quoted,
             date_diff('microsecond', s.last_quoted, (SELECT t FROM newest)) / 3600000000.0 AS hours_since_quoted
      FROM price_history h LEFT JOIN seen s ON h.id = s.id
      WHERE h.is_current AND h.id IS NOT NULL)
SELECT * FROM o WHERE last_quoted IS NULL OR hours_since_quoted > 24
"""

HISTORY_REPAIR_SQL = """
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY id, eff_start_date ORDER BY load_timestamp DESC NULLS LAST,
    symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST,
    last_updated DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST, is_high_value DESC NULLS LAST,
    trend DESC NULLS LAST, eff_end_date DESC NULLS LAST, is_current DESC NULLS LAST) AS place
  FROM price_history WHERE id IS NOT NULL),
chained AS (
  SELECT *, lead(eff_start_date) OVER (PARTITION BY id ORDER BY eff_start_date) AS next_start FROM kept WHERE place = 1)
SELECT * EXCLUDE (place, next_start)
  REPLACE (coalesce(next_start, TIMESTAMP '9999-12-31 23:59:59') AS eff_end_date, next_start IS NULL AS is_current)
FROM chained
"""
