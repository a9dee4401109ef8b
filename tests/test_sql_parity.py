"""Each job with expected-result SQL gives the same multiset of rows as DuckDB on the same tables."""

import pytest

from quoteledger.jobs import feed as FJ
from quoteledger.jobs import history as HJ
from quoteledger.jobs import quotes as QJ
from quoteledger.jobs import streams as SJ

import compare

CASES = {
    "trend_distribution_daily": (QJ.trend_distribution_daily, QJ.TREND_DISTRIBUTION_DAILY_SQL),
    "high_value_counts_daily": (QJ.high_value_counts_daily, QJ.HIGH_VALUE_COUNTS_DAILY_SQL),
    "latest_quote_per_asset": (QJ.latest_quote_per_asset, QJ.LATEST_QUOTE_PER_ASSET_SQL),
    "daily_ohlc": (QJ.daily_ohlc, QJ.DAILY_OHLC_SQL),
    "asset_first_last_seen": (QJ.asset_first_last_seen, QJ.ASSET_FIRST_LAST_SEEN_SQL),
    "quotes_dedupe": (QJ.quotes_dedupe, QJ.QUOTES_DEDUPE_SQL),
    "late_snapshot_report": (QJ.late_snapshot_report, QJ.LATE_SNAPSHOT_REPORT_SQL),
    "top_by_market_cap": (QJ.top_by_market_cap, QJ.TOP_BY_MARKET_CAP_SQL),
    "symbol_collisions": (QJ.symbol_collisions, QJ.SYMBOL_COLLISIONS_SQL),
    "enrich_quotes": (QJ.enrich_quotes, QJ.ENRICH_QUOTES_SQL),
    "daily_close_quotes": (QJ.daily_close_quotes, QJ.DAILY_CLOSE_QUOTES_SQL),
    "top10_turnover": (QJ.top10_turnover, QJ.TOP10_TURNOVER_SQL),
    "reported_change_audit": (QJ.reported_change_audit, QJ.REPORTED_CHANGE_AUDIT_SQL),
    "trend_streaks": (QJ.trend_streaks, QJ.TREND_STREAKS_SQL),
    "high_value_crossings": (QJ.high_value_crossings, QJ.HIGH_VALUE_CROSSINGS_SQL),
    "stale_record_report": (QJ.stale_record_report, QJ.STALE_RECORD_REPORT_SQL),
    "id_attribute_drift": (QJ.id_attribute_drift, QJ.ID_ATTRIBUTE_DRIFT_SQL),
    "quote_null_profile": (QJ.quote_null_profile, QJ.QUOTE_NULL_PROFILE_SQL),
    "current_view": (HJ.current_view, HJ.CURRENT_VIEW_SQL),
    "history_as_of": (HJ.history_as_of, HJ.HISTORY_AS_OF_SQL),
    "version_counts": (HJ.version_counts, HJ.VERSION_COUNTS_SQL),
    "version_durations": (HJ.version_durations, HJ.VERSION_DURATIONS_SQL),
    "change_detect": (HJ.change_detect, HJ.CHANGE_DETECT_SQL),
    "scd2_expire": (HJ.scd2_expire, HJ.SCD2_EXPIRE_SQL),
    "scd2_insert": (HJ.scd2_insert, HJ.SCD2_INSERT_SQL),
    "stuck_null_prices": (HJ.stuck_null_prices, HJ.STUCK_NULL_PRICES_SQL),
    "trend_transitions": (HJ.trend_transitions, HJ.TREND_TRANSITIONS_SQL),
    "history_version_counts_daily": (HJ.history_version_counts_daily, HJ.HISTORY_VERSION_COUNTS_DAILY_SQL),
    "conform_to_target": (HJ.conform_to_target, HJ.CONFORM_TO_TARGET_SQL),
    "merge_staged_batch": (HJ.merge_staged_batch, HJ.MERGE_STAGED_BATCH_SQL),
    "batch_change_classification": (HJ.batch_change_classification, HJ.BATCH_CHANGE_CLASSIFICATION_SQL),
    "price_change_between_versions": (HJ.price_change_between_versions, HJ.PRICE_CHANGE_BETWEEN_VERSIONS_SQL),
    "daily_history_panel": (HJ.daily_history_panel, HJ.DAILY_HISTORY_PANEL_SQL),
    "high_value_periods": (HJ.high_value_periods, HJ.HIGH_VALUE_PERIODS_SQL),
    "history_compaction": (HJ.history_compaction, HJ.HISTORY_COMPACTION_SQL),
    "history_current_by_asset": (HJ.history_current_by_asset, HJ.HISTORY_CURRENT_BY_ASSET_SQL),
    "quotes_as_of_history": (HJ.quotes_as_of_history, HJ.QUOTES_AS_OF_HISTORY_SQL),
    "history_integrity_check": (HJ.history_integrity_check, HJ.HISTORY_INTEGRITY_CHECK_SQL),
    "history_changes_between": (HJ.history_changes_between, HJ.HISTORY_CHANGES_BETWEEN_SQL),
    "history_repair": (HJ.history_repair, HJ.HISTORY_REPAIR_SQL),
    "stale_open_versions": (HJ.stale_open_versions, HJ.STALE_OPEN_VERSIONS_SQL),
    "feed_page_dedupe": (FJ.feed_page_dedupe, FJ.FEED_PAGE_DEDUPE_SQL),
    "stream_current_view": (SJ.stream_current_view, QJ.STREAM_CURRENT_VIEW_SQL),
    "stream_hourly_trend_counts": (SJ.stream_hourly_trend_counts, QJ.STREAM_HOURLY_TREND_COUNTS_SQL),
    "stream_late_arrivals": (SJ.stream_late_arrivals, QJ.STREAM_LATE_ARRIVALS_SQL),
}


@pytest.fixture(scope="module")
def duck(tiny):
    return compare.duckdb_with_tables(tiny)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tiny, duck, name):
    job, sql = CASES[name]
    df = job(spark, tiny)
    got = compare.rows_of_spark(df)
    want = compare.rows_of_duckdb(duck, sql, df.columns)
    only_spark, only_sql = compare.diff(got, want)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return compare.duckdb_with_tables(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job, sql = CASES[name]
    df = job(spark, odd_dir)
    got = compare.rows_of_spark(df)
    want = compare.rows_of_duckdb(duck_odd, sql, df.columns)
    only_spark, only_sql = compare.diff(got, want)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
