"""Physical-plan guards: no pair-forming joins, and filters that reach the parquet scan."""

import pytest

from quoteledger.jobs import feed as FJ
from quoteledger.jobs import history as HJ
from quoteledger.jobs import quotes as QJ

# Jobs whose DataFrame is planned lazily (no write inside), by module.
LAZY = {
    QJ: [
        "enrich_quotes", "daily_close_quotes", "top_by_market_cap", "top10_turnover", "trend_distribution_daily",
        "high_value_counts_daily", "trend_streaks", "latest_quote_per_asset", "daily_ohlc", "asset_first_last_seen",
        "high_value_crossings", "stale_record_report", "quotes_dedupe", "late_snapshot_report", "quote_null_profile",
        "symbol_collisions", "id_attribute_drift", "approx_distinct_assets_daily", "approx_price_quantiles_daily",
        "approx_frequent_assets",
    ],
    HJ: [
        "change_detect", "scd2_expire", "scd2_insert", "conform_to_target", "batch_change_classification",
        "stuck_null_prices", "current_view", "history_as_of", "history_changes_between", "version_counts",
        "trend_transitions", "price_change_between_versions", "version_durations", "daily_history_panel",
        "high_value_periods", "history_compaction", "history_current_by_asset", "history_version_counts_daily",
        "history_integrity_check", "stale_open_versions",
    ],
    FJ: [
        "snapshot_ingest", "records_to_table", "record_quarantine", "feed_page_dedupe", "feed_key_catalog",
        "snapshot_page_completeness", "feed_records_enrich",
    ],
}
CASES = [(m, n) for m, names in LAZY.items() for n in names]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_no_pair_forming_join(spark, tiny, module, name):
    plan = _plan(getattr(module, name)(spark, tiny))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "name,pushed",
    [
        ("history_as_of", "LessThanOrEqual(eff_start_date"),
        ("current_view", "EqualTo(is_current,true)"),
        ("history_changes_between", "GreaterThanOrEqual(eff_start_date"),
    ],
)
def test_filters_reach_the_scan(spark, tiny, name, pushed):
    plan = _plan(getattr(HJ, name)(spark, tiny))
    assert pushed in plan


def test_top_by_market_cap_shuffles_quotes_once(spark, tiny):
    assert _plan(QJ.top_by_market_cap(spark, tiny)).count("Exchange hashpartitioning") == 1
