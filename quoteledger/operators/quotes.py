"""Operators over the quotes table: de-duplication, ranking, daily views and reports.

"Latest row per group" is computed as a ``max`` over a struct whose leading
fields are the sort keys.  That is an ordinary hash aggregate with map-side
partial aggregation, so a hot asset never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteledger.functions.enrich import enrich, high_value_flag, nan_to_null, trend_label
from quoteledger.schemas import FEED_FIELDS, QUOTES

QUOTE_COLUMNS = tuple(f.name for f in QUOTES.fields)


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Rows delivered twice appear once (NULL equals NULL, NaN equals NaN)."""
    return quotes.select(*QUOTE_COLUMNS).distinct()


def enrich_quotes(quotes: DataFrame, load_timestamp) -> DataFrame:
    """Every quote normalized and enriched; repeats kept."""
    return enrich(quotes, load_timestamp, keep=("snapshot_id", "snapshot_ts"))


def _latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (struct order, NULL lowest)."""
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def latest_quote_per_asset(quotes: DataFrame) -> DataFrame:
    """The newest quote of every asset: greatest snapshot_ts, snapshot_id, then first position."""
    q = quotes.filter(F.col("id").isNotNull())
    out = _latest(
        q,
        ["id"],
        [F.col("snapshot_ts"), F.col("snapshot_id"), -F.col("position"), F.col("current_price")],
    )
    return out.select(*QUOTE_COLUMNS)


def daily_close_quotes(quotes: DataFrame) -> DataFrame:
    """One enriched closing quote per asset and calendar day, stamped midnight after the day."""
    q = distinct_quotes(quotes).filter(F.col("id").isNotNull()).withColumn("day", F.to_date("snapshot_ts"))
    close = _latest(
        q,
        ["id", "day"],
        [F.col("snapshot_ts"), F.col("snapshot_id"), -F.col("position"), F.col("current_price")],
    )
    midnight_after = F.date_add("day", 1).cast("timestamp_ntz")
    return enrich(close, midnight_after, keep=("day", "snapshot_id", "snapshot_ts"))


def top_by_market_cap(quotes: DataFrame, n: int = 10, keep_rows: bool = False) -> DataFrame:
    """The ``n`` largest rows by cap in every snapshot, as the feed's first page lists them.

    Ties and gaps follow the feed: NULL and NaN caps last, then id ascending
    (NULL last), then position.  ``keep_rows`` returns the full quote rows
    instead of (snapshot_id, rank, id, market_cap).
    """
    w = Window.partitionBy("snapshot_id").orderBy(
        nan_to_null("market_cap").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("position")
    )
    # Repeats of a row lie in one snapshot, so one shuffle serves both the repeats and the ranking.
    ranked = distinct_quotes(quotes.repartition("snapshot_id")).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    if keep_rows:
        return ranked
    return ranked.select("snapshot_id", F.col("rank").cast("int"), "id", "market_cap")


def market_listing_pages(quotes: DataFrame, per_page: int = 10, page: int | None = None) -> DataFrame:
    """Every snapshot listed by market cap and cut into pages, as the feed's endpoint would; one ``page`` or all.

    NULL and NaN caps come last, then ids ascend (NULL last), then positions, then all columns.
    """
    order = [nan_to_null("market_cap").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("position"), *[F.col(c).asc_nulls_last() for c in QUOTE_COLUMNS]]
    number = F.row_number().over(Window.partitionBy("snapshot_id").orderBy(*order)) - 1
    listed = distinct_quotes(quotes).withColumn("_n", number)
    if page is not None:
        listed = listed.filter((F.col("_n") >= (page - 1) * per_page) & (F.col("_n") < page * per_page))
    return listed.select(
        "snapshot_id", (F.floor(F.col("_n") / per_page) + 1).cast("int").alias("page"), (F.col("_n") % per_page + 1).cast("int").alias("place"), *FEED_FIELDS
    )


def _positive_finite(c: str) -> Column:
    return (F.col(c) > 0) & (F.col(c) < float("inf"))  # NaN is above infinity


def trend_signal_backtest(quotes: DataFrame) -> DataFrame:
    """Price moves to the next day's close after each trend label, over assets with a close on both days."""
    closes = daily_close_quotes(quotes).filter(_positive_finite("current_price")).select("id", "day", "trend", "current_price")
    after = closes.select("id", F.date_sub("day", 1).alias("day"), F.col("current_price").alias("next_price"))
    moved = closes.join(after, ["id", "day"]).withColumn("move", (F.col("next_price") - F.col("current_price")) / F.col("current_price") * 100)
    return moved.groupBy("trend").agg(
        F.count("*").alias("asset_days"), F.count_if(F.col("move") > 0).alias("rises"), F.count_if(F.col("move") < 0).alias("falls"), F.avg("move").alias("mean_move")
    )


def market_dominance_daily(quotes: DataFrame) -> DataFrame:
    """Total cap per day, with the shares of the leading asset and of high-value assets.

    An asset counts with its last cap so far, also on days without a quote.  Its daily caps are found first
    (one row per asset and day), then each is carried to the day before the next.
    """
    usable = distinct_quotes(quotes).filter(F.col("id").isNotNull() & (F.col("market_cap") >= 0) & (F.col("market_cap") < float("inf")))
    rows = usable.select("id", F.to_date("snapshot_ts").alias("day"), "snapshot_ts", "snapshot_id", "position", "market_cap")
    last = _latest(rows, ["id", "day"], [F.col(c) for c in ("snapshot_ts", "snapshot_id", "position", "market_cap")])
    end = rows.agg(F.max("day")).scalar()
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("id").orderBy("day")), 1), end)
    held = last.select("id", "market_cap", "day", until.alias("until")).select("id", "market_cap", F.explode(F.sequence("day", "until")).alias("day"))
    total, high = F.sum("market_cap"), F.sum(F.when(high_value_flag("market_cap"), F.col("market_cap")).otherwise(0.0))
    days = held.groupBy("day").agg(
        F.count("*").alias("assets"), total.alias("total_market_cap"), high.alias("_high"), F.min(F.struct((-F.col("market_cap")).alias("below"), "id")).alias("_leader")
    )
    share = lambda part: F.when(F.col("total_market_cap") > 0, part / F.col("total_market_cap"))
    return days.select(
        "day", "assets", "total_market_cap", share(F.col("_high")).alias("high_value_share"), F.col("_leader.id").alias("leader"), share(-F.col("_leader.below")).alias("leader_share")
    )


def trend_distribution_daily(quotes: DataFrame) -> DataFrame:
    q = distinct_quotes(quotes)
    return q.groupBy(F.to_date("snapshot_ts").alias("day"), trend_label("price_change_percentage_24h").alias("trend")).agg(
        F.count(F.lit(1)).alias("quotes"), F.count_distinct("id").alias("assets")
    )


def high_value_counts_daily(quotes: DataFrame) -> DataFrame:
    q = distinct_quotes(quotes).filter(F.col("id").isNotNull())
    hv = high_value_flag("market_cap")
    return q.groupBy(F.to_date("snapshot_ts").alias("day")).agg(
        F.count_distinct(F.when(hv, F.col("id"))).alias("high_value_assets"),
        F.count_distinct("id").alias("assets"),
    )


def daily_ohlc(quotes: DataFrame) -> DataFrame:
    """Open, high, low and close price per asset and day (first and last by poll order)."""
    q = (
        distinct_quotes(quotes)
        .filter(F.col("id").isNotNull() & F.col("current_price").isNotNull() & ~F.isnan("current_price"))
        .withColumn("day", F.to_date("snapshot_ts"))
    )
    key = F.struct("snapshot_ts", "snapshot_id", "position", "current_price")
    return q.groupBy("id", "day").agg(
        F.min_by("current_price", key).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", key).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )


def asset_first_last_seen(quotes: DataFrame) -> DataFrame:
    return (
        quotes.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
            F.count_distinct("snapshot_id").alias("snapshots"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def quotes_dedupe(quotes: DataFrame) -> DataFrame:
    return distinct_quotes(quotes)


def late_snapshot_report(quotes: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Snapshots whose last row landed more than ``max_delay_seconds`` after the poll."""
    g = quotes.groupBy("snapshot_id").agg(
        F.min("snapshot_ts").alias("snapshot_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    delay = seconds_between("snapshot_ts", "last_landed")
    return g.withColumn("delay_seconds", delay).filter(
        micros_between("snapshot_ts", "last_landed") > max_delay_seconds * 1_000_000
    ).select("snapshot_id", "snapshot_ts", "rows", "first_landed", "last_landed", "delay_seconds")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (wall clock, no time zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, cut toward zero."""
    us = micros_between(start, end)
    return F.when(us >= 0, F.floor(us / 1_000_000)).otherwise(-F.floor(-us / 1_000_000)).cast("long")


def quote_null_profile(quotes: DataFrame) -> DataFrame:
    """Nulls and NaNs per column of quotes, one row per column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in QUOTES.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if f.dataType.typeName() == "double":
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"x_{f.name}"))
    totals = quotes.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"n_{f.name}").alias("nulls"),
            (F.col(f"x_{f.name}") if f.dataType.typeName() == "double" else F.lit(None).cast("long")).alias("nans"),
        )
        for f in QUOTES.fields
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def symbol_collisions(quotes: DataFrame) -> DataFrame:
    """Ticker forms (trimmed, upper-cased) shared by two or more assets."""
    form = F.upper(F.regexp_replace("symbol", r"(?U)^\s+|\s+$", ""))
    pairs = quotes.filter(F.col("id").isNotNull() & F.col("symbol").isNotNull()).select(
        form.alias("symbol"), "id"
    ).distinct()
    return (
        pairs.groupBy("symbol")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("id_count"))
        .filter(F.col("id_count") >= 2)
    )


def id_attribute_drift(quotes: DataFrame) -> DataFrame:
    """Assets quoted with more than one symbol or name (exact text)."""
    q = quotes.filter(F.col("id").isNotNull())
    symbols = q.select("id", F.col("symbol").alias("v"), F.lit(0).alias("k")).filter(F.col("v").isNotNull())
    names = q.select("id", F.col("name").alias("v"), F.lit(1).alias("k")).filter(F.col("v").isNotNull())
    values = symbols.unionByName(names).distinct()
    per_id = values.groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(F.col("k") == 0, F.col("v")))).alias("symbols"),
        F.array_sort(F.collect_list(F.when(F.col("k") == 1, F.col("v")))).alias("names"),
    )
    return per_id.filter((F.size("symbols") > 1) | (F.size("names") > 1))


def approx_distinct_assets_daily(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct assets per day (relative error ``rsd``)."""
    return quotes.groupBy(F.to_date("snapshot_ts").alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("assets")
    )


def approx_price_quantiles_daily(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day and trend band, approximate 50th/90th/99th price percentiles (rank error 1/accuracy)."""
    q = distinct_quotes(quotes).filter(F.col("current_price").isNotNull() & ~F.isnan("current_price"))
    g = q.groupBy(F.to_date("snapshot_ts").alias("day"), trend_label("price_change_percentage_24h").alias("trend")).agg(
        F.percentile_approx("current_price", [0.5, 0.9, 0.99], accuracy).alias("p"),
        F.count(F.lit(1)).alias("quotes"),
    )
    return g.select("day", "trend", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"), "quotes")


def approx_frequent_assets(quotes: DataFrame, support: float = 0.01) -> DataFrame:
    """Assets holding at least ``support`` of all quote rows, with their row counts.

    Counting is a partially aggregated group-by (exact counts, so every
    estimate bound holds); the total is a scalar subquery over the same scan.
    """
    q = quotes.filter(F.col("id").isNotNull())
    counts = q.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    total = q.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("rows") >= total * F.lit(support))
