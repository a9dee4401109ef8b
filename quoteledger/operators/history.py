"""Reports over a stored version history (the 13-column type-2 table).

Sequence questions ("the version before this one") are ordered scans per id
in version order, chunked by the day a version opened; set questions are
group-bys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteledger.functions.enrich import clock_literal
from quoteledger.operators.scan import day_chunk, scan
from quoteledger.operators.scd2 import open_versions, split_open
from quoteledger.schemas import HISTORY_COLUMNS, OPEN_END_TEXT


def _keyed(history: DataFrame) -> DataFrame:
    return history.filter(F.col("id").isNotNull())


# Column names of the version order, for chunked scans (price NULL first).
VERSION_ORDER = ["eff_start_date", "eff_end_date", "current_price", "trend"]


def _scan_versions(history: DataFrame, **specs) -> DataFrame:
    """Keyed versions scanned per id in version order, chunked by the day a version opened.

    An asset with very many versions is spread over one task per day.
    """
    h = _keyed(history).withColumn("_chunk", day_chunk("eff_start_date"))
    return scan(h, "id", VERSION_ORDER, chunk="_chunk", **specs)


def current_view(history: DataFrame) -> DataFrame:
    return open_versions(history).select(*HISTORY_COLUMNS)


def history_as_of(history: DataFrame, at) -> DataFrame:
    """Versions valid at ``at``: start <= at < end, repeats kept."""
    t = clock_literal(at)
    return history.filter((F.col("eff_start_date") <= t) & (t < F.col("eff_end_date"))).select(*HISTORY_COLUMNS)


def version_counts(history: DataFrame) -> DataFrame:
    return (
        _keyed(history)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("is_current")).alias("open_versions"),
            F.min("eff_start_date").alias("first_start"),
            F.max("eff_start_date").alias("last_start"),
        )
    )


def trend_transitions(history: DataFrame) -> DataFrame:
    h = _scan_versions(history, last_before={"_prev": F.struct("trend")})
    return (
        h.filter(F.col("_prev").isNotNull())
        .groupBy(F.col("_prev.trend").alias("from_trend"), F.col("trend").alias("to_trend"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def price_change_between_versions(history: DataFrame) -> DataFrame:
    h = _scan_versions(history, last_before={"_prev": F.struct("current_price")})
    prev = F.col("_prev.current_price")
    pct = F.when(prev != 0, (F.col("current_price") - prev) / prev * 100)
    return h.filter(F.col("_prev").isNotNull()).select(
        "id", "eff_start_date", prev.alias("previous_price"), "current_price", pct.alias("pct_change")
    )


def _hours(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 3_600_000_000.0


def version_durations(history: DataFrame) -> DataFrame:
    h = _keyed(history).filter(~F.col("is_current")).withColumn("_h", _hours("eff_start_date", "eff_end_date"))
    return h.groupBy("id").agg(
        F.count(F.lit(1)).alias("closed_versions"),
        F.min("_h").alias("min_hours"),
        F.avg("_h").alias("avg_hours"),
        F.max("_h").alias("max_hours"),
    )


def daily_history_panel(history: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """One row per version per day D in range with start <= D 23:59:59 < end.

    Each version is expanded to just the days it covers (no join), so the
    output grows with coverage, not with versions x days.
    """
    start_day = F.to_date(F.col("eff_start_date") + F.expr("INTERVAL '0.999999' SECOND"))  # after 23:59:59: the next day
    end_day = F.to_date(F.col("eff_end_date") - F.expr("INTERVAL '23:59:59.000001' HOUR TO SECOND"))
    lo = F.greatest(start_day, F.lit(first_day))
    hi = F.least(end_day, F.lit(last_day))
    h = _keyed(history).filter(lo <= hi)
    return h.select(
        F.explode(F.sequence(lo, hi)).alias("day"), "id", "current_price", "trend", "is_high_value"
    )


def high_value_periods(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive high-value versions (gaps and islands on running counts)."""
    hv = F.col("is_high_value")
    h = _scan_versions(
        history,
        sum_before={
            "_n_all": F.lit(1).cast("long"),
            "_n_hv": hv.cast("long"),
            "_n_lo": (~hv).cast("long"),
        },
    )
    h = h.filter(hv).withColumn("_grp", F.col("_n_all") - F.col("_n_hv"))
    pos = F.struct(*VERSION_ORDER)
    return h.groupBy("id", "_grp").agg(
        F.min_by("eff_start_date", pos).alias("period_start"),
        F.max_by("eff_end_date", pos).alias("period_end"),
        F.count(F.lit(1)).alias("versions"),
    ).drop("_grp")


def history_compaction(history: DataFrame) -> DataFrame:
    """Merge consecutive versions with equal trend and price (NULL equals NULL)."""
    h = _scan_versions(history, last_before={"_prev": F.struct("trend", "current_price")})
    same = F.col("_prev.trend").eqNullSafe(F.col("trend")) & F.col("_prev.current_price").eqNullSafe(
        F.col("current_price")
    )
    pos = F.struct(*VERSION_ORDER)
    h = h.withColumn("_start", F.when(F.col("_prev").isNull() | ~same, pos))
    # Of versions that tie on the whole order the one that starts a run goes first, however the rows arrive.
    h = h.withColumn("_inside", F.col("_start").isNull())
    h = scan(h, "id", [*VERSION_ORDER, "_inside"], last_before={"_open": F.col("_start")}, chunk="_chunk")
    h = h.withColumn("_run", F.coalesce("_start", "_open"))
    first_cols = [c for c in HISTORY_COLUMNS if c not in ("eff_end_date", "is_current")]
    g = h.groupBy("id", "_run").agg(
        F.min_by(F.struct(*first_cols), pos).alias("f"),
        F.max_by(F.struct("eff_end_date", "is_current"), pos).alias("l"),
    )
    runs = g.select(*[F.col(f"f.{c}").alias(c) for c in first_cols], "l.eff_end_date", "l.is_current")
    null_ids = history.filter(F.col("id").isNull())
    return runs.select(*HISTORY_COLUMNS).unionByName(null_ids.select(*HISTORY_COLUMNS))


def history_current_by_asset(history: DataFrame) -> DataFrame:
    """Per id, its newest open version and how many open versions it has."""
    h = _keyed(open_versions(history))
    key = F.struct(
        F.col("eff_start_date").alias("_k0"),
        F.col("load_timestamp").alias("_k1"),
        F.col("current_price").isNull().alias("_k2"),
        F.col("current_price").alias("_k3"),
        *HISTORY_COLUMNS,
    )
    g = h.groupBy("id").agg(F.max(key).alias("b"), F.count(F.lit(1)).alias("open_rows"))
    return g.select(*[F.col(f"b.{c}").alias(c) for c in HISTORY_COLUMNS], "open_rows")


def history_version_counts_daily(history: DataFrame) -> DataFrame:
    sentinel = F.lit(OPEN_END_TEXT).cast("timestamp_ntz")
    opened = history.select(
        F.to_date("eff_start_date").alias("day"), F.lit(1).alias("o"), F.lit(0).alias("c"), F.col("id").alias("oid")
    )
    ended = history.filter(F.col("eff_end_date") != sentinel).select(
        F.to_date("eff_end_date").alias("day"),
        F.lit(0).alias("o"),
        F.when(~F.col("is_current"), 1).otherwise(0).alias("c"),
        F.lit(None).cast("string").alias("oid"),
    )
    return (
        opened.unionByName(ended)
        .groupBy("day")
        .agg(
            F.sum("o").cast("long").alias("opened"),
            F.sum("c").cast("long").alias("closed"),
            F.count_distinct("oid").alias("assets_opened"),
        )
    )


def history_integrity_check(history: DataFrame) -> DataFrame:
    """Ids whose versions have several or no open rows, bad end dates, gaps or overlaps."""
    sentinel = F.lit(OPEN_END_TEXT).cast("timestamp_ntz")
    h = scan(
        _keyed(history).withColumn("_chunk", day_chunk("eff_start_date")),
        "id",
        ["eff_start_date", "eff_end_date"],
        first_after={"_next": F.struct(F.col("eff_start_date").alias("s"))},
        chunk="_chunk",
    ).withColumn("_next_start", F.col("_next.s"))
    g = h.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("open_rows"),
        F.bool_or(F.col("is_current") & (F.col("eff_end_date") != sentinel)).alias("open_not_sentinel"),
        F.bool_or(~F.col("is_current") & (F.col("eff_end_date") == sentinel)).alias("closed_at_sentinel"),
        F.bool_or(F.col("eff_end_date") < F.col("eff_start_date")).alias("end_before_start"),
        F.bool_or(F.col("_next_start").isNotNull() & (F.col("eff_end_date") != F.col("_next_start"))).alias(
            "not_contiguous"
        ),
    )
    checks = [
        ("several_open", F.col("open_rows") > 1),
        ("no_open", F.col("open_rows") == 0),
        ("open_not_sentinel", F.coalesce(F.col("open_not_sentinel"), F.lit(False))),
        ("closed_at_sentinel", F.coalesce(F.col("closed_at_sentinel"), F.lit(False))),
        ("end_before_start", F.coalesce(F.col("end_before_start"), F.lit(False))),
        ("not_contiguous", F.coalesce(F.col("not_contiguous"), F.lit(False))),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull())
    return g.select("id", problems.alias("problems"), "versions", "open_rows").filter(F.size("problems") > 0)


def history_changes_between(history: DataFrame, start, end) -> DataFrame:
    """Versions opened in [start, end), each with the closed version it replaced."""
    lo, hi = clock_literal(start), clock_literal(end)
    h = _keyed(history)
    opened = h.filter((F.col("eff_start_date") >= lo) & (F.col("eff_start_date") < hi))
    prev = (
        h.filter(~F.col("is_current"))
        .groupBy(F.col("id").alias("pid"), F.col("eff_end_date").alias("pend"))
        .agg(
            F.max(
                F.struct("eff_start_date", F.col("current_price").isNull(), "current_price", "trend")
            ).alias("p")
        )
    )
    j = opened.join(
        prev, (F.col("id") == F.col("pid")) & (F.col("eff_start_date") == F.col("pend")), "left"
    )
    return j.select(
        "id",
        "eff_start_date",
        "current_price",
        "trend",
        F.col("p.current_price").alias("previous_price"),
        F.col("p.trend").alias("previous_trend"),
        F.col("p").isNull().alias("first_version"),
    )


def stuck_null_prices(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Open versions with a NULL price facing a priced staged row of the same trend."""
    h = _keyed(open_versions(history)).filter(F.col("current_price").isNull()).select(
        "id", "trend", F.col("eff_start_date").alias("stored_start")
    )
    s = staged.filter(F.col("id").isNotNull() & F.col("current_price").isNotNull()).select(
        F.col("id").alias("sid"), F.col("trend").alias("strend"), F.col("current_price").alias("staged_price")
    )
    j = h.join(s, (F.col("id") == F.col("sid")) & (F.col("trend") == F.col("strend")))
    return j.select("id", "trend", "stored_start", "staged_price")


def batch_change_classification(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Every staged or open id as new, changed, unchanged or absent."""
    expiring, _ = split_open(history, staged)
    opened = _keyed(open_versions(history)).groupBy("id").agg(F.count(F.lit(1)).alias("open_rows"))
    expired = expiring.filter(F.col("id").isNotNull()).select("id").distinct().withColumn("_exp", F.lit(True))
    st = staged.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("staged_rows"))
    j = st.join(opened, "id", "full").join(expired, "id", "left")
    status = (
        F.when(F.col("open_rows").isNull(), "new")
        .when(F.col("staged_rows").isNull(), "absent")
        .when(F.col("_exp").isNotNull(), "changed")
        .otherwise("unchanged")
    )
    return j.select(
        "id",
        status.alias("status"),
        F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"),
        F.coalesce("open_rows", F.lit(0)).alias("open_rows"),
    )


def quotes_as_of_history(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct quote with every stored version of its asset valid at the poll time.

    An as-of join in two parts.  For a quote, the version of its asset that
    opened last at or before the poll (in version order) is found by one
    ordered scan over the asset's version starts and quotes together, chunked
    by day, so no pairs are formed.  Any other valid version must overlap its
    successor (a "long" version, which only dirty histories have, such as a
    second open row); those few join the quotes on (id, day) with the
    interval test.  A quote with no valid version keeps one row with NULL
    history columns.
    """
    from quoteledger.operators.quotes import distinct_quotes

    # Identical versions tie in the version order; a row id taken on
    # checkpointed rows (stable on every read) makes the order total, so the
    # forward and backward scans agree on who follows whom.
    v = _keyed(history).filter(F.col("eff_start_date") < F.col("eff_end_date")).checkpoint(eager=True)
    v = v.withColumns({"_idx": F.monotonically_increasing_id(), "_chunk": day_chunk("eff_start_date")})
    v = scan(
        v,
        "id",
        [*VERSION_ORDER, "_idx"],
        first_after={"_succ": F.struct(F.col("eff_start_date").alias("s"))},
        chunk="_chunk",
    )
    v = v.withColumn("_long", F.col("_succ").isNotNull() & (F.col("eff_end_date") > F.col("_succ.s"))).select(
        "id", "eff_start_date", "eff_end_date", "current_price", "trend", "_idx", "_long"
    ).checkpoint(eager=True)

    q = distinct_quotes(quotes).filter(F.col("id").isNotNull()).select(
        "snapshot_id", "position", "id", "current_price", "snapshot_ts"
    )
    version = F.struct(
        F.col("eff_start_date").alias("start"),
        F.col("eff_end_date").alias("end"),
        F.col("current_price").alias("price"),
        F.col("trend").alias("trend"),
        F.col("_idx").alias("idx"),
    )
    none = F.lit(None)
    v_events = v.select(
        "id",
        F.col("eff_start_date").alias("_t"),
        F.lit(0).alias("_k"),
        F.col("eff_end_date").alias("_o1"),
        F.col("current_price").alias("_o2"),
        F.col("trend").alias("_o3"),
        F.col("_idx").alias("_o4"),
        version.alias("_v"),
        none.cast("bigint").alias("snapshot_id"),
        none.cast("int").alias("position"),
        none.cast("double").alias("q_price"),
    )
    q_events = q.select(
        "id",
        F.col("snapshot_ts").alias("_t"),
        F.lit(1).alias("_k"),
        none.cast("timestamp_ntz").alias("_o1"),
        none.cast("double").alias("_o2"),
        none.cast("string").alias("_o3"),
        none.cast("bigint").alias("_o4"),
        none.cast(v_events.schema["_v"].dataType).alias("_v"),
        "snapshot_id",
        "position",
        F.col("current_price").alias("q_price"),
    )
    events = v_events.unionByName(q_events).withColumn("_chunk", day_chunk("_t"))
    events = scan(
        events, "id", ["_t", "_k", "_o1", "_o2", "_o3", "_o4"], last_before={"_p": F.col("_v")}, chunk="_chunk"
    )
    qp = (
        events.filter(F.col("_k") == 1)
        .select(
            "snapshot_id",
            "position",
            "id",
            F.col("q_price").alias("current_price"),
            F.col("_t").alias("snapshot_ts"),
            F.col("_p").alias("_p"),
            (F.col("_p").isNotNull() & (F.col("_p.end") > F.col("_t"))).alias("_hit"),
        )
        .checkpoint(eager=True)
    )
    out_cols = ["snapshot_id", "position", "id", "current_price", "eff_start_date", "stored_price", "stored_trend"]
    primary = qp.filter(F.col("_hit")).select(
        "snapshot_id",
        "position",
        "id",
        "current_price",
        F.col("_p.start").alias("eff_start_date"),
        F.col("_p.price").alias("stored_price"),
        F.col("_p.trend").alias("stored_trend"),
    )
    lo = q.agg(F.min(F.to_date("snapshot_ts"))).scalar()
    hi = q.agg(F.max(F.to_date("snapshot_ts"))).scalar()
    first = F.greatest(F.to_date("eff_start_date"), lo)
    last = F.least(F.to_date(F.col("eff_end_date") - F.expr("INTERVAL '0.000001' SECOND")), hi)
    long_days = (
        v.filter(F.col("_long"))
        .select(
            F.col("id").alias("lid"),
            F.col("eff_start_date").alias("ls"),
            F.col("eff_end_date").alias("le"),
            F.col("current_price").alias("lp"),
            F.col("trend").alias("lt"),
            F.col("_idx").alias("lidx"),
            first.alias("_first"),
            last.alias("_last"),
        )
        .filter(F.col("_first") <= F.col("_last"))
        .withColumn("lday", F.explode(F.sequence("_first", "_last")))
    )
    cond = (
        (F.col("id") == F.col("lid"))
        & (F.to_date("snapshot_ts") == F.col("lday"))
        & (F.col("ls") <= F.col("snapshot_ts"))
        & (F.col("snapshot_ts") < F.col("le"))
        & ~F.coalesce(F.col("_p.idx") == F.col("lidx"), F.lit(False))
    )
    extra = qp.join(long_days, cond).select(
        "snapshot_id",
        "position",
        "id",
        "current_price",
        F.col("ls").alias("eff_start_date"),
        F.col("lp").alias("stored_price"),
        F.col("lt").alias("stored_trend"),
    )
    unmatched = (
        qp.filter(~F.col("_hit"))
        .join(long_days, cond, "left_anti")
        .select(
            "snapshot_id",
            "position",
            "id",
            "current_price",
            F.lit(None).cast("timestamp_ntz").alias("eff_start_date"),
            F.lit(None).cast("double").alias("stored_price"),
            F.lit(None).cast("string").alias("stored_trend"),
        )
    )
    return primary.unionByName(extra).unionByName(unmatched).select(*out_cols)


def stale_open_versions(history: DataFrame, quotes: DataFrame, max_silence_hours: int = 24) -> DataFrame:
    """Open versions of assets the feed has not quoted within ``max_silence_hours`` of its newest poll.

    Merges never delete, so an asset that leaves the feed keeps its open
    version indefinitely; this lists those versions with when the asset was
    last quoted (NULL if never).  Last quote per asset is a partially
    aggregated group-by; the newest poll is a scalar subquery.
    """
    seen = quotes.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("_qid")).agg(
        F.max("snapshot_ts").alias("last_quoted")
    )
    newest = quotes.agg(F.max("snapshot_ts")).scalar()
    h = _keyed(open_versions(history)).join(seen, F.col("id") == F.col("_qid"), "left")
    silence = F.timestamp_diff("MICROSECOND", F.col("last_quoted"), newest) / 3_600_000_000.0
    return h.filter(F.col("last_quoted").isNull() | (silence > max_silence_hours)).select(
        "id", "eff_start_date", "current_price", "trend", "last_quoted", silence.alias("hours_since_quoted")
    )


def rank_versions(history: DataFrame) -> DataFrame:
    """Distinct versions with ``copies`` and, among those of one asset and start, their ``_rank``.

    The version loaded last ranks first, then the one with the greatest other columns (NULL last).
    """
    counted = history.groupBy(*HISTORY_COLUMNS).agg(F.count("*").alias("copies"))
    order = ["load_timestamp", *[c for c in HISTORY_COLUMNS if c not in ("id", "eff_start_date", "load_timestamp")]]
    same_start = Window.partitionBy("id", "eff_start_date").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return counted.withColumn("_rank", F.when(F.col("id").isNotNull(), F.row_number().over(same_start)))


def repaired_versions(ranked: DataFrame) -> DataFrame:
    """One version per asset and start, each ending where the next begins and the last one open."""
    kept = ranked.filter(F.col("_rank") == 1).withColumn("_chunk", day_chunk("eff_start_date"))
    chained = scan(kept, "id", ["eff_start_date"], first_after={"_next": F.col("eff_start_date")}, chunk="_chunk")
    ends = {"eff_end_date": F.coalesce("_next", F.lit(OPEN_END_TEXT).cast("timestamp_ntz")), "is_current": F.col("_next").isNull()}
    return chained.withColumns(ends).select(*HISTORY_COLUMNS)


def left_out_versions(ranked: DataFrame) -> DataFrame:
    """What a repair leaves out, with the number of copies: rows without an id and all but one row per start."""
    left = F.col("copies") - F.when(F.col("_rank") == 1, 1).otherwise(0)
    return ranked.withColumn("copies", left).filter(F.col("copies") > 0).select(*HISTORY_COLUMNS, "copies")
