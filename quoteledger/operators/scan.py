"""Ordered scans per key that stay parallel when one key holds most rows.

Two primitives cover every sequence rule the replay needs:

* ``last_before``: the last non-null value of an expression over the rows of
  the same key strictly before the row;
* ``first_after``: the first non-null value strictly after it.

Both are associative, so they split into chunks: each (key, chunk) is scanned
on its own, a per-chunk summary (its last and first non-null value) is
scanned per key over chunks, and the chunk's carry fills what the local scan
did not find.  A key present everywhere is then spread over as many tasks as
it has chunks, and the per-key scan runs over chunk summaries only.

Chunks must be contiguous in the order (a chunk column that is non-decreasing
along the order, e.g. the day of the row's time).  Without a chunk column the
scan is one window per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orders(order: list[str]) -> tuple[list[Column], list[Column]]:
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    return asc, desc


def scan(
    df: DataFrame,
    key: str,
    order: list[str],
    last_before: dict[str, Column] | None = None,
    first_after: dict[str, Column] | None = None,
    chunk: str | None = None,
    sum_before: dict[str, Column] | None = None,
    max_before: dict[str, Column] | None = None,
) -> DataFrame:
    """Add one column per entry of ``last_before``, ``first_after``, ``sum_before``, ``max_before``.

    ``sum_before`` is the running sum over earlier rows (0 when none) and
    ``max_before`` the greatest earlier value (NULL when none).  ``order``
    lists the columns that order rows within a key.  ``chunk`` names a column
    that groups consecutive rows of a key (non-decreasing along ``order``).
    """
    last_before = last_before or {}
    first_after = first_after or {}
    sum_before = sum_before or {}
    max_before = max_before or {}
    exprs = {f"_e_{n}": e for n, e in {**last_before, **first_after, **sum_before, **max_before}.items()}
    df = df.withColumns(exprs)
    asc, desc = _orders(order)
    part = [key, chunk] if chunk else [key]
    fwd = Window.partitionBy(*part).orderBy(*asc).rowsBetween(Window.unboundedPreceding, -1)
    bwd = Window.partitionBy(*part).orderBy(*desc).rowsBetween(Window.unboundedPreceding, -1)
    local = {n: F.last(f"_e_{n}", ignorenulls=True).over(fwd) for n in last_before}
    local.update({n: F.last(f"_e_{n}", ignorenulls=True).over(bwd) for n in first_after})
    local.update({n: F.sum(f"_e_{n}").over(fwd) for n in sum_before})
    local.update({n: F.max(f"_e_{n}").over(fwd) for n in max_before})
    if not chunk:
        out = df.withColumns(local)
        out = out.withColumns({n: F.coalesce(F.col(n), F.lit(0)) for n in sum_before})
        return out.drop(*exprs)
    df = df.withColumns({f"_l_{n}": c for n, c in local.items()})
    pos = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(f"_e_{n}", F.when(F.col(f"_e_{n}").isNotNull(), pos)).alias(f"_cs_{n}") for n in last_before]
    aggs += [F.min_by(f"_e_{n}", F.when(F.col(f"_e_{n}").isNotNull(), pos)).alias(f"_cs_{n}") for n in first_after]
    aggs += [F.sum(f"_e_{n}").alias(f"_cs_{n}") for n in sum_before]
    aggs += [F.max(f"_e_{n}").alias(f"_cs_{n}") for n in max_before]
    chunks = df.groupBy(key, chunk).agg(*aggs)
    cw_f = Window.partitionBy(key).orderBy(F.col(chunk).asc()).rowsBetween(Window.unboundedPreceding, -1)
    cw_b = Window.partitionBy(key).orderBy(F.col(chunk).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = chunks.select(
        F.col(key).alias("_ck"),
        F.col(chunk).alias("_cc"),
        *[F.last(f"_cs_{n}", ignorenulls=True).over(cw_f).alias(f"_c_{n}") for n in last_before],
        *[F.last(f"_cs_{n}", ignorenulls=True).over(cw_b).alias(f"_c_{n}") for n in first_after],
        *[F.sum(f"_cs_{n}").over(cw_f).alias(f"_c_{n}") for n in sum_before],
        *[F.max(f"_cs_{n}").over(cw_f).alias(f"_c_{n}") for n in max_before],
    )
    joined = df.join(carries, (F.col(key) == F.col("_ck")) & (F.col(chunk) == F.col("_cc")), "left")
    combined = {n: F.coalesce(F.col(f"_l_{n}"), F.col(f"_c_{n}")) for n in (*last_before, *first_after)}
    combined.update(
        {n: F.coalesce(F.col(f"_l_{n}"), F.lit(0)) + F.coalesce(F.col(f"_c_{n}"), F.lit(0)) for n in sum_before}
    )
    combined.update({n: F.greatest(F.col(f"_l_{n}"), F.col(f"_c_{n}")) for n in max_before})
    out = joined.withColumns(combined)
    drop = [*exprs, "_ck", "_cc", *[f"_l_{n}" for n in local], *[f"_c_{n}" for n in local]]
    return out.drop(*drop)


def day_chunk(ts: str) -> Column:
    """Calendar day of a timestamp as a chunk number (no time-zone conversion)."""
    return F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date"))
