"""One type-2 merge of a staged batch into the version history.

The merge is a pure function ``(history, batch, merge_time) -> history``:

* an open version expires when some staged row of the same id differs in a
  tracked column under three-valued logic (a comparison with NULL is no
  change, doubles compare exactly);
* staged rows whose id keeps no open version after the expiry are inserted,
  all of them, duplicates included; NULL ids never match and always insert;
* every other row is carried over unchanged.

Both steps are semi/anti joins on ``id`` with a residual predicate, so no
history row is ever multiplied by duplicate staged keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteledger.functions.conform import conform
from quoteledger.functions.enrich import clock_literal
from quoteledger.schemas import HISTORY_COLUMNS, OPEN_END_TEXT, STAGED_COLUMNS, TRACKED_COLUMNS


class LengthLimitError(ValueError):
    """A row to be inserted exceeds a text column's length limit."""


def open_versions(history: DataFrame) -> DataFrame:
    """The open (current) versions; repeats and NULL ids kept."""
    return history.filter(F.col("is_current"))


def closed_versions(history: DataFrame) -> DataFrame:
    """Every row that is not an open version (a NULL flag counts as closed)."""
    return history.filter(~F.col("is_current").eqNullSafe(True))


def tracked_change(stored: DataFrame, staged: DataFrame, tracked=TRACKED_COLUMNS) -> Column:
    """OR of ``stored.c <> staged.c`` over the tracked columns (NULL when unknown)."""
    return reduce(lambda a, b: a | b, [stored[c] != staged[c] for c in tracked])


def change_detect(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Every (open version, staged row) pair of one non-null id with its change flag."""
    h = open_versions(history).filter(F.col("id").isNotNull()).alias("h")
    s = batch.filter(F.col("id").isNotNull()).alias("s")
    pairs = h.join(s, F.col("h.id") == F.col("s.id"), "inner")
    return pairs.select(
        F.col("h.id").alias("id"),
        F.col("h.current_price").alias("stored_price"),
        F.col("s.current_price").alias("staged_price"),
        F.col("h.trend").alias("stored_trend"),
        F.col("s.trend").alias("staged_trend"),
        F.col("h.eff_start_date").alias("stored_start"),
        ((F.col("h.current_price") != F.col("s.current_price")) | (F.col("h.trend") != F.col("s.trend"))).alias(
            "changed"
        ),
    )


def split_open(history: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open versions split into (expiring, surviving) against one batch."""
    current = open_versions(history).alias("h")
    staged = batch.select(F.col("id").alias("s_id"), *[F.col(c).alias(f"s_{c}") for c in TRACKED_COLUMNS])
    cond = reduce(
        lambda a, b: a | b, [F.col(f"h.{c}") != F.col(f"s_{c}") for c in TRACKED_COLUMNS]
    ) & (F.col("h.id") == F.col("s_id"))
    expiring = current.join(staged, cond, "left_semi").select(*HISTORY_COLUMNS)
    surviving = current.join(staged, cond, "left_anti").select(*HISTORY_COLUMNS)
    return expiring, surviving


def expire(history: DataFrame, batch: DataFrame, merge_time) -> DataFrame:
    """Open versions the batch closes, as they look after the merge."""
    expiring, _ = split_open(history, batch)
    return expiring.withColumns({"eff_end_date": clock_literal(merge_time), "is_current": F.lit(False)}).select(
        *HISTORY_COLUMNS
    )


def stamp_open(conformed: DataFrame, merge_time) -> DataFrame:
    """Open a version per conformed staged row: start at the merge, end at the sentinel."""
    return conformed.withColumns(
        {
            "eff_start_date": clock_literal(merge_time),
            "eff_end_date": F.lit(OPEN_END_TEXT).cast("timestamp_ntz"),
            "is_current": F.lit(True),
        }
    )


def insertable(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Staged rows whose id keeps no open version after the expiry, still untyped."""
    _, surviving = split_open(history, batch)
    keys = surviving.select(F.col("id").alias("open_id"))
    return batch.join(keys, F.col("id") == F.col("open_id"), "left_anti").select(*batch.columns)


def insert(history: DataFrame, batch: DataFrame, merge_time) -> DataFrame:
    """New open versions the batch adds, typed for the history, with ``length_ok``."""
    rows = conform(insertable(history, batch).select(*STAGED_COLUMNS))
    return stamp_open(rows, merge_time).select(*HISTORY_COLUMNS, "length_ok")


def merge(history: DataFrame, batch: DataFrame, merge_time) -> tuple[DataFrame, DataFrame]:
    """Apply one staged batch; returns ``(new_history, inserted_rows_with_length_ok)``.

    The caller must check ``length_ok`` on the second frame before publishing
    the first (see :func:`check_lengths`).  An empty batch leaves the history
    as it is.
    """
    expiring, surviving = split_open(history, batch)
    expired = expiring.withColumns({"eff_end_date": clock_literal(merge_time), "is_current": F.lit(False)})
    inserted = insert(history, batch, merge_time)
    new_history = reduce(
        DataFrame.unionByName,
        [
            closed_versions(history).select(*HISTORY_COLUMNS),
            expired.select(*HISTORY_COLUMNS),
            surviving.select(*HISTORY_COLUMNS),
            inserted.select(*HISTORY_COLUMNS),
        ],
    )
    return new_history, inserted


def rewind(history: DataFrame, since) -> DataFrame:
    """The history as it was before the first merge at ``since`` or later.

    Versions that such merges opened are dropped and those that they closed are open again; versions closed
    earlier stay as they are.
    """
    since = clock_literal(since)
    reopened = ~F.col("is_current") & (F.col("eff_end_date") >= since)
    return history.filter(F.col("eff_start_date") < since).select(
        *HISTORY_COLUMNS[:11],
        F.when(reopened, F.lit(OPEN_END_TEXT).cast("timestamp_ntz")).otherwise(F.col("eff_end_date")).alias("eff_end_date"),
        (F.col("is_current") | reopened).alias("is_current"),
    )


def check_lengths(inserted: DataFrame) -> None:
    """Raise :class:`LengthLimitError` if any row to be inserted breaks a length limit."""
    bad = inserted.filter(~F.col("length_ok")).select("id", "symbol", "name", "trend").limit(5).collect()
    if bad:
        raise LengthLimitError(f"rows exceed the history's length limits, e.g. {[r.asDict() for r in bad]}")
