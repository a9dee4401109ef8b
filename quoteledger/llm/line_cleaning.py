"""Quality rules that clean documents line by line before they judge what is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteledger.llm.common import let, space_words

SYMBOLS = r"[#*$%&|<>]"
#: A line of prose ends with a mark of any script, or in a script that closes sentences without one.
ENDINGS = r"([\p{P}&&[^#*%&/\\@_-]]|[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}])\s*$"
#: Separators of menus and breadcrumb trails.
SEPARATORS = r"\s[|»›·•>/]\s"
FILLED = r"[^\x20\x09-\x0D]"
MIN_PLACES = 10  # different neighbours on either side that make a line boilerplate
MIN_SHARE = 1e-4  # and their share of all lines: so there are at most 10,000 such lines, however many documents
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST = 0.5  # share of characters that line rules may remove


def symbol_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))


def boilerplate_lines(docs: DataFrame) -> list[int]:
    """Hashes of lines that sites put on many pages: mostly other lines stand before them each time, and after them.

    Copies of a text count once, and lines of near copies keep a neighbour, so neither makes a line
    boilerplate.  At most 10,000 hashes are returned.
    """

    def side(lines: Column, i: Column, after: bool) -> Column:
        near = F.get(lines, i + (1 if after else -1))
        return F.struct(F.xxhash64(F.get(lines, i)).alias("line"), F.lit(after).alias("after"), F.when(near.isNotNull(), F.xxhash64(near)).alias("near"))

    def sides(lines: Column) -> Column:
        return F.flatten(F.transform(lines, lambda x, i: F.when(x.rlike(FILLED), F.array(side(lines, i, False), side(lines, i, True))).otherwise(F.array())))

    lines = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("copy"), F.explode(let(F.split("text", "\n"), sides)).alias("at"))
    # A text's first and last lines have a neighbour that no other text has.
    near = lines.select("at.line", "at.after", F.coalesce("at.near", "copy").alias("near"), "copy").distinct().groupBy("line", "after", "near").agg(F.count("*").alias("texts"))
    counted = near.groupBy("line", "after").agg(F.count("*").alias("places"), F.sum("texts").alias("texts")).groupBy("line").agg(F.min("places").alias("places"), F.max("texts").alias("texts"))
    total = counted.agg(F.sum("texts")).scalar()
    common = counted.where((F.col("places") >= MIN_PLACES) & (2 * F.col("places") > F.col("texts")) & (F.col("places") >= MIN_SHARE * total))
    return [r["line"] for r in common.select("line").collect()]


def line_fails(line: Column, boilerplate: list[int]) -> Column:
    """Whether a line is no prose: a menu, boilerplate, mostly symbols, or long without closing punctuation."""
    menu = F.size(F.split(line, SEPARATORS)) > 4
    symbols = symbol_count(line) * 10 > F.length(line)
    unclosed = (F.length(line) > 200) & ~line.rlike(ENDINGS)
    return menu | symbols | unclosed | F.xxhash64(line).isin(boilerplate)


def repeated_words(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more among ``words``, the first one included."""

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def twice(s: Column) -> Column:
        same = lambda x, other: F.coalesce(x["window"] == other["window"], F.lit(False))
        return F.transform(F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))), lambda x: x["at"])

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.when(i == 0, F.lit(3)).otherwise(F.least(F.lit(3), x - F.get(at, i - 1))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("at")))
        counted = let(let(F.sort_array(numbered), twice), lambda at: let(F.sort_array(at), covered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(counted)

    return let(windows(words), count)


def line_quality(docs: DataFrame) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to
    an earlier one), ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text`` (lines that pass).  A
    document fails with fewer than 50 words or over half of them in repeated three-word windows; of the others
    those stay that keep at least half their characters when failing lines are gone.  Lines that recur in many
    surroundings are found first, over all documents.  A null text has no words and fails.
    """
    boilerplate = boilerplate_lines(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    word_counts = lambda w: F.struct(F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), repeated_words(w).alias("repeated"))
    filled = lambda lines: F.filter(lines, lambda x: x.rlike(FILLED))
    line_counts = lambda lines: F.struct(
        let(filled(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"), F.array_join(F.filter(lines, lambda x: ~line_fails(x, boilerplate)), "\n").alias("clean")
    )
    counted = docs.select(
        "doc_id", F.length(text).alias("length"), symbol_count(text).cast("long").alias("n_symbols"), let(space_words(F.col("text")), word_counts).alias("words"), let(F.split(text, "\n"), line_counts).alias("lines")
    )
    n, repeated = F.col("words")["n"], F.col("words")["repeated"]
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    kept = ~failed & (F.length("lines.clean") >= (1 - MAX_LOST) * F.col("length"))
    return counted.select(
        "doc_id", n.alias("n_words"), F.col("words.chars").alias("word_chars"), "n_symbols", F.col("lines.again").alias("n_dup_lines"), repeated.alias("n_repeat_words"),
        failed.alias("base_failed"), kept.alias("kept"), F.col("lines.clean").alias("clean_text"),
    )
