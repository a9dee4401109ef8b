import random
import zlib
from itertools import groupby

from corpus_rows import documents, odd_texts
from pyspark.sql import functions as F

from quoteledger.llm.common import space_words
from quoteledger.llm.mixing import cyclic_weights, mix_plan, mixed
from quoteledger.llm.shards import balanced_shards, text_crc32, text_size, with_shard


def sized(docs):
    return docs.select("doc_id", text_size(F.col("text")).alias("size"), text_crc32(F.col("text")).alias("text_crc32"))


def test_shards_are_contiguous_gapless_and_even(spark):
    texts = [t for t in odd_texts(2, 300) if len(t or "") < 5000]
    rows = sorted(balanced_shards(sized(documents(spark, texts)), 7).collect())
    assert [(r["doc_id"], r["size"], r["text_crc32"]) for r in rows] == [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)]
    shards = [r["shard"] for r in rows]
    assert shards == sorted(shards) and {*shards} == {*range(7)}
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for _, group in groupby(rows, lambda r: r["shard"]):
        group = list(group)
        assert [r["slot"] for r in group] == list(range(len(group)))
        assert abs(sum(r["size"] for r in group) - total / 7) <= largest
    marked = with_shard(documents(spark, texts), 7)
    assert sorted((r["doc_id"], r["shard"]) for r in marked.collect()) == [(r["doc_id"], r["shard"]) for r in rows]


def test_shards_of_few_rows(spark):
    assert balanced_shards(sized(documents(spark, [])), 3).count() == 0
    assert with_shard(documents(spark, []), 3).count() == 0
    assert [r["shard"] for r in balanced_shards(sized(documents(spark, [None])), 3).collect()] == [1]
    same = documents(spark, ["a", "a"]).withColumn("doc_id", F.lit(5).cast("long"))
    assert sorted((r["shard"], r["slot"]) for r in balanced_shards(sized(same), 2).collect()) == [(0, 0), (1, 0)]


def targets(sizes, weights, share, repeats):
    """Deal the budget by weight and share out what exceeds a cap until nothing does."""
    left, open_, out = share * sum(sizes.values()), set(sizes), {}
    while open_:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total > repeats * sizes[s]}
        if not over:
            return out | {s: left * weights[s] / total for s in open_}
        out |= {s: repeats * sizes[s] for s in over}
        left, open_ = left - sum(repeats * sizes[s] for s in over), open_ - over
    return out


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    sources = [rng.choice(["a", "a", "a", "a", "b", "c", "é", None, "Z"]) for _ in range(3000)]
    texts = [" ".join(["w"] * rng.randint(0, 40)) if i % 50 else None for i in range(3000)]
    docs = documents(spark, texts, sources)
    rows = docs.select("doc_id", "source", F.size(space_words(F.col("text"))).alias("size"))
    plan = mix_plan(rows, cyclic_weights(rows, [5.0, 2.0, 1.0]), 1.5, 2)
    size = [len((t or "").split()) for t in texts]
    totals = {s: sum(n for n, o in zip(size, sources, strict=True) if o == s) for s in {*sources}}
    order = sorted((s for s in totals if s is not None)) + [None]
    expected = targets(totals, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 1.5, 2)
    found = {r["key"]: r for r in plan.collect()}
    taken = dict.fromkeys(totals, 0)
    times = {}
    for r in mixed(docs, plan).collect():
        taken[r["source"]] += len((r["text"] or "").split())
        times[r["doc_id"]] = times.get(r["doc_id"], 0) + 1
    for s in totals:
        row = found["" if s is None else f"={s}"]
        assert row["source_size"] == totals[s]
        assert abs(row["target"] - expected[s]) < 1e-6 * expected[s]
        assert abs(taken[s] - expected[s]) <= 20
    assert max(times.values()) <= 2
    assert mixed(docs, plan).schema == docs.schema
    assert sorted(times.items()) == sorted({r["doc_id"]: n for r, n in ((r, times[r["doc_id"]]) for r in mixed(docs, plan).collect())}.items())


def test_mix_of_nothing(spark):
    for docs in (documents(spark, []), documents(spark, [None, ""], ["a", None])):
        rows = docs.select("doc_id", "source", F.size(space_words(F.col("text"))).alias("size"))
        assert mixed(docs, mix_plan(rows, cyclic_weights(rows, [1.0]), 1.5, 2)).count() == 0
