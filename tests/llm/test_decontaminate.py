import random
import re

import pytest
from corpus_rows import documents, odd_texts, prose

from quoteledger.llm import decontaminate
from quoteledger.llm.decontaminate import benchmark_overlap, without_benchmark


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        for w in [own[i : i + 10] for i in range(max(1, len(own) - 9))] if own else []:
            for i in range(len(doc) - len(w) + 1):
                if doc[i : i + len(w)] == w:
                    hit |= {*range(i, i + len(w))}
                    found |= {str(item)} if item is not None else set()
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(5)
    passages = [prose(rng, n) for n in (40, 30, 10, 11, 6, 2, 1)]
    items = [*enumerate(passages), (7, None), (8, ""), (9, "..."), (10, passages[0]), (3, passages[1]), (None, passages[2]), (None, "a window of an item that has no id and stands elsewhere too"), (12, "the the the the the the the the the the the the")]
    cut = passages[0].split()
    texts = odd_texts(7) + [
        passages[0], f"before {passages[0]} after {passages[0]}", " ".join(cut[3:12]), " ".join(cut[3:13]), "-".join(cut[5:30]).upper(), f"{passages[4]} {passages[5]}{passages[6]}",
        " ".join(cut[25:]) + " " + " ".join(passages[1].split()[:15]), "a window of an item that has no id and stands", "the " * 25, "the " * 9, " ".join([*cut[:9], "x", *cut[9:]]),
    ]
    return texts, items


@pytest.fixture(params=["10MB", "-1"], ids=["small tables broadcast", "all joins shuffled"])
def joins(spark, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_overlap_equals_a_search_for_every_window(spark, case, joins):
    texts, items = case
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = sorted(benchmark_overlap(documents(spark, texts), benchmark).collect())
    expected = [brute(t, items) for t in texts]
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == expected
    assert sum(e[1] > 0 for e in expected) >= 8


def test_more_shingles_than_bits_change_nothing(spark, case, monkeypatch):
    texts, items = case
    monkeypatch.setattr(decontaminate, "MAX_BITS", 64)
    rows = sorted(benchmark_overlap(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect())
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == [brute(t, items) for t in texts]


def test_repeated_and_missing_ids_are_judged_by_their_texts(spark, case):
    texts, items = case
    rows = [(i, t) for i in (1, None) for t in (texts[8], texts[8], items[0][1], items[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, *r[1:]) for r in found) == sorted((i or 0, *brute(t, items)) for i, t in rows)


def test_clean_documents_stay_as_they_are(spark, case):
    texts, items = case
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    kept = without_benchmark(docs, benchmark)
    clean = [i for i, t in enumerate(texts) if not brute(t, items)[1]]
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == clean
    assert without_benchmark(docs, benchmark.limit(0)).count() == len(texts)
    assert without_benchmark(docs.limit(0), benchmark).count() == 0
