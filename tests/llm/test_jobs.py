"""The corpus jobs over a small data folder, against plain-Python versions of what they return."""

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, prose
from test_decontaminate import brute
from test_simhash import brute_fingerprint, brute_groups
from test_text_rules import base_spans
from test_token_files import encoded

import corpus_pipeline
from quoteledger.llm import jobs

SOURCES = ["b", None, "a", "ä", "b", "b"]
HELD_OUT = lambda i: zlib.crc32(str(i).encode()) % 3 == 1
URLS = ["https://Example.ORG/es/x?q", "http://a.example.org/en/12", "http://example.com/fr/1#x", "http://example.com/de/1", "http://example.com/frx", "http://notorg/x", "example.org/es/", "http://x.org", None, ""]


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    """Texts, benchmark items and the folder with their tables; everything in it is made up."""
    rng = random.Random(21)
    items = [("i2", prose(rng, 30)), ("i10", prose(rng, 12)), ("i3", "short item"), (None, prose(rng, 15)), ("i4", None)]
    good = [prose(rng, 90) for _ in range(40)]
    junk = [" | ".join(prose(rng, 1) for _ in range(40)) for _ in range(40)]
    texts = [*odd_texts(20, 12), *good, *junk, *good[:5], f"{good[0]} {items[0][1]}", f"{good[1]} {items[1][1]} ask a.b@example.org or 10.0.0.1", "a short item, mit license"]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, texts, [SOURCES[i % 6] for i in range(len(texts))])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    quality = {i: int(t in good) for i, t in enumerate(texts) if t in good or t in junk}
    spark.createDataFrame([(i, q, 0) for i, q in quality.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([*enumerate(URLS)], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return texts, items, quality, folder


def rows_of(job, spark, case):
    rows = sorted(job(spark, case[3]).collect(), key=lambda r: r[0])
    assert [r[0] for r in rows] == list(range(len(rows)))
    return rows


def test_token_files(spark, case):
    start = 0
    for row, ids in zip(rows_of(jobs.token_file_checksums, spark, case), encoded(case[0]), strict=True):
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_url_verdicts(spark, case):
    rows = rows_of(jobs.page_url_verdicts, spark, case)
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [
        ("example.org", "/es/x", "example.org/es/"), ("a.example.org", "/en/12", "example.org/en/1"), ("example.com", "/fr/1", "com/fr/"), ("example.com", "/de/1", "com/de/"),
        ("example.com", "/frx", None), ("notorg", "/x", None), ("", "", None), ("x.org", "", None), ("", "", None), ("", "", None),
    ]
    assert [r["verdict"] for r in rows[:4]] == ["block", "block", "allow", "block"] and {r["verdict"] for r in rows} <= {"allow", "block"}


def test_benchmark_contamination(spark, case):
    for text, row in zip(case[0], rows_of(jobs.benchmark_contamination, spark, case), strict=True):
        n_words, n_hit, found = brute(text, case[1])
        assert tuple(row)[1:6] == (n_words, n_hit, len(found), sha256(",".join(found).encode()).hexdigest(), n_hit > 0)


def test_shards(spark, case):
    rows = rows_of(jobs.document_shards, spark, case)
    slots, sizes = defaultdict(list), Counter()
    for text, row in zip(case[0], rows, strict=True):
        own = (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(own) + 8, zlib.crc32(own), "bytes", None)
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert {*slots} <= {*range(24)} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 24 + max(r["size"] for r in rows)


def test_mix(spark, case):
    rows = rows_of(jobs.document_mix, spark, case)
    sizes, taken, target = Counter(), Counter(), {}
    for i, (text, row) in enumerate(zip(case[0], rows, strict=True)):
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) and 0 <= row["taken"] <= 2 * row["size"]
        source = SOURCES[i % 6]
        sizes[source] += row["size"]
        taken[source] += row["taken"]
        target[source] = row["target"]
    assert all(r["source_size"] == sizes[SOURCES[i % 6]] for i, r in enumerate(rows))
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1 and all(target[s] <= 2 * sizes[s] for s in sizes)
    assert all(abs(taken[s] - target[s]) <= max(r["size"] for r in rows) for s in sizes)
    assert rows == rows_of(jobs.document_mix, spark, case)


def test_quality(spark, case):
    rows = rows_of(jobs.document_quality, spark, case)
    assert len(rows) == len(case[0])
    assert all(r["held_out"] == HELD_OUT(i) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for i, r in enumerate(rows))
    assert np.mean([rows[i]["predicted"] == q for i, q in case[2].items() if HELD_OUT(i)]) > 0.9


def test_personal_data(spark, case):
    for text, row in zip(case[0], rows_of(jobs.document_personal_data, spark, case), strict=True):
        spans = base_spans(text or "")
        lines = [":".join(map(str, s)) for s in spans]
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert row["base_sha256"] == sha256(",".join(lines).encode()).hexdigest() and {*lines} <= {*row["spans"].split(",")}


def test_near_duplicates(spark, case):
    prints = [brute_fingerprint(t) for t in case[0]]
    assert [(r["fingerprint"], r["component_id"]) for r in rows_of(jobs.document_near_duplicates, spark, case)] == [(f"{p:016x}", g) for p, g in zip(prints, brute_groups(prints), strict=True)]


def test_pipeline_takes_every_decision(spark, case):
    texts, items, quality, folder = case
    kept = corpus_pipeline.run(spark, folder).collect()
    ids = Counter(r["doc_id"] for r in kept)
    groups = brute_groups([brute_fingerprint(t) for t in texts])
    assert ids and max(ids.values()) <= 2
    assert all(r["text"] == texts[r["doc_id"]] and 0 <= r["shard"] < 24 for r in kept)
    assert len({groups[i] for i in ids}) == len(ids)
    assert not any(brute(texts[i], items)[1] for i in ids)
    assert np.mean([quality[i] for i in ids if i in quality]) > 0.9
