import random
import re

import numpy as np
import pytest
import xxhash
from corpus_rows import documents, odd_texts, prose

from quoteledger.llm import simhash
from quoteledger.llm.simhash import Golay, near_duplicates, one_of_each


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_words_two_bits_apart_share_a_golay_index():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 2000)
    flips = (1 << rng.integers(0, 23, 2000)) ^ (1 << rng.integers(0, 23, 2000))
    golay = Golay()
    for a, b in zip(golay.keys(words), golay.keys(words ^ flips), strict=True):
        assert {*a} & {*b}
        assert len({*a}) in (1, 6)


@pytest.mark.parametrize("paired", [64, 2])  # with 2, most groups take the way for large ones
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(3)
    base = prose(rng, 900).split()
    copies = []
    for _ in range(60):  # near copies, a word changed in each
        own = list(base)
        own[rng.randrange(900)] = "changed"
        copies.append(" ".join(own))
    texts = odd_texts() + copies
    rows = sorted(near_duplicates(documents(spark, texts)).collect())
    prints = [brute_fingerprint(t) for t in texts]
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in rows] == brute_groups(prints)


def test_components_over_chains_of_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (50, 50)]
    found = {r["node"]: r["component"] for r in simhash.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ["Same text here now", "same TEXT here now", "something else entirely different", None, ""])
    kept = one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    rng = random.Random(21)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, b), (None, a), (None, a)]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (None, a)], key=str)
