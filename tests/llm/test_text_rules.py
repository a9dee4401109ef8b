"""Line rules, licence notices, personal data and the quality model."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
from corpus_rows import documents, odd_texts, prose
from pyspark.sql import functions as F

from quoteledger.llm import personal_data
from quoteledger.llm.license_scan import license_summary, scan_licenses
from quoteledger.llm.license_texts import NOTICES, PHRASES, license_bodies
from quoteledger.llm.line_cleaning import line_quality
from quoteledger.llm.personal_data import find_personal_data, fit_spans, training_pieces
from quoteledger.llm.quality_model import FactorisationMachine, features, good_documents, score_quality, train_quality
from quoteledger.llm.suffix_automaton import SuffixAutomaton


def line_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(repeated)


def test_line_counts_and_verdicts(spark):
    rng = random.Random(8)
    good = "\n".join(prose(rng, 15) for _ in range(6))
    menu = "\n".join("Home | News | Sports | Weather | About | Contact us now" for _ in range(1))
    texts = odd_texts(6) + [good, good + "\n" + menu, "\n".join(f"{w} | b{w} | c | d | e{w} | f" for w in range(12)), "a b c a b c d\na b c\nx\nx\n\n\n", "one two " * 60, "the same line.\n" * 4 + good]
    rows = sorted(line_quality(documents(spark, texts)).collect())
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r[n] for n in names) for r in rows] == [line_counts(t) for t in texts]
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in rows)
    *_, plain, with_menu, menus, _, _, _ = rows
    assert plain["kept"] and plain["clean_text"] == good
    assert with_menu["kept"] and with_menu["clean_text"] == good
    assert not menus["kept"] and not menus["base_failed"]
    assert line_quality(documents(spark, [])).count() == 0


def test_prose_of_all_scripts_stays(spark):
    # Made-up word sequences, long enough to need closing punctuation where the script has it.
    hindi, arabic, urdu = ("यह एक लंबा वाक्य है " * 1).split(), "هذه جملة طويلة عن الكتب".split(), "یہ ایک لمبا جملہ ہے".split()
    line = lambda words, mark: " ".join(f"{w}{i}" for i in range(16) for w in words) + mark
    texts = [line(hindi, "।"), line(arabic, "؟"), line(urdu, "۔"), " ".join(f"{i} ประโยคยาว" for i in range(40)), line(["plain", "words", "only", "here", "now"], ""), line(["a", "sentence", "that", "ends"], ".”")]
    assert [r["kept"] for r in sorted(line_quality(documents(spark, texts)).collect())] == [True, True, True, True, False, True]


def test_lines_that_recur_between_others_are_boilerplate(spark):
    rng = random.Random(15)
    pages = [f"{prose(rng, 60)}\nAccept our terms to go on.\n{prose(rng, 5)}" for _ in range(30)]
    story = [prose(rng, 12) for _ in range(9)]
    near = ["\n".join([*story[:5], prose(rng, 12), *story[6:]]) for _ in range(60)]  # near copies: one line differs
    rows = sorted(line_quality(documents(spark, [*pages, *near, *["\n".join(story)] * 60, None])).collect())
    assert [r["clean_text"] for r in rows] == [p.replace("Accept our terms to go on.\n", "") for p in pages] + near + ["\n".join(story)] * 60 + [""]


def test_license_mentions_and_notices(spark):
    mit = NOTICES["mit"]
    texts = odd_texts(9) + [
        "GNU General Public License, the MIT-License; mit license mit license", "general public license", "license apache license", "Licensed under CC BY-NC 4.0.",
        f"x {mit.title()}.", " ".join(mit.split()[:10]), " ".join([*mit.split()[:10], "whatever", *mit.split()[11:]]), "gnu gnu general public license",
    ]
    rows = sorted(license_summary(scan_licenses(documents(spark, texts))).collect())
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        first = [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(places), min(first, default=None), max(first, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {*filter(None, row["base_labels"].split(","))} <= {*row["labels"].split(",")} and 0 <= row["score"] <= 1
    assert [r["labels"] for r in rows[-5:]] == ["cc-by,cc-by-nc-4.0", "mit", "", "mit", "gpl"]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_notices_are_told_apart_by_kind_and_version(spark):
    header = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cases = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": "cc-by-nd-3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "Licensed under CC BY-SA 3.0": "cc-by-sa-3.0",
        header.format("This program", "General Public", 2): "gpl-2.0",
        header.format("This library", "Lesser General Public", 2.1): "lgpl-2.1",
        header.format("This library", "Library General Public", 2): "lgpl-2.0",
        header.format("This program", "Affero General Public", 3): "agpl-3.0",
        header.format("This program", "General Public", 3).partition("; either")[0]: "gpl",
        "This work is licensed under the GNU General Public License, version 2": "gpl-2.0",
        "Licensed under the Apache Software License, Version 1.1": "apache-1.1",
        "Licensed under the Apache License, Version 2.0 (the License)": "apache-2.0",
        "Licensed under the Apache License": "apache",
        "Licensed under the terms below": None,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    }
    rows = sorted(scan_licenses(documents(spark, [*cases])).collect())
    assert [[n["label"] for n in r["notices"]] for r in rows] == [[label] if label else [] for label in cases.values()]


def test_matching_statistics_equal_a_naive_search():
    rng = random.Random(6)
    for _ in range(150):
        texts = [rng.choices("abc", k=rng.randint(0, 12)) for _ in range(3)]
        words = rng.choices("abcd", k=30)
        automaton = SuffixAutomaton(texts)
        found = {i: (length, sorted(automaton.ends(state))) for i, length, state in automaton.matches(words)}
        for i in range(len(words)):
            places = lambda n, i=i: [(t, e) for t, text in enumerate(texts) for e in range(n, len(text) + 1) if text[e - n : e] == words[i + 1 - n : i + 1]]
            longest = max((n for n in range(1, i + 2) if places(n)), default=0)
            assert found.get(i) == ((longest, places(longest)) if longest else None)


def test_chains_cover_what_the_best_of_all_chains_covers():
    rng = random.Random(7)
    for _ in range(150):
        text, cut = rng.sample("abcdefghijklmnopqrst", k=20), rng.randint(0, 20)
        words = [w if rng.random() < 0.85 else "?" for w in text[cut:] + text[:cut] if rng.random() < 0.95]
        automaton = SuffixAutomaton([text])
        got = max((c.covered for _, c in automaton.chains(automaton.matches(words), 2, 3, 0.0)), default=0)
        pairs = [(i, j, n) for n in range(2, 21) for i in range(len(words) - n + 1) for j in range(len(text) - n + 1) if words[i : i + n] == text[j : j + n]]
        best = {}
        for i, j, n in sorted(pairs, key=lambda p: (p[0] + p[2], p[2])):
            before = [c for (a, b, m), c in best.items() if 0 <= i - a - m <= 3 and 0 <= j - b - m <= 3]
            best[i, j, n] = n + max(before, default=0)
        assert got == max(best.values(), default=0)


def test_whole_licence_texts_are_found(spark):
    bodies = license_bodies()
    rng = random.Random(4)
    spans = lambda texts: [[(n["label"], n["first"], n["last"]) for n in r["notices"]] for r in sorted(scan_licenses(documents(spark, texts)).collect())]
    found = spans([f"{prose(rng, 30)} {t} {prose(rng, 30)}" for t in bodies.values()])
    assert [[label for label, _, _ in f] for f in found] == [[label] for label in bodies]
    isc = bodies["isc"].partition("\n\n")[2]  # without its title
    n = len(re.findall(r"[A-Za-z0-9]+", isc))
    own = bodies["bsd-3-clause"].replace("REGENTS", "COPYRIGHT HOLDERS").replace("University", "copyright holder")
    assert spans([isc + isc, own, " ".join(bodies["gpl-3.0"].split()[:1500])]) == [[("isc", 0, n - 1), ("isc", n, 2 * n - 1)], [("bsd-3-clause", 0, len(re.findall(r"[A-Za-z0-9]+", own)) - 1)], []]


def base_spans(text):
    """Each kind's pattern over the whole text, without shortcuts."""
    found = []
    digits = lambda s: [int(c) for c in s if c in "0123456789"]

    def luhn(d):
        return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    for kind, (pattern, right) in enumerate(rules):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if right(m[0])]
    return [(("email", "ip", "card", "phone")[k], a, b) for a, k, b in sorted(found)]


def test_fixed_patterns_always_stay(spark):
    # All of it made up: no address, card or number belongs to anyone.
    pieces = [
        "a.b+c@mail.example.com", "x@y", "a@b.c_d@e.fg", "@@a@b-c.d..e", "a@b.c@d.e", "10.0.0.1", "1.2.3.4.5.6.7.8", "999.1.1.1", "0000010.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "4111111111111111", "12345678", "+1 (377) 555-0271", "+49 30 1234567 ", "+1 2", "++12345678901", "(377) 555-0199", "é4111111111111111é", "2024", "1-2-3", "٣.٤.٥.٦", "1.2.3.4@example.org",
    ]
    rng = random.Random(2)
    texts = odd_texts(3) + pieces + [" ".join(p if rng.random() < 0.6 else prose(rng, 2) for p in rng.choices(pieces, k=12)) for _ in range(80)] + [rng.choice([" ", ""]).join(rng.choices("01@.-+( )ab", k=60)) for _ in range(200)]
    docs = documents(spark, texts)
    rows = sorted(find_personal_data(docs, fit_spans(docs)).collect())
    for text, row in zip(texts, rows, strict=True):
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["fixed"]] == base_spans(text)
        assert all(0 <= s["start"] < s["end"] <= len(text) for s in row["spans"])


def test_field_finds_what_patterns_miss_and_leaves_plain_numbers(spark):
    rng = random.Random(11)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04d}"  # made-up numbers
    texts = [f"{prose(rng, 3)} call +1 {number()} or {rng.randint(1, 10**8)} in {rng.randint(1900, 2030)}" for _ in range(80)]
    weights = fit_spans(documents(spark, texts))
    new = documents(spark, ["ring (415) 555-0133 today", "in 1984 some 63815530 people", None])
    assert [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in sorted(find_personal_data(new, weights).collect())] == [[("phone", 5, 19)], [], []]
    assert len(find_personal_data(documents(spark, []), fit_spans(documents(spark, []))).collect()) == 0


def test_rare_kinds_are_learnt_among_many_plain_numbers(spark):
    rng = random.Random(13)
    texts = [" and ".join(str(rng.randint(1, 10**8)) for _ in range(10)) for _ in range(5000)]
    for i in range(0, 5000, 500):
        texts[i] = f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04d} now"  # made-up numbers
    new = documents(spark, ["ring (415) 555-0133 today", "in 1984 some 63815530 people"])
    rows = sorted(find_personal_data(new, fit_spans(documents(spark, texts))).collect())
    assert [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows] == [[("phone", 5, 19)], []]


def test_best_division_equals_trying_all(monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(personal_data, "BLOCK", 3)

    def divisions(words):
        if not words:
            yield []
        for n in range(1, min(5, words) + 1):
            for rest in divisions(words - n):
                yield [n, *rest]

    for _ in range(40):
        text = " ".join(rng.choice(["12", "+44", "(020)", "7946", "0958", "a@b.example", "10.0.0.1", "4111", "1111"]) for _ in range(rng.randint(1, 8)))
        (run,), weights = personal_data.marked_runs(text), np.random.default_rng(rng.randrange(1000)).normal(size=(16, 5))
        scored = []
        for lengths in divisions(len(run)):
            total, spans, at = 0.0, [], 0
            for n in lengths:
                a, b = run[at][0], run[at + n - 1][1]
                scores = np.array(personal_data.features(text[a:b]), float) @ weights
                label = int(scores.argmax()) if n == 1 else 1 + int(scores[1:].argmax())
                total, at = total + scores[label], at + n
                spans += [(a, b, personal_data.KINDS[label - 1])] if label else []
            scored.append((total, spans))
        assert personal_data.best_division(text, run, weights) == max(scored, key=lambda s: s[0])[1]


def test_memory_hardly_grows_with_a_run_of_numbers():
    text = "12 " * 100_000
    (run,) = personal_data.marked_runs(text)
    weights = np.zeros((16, 5))
    weights[0, 0] = 1.0
    tracemalloc.start()
    assert personal_data.best_division(text, run, weights) == []
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 << 20


def test_long_runs_are_cut_between_entities():
    number = "+1 (377) 555-0271"  # made up
    pieces = [*training_pieces("see " + " ".join([number] * 9))]
    assert len(pieces) > 1 and all(p.startswith("+1") and p.endswith("0271") and len(p.split()) <= 12 for p in pieces)


def test_quality_model_on_held_out_documents(spark):
    rng = random.Random(12)
    texts = [prose(rng, 80) if i % 3 else " | ".join(prose(rng, 1) for _ in range(40)) for i in range(400)] + [None, "", "x" * 100_000]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 400").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    model = train_quality(docs, labels.where("doc_id < 200"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 400)]
    assert np.mean(right) > 0.97
    kept = good_documents(docs, model)
    assert kept.schema == docs.schema and {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    assert good_documents(docs, train_quality(docs, labels.limit(0))).count() == len(texts)
    assert score_quality(docs.limit(0), model).count() == 0


def test_score_equals_the_sum_over_all_pairs():
    import pyarrow as pa

    x = features(pa.array(["Some words, some more | words.", None]))
    rng = np.random.default_rng(1)
    model = FactorisationMachine(np.float32(0.1), rng.normal(size=x.shape[1]), rng.normal(size=(x.shape[1], 3)) / 3)
    for row, score in zip(x.astype(float), model.score(x.astype(float)), strict=True):
        own = np.flatnonzero(row)
        pairs = sum(model.factors[i] @ model.factors[j] * row[i] * row[j] for i in own for j in own if i < j)
        assert abs(score - 1 / (1 + np.exp(-np.clip(0.1 + row @ model.weights + pairs, -30, 30)))) < 1e-6
