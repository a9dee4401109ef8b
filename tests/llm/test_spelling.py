import random
import re
import zlib
from collections import Counter

from corpus_rows import documents

from quoteledger.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, every):
    found = Counter()
    for i, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            check = zlib.crc32(f"{i}:{word}".encode())
            if check % every == 0:
                word = word[: check % len(word)] + word[check % len(word) + 1 :]
            found[word] += 1
    words = {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[word]:
            form[word] = best
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return rows


def made_up_texts():
    rng = random.Random(7)
    stems = ["".join(rng.choices("abeéß", k=rng.randint(6, 10))) for _ in range(60)]
    texts = [" ".join(rng.choices(stems, [1 / (i + 1) ** 2 for i in range(60)], k=400)) for _ in range(40)]
    texts = [t + " abcdefyx" * 30 + " abcdefgx" * 2 + " abcdefgh" * (i < 4) for i, t in enumerate(texts)]
    odd = [None, "", "ab", "ZZZZZZZÉ zzzzzzzÉ zzzzzzzé", "x" * 3000 + " " + "x" * 3000 + " " + "x" * 2999 + "y " + "x" * 2999 + "y", "漢字abcdefgh漢 abcdefgh"]
    return texts + odd + texts[:3]


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    want = expected(texts, 3)
    assert any(row[1] and row[2] != row[1] for row in want)  # some forms have forms themselves
    for cell, letters in ((50_000, 4_000_000), (20, 100)):  # whole lengths as one cell, then many small cells in parts
        monkeypatch.setattr(spelling, "CELL_WORDS", cell)
        monkeypatch.setattr(spelling, "CELL_LETTERS", letters)
        words = spelling.count_words(documents(spark, texts), spelling.drop_some_letters(3))
        rows = [tuple(r) for r in spelling.spelling_groups(words).collect()]
        assert len(rows) == len(want) and set(rows) == want


def test_no_words(spark):
    words = spelling.count_words(documents(spark, [None, "", "a b"]))
    assert spelling.spelling_groups(words).count() == 0
