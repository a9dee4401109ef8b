import os
from collections import Counter, defaultdict

import numpy as np
from corpus_rows import documents, odd_texts
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quoteledger.llm.common import stored
from quoteledger.llm.token_alignment import Aligner, aligned_tokens, token_ends, with_support

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["a  b", " lead", "end ", "a\nb \n c\n\n  d", "漢字 🙂é x", "<|endoftext|> </s> <0x41>", "a▁b", "a\x1c b  c　d", "it's 'tis  we'll", "x" * 300 + " y", "é ½ﬁ"]


def tokens(text):
    """Both tokenizers' ids with the bytes of each token, for the whole text at once."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    shown = [n for n in range(33, 256) if n <= 126 or 161 <= n <= 172 or n >= 174]
    table = {chr(n): n for n in shown} | {chr(256 + i): n for i, n in enumerate(sorted({*range(256)} - {*shown}))}
    ids = a.encode(" " + text, add_special_tokens=False).ids
    own = [(i, bytes(table[c] for c in a.id_to_token(i))) for i in ids]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    return own, [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()) for i, p in pieces]


def expected(text):
    if not text:
        return None
    sides = tokens(text)
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return None
    covered, ends = [], []
    for side in sides:
        at, bytes_of, own = 0, [], []
        for i, x in side:
            bytes_of.append((i, range(at, at + len(x))))
            at += len(x)
            own.append(at)
        covered.append(bytes_of)
        ends.append(set(own))
    cuts = sorted(ends[0] & ends[1])
    groups = []
    for low, high in zip([0, *cuts], cuts, strict=False):
        groups.append("|".join(",".join(str(i) for i, r in side if low <= r[0] < high) for side in covered))
    owner = {at: k for k, (_, r) in enumerate(covered[1]) for at in r}
    links = [(i, covered[1][k][0]) for i, r in covered[0] for k in sorted({owner[at] for at in r})]
    return len(sides[0]), len(sides[1]), ";".join(groups), links


def test_alignments_equal_those_of_whole_texts_byte_by_byte(spark):
    texts = [*ODD, *[t for t in odd_texts(n=25) if t is None or len(t) < 20_000]]
    want = [expected(t) for t in texts]
    assert sum(w is None for w in want) >= 3 and sum(w is not None for w in want) > 25
    counts = Counter(link for w in want if w for link in w[3])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = with_support(stored(aligned_tokens(documents(spark, texts), *FILES), "alignment-test"))
    for row in found.collect():
        own = want[row["doc_id"]]
        n_a, n_b, groups, links = own or (0, 0, "", [])
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, len(links)), texts[row["doc_id"]]
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert (row["n_best"], row["count_sum"]) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
    assert found.count() == len(texts)


def test_rare_pairs_are_joined(spark, monkeypatch):
    texts = odd_texts(n=10)[7:]
    stored_rows = stored(aligned_tokens(documents(spark, texts), *FILES), "alignment-test")
    want = {tuple(r) for r in with_support(stored_rows).select("doc_id", "n_best", "count_sum").collect()}
    monkeypatch.setattr("quoteledger.llm.token_alignment.FREQUENT_PAIRS", 50)
    assert {tuple(r) for r in with_support(stored_rows).select("doc_id", "n_best", "count_sum").collect()} == want


def test_spans_place_tokens_and_bytes_part_characters():
    spans, cut = np.array([2, 4, 4, 4, 5]), np.array([True, False, False, True, True])
    assert token_ends(np.array([2, 5, 5, 5, 6]), cut, np.array([2, 1, 1, 1, 1])).tolist() == [2, 3, 4, 5, 6]
    assert token_ends(spans, cut, np.array([2, 1, 0, 1, 1])).tolist() == [2, 3, 3, 4, 5]


def test_small_memory_gives_the_same():
    small, large = Aligner(*FILES, remembered=2), Aligner(*FILES)
    for text in ["one two three one two 漢字 three", "two a▁b " + "x" * 100, "one two"]:
        assert small.words([text, "one"]) == large.words([text, "one"])


def test_units_give_the_tokens_of_whole_texts():
    marks = ["it's 'tis, we'll", "rock 'n' roll (live)", "one\r\ntwo;\r three", "One.\nTwo\n\n\tThree\n", "a_b(c, d)//e.f  g", "x²., É.È, ½ß", "12,5 %a1b2", ".", "\n", " ", "end ", "é! ", "Việt, a.漢b, c\u0301."]
    aligner = Aligner(*FILES)
    assert aligner.by_unit
    for _ in range(2):  # then from memory
        for text, row in zip(marks, aligner.words(marks).to_pylist(), strict=True):
            n_a, n_b, groups, links = expected(text) or (0, 0, "", [])
            assert (row["n_a"], row["n_b"], row["groups"]) == (n_a, n_b, groups), text
            assert dict(zip(row["pairs"], row["times"], strict=True)) == Counter(a << 32 | b for a, b in links), text


def test_known_words_are_not_encoded_again_beside_other_marks(monkeypatch):
    aligner, encoded = Aligner(*FILES), []
    align = aligner.align
    monkeypatch.setattr(aligner, "align", lambda units: encoded.extend(units) or align(units))
    aligner.words(["one two three"])
    encoded.clear()
    aligner.words(["one, two. three! two, one; three"])
    assert sorted(encoded) == ["!", ",", ".", ";"]
