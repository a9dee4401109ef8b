"""A generalised suffix automaton over the words of several texts, and chains of the long runs it finds."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Chain(NamedTuple):
    """Words ``first`` to ``last`` of a document, which agree with a known text in ``covered`` words up to ``place``."""

    first: int
    last: int
    place: int
    covered: int


class SuffixAutomaton:
    """All runs of words of several texts.

    A state stands for the runs that end at the same places.  The places of all states lie in one list, those of
    a state side by side, so memory grows with the words of the texts and not with how often their runs recur.
    """

    def __init__(self, texts: list[list[str]]):
        self.sizes = [len(words) for words in texts]
        self.numbers: dict[str, int] = {}
        self.length, self.link, self.next = [0], [-1], [{}]
        ends = []
        for text, words in enumerate(texts):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, self.numbers.setdefault(word, len(self.numbers)))
                ends.append((last, (text, i + 1)))
        self._lay_out(ends)

    def _extend(self, last: int, word: int) -> int:
        """The state of the text so far and ``word``."""
        known = self.next[last].get(word)
        if known is not None:
            return self._exact(last, word, known)
        new = self._add(self.length[last] + 1, 0, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._exact(last, word, self.next[last][word])
        return new

    def _exact(self, before: int, word: int, state: int) -> int:
        """``state``, or a part split off it, whose longest run is that of ``before`` and ``word``."""
        if self.length[state] == self.length[before] + 1:
            return state
        part = self.link[state] = self._add(self.length[before] + 1, self.link[state], dict(self.next[state]))
        while before != -1 and self.next[before].get(word) == state:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _lay_out(self, ends: list[tuple[int, tuple[int, int]]]) -> None:
        self.by_length = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        self.count = [0] * len(self.length)
        for state, _ in ends:
            self.count[state] += 1
        for state in reversed(self.by_length):
            self.count[self.link[state]] += self.count[state]
        self.start = [0] * len(self.length)
        free = [0] * len(self.length)
        for state in self.by_length:
            self.start[state] = free[state] = free[self.link[state]]
            free[self.link[state]] += self.count[state]
        self.places = [(0, 0)] * len(ends)
        for state, place in ends:
            self.places[free[state]] = place
            free[state] += 1

    def ends(self, state: int) -> list[tuple[int, int]]:
        """``(text, words of it up to there)`` wherever the runs of ``state`` end."""
        return self.places[self.start[state] : self.start[state] + self.count[state]]

    def matches(self, words: Iterable[str], shortest: int = 1) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: ``(i, length, state)`` of the longest known run that ends with word ``i``."""
        following, link, lengths = self.next, self.link, self.length
        state = length = 0
        for i, word in enumerate(map(self.numbers.get, words)):
            if word is None:
                state = length = 0
                continue
            while (step := following[state].get(word)) is None:  # every known word follows the first state
                state = link[state]
                length = lengths[state]
            state = step
            length += 1
            if length >= shortest:
                yield i, length, state

    def chains(self, matches: Iterable[tuple[int, int, int]], shortest: int, gap: int, covered: float) -> list[tuple[int, Chain]]:
        """Chains of long matches that cover at least the share ``covered`` of a text, as ``(text, chain)``.

        The runs of a chain have at least ``shortest`` words and follow one another in the document as in the
        text, with at most ``gap`` words between two of them in either.  Of the chains that start at one word,
        the one that covers most is returned.
        """
        best: dict[tuple[int, int], Chain] = {}
        near: dict[int, deque[Chain]] = defaultdict(deque)
        for i, length, state in self._runs(matches, shortest):
            for text, end in self.ends(state):
                earlier, longest = near[text], Chain(i + 1 - length, i, end, length)
                while earlier and earlier[0].last < i - length - gap:
                    earlier.popleft()
                for c in earlier:
                    new = min(length, i - c.last, end - c.place)
                    if new > 0 and i - new - c.last <= gap and end - new - c.place <= gap and c.covered + new > longest.covered:
                        longest = Chain(c.first, i, end, c.covered + new)
                earlier.append(longest)
                if longest.covered >= covered * self.sizes[text] and ((text, longest.first) not in best or longest.covered > best[text, longest.first].covered):
                    best[text, longest.first] = longest
        return [(text, chain) for (text, _), chain in best.items()]

    def _runs(self, matches: Iterable[tuple[int, int, int]], shortest: int) -> Iterator[tuple[int, int, int]]:
        """Matches that the next word does not lengthen, or lengthens in fewer places only."""
        before = None
        for match in matches:
            if match[1] < shortest:
                continue
            if before and (match[0] != before[0] + 1 or match[1] <= before[1] or self.count[match[2]] < self.count[before[2]]):
                yield before
            before = match
        if before:
            yield before
