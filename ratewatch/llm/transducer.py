"""A deterministic transducer that reads a word letter by letter and knows its tokens."""

from __future__ import annotations

from functools import lru_cache

from ratewatch.llm.automaton import MergeAutomaton, load_automaton

# Arcs kept before the table is dropped and built anew; results don't depend on it.
MOST_ARCS = 600_000


class TokenTransducer:
    """Each arc tells the change in a word's number of tokens, and the token that now ends it.

    Every prefix of a word has one encoding, which ends in one token. What can
    still matter after a prefix are the places from which a longer token may
    yet reach past it. A state is the list of these places, each as (position
    in the tree of labels, token that ends there, tokens there less tokens
    now). Arcs are compiled when a word first needs them, then looked up. A
    state's table has its arcs by letter, and its places under "".
    """

    def __init__(self, automaton: MergeAutomaton) -> None:
        self.automaton = automaton
        self._reset()

    def _reset(self) -> None:
        self._start: dict = {"": ((None, None, 0),)}
        self._tables: dict[tuple, dict] = {}
        self._arcs = 0

    def _compile(self, table: dict, letter: str) -> tuple[dict, int, int]:
        places, last, change = [], None, 0
        for node, token, ahead in table[""]:
            node = self.automaton.step(node, letter)
            if node is None:
                continue
            places.append((node, token, ahead))
            arc = node.get("")
            if arc is not None and last is None and (token is None or self.automaton.follows(token, arc)):
                last, change = arc, ahead + 1
        state = (*((node, token, ahead - change) for node, token, ahead in places), (None, last, 0))
        key = tuple((id(node), token, ahead) for node, token, ahead in state)
        arc = table[letter] = self._tables.setdefault(key, {"": state}), change, last
        self._arcs += 1
        return arc

    def _ready(self) -> dict:
        if self._arcs > MOST_ARCS:
            self._reset()
        return self._start

    def count(self, word: str) -> int:
        """Number of tokens of one pre-split word."""
        table, tokens = self._ready(), 0
        for letter in self.automaton.spell(word):
            table, change, _ = table.get(letter) or self._compile(table, letter)
            tokens += change
        return tokens

    def encode(self, word: str) -> list[int]:
        """Tokens of one pre-split word: from its end, each prefix's last token."""
        table, ends = self._ready(), []
        for letter in self.automaton.spell(word):
            table, _, last = table.get(letter) or self._compile(table, letter)
            ends.append(last)
        path, at, lengths = [], len(ends), self.automaton.lengths
        while at:
            token = ends[at - 1]
            path.append(token)
            at -= lengths[token]
        path.reverse()
        return path


@lru_cache(maxsize=2)
def load_transducer(path: str) -> TokenTransducer:
    """One transducer per vocabulary and Python process."""
    return TokenTransducer(load_automaton(path))
