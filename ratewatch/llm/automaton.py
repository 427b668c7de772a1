"""Byte-pair merges compiled into a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair encoding
can produce. It starts as one state that any base symbol leads back to, and
each merge (a, b) -> ab, in order of priority, adds one gadget:

* the state reached by ``a`` loses its arc ``b``: from now on ``a`` before
  ``b`` is always joined;
* every path over ``a`` then ``b`` gets a direct arc ``ab``, which leads to
  the state that ``b`` leads to at this moment.

So a state is fixed by the last token, and a later gadget touches only what
still exists then. Copying states would take memory quadratic in the
vocabulary. Instead each token keeps the states it descends from and when it
left each, which answers "has this state this arc" in a few table lookups.
"""

from __future__ import annotations

import gc
import json
from functools import lru_cache

NEVER = 1 << 60
# Ends a word in vocabularies that mark word ends; no byte is written so.
END = "\n"
MEMO = 1 << 19


def byte_letters() -> dict[int, str]:
    """The letters in which byte-level vocabularies write the 256 bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the letters from U+0100 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class MergeAutomaton:
    """The automaton of one vocabulary file of the ``tokenizers`` library (model type BPE)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.end = END if suffix else ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: label for label, i in (model["vocab"] | self.specials).items()}
        self._letters = byte_letters()

        def own(label: str) -> str:
            return label[:-len(suffix)] + END if suffix and label.endswith(suffix) else label

        ids = {own(label): i for label, i in model["vocab"].items()}
        self._made: dict[tuple[int, int], int] = {}
        # Per token, states or arcs it descends from and until which merge each was current.
        self._before: dict[int, list[tuple[int, int]]] = {}
        self._after: dict[int, list[tuple[int, int]]] = {}
        arcs = {i: label for label, i in ids.items() if len(label.removesuffix(END)) == 1}
        for i in arcs:
            self._before[i] = self._after[i] = [(i, NEVER)]
        for time, merge in enumerate(model["merges"]):
            a, b = (ids[own(x)] for x in (merge if isinstance(merge, list) else merge.split(" ")))
            label = self._own_label(arcs, a, b)
            joined = ids.get(label) if label else None
            if joined is not None and joined not in arcs and self._follows(a, b):
                arcs[joined] = label
                self._before[joined] = [(joined, NEVER), *((x, min(t, time)) for x, t in self._before[b])]
                self._after[joined] = [(joined, NEVER), *((x, min(t, time)) for x, t in self._after[a])]
            self._made.setdefault((a, b), time)
        self._trie: dict = {}
        for i, label in arcs.items():
            node = self._trie
            for letter in label:
                node = node.setdefault(letter, {})
            node[""] = i
        self.lengths = {i: len(label) for i, label in arcs.items()}
        self._memo: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _own_label(arcs: dict[int, str], a: int, b: int) -> str | None:
        return arcs[a] + arcs[b] if a in arcs and b in arcs else None

    def _follows(self, a: int, b: int) -> bool:
        made = self._made
        for x, until in self._before[a]:
            for y, until_y in self._after[b]:
                time = made.get((x, y))
                # On a tie the leftmost pair is joined first.
                if time is not None and time < until and time <= until_y:
                    return False
        return True

    def follows(self, a: int, b: int) -> bool:
        """Whether the state after token ``a`` has an arc for token ``b``."""
        known = self._memo.get((a, b))
        if known is None:
            if len(self._memo) >= MEMO:
                self._memo.clear()
            known = self._memo[a, b] = self._follows(a, b)
        return known

    def spell(self, word: str) -> str:
        """A pre-split word in the automaton's alphabet."""
        return word.encode().decode("latin-1").translate(self._letters) + self.end

    def step(self, node: dict | None, letter: str) -> dict | None:
        """One letter further in the tree of labels; None is its root."""
        return (self._trie if node is None else node).get(letter)


@lru_cache(maxsize=2)
def load_automaton(path: str) -> MergeAutomaton:
    """Compile a vocabulary once per Python process."""
    automaton = MergeAutomaton(path)
    gc.freeze()  # its millions of small objects stay, so the collector needn't visit them
    return automaton
