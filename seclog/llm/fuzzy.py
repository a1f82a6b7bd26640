"""Fuzzy-match words against a lexicon by running a Levenshtein automaton over a trie.

Each state of the product automaton is the set of trie nodes reachable from the input so far, with
the minimum edit distance to each. States are built lazily and cached, so most words are rejected
after a few dictionary lookups.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

STEM_MARK = "*"

_MAX_CACHED_STATES = 50_000

# (trie node, edit count, character needed to complete a pending transposition)
_Position = tuple[int, int, str]


class Match(NamedTuple):
    """A matched entry and its edit distance (insertions, deletions, substitutions, transpositions)."""

    edits: int
    entry: str


def max_edit_distance(entry: str) -> int:
    """Return the allowed edit distance, which is 0 for short words and stems to avoid false positives."""
    return (
        0 if len(entry) < 5 or entry.endswith(STEM_MARK) else 1 if len(entry) < 9 else 2
    )


class _State(NamedTuple):
    positions: frozenset[_Position]
    match: Match | None
    following: dict[str, "_State"]


class FuzzyTrie:
    """A trie of whole words and of stems, such as ``idiot*``, that match longer words by prefix."""

    def __init__(self, entries: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        # Maximum edit distance allowed by any entry in each node's subtree.
        self._allowance = [0]
        self._entries: dict[int, str] = {}
        self._endings: dict[int, int] = {}
        for entry in entries:
            self._insert(entry)
        self._forget()

    def match(self, word: str) -> Match | None:
        """Return the closest entry within its edit limit, if any, preferring the longest on ties."""
        state = self._start
        for char in word:
            state = state.following.get(char) or self._follow(state, char)
            if not state.positions:
                return None
        return state.match

    def _insert(self, entry: str) -> None:
        path = [0]
        for char in entry.removesuffix(STEM_MARK):
            children = self._children[path[-1]]
            if char not in children:
                children[char] = self._new_node()
            path.append(children[char])
        for node in path:
            self._allowance[node] = max(self._allowance[node], max_edit_distance(entry))
        if entry.endswith(STEM_MARK):
            wildcard_node = self._new_node()
            self._endings |= {path[-1]: wildcard_node, wildcard_node: wildcard_node}
            path.append(wildcard_node)
        self._entries[path[-1]] = entry

    def _new_node(self) -> int:
        self._children.append({})
        self._allowance.append(0)
        return len(self._children) - 1

    def _forget(self) -> None:
        self._states: dict[frozenset[_Position], _State] = {}
        self._start = self._state_at([(0, 0, "")])

    def _follow(self, state: _State, char: str) -> _State:
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget()
        targets = [
            target
            for position in state.positions
            for target in self._read(position, char)
        ]
        state.following[char] = self._state_at(targets)
        return state.following[char]

    def _read(self, position: _Position, char: str) -> Iterator[_Position]:
        node, edits, pending = position
        if pending:
            if char == pending:
                yield node, edits, ""
            return
        if char in self._children[node]:
            yield self._children[node][char], edits, ""
        if node in self._endings:
            yield self._endings[node], edits, ""
        if edits < self._allowance[node]:
            yield node, edits + 1, ""
            for expected, child in self._children[node].items():
                yield child, edits + 1, ""
                if char in self._children[child]:
                    yield self._children[child][char], edits + 1, expected

    def _state_at(self, stack: list[_Position]) -> _State:
        """Return the state for the given positions and all those reachable from them by deletions."""
        min_edits: dict[tuple[int, str], int] = {}
        while stack:
            node, edits, pending = stack.pop()
            if edits < min_edits.get((node, pending), self._allowance[node] + 1):
                min_edits[node, pending] = edits
                if not pending and edits < self._allowance[node]:
                    stack += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
        positions = frozenset(
            (node, edits, pending) for (node, pending), edits in min_edits.items()
        )
        if positions not in self._states:
            candidates = (
                Match(edits, self._entries[node])
                for node, edits, pending in positions
                if node in self._entries and not pending
            )
            valid_matches = (
                match
                for match in candidates
                if match.edits <= max_edit_distance(match.entry)
            )
            best_match = min(
                valid_matches,
                key=lambda m: (m.edits, -len(m.entry), m.entry),
                default=None,
            )
            self._states[positions] = _State(positions, best_match, {})
        return self._states[positions]
