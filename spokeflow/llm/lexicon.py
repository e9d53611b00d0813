"""Fuzzy lexicon lookup that tolerates misspellings."""

from collections.abc import Iterable

# Map leetspeak digits and symbols to the letters they resemble.
_LOOKALIKES = str.maketrans("013457!$@", "oieastisa")
_MAX_CACHED_TRANSITIONS = 300_000
_ROOT = 0


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for ``term``.

    Short terms must match exactly because too many other words are within one edit of them.
    """
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class _State:
    """Automaton state: the trie nodes reachable for a word prefix, with their edit distances."""

    def __init__(self, reached: dict[int, int], match: tuple[int, str] | None):
        self.reached, self.match = reached, match
        self.moves: dict[str, _State] = {}


class FuzzyLexicon:
    """Fuzzy matcher that intersects a word's Levenshtein automaton with a trie of terms.

    The automaton's states are (characters read, edits used). The intersection is traversed one
    character at a time, tracking the (trie node, edits) pairs that can still lead to a term. These
    sets do not depend on the rest of the word, so they are cached as the states of a lazily built
    DFA, and most words are rejected after three or four table lookups (Schulz and Mihov,
    "Fast string correction with Levenshtein automata", 2002).
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._terms: dict[int, str] = {}
        self._transposed: dict[str, tuple[int, str]] = {}
        for term in terms:
            self._insert(term)
        self._forget()

    def _insert(self, term: str) -> None:
        path = [_ROOT]
        for character in term.translate(_LOOKALIKES):
            path.append(
                self._children[path[-1]].setdefault(character, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget.append(0)
        for node in path:
            self._budget[node] = max(self._budget[node], allowed_edits(term))
        self._terms.setdefault(path[-1], term)
        if allowed_edits(term) == 1:
            for i in range(len(term) - 1):
                transposed = term[:i] + term[i + 1] + term[i] + term[i + 2 :]
                self._transposed.setdefault(transposed, (1, term))

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._moves = 0
        self._start = self._state([(_ROOT, 0)])

    def _state(self, pending: list[tuple[int, int]]) -> _State:
        """Get or create the state for the closure of these (node, edits) pairs under deletions."""
        reached: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits <= self._budget[node] and edits < reached.get(node, edits + 1):
                reached[node] = edits
                if edits < self._budget[node]:
                    pending += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        key = frozenset(reached.items())
        if key not in self._states:
            candidates = (
                (edits, self._terms[node]) for node, edits in key if node in self._terms
            )
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= allowed_edits(term)
            ]
            self._states[key] = _State(reached, min(matches, default=None))
        return self._states[key]

    def _move(self, state: _State, character: str) -> _State:
        letter = character.translate(_LOOKALIKES)
        successors = []
        for node, edits in state.reached.items():
            if letter in self._children[node]:
                successors.append((self._children[node][letter], edits))
            if edits < self._budget[node]:
                successors += [
                    (target, edits + 1)
                    for target in (node, *self._children[node].values())
                ]
        self._moves += 1
        state.moves[character] = self._state(successors)
        return state.moves[character]

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(edit distance, term)`` for the closest match, or ``None`` if there is none.

        Ties are broken lexicographically.
        """
        if self._moves > _MAX_CACHED_TRANSITIONS:
            self._forget()
        state = self._start
        for character in word:
            state = state.moves.get(character) or self._move(state, character)
            if not state.reached:
                return None
        return state.match

    def meant(self, word: str) -> tuple[int, str] | None:
        """Return the ``nearest`` match, falling back to a transposition of adjacent letters.

        The automaton counts this common typo as two edits, more than medium-length terms allow.
        """
        return self.nearest(word) or self._transposed.get(word)
