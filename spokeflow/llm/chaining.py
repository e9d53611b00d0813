"""Chain and align exact matches between two word sequences."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice
from operator import add
from typing import NamedTuple

GAP_COST = 0.25
MAX_GAP_EDITS = 10
FLANK_WORDS = 27

_EDIT_PENALTY = 3
_DROP_LIMIT = 12
# Fewer than _EDIT_PENALTY matching words cannot offset an edit, and an extension with so few
# matches hits the X-drop limit within this many words.
_LOOKAHEAD_WORDS = _DROP_LIMIT // (_EDIT_PENALTY - 1) + _EDIT_PENALTY + 2
_UNREACHED = -(2**40)


class Match(NamedTuple):
    """An exact match at ``start`` in one sequence and ``source_start`` in the other."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A local alignment of two sequences. End offsets are exclusive."""

    start: int
    end: int
    source_start: int
    source_end: int
    matched: int
    edits: int


def merge_seeds(seeds: Iterable[tuple[int, int]], seed_length: int) -> list[Match]:
    """Merge overlapping or adjacent (start, source start) seeds on the same diagonal."""
    runs, prev_diagonal, end = [], None, 0
    for diagonal, start in sorted(
        [(source_pos - pos, pos) for pos, source_pos in seeds]
    ):
        if diagonal == prev_diagonal and start <= end:
            runs[-1][2] += start + seed_length - end
        else:
            runs.append([start, start + diagonal, seed_length])
        prev_diagonal, end = diagonal, start + seed_length
    return sorted(map(Match._make, runs))


class _MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, slots: int):
        self._tree = [(float("-inf"), -1)] * (slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        slot += 1
        while slot < len(self._tree):
            self._tree[slot] = max(self._tree[slot], entry)
            slot += slot & -slot

    def best(self, slots: int) -> tuple[float, int]:
        prefix_max = self._tree[0]
        while slots:
            prefix_max = max(prefix_max, self._tree[slots])
            slots -= slots & -slots
        return prefix_max


def chain_scores(
    matches: Sequence[Match], overlap: int
) -> tuple[list[float], list[int]]:
    """Return the score and predecessor of the best chain ending at each of the sorted matches.

    A chain scores the total length of its matches minus ``GAP_COST`` per word skipped in either
    sequence. That cost separates into a predecessor term and a current-match term, so the best
    predecessor is a prefix maximum over source positions (Abouelhoda and Ohlebusch, "Chaining
    algorithms for multiple genome comparison", 2005). Matches may share up to ``overlap`` words.
    """
    ends = [
        (m.start + m.length - overlap, m.source_start + m.length - overlap)
        for m in matches
    ]
    slots = sorted({source_end for _, source_end in ends})
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = _MaxFenwickTree(len(slots))
    scores = []
    predecessors = []
    for match in matches:
        while pending and ends[pending[-1]][0] <= match.start:
            idx = pending.pop()
            entry = (scores[idx] + GAP_COST * (sum(ends[idx]) + 2 * overlap), idx)
            tree.offer(bisect_left(slots, ends[idx][1]), entry)
        prefix_score, predecessor = tree.best(
            bisect_left(slots, match.source_start + 1)
        )
        gain = prefix_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
    return scores, predecessors


def collinear_chains(matches: Sequence[Match], overlap: int) -> Iterator[list[Match]]:
    """Split sorted matches into chains that advance in both sequences, highest score first."""
    if len(matches) == 1:
        yield list(matches)
        return
    scores, predecessors = chain_scores(matches, overlap)
    unused = set(range(len(matches)))
    for idx in sorted(unused, key=lambda i: -scores[i]):
        chain = []
        while idx in unused:
            unused.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def _common_prefix_length(a: Sequence, b: Sequence) -> int:
    length, limit = 0, min(len(a), len(b))
    while length < limit and a[length] == b[length]:
        length += 1
    return length


def _count_common_words(a: Sequence, b: Sequence) -> int:
    return sum(map(set(b).__contains__, a))


def _wavefronts(a: Sequence, b: Sequence) -> Iterator[list[int]]:
    """Yield the furthest offset in ``a`` on each diagonal for 0, 1, 2... edits (Ukkonen, 1985).

    Each wavefront covers diagonals ``-edits`` to ``edits``. Unreached diagonals hold a large
    negative value.
    """
    size, source_size = len(a), len(b)
    front = [_common_prefix_length(a, b)]
    for edits in count(1):
        yield front
        prev = [_UNREACHED, _UNREACHED, *front, _UNREACHED, _UNREACHED]
        front = []
        for diagonal, below, i, above in zip(count(-edits), prev, prev[1:], prev[2:]):
            limit = size if size + diagonal < source_size else source_size - diagonal
            if i < limit:
                i += 1
            if i <= above < limit:
                i = above + 1
            if i < below <= limit:
                i = below
            while 0 <= i < limit and a[i] == b[i + diagonal]:
                i += 1
            front.append(i)


def edit_distance(a: Sequence, b: Sequence, max_edits: int) -> int | None:
    """Return the word-level Levenshtein distance, or ``None`` if it exceeds ``max_edits``."""
    diagonal = len(b) - len(a)
    if abs(diagonal) <= max_edits:
        for edits, front in enumerate(islice(_wavefronts(a, b), max_edits + 1)):
            if abs(diagonal) <= edits and front[edits + diagonal] == len(a):
                return edits
    return None


def find_best_extension(a: Sequence, b: Sequence) -> tuple[int, int, int]:
    """Return the two prefix lengths and the edit count of the best X-drop extension."""
    prefix_length = _common_prefix_length(a, b)
    lookahead = slice(prefix_length, prefix_length + _LOOKAHEAD_WORDS)
    if _count_common_words(a[lookahead], b[lookahead]) < _EDIT_PENALTY:
        return prefix_length, prefix_length, 0
    best = (0, 0, 0, 0)
    for edits, front in enumerate(_wavefronts(a, b)):
        source_front = list(map(add, front, count(-edits)))
        furthest = max(source_front[:edits] + front[edits:])
        score = furthest - _EDIT_PENALTY * edits
        if score > best[0]:
            i, j = max(
                ends
                for ends in zip(front, source_front, strict=True)
                if min(ends) == furthest
            )
            best = (score, i, j, edits)
        elif score < best[0] - _DROP_LIMIT:
            break
    return best[1:]


def can_extend_to(match: Match, a: Sequence, b: Sequence, min_matched: int) -> bool:
    """Check whether extending ``match`` could reach ``min_matched`` matching words.

    Returns False only if the ``FLANK_WORDS`` words on each side rule it out. An extension that
    crosses a flank must have few edits there, or it would have hit the X-drop limit. One that stops
    inside the flank gains at most the words that the two sequences' flanks have in common.
    """
    max_edits = (FLANK_WORDS - 1 + _DROP_LIMIT) // _EDIT_PENALTY + 1
    start, source_start, length = match
    n_left = _count_common_words(
        a[:start][-FLANK_WORDS:], b[:source_start][-FLANK_WORDS:]
    )
    end = start + length
    source_end = source_start + length
    n_right = _count_common_words(
        a[end : end + FLANK_WORDS], b[source_end : source_end + FLANK_WORDS]
    )
    return (
        max(n_left, n_right) >= FLANK_WORDS - max_edits
        or n_left + length + n_right >= min_matched
    )


def _extend_alignment(core: Alignment, a: Sequence, b: Sequence) -> Alignment:
    left, source_left, left_edits = find_best_extension(
        a[: core.start][::-1], b[: core.source_start][::-1]
    )
    right, source_right, right_edits = find_best_extension(
        a[core.end :], b[core.source_end :]
    )
    edits = left_edits + right_edits
    return Alignment(
        core.start - left,
        core.end + right,
        core.source_start - source_left,
        core.source_end + source_right,
        core.matched + max(left, source_left) + max(right, source_right) - edits,
        core.edits + edits,
    )


def _align_gaps(
    chain: Iterable[Match], a: Sequence, b: Sequence
) -> Iterator[Alignment]:
    """Verify a chain's matches and align its gaps, splitting at gaps over ``MAX_GAP_EDITS``."""
    core = None
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        if a[start:end] != b[source_start:source_end]:
            continue
        if core:
            overlap = max(core.end - start, core.source_end - source_start, 0)
            gaps = (
                a[core.end : start + overlap],
                b[core.source_end : source_start + overlap],
            )
            if (edits := edit_distance(*gaps, MAX_GAP_EDITS)) is not None:
                matched = core.matched + max(map(len, gaps)) - edits + length - overlap
                core = Alignment(
                    core.start,
                    end,
                    core.source_start,
                    source_end,
                    matched,
                    core.edits + edits,
                )
                continue
            yield core
        core = Alignment(start, end, source_start, source_end, length, 0)
    if core:
        yield core


def align_chain(
    chain: Iterable[Match], a: Sequence, b: Sequence
) -> Iterator[Alignment]:
    """Yield the alignments along a chain, each extended at both ends to maximize its score."""
    last_alignment = None
    for core in _align_gaps(chain, a, b):
        if (
            not last_alignment
            or core.end > last_alignment.end
            or core.matched > last_alignment.matched
        ):
            last_alignment = _extend_alignment(core, a, b)
            yield last_alignment
