"""Reference implementations of edit distance and local alignment for validating faster methods."""

from collections.abc import Sequence


def levenshtein(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def smith_waterman_matches(a, b) -> int:
    """Count matching words in the best local alignment, using the full Smith-Waterman matrix."""
    best, prev_row = (0, 0), [(0, 0)] * (len(b) + 1)
    for left in a:
        row = [(0, 0)]
        for j, right in enumerate(b):
            # Match counts are negated so that score ties resolve to the shorter alignment.
            score, neg_matches = prev_row[j]
            diagonal = (
                (score + 1, neg_matches - 1)
                if left == right
                else (score - 2, neg_matches)
            )
            score, neg_matches = max(prev_row[j + 1], row[-1])
            row.append(max((0, 0), diagonal, (score - 3, neg_matches)))
        best, prev_row = max(best, *row), row
    return -best[1]
