"""Batched local alignment of word sequences (Smith and Waterman, 1981)."""

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1
START_BITS = 32


def _pad_sequences(sequences: list[np.ndarray], pad_value: int) -> np.ndarray:
    matrix = np.full((len(sequences), max(map(len, sequences))), pad_value, np.int64)
    for row, sequence in zip(matrix, sequences):
        row[: len(sequence)] = sequence
    return matrix


def align(
    queries: list[np.ndarray], passages: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best score and the first and last word index of the earliest passage span with that score.

    Words are non-negative integer IDs. Each cell packs its score into the high bits and its alignment's start
    position into the low bits, so a single maximum selects both. With a linear gap penalty, the gaps within a row
    reduce to a cumulative maximum, so each row update is fully vectorized.
    """
    query_words = _pad_sequences(queries, -1)
    passage_words = _pad_sequences(passages, -2)
    positions = np.arange(passage_words.shape[1] + 1)
    gap_scores = positions * (GAP_SCORE << START_BITS)
    cells = np.tile(positions, (len(passages), 1))
    best_cells = cells.copy()
    for word in query_words.T:
        scores = np.where(
            passage_words == word[:, None],
            MATCH_SCORE << START_BITS,
            MISMATCH_SCORE << START_BITS,
        )
        cells[:, 1:] = np.maximum(
            cells[:, :-1] + scores, cells[:, 1:] + (GAP_SCORE << START_BITS)
        )
        cells = (
            np.maximum.accumulate(np.maximum(cells, positions) - gap_scores, axis=1)
            + gap_scores
        )
        np.maximum(best_cells, cells, out=best_cells)
    ends = (best_cells >> START_BITS).argmax(axis=1)
    best_scores, starts = np.divmod(
        best_cells[np.arange(len(best_cells)), ends], 1 << START_BITS
    )
    return best_scores, starts, ends - 1
