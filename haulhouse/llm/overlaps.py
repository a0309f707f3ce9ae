"""Multiply two blocks of a sparse binary matrix to count the columns shared by each pair of rows."""

import numpy as np
import pyarrow as pa

from haulhouse.llm.ragged import (
    chunks,
    list_lengths,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

# For columns shared by at least this fraction of row pairs, dense multiplication is cheaper than enumerating pairs.
_DENSITY_THRESHOLD = 1 / 128
_DENSE_COLUMNS = 4096
_PAIRS_PER_STEP = 1 << 20


def _to_dense(
    rows: np.ndarray, counts: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Convert selected columns of a sparse matrix, stored as row indices sorted by column, to a dense matrix."""
    matrix = np.zeros((num_rows, len(columns)), np.float32)
    matrix[
        rows[concat_ranges(lengths_to_offsets(counts)[columns], counts[columns])],
        segment_ids(counts[columns]),
    ] = 1
    return matrix


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size for every pair of left and right sets."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    (left_rows, left_counts), (right_rows, right_counts) = (
        (
            segment_ids(list_lengths(sets))[np.argsort(columns)],
            np.bincount(columns, minlength=len(encoded.dictionary)),
        )
        for sets, columns in zip(
            (left, right), np.split(encoded.indices.to_numpy(), [len(left.flatten())])
        )
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_counts * right_counts
    is_dense = pair_counts >= _DENSITY_THRESHOLD * overlaps.size

    dense_columns = np.flatnonzero(is_dense)
    for columns in np.split(
        dense_columns, range(_DENSE_COLUMNS, len(dense_columns), _DENSE_COLUMNS)
    ):
        left_block = _to_dense(left_rows, left_counts, columns, len(left))
        right_block = _to_dense(right_rows, right_counts, columns, len(right))
        overlaps += (left_block @ right_block.T).astype(np.int64)

    # For each sparse column, increment the count of every (left, right) row pair that shares it.
    columns = segment_ids(left_counts)
    match_counts = np.where(is_dense, 0, right_counts)[columns]
    match_starts = lengths_to_offsets(right_counts)[columns]
    for chunk in chunks(match_counts, _PAIRS_PER_STEP):
        flat_indices = np.repeat(left_rows[chunk] * len(right), match_counts[chunk])
        flat_indices += right_rows[
            concat_ranges(match_starts[chunk], match_counts[chunk])
        ]
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps
