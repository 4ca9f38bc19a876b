"""In-memory similarity join for the final recursion levels, once a region fits in one task."""

import numpy as np
import pyarrow as pa

from daybook.llm.jaccard.shingles import EPSILON, JaccardSimilarity
from daybook.llm.words import Ragged, splitmix64

NUM_PIVOTS = 8
# Split a region only if at most this fraction of its candidate pairs remains afterwards.
MAX_REMAINING_PAIR_RATIO = 0.75

_MATRIX_COLUMNS = 4096


def join_region(region: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return the `key`, component root (`leader`) and `links` count of each linked set."""
    set_ids = region["set_no"].to_numpy()
    shingles = Ragged.from_arrow(region["shingles"].combine_chunks())
    marks = Ragged.from_arrow(region["marks"].combine_chunks())
    all_indices = np.arange(len(region))

    adjacency = np.zeros((len(region), len(region)), bool)
    owned_pairs = _compute_intersection_sizes(marks, all_indices, len(region)) == 0
    np.fill_diagonal(owned_pairs, False)
    if owned_pairs.any():
        _mark_links(
            np.argsort(splitmix64(set_ids.view(np.uint64))),
            shingles,
            similarity,
            adjacency,
        )
    adjacency &= owned_pairs

    link_counts = adjacency @ region["copies"].to_numpy()
    result = pa.table(
        {
            "key": region["key"],
            "leader": set_ids[_find_component_roots(adjacency)],
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _mark_links(
    indices: np.ndarray,
    sets: Ragged,
    similarity: JaccardSimilarity,
    adjacency: np.ndarray,
) -> None:
    """Record links among the sets at `indices` in `adjacency`, using the first few as pivots."""
    sizes = sets.sizes[indices]
    if len(indices) > 2 * NUM_PIVOTS:
        overlaps = _compute_intersection_sizes(sets, indices, NUM_PIVOTS)
        distances = 1 - overlaps / (sizes[:, None] + sizes[:NUM_PIVOTS] - overlaps)
        in_window = (
            distances
            <= distances.min(axis=1, keepdims=True) + 2 * similarity.radius + EPSILON
        )
        cell_masks = in_window & (
            np.arange(NUM_PIVOTS) >= distances.argmin(axis=1)[:, None]
        )
        if (cell_masks.sum(axis=0) ** 2).sum() <= MAX_REMAINING_PAIR_RATIO * len(
            indices
        ) ** 2:
            for cell_mask in cell_masks.T:
                _mark_links(indices[cell_mask][::-1], sets, similarity, adjacency)
            return
    if len(indices) > 1:
        overlaps = _compute_intersection_sizes(sets, indices, len(indices))
        adjacency[np.ix_(indices, indices)] |= similarity.links(
            overlaps, sizes[:, None] + sizes - overlaps
        )


def _compute_intersection_sizes(
    sets: Ragged, indices: np.ndarray, first_n: int
) -> np.ndarray:
    """Return the intersection sizes between the sets at `indices` and the `first_n` of them.

    Multiplies incidence matrices that have one column per value occurring in more than one set.
    """
    sizes = sets.sizes[indices]
    values = np.concatenate([sets[index] for index in indices])
    _, value_ids, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[value_ids] > 1
    rows = np.repeat(np.arange(len(indices)), sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[value_ids[is_shared]]
    num_columns = np.count_nonzero(frequencies > 1)

    counts = np.zeros((len(indices), first_n), np.int64)
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        matrix = np.zeros(
            (len(indices), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (matrix @ matrix[:first_n].T).astype(np.int64)
    np.fill_diagonal(counts, sizes[:first_n])
    return counts


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
