"""Task-local screening and verification of a bounded set of texts that share an LSH band."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from statline.llm.chunks import (
    to_list_array,
    strings_to_bytes,
    concat_ranges,
    start_offsets,
    iter_text_chunks,
)
from statline.llm.probminhash import Shingles, probability_jaccard

_EPSILON = 1e-9
_SCREEN_DEVIATIONS = 4.5
_COMPARISONS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding for near-duplicate detection.

    With these defaults, the false negative rate is about 1 in 15,000 for a pair at the threshold,
    and 1 in two million for a pair at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """Minimum matching slots; a pair with fewer is almost certainly below the threshold."""
        stddev = math.sqrt(self.slots * self.threshold * (1 - self.threshold))
        return self.slots * self.threshold - _SCREEN_DEVIATIONS * stddev


def screen_candidates(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the tile members that pass signature screening, with their candidates as `partners`.

    A tile holds one block of a bucket, or two that are compared with each other. Pairs with the
    same `label` are already connected, and pairs that share an earlier band are handled there.
    """
    signature_bytes = strings_to_bytes(tile["signature"].combine_chunks())[0]
    signatures = signature_bytes.view("<u2").reshape(tile.num_rows, -1)
    nodes, labels, blocks = (
        tile[name].to_numpy() for name in ("node", "label", "block")
    )
    left_rows = np.flatnonzero(blocks == blocks.min())
    right_rows = np.flatnonzero(blocks == blocks.max())
    # If bucket hashes collide across bands, use the earlier band because it skips fewer pairs.
    band = int(tile["band"].to_numpy().min())
    width = config.band_slots

    left_matches, right_matches = [], []
    batch_size = max(1, _COMPARISONS_PER_BATCH // signatures[right_rows].size)
    for left_batch in np.split(
        left_rows, range(batch_size, len(left_rows), batch_size)
    ):
        should_compare = labels[left_batch, None] != labels[right_rows]
        if blocks.min() == blocks.max():
            should_compare &= left_batch[:, None] < right_rows
        left_idx, right_idx = np.nonzero(should_compare)
        slot_matches = (
            signatures[left_batch[left_idx]] == signatures[right_rows[right_idx]]
        )
        similar_pairs = np.flatnonzero(
            slot_matches.sum(axis=1, dtype=np.uint16) >= config.least_agreement
        )
        earlier_bands = slot_matches[similar_pairs, : band * width].reshape(
            len(similar_pairs), band, width
        )
        new_pairs = similar_pairs[~earlier_bands.all(axis=2).any(axis=1)]
        left_matches.append(left_batch[left_idx[new_pairs]])
        right_matches.append(right_rows[right_idx[new_pairs]])

    candidate_counts = np.bincount(np.concatenate(left_matches), minlength=len(nodes))
    candidates = np.concatenate(right_matches)
    needs_verification = (
        candidate_counts + np.bincount(candidates, minlength=len(nodes))
    ) > 0
    candidate_lists = to_list_array(nodes[candidates], candidate_counts)
    members = tile.select(["cell", "node", "label"])
    return members.append_column("partners", candidate_lists).filter(needs_verification)


def verify_candidates(cell: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return (`src`, `dst`) edges from a cell's texts to the `partners` that meet the threshold.

    Pairs already connected by `label` or by earlier edges are skipped, so there are fewer edges
    than texts.
    """
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    labels = cell["label"].to_numpy().copy()
    comparator = _ShingleComparator(cell, config.shingle_words)
    min_similarity = config.threshold - _EPSILON
    sources, targets = [], []
    for src, candidate_nodes in enumerate(cell["partners"].to_numpy()):
        candidates = nodes.searchsorted(candidate_nodes)
        candidates = candidates[labels[candidates] != labels[src]]
        if not len(candidates):
            continue
        for dst in candidates[
            comparator.upper_bounds(src, candidates) >= min_similarity
        ]:
            if (
                labels[dst] != labels[src]
                and comparator.exact(src, dst) >= min_similarity
            ):
                labels[labels == labels[dst]] = labels[src]
                sources.append(src)
                targets.append(dst)
    return pa.table({"src": nodes[sources], "dst": nodes[targets]})


class _ShingleComparator:
    """Compares texts by their shingles, indexed so that one text can expand to a dense vector."""

    def __init__(self, texts: pa.Table, width: int):
        shingle_batches = [
            Shingles.of(chunk["text"], width)
            for chunk in iter_text_chunks(texts.to_batches())
        ]
        hashes, weights, self._counts = (
            np.concatenate([getattr(batch, name) for batch in shingle_batches])
            for name in ("hashes", "weights", "counts")
        )
        unique_hashes, self._ids = np.unique(hashes, return_inverse=True)
        self._starts = start_offsets(self._counts)
        self._shares = weights / np.repeat(
            np.add.reduceat(weights, self._starts), self._counts
        )
        self._dense = np.zeros(len(unique_hashes))

    def upper_bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on each similarity by treating all shared shingles as one."""
        counts = self._counts[candidates]
        query_weights, candidate_weights = self._aligned(
            query, concat_ranges(self._starts[candidates], counts)
        )
        query_overlap = np.add.reduceat(query_weights, start_offsets(counts))
        candidate_overlap = np.add.reduceat(
            candidate_weights * (query_weights > 0), start_offsets(counts)
        )
        product = query_overlap * candidate_overlap
        return product / np.maximum(
            query_overlap + candidate_overlap - product, _EPSILON
        )

    def exact(self, query: int, candidate: int) -> float:
        """Return the exact probability Jaccard similarity of two texts."""
        query_weights, candidate_weights = self._aligned(query, self._span(candidate))
        return probability_jaccard(
            query_weights[query_weights > 0], candidate_weights[query_weights > 0]
        )

    def _span(self, text_idx: int) -> slice:
        return slice(
            self._starts[text_idx], self._starts[text_idx] + self._counts[text_idx]
        )

    def _aligned(
        self, query: int, positions: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        query_span = self._span(query)
        self._dense[self._ids[query_span]] = self._shares[query_span]
        query_weights = self._dense[self._ids[positions]]
        self._dense[self._ids[query_span]] = 0
        return query_weights, self._shares[positions]
