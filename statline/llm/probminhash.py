"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

The probability Jaccard similarity (Moulton and Jiang, 2018) compares texts by shingle frequency;
without repeated shingles it reduces to the ordinary Jaccard index. Two ProbMinHash signatures
(Ertl, 2020) match in each slot with a probability equal to that similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statline.llm.chunks import Words, splitmix64_finalize, hash_strings

# The text index and shingle hash are packed into one uint64, so a single sort counts all shingles.
_HASH_BITS = np.uint64(48)
_SLOT_BITS = np.uint64(24)
_ARRIVAL_STEP = np.uint64(0xD1B54A32D192ED03)


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a chunk, concatenated and weighted by frequency."""

    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of `width` lowercased words. A shorter or empty text is one shingle."""
        words = Words.of(texts)
        hashes, counts = words.window_hashes(
            hash_strings(pc.utf8_lower(words.distinct)), width
        )
        mask = (np.uint64(1) << _HASH_BITS) - np.uint64(1)
        text_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
        keys, weights = np.unique(
            text_idx << _HASH_BITS | hashes & mask, return_counts=True
        )
        return cls(
            keys & mask, weights, np.bincount((keys >> _HASH_BITS).astype(np.int64))
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one signature per text. Each slot holds 16 hash bits of its earliest shingle.

        Each shingle seeds a Poisson process with its weight as the rate, and each arrival is
        assigned to a random slot. A process stops once its time passes the latest first arrival
        across the text's slots, so in a long text most stop after one arrival.
        """
        min_times = np.full((len(self.counts), num_slots), np.inf)
        signatures = np.zeros(min_times.shape, "<u2")
        text_idx = np.repeat(np.arange(len(self.counts)), self.counts)
        hashes = self.hashes
        weights = self.weights
        last_times = np.zeros(len(text_idx))
        num_arrivals = 0
        while len(hashes):
            # Texts with few shingles need many arrivals, so sample them in growing batches.
            arrival_idx = np.arange(
                num_arrivals, num_arrivals + 1 + num_arrivals // 2, dtype=np.uint64
            )
            bits = splitmix64_finalize(hashes + arrival_idx[:, None] * _ARRIVAL_STEP)
            uniform = ((bits >> _SLOT_BITS).view(np.int64) + 0.5) / 2.0 ** (
                64 - int(_SLOT_BITS)
            )
            times = last_times - np.log(uniform).cumsum(axis=0) / weights
            low_bits = bits.view(np.int64) & (1 << int(_SLOT_BITS)) - 1
            flat_idx = text_idx * num_slots + (low_bits * num_slots >> int(_SLOT_BITS))
            np.minimum.at(min_times.ravel(), flat_idx.ravel(), times.ravel())
            earliest = np.flatnonzero(times == min_times.ravel()[flat_idx])
            signatures.ravel()[flat_idx.ravel()[earliest]] = hashes[
                earliest % len(hashes)
            ].astype("<u2")
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
            hashes = hashes[active]
            weights = weights[active]
            text_idx = text_idx[active]
            last_times = times[-1][active]
            num_arrivals = num_arrivals + len(arrival_idx)
        return signatures


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact similarity from each text's normalized weights on their shared shingles.

    This is the sum over shared i of 1 / (the sum over all j of max(left[j] / left[i], right[j] /
    right[i])). When sorted by left / right, the larger term switches sides once, at i itself.
    """
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_suffix_sums = 1 - (np.cumsum(left) - left)
    right_prefix_sums = 1 - right.sum() + (np.cumsum(right) - right)
    return float((1 / (left_suffix_sums / left + right_prefix_sums / right)).sum())
