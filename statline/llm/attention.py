"""A small causal self-attention model over subword ids, with backpropagation, in NumPy.

A single masked attention head processes a window of token embeddings, and its output is added to
the residual stream. The next token is predicted with a class-based softmax (Goodman, 2001): the
network predicts its frequency class, and corpus counts give its probability within that class.
This yields a normalised distribution over the full vocabulary, and is cheap enough to train on and
score every token of a corpus on CPUs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from statline.llm.chunks import concat_ranges, start_offsets

_MAX_SOFTMAX_SUM = 2.0**50
_LN_2 = math.log(2)
# Attention must sharpen more slowly than the embeddings grow, or it gets stuck on one position.
_QUERY_SCALE = 1 / 4
_TOKENS_PER_BATCH = 4096
_RMSPROP_WINDOW_STEPS = 50


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Scoring windows have a stride of `context - overlap` tokens."""

    width: int = 16
    context: int = 32
    overlap: int = 8
    classes: int = 64


class TokenWindows(NamedTuple):
    """A batch with one row per window: input ids, target ids, loss mask and text index."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    owners: np.ndarray


class _Layers(NamedTuple):
    """Per-layer views of one weight matrix, so all weights are averaged and updated uniformly."""

    positions: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray
    embeddings: np.ndarray


class _Activations(NamedTuple):
    """Forward-pass activations, with one matrix per window.

    All except `keys` have one column per token, the layout that NumPy scales fastest.
    `attention` and `odds` are unnormalised; the smaller downstream results are normalised instead.
    """

    keys: np.ndarray
    embedded: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_totals: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    odds_totals: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Model weights and fixed output classes. The last token id serves as both BOS and EOS."""

    architecture: Architecture
    weights: np.ndarray
    class_of: np.ndarray
    class_shares: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        architecture: Architecture,
        seed: int = 0,
    ) -> AttentionModel:
        """Initialise a model close to the smoothed unigram distribution given by `counts`."""
        probs = (counts + 0.1) / (counts + 0.1).sum()
        half = architecture.classes // 2
        token_classes = np.empty(len(counts), np.int64)
        token_classes[is_word_start] = _equal_mass_bins(probs[is_word_start], half)
        token_classes[~is_word_start] = half + _equal_mass_bins(
            probs[~is_word_start], architecture.classes - half
        )
        class_priors = np.bincount(token_classes, probs, architecture.classes)
        num_rows = (
            architecture.context
            + 2 * architecture.width
            + architecture.classes
            + len(counts)
        )
        weights = np.random.default_rng(seed).normal(
            0, 0.1, (num_rows, architecture.width)
        )
        return cls(
            architecture,
            weights.astype(np.float32),
            token_classes,
            class_priors.astype(np.float32),
            np.log(probs),
        )

    def log_likelihoods(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's log-likelihood in nats, including EOS, from concatenated token ids.

        Windows overlap so that every token has context, but each token is scored exactly once.
        """
        totals = np.zeros(len(lengths))
        for batch in self.windows(token_ids, lengths, self.architecture.overlap):
            log_probs = self.token_log_chances(batch.inputs, batch.targets)
            np.add.at(totals, batch.owners, (log_probs * batch.counted).sum(axis=1))
        return totals

    def windows(
        self,
        token_ids: np.ndarray,
        lengths: np.ndarray,
        overlap: int,
        rng: np.random.Generator | None = None,
    ) -> Iterator[TokenWindows]:
        """Yield window batches covering all texts. Scored tokens never attend to another text."""
        context = self.architecture.context
        eos_id = len(self.class_of) - 1
        stream = np.append(
            np.insert(token_ids, start_offsets(lengths), eos_id),
            np.full(context + 1, eos_id),
        )
        window_counts = np.maximum(1, -((overlap - lengths - 1) // (context - overlap)))
        text_idx = np.repeat(np.arange(len(lengths)), window_counts)
        offsets = concat_ranges(np.zeros_like(window_counts), window_counts) * (
            context - overlap
        )
        starts = start_offsets(lengths + 1)[text_idx] + offsets
        remaining = lengths[text_idx] + 1 - offsets
        order = rng.permutation(len(text_idx)) if rng else np.arange(len(text_idx))
        positions = np.arange(context)
        window_view = np.lib.stride_tricks.sliding_window_view(stream, context + 1)
        batch_size = max(1, _TOKENS_PER_BATCH // context)
        for batch_start in range(0, len(order), batch_size):
            batch_idx = order[batch_start : batch_start + batch_size]
            tokens = window_view[starts[batch_idx]]
            overlaps = overlap * (offsets[batch_idx, None] > 0)
            loss_mask = (positions >= overlaps) & (
                positions < remaining[batch_idx, None]
            )
            yield TokenWindows(
                tokens[:, :-1], tokens[:, 1:], loss_mask, text_idx[batch_idx]
            )

    def token_log_chances(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target's log probability given its window's inputs up to that position."""
        activations = self._forward(inputs)
        odds = activations.odds.take(self._cells(self.class_of.take(targets)))
        return np.log(
            np.maximum(odds / activations.odds_totals, 1e-37)
        ) + self.log_shares.take(targets)

    def gradient(self, batch: TokenWindows) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `weights` rows a batch uses and their log-loss gradients."""
        layers = self._layers
        activations = self._forward(batch.inputs)
        classes = self.class_of.take(batch.targets)
        class_priors = self.class_shares[:, None]

        # The logit gradient is `errors` multiplied by the class priors and the per-token scales.
        errors = activations.odds
        errors.ravel()[
            self._cells(classes)
        ] -= activations.odds_totals / self.class_shares.take(classes)
        scales = (batch.counted * (_LN_2 / activations.odds_totals))[:, None]
        d_hidden = _transpose(layers.output * class_priors) @ errors
        d_hidden *= scales

        d_weighted_sum = _transpose(layers.value) @ d_hidden
        d_weighted_sum /= activations.attention_totals[:, None]
        scaled_grad = d_weighted_sum * _LN_2
        d_scores = activations.keys @ scaled_grad
        d_scores -= np.einsum("bwt,bwt->bt", scaled_grad, activations.attended)[:, None]
        d_scores *= activations.attention
        d_queries = activations.embedded @ d_scores

        d_embedded = _transpose(layers.query * _QUERY_SCALE) @ d_queries
        d_embedded += d_hidden
        d_keys = activations.attention @ _transpose(d_weighted_sum)
        d_keys += d_scores @ _transpose(activations.queries)
        d_keys += d_embedded.mT

        inputs = batch.inputs.astype(np.min_scalar_type(len(self.class_of))).ravel()
        order = np.argsort(inputs, kind="stable")
        group_starts = np.append(0, np.flatnonzero(np.diff(inputs[order])) + 1)
        sorted_grads = d_keys.reshape(len(inputs), -1).take(order, axis=0)
        gradient = _Layers(
            positions=d_keys.sum(axis=0),
            query=(d_queries @ activations.keys).sum(axis=0) * _QUERY_SCALE,
            value=(d_hidden @ activations.attended.mT).sum(axis=0),
            output=(errors @ (activations.hidden * scales).mT).sum(axis=0)
            * class_priors,
            embeddings=np.add.reduceat(sorted_grads, group_starts),
        )
        num_dense_rows = len(self.weights) - len(self.class_of)
        rows = np.append(
            np.arange(num_dense_rows),
            num_dense_rows + inputs[order[group_starts]].astype(np.int64),
        )
        return rows, np.concatenate(gradient, dtype=self.weights.dtype)

    def _forward(self, inputs: np.ndarray) -> _Activations:
        layers = self._layers
        keys = layers.embeddings.take(inputs, axis=0)
        keys += layers.positions
        embedded = _transpose(keys)
        # With one head, the query and key projections reduce to a single matrix.
        queries = (layers.query * _QUERY_SCALE) @ embedded
        attention, totals = _softmax_terms(
            keys, queries, self._causal_mask[0], self._causal_mask
        )
        attended = embedded @ attention
        attended /= totals[:, None]
        hidden = layers.value @ attended
        hidden += embedded
        odds, odds_totals = _softmax_terms(layers.output, hidden, self.class_shares)
        return _Activations(
            keys,
            embedded,
            queries,
            attention,
            totals,
            attended,
            hidden,
            odds,
            odds_totals,
        )

    def _cells(self, classes: np.ndarray) -> np.ndarray:
        """Return the flat index into `odds` for each token's class."""
        batch_size, context = classes.shape
        rows = classes + np.arange(batch_size)[:, None] * self.architecture.classes
        return rows * context + np.arange(context)

    @property
    def _layers(self) -> _Layers:
        arch = self.architecture
        row_counts = [
            0,
            arch.context,
            arch.width,
            arch.width,
            arch.classes,
            len(self.class_of),
        ]
        return _Layers(
            *[
                self.weights[start:stop]
                for start, stop in pairwise(accumulate(row_counts))
            ]
        )

    @cached_property
    def _causal_mask(self) -> np.ndarray:
        return _transpose(np.tri(self.architecture.context, dtype=np.float32))


class Trainer:
    """Trains a copy of a model using RMSProp, with one step size per weight row."""

    def __init__(self, model: AttentionModel, rate: float, seed: int):
        self.model = replace(model, weights=model.weights.copy())
        self.updates = np.zeros(len(model.weights), np.int64)
        self._squares = np.zeros(len(model.weights), np.float32)
        self._rate = rate
        self._shuffler = np.random.default_rng(seed)

    def learn(self, token_ids: np.ndarray, lengths: np.ndarray) -> None:
        """Train for one epoch on the given texts, in batches of shuffled windows."""
        for batch in self.model.windows(token_ids, lengths, 0, self._shuffler):
            rows, gradient = self.model.gradient(batch)
            updates = self.updates.take(rows) + 1
            square_avg = self._squares.take(rows)
            batch_square_avg = np.vecdot(gradient, gradient) / gradient.shape[1]
            square_avg += (batch_square_avg - square_avg) / np.minimum(
                updates, _RMSPROP_WINDOW_STEPS
            )
            gradient *= (self._rate / np.sqrt(square_avg + 1e-12))[:, None]
            self.model.weights[rows] = self.model.weights.take(rows, axis=0) - gradient
            self.updates[rows], self._squares[rows] = updates, square_avg


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)


def _softmax_terms(
    left: np.ndarray,
    right: np.ndarray,
    weights: np.ndarray,
    mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return `exp2(left @ right)`, up to a per-column factor, and its weighted column sums.

    Subtracting the column maxima costs two extra passes, so it is only done when needed for
    numerical stability.
    """
    terms = left @ right
    with np.errstate(over="ignore", invalid="ignore"):
        np.exp2(terms, out=terms)
        if mask is not None:
            terms *= mask
        totals = weights @ terms
    if 1 / _MAX_SOFTMAX_SUM < totals.min() and totals.max() < _MAX_SOFTMAX_SUM:
        return terms, totals
    scores = np.where(weights[:, None] if mask is None else mask, left @ right, -np.inf)
    terms = np.exp2(scores - scores.max(axis=1, keepdims=True))
    return terms, weights @ terms


def _equal_mass_bins(probs: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign ids to bins of roughly equal mass, in descending order of probability.

    The most frequent ids each get their own bin.
    """
    order = np.argsort(-probs, kind="stable")
    cum_mass = np.append(0, np.cumsum(probs[order]))
    bins = np.empty(len(order), int)
    start = 0
    for bin_idx in range(num_bins):
        bins[order[start:]] = bin_idx
        target_mass = cum_mass[start] + (cum_mass[-1] - cum_mass[start]) / (
            num_bins - bin_idx
        )
        start = min(len(order), max(start + 1, cum_mass.searchsorted(target_mass) - 1))
    return bins
