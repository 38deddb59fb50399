"""Score documents with a self-attention language model and a unigram baseline.

Both models use every training token. The network is trained with local updates and model averaging:
in each phase, every task trains a replica on its partition, and Spark averages the weight deltas.
Phases increase in size so that replicas share a warm start before training independently for long.

Texts are ASCII-lowercased, split into words and terminated with one end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from statline.llm.attention import Architecture, AttentionModel, Trainer
from statline.llm.chunks import (
    Words,
    to_list_array,
    map_text_chunks,
    concat_ranges,
    start_offsets,
    hash_strings,
    iter_text_chunks,
)
from statline.llm.columns import sanitize_text
from statline.llm.subwords import Tokenizer, expand_piece_ids
from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize
from statline.shipping import ship_package

SMOOTHING = 0.1

# The most frequent words are broadcast; counts for all other words are looked up with a join.
MAX_COMMON_WORDS = 500_000

# The end token is counted as the empty string, which cannot collide with a real word.
_END_TOKEN = ""
_CHUNK_BYTES = 4 << 20


class TrainingPhase(NamedTuple):
    """A training phase: the cumulative fraction of texts used by its end, and its learning rate."""

    until: float
    rate: float


DEFAULT_PHASES = (
    TrainingPhase(1 / 16, 0.02),
    TrainingPhase(1 / 4, 0.01),
    TrainingPhase(1, 0.005),
)
DEFAULT_ARCHITECTURE = Architecture()


@dataclass(frozen=True)
class _Vocabulary:
    """Counts and subword ids of the most frequent words, with a fallback tokenizer for the rest."""

    tokenizer: Tokenizer
    words: pa.Array
    counts: np.ndarray
    ids: np.ndarray
    id_counts: np.ndarray

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each word, or -1 if it is not a common word."""
        indices = self._index.get_indexer(hash_strings(words))
        candidates = self.words.take(pa.array(indices, mask=indices < 0))
        is_match = (
            pc.equal(candidates, words).fill_null(False).to_numpy(zero_copy_only=False)
        )
        return np.where(is_match, indices, -1)

    def spell(self, words: Words, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword ids and their count per text, given the `indices` from `find`."""
        is_common = indices >= 0
        rare_ids, rare_counts = _encode_words(
            self.tokenizer, words.distinct.filter(~is_common)
        )
        common_counts = self.id_counts[indices[is_common]]
        common_ids = self.ids[
            concat_ranges(self._starts[indices[is_common]], common_counts)
        ]
        positions = np.where(
            is_common, np.cumsum(is_common), is_common.sum() + np.cumsum(~is_common)
        )
        ids = np.append(common_ids, rare_ids)
        counts = np.append(common_counts, rare_counts)
        return expand_piece_ids(ids, counts, (positions - 1)[words.ids], words.counts)

    @cached_property
    def _index(self) -> pd.Index:
        hashes = hash_strings(self.words)
        # On a hash collision only the first word is indexed; the others are treated as rare words.
        collisions = np.flatnonzero(pd.Index(hashes).duplicated())
        hashes[collisions] = collisions
        return pd.Index(hashes)

    @cached_property
    def _starts(self) -> np.ndarray:
        return start_offsets(self.id_counts)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with materialized word counts and the total and distinct token counts."""

    network: AttentionModel
    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Broadcast[_Vocabulary]


def train_language_model(
    docs: DataFrame,
    tokenizer: Tokenizer,
    architecture: Architecture = DEFAULT_ARCHITECTURE,
    phases: Sequence[TrainingPhase] = DEFAULT_PHASES,
    max_common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Train for one epoch on the full `text` of every row. A null text is just the end token.

    With empty input, the network predicts a roughly uniform distribution over subwords. Its
    weights depend on how `docs` is partitioned; the word counts do not.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    word_counts = materialize(
        texts.select("text")
        .mapInArrow(_count_words, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # Safe to collect: N tokens produce fewer than sqrt(2N) distinct counts.
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    counts = histogram["n"].to_numpy()
    words_with_count = histogram["count"].to_numpy()
    max_rare_count = counts[np.cumsum(words_with_count) > max_common_words].max(
        initial=0
    )

    encoded_words = materialize(_with_subword_ids(word_counts, tokenizer))
    common_words = encoded_words.where(col("n") > int(max_rare_count)).toArrow()
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _Vocabulary(
            tokenizer,
            common_words["word"].combine_chunks(),
            common_words["n"].to_numpy(),
            pc.list_flatten(common_words["ids"]).to_numpy(),
            pc.list_value_length(common_words["ids"]).to_numpy(),
        )
    )

    is_word_start = np.append(tokenizer.opens_word, True)
    network = AttentionModel.untrained(
        _count_subword_ids(encoded_words, tokenizer), is_word_start, architecture
    )
    unit_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2.0**53
    lower_bound = 0.0
    for phase in phases:
        phase_texts = texts.where(
            (unit_hash >= lower_bound) & (unit_hash < phase.until)
        ).select("text")
        network = _train_phase(network, phase_texts, vocabulary, phase.rate)
        lower_bound = phase.until
    total_tokens = int(counts @ words_with_count)
    distinct_tokens = int(words_with_count.sum())
    return LanguageModel(
        network, word_counts, total_tokens, distinct_tokens, vocabulary
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with the network's log10 probability of the text as `score`.

    `n_tokens` counts the words plus the end token, `n_known` the tokens seen in training, and
    `n_subwords` the subwords predicted by the network. `base_score` is the log10 probability under
    a smoothed unigram model fitted on `train_tokens` tokens.

    Null and empty texts are scored as just the end token, and long texts are not truncated. Null
    ids and duplicate rows are preserved. Other columns are ignored.
    """
    vocabulary = model.vocabulary
    broadcast_network = docs.sparkSession.sparkContext.broadcast(model.network)

    def score_chunk(texts: pa.Array) -> dict:
        words = Words.of(pc.ascii_lower(texts))
        vocab_indices = vocabulary.value.find(words.distinct)
        subword_ids, subword_counts = vocabulary.value.spell(words, vocab_indices)
        # Add the end token as one more distinct word and append it to each text.
        distinct = pa.concat_arrays(
            [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
        )
        token_ids = np.insert(words.ids, np.cumsum(words.counts), len(vocab_indices))
        tokens = Words(distinct, token_ids, words.counts + 1)
        vocab_indices = np.append(vocab_indices, vocabulary.value.find(distinct[-1:]))
        train_counts = np.append(vocabulary.value.counts, 0)[vocab_indices]
        is_rare = (train_counts == 0)[token_ids]
        rare_counts = tokens.totals(is_rare).astype(np.int64)
        return {
            "n_tokens": tokens.counts,
            "n_common": tokens.counts - rare_counts,
            "common_gain": tokens.totals(
                np.log10(1 + train_counts / SMOOTHING)[token_ids]
            ),
            "rare": to_list_array(distinct.take(token_ids[is_rare]), rare_counts),
            "n_subwords": subword_counts + 1,
            "score": broadcast_network.value.log_likelihoods(
                subword_ids, subword_counts
            )
            / math.log(10),
        }

    schema = (
        "n_tokens bigint, n_common bigint, common_gain double, rare array<string>, "
        "n_subwords bigint, score double"
    )
    scored = map_text_chunks(
        docs.select("doc_id", "text"), score_chunk, schema, _CHUNK_BYTES
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_word_stats = (
        skew_aware_join(
            scored.select("row", explode("rare").alias("word")),
            model.word_counts,
            ["word"],
        )
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(1 + col("n") / SMOOTHING)).alias("gain"),
        )
    )
    # Each token scores the log probability of an unseen token plus a gain based on its count.
    unseen_log_prob = math.log10(
        SMOOTHING / (model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    base_score = (
        col("n_tokens") * unseen_log_prob + col("common_gain") + zeroifnull("gain")
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        "n_subwords",
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 2 * _CHUNK_BYTES):
        words = Words.of(pc.ascii_lower(chunk["text"]))
        distinct = pa.concat_arrays(
            [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
        )
        counts = np.append(np.bincount(words.ids), chunk.num_rows)
        yield pa.record_batch({"word": distinct, "n": counts})


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return tokenizer.encode_pieces(pc.binary_replace_slice(words, 0, 0, " "))


def _with_subword_ids(word_counts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the subword `ids` of every word."""
    broadcast_tokenizer = word_counts.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("array<int>")
    def encode(words: pa.Array) -> pa.Array:
        return to_list_array(*_encode_words(broadcast_tokenizer.value, words))

    end_token_ids = when(col("word") == _END_TOKEN, array(lit(tokenizer.end_id)))
    return word_counts.withColumn("ids", end_token_ids.otherwise(encode("word")))


def _count_subword_ids(encoded_words: DataFrame, tokenizer: Tokenizer) -> np.ndarray:
    counts = (
        encoded_words.select(explode("ids").alias("id"), "n")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        counts["id"].to_numpy(), counts["sum(n)"].to_numpy(), tokenizer.end_id + 1
    )


def _train_phase(
    network: AttentionModel,
    texts: DataFrame,
    vocabulary: Broadcast[_Vocabulary],
    rate: float,
) -> AttentionModel:
    """Train a replica per partition and average each weight row's deltas by update count."""
    broadcast_network = texts.sparkSession.sparkContext.broadcast(network)
    axes = [f"axis{i}" for i in range(network.architecture.width)]

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(broadcast_network.value, rate, seed=0)
        vocab = vocabulary.value
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = Words.of(pc.ascii_lower(chunk["text"]))
            trainer.learn(*vocab.spell(words, vocab.find(words.distinct)))
        rows = np.flatnonzero(trainer.updates)
        deltas = trainer.model.weights[rows] - broadcast_network.value.weights[rows]
        yield pa.record_batch(
            [rows, trainer.updates[rows], *deltas.T], ["row", "updates", *axes]
        )

    schema = ", ".join(
        ["row bigint, updates bigint", *(f"{axis} float" for axis in axes)]
    )
    weighted_means = [
        (F.sum(col(axis) * col("updates")) / F.sum("updates")).alias(axis)
        for axis in axes
    ]
    mean_deltas = (
        texts.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(*weighted_means)
        .toArrow()
    )
    broadcast_network.unpersist()
    weights = network.weights.copy()
    weights[mean_deltas["row"].to_numpy()] += np.column_stack(
        [mean_deltas[axis] for axis in axes]
    )
    return replace(network, weights=weights)
