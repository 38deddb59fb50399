"""Best-fit packing of documents into training sequences of several allowed lengths.

A document's tokens and its EOS token stay together unless they exceed the maximum sequence length,
in which case they are split into full-length pieces and a remainder. Pieces are hash-partitioned
into shards of bounded size, each with a representative mix of lengths. One task packs each shard.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from statline.llm.chunks import to_list_array, map_text_chunks
from statline.llm.columns import sanitize_text
from statline.llm.subwords import Tokenizer
from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize_with_metrics

# Training cost per sequence, in tokens: fixed overhead + linear term + quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (256, 512, 1024, 2048, 4096, 8192)
}
PIECES_PER_SHARD = 20_000

_CHUNK_BYTES = 4 << 20
_COPIES_PER_ROW = 10_000


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token in `docs` to a sequence whose length is one of the keys of `costs`.

    Returns one row per piece: `doc_id`, `text_hash`, `copy` (duplicate rows are numbered from 0
    and all packed), `token_start` and `n_tokens` within the document, and `sequence_id`, `offset`
    and `sequence_length`. An empty or null text is packed as a single EOS token. Pieces of equal
    length are packed in ID order, nulls last. Other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    sizes_df = map_text_chunks(
        _with_text_hash(docs),
        lambda texts: {"size": broadcast_tokenizer.value.encode(texts)[1] + 1},
        "size bigint",
        _CHUNK_BYTES,
    )
    return pack_sizes(sizes_df, costs, pieces_per_shard)


def pack_sizes(
    sizes_df: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Like `pack_documents`, for rows of `doc_id`, `text_hash` and a positive `size` in tokens."""
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_length = max(costs)
    counts_df, metrics = materialize_with_metrics(
        sizes_df.groupBy("doc_id", "text_hash", "size").agg(count("*").alias("copies")),
        pieces=F.sum(col("copies") * ceil(col("size") / max_length)),
    )
    num_shards = max(1, math.ceil((metrics["pieces"] or 0) / pieces_per_shard))
    pieces_df = (
        _explode_copies(counts_df)
        .withColumn("token_start", explode(_piece_starts(col("size"), max_length)))
        .select(
            "doc_id",
            "text_hash",
            "copy",
            "token_start",
            least(col("size") - col("token_start"), lit(max_length)).alias("n_tokens"),
        )
    )
    sort_keys = [
        ("n_tokens", "descending"),
        *[(name, "ascending") for name in pieces_df.columns[:-1]],
    ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_pieces = shard.drop_columns("shard").sort_by(sort_keys)
        bins, offsets, lengths = pack_best_fit(
            sorted_pieces["n_tokens"].to_pylist(), costs
        )
        placement_arrays = [
            bins * num_shards + shard["shard"][0].as_py(),
            offsets,
            lengths[bins],
        ]
        return pa.table([*sorted_pieces.columns, *placement_arrays], schema.names)

    placement_cols = dict.fromkeys(
        ["sequence_id", "offset", "sequence_length"], col("n_tokens")
    )
    schema = pieces_df.withColumns(placement_cols).schema
    sharded_df = pieces_df.withColumn(
        "shard", pmod(xxhash64(*pieces_df.columns), lit(num_shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, schema)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's bin and offset, and each bin's length. Pass `sizes` in descending order.

    Each item goes into the open bin, of any length, that would have the least capacity left. If
    none has room, a new bin is opened at the length with the lowest cost per token that fits the
    item. Finally, each bin is shrunk to the cheapest length that fits its contents.
    """
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, length))
    by_total_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins: list[tuple[int, int]] = []
    loads, bins, offsets = [], [], []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            capacity, bin_id = open_bins.pop(best_fit_idx)
        else:
            capacity = next(length for length in by_unit_cost if length >= size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if capacity > size:
            insort(open_bins, (capacity - size, bin_id))
    lengths = [
        next(length for length in by_total_cost if length >= load) for load in loads
    ]
    return (
        np.array(bins, np.int64),
        np.array(offsets, np.int64),
        np.array(lengths, np.int64),
    )


def build_token_sequences(
    docs: DataFrame,
    packed_df: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Build token sequences from a `pack_documents` plan made with the same tokenizer and costs.

    Returns one row per sequence: `sequence_id`, `sequence_length`, the unpadded `tokens`, and
    the `doc_ids` and `offsets` of its pieces, which can be used to build attention masks.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_with_eos(texts: pa.Array) -> dict[str, pa.Array]:
        ids, counts = broadcast_tokenizer.value.encode(texts)
        ids_with_eos = np.insert(
            ids, np.cumsum(counts), broadcast_tokenizer.value.end_id
        )
        return {"tokens": to_list_array(ids_with_eos, counts + 1)}

    join_key = struct("doc_id", "text_hash", "token_start").alias("piece")
    deduplicated_df = _with_text_hash(docs).dropDuplicates(["doc_id", "text_hash"])
    pieces_df = (
        map_text_chunks(
            deduplicated_df, tokenize_with_eos, "tokens array<int>", _CHUNK_BYTES
        )
        .withColumn("token_start", explode(_piece_starts(F.size("tokens"), max(costs))))
        .select(
            join_key,
            F.slice("tokens", col("token_start") + 1, max(costs)).alias("tokens"),
        )
    )
    members = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return (
        skew_aware_join(packed_df.withColumn("piece", join_key), pieces_df, ["piece"])
        .groupBy("sequence_id", "sequence_length")
        .agg(members.alias("members"))
        .select(
            "sequence_id",
            "sequence_length",
            flatten("members.tokens").alias("tokens"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", xxhash64(sanitize_text()).alias("text_hash"), "text")


def _piece_starts(size: Column, max_length: int) -> Column:
    return sequence(lit(0), size.cast("bigint") - 1, lit(max_length))


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, indexed by `copy`, in batches to bound the array size."""
    first_copy = col("first_copy")
    last_copy = least(first_copy + _COPIES_PER_ROW, col("copies")) - 1
    batches_df = counts_df.withColumn(
        "first_copy", explode(_piece_starts(col("copies"), _COPIES_PER_ROW))
    )
    return batches_df.hint("rebalance").withColumn(
        "copy", explode(sequence(first_copy, last_copy))
    )
