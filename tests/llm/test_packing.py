import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from statline.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    pack_documents,
    pack_sizes,
    build_token_sequences,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.made_up import make_df
from tests.support import rows


def test_best_fit_opens_cheapest_bins_per_token_and_shrinks_them_to_fit():
    costs = {4: 5, 10: 10, 16: 20}
    bins, offsets, lengths = pack_best_fit([12, 7, 6, 4, 3, 3, 2], costs)
    assert bins.tolist() == [0, 1, 2, 0, 1, 2, 3]
    assert offsets.tolist() == [0, 0, 0, 12, 7, 6, 0]
    assert lengths.tolist() == [16, 10, 10, 4]


def test_chunked_tokenization_matches_whole_text_tokenization(tokenizer):
    rng = random.Random(6)
    fragments = [
        " ",
        " ",
        "\n",
        "\u00a0",
        "\u3000",
        "\t",
        "the",
        "'s",
        "é",
        "赢",
        "12",
        "!?",
        "да",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    token_ids, counts = tokenizer.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])]
    assert actual == [tokenizer.encoding.encode_ordinary(text) for text in texts]


def test_shards_are_packed_tightly_without_overlap_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(0).lognormal(6, 1.3, 3_000).astype(int) + 1
    sizes_df = make_df(
        spark,
        "doc_id long, text_hash long, size long",
        [(n, 0, s) for n, s in enumerate(sizes)],
    )
    packed = pack_sizes(sizes_df, pieces_per_shard=1_000).toArrow()
    assert rows(packed) == rows(
        pack_sizes(sizes_df.repartition(3), pieces_per_shard=1_000)
    )

    used = Counter()
    lengths = {}
    tokens_per_doc = Counter()
    columns = ["sequence_id", "offset", "n_tokens", "sequence_length", "doc_id"]
    for sequence_id, offset, count, length, doc_id in rows(packed, *columns):
        assert (
            offset == used[sequence_id]
            and lengths.setdefault(sequence_id, length) == length
        )
        used[sequence_id] += count
        tokens_per_doc[doc_id] += count
    assert tokens_per_doc == dict(enumerate(sizes))
    assert lengths == {
        n: min(size for size in SEQUENCE_COSTS if size >= used[n]) for n in used
    }
    assert sizes.sum() > 0.99 * sum(lengths.values())


def test_edge_case_rows_round_trip_through_packed_sequences(
    odd_docs, no_docs, tokenizer
):
    packed_df = pack_documents(odd_docs, tokenizer)
    sequences = dict(
        build_token_sequences(odd_docs, packed_df, tokenizer)
        .select("sequence_id", "tokens")
        .collect()
    )
    tokens = defaultdict(list)
    for row in packed_df.orderBy("token_start").collect():
        chunk = sequences[row.sequence_id][row.offset : row.offset + row.n_tokens]
        tokens[row.doc_id, row.text_hash, row.copy] += chunk
    assert all(ids[-1] == tokenizer.end_id for ids in tokens.values())
    decoded = Counter(
        (key[0], tokenizer.encoding.decode(ids[:-1])) for key, ids in tokens.items()
    )
    assert decoded == Counter((row[0], row[1] or "") for row in EDGE_CASE_ROWS)
    assert pack_documents(no_docs, tokenizer).isEmpty()
