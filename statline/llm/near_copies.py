"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Two texts are connected by an edge if they share a band and their exact probability Jaccard
similarity meets the threshold. Clusters are the connected components of this graph. Buckets are
never exploded into all their pairs, and never truncated:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with one pivot, the most central node in its buckets. This resolves most
   duplicate groups, regardless of size, with one comparison per node.
3. In buckets that still contain several groups, nodes outside the largest group are compared with
   all others, in tiles of bounded size. Candidates are screened by signature, and only the texts
   that pass are fetched, once per tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from statline.llm.chunks import map_text_chunks
from statline.llm.columns import document_key, join_decisions, sanitize_text
from statline.llm.near_copy_checks import (
    SimilarityConfig,
    screen_candidates,
    verify_candidates,
)
from statline.llm.probminhash import Shingles
from statline.operators.graphs import connected_components
from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize

DEFAULT_SIMILARITY = SimilarityConfig()

# Approximate number of shingles per block of texts; a task processes one or two blocks at a time.
SHINGLES_PER_BLOCK = 400_000

# Shorter texts count as this many shingles, which bounds the number of texts in a block.
_MIN_LOAD = 400


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each input row's `doc_id`, with the minimum id in its cluster as `class_id`.

    Matching ignores case and whitespace. Texts shorter than a shingle match only exact duplicates,
    so all null and empty texts form one cluster. Rows that share an id are clustered by their own
    texts, and `class_id` is null only if the cluster has no non-null id. Other columns are ignored.
    """
    clusters = _with_canonical_keys(docs, config, block_shingles)
    return clusters.select("key.doc_id", col("keeper.doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the minimum `doc_id`, with all its columns."""
    clusters = _with_canonical_keys(docs, config, SHINGLES_PER_BLOCK)
    duplicate_keys = (
        clusters.groupBy("key", (col("key") == col("keeper")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    duplicate_keys = materialize(duplicate_keys.drop("count"))
    unique_docs = join_decisions(docs, _key(), duplicate_keys, "left_anti").select(
        "doc.*"
    )
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    repeated_docs = join_decisions(docs, _key(), duplicate_keys.filter("stays"))
    deduplicated = repeated_docs.groupBy("key").agg(
        min_by("doc", xxhash64(to_json("doc"))).alias("doc")
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def _key() -> Column:
    return document_key(sanitize_text())


def _min_key() -> Column:
    """Aggregate to the key with the minimum `doc_id`, ordering nulls last."""
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]


def _with_canonical_keys(
    docs: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's `key`, with the minimum key in its cluster as `keeper`."""
    signatures = materialize(_compute_signatures(docs, config))
    nodes = materialize(
        signatures.groupBy("key.content", "signature", "load")
        .agg(_min_key().alias("key"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_bucket_members(nodes, config))
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "key", "node"
    )
    texts = join_decisions(
        docs.select("doc_id", "text"), _key(), materialize(candidate_nodes)
    )
    texts = texts.select(
        "node", sanitize_text("doc.text").alias("text")
    ).dropDuplicates(["node"])
    texts = materialize(texts)

    def verify_cells(cells: DataFrame) -> DataFrame:
        texts_by_cell = skew_aware_join(cells, texts, ["node"]).groupBy("cell")
        edges = texts_by_cell.applyInArrow(
            lambda cell: verify_candidates(cell, config), "src long, dst long"
        )
        return materialize(edges)

    pivot_edges = verify_cells(_build_pivot_cells(members, block_shingles))
    tiles = skew_aware_join(
        _build_unresolved_tiles(members, pivot_edges, block_shingles),
        nodes.select("node", "signature"),
        ["node"],
    )
    schema = tiles.select("cell", "node", "label").schema.add(
        "partners", ArrayType(LongType())
    )
    screened = tiles.groupBy("cell").applyInArrow(
        lambda tile: screen_candidates(tile, config), schema
    )
    tile_edges = verify_cells(screened)

    components = connected_components(pivot_edges.union(tile_edges))
    clustered = nodes.join(components, "node", "left").select(
        _node_key().alias("identity"),
        "key",
        coalesce("component", "node").alias("component"),
    )
    canonical_keys = clustered.groupBy("component").agg(_min_key().alias("keeper"))
    canonical_by_node = skew_aware_join(
        clustered, canonical_keys, ["component"]
    ).select("identity", "keeper")
    return skew_aware_join(
        signatures.select("key", _node_key().alias("identity")),
        canonical_by_node,
        ["identity"],
    )


def _node_key() -> Column:
    return struct("key.content", xxhash64("signature").alias("signature"), "load")


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_chunk(texts: pa.Array) -> dict:
        shingles = Shingles.of(texts, config.shingle_words)
        signatures = pa.array(
            map(bytes, shingles.signatures(config.slots)), pa.binary()
        )
        return {"signature": signatures, "load": np.maximum(shingles.counts, _MIN_LOAD)}

    keyed = docs.select(_key().alias("key"), "text")
    return map_text_chunks(
        keyed, hash_chunk, "signature binary, load int", chunk_bytes=1 << 19
    )


def _bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a row per node and band with the bucket's size and load, skipping singletons."""
    band_bytes = 2 * config.band_slots
    bucket_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    ]
    banded = nodes.select(
        "node", "load", posexplode(array(*bucket_hashes)).alias("band", "bucket")
    )
    sizes = banded.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("load").alias("total")
    )
    return skew_aware_join(banded, sizes.filter("size > 1"), ["bucket"])


def _build_pivot_cells(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build cells of a pivot and a block of its assigned nodes, with the pivot in `partners`."""
    # The node with the most band collisions is the most likely original of a duplicate group.
    centrality = F.sum("size").over(Window.partitionBy("node"))
    pivots = (
        members.select("bucket", "node", centrality.alias("centrality"))
        .groupBy("bucket")
        .agg(F.max(struct("centrality", col("node").alias("pivot"))).alias("best"))
    )
    assignments = (
        skew_aware_join(members, pivots, ["bucket"])
        .groupBy("node")
        .agg(F.max(struct("best", "total")).alias("choice"))
        .select("node", "choice.best.pivot", "choice.total")
        .filter("node != pivot")
    )
    block = pmod(xxhash64("node"), ceil(col("total") / block_shingles))
    cell_members = assignments.select(
        struct("pivot", block.alias("block")).alias("cell"),
        explode(array("node", "pivot")).alias("node"),
    )
    return cell_members.distinct().withColumns(
        {"label": col("node"), "partners": array("cell.pivot")}
    )


def _build_unresolved_tiles(
    members: DataFrame, pivot_edges: DataFrame, block_shingles: int
) -> DataFrame:
    """Split buckets that still have several labels into tiles, with a row per member and tile."""
    pivots = pivot_edges.select(col("src").alias("node"), "dst")
    labelled = members.join(pivots, "node", "left").withColumn(
        "label", coalesce("dst", "node")
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(F.max(struct("load", "label")).alias("main"), count("*").alias("labels"))
        .filter("labels > 1")
    )

    # The first blocks hold the minority labels and are paired with every block; main-label blocks
    # are paired only with those. A bucket that fits in one block is not split.
    is_split = col("total") > block_shingles
    main_load = when(is_split, col("main.load")).otherwise(0)
    n_minor_blocks = ceil((col("total") - main_load) / block_shingles)
    n_main_blocks = ceil(main_load / block_shingles)
    is_main = is_split & (col("label") == col("main.label"))
    node_hash = xxhash64("node")
    block = when(is_main, n_minor_blocks + pmod(node_hash, n_main_blocks)).otherwise(
        pmod(node_hash, n_minor_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_main, n_minor_blocks).otherwise(n_minor_blocks + n_main_blocks) - 1,
    )
    replicated = skew_aware_join(labelled, unresolved_buckets, ["bucket"]).select(
        "bucket",
        "band",
        "node",
        "label",
        block.alias("block"),
        explode(paired_blocks).alias("met"),
    )
    low = least("block", "met").alias("low")
    high = greatest("block", "met").alias("high")
    return replicated.select(
        struct("bucket", low, high).alias("cell"), "band", "node", "label", "block"
    )
