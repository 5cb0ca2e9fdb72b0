"""Group near-duplicate documents using SimHash and sharded BK-trees.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance r differ in at most r
bit blocks, so they share a shard for some combination of blocks. Each shard is indexed as BK-trees
of bounded size, the trees are joined to that shard's queries, and the resulting edges are merged
into connected components.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from foldfit.llm.batches import slice_batches, text_tables, to_utf8_bytes
from foldfit.llm.bk_trees import BKForest, build_trees
from foldfit.llm.components import connected_components, reduce_to_star_edges
from foldfit.llm.joins import KEY_TYPE, SMALL_BYTES, document_key, exclude_documents
from foldfit.operators.lookup import broadcast_if_small, join_lookup_table
from foldfit.sources.folders import Store, materialize
from foldfit.sources.tables import repartition_small_scan

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_VISITS_PER_BATCH = 1 << 21
_COLLISIONS_PER_SHARD = 64
_ENTRY_BYTES = 32
_TREE_SCHEMA = "shard long, cell long, tree long, nodes array<struct<doc_id: long, fingerprint: long>>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id`` for each row.

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the text's shingles.
    Words are split on ASCII whitespace and A-Z is lowercased; a text shorter than ``shingle_words``
    forms a single shingle. Fingerprints within Hamming distance ``max_distance`` share an edge, and
    ``component_id`` is the smallest ID in the connected component. ``tree_size`` bounds the work
    per task and does not affect the result.

    Texts are not truncated. Null and empty texts have fingerprint zero and match like any other.
    Duplicate rows get the same result; IDs are otherwise assumed to be unique. A row with a null ID
    adds no edges: it takes the component of rows with an identical fingerprint, or null if none.
    """
    with text_tables(docs.sparkSession) as store:
        fingerprints = store(_fingerprints(docs, shingle_words))
        groups = _with_components(fingerprints, max_distance, tree_size, store)
        return materialize(groups.select("key.doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest ID in each group from ``find_near_duplicate_groups``.

    Rows without a group are retained, and exact duplicates are kept once.
    """
    with text_tables(docs.sparkSession) as store:
        fingerprints = store(_fingerprints(docs, shingle_words))
        groups = _with_components(fingerprints, max_distance, tree_size, store)
        has_duplicate_keys = (
            not fingerprints.groupBy("key").count().where(col("count") > 1).isEmpty()
        )
        near_duplicates = groups.where(col("component_id").isNotNull()).where(
            ~col("component_id").eqNullSafe(col("key.doc_id"))
        )
        return exclude_documents(docs, near_duplicates, drop_repeats=has_duplicate_keys)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def build_shard_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    More blocks produce more masks with more bits each, which keeps shards small as the corpus grows.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("the distance must lie between 0 and 16 bits")
    target_bits = math.log2(max(n_fingerprints / _COLLISIONS_PER_SHARD, 1))
    n_matching_blocks = next(
        (n for n in (1, 2) if 64 * n / (n + max_distance) >= target_bits), 3
    )
    blocks = np.array_split(
        np.int64(1) << np.arange(64), n_matching_blocks + max_distance
    )
    block_combinations = map(np.concatenate, combinations(blocks, n_matching_blocks))
    return [int(np.bitwise_or.reduce(bits)) for bits in block_combinations]


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    tree_size: int,
    store: Store = materialize,
) -> DataFrame:
    """Return enough ``doc_id`` edges to connect all near duplicates among distinct fingerprints.

    Each tree's fingerprints also form a query block for its own cell and neighboring cells. Trees
    are broadcast to the query blocks if their measured size is small, and shuffled otherwise.
    """
    masks = build_shard_masks(distinct_fingerprints.count(), max_distance)
    shard_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    sharded = distinct_fingerprints.select(
        "fingerprint", "doc_id", explode(array(*shard_keys)).alias("shard")
    )
    tree_nodes = _group_into_trees(sharded, tree_size, store)
    trees = store(
        tree_nodes.mapInArrow(_build_tree_batches, f"{_TREE_SCHEMA}, slots array<long>")
    )

    cell = col("cell")
    candidate_cells = sequence(lit(0), cell)
    neighbor_cells = F.filter(
        candidate_cells, lambda other: bit_count(other.bitwiseXOR(cell)) <= max_distance
    )
    query_blocks = trees.select(
        "shard",
        struct("cell", "tree").alias("home"),
        col("nodes").alias("queries"),
        explode(neighbor_cells).alias("cell"),
    )
    tree_lookup = broadcast_if_small(
        trees, _ENTRY_BYTES * (size("slots") + 3), SMALL_BYTES
    )
    query_tree_pairs = query_blocks.repartition("shard", "cell").join(
        tree_lookup, ["shard", "cell"]
    )
    query_tree_pairs = query_tree_pairs.where(col("home") >= struct("cell", "tree"))
    # The edges representing a group depend on batch boundaries. Materialize them before any shuffle
    # so that a retried task cannot contribute partial output from different attempts.
    return store(
        query_tree_pairs.mapInArrow(
            partial(_search_tree_batches, radius=max_distance), "a long, b long"
        )
    )


def _group_into_trees(sharded: DataFrame, tree_size: int, store: Store) -> DataFrame:
    """Group each shard with more than one fingerprint into ``_TREE_SCHEMA`` rows.

    Oversized shards are split into cells by XOR-folding their fingerprints down to a few bits.
    Folding never increases Hamming distance, so each of n cells has only about log(n)^r neighbors.
    Cells that are still oversized are hash-partitioned into multiple trees.
    """

    def with_split_count(
        df: DataFrame, rows_to_count: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        split_counts = rows_to_count.groupBy(keys).agg(
            ceil(count("*") / tree_size).alias(output_col)
        )
        oversized = split_counts.where(col(output_col) > 1)
        return join_lookup_table(
            df, oversized, keys, _ENTRY_BYTES, SMALL_BYTES, store
        ).fillna(1, output_col)

    is_oversized = col("n_cells") > 1
    folded_fingerprint = expr(
        """aggregate(sequence(0, 63, bits), 0L, (fold, at) -> fold ^ (fingerprint >>> at))
        & ((1L << bits) - 1)"""
    )
    with_cells = (
        with_split_count(sharded, sharded, ["shard"], "n_cells")
        .withColumn("bits", ceil(log2("n_cells")).cast("int"))
        .withColumn("cell", when(is_oversized, folded_fingerprint).otherwise(0))
    )
    return (
        with_split_count(
            with_cells, with_cells.where(is_oversized), ["shard", "cell"], "n_trees"
        )
        .withColumn("tree", pmod(xxhash64("fingerprint"), "n_trees"))
        .groupBy("shard", "cell", "tree", "n_cells")
        .agg(sort_array(collect_list(struct("doc_id", "fingerprint"))).alias("nodes"))
        .where(is_oversized | (size("nodes") > 1))
        .drop("n_cells")
    )


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    texts = repartition_small_scan(
        docs.select(document_key().alias("key"), to_utf8_bytes("text").alias("text"))
    )
    return texts.mapInArrow(hash_texts, f"key {KEY_TYPE}, fingerprint long")


def _with_components(
    fingerprints: DataFrame, max_distance: int, tree_size: int, store: Store
) -> DataFrame:
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("key.doc_id").alias("doc_id"), count("*").alias("n_rows"))
        .where(col("doc_id").isNotNull())
    )
    roots = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints, max_distance, tree_size, store
        ),
        store,
    )
    component_lookup = (
        distinct_fingerprints.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        .where((col("n_rows") > 1) | col("root").isNotNull())
        .select("fingerprint", coalesce("root", "doc_id").alias("component_id"))
    )
    joined = join_lookup_table(
        fingerprints,
        component_lookup,
        ["fingerprint"],
        _ENTRY_BYTES,
        SMALL_BYTES,
        store,
    )
    return joined.withColumn("component_id", coalesce("component_id", "key.doc_id"))


def _unpack_nodes(nodes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_ids, fingerprints = (field.to_numpy() for field in nodes.flatten().flatten())
    offsets = nodes.offsets.to_numpy()
    return doc_ids, fingerprints, offsets - offsets[0]


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, fingerprints, offsets = _unpack_nodes(batch["nodes"])
        slots = pa.ListArray.from_arrays(offsets, build_trees(fingerprints, offsets))
        yield batch.append_column("slots", slots)


def _search_tree_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node_ids, fingerprints, offsets = _unpack_nodes(batch["nodes"])
        forest = BKForest(fingerprints, batch["slots"].flatten().to_numpy(), offsets)
        query_ids, queries, query_offsets = _unpack_nodes(batch["queries"])
        tree_indices = np.repeat(np.arange(len(batch)), np.diff(query_offsets))
        step = max(_VISITS_PER_BATCH // int(np.diff(offsets).max(initial=1)), 1)
        for start in range(0, len(queries), step):
            query_indices, node_indices = forest.search(
                queries[start : start + step],
                tree_indices[start : start + step],
                radius,
            )
            edges = reduce_to_star_edges(
                query_ids[start + query_indices], node_ids[node_indices]
            )
            yield pa.record_batch(list(edges), ["a", "b"])
