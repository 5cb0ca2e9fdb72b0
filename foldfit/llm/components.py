"""Connected components of an edge list with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from foldfit.sources.folders import Store, materialize

_NUM_SALTS = 4096


def connected_components(edge_list: DataFrame, store: Store = materialize) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edge_list`` has two id columns in either order and may contain duplicates. Each iteration
    points every node at its smallest parent or grandparent and connects the two if they differ,
    halving path lengths until only stars remain. Iterations pre-aggregate before shuffling and salt
    their joins to avoid skew, so a high-degree node's edges never all end up in one task.
    """
    id_cols = edge_list.columns
    directed = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    edges = store(directed.where(col("node") != col("parent")).distinct())
    while True:
        min_parents = store(edges.groupBy("node").agg(F.min("parent").alias("parent")))
        joined = _with_min_parents(edges, min_parents)
        candidates = col("own"), coalesce("above", "parent")
        root = least(*candidates)
        reparented = joined.select(
            explode(array("node", greatest(*candidates))).alias("node"),
            root.alias("root"),
            (root != col("parent")).alias("moved"),
        )
        edges = store(
            reparented.where(col("node") != col("root"))
            .groupBy("node", col("root").alias("parent"))
            .agg(F.max("moved").alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return edges.select("node", col("parent").alias("root"))


def _with_min_parents(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Add the smallest parent of each edge's node (``own``) and of its parent (``above``).

    A node's lookup row is replicated only for the salts that occur on its edges.
    """
    salt = pmod(xxhash64("node", "parent"), lit(_NUM_SALTS)).alias("salt")
    joined = salted = edges.select("node", "parent", salt)
    for join_key, output_col in (("node", "own"), ("parent", "above")):
        lookup = (
            salted.select(join_key, "salt")
            .distinct()
            .join(min_parents.toDF(join_key, output_col), join_key)
        )
        joined = joined.join(lookup, [join_key, "salt"], "left")
    return joined


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to at most one per id, preserving connectivity."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids != ids[roots]
    return ids[is_non_root], ids[roots[is_non_root]]
