"""Iterative graph algorithms that run until convergence.

Each iteration is materialized in shared scratch storage, so query plans do not grow and losing an executor recomputes
at most one iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import lookup
from haulhouse.sources.scratch import checkpoint_df, scratch_space

# An iteration turns a hub into a star around its lowest-ranked neighbor, which the next iteration fully contracts if
# that node still ranks lowest. Long chains shrink faster under a new ranking, so the salt changes every few iterations.
_PASSES_PER_SALT = 4


def propagate_min_labels(
    seeds: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the minimum label, such as distance or arrival time, of each key reachable from the seeds (Bellman-Ford).

    ``expand`` maps labeled rows to the labeled rows one hop away. Each iteration expands only the labels that improved
    in the previous one, and the search stops when no label improves.
    """

    def with_new_flag(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*keys, *label_cols, F.lit(is_new).alias("is_new"))

    # False sorts first, so a candidate that ties with the current label does not count as new.
    min_label = F.min(F.struct(*label_cols, "is_new")).alias("least")
    candidates = with_new_flag(seeds, True)
    with scratch_space(seeds.sparkSession) as scratch:
        while True:
            best, metrics = scratch.write(
                candidates.groupBy(*keys).agg(min_label).select(*keys, "least.*"),
                improved=F.count_if("is_new"),
            )
            if not metrics["improved"]:
                return checkpoint_df(best.drop("is_new"))
            candidates = with_new_flag(best, False).unionByName(
                with_new_flag(expand(best.filter("is_new")), True)
            )


def _with_hash_rank(node_col: str, salt: int) -> Column:
    """Build a (rank, node) struct whose salted hash gives all tasks in an iteration the same random node order."""
    return F.struct(
        F.xxhash64(F.lit(salt), node_col).alias("rank"), F.col(node_col).alias("node")
    )


def _find_local_roots(edges: DataFrame, num_partitions: int, salt: int) -> DataFrame:
    """Partition the edges evenly and map each ``node`` to the ``root`` of its component within each partition.

    The root is the lowest-ranked node. A node's edges to lower-ranked nodes are contiguous, so every node merges with
    at least its lowest-ranked neighbor, and a constant fraction of the nodes stop being roots.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)

        # Index the partition's nodes in rank order.
        encoded = (
            pa.chunked_array(table["high"].chunks + table["low"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [table["high_rank"].to_numpy(), table["low_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        nodes = encoded.dictionary.take(rank_order)
        high, low = np.split(np.argsort(rank_order)[codes], 2)

        # Union-find: link each root to its lowest adjacent root and compress paths, until no edge spans two trees.
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            np.minimum.at(
                root,
                np.maximum(root[high], root[low]),
                np.minimum(root[high], root[low]),
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])

    endpoints = _with_hash_rank("a", salt), _with_hash_rank("b", salt)
    directed = (
        edges.select(
            F.greatest(*endpoints).alias("upper"), F.least(*endpoints).alias("lower")
        )
        .select("upper.*", "lower.*")
        .toDF("high_rank", "high", "low_rank", "low")
    )
    node_type = edges.schema["a"].dataType.simpleString()
    partitioned = directed.repartitionByRange(num_partitions, "high_rank", "low_rank")
    return partitioned.mapInArrow(find_roots, f"node {node_type}, root {node_type}")


def _get_num_partitions(edge_count: int, edges_per_task: int, num_cores: int) -> int:
    """Return a partition count for ``edges_per_task``, shrinking partitions down to a tenth of it to use idle cores."""
    min_partitions = edge_count / edges_per_task
    return ceil(max(min_partitions, min(10 * min_partitions, num_cores)))


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to a representative of its ``component``, ignoring self-loops.

    Each iteration contracts about ``edges_per_task`` edges per task, regardless of degree skew. It then replaces every
    node with its lowest-ranked root and passes the smaller graph to the next iteration. The number of iterations is
    logarithmic in the graph's size and does not depend on its diameter (randomized contraction: Bögeholz, Brand and
    Todor, 2020).
    """
    spark = edges.sparkSession
    levels = []
    with scratch_space(spark) as scratch:
        while True:
            edges, metrics = scratch.write(
                edges.filter(F.col("a") != F.col("b")).distinct(), edges=F.count("*")
            )
            if not metrics["edges"]:
                break
            salt = len(levels) // _PASSES_PER_SALT
            num_partitions = _get_num_partitions(
                metrics["edges"], edges_per_task, spark.sparkContext.defaultParallelism
            )
            roots = scratch.write(_find_local_roots(edges, num_partitions, salt)).rows
            min_roots = roots.groupBy("node").agg(
                F.min(_with_hash_rank("root", salt))["node"].alias("component")
            )
            levels.append(scratch.write(min_roots).rows)
            edges = lookup(roots, levels[-1].toDF("node", "a"), "node")
            edges = lookup(edges, levels[-1].toDF("root", "b"), "root").select("a", "b")

        # Each level's components are the next level's nodes, so propagate the final labels from last level to first.
        components = levels.pop() if levels else edges.toDF("node", "component")
        for level in reversed(levels):
            merged = lookup(
                level, components.toDF("component", "merged_into"), "component", "left"
            )
            components = merged.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        return checkpoint_df(components)
