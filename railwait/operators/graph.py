"""Distributed connected components and shortest paths over edge tables.

Edges are partitioned into bounded-size blocks, and each task solves its block locally. Every
iteration is checkpointed to shared storage, so losing an executor costs part of one at most.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    first,
    flatten,
    inline,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from railwait.operators import graph_tasks
from railwait.operators.lookup import join_salted
from railwait.operators.ordering import top_rows_per_key
from railwait.operators.projection import union_all
from railwait.sources.scratch import create_scratch_folder, write_and_reload

EDGES_PER_TASK = 500_000

_PASSES_BEFORE_SHORTCUTS = 10


def _range_partition_edges(
    edges_df: DataFrame,
    num_edges: int,
    edges_per_task: int,
    *partition_cols: Column | str,
) -> DataFrame:
    """Range-partition edges with at least one partition per core.

    The edges of a high-degree node can span several partitions.
    """
    num_cores = edges_df.sparkSession.sparkContext.defaultParallelism
    return edges_df.repartitionByRange(
        max(num_cores, math.ceil(num_edges / edges_per_task)), *partition_cols
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected ``source``-``target`` edges with its ``component``.

    A component's ID is its smallest node. Each iteration contracts every block of edges with
    union-find, and roots that share a node form the edges of the next iteration. The number of
    iterations is logarithmic in path length.
    """
    scratch_dir = create_scratch_folder(edges_df.sparkSession, "components")
    edges_df, num_edges = write_and_reload(
        edges_df.select("source", "target"), f"{scratch_dir}/links"
    )
    label_dfs = []
    while num_edges or not label_dfs:
        observation = Observation()
        is_unmerged = col("root") != col("component")
        roots_df = _find_block_roots(edges_df, num_edges, edges_per_task)
        roots_df = roots_df.observe(observation, count_if(is_unmerged).alias("count"))
        roots_df, _ = write_and_reload(
            roots_df, f"{scratch_dir}/roots-{len(label_dfs)}"
        )
        label_dfs.append(roots_df.where("is_first").select("node", "component"))
        edges_df = (
            roots_df.where(is_unmerged)
            .select("root", "component")
            .distinct()
            .toDF("source", "target")
        )
        num_edges = num_edges and observation.get["count"]
    return reduce(_relabel_components, reversed(label_dfs))


def _find_block_roots(
    edges_df: DataFrame, num_edges: int, edges_per_task: int
) -> DataFrame:
    """Find each node's ``root`` per block, and its smallest root overall as ``component``."""
    node_type = edges_df.schema["source"].dataType.simpleString()
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    bidirectional_df = edges_df.select(
        inline(array(struct("source", "target"), reversed_edge))
    )
    blocks_df = _range_partition_edges(
        bidirectional_df, 2 * num_edges, edges_per_task, "source", "target"
    )
    roots_df = blocks_df.mapInArrow(
        graph_tasks.union_find, f"node {node_type}, root {node_type}"
    )
    node_window = Window.partitionBy("node").orderBy("root")
    return roots_df.withColumns(
        {
            "component": first("root").over(node_window),
            "is_first": row_number().over(node_window) == 1,
        }
    )


def _relabel_components(later: DataFrame, labels: DataFrame) -> DataFrame:
    """Update component labels with the merges found in later iterations."""
    merged_df = join_salted(
        labels, later.toDF("component", "merged"), ["component"], "node", "left"
    )
    return merged_df.select("node", coalesce("merged", "component").alias("component"))


def shortest_paths(
    edges_df: DataFrame,
    origins_df: DataFrame,
    locality: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Find the minimum ``cost``, then fewest ``hops``, from any origin to each reachable ``node``.

    ``edges_df`` has ``source``, ``target`` and a non-negative integer ``cost``; ``origins_df`` has
    ``node``. Edges with the same value in the ``locality`` column share a block where they fit.
    Each iteration runs Dijkstra's algorithm per block from the nodes that just improved. Searches
    that repeatedly cross block boundaries are accelerated with path-doubling shortcuts.
    """
    scratch_dir = create_scratch_folder(edges_df.sparkSession, "paths")
    edges_df, num_edges = write_and_reload(edges_df, f"{scratch_dir}/edges")
    salt = pmod(xxhash64("source", "target"), lit(num_edges // edges_per_task + 1))
    blocks_df = _range_partition_edges(
        edges_df, num_edges, edges_per_task, locality, salt
    )
    edges_df, _ = write_and_reload(
        blocks_df.withColumn("block", spark_partition_id()), f"{scratch_dir}/blocks"
    )

    # Per-node state: the blocks containing its outgoing edges, and its best path once reached.
    state_df = edges_df.select(
        col("source").alias("node"), array("block").alias("exits")
    ).distinct()
    candidates_df = origins_df.select(
        "node", lit(0).cast("bigint").alias("cost"), lit(0).alias("hops")
    )
    schema = f"node {edges_df.schema['source'].dataType.simpleString()}, cost bigint, hops int"
    for iteration, shortcuts_df in enumerate(
        _iter_shortcuts(edges_df, num_edges, scratch_dir)
    ):
        observation = Observation()
        nodes_df = _with_best_paths(state_df, candidates_df)
        nodes_df = nodes_df.observe(observation, count_if("improved").alias("nodes"))
        nodes_df, _ = write_and_reload(nodes_df, f"{scratch_dir}/best-{iteration}")
        reached_df = nodes_df.where("way IS NOT NULL").select(
            "node", "way.*", "exits", "improved"
        )
        if not observation.get["nodes"]:
            return reached_df.select("node", "cost", "hops")
        frontier_df = (
            reached_df.where("improved")
            .withColumn("exit", explode("exits"))
            .drop("exits")
        )
        cogrouped = frontier_df.groupBy("exit").cogroup(edges_df.groupBy("block"))
        state_df = nodes_df.drop("improved")
        candidates_df = cogrouped.applyInArrow(graph_tasks.dijkstra, schema)
        if shortcuts_df is not None:
            candidates_df = candidates_df.union(
                _extend_paths(reached_df, "node", shortcuts_df).select(
                    candidates_df.columns
                )
            )


def _with_best_paths(state_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    candidate_paths_df = candidates_df.select(
        "node", struct("cost", "hops").alias("offer")
    )
    null_path = lit(None).cast(candidate_paths_df.schema["offer"].dataType)
    current_best = F.min("way")
    best_candidate = F.min("offer")
    return (
        union_all([state_df, candidate_paths_df.withColumn("way", null_path)])
        .groupBy("node")
        .agg(
            flatten(collect_list("exits")).alias("exits"),
            least(current_best, best_candidate).alias("way"),
            coalesce(best_candidate < current_best, best_candidate.isNotNull()).alias(
                "improved"
            ),
        )
    )


def _iter_shortcuts(
    edges_df: DataFrame, num_edges: int, scratch_dir: str
) -> Iterator[DataFrame | None]:
    """Yield up to two shortcut paths per source node for each iteration.

    Yields None for the first iterations, since most searches converge without shortcuts.
    """
    yield from [None] * _PASSES_BEFORE_SHORTCUTS
    for sweep in count():
        paths_df = edges_df.select("source", "target", "cost", lit(1).alias("hops"))
        for level in range(max(1, num_edges.bit_length())):
            extended_df = _extend_paths(
                paths_df, "target", _keep_two_farthest_paths(paths_df)
            )
            paths_df, num_paths = write_and_reload(
                _keep_two_farthest_paths(extended_df),
                f"{scratch_dir}/shortcuts-{sweep}-{level}",
            )
            yield paths_df
            if not num_paths:
                break


def _keep_two_farthest_paths(paths_df: DataFrame) -> DataFrame:
    by_endpoints = paths_df.where(col("source") != col("target")).groupBy(
        "source", "target"
    )
    shortest_df = by_endpoints.agg(F.min(struct("cost", "hops")).alias("way"))
    farthest_df = top_rows_per_key(shortest_df, ["source"], [desc("way"), "target"], 2)
    return farthest_df.select("source", "target", "way.*")


def _extend_paths(
    paths_df: DataFrame, end_col: str, extensions_df: DataFrame
) -> DataFrame:
    """Extend each path with the extensions that start at its end node, summing cost and hops."""
    renamed_df = extensions_df.toDF(end_col, "next", "more_cost", "more_hops")
    totals = {name: col(name) + col(f"more_{name}") for name in ("cost", "hops")}
    joined_df = join_salted(paths_df, renamed_df, [end_col], paths_df.columns[0])
    return joined_df.withColumns({end_col: col("next"), **totals}).select(
        paths_df.columns
    )
