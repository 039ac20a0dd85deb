"""Which models and exposures of a build run depend on something that failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.metadata.artifacts import inventory_nodes, result_statuses
from eventmarts.metadata.explorer import lineage_edges, node_test_outcomes
from eventmarts.storage import checkpointed

SOUND_STATUSES = ("success", "pass")
FAILED_TESTS = ("fail", "error")


def faulty_nodes(raw_manifests: DataFrame, raw_results: DataFrame) -> DataFrame:
    """(run_id, unique_id) of the nodes that did not build or have a failed test."""
    built = inventory_nodes(raw_manifests).select("run_id", "unique_id").join(
        result_statuses(raw_results), ["run_id", "unique_id"]).where(~F.col("status").isin(*SOUND_STATUSES))
    tested = node_test_outcomes(raw_manifests, raw_results).where(F.col("status").isin(*FAILED_TESTS))
    return built.select("run_id", "unique_id").unionByName(
        tested.select("run_id", F.col("node_id").alias("unique_id"))).distinct()


def downstream(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """(run_id, cause, unique_id, distance) for every node that can be reached from a start, itself included.

    All runs advance together, one edge per step. A step keeps only pairs not
    seen before, so circles end, and the number of steps is the longest of the
    shortest paths. Each step is stored, so a lost executor repeats one step.
    """
    frontier = checkpointed(starts.select("run_id", F.col("unique_id").alias("cause"), "unique_id",
                                          F.lit(0).alias("distance")))
    reached = frontier
    while not frontier.isEmpty():
        following = frontier.join(edges, (frontier.run_id == edges.run_id) & (frontier.unique_id == edges.upstream_id)).select(
            frontier.run_id, "cause", F.col("downstream_id").alias("unique_id"), (F.col("distance") + 1).alias("distance"))
        frontier = checkpointed(following.distinct().join(reached, ["run_id", "cause", "unique_id"], "left_anti"))
        reached = reached.unionByName(frontier)
    return reached


def failure_impact(raw_manifests: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Every faulty node and all that lies downstream: its causes and the distance to the nearest of them."""
    edges = checkpointed(lineage_edges(raw_manifests).distinct())
    reached = downstream(faulty_nodes(raw_manifests, raw_results), edges)
    found = reached.groupBy("run_id", "unique_id").agg(
        F.min("distance").alias("distance"), F.sort_array(F.collect_set("cause")).alias("causes"))
    kinds = inventory_nodes(raw_manifests).select("run_id", "unique_id", "resource_type")
    return found.join(kinds, ["run_id", "unique_id"]).select("run_id", "unique_id", "resource_type", "distance", "causes")
