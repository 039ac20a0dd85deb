"""Build artifacts (manifest, catalog, run results) parsed into tables.

Each artifact is one JSON text per build run. They are parsed with declared
schemas; maps keyed by unique id become rows with `explode`, so every run
is processed by the executors and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
_NODE = T.StructType([
    T.StructField("package_name", S), T.StructField("resource_type", S), T.StructField("name", S),
    T.StructField("path", S), T.StructField("original_file_path", S), T.StructField("description", S),
    T.StructField("columns", T.MapType(S, T.StructType([T.StructField("name", S), T.StructField("description", S)]))),
    T.StructField("depends_on", T.StructType([T.StructField("nodes", T.ArrayType(S))])),
    T.StructField("relation_name", S),
    T.StructField("config", T.StructType([
        T.StructField("materialized", S), T.StructField("enabled", T.BooleanType()),
        T.StructField("contract", T.StructType([T.StructField("enforced", T.BooleanType())])),
        T.StructField("meta", T.StructType([T.StructField("owner", S), T.StructField("maturity", S)])),
    ])),
    T.StructField("contract", T.StructType([T.StructField("enforced", T.BooleanType())])),
    T.StructField("owner", S), T.StructField("maturity", S),
])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("metadata", T.StructType([T.StructField("project_name", S), T.StructField("dbt_version", S)])),
    T.StructField("nodes", T.MapType(S, _NODE)),
    T.StructField("sources", T.MapType(S, _NODE)),
    T.StructField("exposures", T.MapType(S, _NODE)),
])
_ENTRY = T.StructType([
    T.StructField("metadata", T.StructType([T.StructField("schema", S), T.StructField("name", S)])),
    T.StructField("columns", T.MapType(S, T.StructType([
        T.StructField("name", S), T.StructField("type", S), T.StructField("index", T.IntegerType()),
    ]))),
])
CATALOG_SCHEMA = T.StructType([
    T.StructField("nodes", T.MapType(S, _ENTRY)), T.StructField("sources", T.MapType(S, _ENTRY)),
])
RESULTS_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("unique_id", S), T.StructField("status", S),
    ]))),
])


def manifests(raw: DataFrame) -> DataFrame:
    """(run_id, project_name, dbt_version, m) with the parsed manifest."""
    parsed = raw.select("run_id", F.from_json("body", MANIFEST_SCHEMA).alias("m"))
    return parsed.select(
        "run_id", F.col("m.metadata.project_name").alias("project_name"),
        F.col("m.metadata.dbt_version").alias("dbt_version"), "m",
    )


def inventory_nodes(raw_manifests: DataFrame) -> DataFrame:
    """The project's own sources, models, seeds and exposures of every run, one row each.

    Columns: run_id, unique_id, resource_type, node (the parsed node).
    """
    m = manifests(raw_manifests)
    kinds = [
        ("sources", F.lit("source")),
        ("nodes", F.col("node.resource_type")),
        ("exposures", F.lit("exposure")),
    ]
    frames = []
    for field, kind in kinds:
        exploded = m.select("run_id", "project_name", F.explode(f"m.{field}").alias("unique_id", "node"))
        frames.append(exploded.select("run_id", "project_name", "unique_id", kind.alias("resource_type"), "node"))
    nodes = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return nodes.where(
        (F.col("node.package_name") == F.col("project_name"))
        & F.col("resource_type").isin("source", "model", "seed", "exposure")
    ).drop("project_name")


def test_nodes(raw_manifests: DataFrame) -> DataFrame:
    """(run_id, test_id, test_name, node_id) for each dependency of each project test."""
    m = manifests(raw_manifests)
    tests = m.select("run_id", "project_name", F.explode("m.nodes").alias("test_id", "node")).where(
        (F.col("node.resource_type") == "test") & (F.col("node.package_name") == F.col("project_name"))
    )
    return tests.select(
        "run_id", "test_id", F.coalesce("node.name", "test_id").alias("test_name"),
        F.explode(F.coalesce("node.depends_on.nodes", F.array().cast("array<string>"))).alias("node_id"),
    )


def result_statuses(raw_results: DataFrame) -> DataFrame:
    """(run_id, unique_id, status): one status per id, the last listed winning."""
    parsed = raw_results.select("run_id", F.from_json("body", RESULTS_SCHEMA).alias("r"))
    listed = parsed.select("run_id", F.posexplode("r.results").alias("pos", "result")).where(
        F.col("result.unique_id").isNotNull()
    )
    return listed.groupBy("run_id", F.col("result.unique_id").alias("unique_id")).agg(
        F.max_by("result.status", "pos").alias("status"),
    )


def catalog_entries(raw_catalogs: DataFrame) -> DataFrame:
    """(run_id, unique_id, entry): catalog entry per id, node entries before source entries."""
    parsed = raw_catalogs.select("run_id", F.from_json("body", CATALOG_SCHEMA).alias("c"))
    nodes = parsed.select("run_id", F.lit(0).alias("rank"), F.explode("c.nodes").alias("unique_id", "entry"))
    sources = parsed.select("run_id", F.lit(1).alias("rank"), F.explode("c.sources").alias("unique_id", "entry"))
    return nodes.unionByName(sources).groupBy("run_id", "unique_id").agg(
        F.min_by("entry", "rank").alias("entry"),
    )
