"""Project-explorer tables over an archive of build runs.

Every table is keyed by `run_id`, so many runs are processed at once and
the joins are equi-joins on (run_id, unique_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.metadata.artifacts import (
    catalog_entries,
    inventory_nodes,
    manifests,
    result_statuses,
    test_nodes,
)


def _blank_to_null(c):
    return F.when(c != "", c)


def node_inventory(raw_manifests: DataFrame, raw_catalogs: DataFrame, raw_results: DataFrame) -> DataFrame:
    """One row per run and project node with layer, relation, status, contract and ownership."""
    nodes = inventory_nodes(raw_manifests)
    statuses = result_statuses(raw_results)
    entries = catalog_entries(raw_catalogs)
    schema_name = F.col("entry.metadata.schema")
    table_name = F.col("entry.metadata.name")
    model_layer = F.coalesce(_blank_to_null(F.split(F.coalesce("node.path", F.lit("")), "/", 2)[0]), F.lit("model"))
    return (
        nodes.join(statuses, ["run_id", "unique_id"], "left")
        .join(entries, ["run_id", "unique_id"], "left")
        .select(
            "run_id", "unique_id", F.col("node.name").alias("name"), "resource_type",
            F.when(F.col("resource_type") == "model", model_layer).otherwise(F.col("resource_type")).alias("layer"),
            F.coalesce("node.original_file_path", F.lit("")).alias("path"),
            F.coalesce("node.description", F.lit("")).alias("description"),
            F.when(_blank_to_null(schema_name).isNotNull() & _blank_to_null(table_name).isNotNull(),
                   F.concat(schema_name, F.lit("."), table_name)).alias("relation"),
            F.col("status").alias("build_status"),
            F.when(F.col("resource_type").isin("model", "seed"), F.col("node.config.materialized"))
            .alias("materialization"),
            (F.coalesce("node.contract.enforced", F.lit(False))
             | F.coalesce("node.config.contract.enforced", F.lit(False))).alias("contract_enforced"),
            F.coalesce(_blank_to_null(F.col("node.owner")), F.col("node.config.meta.owner")).alias("owner"),
            F.coalesce(_blank_to_null(F.col("node.maturity")), F.col("node.config.meta.maturity")).alias("maturity"),
        )
        .orderBy("run_id", "layer", "name")
    )


def column_catalog(raw_manifests: DataFrame, raw_catalogs: DataFrame) -> DataFrame:
    """One row per run, project node and catalog column, with its manifest description."""
    nodes = inventory_nodes(raw_manifests)
    entries = catalog_entries(raw_catalogs)
    model_layer = F.coalesce(_blank_to_null(F.split(F.coalesce("node.path", F.lit("")), "/", 2)[0]), F.lit("model"))
    columns = nodes.join(entries, ["run_id", "unique_id"]).select(
        "run_id", "unique_id", "resource_type", "node",
        F.when(F.col("resource_type") == "model", model_layer).otherwise(F.col("resource_type")).alias("layer"),
        F.explode("entry.columns").alias("key", "column"),
    )
    by_index = Window.partitionBy("run_id", "unique_id").orderBy(F.coalesce("column.index", F.lit(0)), "key")
    description = F.coalesce(
        F.try_element_at(F.col("node.columns"), F.col("column.name")).getField("description"), F.lit(""),
    )
    return columns.select(
        "run_id", "unique_id", F.col("column.name").alias("column_name"),
        F.row_number().over(by_index).cast("int").alias("position"),
        F.col("column.type").alias("data_type"),
        description.alias("description"),
        ((F.col("resource_type") == "model") & (F.col("layer") == "marts") & (description == ""))
        .alias("undocumented_mart"),
    )


def lineage_edges(raw_manifests: DataFrame) -> DataFrame:
    """Direct (upstream_id, downstream_id) edges between a run's project nodes."""
    nodes = inventory_nodes(raw_manifests)
    known = nodes.select("run_id", F.col("unique_id").alias("upstream_id"))
    edges = nodes.where(F.col("resource_type") != "source").select(
        "run_id",
        F.explode(F.coalesce("node.depends_on.nodes", F.array().cast("array<string>"))).alias("upstream_id"),
        F.col("unique_id").alias("downstream_id"),
    )
    return edges.join(known, ["run_id", "upstream_id"], "left_semi")


def node_test_outcomes(raw_manifests: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Each run's tests attached to the project nodes they depend on, with outcome."""
    nodes = inventory_nodes(raw_manifests).select("run_id", F.col("unique_id").alias("node_id"))
    statuses = result_statuses(raw_results).select("run_id", F.col("unique_id").alias("test_id"), "status")
    return (
        test_nodes(raw_manifests).join(nodes, ["run_id", "node_id"], "left_semi")
        .join(statuses, ["run_id", "test_id"], "left")
        .select("run_id", "node_id", "test_id", "test_name", F.coalesce("status", F.lit("not_run")).alias("status"))
    )


def run_summary(raw_manifests: DataFrame, raw_catalogs: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Ten counts per manifest run."""
    inventory = node_inventory(raw_manifests, raw_catalogs, raw_results)
    node_counts = inventory.groupBy("run_id").agg(
        F.count_if(F.col("resource_type") == "model").alias("model_count"),
        F.count_if(F.col("resource_type") == "source").alias("source_count"),
        F.count_if(F.col("resource_type") == "seed").alias("seed_count"),
        F.count_if(F.col("resource_type") == "exposure").alias("exposure_count"),
        F.count_if((F.col("resource_type") == "model") & F.col("contract_enforced")).alias("contracted_model_count"),
    )
    column_counts = column_catalog(raw_manifests, raw_catalogs).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count_if(F.col("description") != "").alias("documented_column_count"),
    )
    result_counts = result_statuses(raw_results).groupBy("run_id").agg(
        F.count_if(F.col("unique_id").startswith("test.")).alias("test_count"),
        F.count_if(F.col("unique_id").startswith("test.") & (F.col("status") == "pass")).alias("passing_test_count"),
        F.count_if(F.col("unique_id").startswith("model.") & (F.col("status") == "success"))
        .alias("successful_model_count"),
    )
    runs = raw_manifests.select("run_id")
    counts = [
        "model_count", "source_count", "seed_count", "exposure_count", "contracted_model_count", "column_count",
        "documented_column_count", "test_count", "passing_test_count", "successful_model_count",
    ]
    joined = runs.join(node_counts, "run_id", "left").join(column_counts, "run_id", "left").join(
        result_counts, "run_id", "left")
    return joined.select("run_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def publish_gate_status(raw_manifests: DataFrame, raw_results: DataFrame,
                        model_id: str = config.PUBLISHED_MODEL_ID) -> DataFrame:
    """Whether each run may publish the fact: present, enabled, with a relation, built successfully."""
    m = manifests(raw_manifests).select("run_id", F.try_element_at("m.nodes", F.lit(model_id)).alias("node"))
    has_results = raw_results.select("run_id", F.lit(True).alias("has_results"))
    status = result_statuses(raw_results).where(F.col("unique_id") == model_id).select("run_id", "status")
    joined = m.join(has_results, "run_id", "left").join(status, "run_id", "left")
    missing = (
        F.col("node").isNull()
        | F.coalesce(~F.col("node.config.enabled"), F.lit(False))
        | (F.coalesce(F.col("node.relation_name"), F.lit("")) == "")
    )
    not_successful = F.col("has_results").isNotNull() & ~F.coalesce(F.col("status").isin("success", "pass"), F.lit(False))
    reason = F.when(missing, F.lit("missing")).when(not_successful, F.lit("not_successful"))
    return joined.select(
        "run_id", reason.isNull().alias("allowed"), reason.alias("reason"),
        F.col("node.relation_name").alias("relation_name"),
    )


def explorer_runs(raw_manifests: DataFrame, raw_catalogs: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Per manifest run: export status, project, counts and undocumented mart columns.

    status is 'missing_artifacts' without a catalog or results, else
    'refused' when any mart column lacks a description, else 'published'.
    """
    m = manifests(raw_manifests).select("run_id", "project_name", "dbt_version")
    has_catalog = raw_catalogs.select("run_id", F.lit(True).alias("has_catalog"))
    has_results = raw_results.select("run_id", F.lit(True).alias("has_results"))
    inventory = inventory_nodes(raw_manifests)
    names = inventory.select("run_id", "unique_id", F.col("node.name").alias("node_name"))
    undocumented = (
        column_catalog(raw_manifests, raw_catalogs).where("undocumented_mart")
        .join(names, ["run_id", "unique_id"])
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(F.concat_ws(".", "node_name", "column_name"))).alias("undocumented"))
    )
    node_count = inventory.groupBy("run_id").agg(F.count(F.lit(1)).alias("node_count"))
    edge_count = lineage_edges(raw_manifests).groupBy("run_id").agg(F.count(F.lit(1)).alias("edge_count"))
    test_count = node_test_outcomes(raw_manifests, raw_results).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("test_link_count"))
    joined = (
        m.join(has_catalog, "run_id", "left").join(has_results, "run_id", "left")
        .join(undocumented, "run_id", "left").join(node_count, "run_id", "left")
        .join(edge_count, "run_id", "left").join(test_count, "run_id", "left")
    )
    status = (
        F.when(F.col("has_catalog").isNull() | F.col("has_results").isNull(), F.lit("missing_artifacts"))
        .when(F.size(F.coalesce("undocumented", F.array().cast("array<string>"))) > 0, F.lit("refused"))
        .otherwise(F.lit("published"))
    )
    return joined.select(
        "run_id", status.alias("status"), "project_name",
        F.coalesce("dbt_version", F.lit("unknown")).alias("dbt_version"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("node_count", "edge_count", "test_link_count")],
        F.when(status == "refused", F.col("undocumented")).otherwise(F.array().cast("array<string>"))
        .alias("undocumented"),
    )


def explorer_documents(raw_manifests: DataFrame, raw_catalogs: DataFrame, raw_results: DataFrame,
                       runs: DataFrame) -> DataFrame:
    """(run_id, document): the compact explorer JSON of each published run.

    A document holds the run's inventory nodes ordered by layer and name,
    each with its columns, upstream and downstream ids and tests, and the
    run's summary counts. It is assembled per run from tables keyed by run.
    """
    published = runs.where(F.col("status") == "published").select("run_id", "project_name", "dbt_version")
    inventory = node_inventory(raw_manifests, raw_catalogs, raw_results).join(published.select("run_id"), "run_id",
                                                                               "left_semi")
    key = ["run_id", "unique_id"]
    columns = column_catalog(raw_manifests, raw_catalogs).groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(
        "position", F.col("column_name").alias("name"), "description", F.col("data_type").alias("dataType"),
    ))).alias("columns"))
    edges = lineage_edges(raw_manifests)
    upstream = edges.groupBy("run_id", F.col("downstream_id").alias("unique_id")).agg(
        F.collect_list("upstream_id").alias("upstream"))
    downstream = edges.groupBy("run_id", F.col("upstream_id").alias("unique_id")).agg(
        F.collect_list("downstream_id").alias("downstream"))
    tests = node_test_outcomes(raw_manifests, raw_results).groupBy("run_id", F.col("node_id").alias("unique_id")).agg(
        F.collect_list(F.struct(F.col("test_name").alias("name"), "status")).alias("tests"))
    empty = F.array().cast("array<string>")
    nodes = (
        inventory.join(columns, key, "left").join(upstream, key, "left").join(downstream, key, "left")
        .join(tests, key, "left")
        .select("run_id", F.struct(
            "layer", "name",
            F.col("unique_id").alias("id"), F.col("resource_type").alias("resourceType"), "path", "description",
            "relation", F.coalesce(F.transform("columns", lambda c: c.dropFields("position")),
                                   F.array().cast("array<struct<name:string,description:string,dataType:string>>"))
            .alias("columns"),
            F.coalesce("upstream", empty).alias("upstream"), F.coalesce("downstream", empty).alias("downstream"),
            F.coalesce("tests", F.array().cast("array<struct<name:string,status:string>>")).alias("tests"),
            F.col("build_status").alias("buildStatus"), "materialization",
            F.col("contract_enforced").alias("contractEnforced"), "owner", "maturity",
        ).alias("node"))
        .groupBy("run_id").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    summary = run_summary(raw_manifests, raw_catalogs, raw_results)
    camel = {
        "model_count": "modelCount", "source_count": "sourceCount", "seed_count": "seedCount",
        "exposure_count": "exposureCount", "contracted_model_count": "contractedModelCount",
        "documented_column_count": "documentedColumnCount", "column_count": "columnCount",
        "test_count": "testCount", "passing_test_count": "passingTestCount",
        "successful_model_count": "successfulModelCount",
    }
    doc = F.struct(
        F.lit(config.SCHEMA_VERSION).alias("schemaVersion"),
        F.struct(F.col("project_name").alias("name"), F.col("dbt_version").alias("dbtVersion")).alias("project"),
        F.struct(*[F.col(k).alias(v) for k, v in camel.items()]).alias("summary"),
        F.coalesce("nodes", F.array()).alias("nodes"),
    )
    return (
        published.join(summary, "run_id").join(nodes, "run_id", "left")
        .select("run_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))
    )


def export_project_explorer(raw_manifests: DataFrame, raw_catalogs: DataFrame, raw_results: DataFrame,
                            folder: str) -> DataFrame:
    """Write one explorer document per published run under `folder`/run_id=<id>/ and return the run rows."""
    runs = explorer_runs(raw_manifests, raw_catalogs, raw_results)
    explorer_documents(raw_manifests, raw_catalogs, raw_results, runs).write.mode("error").partitionBy(
        "run_id").text(folder)
    return runs
