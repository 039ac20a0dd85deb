"""Project-explorer jobs over the archive of build artifacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmarts.metadata import explorer as X
from eventmarts.metadata.impact import failure_impact
from eventmarts.storage import new_run_folder, read_table


def _artifacts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "build_manifests"),
        read_table(spark, tables_dir, "build_catalogs"),
        read_table(spark, tables_dir, "build_results"),
    )


def node_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's project nodes with layer, relation, status, contract and ownership."""
    return X.node_inventory(*_artifacts(spark, tables_dir))


def column_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's catalog columns with manifest descriptions."""
    manifests, catalogs, _ = _artifacts(spark, tables_dir)
    return X.column_catalog(manifests, catalogs)


def lineage_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct edges between each run's project nodes."""
    return X.lineage_edges(read_table(spark, tables_dir, "build_manifests"))


def node_test_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's tests attached to the nodes they depend on."""
    manifests, _, results = _artifacts(spark, tables_dir)
    return X.node_test_outcomes(manifests, results)


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten counts per build run."""
    return X.run_summary(*_artifacts(spark, tables_dir))


def publish_gate_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each build run may publish the event fact."""
    manifests, _, results = _artifacts(spark, tables_dir)
    return X.publish_gate_status(manifests, results)


def export_project_explorer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the explorer document of every publishable run; one status row per run."""
    return X.export_project_explorer(*_artifacts(spark, tables_dir), new_run_folder(spark, "explorer"))


def failure_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All models and exposures downstream of each run's failed nodes and tests."""
    manifests, _, results = _artifacts(spark, tables_dir)
    return failure_impact(manifests, results)
