"""Build-artifact tables on small made-up manifests, catalogs and run results."""

from __future__ import annotations

import datetime as dt
import json

from eventmarts.metadata import explorer as X

# Made-up build artifacts for the test.
MANIFEST = {
    "metadata": {"project_name": "proj"},
    "sources": {"source.proj.raw.events": {"package_name": "proj", "resource_type": "source", "name": "events",
                                           "path": "models/_sources.yml", "original_file_path": "models/_sources.yml"}},
    "nodes": {
        "model.proj.stg": {"package_name": "proj", "resource_type": "model", "name": "stg", "path": "staging/stg.sql",
                           "depends_on": {"nodes": ["source.proj.raw.events", "source.proj.raw.missing"]},
                           "config": {"materialized": "view", "meta": {"owner": "desk"}}},
        "model.proj.fct": {"package_name": "proj", "resource_type": "model", "name": "fct", "path": "marts/fct.sql",
                           "columns": {"a": {"name": "a", "description": "A."}},
                           "depends_on": {"nodes": ["model.proj.stg", "model.proj.stg"]},
                           "relation_name": "db.marts.fct",
                           "config": {"materialized": "table", "enabled": True, "contract": {"enforced": True}}},
        "model.other.x": {"package_name": "other", "resource_type": "model", "name": "x", "path": "x.sql"},
        "seed.proj.codes": {"package_name": "proj", "resource_type": "seed", "name": "codes", "path": "codes.csv"},
        "test.proj.t1": {"package_name": "proj", "resource_type": "test", "name": "t1",
                         "depends_on": {"nodes": ["model.proj.fct", "model.other.x"]}},
    },
    "exposures": {"exposure.proj.site": {"package_name": "proj", "name": "site", "path": "marts/_exp.yml",
                                         "owner": {"name": "Desk"}, "maturity": "high",
                                         "depends_on": {"nodes": ["model.proj.fct"]}}},
}
CATALOG = {
    "nodes": {"model.proj.fct": {"metadata": {"schema": "marts", "name": "fct"},
                                 "columns": {"b": {"name": "b", "type": "int", "index": 2},
                                             "a": {"name": "a", "type": "varchar", "index": 1},
                                             "c": {"name": "c", "type": "double", "index": 3}}}},
    "sources": {"source.proj.raw.events": {"metadata": {"schema": "raw", "name": "events"},
                                           "columns": {"id": {"name": "id", "type": "varchar", "index": 1}}}},
}
RESULTS = {"results": [{"unique_id": "model.proj.fct", "status": "error"},
                       {"unique_id": "model.proj.fct", "status": "success"},
                       {"unique_id": "test.proj.t1", "status": "pass"},
                       {"unique_id": "model.proj.stg", "status": "success"}]}


def artifacts(spark):
    when = dt.datetime(2026, 1, 1)
    schema = "run_id bigint, generated_at timestamp_ntz, body string"
    manifests = spark.createDataFrame([(1, when, json.dumps(MANIFEST)), (2, when, json.dumps(MANIFEST))], schema)
    catalogs = spark.createDataFrame([(1, when, json.dumps(CATALOG))], schema)
    results = spark.createDataFrame([(1, when, json.dumps(RESULTS))], schema)
    return manifests, catalogs, results


def test_inventory_and_columns(spark):
    manifests, catalogs, results = artifacts(spark)
    inventory = {r.unique_id: r for r in X.node_inventory(manifests, catalogs, results).where("run_id = 1").collect()}
    assert set(inventory) == {"source.proj.raw.events", "model.proj.stg", "model.proj.fct", "seed.proj.codes",
                              "exposure.proj.site"}
    fct = inventory["model.proj.fct"]
    assert (fct.layer, fct.relation, fct.build_status, fct.contract_enforced) == ("marts", "marts.fct", "success",
                                                                                  True)
    assert inventory["model.proj.stg"].owner == "desk" and inventory["model.proj.stg"].relation is None
    assert inventory["exposure.proj.site"].maturity == "high"
    columns = [(r.column_name, r.position, r.description, r.undocumented_mart)
               for r in X.column_catalog(manifests, catalogs).where("unique_id = 'model.proj.fct'")
               .orderBy("position").collect()]
    assert columns == [("a", 1, "A.", False), ("b", 2, "", True), ("c", 3, "", True)]


def test_edges_tests_summary_and_export(spark, scratch):
    manifests, catalogs, results = artifacts(spark)
    edges = sorted((r.upstream_id, r.downstream_id) for r in X.lineage_edges(manifests).where("run_id = 1").collect())
    assert edges == [("model.proj.fct", "exposure.proj.site"), ("model.proj.stg", "model.proj.fct"),
                     ("model.proj.stg", "model.proj.fct"), ("source.proj.raw.events", "model.proj.stg")]
    outcomes = {(r.run_id, r.node_id, r.status) for r in X.node_test_outcomes(manifests, results).collect()}
    assert outcomes == {(1, "model.proj.fct", "pass"), (2, "model.proj.fct", "not_run")}
    summary = {r.run_id: r for r in X.run_summary(manifests, catalogs, results).collect()}
    one = summary[1]
    assert (one.model_count, one.source_count, one.seed_count, one.exposure_count, one.contracted_model_count) == (
        2, 1, 1, 1, 1)
    assert (one.column_count, one.documented_column_count, one.test_count, one.passing_test_count,
            one.successful_model_count) == (4, 1, 1, 1, 2)
    assert summary[2].test_count == 0
    runs = {r.run_id: r for r in X.export_project_explorer(manifests, catalogs, results, f"{scratch}/x").collect()}
    assert runs[1].status == "refused" and runs[1].undocumented == ["fct.b", "fct.c"]
    assert runs[2].status == "missing_artifacts" and runs[2].dbt_version == "unknown"
    gate = {r.run_id: (r.allowed, r.reason) for r in X.publish_gate_status(manifests, results, "model.proj.fct")
            .collect()}
    assert gate == {1: (True, None), 2: (True, None)}
