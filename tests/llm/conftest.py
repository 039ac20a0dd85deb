"""Helpers for the corpus operator tests. Executors must find the library too."""

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from (doc_id, text[, source, lang]) rows, with a column that operators must ignore."""

    def make(rows):
        rows = [(*row, *[None] * (4 - len(row)), 1) for row in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size int")

    return make
