"""The historical confirmed baseline: one gzip CSV per data year plus provenance.

The baseline keeps the in-scope tornado rows of each data year's newest
archive file with their feed text unchanged. Its provenance records which
file each year came from and how many rows it kept.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import state_code
from eventmarts.sources.archive import data_year_of, newest_files, newest_revision_rows
from eventmarts.sources.feed_csv import CSV_OPTIONS, write_feed_csv
from eventmarts.storage import FileSystem

BASELINE_FILTER = f"event_type is {config.CONFIRMED_EVENT_TYPE}; state is one of {', '.join(config.SCOPE_STATES)}"
BASELINE_SOURCE = f"storm event details behind {config.CONFIRMED_SOURCE_URL}"


def compact_baseline(details: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """In-scope tornado rows of each data year's newest file, feed text unchanged, with data_year."""
    rows = newest_revision_rows(details).withColumn("data_year", data_year_of("file_name"))
    if first_year is not None:
        rows = rows.where(F.col("data_year") >= first_year)
    if last_year is not None:
        rows = rows.where(F.col("data_year") <= last_year)
    kept = rows.where(
        (F.col("event_type") == config.CONFIRMED_EVENT_TYPE) & state_code("state").isin(*config.SCOPE_STATES)
    )
    return kept.select(*config.FEED_COLUMNS, "data_year")


def baseline_provenance(details: DataFrame, baseline: DataFrame,
                        first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """(data_year, file_name, event_count) per data year with a newest file; 0 when none kept."""
    files = newest_files(details).where(F.col("data_year").isNotNull())
    if first_year is not None:
        files = files.where(F.col("data_year") >= first_year)
    if last_year is not None:
        files = files.where(F.col("data_year") <= last_year)
    counts = baseline.groupBy("data_year").agg(F.count(F.lit(1)).alias("event_count"))
    return (
        files.join(counts, "data_year", "left")
        .select("data_year", "file_name", F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"))
        .orderBy("data_year")
    )


def provenance_document(per_year: list, retrieved_at: str, previous: dict | None = None) -> dict:
    """The provenance JSON: source, index, retrieval time, filter, years, files and counts."""
    doc = dict(previous or {})
    years = {int(y): c for y, c in (doc.get("eventsByYear") or {}).items()}
    files = dict(zip(doc.get("years", []), doc.get("filenames", [])))
    for row in per_year:
        years[int(row["data_year"])] = int(row["event_count"])
        files[int(row["data_year"])] = row["file_name"]
    ordered = sorted(years)
    doc.update({
        "source": BASELINE_SOURCE,
        "sourceIndex": "https://www.ncei.noaa.gov/pub/data/swdi/stormevents/csvfiles/",
        "retrievedAt": retrieved_at,
        "filter": BASELINE_FILTER,
        "years": ordered,
        "filenames": [files[y] for y in ordered],
        "eventCount": sum(years.values()),
        "eventsByYear": {str(y): years[y] for y in ordered},
    })
    return doc


class BaselineError(ValueError):
    """The baseline cannot be built or extended as asked."""


def build_confirmed_baseline(details: DataFrame, folder: str, first_year: int = 1950, last_year: int = 2024,
                             retrieved_at: str = config.GENERATED_AT) -> DataFrame:
    """Write the baseline for [first_year, last_year] and its provenance; return per-year counts.

    Every year must have an archive file; otherwise nothing is written.
    """
    spark = details.sparkSession
    if first_year > last_year:
        raise BaselineError(f"first year {first_year} is after last year {last_year}")
    files = newest_files(details).where(F.col("data_year").between(first_year, last_year))
    present = {r["data_year"] for r in files.select("data_year").collect()}  # one row per year
    missing = [y for y in range(first_year, last_year + 1) if y not in present]
    if missing:
        raise BaselineError(f"no archive file for years {missing}")
    baseline = compact_baseline(details, first_year, last_year)
    write_feed_csv(baseline, f"{folder}/data", partition="data_year")
    stored = _read_years(spark, folder, None)
    per_year = baseline_provenance(details, stored, first_year, last_year)
    rows = per_year.collect()  # one row per year
    write_provenance(spark, folder, rows, retrieved_at)
    return spark.createDataFrame(rows, per_year.schema)


def read_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows of the years that the baseline's provenance lists, if it has one."""
    provenance = read_provenance(spark, folder)
    return _read_years(spark, folder, provenance["years"] if provenance else None)


def _read_years(spark: SparkSession, folder: str, years: Iterable[int] | None) -> DataFrame:
    """Stored rows (feed columns and data_year), empty text kept as written.

    The writer leaves a NULL field unquoted and writes empty text as a quoted
    "". Reading with a NULL marker that never occurs keeps the two apart:
    an unquoted empty field is NULL and a quoted one is empty text. Records
    end in '\n' as Spark writes them, so a '\r\n' inside a quoted value is
    kept rather than normalised.
    """
    rows = (
        spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0000").option("emptyValue", "")
        .option("lineSep", "\n")
        .csv(f"{folder}/data")
        .select(*[F.col(c).cast("string") for c in config.FEED_COLUMNS], F.col("data_year").cast("int"))
    )
    return rows if years is None else rows.where(F.col("data_year").isin(*years))


def read_provenance(spark: SparkSession, folder: str) -> dict | None:
    fs = FileSystem(spark, folder)
    names = [n for n in fs.list_names(f"{folder}/provenance") if n.startswith("provenance-")]
    if not names:
        return None
    latest = max(names, key=lambda n: int(n.split("-")[1]))
    return json.loads(fs.read_text(f"{folder}/provenance/{latest}"))


def _write_provenance(spark: SparkSession, folder: str, doc: dict, name: str) -> None:
    fs = FileSystem(spark, folder)
    fs.mkdirs(f"{folder}/provenance")
    fs.write_text(f"{folder}/provenance/{name}", json.dumps(doc, separators=(",", ":")))


def write_provenance(spark: SparkSession, folder: str, per_year: list,
                     retrieved_at: str = config.GENERATED_AT) -> None:
    """Write the provenance of a baseline as the first version in `folder`."""
    _write_provenance(spark, folder, provenance_document(per_year, retrieved_at), "provenance-0")


def append_disjoint_years(details: DataFrame, folder: str, first_year: int, last_year: int,
                          retrieved_at: str = config.GENERATED_AT) -> DataFrame:
    """Add data years to an existing baseline, refusing any overlap.

    The baseline and its provenance must exist and none of the new years may
    be in the provenance already; both are checked before anything is written.
    Readers take only years that the newest provenance lists, so its one small
    file makes the new years visible together with their counts. A run that
    stopped before it leaves folders nobody reads; the next run sets them aside.
    """
    spark = details.sparkSession
    previous = read_provenance(spark, folder)
    fs = FileSystem(spark, folder)
    if previous is None or not fs.exists(f"{folder}/data"):
        raise BaselineError(f"no baseline with provenance at {folder}")
    overlap = sorted(set(previous.get("years", [])) & set(range(first_year, last_year + 1)))
    if overlap:
        raise BaselineError(f"years already in the baseline: {overlap}")
    staging = f"{folder}/_staging-{first_year}-{last_year}-{uuid.uuid4().hex[:8]}"
    write_feed_csv(compact_baseline(details, first_year, last_year), staging, partition="data_year")
    for name in fs.list_names(staging):
        if name.startswith("data_year="):
            target = f"{folder}/data/{name}"
            if fs.exists(target):
                fs.mkdirs(f"{folder}/_unlisted")
                if not fs.rename(target, f"{folder}/_unlisted/{name}-{uuid.uuid4().hex[:8]}"):
                    raise BaselineError(f"cannot set aside what a stopped run left at {target}")
            if not fs.rename(f"{staging}/{name}", target):
                raise BaselineError(f"cannot move {name} into the baseline")
    stored = _read_years(spark, folder, range(first_year, last_year + 1))
    rows = baseline_provenance(details, stored, first_year, last_year).collect()  # one row per year
    version = len([n for n in fs.list_names(f"{folder}/provenance") if n.startswith("provenance-")])
    _write_provenance(spark, folder, provenance_document(rows, retrieved_at, previous), f"provenance-{version}")
    fs.delete_own(staging)
    return read_baseline(spark, folder)
