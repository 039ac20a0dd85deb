"""Confirmed-feed CSV files: read by header name, write with a header.

Readers bind columns by the header of each file, not by position: files
are grouped by header, each group is read with its own header, fields are
picked by upper-case name and else lower-case name, and the groups are
combined by name. Quoted fields may hold commas, quotes and line breaks.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import config

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "encoding": "UTF-8"}


def feed_headers(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of each header, with names as written: those that differ only by case stay apart.

    One job reads all headers. Each file is a task of its own, which stops after
    the first line that is not blank, however large the file is. A header may not
    span lines. Files without a header are left out.
    """
    def first_line(batches):
        for batch in batches:
            if batch.column("start")[0].as_py():  # a later part of a large plain file
                return
            for i, line in enumerate(batch.column("value")):
                if line.as_py().strip():
                    yield batch.slice(i, 1)
                    return

    probe = spark.newSession()  # its settings put every file into its own partition
    for name in ("openCostInBytes", "maxPartitionBytes"):
        probe.conf.set(f"spark.sql.files.{name}", spark.conf.get("spark.sql.files.maxPartitionBytes"))
    lines = probe.read.text(paths).select("value", "_metadata.file_path", F.col("_metadata.file_block_start").alias("start"))
    first_lines = lines.mapInArrow(first_line, lines.schema).select("value", "file_path")
    groups: dict[tuple[str, ...], list[str]] = {}
    for line, path in first_lines.collect():  # one per file
        header = tuple(next(csv.reader([line.lstrip("\ufeff")])))
        groups.setdefault(header, []).append(unquote(path))
    return groups


def scan_feed_csv(spark: SparkSession, paths: list[str],
                  columns: tuple[str, ...] = config.FEED_COLUMNS) -> DataFrame:
    """Read plain or gzip feed files into the feed columns plus `file_name`.

    Absent and empty fields are NULL; text is not trimmed.
    """
    if not paths:
        raise ValueError("no feed files given")
    frames = []
    for header, members in feed_headers(spark, paths).items():
        positions = {name: i for i, name in reversed(list(enumerate(header)))}
        raw = spark.read.options(**CSV_OPTIONS).csv(members)
        renamed = raw.toDF(*[f"_c{i}" for i in range(len(header))])
        picked = []
        for name in columns:
            index = positions.get(name.upper(), positions.get(name.lower()))
            value = F.col(f"_c{index}") if index is not None else F.lit(None).cast("string")
            picked.append(F.when(value != "", value).alias(name))
        frames.append(renamed.select(*picked, F.col("_metadata.file_name").alias("file_name")))
    if not frames:
        return spark.createDataFrame([], ", ".join(f"{name} string" for name in (*columns, "file_name")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_feed_csv(df: DataFrame, folder: str, columns: tuple[str, ...] = config.FEED_COLUMNS,
                   partition: str | None = None, compression: str = "gzip") -> None:
    """Write feed columns, in feed order, as CSV with a header.

    With `partition`, rows are first grouped so that each partition value
    is written as exactly one file.
    """
    out = df.select(*columns, *([partition] if partition else []))
    if partition:
        out = out.repartition(partition)
    writer = out.write.mode("error").options(
        header="true", escape='"', quote='"', escapeQuotes="true", compression=compression,
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    )
    if partition:
        writer = writer.partitionBy(partition)
    writer.csv(folder)
