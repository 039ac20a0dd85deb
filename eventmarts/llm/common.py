"""Steps that several corpus operators share."""

from __future__ import annotations

import weakref
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts.storage import FileSystem, new_run_folder

#: Runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


#: Spark removes a query's shuffle files as soon as its result is written.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared work folder and read it back.

    Later steps then read files that outlive any executor, instead of
    repeating the work behind them. The shuffled data behind it is freed.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, f"corpus/{name}")
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    result = spark.read.schema(df.schema).parquet(folder)
    _folders[result] = folder
    return result


def discard(df: DataFrame) -> None:
    """Remove what `stored` wrote for this DataFrame, once nothing reads it any more."""
    folder = _folders.pop(df)
    FileSystem(df.sparkSession, folder).delete_own(folder)


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def key_runs(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Rows of a partition sorted by `key`, as tables in which no key is cut in two.

    A table holds many whole keys, or one key that needed several batches.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = len(batch) - 1
        changed = np.zeros(max(last, 0), bool)
        for name in key:
            column = batch.column(name).to_numpy(zero_copy_only=False)
            changed |= column[1:] != column[:-1]
        cuts = np.flatnonzero(changed)
        goes_on = waiting and all(waiting[-1].column(k)[-1] == batch.column(k)[0] for k in key)
        if waiting and not goes_on:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if len(cuts):
            cut = int(cuts[-1]) + 1
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = [batch.slice(cut)]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where groups of equal consecutive keys begin, and the number of rows at the end."""
    changed = np.ones(len(keys[0]), bool)
    if len(changed):
        changed[1:] = False
        for key in keys:
            changed[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(changed), len(changed))
