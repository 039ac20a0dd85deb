"""Remove passages that several documents share, in whole sentences.

Every run of consecutive sentences that is long enough to be no coincidence is
hashed, and equal runs are joined over the whole corpus. The first document
keeps a repeated run; elsewhere all sentences that such runs cover go.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.common import stored
from eventmarts.llm.hashing import range_hashes
from eventmarts.storage import read_table

#: Sentences end after a full stop, question or exclamation mark before white space, and at line breaks.
BREAK = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")


def sentence_runs(text: str, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and end (exclusive) of a text's runs.

    A sentence with `least_words` words is a run of its own. From each sentence on,
    the shortest run of two or more sentences with as many words is taken too,
    unless its sentences are runs themselves. Case and white space do not count.
    """
    sentences = [s.lower().split() for s in BREAK.split(text)]
    totals = np.cumsum([0, *map(len, sentences)])
    starts = np.arange(len(sentences))
    ends = np.maximum(starts + 2, np.searchsorted(totals, totals[:-1] + least_words))
    alone = np.diff(totals) >= least_words
    fits = (ends <= len(sentences)) & ~(alone & np.append(alone[1:], False))
    starts = np.concatenate([starts[fits], np.flatnonzero(alone)])
    ends = np.concatenate([ends[fits], np.flatnonzero(alone) + 1])
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(s)) for s in sentences], np.uint64)
    return range_hashes(hashes, starts, ends), starts, ends


def _doc_key():
    return F.xxhash64("doc_id", "text")


def corpus_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """Runs of all documents: run, doc_id, doc_key, first, end, and again (the document had it before)."""

    def find(batches):
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                found = [sentence_runs(t.as_py() or "", least_words) for t in part.column("text")]
                counts = [len(f[0]) for f in found]
                again = [np.ones(n, bool) for n in counts]
                for flags, (runs, _, _) in zip(again, found):
                    flags[np.unique(runs, return_index=True)[1]] = False
                at = pa.array(np.repeat(np.arange(len(part)), counts))
                runs, starts, ends = (np.concatenate(column) for column in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), part.column("doc_id").take(at), part.column("doc_key").take(at),
                     pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)), pa.array(np.concatenate(again))],
                    ["run", "doc_id", "doc_key", "first", "end", "again"])

    return docs.select(F.col("doc_id").cast("long"), _doc_key().alias("doc_key"), "text").mapInArrow(
        find, "run long, doc_id long, doc_key long, first int, end int, again boolean")


def repeated_sentences(docs: DataFrame, least_words: int = 15) -> DataFrame:
    """What to remove from each document that repeats others: doc_key, runs and first_docs.

    `runs` lists the sentence ranges to remove, `first_docs` the documents that
    keep these passages: for each repeated run the smallest doc_id. Runs that a
    document itself repeats go too, after their first place. Rows that share this
    smallest doc_id all keep the run.
    """
    runs = stored(corpus_runs(docs, least_words), "sentence_runs")
    repeated = runs.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(repeated.select("run", "first_doc"), "repeated_runs")
    return (
        runs.join(repeated, "run").where("again or not (doc_id <=> first_doc)").groupBy("doc_key")
        .agg(F.collect_set(F.struct("first", "end")).alias("runs"), F.collect_set("first_doc").alias("first_docs"))
    )


def _cut(batches):
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            if runs is None:
                texts.append(text)
                removed.append(0)
                continue
            starts = [0, *(m.end() for m in BREAK.finditer(text)), len(text)]
            gone = np.zeros(len(starts) - 1, bool)
            for run in runs:
                gone[run["first"] : run["end"]] = True
            texts.append("".join(text[starts[i] : starts[i + 1]] for i in np.flatnonzero(~gone)).rstrip())
            removed.append(int(gone.sum()))
        columns = dict(zip(batch.schema.names, batch.columns)) | {
            "text": pa.array(texts, pa.string()), "removed": pa.array(removed, pa.int64())}
        yield pa.RecordBatch.from_arrays([columns[c] for c in ("doc_id", "text", "removed", "first_docs")],
                                         ["doc_id", "text", "removed", "first_docs"])


def without_repeats(docs: DataFrame, least_words: int = 15, changed_only: bool = False) -> DataFrame:
    """Documents without the passages that earlier ones have: doc_id, text, removed (sentences), first_docs.

    `docs` has doc_id (integer) and text; other columns are ignored. With
    `changed_only`, only documents that lose sentences are returned. Null texts
    stay null and empty ones empty. A text may become empty, if others hold all
    of it. At the end of a passage fewer than `least_words` words can remain.
    """
    found = repeated_sentences(docs, least_words)
    return (
        docs.select(F.col("doc_id").cast("long"), "text", _doc_key().alias("doc_key"))
        .join(found, "doc_key", "inner" if changed_only else "left").select("doc_id", "text", "runs", "first_docs")
        .mapInArrow(_cut, "doc_id long, text string, removed long, first_docs array<long>")
    )


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that repeat passages of earlier ones, with what remains of their texts."""
    return without_repeats(read_table(spark, tables_dir, "documents"), changed_only=True)
