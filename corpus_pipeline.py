"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. `run` writes every stage's result as Parquet in the shared
folder and reads it back, so a lost executor costs at most one stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.common import stored
from eventmarts.llm.decontamination import without_leaks
from eventmarts.llm.mixture import mix
from eventmarts.llm.overlap_join import keep_one_per_group
from eventmarts.llm.token_frames import read_token_files, write_token_files
from eventmarts.llm.toxicity import toxicity, train_on_tables
from eventmarts.storage import new_run_folder, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.3."""
    grammar = train_on_tables(spark, docs, tables_dir)
    return docs.where(toxicity(F.col("text"), grammar) < 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by a Jaccard index of 0.8 or more on five-word shingles."""
    return keep_one_per_group(docs, n=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mixed to the sources' target weights; some stand several times, some not at all."""
    return mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents, and what each file holds: doc_id, start, n_tokens, ids_crc32."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, new_run_folder(spark, "corpus/token_files"), tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("mixture", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the token files hold."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
