"""Binary files in the shared folder, written and read by tasks.

Each task attempt writes a file of its own name. Only files listed in the
result of a finished task count, so a repeated or lost task does no harm.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def open_part(folder: str, suffix: str):
    """A new output stream for this task attempt in `folder`, and the file's path."""
    task = TaskContext.get()
    path = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}{suffix}"
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return system.open_output_stream(local, compression=None, buffer_size=1 << 20), path


def part_number(path: str) -> int:
    """Number of the partition that wrote a file."""
    return int(path.rpartition("/")[2].split("-")[1])


def open_file(path: str):
    """A file that can be read from any position."""
    system, local = fs.FileSystem.from_uri(path)
    return system.open_input_file(local)


def one_task_each(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A short list of rows, such as files, with a task for each."""
    return spark.createDataFrame(rows, schema).repartition(max(1, len(rows)))
