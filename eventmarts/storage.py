"""Where jobs read and write, and the few file-system steps Spark's writers lack.

Outputs live under the shared folder the cluster names in
`spark.checkpoint.dir`, so every executor can reach them and they outlive a
lost executor. Renames and small marker files use the Hadoop file system of
the session, which works the same on HDFS, object stores and local disk.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: `spark.checkpoint.dir` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job: <root>/eventmarts/<job>/<time>-<id>."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/eventmarts/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint folder and cut its lineage.

    Used where a result is read by several later steps whose recomputation
    would be costly or must not differ (for example numbering rows).
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/eventmarts/_checkpoints")
    return df.checkpoint(eager=True)


class FileSystem:
    """Paths of the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> bool:
        """Move a file or folder; False when the target exists or the move fails."""
        return bool(self._fs.rename(self._path(source), self._path(target)))

    def delete_own(self, path: str) -> None:
        """Remove a folder this run created itself (never a caller's path)."""
        self._fs.delete(self._path(path), True)

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(self._path(folder)))

    def size(self, path: str) -> int:
        return int(self._fs.getFileStatus(self._path(path)).getLen())

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        """Write a small text file (a pointer or marker) in one create call."""
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
