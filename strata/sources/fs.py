"""Small file operations through Hadoop's FileSystem API.

Commit markers and progress records are tiny files. Writing them through the
session's Hadoop configuration works on any filesystem the cluster can write
Parquet to (HDFS, object stores, local disk) without a Spark job per file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly under ``path``; empty when it is missing."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file in one piece: a temporary name, then a rename."""
        p, fs = self._fs(path)
        tmp = self._Path(p.getParent(), "." + p.getName() + ".tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p):
            fs.delete(p, False)
        if not fs.rename(tmp, p):
            raise OSError(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            jvm = self._spark.sparkContext._jvm
            data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")

    def delete_tree(self, path: str) -> None:
        """Remove a folder. Callers use it only on folders they created in this run."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def size(self, path: str) -> int:
        """Total bytes of the files under ``path``."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return 0
        return int(fs.getContentSummary(p).getLength())

    def mkdirs(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)
