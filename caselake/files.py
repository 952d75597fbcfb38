"""Small-file utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a SQL statement, schema or marker file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_visible_entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the files and directories directly under ``folder``, skipping those Spark treats as hidden."""
    fs, hadoop_path = _resolve_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries and entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory without overwriting. Raises ``OSError`` if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def count_files_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    fs, hadoop_path = _resolve_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


class ManagedFolder:
    """A uniquely named directory owned by the current run. A run may only delete directories it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
