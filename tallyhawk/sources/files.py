"""Manifest I/O, listings and renames on any file system that Spark supports (local, HDFS, object stores)."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._context = spark.sparkContext
        self._hadoop_path = self._hadoop_class("Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(self._configuration)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every machine."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry, for Spark's readers and writers."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._locate(name))

    def sizes(self, name: str = "") -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry in a subdirectory, or an empty dict if it is missing."""
        if not self.exists(name):
            return {}
        entries = {
            entry.getPath().getName(): entry
            for entry in self._system.listStatus(self._locate(name))
        }
        return {
            entry: status.getLen()
            for entry, status in entries.items()
            if not entry.startswith(("_", "."))
        }

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file."""
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. Raises `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str, *, replace: bool = False) -> None:
        """Rename a file or directory. An existing target is an error, unless it is a file and `replace` is set."""
        source_path = self._locate(source)
        target_path = self._locate(target)
        if not self._system.exists(target_path):
            self._system.mkdirs(target_path.getParent())
            if not self._system.rename(source_path, target_path):
                raise OSError(
                    f"could not move {self.child(source)} to {self.child(target)}"
                )
        elif replace and self._system.getFileStatus(target_path).isFile():
            rename_enum = self._hadoop_class("Options$Rename")
            options = self._context._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop_class("FileContext").getFileContext(
                self._system.getUri(), self._configuration
            )
            file_context.rename(source_path, target_path, options)
        else:
            raise FileExistsError(self.child(target))

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging directory. Anything left in it is deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._locate(name), True)

    def temporary_child(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(name))
        self._system.deleteOnExit(self._locate(name))
        return self.child(name)

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(self.child(name))

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{name}")


def count_parquet_rows(spark: SparkSession, uris: Iterable[str]) -> int:
    """Count the rows in Parquet files from their footers, without running a Spark job."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    n_rows = 0
    parquet = jvm.org.apache.parquet
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    java_uri = jvm.java.net.URI
    input_file = parquet.hadoop.util.HadoopInputFile.fromPath
    open_reader = parquet.hadoop.ParquetFileReader.open
    options = parquet.HadoopReadOptions.builder(hadoop_conf).build()
    for uri in uris:
        with closing(
            open_reader(input_file(hadoop_path(java_uri(uri)), hadoop_conf), options)
        ) as reader:
            n_rows += reader.getRecordCount()
    return n_rows
