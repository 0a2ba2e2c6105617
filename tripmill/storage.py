"""File listings, marker files and scratch directories on any file system that Spark supports.

This module handles only paths and small marker files; row data is always read and written by executors.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


class Storage:
    """Wrapper around the session's Hadoop file systems, so paths and credentials resolve as they do in Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Resolve a path string to a Hadoop ``FileSystem`` and ``Path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, hadoop_path = self.locate(path)
        return file_system.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the path as a URI in the format of Spark's ``_metadata.file_path`` column."""
        return self._path(self.qualify(path)).toUri().toString()

    def address_of(self, uri: str) -> str:
        """Decode a percent-encoded URI into a fully qualified path."""
        return self._path(self._java("java.net.URI")(uri)).toString()

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self.locate(path)
        return file_system.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        file_system, hadoop_path = self.locate(path)
        return file_system.isFile(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a Hadoop glob, sorted."""
        file_system, hadoop_path = self.locate(pattern)
        return sorted(
            status.getPath().toString()
            for status in file_system.globStatus(hadoop_path) or ()
        )

    def first_entry(self, directory: str) -> str | None:
        """Return the path of an arbitrary non-hidden entry in a directory, or ``None`` if there is none."""
        file_system, hadoop_path = self.locate(directory)
        for status in file_system.listStatus(hadoop_path):
            if not status.getPath().getName().startswith(("_", ".")):
                return status.getPath().toString()
        return None

    def size(self, path: str) -> int:
        file_system, hadoop_path = self.locate(path)
        return file_system.getFileStatus(hadoop_path).getLen()

    def modified_at(self, path: str) -> int | None:
        """Return a file's modification time in epoch milliseconds, or ``None`` if it does not exist."""
        file_system, hadoop_path = self.locate(path)
        return (
            file_system.getFileStatus(hadoop_path).getModificationTime()
            if file_system.exists(hadoop_path)
            else None
        )

    def parquet_columns(self, path: str) -> str:
        """Return the schema from a Parquet file's footer as a string that can be compared for equality."""
        footer = self._java("org.apache.parquet.hadoop.ParquetFileReader").readFooter(
            self._configuration, self._path(path)
        )
        return footer.getFileMetaData().getSchema().toString()

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        file_system, hadoop_path = self.locate(path)
        file_system.createNewFile(hadoop_path)

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        file_system, hadoop_path = self.locate(path)
        stream = file_system.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically write a small text file by renaming a temporary file. Fails if the path already exists."""
        file_system, hadoop_path = self.locate(path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._path(hadoop_path.getParent(), unique_name("_draft"))
        self.write_text(temp_path.toString(), text)
        if not file_system.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")

    def read_text(self, path: str) -> str:
        file_system, hadoop_path = self.locate(path)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    A local session without that setting gets a temporary folder; a cluster has to name one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tripmill-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for results that must stay readable after the call."""
    return join(get_checkpoint_dir(spark), "tripmill", unique_name(prefix))


class WorkFolder:
    """A uniquely named temporary directory created by this run. It is the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.path = (
            join(parent, unique_name(prefix)) if parent else scratch_path(spark, prefix)
        )
        self._file_system, self._made = Storage(spark).locate(self.path)
        self._file_system.mkdirs(self._made)

    def remove(self) -> None:
        self._file_system.delete(self._made, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
