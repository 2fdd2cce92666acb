"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._locate(name))

    def modification_times(self, subdir: str) -> dict[str, datetime]:
        """Return the modification time of each entry in ``subdir``, keyed by name."""
        return {
            status.getPath().getName(): datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            for status in self._statuses(subdir)
        }

    def sub_folders(self) -> list[str]:
        """Return the subdirectory names, or an empty list if the directory does not exist."""
        return [
            status.getPath().getName()
            for status in self._statuses("")
            if status.isDirectory()
        ]

    def is_folder(self, name: str) -> bool:
        return self._file_system.getFileStatus(self._locate(name)).isDirectory()

    def has_parquet_column(self, name: str, column: str) -> bool:
        """Check whether a Parquet file contains ``column``. Reads the footer directly to avoid running a Spark job."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._file_system.getConf(), self._locate(name))
        return footer.getFileMetaData().getSchema().containsField(column)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._locate("")).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. An existing file is never overwritten."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename the fully written ``temp_name`` to its final ``name``, which must not already exist."""
        if self.exists(name) or not self._file_system.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(
                f"{self.path}/{name} was written by another job in the meantime."
            )

    def create_until_exit(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already.")
        self._file_system.mkdirs(self._locate(""))
        self._file_system.deleteOnExit(self._locate(""))

    @contextmanager
    def created_for_a_while(self) -> Iterator[None]:
        """Create the directory, which must not already exist, and delete it recursively when the context exits."""
        self.create_until_exit()
        try:
            yield
        finally:
            self._file_system.delete(self._locate(""), True)
            self._file_system.cancelDeleteOnExit(self._locate(""))

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return (
            self._file_system.makeQualified(self._locate(""))
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _statuses(self, name: str):
        return (
            self._file_system.listStatus(self._locate(name))
            if self.exists(name)
            else []
        )
