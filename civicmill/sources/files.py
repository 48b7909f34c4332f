"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop configuration, so they work on any storage that Spark can read.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """The absolute, percent-encoded address, spelled as in ``_metadata.file_path``."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def has_folders(self) -> bool:
        return any(
            status.isDirectory() for status in self._system.listStatus(self._path)
        )

    def entries(self, pattern: str) -> list[tuple[str, int | None]]:
        """List the name and size of each entry matching a glob pattern. The size is ``None`` for folders."""
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}")) or ()
        return [
            (status.getPath().getName(), status.getLen() if status.isFile() else None)
            for status in statuses
        ]

    def read_text(self) -> str:
        """Read the contents of a small marker file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small marker file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedFolder(Location):
    """A uniquely named folder created by this run. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
