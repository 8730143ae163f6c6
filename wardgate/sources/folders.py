"""Folder utilities for any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._file_system = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._file_system.makeQualified(location).toString()

    def child(self, name: str) -> str:
        """Return the full path of a file or subfolder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._file_system.exists(self._hadoop_path(self.child(name)))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._file_system.listStatus(self._hadoop_path(self.child(subfolder)))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._file_system.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        target_path = self._hadoop_path(self.child(name))
        temp_path = self._hadoop_path(self.child(f"{name}.{uuid4().hex}.draft"))
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(self.child(name))


class TemporaryFolder(Folder):
    """A randomly named folder that is created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path(self.path))
        self._file_system.deleteOnExit(self._hadoop_path(self.path))

    def remove(self, name: str) -> None:
        """Recursively delete a file or subfolder without waiting for the application to exit."""
        self._file_system.delete(self._hadoop_path(self.child(name)), True)
