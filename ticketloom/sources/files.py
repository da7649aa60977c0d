"""File system operations not provided by Spark's readers and writers."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at `location`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of files and folders matching a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at `location`."""
        return self._system.exists(self._path(location))

    def size(self, folder: str) -> int:
        """Return the total size of `folder` in bytes."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def read_text(self, file_path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(file_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, file_path: str, content: bytes) -> None:
        """Write a small file that must not exist yet."""
        stream = self._system.create(self._path(file_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, file_path: str, text: str, draft: str) -> None:
        """Atomically create `file_path` via the staging file `draft`. The target must not exist."""
        self.create(draft, text.encode())
        target = self._path(file_path)
        if self._system.exists(target) or not self._system.rename(
            self._path(draft), target
        ):
            raise FileExistsError(file_path)

    def new_folder(self, location: str) -> "OwnFolder":
        """Create a folder that must not exist yet."""
        path = self._path(location)
        if self._system.exists(path):
            raise FileExistsError(location)
        self._system.mkdirs(path)
        return OwnFolder(location, self._system, path)

    def new_temporary_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named folder in `parent` that is deleted on application exit."""
        folder = self.new_folder(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.deleteOnExit(self._path(folder.location))
        return folder

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []


class OwnFolder:
    """A folder created by the current run. A run may only delete folders it created."""

    def __init__(self, location: str, fs, path) -> None:
        self.location = location
        self._system = fs
        self._path = path

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
