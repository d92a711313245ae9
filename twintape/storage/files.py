"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, path: str) -> JavaObject:
        return self._path_class(path)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        # Fetch the listing from the JVM as one string; a Py4J call per entry would be slow for large directories.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._hadoop.listStatus(self._path(directory))
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class NewFolder(FileSystem):
    """A directory created and owned by this object. Only directories created this way can be moved or deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists(path):
            raise FileExistsError(path)
        self._hadoop.mkdirs(self._path(path))
        self.path = path

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._hadoop.makeQualified(self._path(self.path)).toString()

    def move_to(self, destination: str) -> None:
        """Rename the directory to a path that must not exist yet."""
        if self.exists(destination):
            raise FileExistsError(f"another writer has created {destination}")
        if not self._hadoop.rename(self._path(self.path), self._path(destination)):
            raise OSError(f"could not move {self.path} to {destination}")
        self.path = destination

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._hadoop.delete(self._path(self.path), True)
        self._hadoop.cancelDeleteOnExit(self._path(self.path))

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._hadoop.deleteOnExit(self._path(self.path))
