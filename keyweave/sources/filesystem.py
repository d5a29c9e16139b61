"""Directory operations that the DataFrame API lacks, for any Hadoop file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory is missing."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        if not entries:
            return []
        # Fetch the listing as a single string, "{path,path}", to avoid one JVM round trip per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether this directory contains an entry called ``name``."""
        return self._files.exists(self._path_class(self._path, name))

    def read(self, name: str) -> str | None:
        """Read a small text file in this directory, or return ``None`` if it does not exist."""
        if not self.has(name):
            return None
        with closing(self._files.open(self._path_class(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def write(self, name: str, text: str) -> None:
        """Create or overwrite a small text file in this directory."""
        with closing(
            self._files.create(self._path_class(self._path, name), True)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def mark(self, name: str, text: str = "") -> None:
        """Atomically create a small marker file via rename. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write(temp_name, text)
        if self.has(name) or not self._files.rename(
            *[
                self._path_class(self._path, file_name)
                for file_name in (temp_name, name)
            ]
        ):
            raise FileExistsError(f"{self.uri()}/{name} exists already")


def require_new_output(spark: SparkSession, output: str) -> None:
    """Fail fast with ``FileExistsError`` if the output directory already exists."""
    if Folder(spark, output).exists():
        raise FileExistsError(f"the output folder {output} exists already")


class ManagedFolder(Folder):
    """A directory with a unique name generated by this run. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
