"""Path utilities for any Spark-supported file system, using the session's credentials."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path on HDFS, an object store or local disk, accessed through Hadoop's ``FileSystem``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, posixpath.join(self._text, name))

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system's scheme and host."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def entry_count(self) -> int:
        """Return the number of entries in this folder, or 0 if it does not exist."""
        return len(self._files.listStatus(self._path)) if self.exists() else 0

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents if the path does not exist."""
        if not self.exists() and not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def create_file(self, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")


class OwnedFolder(SharedPath):
    """A uniquely named folder created by this process. Only these folders may be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    @contextmanager
    def removed_on_error(self) -> Iterator[None]:
        """Delete the folder if the block raises an exception."""
        try:
            yield
        except Exception:
            self.remove()
            raise

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def iter_input_files(df: DataFrame) -> Iterator[str]:
    """Iterate over the sorted input file URIs of ``df``, fetching them lazily from the JVM.

    ``inputFiles`` would eagerly copy every URI into Python, with one JVM call per file.
    """
    jvm = df.sparkSession._jvm
    files = df._jdf.inputFiles()
    string_ordering = getattr(getattr(jvm, "scala.math.Ordering$String$"), "MODULE$")
    getattr(jvm, "scala.util.Sorting").quickSort(files, string_ordering)
    return (files[index] for index in range(len(files)))
