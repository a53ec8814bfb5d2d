"""Versioned folders with atomic commits.

Each write goes to a new subfolder and becomes visible only once its commit marker is created::

    rates/v0000000007-<id>/part-00000.parquet
    rates/v0000000007-<id>/_COMMITTED

Nothing is overwritten or renamed, so this is safe on object stores and a failed write has no
effect. Each folder supports only one writer at a time.
"""

import posixpath
import re
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

from tallybrook.storage.files import OwnedFolder, SharedPath

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]+")


class VersionedFolder:
    """Manages the committed versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._last_written: int | None = None

    @property
    def version(self) -> int | None:
        """The latest committed version number, or None if nothing has been committed."""
        if self._last_written is not None:
            return self._last_written
        return next((number for number, _ in self._committed()), None)

    def newest(self) -> str:
        """Return the path of the latest committed version."""
        for _, folder in self._committed():
            return folder
        raise FileNotFoundError(f"nothing has been stored at {self.path}")

    def commit(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> OwnedFolder:
        """Call ``write_fn`` on a new folder and commit it as ``version`` (default: the next)."""
        latest_version = self.version
        next_version = 0 if latest_version is None else latest_version + 1
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(
                f"{self.path} is already at version {latest_version}; cannot write {version}"
            )
        folder = OwnedFolder(self._spark, self.path, f"v{version:010d}")
        with folder.removed_on_error():
            write_fn(str(folder))
        (folder / _COMMIT_MARKER).create_file()
        self._last_written = version
        return folder

    def _committed(self) -> Iterator[tuple[int, str]]:
        root = SharedPath(self._spark, self.path)
        for name in reversed(root.names()):
            match = _VERSION_PATTERN.fullmatch(name)
            if match and (root / f"{name}/{_COMMIT_MARKER}").exists():
                yield int(match[1]), posixpath.join(self.path, name)
