"""Directory operations on any Hadoop-compatible file system."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from tillworks.session import unique_name

_PENDING = "_pending"
_METADATA_FILE_SUFFIX = "/_note.json"


class Folder:
    """A Hadoop path wrapper with the file system operations needed for table storage."""

    def __init__(self, file_system, path):
        self._file_system = file_system
        self._path = path

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(file_system, file_system.makeQualified(path))

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._file_system, self._path.suffix(f"/{name}"))

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the path as a percent-encoded URI, for use with non-Hadoop libraries."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def create(self) -> "Folder":
        if not self.exists():
            self._file_system.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def numbers(self, prefix: str) -> list[int]:
        """Return the numbers parsed from entries named ``<prefix>=<number>``, in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in self.names()
            if name.startswith(f"{prefix}=")
        )

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree at this path."""
        if not self._file_system.exists(self._path):
            return 0
        return self._file_system.getContentSummary(self._path).getLength()

    def parquet_file_count(self) -> int:
        return len(self._file_system.globStatus(self._path.suffix("/*.parquet")))

    def write_note(self, metadata: Any) -> None:
        """Write metadata to a JSON sidecar file next to the data files. Do nothing if it is None."""
        if metadata is not None:
            with closing(
                self._file_system.create(
                    self._path.suffix(_METADATA_FILE_SUFFIX), False
                )
            ) as file:
                file.write(bytearray(json.dumps(metadata).encode()))

    def note(self) -> Any:
        if not self._file_system.exists(self._path.suffix(_METADATA_FILE_SUFFIX)):
            return None
        with closing(
            self._file_system.open(self._path.suffix(_METADATA_FILE_SUFFIX))
        ) as file:
            return json.loads(file.readAllBytes())

    def new_draft(self) -> "Folder":
        """Return a unique staging path that Spark ignores when reading this directory."""
        return self / _PENDING / unique_name("draft")

    def drafts(self) -> list["Folder"]:
        """List the staging directories left by uncommitted writes."""
        return [self / _PENDING / name for name in (self / _PENDING).names()]

    def commit_as(self, target: "Folder") -> None:
        """Commit this staging directory with a single rename. The target must not exist."""
        Folder(self._file_system, target._path.getParent()).create()
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(
                f"Cannot commit {self} as {target}; is another run writing there?"
            )

    def delete(self) -> None:
        """Delete the directory recursively. Intended only for ``Warehouse.discard_own_writes``."""
        if self.exists() and not self._file_system.delete(self._path, True):
            raise OSError(f"Cannot delete {self}")
