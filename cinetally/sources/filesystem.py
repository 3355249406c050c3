"""Directory listing and small-file I/O on any file system Spark is configured to access."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Directories created by this run. Folder.remove_own never deletes anything outside them.
_made_here: set[str] = set()


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def unique_name() -> str:
    """Generate a unique file or directory name to avoid collisions between writers."""
    return uuid.uuid4().hex


class Folder:
    """A directory on a Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it so :meth:`remove_own` can delete it."""
        name = prefix + unique_name()
        _made_here.add(self.child(name))
        return name

    def remove_own(self, name: str) -> None:
        """Delete ``name`` if it is, or is inside, a subdirectory this run created. Otherwise do nothing."""
        if self.child(name.partition("/")[0]) in _made_here and ".." not in name.split(
            "/"
        ):
            self._fs.delete(self._resolve(name), True)

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._resolve(name))

    def subfolders(self, name: str = ".") -> list[str]:
        """Return the sorted subdirectory names in ``name``. Raise FileNotFoundError if it is missing."""
        if not self.exists(name):
            raise FileNotFoundError(
                f"there is no folder {self._resolve(name).toString()}"
            )
        entries = self._fs.listStatus(self._resolve(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if ``name`` already exists."""
        temp_path = self._resolve(f".draft-{unique_name()}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists(name) and self._fs.rename(
            temp_path, self._resolve(name)
        )
        if not created:
            self._fs.delete(temp_path, False)
        return created

    def source_name(self, level: int) -> Column:
        """Extract the component of each row's source file path at depth ``level`` below this directory."""
        depth = self._to_path(self.path).toUri().toString().rstrip("/").count("/") + 1
        path_prefix = F.substring_index("_metadata.file_path", "/", depth + level)
        encoded = F.substring_index(path_prefix, "/", -1)
        decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.when(encoded.contains("%"), decoded).otherwise(encoded)

    def _resolve(self, name: str):
        return self._to_path(self.child(name))


class TemporaryFolder(Folder):
    """A new temporary directory under ``parent`` that can be deleted recursively."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{unique_name()}")
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
