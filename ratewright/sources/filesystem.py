"""Basic file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the qualified URI, for readers that don't share Spark's default file system and working directory."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def n_bytes(self) -> int:
        return self._files.getContentSummary(self._root).getLength()

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._root).getModificationTime()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, folder: str = "") -> list[str]:
        """List the entry names in this folder or a subfolder. Return an empty list if it doesn't exist."""
        entries = (
            self._files.listStatus(self._child(folder)) if self.has(folder) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder under this location, failing if the target exists."""
        target = self._child(new_name)
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def make_temporary_folder(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Create a uniquely named subfolder and return its path and a callback that deletes it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        folder = self._child(name)
        self._files.mkdirs(folder)
        return f"{self.path}/{name}", lambda: self._files.delete(folder, True)

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")
