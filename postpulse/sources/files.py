"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can write to. Only
directories created by the current run are ever deleted.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class Directory:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(self._as_path(path)).toString()
        self._made: set[str] = set()

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename_new(self, source: str, target: str) -> bool:
        """Rename ``source`` unless ``target`` exists. Return whether it was renamed."""
        if not self.exists(target) and self._fs.rename(
            self._child(source), self._child(target)
        ):
            return True
        if self.exists(target):
            return False
        raise OSError(f"could not rename {source} to {target} in {self.path}")

    def move(self, source: str, target: str) -> None:
        """Move ``source`` to a new path, creating parent directories as needed."""
        self._fs.mkdirs(self._child(target).getParent())
        if self.rename_new(source, target) and source in self._made:
            self._made = self._made - {source} | {target}

    def note_made(self, name: str) -> None:
        """Track a directory that this run just created with a unique, generated name."""
        self._made.add(name)

    def remove_if_made(self, name: str) -> None:
        """Delete a directory only if it was tracked by ``note_made``."""
        if name in self._made:
            self._fs.delete(self._child(name), True)
            self._made.remove(name)

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file unless it exists. Return whether it was created."""
        temp_name = f"{name}.{uuid4().hex}.pending"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.rename_new(temp_name, name)


class TemporaryDirectory(Directory):
    """A new, uniquely named directory that is deleted on ``close`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/postpulse-{uuid4().hex}")
        self._own = self._as_path(self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def close(self) -> None:
        self._fs.delete(self._own, True)
        self._fs.cancelDeleteOnExit(self._own)
