"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def find(self, pattern: str) -> list[list[str]]:
        """Return the relative paths that match a glob, each as a list of path components."""
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)
        matches = (
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return [match.getPath().toString().split("/")[-depth:] for match in matches]

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._below("")).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._below(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of this directory or the named subdirectory."""
        return self._files.getContentSummary(self._below(name)).getLength()

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.has(name):
            return None
        with closing(self._files.open(self._below(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Concurrent readers see it as complete, empty or missing."""
        if self.has(name):
            self._write(name, text)
        else:
            self._write(f"{name}.new", text)
            self.rename(f"{name}.new", name)

    def touch(self, name: str) -> None:
        """Create an empty file in this directory."""
        self._write(name, "")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file in this directory."""
        if not self._files.rename(self._below(name), self._below(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the current job created."""
        self._files.delete(self._below(""), True)

    def _below(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def _write(self, name: str, text: str) -> None:
        with closing(self._files.create(self._below(name))) as file:
            file.write(text.encode())
