"""File system operations that jobs need besides reading and writing DataFrames."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in `path`."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop-compatible file system. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._mark = uuid.uuid4().hex[:12]
        self._issued = 0

    def path_of(self, name: str) -> str:
        """Return the full path of `name`."""
        return f"{self.path}/{name}"

    def new_name(self, prefix: str) -> str:
        """Generate a unique name, tagged with this instance's ID so `discard` can check ownership."""
        self._issued += 1
        return f"{prefix}-{self._mark}-{self._issued}"

    def discard(self, name: str) -> bool:
        """Delete `name` only if it came from this instance's `new_name`. Return True if deleted."""
        is_owned = self._mark in name.rsplit("/", 1)[-1]
        return is_owned and self._files.delete(self._locate(name), True)

    def exists(self, name: str = "") -> bool:
        """Return whether `name` exists. Checks the directory itself by default."""
        return self._files.exists(self._locate(name))

    def size(self) -> int:
        """Return the directory's total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._locate("")).getLength()

    def data_files(self) -> dict[str, int]:
        """Map each file Spark would read to its size. If the path is a single file, its key is ''."""
        root = self._files.makeQualified(self._locate("")).toString()
        sizes, pending_paths = {}, [self._locate("")]
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                name = status.getPath().toString().removeprefix(root).lstrip("/")
                if name.rpartition("/")[2].startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    sizes[name] = status.getLen()
        return sizes

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names that match the glob `pattern`."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        paths = (status.getPath().toString() for status in matches or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def move(self, name: str, target: str) -> None:
        """Rename `name` to `target`, which must not exist."""
        destination = self._locate(target)
        if self._files.exists(destination):
            raise FileExistsError(self.path_of(target))
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._locate(name), destination):
            raise OSError(
                f"could not move {self.path_of(name)} to {self.path_of(target)}"
            )

    def make(self, name: str = "") -> None:
        """Create the directory `name` and its parents if they don't exist."""
        self._files.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = self.new_name("_draft")
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))
