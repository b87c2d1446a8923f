"""File system utilities for operations other than reading and writing DataFrames."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Spark ignores files and directories whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return sorted(
            status.getPath().getName() for status in self._statuses(directory)
        )

    def data_files(self, directory: str) -> dict[str, int]:
        """Return the sizes of the files Spark would read under a directory, keyed by relative path."""
        sizes = {}
        for status in self._statuses(directory):
            name = status.getPath().getName()
            if name.startswith(HIDDEN_PREFIXES):
                continue
            if status.isDirectory():
                sizes.update(
                    {
                        f"{name}/{subpath}": size
                        for subpath, size in self.data_files(
                            f"{directory}/{name}"
                        ).items()
                    }
                )
            else:
                sizes[name] = status.getLen()
        return sizes

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the destination exists."""
        if self.exists(destination):
            raise FileExistsError(f"{destination} already exists")
        self.make_folder(posixpath.dirname(destination))
        if not self._hadoop.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _statuses(self, directory: str) -> list:
        statuses = (
            self._hadoop.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [statuses[i] for i in range(len(statuses))]


class Draft(FileSystem):
    """A uniquely named staging directory under ``parent``. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "draft"):
        super().__init__(spark, parent)
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._hadoop.delete(self._path(self.path), True)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def decode_path(path_expr: str) -> Column:
    """Decode a percent-encoded path or file name from Spark's file metadata."""
    return expr(f"url_decode(replace({path_expr}, '+', '%2B'))")


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    qualified_path, qualified_dir = (
        FileSystem(spark, location).qualified(location) + "/"
        for location in (path, directory)
    )
    return qualified_path.startswith(qualified_dir)


def check_path_not_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path already exists."""
    if FileSystem(spark, path).exists(path):
        raise FileExistsError(f"output path {path} already exists")


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[Draft]:
    """Yield a hidden staging directory next to ``path``, so output can be published with a single rename."""
    staging = Draft(
        spark,
        posixpath.dirname(FileSystem(spark, path).qualified(path)) + "/",
        "_draft",
    )
    try:
        yield staging
    finally:
        staging.discard()
