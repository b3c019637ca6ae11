"""Path utilities for any Hadoop-compatible file system, such as HDFS, S3 or local disk."""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property
from itertools import count

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Location:
    """A file or directory path. Reads and writes are only for marker files and small metadata."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def folder_uri(self) -> str:
        """Return the fully qualified URI of this directory, or of the parent if this is a file."""
        status = self._file_system.getFileStatus(self._hadoop_path)
        directory = (
            status.getPath() if status.isDirectory() else status.getPath().getParent()
        )
        return directory.toUri().toString()

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def find_large(self, pattern: str, min_bytes: int) -> list[str]:
        """Like ``find``, but return only files of at least ``min_bytes``."""
        depth = pattern.count("/") + 1
        large_files = (
            match for match in self._glob(pattern) if match.getLen() >= min_bytes
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in large_files
        )

    def find_hidden(self, pattern: str) -> list[str]:
        """Recursively find matching files that Spark's listing skips, relative to this directory.

        Spark skips files and directories whose names start with a dot, or with ``_`` unless they
        contain ``=``.
        """
        found = set()
        for depth in count():
            if not self._glob("*/" * depth + "*"):
                return sorted(path for path in found if (self / path)._is_file())
            for level in range(depth + 1):
                paths = self.find("*/" * level + "[._]*" + "/*" * (depth - level))
                hidden_paths = (
                    path for path in paths if is_hidden(path.split("/")[level])
                )
                found.update(
                    path
                    for path in hidden_paths
                    if fnmatchcase(path.split("/")[-1], pattern)
                )

    def _glob(self, pattern: str):
        glob_location = Location(self.spark, without_wildcards(self.path)) / pattern
        return self._file_system.globStatus(glob_location._hadoop_path) or []

    def _is_file(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def read_text(self) -> str:
        """Return the contents of this file as a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        """Create this directory and any missing parents, unless it already exists."""
        self._file_system.mkdirs(self._hadoop_path)

    def create_text(self, text: str) -> None:
        """Create this new file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist but whose parent must."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def claim(self) -> "OwnFolder":
        """Claim this unused path as a directory that the caller will write and may later delete."""
        if self.exists():
            raise FileExistsError(self.path)
        return OwnFolder(self.spark, self.path)


class OwnFolder(Location):
    """A directory that did not exist before this run claimed it. Only these can be deleted."""

    def remove(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        self._file_system.delete(self._hadoop_path, True)


def files_fingerprint(spark: SparkSession, paths: Iterable[str]) -> dict:
    """Return a fingerprint that changes when files under ``paths`` are added, removed or rewritten.

    It is computed from listing metadata only; no file is opened.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    files = reader.load([without_wildcards(path) for path in paths], "binaryFile")
    fingerprint = files.agg(
        F.count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest"),
    )
    return fingerprint.first().asDict()


def is_hidden(name: str) -> bool:
    """Return whether Spark's file listing skips a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
