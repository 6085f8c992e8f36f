"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelftrace.errors import WriteConflictError

_SCHEME_AND_AUTHORITY = "^[^/]*(//[^/]*)?"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decode_url_path(encoded_path: Column) -> Column:
    """Decode a URL-encoded file name or path reported by Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = self._as_hadoop_path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _as_hadoop_path(self, path: str) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def absolute(self) -> str:
        """The fully qualified path, including scheme and authority."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def is_empty_file(self) -> bool:
        return self.is_file() and self.usage()[0] == 0

    def usage(self) -> tuple[int, int]:
        """Return the total size in bytes and the file count at or below this path."""
        summary = self._files.getContentSummary(self._hadoop_path)
        return summary.getLength(), summary.getFileCount()

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted child names that match a glob pattern, or an empty list if the directory is missing."""
        statuses = self._files.globStatus(
            self._as_hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch the listing from the JVM as one string, since a Py4J call per file would take minutes in a large directory.
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0"))

    def relative_name(self, encoded_path: Column) -> Column:
        """Convert a URL-encoded path reported by Spark to a decoded path relative to this directory."""
        depth = re.sub(_SCHEME_AND_AUTHORITY, "", self.absolute).rstrip("/").count("/")
        return decode_url_path(
            F.regexp_replace(
                encoded_path, f"{_SCHEME_AND_AUTHORITY}(/[^/]*){{{depth}}}/", ""
            )
        )

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._hadoop_path).getModificationTime()

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of the file."""
        with closing(self._files.open(self._hadoop_path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file in place. This is not atomic, so readers may see a partial write."""
        with closing(self._files.create(self._hadoop_path, True)) as stream:
            stream.write(text.encode())

    def _hidden_sibling(self, prefix: str) -> Location:
        parent_dir, _, name = self.absolute.rpartition("/")
        return Location(
            self._spark, f"{parent_dir}/_{prefix}-{uuid.uuid4().hex[:12]}-{name}"
        )

    def draft(self) -> Location:
        """Return a unique, hidden sibling path for staging output before it is published to this path."""
        return self._hidden_sibling("draft")

    def set_aside(self) -> None:
        """Move any existing file or directory at this path to a hidden sibling path as a backup."""
        if self.exists():
            self._hidden_sibling("previous").publish(self)

    def publish(self, source: Location) -> None:
        """Rename the fully written ``source`` to this path, which must not already exist."""
        if self.exists() or not self._files.rename(
            source._hadoop_path, self._hadoop_path
        ):
            raise WriteConflictError(f"{self.path} already exists")

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file by writing to a staging path and renaming it."""
        staging = self.draft()
        staging.write_text(text)
        self.publish(staging)
