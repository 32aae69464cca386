"""Utilities for small metadata files and directory listings on any file system that Spark supports."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.schema import as_schema

# A cluster may be configured to skip corrupt or missing files, which would make a load or rewrite silently lose rows.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_parquet(
    spark: SparkSession,
    schema: StructType | str | None,
    paths: list[str],
    base_path: str | None = None,
) -> DataFrame:
    """Read Parquet files or folders. Passing a schema skips the schema inference job and allows ``paths`` to be empty.

    :param base_path: the root folder for partition discovery.
    """
    if not paths:
        return spark.range(0).select().limit(0).to(as_schema(schema).toNullable())
    reader = (spark.read.schema(schema) if schema else spark.read).options(
        **STRICT_READ_OPTIONS
    )
    return (reader.option("basePath", base_path) if base_path else reader).parquet(
        *map(escape_glob, paths)
    )


def unique_name(label: str) -> str:
    """Return a unique file name made of the sanitized label and a random suffix."""
    return f"{re.sub(r'[^A-Za-z0-9]+', '_', label).strip('_')[:80] or 'x'}-{uuid.uuid4().hex[:16]}"


class FileSystem:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def spelled(self, path: str) -> str:
        """Normalize an absolute path on any file system to the format that :meth:`qualified` returns."""
        return self._path(path).toString()

    def url_path(self, path: str) -> str:
        """Return the host and path components of an absolute path's URL."""
        return self._path(path).toUri().getRawSchemeSpecificPart().lstrip("/")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def partitions(self, folder: str) -> list[str]:
        """Return the paths of the Hive-style (``column=value``) partition subfolders."""
        statuses = self._matching(folder, "[!.]*=*")
        return sorted(
            f"{folder}/{status.getPath().getName()}"
            for status in statuses
            if status.isDirectory()
        )

    def has_file(self, folder: str, pattern: str, header: bytes) -> bool:
        """Return whether any file in the folder matches ``pattern`` and starts with ``header``."""
        names = (
            status.getPath().getName()
            for status in self._matching(folder, pattern)
            if status.isFile()
        )
        return any(
            self.read(f"{folder}/{name}", len(header)) == header for name in names
        )

    def _matching(self, folder: str, pattern: str) -> Iterable:
        return self._fs.listStatus(
            self._path(folder),
            getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern),
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the total size of everything under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read(self, path: str, length: int | None = None) -> bytes:
        """Read a small file in full, or only its first ``length`` bytes."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(
                stream.readAllBytes() if length is None else stream.readNBytes(length)
            )
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, so that readers never see a partial write."""
        temp_path = f"{posixpath.dirname(path)}/_{unique_name('draft')}"
        if temp_path.startswith("file:"):
            # Without its native library, Hadoop spawns a process for each file it creates on the local file system.
            (local_path := Path(temp_path.removeprefix("file:"))).parent.mkdir(
                parents=True, exist_ok=True
            )
            local_path.write_bytes(content)
        else:
            self._write(self._path(temp_path), content, overwrite=False)
        self.move(temp_path, path)

    def fill_empty(
        self, folder: str, pattern: str, get_content: Callable[[], bytes]
    ) -> None:
        """Write the result of ``get_content`` to each empty file in the folder that matches ``pattern``."""
        for status in self._fs.globStatus(
            self._path(f"{escape_glob(folder)}/{pattern}")
        ):
            if not status.getLen():
                self._write(status.getPath(), get_content(), overwrite=True)

    def _write(self, hadoop_path: object, content: bytes, overwrite: bool) -> None:
        stream = self._fs.create(hadoop_path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising an error if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(posixpath.dirname(target)))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def new_folder(self, parent: str, label: str, prefix: str = "") -> str:
        """Allocate a unique folder path under ``parent``."""
        folder = f"{parent}/{prefix}{unique_name(label)}"
        self._own_folders.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a folder allocated by :meth:`new_folder` on this instance. No other path can be deleted."""
        self._own_folders.remove(folder)
        self._fs.delete(self._path(folder), True)
