"""File access for Python tasks on executors, which cannot use Spark's Hadoop client."""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow file system and path."""
    scheme, host, path = re.fullmatch(
        r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?(.*)", location, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    )
    return filesystem, root.rstrip("/") + path


@contextmanager
def open_whole(folder: str, name: str) -> Iterator[NativeFile]:
    """Write to a temporary file and rename it, so that failed, retried or speculative tasks leave no partial output."""
    filesystem, root = resolve_filesystem(folder)
    temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
    target_path = f"{root}/{name}"
    for path in (temp_path, target_path):
        filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=64 << 10
    ) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


register_pickle_by_value(__name__)
