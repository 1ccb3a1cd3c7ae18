"""File access from executor tasks, where the session's Hadoop file systems are unavailable."""

from __future__ import annotations

import sys

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
