"""Byte streams that executors open on any file system pyarrow can reach (local, HDFS, S3, GCS)."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def open_writer(path: str) -> pa.NativeFile:
    """A new file for sequential writing; its folder is created."""
    system, name = _resolve(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None, buffer_size=1 << 20)


def open_reader(path: str) -> pa.NativeFile:
    """A file for sequential reading."""
    system, name = _resolve(path)
    return system.open_input_stream(name, compression=None, buffer_size=1 << 20)
