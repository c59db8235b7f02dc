"""Plain files in the cluster's shared folder, on any file system its path names."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" not in path and path.startswith("file:"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def write_bytes(path: str, content: bytes) -> str:
    """Write a new file, its folder included; gives back the path."""
    system, inner = open_folder(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner, compression=None) as out:
        out.write(content)
    return path


def map_array(path: str) -> np.ndarray:
    """A file of 32-bit integers, mapped into memory where the file system is mounted."""
    system, inner = open_folder(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.frombuffer(pa.memory_map(inner).read_buffer(), dtype="<i4")
    with system.open_input_file(inner) as file:
        return np.frombuffer(file.read(), dtype="<i4")
