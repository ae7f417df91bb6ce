"""Raw files in storage that all executors share, written and read by tasks.

A task writes each file under a name of its own and returns the name with its
result. Only names in a finished result are ever read, so a repeated or failed
task leaves nothing that others would see.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def create(folder: str, name: str):
    """Open a new file in ``folder`` for writing: its path and its stream."""
    path = os.path.join(folder, f"{name}-{uuid.uuid4().hex}")
    system, inner = file_system(path)
    system.create_dir(os.path.dirname(inner), recursive=True)
    return path, system.open_output_stream(inner)


def write_array(folder: str, name: str, values: np.ndarray) -> str:
    """Write one array as raw bytes and return its path."""
    path, out = create(folder, name)
    with out:
        out.write(np.ascontiguousarray(values).data)
    return path


def map_array(path: str, dtype) -> np.ndarray:
    """The array in a file: memory-mapped where the storage is mounted, else read."""
    system, inner = file_system(path)
    if not isinstance(system, fs.LocalFileSystem):
        with system.open_input_file(inner) as f:
            return np.frombuffer(f.read(), dtype=dtype)
    return np.memmap(inner, dtype=dtype, mode="r") if os.path.getsize(inner) else np.zeros(0, dtype=dtype)
