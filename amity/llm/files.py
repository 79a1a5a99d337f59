"""Plain files in the shared folder, opened from inside tasks."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.fs


def _locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if "://" not in path:
        path = f"file://{os.path.abspath(path.removeprefix('file:'))}"
    return pyarrow.fs.FileSystem.from_uri(path)


def open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of ``folder`` and the path in it; makes the folder if need be."""
    store, root = _locate(folder)
    store.create_dir(root, recursive=True)
    return store, root


def open_random(path: str) -> pa.NativeFile:
    """A memory map where the file system is mounted, else a random-access file."""
    store, name = _locate(path)
    return pa.memory_map(name) if isinstance(store, pyarrow.fs.LocalFileSystem) else store.open_input_file(name)
