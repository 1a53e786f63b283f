"""Files that tasks write to, and read from, the storage all executors share."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs


def open_output(path: str):
    """A binary stream to a new file at ``path`` (a path or URI); folders are made."""
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(posixpath.dirname(local), recursive=True)
    return system.open_output_stream(local)


def open_input(path: str):
    """A seekable binary file for range reads."""
    system, local = fs.FileSystem.from_uri(path)
    return system.open_input_file(local)


def attempt_path(folder: str, suffix: str) -> str:
    """A path no other attempt of a task uses, so a repeated task spoils nothing.

    Files of failed attempts stay but are in no manifest, and so are never read.
    """
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
