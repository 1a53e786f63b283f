"""Files that tasks put in place on storage all executors share."""

from __future__ import annotations

import os
import posixpath
import uuid

from pyarrow import fs


def replace_file(path: str, content: bytes) -> None:
    """Write a file at ``path`` (a path or URI) in place of an earlier one.

    On a mounted file system the new file takes the old one's place in a single
    rename.  Object stores do the same when an upload ends.
    """
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(posixpath.dirname(local), recursive=True)
    mounted = isinstance(system, fs.LocalFileSystem)
    target = f"{posixpath.dirname(local)}/_{uuid.uuid4().hex}" if mounted else local
    with system.open_output_stream(target) as stream:
        stream.write(content)
    if mounted:
        os.replace(target, local)
