"""Binary files in a folder that all tasks share, on any file system that Arrow opens by URI."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, parts) -> None:
    """Write a file whole or not at all, so a task that runs again or twice leaves one good copy."""
    system, path = _open(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(draft, compression=None) as out:
        for part in parts:
            out.write(part)
    system.move(draft, path)


def open_file(uri: str):
    """A seekable binary stream."""
    system, path = _open(uri)
    return system.open_input_file(path)


def read_file(uri: str) -> bytes:
    with open_file(uri) as source:
        return source.read()
