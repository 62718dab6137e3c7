"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, suffix: str):
    """Open a new file in ``folder`` (path or URI); returns (path, stream).

    The name is unique, so a task that runs again writes another file, and
    only files named in the table that the job returns count.
    """
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{root}/{name}", compression=None)


def open_ranges(path: str):
    """Open a file for reads at given offsets."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)
