"""Binary files that tasks write to and read from a shared folder.

Every attempt of a task writes under a name of its own, and readers follow an
index of finished files, so a repeated or lost attempt never leaves a file that
is read twice or half.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A fresh file in ``folder``: its address and a writable stream."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = uuid.uuid4().hex + suffix
    with store.open_output_stream(f"{root}/{name}", compression=None) as out:
        yield f"{folder.rstrip('/')}/{name}", out


@contextmanager
def open_file(address: str) -> Iterator[object]:
    """A seekable stream over a finished file."""
    store, path = fs.FileSystem.from_uri(address)
    with store.open_input_file(path) as stream:
        yield stream
