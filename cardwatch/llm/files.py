"""Binary files in a folder that all machines share, written from Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """Open a file with a name of its own: a task that runs twice never writes to the file of its first attempt."""
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def open_file(uri: str) -> NativeFile:
    """Open a file for reading at any position."""
    store, path = FileSystem.from_uri(uri)
    return store.open_input_file(path)
