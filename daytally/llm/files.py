"""Files of any store that Arrow knows, opened inside tasks."""

from __future__ import annotations

from pyarrow import fs


def store_and_path(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI, and the path within it."""
    if path.startswith("file:/"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)
