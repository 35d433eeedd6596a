"""File-system access by path or URI (local, HDFS, object stores) through ``pyarrow.fs``."""

from __future__ import annotations


def filesystem(path: str):
    """``(fs, path_in_fs)`` for a plain path, a ``file:`` path or a URI."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return fs.LocalFileSystem(), path


def list_names(path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    from pyarrow.fs import FileSelector

    fs, base = filesystem(path)
    infos = fs.get_file_info(FileSelector(base, allow_not_found=True))
    return sorted(i.base_name for i in infos)


def exists(path: str) -> bool:
    from pyarrow.fs import FileType

    fs, base = filesystem(path)
    return fs.get_file_info(base).type != FileType.NotFound
