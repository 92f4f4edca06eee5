"""Opening files inside tasks, on whatever storage the cluster shares."""

from __future__ import annotations

import re

from pyarrow import fs


def _address(path: str) -> str:
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/(?!/)", "file:///", path.rstrip("/")))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path on it; Spark's ``s3a`` and ``s3n`` names are understood too."""
    return fs.FileSystem.from_uri(_address(path))


def data_files(path: str) -> list[tuple[str, int]]:
    """Full name and size of the file ``path``, or of the files below it that are not hidden, in order of their names."""
    store, root = open_store(path)
    info = store.get_file_info(root)
    found = [info] if info.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
    inside = [f for f in found if f.is_file and not re.search(r"/[._]", f.path[len(root) :])]
    return sorted((_address(path).removesuffix(root) + f.path, f.size) for f in inside)
