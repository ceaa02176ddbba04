"""File access from executor tasks, where the Hadoop FileSystem API is unavailable."""

import re

from pyarrow import fs

_QUALIFIED_PATH_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(.*)", re.DOTALL)


def resolve_path(
    qualified_path: str, memory_map: bool = False
) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a result of ``files.qualify_path``.

    All characters in the path are treated literally.
    """
    scheme, authority, path = _QUALIFIED_PATH_PATTERN.fullmatch(qualified_path).groups(
        ""
    )
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=memory_map), path
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + path
