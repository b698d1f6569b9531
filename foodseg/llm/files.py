"""Files in the shared work folder, as tasks written in Python open them."""

from __future__ import annotations

from pyarrow.fs import FileSystem

# Schemes that Hadoop and Arrow name differently.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://"}


def shared_file(path: str) -> tuple[FileSystem, str]:
    """The file system of a path that Spark can read, and the path in it."""
    for ours, theirs in SCHEMES.items():
        if path.startswith(ours):
            path = theirs + path.removeprefix(ours)
    return FileSystem.from_uri(path)
