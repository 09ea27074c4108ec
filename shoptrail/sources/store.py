"""Open files directly from storage on executors, for content that Spark's readers cannot load.

This module is serialized with each task and imports nothing else from the library.
"""

from typing import BinaryIO
from urllib.parse import quote

import pyarrow.fs


def open_in_place(location: str) -> BinaryIO:
    """Open a seekable stream for a Hadoop-style ``location``, which must include the scheme."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return open(path, "rb")
    scheme = "s3" if scheme == "s3a" else scheme
    fs, path = pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
    return fs.open_input_file(path)
