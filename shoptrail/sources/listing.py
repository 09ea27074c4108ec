"""List the input files that Spark's readers silently skip."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from shoptrail.storage.files import HadoopFiles

# Matches names with a leading dot, a leading underscore (except partition directories), or the
# suffix of an in-progress copy.
_HIDDEN_NAME = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


class InputFile(NamedTuple):
    location: str
    size: int


def list_skipped_files(
    spark: SparkSession, folder: str, suffix: str
) -> list[InputFile]:
    """Recursively list the empty or hidden files under ``folder`` that end with ``suffix``.

    As in Spark's readers, ``folder`` may be a glob pattern.
    """
    fs = HadoopFiles(spark, folder)
    return [
        InputFile(f"{root}/{relative_path}", size)
        for root in fs.matching_folders(folder)
        for relative_path, size in fs.walk(root, suffix)
        if size == 0 or is_hidden(relative_path)
    ]


def is_hidden(relative_path: str) -> bool:
    """Return whether Spark treats a file as hidden, based on its name or a parent folder's."""
    *folders, name = relative_path.split("/")
    # Spark lists folders named like Parquet summary files despite their leading underscore.
    folders = [
        f for f in folders if not f.startswith(("_metadata", "_common_metadata"))
    ]
    return any(map(_HIDDEN_NAME.fullmatch, [*folders, name]))
