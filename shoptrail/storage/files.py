"""Helpers for small control files and renames on the Hadoop file system Spark uses for a path."""

import functools
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import SparkSession

# Object stores implement a rename as a copy, which is I/O-bound, so run renames concurrently.
PARALLEL_MOVES = 32


class HadoopFiles:
    """A wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file, creating the target's parent directory if needed."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, targets_by_source: Mapping[str, str]) -> None:
        """Rename files concurrently, given a mapping from source path to target path."""
        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(pool.map(self.move, targets_by_source, targets_by_source.values()))

    def move_parquet_files(self, source: str, target: str) -> None:
        """Move all Parquet files under ``source`` to ``target``, preserving relative paths."""
        relative_paths = [path for path, _ in self.walk(source, ".parquet")]
        self.move_all(
            {f"{source}/{path}": f"{target}/{path}" for path in relative_paths}
        )

    def matching_folders(self, pattern: str) -> list[str]:
        """Return the fully qualified directories matching a literal path or glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [
            status.getPath().toString() for status in matches if status.isDirectory()
        ]

    def size(self, directory: str) -> int:
        """Return the total size of a directory in bytes, or 0 if it does not exist."""
        exists = self.exists(directory)
        return (
            self._system.getContentSummary(self._path(directory)).getLength()
            if exists
            else 0
        )

    def walk(self, directory: str, suffix: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of each file ending in ``suffix``.

        Unlike Spark's listing, this includes empty files and names that start with ``_`` or ``.``.
        """
        for path, is_dir, size in self._list(
            directory, "getPath", "isDirectory", "getLen"
        ):
            name = path.rpartition("/")[2]
            if is_dir == "true":
                nested_files = self.walk(f"{directory}/{name}", suffix)
                yield from ((f"{name}/{file}", size) for file, size in nested_files)
            elif name.endswith(suffix):
                yield name, int(size)

    def _list(self, directory: str, *getters: str) -> Iterator[tuple[str, ...]]:
        """Return each entry's getter values as strings, avoiding per-entry JVM calls."""
        get_iterator, make_invoker, collect, join = self._bulk_functions
        statuses = self._system.listStatus(self._path(directory))
        columns = [
            join(collect(get_iterator(statuses), make_invoker(name)), "\0")
            for name in getters
        ]
        return zip(*[column.split("\0") for column in columns if column])

    @functools.cached_property
    def _bulk_functions(self) -> tuple[Callable, ...]:
        commons = self._jvm.org.apache.commons
        return (
            commons.collections4.IteratorUtils.getIterator,
            commons.collections4.TransformerUtils.invokerTransformer,
            commons.collections4.CollectionUtils.collect,
            commons.lang3.StringUtils.join,
        )

    def make_own_folder(self, parent: str, prefix: str) -> str:
        """Create and track a uniquely named directory. Only tracked directories can be deleted."""
        directory = f"{parent}/{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._path(directory))
        self._own_folders.add(directory)
        return directory

    def remove_own_folders(self) -> None:
        """Delete the directories that this instance created with :meth:`make_own_folder`."""
        while self._own_folders:
            self._system.delete(self._path(self._own_folders.pop()), True)
