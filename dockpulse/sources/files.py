"""Basic folder operations for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PARALLEL_MOVES = 16
_MAX_PENDING_MOVES = 1024
_SAMPLE_PATHS = 8


class Folder:
    """A folder on a Hadoop-compatible file system. Handles paths only, never file contents."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} does not name an entry of {self.path}")
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._path)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)
        return self

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subfolders, excluding hidden ones."""
        return [name for name, is_folder in self._entries() if is_folder]

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, whose parent must exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def publish_to(
        self, target: Folder, rename: Callable[[str], str] = str
    ) -> list[str]:
        """Move data files to matching subfolders of ``target`` and return a sample of new paths.

        Folders are listed lazily, one at a time, and files are moved concurrently in batches.
        """
        moves = self._moves(target, rename)
        sample_paths = []
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            while batch := list(islice(moves, _MAX_PENDING_MOVES)):
                for future in [
                    pool.submit(source.move_to, dest) for source, dest in batch
                ]:
                    future.result()
                sample_paths = sample_paths or [
                    dest.path for _, dest in batch[:_SAMPLE_PATHS]
                ]
        return sample_paths

    def _moves(
        self, target: Folder, rename: Callable[[str], str]
    ) -> Iterator[tuple[Folder, Folder]]:
        target.create()
        for name, is_folder in self._entries():
            if is_folder:
                yield from (self / name)._moves(target / name, rename)
            else:
                yield self / name, target / rename(name)

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _entries(self) -> list[tuple[str, bool]]:
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        entries = [
            (status.getPath().getName(), status.isDirectory()) for status in statuses
        ]
        return sorted(entry for entry in entries if not entry[0].startswith(("_", ".")))


class ManagedFolder(Folder):
    """A new, empty, uniquely named folder. The library only ever deletes folders of this type."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/dockpulse-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._fs.delete(self._path, True)
