"""Helpers for listing and renaming files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from adtally.session import shared_folder

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def literal_path(path: str) -> str:
    """Escape glob characters in `path`, since Spark readers treat paths as glob patterns."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


class FileEntry(NamedTuple):
    """Metadata for a file or folder. Equal entries are assumed to have the same content."""

    name: str
    size: int
    modified_ms: int


class Folder:
    """A handle to a folder that may not exist yet. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        root = self._fs.makeQualified(root)
        self.path: str = root.toString()
        self.depth: int = root.depth()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._locate(name))

    def entries(self, name_filter: Callable[[str], bool]) -> list[FileEntry]:
        """Return the sorted entries matching `name_filter`. Raise if the folder does not exist."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        statuses = self._fs.listStatus(self._locate(""))
        indexed_names = enumerate(self._names_of(statuses))
        matches = (
            (name, statuses[index])
            for index, name in indexed_names
            if name_filter(name)
        )
        return sorted(
            FileEntry(name, s.getLen(), s.getModificationTime()) for name, s in matches
        )

    def names(self, name: str = "", prefix: str = "") -> list[str]:
        """Return the sorted names in a subfolder that start with `prefix`; [] if it is missing."""
        if not self.exists(name):
            return []
        entry_names = self._names_of(self._fs.listStatus(self._locate(name)))
        return sorted(entry for entry in entry_names if entry.startswith(prefix))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under `name`."""
        if not self.exists(name):
            return 0
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def move(self, name: str, target: str) -> None:
        """Rename an entry, raising instead of overwriting if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(self / target)
        destination = self._locate(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._locate(name), destination):
            raise OSError(f"could not rename {self / name} to {self / target}")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield a hidden temporary name and delete anything left under it on exit."""
        name = f"_scratch-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._locate(name), True)

    @contextmanager
    def staged(self, target: str) -> Iterator[str]:
        """Yield a hidden staging name to write to, and commit it as `target` on success."""
        if self.exists(target):
            raise FileExistsError(self / target)
        with self.scratch() as name:
            yield name
            self.move(name, target)

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _names_of(self, statuses: JavaObject) -> list[str]:
        # Fetch the paths from the JVM as one string; a Py4J call per path is slow for long lists.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def _locate(self, name: str) -> JavaObject:
        return self._new_path(self / name)


@contextmanager
def scratch_path(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it on exit."""
    folder = Folder(spark, shared_folder(spark))
    with folder.scratch() as name:
        yield folder / name
