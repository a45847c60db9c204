"""Folder operations and versioned folders on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from shelfprice.session import shared_folder


class Folder:
    """A path with the file system operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def shared(cls, spark: SparkSession) -> Folder:
        """Return this library's subfolder of the cluster's shared folder."""
        return cls(spark, shared_folder(spark)) / "shelfprice"

    @classmethod
    def given_or_new(cls, spark: SparkSession, path: str | None) -> Folder:
        """Return the folder at ``path``, defaulting to a unique one under the shared folder."""
        return (
            cls(spark, path) if path else cls.shared(spark) / f"run-{uuid.uuid4().hex}"
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def size_and_time(self) -> list[int]:
        """Return the file's size and modification time."""
        fs, path = self._resolve()
        status = fs.getFileStatus(path)
        return [status.getLen(), status.getModificationTime()]

    def as_glob(self) -> str:
        """Return the path with glob metacharacters escaped, so that it matches only itself."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def names_descending(self, pattern: str = "*") -> Iterator[str]:
        """Yield the names of entries matching a glob pattern, in reverse lexicographic order."""
        fs, glob = (Folder(self.spark, self.as_glob()) / pattern)._resolve()
        for entry in reversed(fs.globStatus(glob) or ()):
            yield entry.getPath().getName()

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_file = Folder(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self) -> tuple[Any, Any]:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Version:
    """One subfolder of a ``VersionedFolder`` and the metadata (``notes``) published with it."""

    name: str
    path: str
    notes: dict[str, Any]

    @property
    def number(self) -> int:
        """The version number, which increases with each publish."""
        return _parse_version_number(self.name)


class VersionedFolder:
    """Numbered version subfolders that become visible once a commit marker is written.

    An interrupted write leaves a folder without a marker, which readers ignore.
    Versions are never overwritten or deleted, so readers of older versions are unaffected.
    """

    _MARKER = "_PUBLISHED"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def publish(self, write_fn: Callable[[Version], None], **metadata: Any) -> Version:
        """Call ``write_fn`` to populate the next version's folder, then commit the version."""
        number = _parse_version_number(next(self._names(), "v0")) + 1
        name = f"v{number:09d}-{uuid.uuid4().hex[:8]}"
        version = Version(name, (self.folder / name).path, metadata)
        write_fn(version)
        (self.folder / name / self._MARKER).write_text(json.dumps(metadata))
        return version

    def record(self, **metadata: Any) -> Version:
        """Publish a metadata-only version."""
        return self.publish(lambda _: None, **metadata)

    def get(self, name: str) -> Version | None:
        """Return the named version, or None if it is not published."""
        marker = self.folder / name / self._MARKER
        if not marker.exists():
            return None
        return Version(name, (self.folder / name).path, json.loads(marker.read_text()))

    def newest_first(self) -> Iterator[Version]:
        """Lazily iterate over the published versions, newest first."""
        return filter(None, map(self.get, self._names()))

    def newest(self) -> Version | None:
        """Return the latest published version, if any."""
        return next(self.newest_first(), None)

    def _names(self) -> Iterator[str]:
        return self.folder.names_descending("v[0-9]*")


def _parse_version_number(name: str) -> int:
    return int(name.removeprefix("v").partition("-")[0])
