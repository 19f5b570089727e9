"""Folder operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import SparkSession

CONCURRENT_RENAMES = 16


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid as both a folder name and a SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class Folder:
    """A Hadoop FileSystem wrapper for listings, renames and small text files. Table I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    @staticmethod
    def from_url(spark: SparkSession, url: str) -> Folder:
        """Build a ``Folder`` from a percent-encoded location, as returned by the catalog."""
        return Folder(spark, unquote(url))

    @property
    def url(self) -> str:
        return self._path.toUri().toASCIIString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def _entry(self, name: str):
        return self._to_path(f"{self.uri}/{name}")

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def sizes(self) -> dict[str, int]:
        """Return the size of each entry in bytes, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._path)
        }

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        return self._fs.rename(self._entry(name), self._entry(new_name))

    def move_files(self, name_mapping: Mapping[str, str], target: Folder) -> None:
        """Move files to ``target`` concurrently, renaming them according to ``name_mapping``."""

        def move_file(name: str) -> bool:
            return self._fs.rename(self._entry(name), target._entry(name_mapping[name]))

        with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
            if not all(pool.map(move_file, name_mapping)):
                raise OSError(f"cannot move the files of {self.uri} to {target.uri}")


class ManagedFolder(Folder):
    """A uniquely named folder under ``parent``. The library only ever deletes folders of this type."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = unique_name(prefix)
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")

    def remove_at_exit(self) -> None:
        self.create()
        self._fs.deleteOnExit(self._path)

    def renamed_to(self, target: Folder) -> None:
        """Update this object's path after the folder has been renamed to ``target``."""
        self._path, self.uri = target._path, target.uri

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class VersionedFolder:
    """A folder of numbered versions (``v00000001``, ``v00000002``, ...), where the highest is current.

    Each version is staged in a hidden folder and published with a single rename, so readers never
    see a partial version. Requires a file system with atomic folder renames, such as HDFS.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._last_seen = 0

    @staticmethod
    def _name(version: int) -> str:
        return f"v{version:08d}"

    def __getitem__(self, version: int) -> Folder:
        return self.folder / self._name(version)

    def latest(self) -> int:
        """Return the latest published version, or 0 if there is none.

        The folder is listed once; later calls probe forward from the cached version.
        """
        version = self._last_seen
        if not self.folder.holds(self._name(version)):
            version = max(
                (
                    int(name[1:])
                    for name in self.folder.names()
                    if re.fullmatch("v[0-9]+", name)
                ),
                default=0,
            )
        while self.folder.holds(self._name(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def draft(self) -> ManagedFolder:
        """Create a hidden staging folder with an owner marker file named after it."""
        staging_dir = ManagedFolder(self.folder, "_draft")
        staging_dir.write_text(f"{staging_dir.name}.owner", "")
        return staging_dir

    def publish(self, staging_dir: ManagedFolder, version: int) -> bool:
        """Publish ``staging_dir`` as ``version``. Return False if another writer published that version first.

        If the target exists, Hadoop moves the source *into* it and still reports success, so the owner
        marker at the version's root identifies which writer won a race. The losing writer keeps its
        staging folder.
        """
        version_name = self._name(version)
        if self.folder.holds(version_name):
            return False
        self.folder.rename(staging_dir.name, version_name)
        if not self.folder.holds(version_name):
            raise OSError(f"cannot rename {staging_dir.uri} to {version_name}")
        if self.folder.holds(f"{version_name}/{staging_dir.name}"):
            self.folder.rename(f"{version_name}/{staging_dir.name}", staging_dir.name)
        if published := self.folder.holds(f"{version_name}/{staging_dir.name}.owner"):
            staging_dir.renamed_to(self[version])
        return published
