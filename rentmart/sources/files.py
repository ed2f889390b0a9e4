"""File utilities for any file system that Spark can access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def names(self, folders_only: bool = False) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName()
            for entry in entries
            if not folders_only or entry.isDirectory()
        )

    def nr_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when a data file is added, removed or rewritten, even at the same size."""
        status = self._files.getFileStatus(self._path)
        if status.isFile():
            return f"{status.getLen()}-{status.getModificationTime()}"
        files = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.uri)
        )
        digest = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        return files.selectExpr(f"concat_ws('-', count(*), {digest})").first()[0]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically, so readers never see partial content."""
        temp_file = Location(
            self._spark,
            f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}",
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder without overwriting an existing target."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"{target.uri} exists already; is another job writing there?"
            )

    def remove(self) -> None:
        """Delete this path recursively. Intended for scratch folders created by the current run."""
        self._files.delete(self._path, True)


class Journal:
    """An append-only log of JSON records in a folder, numbered from 1. Each record is written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0

    def _record(self, number: int) -> Location:
        return Location(self._spark, f"{self._folder}/{number:010d}.json")

    def __len__(self) -> int:
        """Return the record count, using exponential search to avoid listing a long journal."""
        step = 1
        while step:
            if self._record(self._known + step).exists():
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def get(self, number: int) -> dict[str, Any] | None:
        """Return record ``number``, or None if ``number`` is less than 1."""
        return json.loads(self._record(number).read_text()) if number > 0 else None

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the journal is empty."""
        return self.get(len(self))

    def add(self, number: int, record: dict[str, Any]) -> None:
        """Add record ``number``; raises ``FileExistsError`` if another writer added it first."""
        self._record(number).create_text(json.dumps(record, indent=1))
