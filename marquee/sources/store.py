"""Saving and loading job outputs and model tables as Parquet.

A store is a folder (on storage every executor reaches) with a sub-folder for
each named table.  Releases keep the stores of successive runs side by side and
say which one is current.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", **options) -> DataFrame:
        """Write a new table and return it as read again; an existing one is never replaced."""
        writer = df.write
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.format(fmt).save(self.path(name))
        return self.read(name, fmt, **options) if fmt == "parquet" else df

    def read(self, name: str, fmt: str = "parquet", schema: str | None = None, **options) -> DataFrame:
        reader = self.spark.read.format(fmt)
        if schema:
            reader = reader.schema(schema)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load(self.path(name))

    def write_json(self, name: str, obj) -> None:
        """Small metadata (names, parameters) as a one-row text table."""
        self.spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1).write.text(self.path(name))

    def read_json(self, name: str):
        return json.loads(self.spark.read.text(self.path(name)).first()["value"])


class Entry(NamedTuple):
    """One line of the publishing history: from ``place`` on, readers get ``release``, kept in ``folder``."""

    place: int
    release: int
    folder: str


class Releases:
    """Releases of a model or table set, of which readers see one at a time.

    Every run writes a draft, a store in a folder of its own.  Publishing it adds
    one small numbered file to the history, and readers follow the last file
    that is complete.  So they get a release whole or not at all, a run that
    stops early changes nothing, and what was read from an earlier release stays
    readable.  Nothing is overwritten or removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = lambda *parts: jvm.org.apache.hadoop.fs.Path(posixpath.join(self.root, *parts))
        self._files = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def draft(self) -> Store:
        return Store(self.spark, posixpath.join(self.root, "releases", uuid.uuid4().hex))

    def history(self) -> list[Entry]:
        """All publications, first to last; unfinished entries are passed over."""
        folder = self._path("published")
        places = sorted(int(f.getPath().getName()) for f in self._files.listStatus(folder)) if self._files.exists(folder) else []
        found = []
        for place in places:
            stream = self._files.open(self._path("published", f"{place:08d}"))
            try:
                text = bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
            if text.endswith("\n"):
                release, name = text.split()
                found.append(Entry(place, int(release), name))
        return found

    def publish(self, store: Store) -> int:
        """Make a finished store current and return its release number, which an earlier publication keeps."""
        name = posixpath.basename(store.root)
        while True:
            history = self.history()
            known = {e.folder: e.release for e in history}
            release = known.get(name, max(known.values(), default=0) + 1)
            folder = self._path("published")
            taken = [int(f.getPath().getName()) for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
            target = self._path("published", f"{max(taken, default=0) + 1:08d}")
            if self._create(target, f"{release} {name}\n"):
                return release

    def _create(self, path, text: str) -> bool:
        """Create a file unless another publication has just taken its number."""
        try:
            stream = self._files.create(path, False)
        except Exception:
            if self._files.exists(path):
                return False
            raise
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return True

    def _store(self, entry: Entry) -> Store:
        return Store(self.spark, posixpath.join(self.root, "releases", entry.folder))

    def current(self) -> Store | None:
        history = self.history()
        return self._store(history[-1]) if history else None

    def current_number(self) -> int | None:
        history = self.history()
        return history[-1].release if history else None

    def go_back(self, release: int) -> Store:
        """Make an earlier release current again."""
        store = next((self._store(e) for e in self.history() if e.release == release), None)
        if store is None:
            raise KeyError(f"there is no release {release}")
        self.publish(store)
        return store

    def current_or_new(self, fill: Callable[[Store], object], renew: bool = False) -> Store:
        """The current release; if there is none or with ``renew``, a new one that ``fill`` writes."""
        store = None if renew else self.current()
        if store is None:
            store = self.draft()
            fill(store)
            self.publish(store)
        return store
