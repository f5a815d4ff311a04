"""Stored tables that grow by whole loads: new rows are added as new folders, old ones are not rewritten.

A version is a small marker file that lists the data folders of every table.  A load writes its folders
first and its marker last, so all tables change together or none does, and readers of an older version
keep reading it.  Markers are numbered: of two loads that start from the same version, one fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class AppendedTables:
    """The tables under ``root``, as the newest version has them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """Number of the newest version; 0 before the first load."""
        markers = self._path(f"{self.root}/versions")
        if not self._files.exists(markers):
            return 0
        names = [s.getPath().getName() for s in self._files.listStatus(markers)]
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)

    def folders(self, version: int | None = None) -> dict[str, list[str]]:
        """Data folders of every table."""
        version = self.version() if version is None else version
        if not version:
            return {}
        return json.loads(self.spark.read.text(self._marker(version), wholetext=True).first()[0])

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(*self.folders(version)[table])

    def read_added(self, table: str, version: int) -> DataFrame | None:
        """The rows that ``version`` added to ``table``; None if it added none."""
        before = self.folders(version - 1).get(table, [])
        added = [f for f in self.folders(version).get(table, []) if f not in before]
        return self.spark.read.parquet(*added) if added else None

    def folders_with(self, table: str, keys: DataFrame, version: int) -> list[str]:
        """Data folders of ``table`` that hold a row with one of ``keys``, a table of one column."""
        folder = F.element_at(F.split(F.input_file_name(), "/"), -2).alias("folder")
        rows = self.read(table, version).select(keys.columns[0], folder)
        # One name per load that wrote to the table.
        names = {r.folder for r in rows.join(keys, keys.columns, "left_semi").select("folder").distinct().collect()}
        return [f for f in self.folders(version)[table] if f.rsplit("/", 1)[-1] in names]

    def commit(self, tables: Mapping[str, DataFrame], replaced: Collection[str] = (),
               base: int | None = None, without: Collection[str] = ()) -> int:
        """Add rows to ``tables``, or replace those in ``replaced``, in this order as one new version.

        ``base`` is the version that the rows were made from, by default the newest one.  The new version
        leaves out the data folders in ``without``; older versions still have them.
        """
        base = self.version() if base is None else base
        folders = self.folders(base)
        for table, rows in tables.items():
            folder = f"{self.root}/data/{table}/{uuid.uuid4().hex}"
            rows.write.parquet(folder)
            old = [] if table in replaced else [f for f in folders.get(table, []) if f not in without]
            folders[table] = [*old, folder]
        self._publish(base + 1, json.dumps(folders))
        return base + 1

    def _marker(self, version: int) -> str:
        return f"{self.root}/versions/{version:09d}.json"

    def _publish(self, version: int, text: str) -> None:
        """Write the marker under another name first, as readers must not see half of it."""
        draft, marker = self._path(f"{self.root}/drafts/{uuid.uuid4().hex}"), self._path(self._marker(version))
        out = self._files.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        self._files.mkdirs(marker.getParent())
        if self._files.exists(marker) or not self._files.rename(draft, marker):
            raise RuntimeError(f"another load has committed version {version} of {self.root}")
