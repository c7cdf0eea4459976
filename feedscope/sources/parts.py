"""Tables made of parts that can be added or replaced one by one.

A part is what one batch or one day of the feed added.  Rows go to a folder of
their own first; then one row for each part in the table's log says where its
current rows are.  So a reader sees a part whole or not at all, a failed write
leaves nothing behind that counts, and a replaced part needs no other file to be
touched.  Nothing is ever deleted: ``replaced_folders`` names what may be.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "part string, folder string, version long"


@dataclass(frozen=True)
class PartTable:
    """The table at ``path``; ``schema`` is that of its rows.  One writer at a time may replace parts."""

    spark: SparkSession
    path: str
    schema: str

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: str) -> PartTable:
        """A new, empty table; an error if ``path`` exists."""
        spark.createDataFrame([], LOG).write.parquet(f"{path}/log")
        return cls(spark, path, schema)

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log")

    def current(self) -> dict[str, str]:
        """The folder and version of every part.

        Two deliveries of a batch may both be logged as its first version; every reader takes the same one.
        """
        latest = self._log().groupBy("part").agg(F.max(F.struct("version", "folder")).alias("v"))
        return {r["part"]: (r["v"]["folder"], r["v"]["version"]) for r in latest.collect()}  # one row for each part

    def write(self, rows: DataFrame, parts: Iterable[str]) -> None:
        """Makes ``rows``, which name their ``part``, the current rows of all ``parts``; some may have none."""
        folder, versions = uuid.uuid4().hex, self.current()
        (rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/data/folder={folder}"))
        log = [(part, folder, versions.get(part, ("", 0))[1] + 1) for part in sorted(set(parts))]
        self.spark.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The current rows with their ``part``, of all parts or of some; no other folder is read."""
        current = self.current()
        chosen = [f"{current[p][0]}/{p}" for p in (current if parts is None else parts) if p in current]
        if not chosen:
            return self.spark.createDataFrame([], f"{self.schema}, part string")
        rows = self.spark.read.schema(f"{self.schema}, folder string, part string").parquet(f"{self.path}/data")
        return rows.where(F.concat_ws("/", "folder", "part").isin(chosen)).drop("folder")

    def replaced_folders(self) -> list[str]:
        """Folders that hold no current part, for the table's owner to delete once no reader uses them."""
        used = {folder for folder, _ in self.current().values()}
        return [f"{self.path}/data/folder={r['folder']}" for r in self._log().select("folder").distinct().collect() if r["folder"] not in used]
