"""Exactly-once merges of batches into a stored, versioned Parquet table.

Layout under ``root``:

* ``data/commit=<id>/``  what one commit wrote: the whole new content of every
                         partition that it touched, written once;
* ``_commits/<number>``  one marker per commit.  It names the batches merged so
                         far and the folder with each partition's current version.

Only the marker makes a commit count, and it appears in one step.  A reader
takes the newest marker and so sees the whole table as of one commit, also
while the next one is being written.  A commit stopped before its marker leaves
a folder that nothing refers to, and is simply computed again.

Versions that are no longer current stay in place for readers that still use
them; remove them by age, as the storage's retention allows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.sinks.storage import list_names, read_marker, write_marker

MergeFn = Callable[[DataFrame | None, DataFrame], DataFrame]


class VersionedMerge:
    """A stored table, whole or partitioned by one column, that batches are merged into."""

    def __init__(self, root: str, partition_by: str | None = None):
        self.root = root.rstrip("/")
        self.partition_by = partition_by

    def _state(self, spark: SparkSession) -> dict:
        names = [n for n in list_names(spark, f"{self.root}/_commits") if not n.startswith(".")]
        if not names:
            return {"commits": 0, "batches": {}, "versions": {}, "schema": None}
        return json.loads(read_marker(spark, f"{self.root}/_commits/{names[-1]}"))

    def _mark(self, spark: SparkSession, state: dict) -> None:
        marker, text = f"{self.root}/_commits/{state['commits']:08d}", json.dumps(state)
        write_marker(spark, marker, text)
        if read_marker(spark, marker) != text:
            raise RuntimeError(f"another merge took {marker}; nothing of this one was stored")

    def committed_batches(self, spark: SparkSession) -> dict[str, int]:
        """The batches merged so far, each with how far it was read."""
        return self._state(spark)["batches"]

    def versions(self, spark: SparkSession) -> dict[str, str]:
        """The folder under ``data`` that holds each partition's current version."""
        return self._state(spark)["versions"]

    def table(self, spark: SparkSession) -> DataFrame | None:
        """The table as of the newest commit; None before anything was stored."""
        return self._read(spark, self._state(spark))

    def _read(self, spark: SparkSession, state: dict) -> DataFrame | None:
        if not state["versions"]:
            return None
        schema = StructType.fromJson(state["schema"])
        paths = [f"{self.root}/data/{folder}" for folder in state["versions"].values()]
        stored = spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths)
        return stored.select(*schema.names)

    def commit(self, spark: SparkSession, batches: Mapping[str, int], rows: DataFrame,
               merge: MergeFn) -> None:
        """Merge ``rows`` (the data of ``batches``) into the table, exactly once.

        ``merge`` gets the table and the rows, and returns the whole new content
        of every partition that the rows touch.
        """
        state = self._state(spark)
        folder = f"commit={state['commits'] + 1:08d}-{uuid.uuid4().hex[:12]}"
        merged = merge(self._read(spark, state), rows)
        writer = merged.write.partitionBy(self.partition_by) if self.partition_by else merged.write
        writer.parquet(f"{self.root}/data/{folder}")
        written = {"": folder}
        if self.partition_by:
            written = {name: f"{folder}/{name}" for name in list_names(spark, f"{self.root}/data/{folder}")
                       if name.startswith(f"{self.partition_by}=")}
        self._mark(spark, {"commits": state["commits"] + 1, "batches": state["batches"] | dict(batches),
                           "versions": state["versions"] | written, "schema": merged.schema.jsonValue()})
