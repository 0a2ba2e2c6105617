"""Write-ahead journal for crash-safe overwrites of a dataset that is also the input.

Spark's overwrite deletes a directory's old files before moving the new ones in. If the old files were also the
input, a crash between those steps loses the data. The journal stages the full output, records the intent in a
numbered entry, and only then overwrites the target, which makes the overwrite idempotent and safe to retry.
A run only cleans up its own staged data, so data staged by an interrupted run remains in the journal directory.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripmill.frames import materialise
from tripmill.storage import Storage, WorkFolder, join

CommitMetadata = dict[str, Any]


class Journal:
    """Single-writer commit log for one target. Opening it replays any commit that an earlier run left incomplete.

    The ``publish`` callback receives the staged DataFrame and its commit metadata, and overwrites the target.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        publish: Callable[[DataFrame, CommitMetadata], None],
    ):
        self._spark = spark
        self._storage = Storage(spark)
        self._publish = publish
        self._folder = self._storage.qualify(folder)
        entries = self._storage.glob(join(self._folder, "[0-9]*.json"))
        last_entry = (
            json.loads(self._storage.read_text(entries[-1]))
            if entries
            else {"number": 0, "note": {}}
        )
        self._number: int = last_entry["number"]
        self.last_note: CommitMetadata = last_entry["note"]
        if entries and not self._storage.exists(self._file("done")):
            self._finish(spark.read.parquet(last_entry["rows"]))

    def commit(self, df: DataFrame, metadata: CommitMetadata) -> None:
        """Publish ``df`` with JSON-serialisable ``metadata``. After a crash, either both are committed or neither."""
        staging = WorkFolder(self._spark, "staged", parent=self._folder)
        path = join(staging.path, "rows")
        staged_df = materialise(df, path)
        self._number += 1
        self.last_note = metadata
        self._storage.create_text(
            self._file("json"),
            json.dumps({"number": self._number, "rows": path, "note": metadata}),
        )
        self._finish(staged_df)
        staging.remove()

    def _finish(self, staged_df: DataFrame) -> None:
        self._publish(staged_df, self.last_note)
        self._storage.touch(self._file("done"))

    def _file(self, extension: str) -> str:
        return join(self._folder, f"{self._number:012}.{extension}")
