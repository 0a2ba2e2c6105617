"""Read landing directories as streams and start ``foreachBatch`` queries."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmill.feeds import GREEN, PERIOD_COLUMNS, SHARED_COLUMNS, YELLOW, Feed
from tripmill.operators.harmonise import TaggedFeed, harmonise
from tripmill.storage import Storage, join

OWNER_MARKER = "_stream_id"

BatchWriter = Callable[[DataFrame, int], None]


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(path)


def read_feed(
    spark: SparkSession, path: str, feed: Feed, max_files_per_trigger: int | None = None
) -> DataFrame:
    return read_landing(spark, path, feed.delivered_schema, max_files_per_trigger)


def read_trips(
    spark: SparkSession,
    yellow_path: str,
    green_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Union both metered feeds into one stream with the shared columns, delivery period and ``service_type``."""
    paths = {YELLOW: yellow_path, GREEN: green_path}
    feeds = [
        TaggedFeed.of(feed, read_feed(spark, path, feed, max_files_per_trigger))
        for feed, path in paths.items()
    ]
    return harmonise(feeds, [*SHARED_COLUMNS, *PERIOD_COLUMNS])


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, stream_df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(write_batch)
            .trigger(**trigger)
            .start(checkpointLocation=self.checkpoint)
        )

    def stream_id(self, spark: SparkSession) -> str:
        """Return the running query's ID. Like the batch ID sequence, it persists for the lifetime of the checkpoint."""
        return json.loads(Storage(spark).read_text(join(self.checkpoint, "metadata")))[
            "id"
        ]

    def start_as_owner(
        self, stream_df: DataFrame, output: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Start a stream whose output is keyed by batch ID and must therefore belong to a single checkpoint.

        A new checkpoint restarts batch IDs at 0, so its batches would overwrite existing ones or be mistaken for replays.
        The first stream to write creates an owner marker, and any other stream fails before modifying the output.
        """

        def write_batch_as_owner(batch_df: DataFrame, batch_id: int) -> None:
            storage = Storage(batch_df.sparkSession)
            marker_path = join(output, OWNER_MARKER)
            stream_id = self.stream_id(batch_df.sparkSession)
            if not storage.exists(marker_path):
                storage.create_text(marker_path, stream_id)
            if storage.read_text(marker_path) != stream_id:
                raise RuntimeError(
                    f"{output} was written with another checkpoint; resume that, or use a new output"
                )
            write_batch(batch_df, batch_id)

        return self.start(stream_df, write_batch_as_owner)
