"""Match records against the line id ranges of load chunks with a sweep line instead of a range join.

Chunks may overlap, nest or span a whole file, so a range join could grow quadratically. Instead, chunk boundaries
are sorted together with the records, and two running totals give the chunks per record and the records per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.running import id_bucket, with_running_totals

# Sort order for events at the same line id, which makes both range bounds inclusive.
START, RECORD, END = -1, 0, 1


def build_chunk_boundary_events(chunks: DataFrame) -> DataFrame:
    """Return a start and an end row per chunk, each with ``line_id`` and ``event``. Reversed ranges are dropped."""
    return chunks.filter("first_line_id <= last_line_id").selectExpr(
        "*",
        f"stack(2, first_line_id, {START}, last_line_id, {END}) AS (line_id, event)",
    )


def compute_chunk_coverage(records: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return one row per record and one per distinct chunk start or end position.

    ``event`` is the row type, ``depth`` is the number of chunks covering a record, and ``records_so_far`` is
    the running record count within the file.
    """
    boundaries = (
        build_chunk_boundary_events(chunks)
        .groupBy("file_id", "line_id", "event")
        .agg(F.expr("-sum(event) AS opened"))
    )
    events = records.withColumn("event", F.lit(RECORD)).unionByName(
        boundaries, allowMissingColumns=True
    )
    increments = {
        "depth": F.zeroifnull("opened"),
        "records_so_far": (F.col("event") == RECORD).cast("int"),
    }
    totals_df = with_running_totals(
        events, ["file_id"], ["line_id", "event"], id_bucket("line_id"), increments
    )
    return totals_df.select(*records.columns, "event", *increments)
