"""Audits of a storage listing with one row per object: ``object_path`` and ``size_bytes``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.values import integer_divide

MONTH_FOLDER_PATTERN = "(?s)^(.*?/pq/[a-z]+/[0-9]{4}/[0-9]{2})/"
IS_DATA_FILE = "endswith(name, '.parquet') AND NOT contains(name, '/') AND left(name, 1) NOT IN ('.', '_')"
FOLDER_STATUS = """
CASE
    WHEN NOT has_marker THEN 'unfinished'
    WHEN data_files = 0 THEN 'empty'
    WHEN hollow_files > 0 THEN 'broken'
    ELSE 'complete'
END
"""


def _summarise_month_folders(listing: DataFrame) -> DataFrame:
    is_temp_file = "startswith(name, '_temporary/')"
    return (
        listing.withColumn(
            "folder", F.regexp_extract("object_path", MONTH_FOLDER_PATTERN, 1)
        )
        .withColumn("name", F.expr("substring(object_path, length(folder) + 2)"))
        .withColumn("data_size", F.expr(f"IF({IS_DATA_FILE}, size_bytes, NULL)"))
        .filter("folder <> ''")
        .groupBy("folder")
        .agg(
            F.expr("count(data_size) AS data_files"),
            F.expr("coalesce(sum(data_size), 0) AS data_bytes"),
            F.expr("count_if(data_size = 0) AS hollow_files"),
            F.expr("bool_or(name = '_SUCCESS') AS has_marker"),
            F.expr(f"count_if({is_temp_file}) AS leftovers"),
            F.expr(f"sum(IF({is_temp_file}, size_bytes, 0)) AS leftover_bytes"),
        )
        .withColumn("status", F.expr(FOLDER_STATUS))
    )


def audit_completeness(listing: DataFrame) -> DataFrame:
    """Report each month folder's data files, temporary files and status: unfinished, empty, broken or complete."""
    return _summarise_month_folders(listing).select(
        "folder", "data_files", "data_bytes", "has_marker", "leftovers", "status"
    )


def find_compaction_candidates(
    listing: DataFrame, target_file_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Return complete folders with more data files than the target size needs, and their temporary file bytes."""
    target_file_count = integer_divide(
        F.col("data_bytes") + (target_file_bytes - 1), target_file_bytes
    )
    return (
        _summarise_month_folders(listing)
        .withColumn("needed_files", target_file_count)
        .filter("status = 'complete' AND data_files > needed_files")
        .select("folder", "data_files", "data_bytes", "needed_files", "leftover_bytes")
    )
