"""Apply republished monthly files to a lake. Valid versions overwrite the whole partition; invalid ones are skipped."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Row

from tripmill.feeds import DELIVERY_COLUMNS, Delivery
from tripmill.frames import collect_metadata_rows, create_local_df
from tripmill.jobs.store import store_files
from tripmill.operators.records import CsvText
from tripmill.plans.layout import SERVICE_FOLDER
from tripmill.sources.lake import Lake
from tripmill.storage import join

Version = tuple[str, int]


def _get_file_version(file: Row) -> Version:
    return file.published_at.strftime("%Y%m%dT%H%M%S"), file.file_id


def _get_history_path(lake: Lake, delivery: Delivery) -> str:
    """Return the directory with one marker per loaded version, kept outside the partition to survive compaction."""
    return join(lake.root, "_versions", SERVICE_FOLDER.path(delivery))


def get_stored_version(lake: Lake, delivery: Delivery) -> Version | None:
    """Return the publication timestamp and ID of a complete partition's source file, or None if unknown."""
    if lake.finished_at(delivery) is None:
        return None
    versions = [
        posixpath.basename(marker).split("_")
        for marker in lake.storage.glob(join(_get_history_path(lake, delivery), "*"))
    ]
    return max(
        ((published_at, int(file_id)) for published_at, file_id in versions),
        default=None,
    )


def apply_versions(csv_text: CsvText, lake: Lake) -> DataFrame:
    """Validate file versions, apply them to the lake, and report whether each is ``accepted``.

    A version is accepted if it is readable, non-empty and has no invalid records. Only a month's latest
    accepted version is written, and only if it is newer than the stored one, so the job is idempotent.
    """
    checks_df = csv_text.checked_files().selectExpr(
        *DELIVERY_COLUMNS,
        "file_id",
        "published_at",
        "readable AND record_count > 0 AND bad_records = 0 AS accepted",
    )
    candidates = sorted(collect_metadata_rows(checks_df), key=_get_file_version)
    latest = {
        Delivery(*file[: len(DELIVERY_COLUMNS)]): _get_file_version(file)
        for file in candidates
        if file.accepted
    }
    updates = {
        d: version
        for d, version in latest.items()
        if version > (get_stored_version(lake, d) or ())
    }

    to_load = {file_id: delivery for delivery, (_, file_id) in updates.items()}
    store_files(
        CsvText(
            csv_text.files, csv_text.lines.repartitionByRange("file_id", "line_id")
        ),
        to_load,
        lake,
        checked=True,
    )
    for delivery, (published_at, file_id) in updates.items():
        lake.storage.touch(
            join(_get_history_path(lake, delivery), f"{published_at}_{file_id}")
        )
    return create_local_df(lake.spark, candidates, checks_df.schema)
