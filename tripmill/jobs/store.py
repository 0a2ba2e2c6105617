"""Final step of every CSV load into a lake: parse the selected files and overwrite their monthly partitions."""

from __future__ import annotations

from collections.abc import Mapping

from tripmill.feeds import Delivery, get_feed
from tripmill.frames import run_concurrently
from tripmill.operators.records import CsvText
from tripmill.sinks.lake import repartition_evenly, replace_months
from tripmill.sources.lake import Lake


def store_files(
    text: CsvText,
    deliveries: Mapping[int, Delivery],
    lake: Lake,
    checked: bool,
    files_per_month: int | None = None,
    compression: str = "snappy",
) -> None:
    """Write the files whose IDs are in ``deliveries`` to the lake, with one Spark job per service.

    Records are partitioned by file month, not pickup time, so an out-of-period row cannot overwrite another month.
    Set ``checked`` only if all records are known to be valid. Lines are parsed in their existing input partitions.
    Without ``files_per_month`` there is no shuffle: if lines are clustered by file, as they are after decompression,
    each month's output file count scales with its size.
    """

    def store_service(service: str) -> None:
        service_files = {
            file_id: delivery
            for file_id, delivery in deliveries.items()
            if delivery.service_type == service
        }
        typed_df = text.only(service_files).typed(get_feed(service), checked)
        if files_per_month is not None:
            typed_df = repartition_evenly(typed_df, files_per_month, "line_id")
        replace_months(
            lake,
            list(service_files.values()),
            typed_df.drop("file_id", "line_id"),
            compression,
        )

    run_concurrently(
        lake.spark,
        store_service,
        {delivery.service_type for delivery in deliveries.values()},
    )
