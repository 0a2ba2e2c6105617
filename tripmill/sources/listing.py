"""List a lake's objects on the executors. Spark's built-in file sources skip marker files and temporary directories."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from tripmill.frames import create_local_df
from tripmill.sources.lake import Lake
from tripmill.sources.transfer import locate
from tripmill.storage import join


def list_objects(lake: Lake) -> DataFrame:
    """Return ``object_path`` and ``size_bytes`` for every file in the lake's monthly directories, complete or not."""

    def list_directories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for directory in batch["folder"]:
                file_system, path = locate(directory)
                entries = file_system.get_file_info(
                    fs.FileSelector(path, recursive=True)
                )
                objects = [
                    (directory + entry.path.removeprefix(path), entry.size)
                    for entry in entries
                    if entry.is_file
                ]
                yield pd.DataFrame(objects, columns=["object_path", "size_bytes"])

    directories = [
        (directory,)
        for directory in lake.storage.glob(join(lake.root, lake.layout.pattern()))
    ]
    directories_df = create_local_df(lake.spark, directories, "folder string")
    return directories_df.mapInPandas(
        list_directories, "object_path string, size_bytes bigint"
    )
