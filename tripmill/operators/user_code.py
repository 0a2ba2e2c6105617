"""Apply a user-defined Python function or model to a DataFrame, in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BatchModel = Callable[[pd.DataFrame], Sequence]


def with_udf_column(
    df: DataFrame,
    name: str,
    function: Callable,
    input_columns: Sequence[str],
    result_type: DataType | str,
) -> DataFrame:
    """Add or replace a column computed by a scalar UDF. Null inputs are passed as ``None``."""
    return df.withColumn(
        name, F.udf(function, result_type, useArrow=True)(*input_columns)
    )


def with_predictions(
    df: DataFrame,
    name: str,
    model: BatchModel,
    input_columns: Sequence[str],
    result_type: DataType | str = "double",
) -> DataFrame:
    """Add or replace a column with the predictions of a batch model that returns one value per row.

    Only ``input_columns`` are sent to Python, and the model is unpickled once per task. NaN becomes null. Batches
    are converted here because a pandas UDF uses nanosecond timestamps, which overflow on dates centuries off.
    """
    data_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(data_type)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            predictions = model(pa.RecordBatch.from_struct_array(batch).to_pandas())
            if len(predictions) != len(batch):
                raise ValueError(
                    f"the model gave {len(predictions)} predictions for {len(batch)} rows"
                )
            yield pa.array(predictions, arrow_type, from_pandas=True)

    return df.withColumn(
        name, F.arrow_udf(predict, data_type)(F.struct(*input_columns))
    )
