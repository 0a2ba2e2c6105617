"""An example UDF and model for use with ``tripmill.operators.user_code``."""

from __future__ import annotations

import re
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

BASE_CODE_PATTERN = re.compile(r" *[Qq]([0-9]{1,9}) *")


def base_number(dispatching_base: str | None) -> int | None:
    """Parse the number from a dispatch base code such as ``Q00042``. Return ``None`` if the code is invalid."""
    match = BASE_CODE_PATTERN.fullmatch(dispatching_base or "")
    return int(match[1]) if match else None


def pace_model(trips: pd.DataFrame) -> pd.Series:
    """Estimate trip duration in minutes: a fixed 3, plus 5 per mile from 07:00 to 19:59 or 3.5 per mile otherwise."""
    hour = trips["pickup_datetime"].dt.hour
    minutes_per_mile = np.where(hour.between(7, 19), 5.0, 3.5)
    return (3 + trips["trip_distance"] * minutes_per_mile).where(hour.notna())


# Pickle these functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
