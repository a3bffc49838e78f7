"""Window helpers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql.window import WindowSpec


def all_rows() -> WindowSpec:
    """A window over every row, for grand totals.

    It gathers its input into one partition, so it is only used over already
    aggregated rows whose number does not grow with the data (bands, segments,
    channels, months, returned chart rows).
    """
    return Window.partitionBy()
