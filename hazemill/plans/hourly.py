"""Hourly station time series shared by the forecast, graph and alert jobs.

The means are partially aggregated before the shuffle. Each station then has at most 8,784 rows per
year regardless of reporting frequency, so a window partitioned by station is safe on these series.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour, hour_start
from hazemill.schema import TARGET


def group_by_station_hour(readings: DataFrame) -> GroupedData:
    """Group readings by ``stationid`` and epoch hour ``hour_no``, excluding null station IDs."""
    with_station = readings.filter(F.isnotnull("stationid"))
    return with_station.groupBy("stationid", epoch_hour("timestamp").alias("hour_no"))


def station_hours(readings: DataFrame, value: str = TARGET) -> DataFrame:
    """Return the mean of a column's non-null values per station and hour, aliased to ``pm2_5``."""
    return group_by_station_hour(readings.filter(F.isnotnull(value))).agg(
        F.avg(value).alias(TARGET)
    )


def station_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by hour."""
    return Window.partitionBy("stationid").orderBy("hour_no")


def station_range_window(start: int, end: int) -> WindowSpec:
    """Return a station window over hour offsets ``start`` to ``end``; negative is earlier."""
    return station_window().rangeBetween(start, end)


def value_at_offset(value: Column | str, offset: int) -> Column:
    """Return the station's value exactly ``offset`` hours after the current row, or null."""
    return F.first(value).over(station_range_window(offset, offset))


def with_hour_start(df: DataFrame) -> DataFrame:
    """Replace ``hour_no`` with the timestamp ``hour_start``, preserving column order."""
    return df.withColumn("hour_no", hour_start()).withColumnRenamed(
        "hour_no", "hour_start"
    )
