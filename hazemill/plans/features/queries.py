"""Feature queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators.grids import forward_fill_gaps
from hazemill.plans.calibration.bias import corrected
from hazemill.plans.hourly import station_hours, with_hour_start
from hazemill.sources.scratch import new_scratch_path
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import read_table, read_tables
