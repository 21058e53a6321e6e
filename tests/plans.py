"""Helpers for inspecting shuffles in a query's physical plan."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle (Exchange node) in the physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
