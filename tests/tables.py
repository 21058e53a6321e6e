"""Helpers for building small test tables and reading job output."""

import csv
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemill.schema import TABLE_SCHEMAS

START = datetime(2024, 3, 9)

_NULLABLE_COLUMNS = {
    "stationid",
    "city",
    "sensor_id",
    "measured_at",
    "observed_at",
    "payload",
}
_REDELIVERED_TABLES = ("sensor_feed", "mqtt_messages")
_TABLES_TO_CORRUPT = (
    "readings",
    "weather_obs",
    "served_forecasts",
    *_REDELIVERED_TABLES,
)


def at(hours: float) -> datetime:
    """Return ``START`` plus ``hours``. That weekend has a DST change in the session time zone."""
    return START + timedelta(hours=hours)


def arrow(table_or_ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table using a named table's schema or DDL. Dict rows may omit columns."""
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(table_or_ddl, table_or_ddl))
    )
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, table_or_ddl: str, rows: list) -> DataFrame:
    """Build a DataFrame using a named table's schema or DDL."""
    schema = StructType.fromDDL(TABLE_SCHEMAS.get(table_or_ddl, table_or_ddl))
    return spark.createDataFrame(arrow(table_or_ddl, rows), schema)


def make_reading_rows(*rows: tuple, **overrides: object) -> list[dict]:
    """Rows of the reading table from ``(stationid, city, timestamp, pm2_5)``, numbered in order."""
    defaults = {"source": "feed", "loaded_on": date(2024, 4, 1)} | overrides
    columns = ("stationid", "city", "timestamp", "pm2_5")
    return [
        defaults | {"reading_id": i} | dict(zip(columns, row, strict=True))
        for i, row in enumerate(rows)
    ]


def append_table_file(data_dir: Path, name: str, rows: pa.Table | list) -> str:
    """Append a Parquet part file to a table under ``data_dir`` and return ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows if isinstance(rows, pa.Table) else arrow(name, rows), part_path)
    return str(data_dir)


def read_arrow_table(data_dir: str, name: str) -> pa.Table:
    """Read the named Parquet table from ``data_dir`` as an Arrow table."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows sorted by all selected columns, as tuples or as scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = selected_df.orderBy(*selected_df.columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def read_csv_rows(csv_dir: Path | str) -> list[dict[str, str]]:
    """Read rows from the CSV part files in a directory, in filename order."""
    parts = sorted(Path(csv_dir).glob("part-*"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def make_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy a directory of tables, injecting synthetic data quality issues."""
    rng = np.random.default_rng(7)
    for name in TABLE_SCHEMAS:
        table = read_arrow_table(source_dir, name)
        if name == "readings":
            stuck_rows = make_reading_rows(
                *(("stuck", "Still", at(hour), 33.3) for hour in range(20))
            )
            extra_rows = [
                row | {"reading_id": -1 - row["reading_id"]} for row in stuck_rows
            ]
            table = pa.concat_tables(
                [table, arrow(name, extra_rows).cast(table.schema)]
            )
        if name in _TABLES_TO_CORRUPT:
            columns = [
                _corrupt_column(name, field, table[field.name], rng)
                for field in table.schema
            ]
            table = pa.table(columns, table.column_names)
        if name in _REDELIVERED_TABLES:
            table = pa.concat_tables(
                [table, table.take(rng.integers(len(table), size=40))]
            )
            ids = table["message_id"].to_numpy()
            _, first_indices, inverse = np.unique(
                ids, return_index=True, return_inverse=True
            )
            table = table.take(first_indices[inverse])
        pq.write_table(
            table.take(rng.permutation(len(table))), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _corrupt_column(
    table_name: str, field: pa.Field, column: pa.ChunkedArray, rng: np.random.Generator
):
    mask = rng.random(len(column)) < 0.03
    if pa.types.is_floating(field.type):
        return pc.if_else(
            mask, rng.choice([np.nan, np.inf, -np.inf], len(column)), column
        )
    if field.name in _NULLABLE_COLUMNS and table_name != "served_forecasts":
        return pc.if_else(mask, None, column)
    return column
