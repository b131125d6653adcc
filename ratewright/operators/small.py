"""Conversions between small DataFrames and Python objects on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.errors import TooLargeError


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples or dicts, using Arrow to avoid Python worker tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[dict]:
    """Collect all rows as dicts. Raise ``TooLargeError`` if there are more than ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise TooLargeError(f"There are more than {max_rows:,} {description}.")
    return arrow_table.to_pylist()


def collect_aggregates(df: DataFrame, *aggregates: str) -> dict:
    """Compute named aggregates over all rows and return them as a dict."""
    return df.selectExpr(*aggregates).collect()[0].asDict()
