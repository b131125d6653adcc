"""Source tables stored at ``<folder>/<name>.parquet``, as a single Parquet file or a folder of files.

A warehouse containing ingested deliveries can also be used as a source. Its raw tables are then
read in place of ``policies`` and ``claims``.
"""

from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import MissingInputError
from ratewright.sources.filesystem import Location
from ratewright.sources.schemas import SOURCE_TABLES, to_ddl
from ratewright.sources.warehouse import Table, Warehouse

_RAW_TABLE_NAMES = {"policies": "raw_freq", "claims": "raw_sev"}


def locate_source(spark: SparkSession, folder: str, name: str) -> Location:
    """Return the location of a source table's Parquet files, or raise ``MissingInputError`` if it doesn't exist."""
    location = Location(spark, f"{folder}/{name}.parquet")
    if not location.exists():
        raise MissingInputError(
            f"Source table '{name}' is missing: nothing at {location.path}."
        )
    return location


def find_raw_table(spark: SparkSession, folder: str, name: str) -> Table | None:
    """Return the raw warehouse table backing a source table, or None if the folder doesn't contain one."""
    table = (
        Warehouse(spark, folder)[_RAW_TABLE_NAMES[name]]
        if name in _RAW_TABLE_NAMES
        else None
    )
    return table if table and table.version() else None


def fingerprint_sources(spark: SparkSession, folder: str, *names: str) -> dict:
    """Return a fingerprint of each source table, used to detect changes between runs."""

    def get_fingerprint(name: str) -> list:
        if table := find_raw_table(spark, folder, name):
            return table.state()
        location = locate_source(spark, folder, name)
        return [location.uri(), location.n_bytes(), location.modified_at()]

    return {name: get_fingerprint(name) for name in names}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Ingested policies use their originally reported claim counts."""
    if table := find_raw_table(spark, folder, name):
        reported_df = (
            table.read()
            .drop("claimnb")
            .withColumnRenamed("claimnb_reported", "claimnb")
        )
        return reported_df.select(*SOURCE_TABLES[name])
    return spark.read.schema(to_ddl(SOURCE_TABLES[name])).parquet(
        locate_source(spark, folder, name).path
    )


def stream_source(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream that picks up new files as they arrive."""
    locate_source(spark, folder, name)
    reader = spark.readStream.schema(to_ddl(SOURCE_TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
