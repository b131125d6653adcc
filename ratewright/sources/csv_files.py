"""Read delivered CSV files as numbered lines, the input format of the load jobs."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import MissingInputError
from ratewright.functions.sql import to_columns
from ratewright.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row (file_name, line_no, line_text) per line of a file, folder or glob.

    ``file_name`` is the full URI, which distinguishes files with the same name in different folders.
    Large files are still read in parallel: each task numbers the lines of its own block, and
    cumulative block line counts convert those numbers into line numbers within the file.
    """
    try:
        text_df = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"No delivered files at {path}.") from None
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(*to_columns("count(*) AS n_lines", "max(serial) AS last_serial"))
        .selectExpr(
            "file_name",
            "block",
            "sum(n_lines) OVER (PARTITION BY file_name ORDER BY block) - last_serial AS shift",
        )
    )
    joined_df = lines_df.join(block_offsets_df, ["file_name", "block"])
    return joined_df.selectExpr("file_name", "serial + shift AS line_no", "line_text")
