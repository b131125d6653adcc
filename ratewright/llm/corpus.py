"""Helpers for reading the document and label tables and filtering documents by operator verdicts."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.sql import to_columns
from ratewright.operators.joins import salted_join
from ratewright.sources.schemas import to_ddl
from ratewright.sources.scratch import materialize
from ratewright.sources.tables import locate_source

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}

# Normalised text for all operators: null becomes empty, and invalid UTF-8 becomes replacement characters.
TEXT = "make_valid_utf8(coalesce(text, '')) AS text"
# Non-null key that distinguishes documents even when ids are null or duplicated.
ROW_KEY = "concat_ws(':', doc_id, xxhash64(text)) AS row_key"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the documents table from a source directory."""
    return spark.read.schema(to_ddl(DOCUMENTS_SCHEMA)).parquet(
        locate_source(spark, source_dir, "documents").path
    )


def read_labels(spark: SparkSession, source_dir: str, label_column: str) -> DataFrame:
    """Read the 'quality' or 'toxic' labels from a source directory as ``doc_id`` and ``label``."""
    labels_df = spark.read.schema(to_ddl(LABELS_SCHEMA)).parquet(
        locate_source(spark, source_dir, "labels").path
    )
    return labels_df.selectExpr("doc_id", f"{label_column} AS label")


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, invalid values and documents with conflicting labels."""
    return (
        labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            *to_columns("int(min(label)) AS label", "min(label) = max(label) AS agreed")
        )
        .filter("agreed")
        .drop("agreed")
    )


def in_fold(fold: int, n_folds: int) -> str:
    """Return a predicate for fold membership, based on the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> {fold})"


def null_safe_group_key(column: str) -> str:
    """Return a select expression for ``group_key``, a join key that treats null as its own group."""
    return f"to_json(array({column})) AS group_key"


def filter_by_verdicts(
    docs: DataFrame, verdicts_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose ``row_key`` is marked ``kept`` in the verdicts, preserving all columns.

    Rows with the same id and text are kept or dropped together; ``once`` deduplicates them to one row.
    To avoid skew, duplicates are either salted or deduplicated map-side before the only shuffle of the texts.
    """
    keyed_df = docs.selectExpr(ROW_KEY, "struct(*) AS document")
    keys_df = verdicts_df.filter("kept").select("row_key", "kept")
    if once:
        deduplicated_df = keyed_df.dropDuplicates(["row_key"])
        return deduplicated_df.join(
            keys_df.select("row_key").distinct(), "row_key", "left_semi"
        ).select("document.*")
    keys_df = materialize(keys_df)
    return (
        salted_join(keyed_df, keys_df, "row_key", "row_key", census=keys_df)
        .filter("kept")
        .select("document.*")
    )
