"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes the session, the previous stage's output and the source directory, which holds
the labelled documents used to train the two quality stages. All stages but the last return the
documents table schema; extra columns are dropped regardless of name. Texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm import (
    byte_bpe,
    mixing,
    quality_ranker,
    quality_rules,
    queries,
    simhash,
)
from ratewright.llm.corpus import (
    DOCUMENTS_SCHEMA,
    filter_by_verdicts,
    read_documents,
    read_labels,
)
from ratewright.sources.scratch import discard, materialize_step


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the risk-controlled quality rules, such as null and empty texts.

    A null language is a separate stratum, signal thresholds are inclusive, and duplicate rows get the same verdict.
    """
    return filter_by_verdicts(
        docs.select(*DOCUMENTS_SCHEMA),
        quality_rules.apply_rules(docs, read_labels(spark, sf_dir, "quality")),
    )


def filter_by_rank(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents with the lowest Bradley-Terry scores, up to the estimated low-quality fraction.

    Null texts are treated as empty, ties at the cutoff are kept, and duplicate rows get the same verdict.
    """
    ranked_df = quality_ranker.rank_documents(
        docs,
        queries.train_quality_ranker(spark, sf_dir),
        pass_mark=queries.QUALITY_THRESHOLD,
    )
    return filter_by_verdicts(docs.select(*DOCUMENTS_SCHEMA), ranked_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to exactly one row per SimHash group, keeping the smallest id (nulls last).

    Null and empty texts form one group.
    """
    return filter_by_verdicts(
        docs.select(*DOCUMENTS_SCHEMA), simhash.find_near_duplicates(docs), once=True
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    A null source is a separate source, null texts pass through, and duplicate rows are counted individually.
    """
    return mixing.replicate(
        docs.select(*DOCUMENTS_SCHEMA), mixing.compute_sampling_rates(docs)
    ).select(*DOCUMENTS_SCHEMA)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return byte-level BPE token ids for every row, including duplicates, with checksums of the ids and decoded bytes.

    Null and empty texts produce no tokens.
    """
    return byte_bpe.encode_with_roundtrip_check(
        docs, queries.get_vocabulary_path(queries.RANK_FILE)
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_rank),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(stage, spark, docs, sf_dir)
        discard(previous_docs)
    return docs
