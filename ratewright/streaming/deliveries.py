"""Streaming ingestion of delivered policy files."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators.csv_lines import IS_HEADER
from ratewright.operators.small import create_small_df
from ratewright.plans.ingest.load import (
    POLICY_DELIVERY_COLUMNS,
    get_file_names,
    parse_policies,
)
from ratewright.plans.marts.staging import get_repair_threshold
from ratewright.sources.tables import stream_source
from ratewright.sources.warehouse import Table, Warehouse
from ratewright.streaming.running import write_batches_idempotently, run_stream


def ingest_policy_stream(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append each incoming policy line exactly once to ``raw_freq`` or its quarantine.

    A file's lines may arrive long after its header, so headers are persisted in ``policy_headers``.
    """
    lines_df = stream_source(spark, source, "policy_lines", files_per_batch)
    store = Warehouse(spark, warehouse)
    name = "raw_freq"
    threshold = get_repair_threshold(spark, store.root, unreliable_up_to)
    empty_df = parse_policies(create_small_df(spark, [], lines_df.schema))
    store[name].create_if_missing(empty_df.schema, unreliable_up_to=threshold)

    def append_batch(table: Table, batch_df: DataFrame, notes: dict) -> None:
        headers_df = (
            store["policy_headers"]
            .upsert(batch_df.filter(IS_HEADER), ["file_name"])
            .read()
        )
        table.append(
            parse_policies(batch_df, threshold, table.version() + 1, headers_df),
            get_file_names(batch_df),
            **notes
        )

    run_stream(
        write_batches_idempotently(lines_df, store, name, append_batch),
        store,
        name,
        follow,
    )
    return store[name].read().select(*POLICY_DELIVERY_COLUMNS)
