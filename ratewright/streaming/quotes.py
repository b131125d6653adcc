"""Streaming quote pricing and running aggregates.

No watermark is set because requests and their duplicates may arrive weeks late and must still be processed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.numbers import to_cents
from ratewright.functions.sql import to_columns
from ratewright.plans.quoting.requests import (
    BATCH_COUNTS,
    QUOTE,
    STATUS,
    price,
    validate,
)
from ratewright.sources.model_store import load_tariff
from ratewright.sources.tables import stream_source
from ratewright.sources.warehouse import Warehouse
from ratewright.streaming.running import write_updates_idempotently, run_stream


def quote_stream(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    models: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append a response to ``quote_answers`` for every incoming request, including redeliveries.

    The output is a plain Parquet folder partitioned by status, with rejection reasons in ``problem``.
    """
    tariff = load_tariff(spark, models or source)
    store = Warehouse(spark, warehouse)
    name = "quote_answers"
    requests_df = stream_source(spark, source, "quote_requests", files_per_batch)
    quotes_df = price(validate(requests_df), tariff, "request_id", "received_at")
    responses_df = quotes_df.selectExpr(
        "request_id", "received_at", STATUS, *QUOTE, "problem"
    )
    path = f"{store.root}/{name}"
    run_stream(
        responses_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path),
        store,
        name,
        follow,
    )
    return (
        spark.read.schema(responses_df.schema)
        .parquet(path)
        .select("request_id", "received_at", "status", *QUOTE)
    )


def quote_stream_hourly(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    models: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert the request count and mean premium per UTC hour and risk tier (or 'REJECTED') into ``hourly_quotes``."""
    tariff = load_tariff(spark, models or source)
    requests_df = stream_source(spark, source, "quote_requests", files_per_batch)
    quotes_df = price(validate(requests_df), tariff, "received_at")
    hour_expr = "timestamp_seconds(floor(unix_seconds(received_at) / 3600) * 3600) AS hour_start"
    hourly_df = quotes_df.groupBy(
        *to_columns(hour_expr, "coalesce(risk_tier, 'REJECTED') AS outcome")
    ).agg(
        *to_columns(
            "count(*) AS n_requests",
            f"avg({to_cents('pure_premium')}) / 100 AS mean_premium",
        )
    )
    return _upsert_aggregates(
        hourly_df,
        ["hour_start", "outcome"],
        Warehouse(spark, warehouse),
        "hourly_quotes",
        follow,
    )


def quote_stream_batch_totals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    models: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Deduplicate requests by id and upsert the counts and total premium per batch into ``batch_totals``."""
    tariff = load_tariff(spark, models or source)
    requests_df = stream_source(
        spark, source, "quote_requests", files_per_batch
    ).filter("batch_id IS NOT NULL")
    deduplicated_df = requests_df.mapInArrow(
        _deduplicate_locally, requests_df.schema
    ).dropDuplicates(["request_id"])
    agg_exprs = to_columns(
        *BATCH_COUNTS,
        f"coalesce(sum({to_cents('pure_premium')}), 0) / 100 AS total_premium",
        "max(received_at) AS last_received_at",
    )
    totals_df = (
        price(validate(deduplicated_df), tariff, "batch_id", "received_at")
        .groupBy("batch_id")
        .agg(*agg_exprs)
    )
    return _upsert_aggregates(
        totals_df,
        ["batch_id"],
        Warehouse(spark, warehouse),
        "batch_totals",
        follow,
        large_state=True,
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew: streaming ``dropDuplicates`` shuffles a key's rows to one task."""
    for batch in batches:
        yield batch.take(
            np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
        )


def _upsert_aggregates(
    aggregates_df: DataFrame,
    key: list[str],
    store: Warehouse,
    name: str,
    follow: bool,
    large_state: bool = False,
) -> DataFrame:
    store[name].create_if_missing(aggregates_df.schema, key)
    writer = write_updates_idempotently(
        aggregates_df,
        store,
        name,
        lambda table, updates_df, notes: table.upsert(updates_df, key, **notes),
    )
    run_stream(writer, store, name, follow, large_state)
    return store[name].read()
