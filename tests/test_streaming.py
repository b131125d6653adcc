"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratewright.errors import MissingModelError
from ratewright.jobs import JOBS
from ratewright.sources.warehouse import Table
from ratewright.streaming.quotes import quote_stream
from tests import awkward
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    settings,
    run_reference_sql,
    simulate_crash,
    write_tables,
)


def prepare_source_batches(
    tmp_path, streamed_table: str
) -> tuple[str, list[list[dict]]]:
    """Write the static tables and return the source directory and the streamed rows split into three batches."""
    tables = awkward.tables()
    rows = tables.pop(streamed_table)
    batch_size = len(rows) // 3
    return write_tables(tmp_path, **tables), [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :],
    ]


@pytest.mark.parametrize(
    ("name", "streamed", "write"),
    [
        ("quote_stream_hourly", "quote_requests", "upsert"),
        ("quote_stream_batch_totals", "quote_requests", "upsert"),
        ("claims_stream_totals", "claims", "upsert"),
        ("ingest_policy_stream", "policy_lines", "append"),
    ],
)
def test_writes_exactly_once_with_crashes_before_and_after_write(
    spark, tmp_path, warehouse, name, streamed, write
):
    source, (first, second, third) = prepare_source_batches(tmp_path, streamed)
    write_tables(source, **{streamed: first})
    JOBS[name](spark, source, warehouse)
    write_tables(source, **{streamed: second})
    for crash_after_write in (False, True):
        with simulate_crash(Table, write, crash_after_write), pytest.raises(
            StreamingQueryException
        ):
            JOBS[name](spark, source, warehouse)
    write_tables(source, **{streamed: third})
    assert_same_rows(
        collect_rows(JOBS[name](spark, source, warehouse, files_per_batch=1)),
        run_reference_sql(source, name),
    )


def test_replayed_batch_does_not_duplicate_quotes(spark, tmp_path, warehouse):
    source, (first_batch, *remaining_batches) = prepare_source_batches(
        tmp_path, "quote_requests"
    )
    write_tables(source, quote_requests=first_batch)
    assert quote_stream(spark, source, warehouse).count() == len(first_batch)
    # Delete the checkpoint commit files so the first batch looks uncommitted, as after a crash.
    for commit_file in Path(
        warehouse, "checkpoints", "quote_answers", "commits"
    ).iterdir():
        commit_file.unlink()
    for batch in remaining_batches:
        write_tables(source, quote_requests=batch)
    assert_same_rows(
        collect_rows(quote_stream(spark, source, warehouse, files_per_batch=1)),
        run_reference_sql(source, "quote_stream"),
    )
    rejected_df = spark.read.parquet(f"{warehouse}/quote_answers").filter(
        "status = 'rejected'"
    )
    assert all(row.problem for row in rejected_df.collect())


def test_unbounded_state_uses_rocksdb_without_changing_session_conf(
    spark, awkward_source, warehouse
):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    JOBS["claims_stream_totals"](spark, awkward_source, warehouse)
    offset_log_lines = (
        Path(warehouse, "checkpoints", "claim_totals", "offsets", "0")
        .read_text()
        .splitlines()
    )
    assert "RocksDB" in json.loads(offset_log_lines[1])["conf"][conf_key]
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize("name", ["claims_stream_totals", "quote_stream_batch_totals"])
def test_totals_too_large_to_broadcast_open_state_store_once(
    spark, awkward_source, warehouse, name
):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.streaming.stateStore.rocksdb.lockAcquireTimeoutMs": 5000,
    }
    with settings(spark, no_broadcast_conf):
        assert_same_rows(
            collect_rows(JOBS[name](spark, awkward_source, warehouse)),
            run_reference_sql(awkward_source, name),
        )


def test_quote_stream_fails_fast_without_model(spark, tmp_path, warehouse):
    with pytest.raises(MissingModelError):
        quote_stream(
            spark,
            write_tables(tmp_path, quote_requests=[awkward.make_request(1)]),
            warehouse,
        )
    assert not Path(warehouse).exists()
