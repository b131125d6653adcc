"""Tests for file ingestion and incremental merges. The files and their malformed lines are synthetic."""

from pathlib import Path
from unittest import mock

import pytest

from ratewright.errors import MissingInputError
from ratewright.plans.ingest.load import (
    ingest_policy_files,
    load_csv_files,
    load_raw_tables,
    stored_raw_rows,
)
from ratewright.plans.ingest.updates import (
    deliveries_to_premiums,
    policy_claims_refresh,
    policy_delivery_upsert,
)
from ratewright.plans.marts import layers
from ratewright.sources.csv_files import read_lines
from ratewright.sources.warehouse import Table, Warehouse
from ratewright.streaming.deliveries import ingest_policy_stream
from tests.awkward import (
    CLAIM_HEADER,
    POLICY_HEADER,
    make_claim,
    make_policy,
    make_policy_line,
    make_random_models,
)
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_line_rows,
    collect_rows,
    settings,
    count_shuffled_rows,
    run_reference_sql,
    simulate_crash,
    write_tables,
)


def test_claim_counts_are_zeroed_and_flagged_up_to_id_threshold(spark, tmp_path):
    policy_lines = make_line_rows(
        "a.csv",
        POLICY_HEADER,
        *(make_policy_line(idpol, 3) for idpol in (1000, 24_500, 24_501, "NA")),
    )
    source = write_tables(tmp_path, policy_lines=policy_lines)

    def ingest_claim_counts(**options):
        rows = collect_rows(ingest_policy_files(spark, source, **options))
        return {
            row["idpol"]: (row["claimnb"], row["claimnb_corrupted"]) for row in rows
        }

    assert ingest_claim_counts() == {
        1000: (0, 1),
        24_500: (0, 1),
        24_501: (3, 0),
        None: (3, 0),
    }
    assert ingest_claim_counts(unreliable_up_to=1000) == {
        1000: (0, 1),
        24_500: (3, 0),
        24_501: (3, 0),
        None: (3, 0),
    }


def test_malformed_lines_are_quarantined_with_location_and_reason(
    spark, tmp_path, warehouse
):
    bad_lines = [
        "1,2",
        make_policy_line(1.5),
        make_policy_line(5, exposure="half"),
        POLICY_HEADER,
    ]
    policy_lines = make_line_rows(
        "a.csv", POLICY_HEADER, *bad_lines, "", make_policy_line(9)
    ) + make_line_rows("b.csv", "IDpol", "7")
    assert (
        ingest_policy_files(
            spark, write_tables(tmp_path, policy_lines=policy_lines), warehouse
        ).count()
        == 1
    )
    quarantine_df = Warehouse(spark, warehouse)["raw_freq"].quarantine()
    assert sorted(
        quarantine_df.select("file_name", "line_no", "problem", "evidence").collect()
    ) == [
        ("a.csv", 2, "wrong number of fields", bad_lines[0]),
        ("a.csv", 3, "unreadable idpol", bad_lines[1]),
        ("a.csv", 4, "unreadable exposure", bad_lines[2]),
        ("a.csv", 5, "unreadable idpol", bad_lines[3]),
        ("b.csv", 2, "no usable header", "7"),
    ]


def test_nothing_is_written_if_source_is_missing(spark, tmp_path, warehouse):
    source = write_tables(
        tmp_path,
        policy_lines=make_line_rows("a.csv", POLICY_HEADER, make_policy_line(1)),
    )
    with pytest.raises(MissingInputError, match="claim_lines"):
        load_raw_tables(spark, source, warehouse)
    with pytest.raises(MissingInputError, match="No delivered files"):
        load_csv_files(spark, f"{source}/nowhere", f"{source}/nowhere", warehouse)
    assert not Path(warehouse).exists()


def test_csv_load_is_idempotent_and_reports_value_ranges(spark, tmp_path, warehouse):
    policies_path = tmp_path / "policies.csv"
    claims_path = tmp_path / "claims 1+2 ü%.csv"
    policies_path.write_text(
        "\r\n".join(
            [
                POLICY_HEADER,
                make_policy_line(1, 2),
                make_policy_line(30_000, 4, 1.5),
                "x",
            ]
        ),
        "utf-8-sig",
    )
    claims_path.write_text(f"{CLAIM_HEADER}\n1,10.5\n1,-2\n")
    for _ in range(2):
        summary = load_csv_files(
            spark, str(policies_path), str(claims_path), warehouse
        ).collect()
        assert summary == [("raw_freq", 1, 2, 1, 2, 1), ("raw_sev", 1, 2, 0, 1, 0)]
    policy_stats, claim_stats = (
        Warehouse(spark, warehouse).document("reports/load").read()["tables"]
    )
    assert (
        policy_stats["max_claimnb"],
        policy_stats["max_exposure"],
        claim_stats["min_amount"],
    ) == (4, 1.5, -2)
    stored_df = stored_raw_rows(spark, warehouse).select(
        "table_name", "file_name", "idpol", "claimnb", "claimamount"
    )
    assert sorted(stored_df.collect()) == [
        ("raw_freq", "policies.csv", 1, 0, None),
        ("raw_freq", "policies.csv", 30_000, 4, None),
        ("raw_sev", "claims 1+2 ü%.csv", 1, None, -2),
        ("raw_sev", "claims 1+2 ü%.csv", 1, None, 10.5),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name, n_lines in (("long.csv", 3000), ("short.csv", 3)):
        (tmp_path / name).write_text(
            "\n".join(str(line_no) for line_no in range(1, n_lines + 1))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        rows = collect_rows(read_lines(spark, str(tmp_path)))
    assert len(rows) == 3003
    assert all(row["line_no"] == int(row["line_text"]) for row in rows)


def test_upsert_handles_out_of_order_deliveries_reruns_and_crashes(
    spark, tmp_path, warehouse
):
    later_delivery = make_line_rows(
        "b.csv",
        POLICY_HEADER,
        make_policy_line(30_000, 2),
        make_policy_line(40_000, 2),
        make_policy_line(""),
    )
    earlier_delivery = make_line_rows(
        "a.csv",
        POLICY_HEADER,
        make_policy_line(30_000, 1),
        make_policy_line(40_000, 1),
        make_policy_line(5, 1, "NA"),
    )
    source = write_tables(
        tmp_path,
        policies=[make_policy(5), make_policy(6), make_policy(30_000)],
        policy_lines=later_delivery,
    )
    policy_delivery_upsert(spark, source, warehouse)
    write_tables(tmp_path, policy_lines=earlier_delivery)
    with simulate_crash(Table, "upsert"), pytest.raises(SimulatedCrash):
        policy_delivery_upsert(spark, source, warehouse)
    for _ in range(2):
        merged_df = policy_delivery_upsert(spark, source, warehouse)
        assert_same_rows(
            collect_rows(merged_df), run_reference_sql(source, "policy_delivery_upsert")
        )
    (rejected,) = Warehouse(spark, warehouse)["raw_freq"].quarantine().collect()
    assert (rejected.problem, rejected.evidence) == ("no idpol", make_policy_line(""))


def test_late_claims_are_counted_once_and_update_only_affected_policies(
    spark, tmp_path, warehouse
):
    source = write_tables(
        tmp_path,
        policies=[make_policy(idpol) for idpol in range(1, 201)],
        claims=[make_claim(idpol, 10.0 * idpol) for idpol in range(1, 151)],
        claim_lines=make_line_rows(
            "a.csv", CLAIM_HEADER, "160,9000", "160,9000", "bad"
        ),
    )
    original_claim_totals = layers.claim_totals
    aggregated_ids = []

    def spy_claim_totals(claims):
        aggregated_ids.append(sorted(row.policy_id for row in claims.collect()))
        return original_claim_totals(claims)

    with mock.patch.object(layers, "claim_totals", spy_claim_totals):
        policy_claims_refresh(spark, source, warehouse)
    assert aggregated_ids[-1] == [149, 150, 160, 160]

    write_tables(
        tmp_path,
        claim_lines=make_line_rows("b.csv", CLAIM_HEADER, "3,5", *["999,1"] * 300),
    )
    with simulate_crash(Table, "upsert"), pytest.raises(SimulatedCrash):
        policy_claims_refresh(spark, source, warehouse)
    for _ in range(2):
        refreshed_df = policy_claims_refresh(spark, source, warehouse)
        assert_same_rows(
            collect_rows(refreshed_df),
            run_reference_sql(source, "policy_claims_refresh"),
        )


def test_corrections_streamed_files_and_late_claims_propagate_to_marts(
    spark, tmp_path, warehouse
):
    correction = make_line_rows("a.csv", POLICY_HEADER, make_policy_line(30_000, 4))
    late_claims = make_line_rows("a.csv", CLAIM_HEADER, "5,70")
    policies = [make_policy(5), make_policy(30_000)]
    source = write_tables(
        tmp_path,
        policies=policies,
        claims=[],
        policy_lines=correction,
        claim_lines=late_claims,
    )

    def get_claim_counts() -> dict:
        return dict(
            layers.mart_freq_features(spark, warehouse)
            .select("policy_id", "claim_nb")
            .collect()
        )

    policy_claims_refresh(spark, source, warehouse)
    assert get_claim_counts() == {5: 1, 30_000: 0}
    policy_delivery_upsert(spark, source, warehouse)
    assert get_claim_counts() == {5: 1, 30_000: 4}
    stream_source = write_tables(
        tmp_path / "streamed",
        policy_lines=make_line_rows(
            "b.csv", POLICY_HEADER, make_policy_line(40_000, 2)
        ),
    )
    ingest_policy_stream(spark, stream_source, warehouse)
    assert get_claim_counts() == {5: 1, 30_000: 4, 40_000: 2}
    assert (
        dict(
            policy_claims_refresh(spark, source, warehouse)
            .select("policy_id", "claim_nb")
            .collect()
        )
        == get_claim_counts()
    )
    ingest_policy_files(spark, stream_source, warehouse)
    assert get_claim_counts() == {40_000: 2}


def test_deliveries_update_premiums_exactly_once_and_rerun_is_noop(
    spark, tmp_path, warehouse
):
    policies = [
        make_policy(5),
        make_policy(30_000),
        make_policy(30_001),
        make_policy(30_002, vehage=None),
    ]
    first_delivery = make_line_rows(
        "a.csv",
        POLICY_HEADER,
        make_policy_line(30_000, 1, region="Z02"),
        make_policy_line(30_001, exposure=0),
    )
    tables = {
        "policies": policies,
        "claims": [make_claim(5, 100.0)],
        "policy_lines": first_delivery,
        "claim_lines": [],
    }
    source = write_tables(tmp_path / "source", **tables, **make_random_models())
    deliveries_to_premiums(spark, source, warehouse)
    second_delivery = make_line_rows(
        "b.csv", POLICY_HEADER, make_policy_line(30_002), make_policy_line(40_000, 1)
    )
    write_tables(
        source,
        policy_lines=second_delivery,
        claim_lines=make_line_rows("b.csv", CLAIM_HEADER, "40000,200"),
    )
    with simulate_crash(Table, "append", after_the_call=True), pytest.raises(
        SimulatedCrash
    ):
        deliveries_to_premiums(spark, source, warehouse)
    premiums_df = deliveries_to_premiums(spark, source, warehouse)
    actual_df = premiums_df.selectExpr(
        "policy_id", "claim_nb", "avg_claim_amount", "annual_premium = previous_premium"
    )
    assert sorted(actual_df.collect()) == [
        (5, 1, 100, True),
        (30_000, 1, None, False),
        (30_002, 0, None, None),
        (40_000, 1, 199, None),
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{warehouse}/premiums")),
        collect_rows(deliveries_to_premiums(spark, source)),
    )
    files_before = set(Path(warehouse).rglob("*"))
    with mock.patch(
        "ratewright.plans.ingest.load.parse_lines", side_effect=SimulatedCrash
    ):
        deliveries_to_premiums(spark, source, warehouse)
    assert set(Path(warehouse).rglob("*")) == files_before


def test_delivery_does_not_shuffle_portfolio_at_every_step(spark, tmp_path):
    ids = range(30_000, 35_000)
    source = write_tables(
        tmp_path,
        policies=[make_policy(idpol) for idpol in ids],
        claims=[make_claim(idpol, 100.0) for idpol in ids[::100]],
        policy_lines=make_line_rows(
            "a.csv", POLICY_HEADER, *(make_policy_line(idpol, 1) for idpol in ids[:50])
        ),
        claim_lines=make_line_rows("a.csv", CLAIM_HEADER, "30001,70"),
        **make_random_models(),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert count_shuffled_rows(
            spark, lambda: deliveries_to_premiums(spark, source)
        ) < 5 * len(ids)
