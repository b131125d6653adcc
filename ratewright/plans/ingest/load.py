"""Load delivered files into the raw tables ``raw_freq`` and ``raw_sev``.

No cleaning happens here. Every non-empty data line is either written to the table or quarantined
with its file name, line number and rejection reason. In addition to the source columns, each row has
``load_no``, the table version that added it (0 for the initial load). Policies also have ``claimnb_reported``,
the claim count before unreliable counts were zeroed, and ``origin``, which is 'kept' until a correction is merged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.numbers import finite_or_null
from ratewright.functions.sql import to_columns
from ratewright.operators.concurrency import run_concurrently
from ratewright.operators.csv_lines import parse_lines
from ratewright.operators.joins import lookup_join
from ratewright.operators.small import create_small_df, collect_aggregates
from ratewright.plans.marts.profiles import value_range
from ratewright.plans.marts.staging import (
    MAX_UNRELIABLE_POLICY_ID,
    flag_unreliable_counts,
    get_repair_threshold,
)
from ratewright.sources.csv_files import read_lines
from ratewright.sources.reports import write_report
from ratewright.sources.schemas import CLAIM_SCHEMA, POLICY_SCHEMA
from ratewright.sources.tables import read_source
from ratewright.sources.warehouse import Table, Warehouse

POLICY_DELIVERY_COLUMNS = ("file_name", "line_no", *POLICY_SCHEMA, "claimnb_corrupted")
_LOAD_REPORT_SCHEMA = "table_name string, n_files bigint, n_written bigint, n_quarantined bigint, n_policies bigint, n_flagged bigint"


def parse_policies(
    lines: DataFrame,
    unreliable_up_to: int = MAX_UNRELIABLE_POLICY_ID,
    load_no: int = 0,
    headers: DataFrame | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse lines into ``raw_freq`` rows and flag unreliable claim counts. Invalid lines have ``problem`` set."""
    return _as_raw_policies(
        parse_lines(lines, POLICY_SCHEMA, headers, required), unreliable_up_to, load_no
    )


def parse_claims(lines: DataFrame, load_no: int = 0) -> DataFrame:
    """Parse lines into ``raw_sev`` rows. Invalid lines have ``problem`` set."""
    return parse_lines(lines, CLAIM_SCHEMA).selectExpr("*", f"{load_no} AS load_no")


def get_file_names(lines: DataFrame) -> DataFrame:
    """Return the distinct source file names."""
    return lines.select("file_name").distinct()


def replace_raw_policies(
    lines: DataFrame, store: Warehouse, unreliable_up_to: int
) -> Table:
    """Overwrite ``raw_freq`` with the parsed policy lines, saving the id threshold for downstream jobs."""
    policies = parse_policies(lines, unreliable_up_to)
    return store["raw_freq"].replace(
        policies, files=get_file_names(lines), unreliable_up_to=unreliable_up_to
    )


def replace_raw_claims(lines: DataFrame, store: Warehouse) -> Table:
    """Overwrite ``raw_sev`` with the parsed claim lines."""
    return store["raw_sev"].replace(parse_claims(lines), files=get_file_names(lines))


def replace_raw_tables(
    policy_lines: DataFrame,
    claim_lines: DataFrame,
    store: Warehouse,
    unreliable_up_to: int,
) -> None:
    """Overwrite both raw tables concurrently with the parsed policy and claim lines."""
    run_concurrently(
        store.spark,
        lambda: replace_raw_policies(policy_lines, store, unreliable_up_to),
        lambda: replace_raw_claims(claim_lines, store),
    )


def start_raw_policies(
    source: str,
    store: Warehouse,
    unreliable_up_to: int | None,
    anew: bool = False,
    keyed: bool = True,
) -> None:
    """Initialise ``raw_freq`` from the source policies if it does not exist or ``anew`` is set.

    If ``keyed`` is false, the bucketing shuffle is deferred until the first upsert, if any.
    """
    if store["raw_freq"].version() and not anew:
        get_repair_threshold(store.spark, store.root, unreliable_up_to)
        return
    threshold = (
        unreliable_up_to
        if anew
        else get_repair_threshold(store.spark, source, unreliable_up_to)
    )
    policies = _as_raw_policies(
        _with_null_line_metadata(read_source(store.spark, source, "policies")),
        threshold,
        0,
    )
    store["raw_freq"].replace(
        policies, ["idpol"] if keyed else [], unreliable_up_to=threshold
    )


def start_raw_claims(source: str, store: Warehouse, anew: bool = False) -> None:
    """Initialise ``raw_sev`` from the source claims if it does not exist or ``anew`` is set."""
    if anew or not store["raw_sev"].version():
        claims = _with_null_line_metadata(read_source(store.spark, source, "claims"))
        store["raw_sev"].replace(claims.selectExpr("*", "0 AS load_no"))


def ingest_policy_files(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int = MAX_UNRELIABLE_POLICY_ID,
) -> DataFrame:
    """Overwrite the raw policy table with the delivered policy files, flagging unreliable claim counts."""
    lines = read_source(spark, source, "policy_lines")
    return (
        replace_raw_policies(lines, Warehouse(spark, warehouse), unreliable_up_to)
        .read()
        .select(*POLICY_DELIVERY_COLUMNS)
    )


def ingest_claim_files(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the raw claim table with the delivered claim files."""
    lines = read_source(spark, source, "claim_lines")
    return replace_raw_claims(lines, Warehouse(spark, warehouse)).read().drop("load_no")


def load_raw_tables(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int = MAX_UNRELIABLE_POLICY_ID,
) -> DataFrame:
    """Overwrite both raw tables and return a load report. Writes nothing if a source is missing."""
    policy_lines = read_source(spark, source, "policy_lines")
    claim_lines = read_source(spark, source, "claim_lines")
    return _load_and_report(
        policy_lines, claim_lines, Warehouse(spark, warehouse), unreliable_up_to
    )


def load_csv_files(
    spark: SparkSession,
    policy_files: str,
    claim_files: str,
    warehouse: str | None = None,
    unreliable_up_to: int = MAX_UNRELIABLE_POLICY_ID,
) -> DataFrame:
    """Like load_raw_tables, but read CSV files directly. Each path can be a file, a directory or a glob."""
    policy_lines = read_lines(spark, policy_files)
    claim_lines = read_lines(spark, claim_files)
    return _load_and_report(
        policy_lines, claim_lines, Warehouse(spark, warehouse), unreliable_up_to
    )


def stored_raw_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the union of both raw tables, with each row's table name and source file name."""
    store = Warehouse(spark, warehouse)
    # File paths are stored as URIs, so escape plus signs to keep them from being decoded as spaces.
    decoded_name = (
        "try_url_decode(replace(substring_index(file_name, '/', -1), '+', '%2B'))"
    )
    file_name = f"coalesce({decoded_name}, file_name) AS file_name"
    policies = (
        store["raw_freq"]
        .read()
        .selectExpr(
            "'raw_freq' AS table_name", file_name, *POLICY_SCHEMA, "claimnb_corrupted"
        )
    )
    claims = (
        store["raw_sev"]
        .read()
        .selectExpr("'raw_sev' AS table_name", file_name, *CLAIM_SCHEMA)
    )
    return policies.unionByName(claims, allowMissingColumns=True)


def duplicate_policy_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate policy ids in the delivered files, with the number of distinct versions of each."""
    policies = ingest_policy_files(spark, source).filter("idpol IS NOT NULL")
    duplicate_ids = (
        policies.groupBy("idpol")
        .agg(*to_columns("count(*) > 1 AS is_repeated"))
        .filter("is_repeated")
    )
    # Distinct counts shuffle on both id and value, which spreads a skewed id across partitions.
    agg_exprs = to_columns(
        "count(*) AS n_rows",
        "count(DISTINCT file_name) AS n_files",
        f"count(DISTINCT struct({', '.join(POLICY_SCHEMA)})) AS n_versions",
        "min(file_name) AS first_file",
        "max(file_name) AS last_file",
    )
    return (
        lookup_join(policies, duplicate_ids, "idpol", "line_no")
        .filter("is_repeated")
        .groupBy("idpol")
        .agg(*agg_exprs)
    )


def _as_raw_policies(
    policies: DataFrame, unreliable_up_to: int, load_no: int
) -> DataFrame:
    annotated_df = policies.selectExpr(
        "*", "claimnb AS claimnb_reported", "'kept' AS origin", f"{load_no} AS load_no"
    )
    return flag_unreliable_counts(annotated_df, unreliable_up_to)


def _with_null_line_metadata(df: DataFrame) -> DataFrame:
    null_metadata = "string(NULL) AS file_name", "bigint(NULL) AS line_no"
    return df.selectExpr(
        *null_metadata, "*", "string(NULL) AS problem", "string(NULL) AS evidence"
    )


def _load_and_report(
    policy_lines: DataFrame,
    claim_lines: DataFrame,
    store: Warehouse,
    unreliable_up_to: int,
) -> DataFrame:
    replace_raw_tables(policy_lines, claim_lines, store, unreliable_up_to)
    policy_metrics = (
        f"count_if({_null_if_quarantined('claimnb_corrupted = 1')}) AS n_flagged",
        *value_range(_null_if_quarantined("claimnb"), "claimnb"),
        *value_range(_null_if_quarantined(finite_or_null("exposure")), "exposure"),
    )
    claim_metrics = (
        "0 AS n_flagged",
        *value_range(_null_if_quarantined("claimamount"), "amount"),
    )
    profiles = run_concurrently(
        store.spark,
        lambda: {"table_name": "raw_freq"}
        | _profile_table(store["raw_freq"], *policy_metrics),
        lambda: {"table_name": "raw_sev"}
        | _profile_table(store["raw_sev"], *claim_metrics),
    )
    write_report(store, "load", {"tables": profiles})
    return create_small_df(store.spark, profiles, _LOAD_REPORT_SCHEMA)


def _null_if_quarantined(expr: str) -> str:
    return f"IF(problem IS NULL, {expr}, NULL)"


def _profile_table(table: Table, *agg_exprs: str) -> dict:
    count_exprs = (
        "count_if(problem IS NULL) AS n_written",
        "count(problem) AS n_quarantined",
        f"count(DISTINCT {_null_if_quarantined('idpol')}) AS n_policies",
    )
    file_stats, row_stats = run_concurrently(
        table.spark,
        lambda: collect_aggregates(table.files(), "count(*) AS n_files"),
        lambda: collect_aggregates(table.read_all(), *count_exprs, *agg_exprs),
    )
    return file_stats | row_stats
