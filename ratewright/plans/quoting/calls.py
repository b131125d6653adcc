"""Answering raw JSON calls: one risk for ``/quote``, a list of them for ``/quote/batch``."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.numbers import mean_rounded_to_cents
from ratewright.functions.sql import to_columns, alias_exprs, text
from ratewright.functions.tiers import TIER_COUNT_COLUMNS, tier_count_exprs
from ratewright.operators.strict_json import (
    as_list,
    as_object,
    as_string,
    as_text,
    get_field,
    with_json_object,
)
from ratewright.operators.text_fields import with_typed_columns
from ratewright.plans.quoting.requests import FAILING_FIELDS, QUOTE, price
from ratewright.sources.model_store import load_tariff
from ratewright.sources.schemas import RISK_SCHEMA
from ratewright.sources.tables import read_source
from ratewright.sources.warehouse import Warehouse

_BATCH_RESULT_COLUMNS = ("premiums", "portfolio_mean_pp", *TIER_COUNT_COLUMNS.values())


def quote_single_calls(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    models: str | None = None,
    combination: str | None = None,
) -> DataFrame:
    """Parse, validate and price each single-policy call; invalid calls are stored with their validation error."""
    tariff = load_tariff(spark, models or source, combination)
    calls = with_json_object(
        _read_calls(spark, source, "/quote"), "risk", "body", RISK_SCHEMA
    )
    risks = _parse_risks(
        calls, "IF(risk IS NULL, 'not a JSON object', NULL)", "call_id", "body"
    )
    responses = price(risks, tariff, "call_id", "body").selectExpr(
        "call_id",
        "IF(problem IS NULL, 'quoted', 'invalid') AS status",
        *QUOTE,
        "model_combination",
        "problem",
        "IF(problem IS NULL, NULL, body) AS evidence",
    )
    return (
        Warehouse(spark, warehouse)["single_responses"]
        .replace(responses)
        .read_all()
        .drop("problem", "evidence")
    )


def quote_batch_calls(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    models: str | None = None,
    combination: str | None = None,
) -> DataFrame:
    """Price each batch call, preserving policy order; one invalid policy invalidates the whole call.

    Writes ``batch_responses`` (one row per call) and ``batch_response_items`` (one row per priced policy).
    """
    tariff = load_tariff(spark, models or source, combination)
    store = Warehouse(spark, warehouse)
    items = (
        with_json_object(
            _read_calls(spark, source, "/quote/batch"), "request", "body", ["policies"]
        )
        .selectExpr(
            "call_id", f"{as_list(get_field('request', 'policies'))} AS policies"
        )
        .selectExpr("call_id", "policies IS NULL AS no_list", "policies")
        .selectExpr(
            "call_id", "no_list", "posexplode_outer(policies) AS (position, item)"
        )
        .selectExpr("*", f"{as_object('item', RISK_SCHEMA)} AS risk")
    )
    parse_error_expr = "CASE WHEN no_list THEN 'no list of policies' WHEN risk IS NULL THEN 'not a JSON object' END"
    keep_cols = ("call_id", "no_list", "position")
    # All policies in a call come from one input row, which bounds the size of the collect_list result.
    agg_exprs = to_columns(
        "count(position) AS n_policies",
        "min(IF(no_list OR position >= 0 AND problem IS NOT NULL, struct(position, problem), NULL)) AS first_bad",
        f"sort_array(collect_list(struct(position, {', '.join(QUOTE)}))) AS quotes",
        f"{mean_rounded_to_cents('pure_premium')} AS portfolio_mean_pp",
        *tier_count_exprs(),
    )
    per_call = (
        price(_parse_risks(items, parse_error_expr, *keep_cols), tariff, *keep_cols)
        .groupBy("call_id")
        .agg(*agg_exprs)
    )
    status_expr = "CASE WHEN first_bad IS NOT NULL THEN 'invalid' WHEN n_policies = 0 THEN 'empty' ELSE 'quoted' END"
    responses = per_call.selectExpr(
        "*", "quotes.pure_premium AS premiums", f"{status_expr} AS status"
    ).selectExpr(
        "call_id",
        "status",
        *alias_exprs(
            {
                name: f"IF(status = 'quoted', {name}, NULL)"
                for name in (*_BATCH_RESULT_COLUMNS, "quotes")
            }
        ),
        "coalesce('policy ' || first_bad.position || ': ', '') || first_bad.problem AS problem",
    )
    saved_responses = store["batch_responses"].replace(responses).read_all()
    store["batch_response_items"].replace(
        saved_responses.selectExpr("call_id", "inline(quotes)")
    )
    return saved_responses.drop("quotes", "problem")


def _read_calls(spark: SparkSession, source: str, endpoint: str) -> DataFrame:
    calls = read_source(spark, source, "quote_calls")
    return (
        calls.filter(f"endpoint = {text(endpoint)}")
        .select("call_id", "body")
        .distinct()
    )


def _parse_risks(df: DataFrame, parse_error_expr: str, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, the typed fields of the ``risk`` struct, and any validation error in ``problem``."""
    # Codes must be JSON strings; numeric fields accept JSON numbers or strings.
    field_exprs = {
        name: (as_string if dtype == "string" else as_text)(get_field("risk", name))
        for name, dtype in RISK_SCHEMA.items()
    }
    # An unparseable exposure becomes NaN so that it fails the range check instead of being treated as missing.
    exposure_expr = (
        "IF(text_exposure IS NULL, NULL, coalesce(exposure, double('nan'))) AS exposure"
    )
    return (
        with_typed_columns(df, RISK_SCHEMA, field_exprs)
        .selectExpr("* EXCEPT (exposure)", exposure_expr)
        .selectExpr(
            *keep_cols,
            *RISK_SCHEMA,
            f"coalesce({parse_error_expr}, {FAILING_FIELDS}) AS problem",
        )
    )
