"""Resolve a crawl's not-modified revisit records to their original payloads.

An HTTP 304 response is archived as a revisit record with no payload. The payload is recovered from the
latest preceding full response for the same resource, provided their validators match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratewright.functions.sql import to_columns, text
from ratewright.llm.warc import canonicalise_url, get_header
from ratewright.operators.joins import salted_join
from ratewright.sources.scratch import materialize

# Headers that a 304 response may update (RFC 9110, 15.4.5). Headers describing the stored payload never change.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_IS_FULL_RESPONSE = "record_type = 'response' AND status = 200 AND is_complete"
_IS_REVISIT = (
    "record_type = 'revisit' AND profile LIKE '%/revisit/server-not-modified%'"
)
# Surrogate key that identifies a record even if its id is missing or reused.
_RECORD_KEY = "concat_ws(':', record_id, xxhash64(target_uri, captured_at, payload_digest, headers, payload))"


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which has the ``warc.parse_records`` schema.

    Each revisit is matched to the latest complete 200 response with the same canonical URL and a strictly
    earlier timestamp; ties go to the highest record id. There is no fallback to older responses.
    ``outcome`` is one of:

    - 'resolved': ``payload`` is the full original payload, and ``headers`` are the original headers with
      ``permitted_headers`` updated from the revisit. Both are null for all other outcomes.
    - 'validator_mismatch': the payload digests differ, the ETags differ under weak comparison, or,
      if either ETag is missing, the Last-Modified values differ.
    - 'no_common_validator': no validator is present in both records, so the payload cannot be verified.
    - 'no_earlier_response', or 'invalid' if the revisit has no usable URL or timestamp.

    Duplicate revisits are preserved, and duplicate responses count once. Other record types (including null)
    and other columns are ignored, and empty input produces empty output. Payloads are shuffled only once.
    """
    captures = records.filter(f"({_IS_FULL_RESPONSE}) OR ({_IS_REVISIT})").selectExpr(
        "record_id",
        f"{canonicalise_url('target_uri')} AS url",
        "captured_at",
        "record_type = 'response' AS is_full",
        f"{_RECORD_KEY} AS record_key",
        "IF(record_type = 'revisit', struct(target_uri, payload_digest, headers), NULL) AS revisit",
    )
    originals = records.filter(_IS_FULL_RESPONSE).selectExpr(
        f"{_RECORD_KEY} AS original_key",
        "struct(record_id, captured_at, payload_digest, headers, payload) AS original",
    )
    joined = salted_join(
        materialize(_as_of_join(materialize(captures))),
        originals,
        "original_key",
        "record_key",
    )
    is_permitted = f"array_contains(array({', '.join(text(name.lower()) for name in permitted_headers)}), field.name)"
    merged_headers = "concat(filter(original.headers, field -> NOT array_contains(fresh.name, field.name)), fresh)"
    return joined.selectExpr(
        "*",
        f"{_outcome_expr()} AS outcome",
        f"filter(coalesce(revisit.headers, array()), field -> {is_permitted}) AS fresh",
    ).selectExpr(
        "record_id",
        "revisit.target_uri",
        "url AS canonical_url",
        "captured_at",
        "outcome",
        "original.record_id AS original_id",
        "original.captured_at AS original_captured_at",
        f"IF(outcome = 'resolved', coalesce({merged_headers}, fresh), NULL) AS headers",
        "IF(outcome = 'resolved', original.payload, NULL) AS payload",
    )


def _as_of_join(captures: DataFrame) -> DataFrame:
    """Return each revisit with the ``original_key`` of the latest preceding full response.

    Captures are evenly range-partitioned so that a hot URL is spread across many tasks. Responses from
    earlier partitions are carried forward using one summary row per URL and partition.
    """
    sort_cols = "captured_at", "is_full", "record_id", "record_key"
    partitioned = materialize(
        captures.repartitionByRange("url", *sort_cols).selectExpr(
            "*", "spark_partition_id() AS slice"
        )
    )
    partitioned = partitioned.selectExpr(
        "*",
        f"IF(is_full AND url IS NOT NULL AND captured_at IS NOT NULL, struct({', '.join(sort_cols)}), NULL) AS offer",
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_responses = (
        partitioned.groupBy("url", "slice")
        .agg(*to_columns("max(offer) AS offer"))
        .selectExpr(
            "url",
            "slice",
            f"max(offer) OVER (PARTITION BY url ORDER BY slice {preceding_frame}) AS handed_over",
        )
        .filter("handed_over IS NOT NULL")
    )
    latest_in_partition = f"max(offer) OVER (PARTITION BY url, slice ORDER BY {', '.join(sort_cols)} {preceding_frame})"
    return (
        partitioned.join(prior_responses, ["url", "slice"], "left")
        .selectExpr(
            "*",
            f"coalesce({latest_in_partition}, handed_over).record_key AS original_key",
        )
        .filter("NOT is_full")
        .select(
            "record_id", "url", "captured_at", "record_key", "revisit", "original_key"
        )
    )


def _outcome_expr() -> str:
    sides = "revisit", "original"
    etag_matches = " = ".join(
        f"regexp_replace({get_header(f'{side}.headers', 'etag')}, '^W/', '')"
        for side in sides
    )
    last_modified_matches = " = ".join(
        get_header(f"{side}.headers", "last-modified") for side in sides
    )
    digest_matches = " = ".join(f"lower({side}.payload_digest)" for side in sides)
    validators_match = (
        f"least(coalesce({etag_matches}, {last_modified_matches}), {digest_matches})"
    )
    return (
        "CASE WHEN url IS NULL OR captured_at IS NULL THEN 'invalid'"
        " WHEN original IS NULL THEN 'no_earlier_response'"
        f" WHEN {validators_match} THEN 'resolved' WHEN NOT {validators_match} THEN 'validator_mismatch' ELSE 'no_common_validator' END"
    )
