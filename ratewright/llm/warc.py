"""Read WARC (ISO 28500) archives into DataFrames and parse their records into columns."""

import io
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewright.llm.tasks import BATCH_BYTES, resolve_file_system

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid)(=|$)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the .warc or .warc.gz files at ``path``, one binary ``record`` per row. Each task streams whole files."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        buffer, n_bytes = [], 0
        for record in chain.from_iterable(map(_iter_records, uris)):
            buffer.append(record)
            n_bytes += len(record)
            if n_bytes >= BATCH_BYTES:
                yield pa.record_batch({"record": buffer})
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch({"record": buffer})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(read_files, "record binary")
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into columns. Missing or malformed fields are null, as are those of a null record.

    ``headers`` lists the HTTP headers in order, with lowercase names. ``is_complete`` is false if the
    record is truncated, segmented, or shorter than its declared Content-Length.
    """
    blank_line = r"'\r\n\r\n'"
    return (
        raw_records.selectExpr(
            "binary(record) AS record",
            f"substring_index(string(record), {blank_line}, 1) AS head",
        )
        .selectExpr(
            "record",
            "octet_length(head) + 5 AS block_start",
            f"{_fields('head')} AS fields",
        )
        .selectExpr(
            "*",
            f"try_cast({get_header('fields', 'content-length')} AS int) AS block_length",
        )
        .selectExpr("*", "substring(record, block_start, block_length) AS block")
        .selectExpr(
            "*", f"substring_index(string(block), {blank_line}, 1) AS http_head"
        )
        .selectExpr(
            f"{get_header('fields', 'warc-record-id')} AS record_id",
            f"lower({get_header('fields', 'warc-type')}) AS record_type",
            f"trim(BOTH '<>' FROM {get_header('fields', 'warc-target-uri')}) AS target_uri",
            f"try_cast({get_header('fields', 'warc-date')} AS timestamp) AS captured_at",
            f"{get_header('fields', 'warc-profile')} AS profile",
            f"{get_header('fields', 'warc-payload-digest')} AS payload_digest",
            "length(block) <=> coalesce(block_length, -1)"
            " AND NOT arrays_overlap(fields.name, array('warc-truncated', 'warc-segment-number')) AS is_complete",
            r"try_cast(regexp_extract(http_head, r'^HTTP/\S+ +(\d{3})') AS int) AS status",
            f"{_fields('http_head')} AS headers",
            "substring(block, octet_length(http_head) + 5) AS payload",
        )
        # The generator blocks predicate pushdown, which would repeat the parsing for each field in a later filter.
        .selectExpr("inline(array(struct(*)))")
    )


def get_header(headers: str, name: str) -> str:
    """Build a SQL expression for the value of the first header with the given lowercase name, or null if absent."""
    return f"get({headers}.value, int(array_position({headers}.name, '{name}')) - 1)"


def canonicalise_url(url: str) -> str:
    """Build a SQL expression for the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host, and strips user info, the default port, the fragment and tracking
    parameters. The remaining parameters are sorted, and an empty path becomes '/'. Path case is preserved,
    and http and https remain distinct.
    """
    origin = (
        rf"lower(regexp_extract({url}, r'^\s*([A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]+)'))"
    )
    origin = f"regexp_replace(regexp_replace({origin}, '://.*@', '://'), '^(http://.*):80$|^(https://.*):443$', '$1$2')"
    path = (
        f"coalesce(nullif(regexp_extract(trim({url}), '://[^/?#]+([^?#]*)'), ''), '/')"
    )
    params = rf"split(regexp_extract(trim({url}), r'^[^?#]*\?([^#]*)'), '&')"
    canonical_params = f"sort_array(filter({params}, parameter -> parameter != '' AND parameter NOT RLIKE '{_TRACKING_PARAM_PATTERN}'))"
    return f"nullif({origin}, '') || concat_ws('?', {path}, nullif(array_join({canonical_params}, '&'), ''))"


def _fields(header_block: str) -> str:
    """Build a SQL expression that parses the 'name: value' headers after the start line, joining folded lines."""
    lines = rf"split(regexp_replace(make_valid_utf8({header_block}), r'\r\n[ \t]+', ' '), '\r\n')"
    name = "lower(trim(substring_index(line, ':', 1)))"
    value = r"trim(BOTH ' \t' FROM substring(line, instr(line, ':') + 1))"
    header_lines = (
        f"filter({lines}, (line, number) -> number > 0 AND contains(line, ':'))"
    )
    return f"transform({header_lines}, line -> named_struct('name', {name}, 'value', {value}))"


def _iter_records(uri: str) -> Iterator[bytes]:
    fs, path = resolve_file_system(uri)
    with io.BufferedReader(fs.open_input_stream(path), BATCH_BYTES) as source:
        header_block = b""
        for line in source:
            if line.strip():
                header_block += line
            elif header_block:
                if not (length_match := _CONTENT_LENGTH.search(header_block)):
                    raise ValueError(
                        f"{uri} has a record without a length, so the next one can't be found."
                    )
                yield header_block + line + source.read(int(length_match[1]))
                header_block = b""
