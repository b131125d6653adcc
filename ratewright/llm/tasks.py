"""Helpers for applying Python functions to text inside Spark tasks, in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.errors import MissingInputError, TooLargeError

BATCH_BYTES = 2 << 20
MAX_VOCABULARY_BYTES = 64 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in ``max_bytes`` or has a single row, preserving row order."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def map_texts(
    df: DataFrame,
    func: Callable[..., tuple],
    schema: str,
    text_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func`` to each row's ``text_cols`` and replace them with its result, a tuple matching ``schema``.

    Null texts are passed to ``func`` as empty strings. All other columns pass through unchanged.
    """
    kept_fields = [field for field in df.schema if field.name not in text_cols]
    kept_cols = [field.name for field in kept_fields]
    result_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(result_schema).types

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            results = map(
                func, *(batch[name].fill_null("").to_pylist() for name in text_cols)
            )
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*results), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                batch.select(kept_cols).columns + columns,
                kept_cols + result_schema.names,
            )

    return df.mapInArrow(map_partition, StructType(kept_fields + result_schema.fields))


def iter_code_point_chunks(
    text: str, overlap: int, size: int = 1 << 18
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, code_points)`` for overlapping, bounded-size chunks of a text.

    Every window of ``overlap`` + 1 characters is contained in exactly one chunk.
    """
    for start in range(0, len(text) - overlap, size):
        yield start, np.frombuffer(
            text[start : start + size + overlap].encode("utf-32-le"), "<u4"
        )


def broadcast_tokenizer[T](
    spark: SparkSession, path: str, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a local vocabulary file so that executors don't need their own copy.

    Returns a function that tasks call to get the tokenizer, which is built once per Python worker.
    """
    file = Path(path)
    if not file.is_file():
        raise MissingInputError(f"Vocabulary file {path} is missing.")
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise TooLargeError(
            f"Vocabulary file {path} has more than {MAX_VOCABULARY_BYTES:,} bytes."
        )
    broadcast_state = spark.sparkContext.broadcast({"content": file.read_bytes()})

    def get_tokenizer() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["content"])
        return state["built"]

    return get_tokenizer


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow file system and path for use in a task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
