"""Read and write a tokenised corpus as binary files that can be memory-mapped for training.

File layout (all little-endian):

    ids         concatenated token ids, 2 bytes each if the vocabulary allows, otherwise 4
    boundaries  the start offset of each document and the end offset of the last, Elias-Fano encoded
    doc ids     also Elias-Fano encoded; documents with a null id come first and are not listed
    footer      the byte sizes of these three sections, the token id width, and a magic number

The Parquet table ``index`` in the same folder lists the files in order, each with its starting token
offset. It is written last, so its presence marks the folder as complete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.llm import elias_fano
from ratewright.llm.corpus import TEXT
from ratewright.llm.tasks import (
    BATCH_BYTES,
    resolve_file_system,
    broadcast_tokenizer,
    split_batches,
)
from ratewright.llm.word_tokenizer import WordTokenizer
from ratewright.operators.ranking import with_running_total
from ratewright.sources.filesystem import Location
from ratewright.sources.scratch import materialize

TOKENS_PER_FILE = 1 << 27
_DOCUMENTS_PER_FILE = 1 << 19
# Larger batches have a lower fraction of distinct words to encode.
_BYTES_PER_ENCODE = 12 << 20
_FOOTER = "<QIIB4s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MAGIC = b"EFT1"
_INDEX_SCHEMA = "file_name string, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, token_ids array<int>"


class TokenFile:
    """Random-access reader for an open token file. Only the encoded boundaries and doc ids are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER_BYTES, max(0, file.size() - _FOOTER_BYTES)).rjust(
            _FOOTER_BYTES
        )
        id_bytes, boundary_bytes, doc_id_bytes, self._width, magic = struct.unpack(
            _FOOTER, footer
        )
        if (
            magic != _MAGIC
            or id_bytes + boundary_bytes + doc_id_bytes + _FOOTER_BYTES != file.size()
        ):
            raise ValueError("This is not a complete token file.")
        self._file = file
        self.boundaries = elias_fano.EliasFano(file.read_at(boundary_bytes, id_bytes))
        self._doc_ids = elias_fano.EliasFano(
            file.read_at(doc_id_bytes, id_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def doc_id(self, doc_index: int) -> int | None:
        """Return the id of the document at a zero-based index, or None if it has no id."""
        id_index = doc_index - len(self) + len(self._doc_ids)
        return self._doc_ids[id_index] if id_index >= 0 else None

    def document(self, doc_index: int) -> np.ndarray:
        """Read a document's token ids, using two Elias-Fano select operations and a single read."""
        return self.ids(self.boundaries[doc_index], self.boundaries[doc_index + 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, end)``."""
        raw = self._file.read_at((end - start) * self._width, start * self._width)
        return np.frombuffer(raw, f"<u{self._width}").astype("<u4")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise each text, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    Each task streams one range partition to its own files. Files roll over only at document boundaries,
    so a document is never split. Task retries are idempotent: they write the same bytes to the same
    file names. A null or empty text produces only ``end_id``. Null ids sort first, and rows with duplicate
    ids are all written, ordered by a hash of their text. Other columns are ignored, and empty input
    produces an empty index.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    uri = target.uri()
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_file, WordTokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                get_tokenizer().encode(batch["text"]),
                strict=True,
            )
            for batch in split_batches(batches, _BYTES_PER_ENCODE)
        )
        for file_index, first_doc in enumerate(documents):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.bin"
            eos = np.array(
                [end_id],
                "<u2" if max(get_tokenizer().largest_id, end_id) < 1 << 16 else "<u4",
            )
            n_documents, n_tokens = _write_file(
                f"{uri}/{name}", chain([first_doc], documents), eos, tokens_per_file
            )
            yield pa.record_batch(
                {
                    "file_name": [name],
                    "n_documents": [n_documents],
                    "n_tokens": [n_tokens],
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "xxhash64(text) AS tie", TEXT)
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    file_stats = materialize(
        sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA)
    ).selectExpr("*", "0 AS corpus")
    index = with_running_total(file_stats, "corpus", ["file_name"], "n_tokens")
    index.selectExpr(
        "file_name", "n_documents", "n_tokens", "before AS start"
    ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (corpus-wide offset), ``n_tokens`` and ``token_ids``.

    ``ids_crc32`` is the checksum of the token ids as little-endian 32-bit integers.
    """
    uri = Location(spark, folder).uri()
    schema = to_arrow_schema(StructType.fromDDL(_DOCUMENT_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for rows in _read_file(f"{uri}/{entry['file_name']}", entry["start"]):
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows), schema.types)), schema
                )

    index = spark.read.schema(f"{_INDEX_SCHEMA}, start bigint").parquet(
        f"{folder}/index"
    )
    return index.repartition(max(1, index.count())).mapInArrow(
        read_files, _DOCUMENT_SCHEMA
    )


def _write_file(
    uri: str, documents: Iterator[tuple], eos: np.ndarray, tokens_per_file: int
) -> tuple[int, int]:
    """Write documents until the file reaches its token or document limit. Return the document and token counts."""
    fs, path = resolve_file_system(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    boundaries = [0]
    doc_ids = []
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as out:
        for doc_id, ids in documents:
            out.write(ids.astype(eos.dtype).tobytes() + eos.tobytes())
            boundaries.append(boundaries[-1] + len(ids) + 1)
            if doc_id is not None:
                doc_ids.append(doc_id)
            if (
                boundaries[-1] >= tokens_per_file
                or len(boundaries) > _DOCUMENTS_PER_FILE
            ):
                break
        encoded_lists = elias_fano.pack(boundaries), elias_fano.pack(doc_ids)
        sizes = boundaries[-1] * eos.itemsize, *map(len, encoded_lists), eos.itemsize
        out.write(b"".join(encoded_lists) + struct.pack(_FOOTER, *sizes, _MAGIC))
    fs.move(temp_path, path)
    return len(boundaries) - 1, boundaries[-1]


def _read_file(uri: str, file_start: int) -> Iterator[list[tuple]]:
    """Yield the file's documents in batches of a few megabytes."""
    fs, path = resolve_file_system(uri)
    with fs.open_input_file(path) as source:
        reader, rows, batch_start = TokenFile(source), [], 0
        for doc_index, (start, end) in enumerate(pairwise(reader.boundaries)):
            ids = reader.ids(start, end)
            rows.append(
                (
                    reader.doc_id(doc_index),
                    file_start + start,
                    len(ids),
                    zlib.crc32(ids),
                    ids.view("<i4"),
                )
            )
            if (end - batch_start) * ids.itemsize >= BATCH_BYTES or doc_index == len(
                reader
            ) - 1:
                yield rows
                rows, batch_start = [], end
