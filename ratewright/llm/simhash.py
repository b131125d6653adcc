"""Near-duplicate detection with 64-bit SimHash, using Golay-code fuzzy hashing to generate candidate pairs.

Each fingerprint is split into three segments. If two fingerprints differ in at most three bits, the
pigeonhole principle leaves two cases: one segment is equal and another differs in at most one bit, or
all three differ in exactly one bit, so each has an equal half. Ten hash tables cover these cases. Each
table is keyed by the Golay codeword index of one segment plus about 21 exact-match bits of the others.

Each fingerprint is indexed under its nearest codeword (a ``resident`` entry) and also probes the
codewords that a single bit flip could decode to. Entries are joined to the indexed fingerprints and
verified by Hamming distance, so there are no false negatives or false positives. Two unrelated
fingerprints collide with a probability of about 1 in 150 million.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, permutations, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ratewright.functions.sql import to_columns
from ratewright.llm import golay
from ratewright.llm.components import connected_components
from ratewright.llm.corpus import ROW_KEY, TEXT
from ratewright.llm.tasks import map_texts
from ratewright.operators.joins import salted_join
from ratewright.sources.scratch import materialize, materialize_step

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1024
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer, setting each bit that is set in over half of the XXH64 shingle hashes.

    The text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words forms a single shingle, and one with no words hashes to 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster near-duplicate documents and flag one document to keep per cluster.

    Returns ``doc_id``, a hex ``fingerprint`` and ``component_id`` (the smallest id in the connected
    component) for each row. ``kept`` flags the document with that id, and ``row_key`` lets
    ``corpus.filter_by_verdicts`` apply the flags. Fingerprints are deduplicated before the search, so
    exact duplicates add no search cost.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are clustered like any
    other. Duplicate rows are preserved. Sharing an id does not link rows, and ties for the smallest id
    are broken by a hash of the text. Null ids sort last; a component with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    clustered = materialize_step(
        _cluster_fingerprints, docs, shingle_words, max_distance, bucket_size
    )
    canonical_docs = clustered.groupBy("root").agg(
        *to_columns("min(struct(doc_id IS NULL, doc_id, row_key)) AS first")
    )
    return salted_join(clustered, canonical_docs, "root", "row_key").selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
        "row_key = first.row_key AS kept",
        "row_key",
    )


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs of distinct ``node`` values within Hamming distance ``max_distance``.

    Each pair appears at least once, as ``node`` and ``parent``. Skewed keys with more than ``bucket_size``
    entries (indexed and probe) are split until none remain, so a large cluster of near-duplicates never
    causes an all-pairs comparison or ends up in a single task.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_size < 2**max_distance:
        raise ValueError(
            f"The distance must be from 0 to {MAX_DISTANCE}, and the bucket size at least 2 ^ distance."
        )
    entries = materialize(
        fingerprints.select("node").mapInArrow(
            _generate_index_entries, "key bigint, node bigint, resident boolean"
        )
    )
    unskewed_dfs = []
    while not (
        skewed_keys := materialize(
            _find_skewed_keys(entries, max_distance, bucket_size)
        )
    ).isEmpty():
        with_masks = materialize(salted_join(entries, skewed_keys, "key", "node"))
        unskewed_dfs.append(with_masks.filter("masks IS NULL").drop("masks"))
        exploded = with_masks.selectExpr(
            "key", "node", "resident", "explode(masks) AS mask"
        )
        entries = exploded.selectExpr(
            "xxhash64(key, mask, node & mask) AS key", "node", "resident"
        )
    entries = reduce(DataFrame.unionByName, unskewed_dfs, entries)
    buckets = (
        entries.filter("resident")
        .groupBy("key")
        .agg(*to_columns("collect_list(node) AS residents"))
    )
    is_match = (
        f"bit_count(node ^ other) <= {max_distance} AND (other < node OR NOT resident)"
    )
    return entries.join(buckets, "key").selectExpr(
        "node", f"explode(filter(residents, other -> {is_match})) AS parent"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's fingerprint as ``node`` and the smallest fingerprint in its connected component as ``root``."""
    texts = docs.selectExpr("doc_id", ROW_KEY, TEXT)
    fingerprints = materialize(
        map_texts(texts, lambda text: (simhash(text, shingle_words),), "node bigint")
    )
    roots = connected_components(
        find_similar_pairs(
            fingerprints.select("node").distinct(), max_distance, bucket_size
        )
    )
    clustered = salted_join(fingerprints, roots, "node", "row_key")
    return clustered.selectExpr(
        "doc_id", "row_key", "node", "coalesce(root, node) AS root"
    )


def _find_skewed_keys(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return keys with more than ``bucket_size`` entries, with ``masks`` that partition the entries' varying bits.

    There are ``max_distance + 1`` disjoint masks, so any matching pair is equal under at least one of them.
    """
    mask_bits = f"filter(bits, (bit, place) -> place % {max_distance + 1} = part)"
    mask = f"aggregate({mask_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return (
        entries.groupBy("key")
        .agg(
            *to_columns(
                "count(*) AS n_entries", "bit_or(node) ^ bit_and(node) AS varying"
            )
        )
        .filter(f"n_entries > {bucket_size}")
        .selectExpr(
            "key", "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1) AS bits"
        )
        .selectExpr(
            "key", f"transform(sequence(0, {max_distance}), part -> {mask}) AS masks"
        )
    )


def _build_hash_table_layouts() -> list[tuple]:
    """Return each hash table's layout: the segment to decode, followed by the bit ranges that must match exactly."""
    halves = [
        ((start, width // 2), (start + width // 2, width - width // 2))
        for start, width in _SEGMENTS[1:]
    ]
    return [*permutations(_SEGMENTS, 2), *product(_SEGMENTS[:1], *halves)]


def _generate_index_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        get_bits = partial(_extract_bits, nodes.view(np.uint64))
        for table_id, (golay_segment, *exact_ranges) in enumerate(
            _build_hash_table_layouts()
        ):
            exact_bits = np.zeros(len(nodes), np.uint64)
            for start, width in exact_ranges:
                exact_bits = exact_bits << width | get_bits(start, width)
            indices = golay.get_probe_indices(get_bits(*golay_segment))
            # Neighbours have each other's codeword in their probe sets, so only the one with the lower index probes.
            rows, probes = np.nonzero(
                (indices > indices[:, :1]) | (np.arange(indices.shape[1]) == 0)
            )
            keys = (
                (table_id << 32 | exact_bits[rows]) << golay.INDEX_BITS
                | indices[rows, probes]
            ).view(np.int64)
            yield pa.record_batch(
                {"key": keys, "node": nodes[rows], "resident": probes == 0}
            )


def _extract_bits(values: np.ndarray, start: int, width: int) -> np.ndarray:
    return values >> start & ((1 << width) - 1)
