"""Distributed NumPy blocks for iterative model fitting.

This is the only module that uses an RDD. A fit makes up to thousands of passes, each reducing every
partition to a few arrays. With cached blocks, a pass needs no query planning or row conversion,
and ``treeAggregate`` merges the arrays in stages for any number of tasks. Tasks are stateless,
so Spark can recompute a lost block from its lineage.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

ROWS_PER_BLOCK = 40_000
_RESULTS_PER_MERGE = 32
_BLOCKS_PER_GROUP = 12
# Task startup costs about as much as a pass over the minimum row count; the maximum bounds a task's cache size.
_MIN_ROWS_PER_TASK = 1_000_000
_MAX_ROWS_PER_TASK = 8_000_000

Block = dict[str, Any]


def add_up(left, right):
    """Add numbers or arrays, recursing into lists and dicts with matching structure."""
    if isinstance(left, dict):
        return {name: add_up(value, right[name]) for name, value in left.items()}
    if isinstance(left, list):
        return [add_up(*pair) for pair in zip(left, right, strict=True)]
    return left + right


class Blocks:
    """Distributed blocks of rows, persisted for the duration of a ``with`` statement."""

    def __init__(
        self,
        rdd: RDD,
        broadcast: Broadcast | None = None,
        level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    ):
        self._rdd = rdd
        self._shared = broadcast
        self._level = level

    @classmethod
    def pack(
        cls, df: DataFrame, to_block: Callable[[pa.RecordBatch], Block]
    ) -> "Blocks":
        """Split each partition into batches of about ``ROWS_PER_BLOCK`` rows and convert them to blocks."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches):
                yield pa.record_batch({"block": [pickle.dumps(to_block(batch))]})

        return cls(
            df.mapInArrow(pack_partition, "block binary").rdd.map(
                lambda row: pickle.loads(row.block)
            )
        )

    def __enter__(self) -> "Blocks":
        self._rdd.persist(self._level)
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()
        if self._shared:
            self._shared.destroy()

    def release(self) -> None:
        """Unpersist the blocks early. Derived blocks can still be recomputed."""
        self._rdd.unpersist()

    def map(self, transform_fn: Callable[[Block], Block]) -> "Blocks":
        """Transform each block. The function may capture a whole model, so it is broadcast, not resent each pass."""
        broadcast = self._rdd.context.broadcast(cloudpickle.dumps(transform_fn))
        mapped_rdd = self._rdd.mapPartitions(
            lambda blocks: map(pickle.loads(broadcast.value), blocks)
        )
        return Blocks(mapped_rdd, broadcast, self._level)

    def regrouped(
        self,
        n_rows: int,
        transform_fn: Callable[[Block], Block],
        concat_fn: Callable[[Sequence[Block]], Block],
        n_fits: int = 1,
    ) -> "Blocks":
        """Transform the blocks, repartition them round-robin and combine small groups with ``concat_fn``.

        Intended for many short passes: each uses just enough tasks to keep the cores busy, and the tasks no longer
        carry the source query plan. Blocks are cached deserialized so Spark does not decompress them on every pass.
        When ``n_fits`` fits share the passes, the work per row scales by that factor.
        """
        n_cores = self._rdd.context.defaultParallelism
        n_input_partitions = self._rdd.getNumPartitions()
        n_waves = math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
        n_tasks = min(
            n_cores * n_waves, math.ceil(n_rows * n_fits / _MIN_ROWS_PER_TASK)
        )

        def transform_and_key(
            partition_index: int, blocks: Iterator[Block]
        ) -> Iterator[tuple[int, Block]]:
            return enumerate(
                map(transform_fn, blocks),
                partition_index * n_tasks // n_input_partitions,
            )

        repartitioned_rdd = (
            self._rdd.mapPartitionsWithIndex(transform_and_key)
            .partitionBy(n_tasks, int)
            .values()
        )
        combined_rdd = repartitioned_rdd.mapPartitions(
            lambda blocks: map(concat_fn, batched(blocks, _BLOCKS_PER_GROUP))
        )
        return Blocks(combined_rdd, level=StorageLevel.MEMORY_AND_DISK_DESER)

    def total(self, map_fn: Callable[[Block], Any], reduce_fn: Callable = add_up):
        """Apply ``map_fn`` to every block and reduce the results in one pass. Return None if there are no rows."""
        n_partitions = self._rdd.getNumPartitions()
        if not n_partitions:
            return None

        def merge(left, right):
            return (
                right
                if left is None
                else left if right is None else reduce_fn(left, right)
            )

        depth = max(1, math.ceil(math.log(n_partitions, _RESULTS_PER_MERGE)))
        return self._rdd.treeAggregate(
            None, lambda acc, block: merge(acc, map_fn(block)), merge, depth
        )

    def passes(self, map_fn: Callable[[Block, Any], Any]) -> Callable[[Any], Any]:
        """Return a function that sums ``map_fn(block, argument)`` over all blocks, optimised for many short passes."""
        serialized_fn = cloudpickle.dumps(map_fn)

        def process_block(task_cache: dict, argument, block: Block):
            if not task_cache:
                # Workers run GC after every task. Unless loaded modules are frozen, GC takes longer than the task.
                if not gc.get_freeze_count():
                    gc.freeze()
                task_cache["measure"] = pickle.loads(serialized_fn)
            return task_cache["measure"](block, argument)

        return lambda argument: self.total(partial(process_block, {}, argument))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)
