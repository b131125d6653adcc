"""Working space that outlives any executor, inside the folder named by ``spark.checkpoint.dir``."""

import atexit
import contextlib
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import PricingError
from ratewright.sources.filesystem import Location

_process_folders: dict[str, str] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable] = WeakKeyDictionary()
_step_materializations: ContextVar[list[DataFrame]] = ContextVar("step_copies")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise PricingError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this process's scratch folder, which is deleted on exit."""
    return f"{_get_process_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in a new folder under ``parent`` (default: shared scratch storage) and read it back.

    Unlike a cache, the result survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder, remove = Location(
        spark, parent or _get_process_folder(spark)
    ).make_temporary_folder("copy")
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _cleanup_callbacks[materialized_df] = remove
    _step_materializations.get([]).append(materialized_df)
    return materialized_df


def materialize_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize a step's result and discard the intermediates it materialized in this thread, even on failure."""
    outer_dfs = _step_materializations.get([])
    step_dfs = []
    token = _step_materializations.set(step_dfs)
    try:
        result_df = materialize(step(*args))
        outer_dfs.append(step_dfs.pop())
        return result_df
    finally:
        _step_materializations.reset(token)
        for intermediate_df in step_dfs:
            discard(intermediate_df)


def discard(df: DataFrame) -> None:
    """Delete the files behind a ``materialize`` result, which must not be read again. No-op for other DataFrames."""
    if remove := _cleanup_callbacks.pop(df, None):
        remove()


def _get_process_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    if parent not in _process_folders:
        _process_folders[parent], remove = Location(
            spark, parent
        ).make_temporary_folder("ratewright")
        atexit.register(_clean_up, remove)
    return _process_folders[parent]


def _clean_up(remove) -> None:
    # The JVM may shut down before the Python process exits.
    with contextlib.suppress(Py4JError, ConnectionError):
        remove()
