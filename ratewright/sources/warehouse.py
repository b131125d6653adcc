"""Job outputs stored as plain Parquet folders with crash-safe writes.

    NAME/             table data, readable by any Parquet reader
    NAME_quarantine/  rows with a ``problem``, with the offending input in ``evidence``
    NAME_files/       names of the delivered files ingested into the table
    _history/NAME/    one commit record per write, and the folders that each write replaced

Rows are first written to a staging folder. A commit record then marks the write as complete, and its folders are
renamed into place. If the job stops in between, the next table access finishes the renames. Nothing is deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.errors import MissingInputError
from ratewright.operators.caching import cached
from ratewright.operators.joins import split_by_bloom_filter
from ratewright.operators.small import create_small_df
from ratewright.sources.filesystem import Location
from ratewright.sources.scratch import new_scratch_path

_ACCEPTED_PARTITION = "quarantined=false"
# Maps each staged partition to the suffix of its destination folder.
_PARTITION_SUFFIXES = {
    _ACCEPTED_PARTITION: "",
    "quarantined=true": "_quarantine",
    "files": "_files",
}
# Each upsert adds files to the buckets it touches, so compact them periodically.
_UPSERTS_PER_COMPACTION = 8


class VersionedDocument:
    """A small JSON value, such as a model or a report. Each write adds a version."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Location(spark, path)

    def version(self) -> int:
        """Return the number of committed writes. Uses exponential search, as streams create too many files to list."""
        limit = 1
        while self._folder.has(_version_file_name(limit)):
            limit *= 2
        return bisect_left(
            range(1, limit),
            True,
            limit // 2,
            key=lambda version: not self._folder.has(_version_file_name(version)),
        )

    def read(self) -> dict:
        """Return the latest value, or an empty dict if nothing has been written."""
        version = self.version()
        return (
            json.loads(self._folder.read_text(_version_file_name(version)))
            if version
            else {}
        )

    def write(self, value: dict, version: int | None = None) -> None:
        """Write a new version. If ``version`` is given, fail if another job has already written it."""
        self._folder.publish_text(
            _version_file_name(version or self.version() + 1), json.dumps(value)
        )


class StagedWrite(NamedTuple):
    """A write that has been staged but not yet committed to its table."""

    table: "Table"
    record: dict

    def read(self) -> DataFrame:
        """Read the accepted rows from the staging folder. Valid only until the write is published."""
        return _filter_accepted_rows(
            self.table._rows(
                f"{self.record['folder']}/rows/{_ACCEPTED_PARTITION}", self.record
            )
        )

    def publish(self) -> "Table":
        """Commit the staged rows to the table, failing if another write committed first."""
        self.table._records.write(self.record, self.record["version"])
        self.table._move_into_place(self.record)
        return self.table


class Table:
    """A single-writer output table. Keyed tables are hash-partitioned into ``bucket=N`` folders.

    Each write can commit metadata with its rows: ``notes``, JSON values such as the micro-batch id, and
    ``files``, a column of file names. A restarted job reads these to determine what has already been processed.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self._root = Location(spark, root)
        self._records = VersionedDocument(spark, f"{root}/_history/{name}")

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table doesn't exist."""
        return self._records.version()

    def state(self) -> list:
        """Return a snapshot identifier: the folder of the last full overwrite and the current version."""
        record = self._current()
        return [record["base"], record["version"]]

    def notes(self) -> dict:
        """Return the commit metadata accumulated since the last full overwrite."""
        return self._current()["notes"]

    def read(self) -> DataFrame:
        """Read the accepted rows."""
        return _filter_accepted_rows(self._rows(self.name, self._existing()))

    def quarantine(self) -> DataFrame:
        """Read the quarantined rows, with the rejection reason in ``problem``."""
        return self._rows(f"{self.name}_quarantine", self._existing()).drop("bucket")

    def read_all(self) -> DataFrame:
        """Read both accepted and quarantined rows."""
        return (
            self._rows(self.name, self._existing())
            .drop("bucket")
            .union(self.quarantine())
        )

    def files(self) -> DataFrame:
        """Return the ``file_name`` of every file ingested since the last full overwrite."""
        self._existing()
        return self._rows(
            f"{self.name}_files",
            {"schema": StructType.fromDDL("file_name string").jsonValue()},
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, pruning buckets if its columns are the table's key."""
        record = self._existing()
        existing_df = self._rows(self.name, record)
        if record["key"] == keys_df.columns:
            existing_df = existing_df.filter(
                existing_df.bucket.isin(_collect_bucket_ids(keys_df, record))
            )
        candidates_df, _ = split_by_bloom_filter(
            _filter_accepted_rows(existing_df), keys_df.columns, keys_df
        )
        return candidates_df.join(keys_df, keys_df.columns, "left_semi")

    def is_bucketed_by(self, key: Sequence[str]) -> bool:
        """Return whether the table is bucketed by ``key`` with the bucket count a new table would get."""
        return _build_bucket_spec(self.spark, key).items() <= self._current().items()

    def create_if_missing(
        self, schema: StructType, key: Sequence[str] = (), **notes
    ) -> None:
        """Create an empty table if none exists, so that it can be read before any rows arrive."""
        if not self.version():
            self.replace(create_small_df(self.spark, [], schema), key, **notes)

    def stage(
        self,
        df: DataFrame,
        key: Sequence[str] = (),
        files: DataFrame | None = None,
        settled: DataFrame | None = None,
        **notes,
    ) -> StagedWrite:
        """Stage a full overwrite that takes effect when published.

        ``settled`` holds additional rows that are already bucketed like this table and so need no shuffle.
        """
        record = self._next(
            _build_bucket_spec(self.spark, key)
            | {
                "replaced": [
                    self.name + suffix for suffix in _PARTITION_SUFFIXES.values()
                ]
            }
        )
        return self._write(
            record | {"base": record["folder"], "notes": notes}, df, files, settled
        )

    def replace(
        self,
        df: DataFrame,
        key: Sequence[str] = (),
        files: DataFrame | None = None,
        **notes,
    ) -> "Table":
        """Overwrite the table with ``df``."""
        return self.stage(df, key, files, **notes).publish()

    def append(self, df: DataFrame, files: DataFrame | None = None, **notes) -> "Table":
        """Append ``df`` to the table."""
        return self._write(self._next({"replaced": []}, notes), df, files).publish()

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
        files: DataFrame | None = None,
        **notes,
    ) -> "Table":
        """Upsert ``df`` by ``key``, appending rows with a ``problem`` to the quarantine.

        ``replacing`` lists the keys to delete when they go beyond those in ``df``. Only the affected buckets
        are rewritten, and most of their unchanged rows avoid a shuffle. A table not yet bucketed by ``key``
        is rebucketed, which requires a one-time full rewrite.
        """
        self.create_if_missing(df.schema, key)
        record, key = self._existing(), list(key)
        existing_df = self._rows(self.name, record)
        with cached(df):
            keys_df = (
                _filter_accepted_rows(df) if replacing is None else replacing
            ).select(key)
            if record["key"] == key:
                affected_buckets = _collect_bucket_ids(keys_df, record)
                existing_df = existing_df.filter(
                    existing_df.bucket.isin(affected_buckets)
                )
                changes = {
                    "replaced": [
                        f"{self.name}/bucket={bucket_id}"
                        for bucket_id in affected_buckets
                    ]
                }
            else:
                changes = _build_bucket_spec(self.spark, key) | {
                    "replaced": [self.name]
                }
            changes["n_upserts"] = record.get("n_upserts", 0) + 1
            candidates_df, unmatched_df = split_by_bloom_filter(
                existing_df.drop("bucket"), key, keys_df
            )
            delete_keys_df = keys_df.toDF(*(f"gone_{name}" for name in key))
            retained_df = candidates_df.join(
                delete_keys_df,
                [
                    candidates_df[name].eqNullSafe(delete_keys_df[f"gone_{name}"])
                    for name in key
                ],
                "left_anti",
            )
            if (
                record["key"] != key
                or changes["n_upserts"] % _UPSERTS_PER_COMPACTION == 0
            ):
                retained_df, unmatched_df = retained_df.union(unmatched_df), None
            return self._write(
                self._next(changes, notes),
                df.unionByName(retained_df),
                files,
                unmatched_df,
            ).publish()

    def _current(self) -> dict:
        if record := self._records.read():
            self._move_into_place(record)
        return record or {"version": 0, "base": None, "key": [], "notes": {}}

    def _existing(self) -> dict:
        if not (record := self._current())["version"]:
            raise MissingInputError(
                f"Table {self.path} is missing: run the job that writes it first."
            )
        return record

    def _next(self, changes: dict, notes: dict | None = None) -> dict:
        previous = self._current()
        version = previous["version"] + 1
        folder = f"_history/{self.name}/{version:08d}-{uuid.uuid4().hex}"
        return (
            previous
            | changes
            | {
                "version": version,
                "folder": folder,
                "notes": previous["notes"] | (notes or {}),
            }
        )

    def _write(
        self,
        record: dict,
        df: DataFrame,
        files: DataFrame | None,
        settled: DataFrame | None = None,
    ) -> StagedWrite:
        schema = (df if settled is None else df.unionByName(settled)).schema
        path = f"{self._root.path}/{record['folder']}/rows"
        partition_exprs = {}
        if "problem" in schema.names:
            partition_exprs["quarantined"] = "problem IS NOT NULL AS quarantined"
        if record["key"]:
            partition_exprs["bucket"] = _bucket_sql(record)
        df = (df if settled is None else df.to(schema)).selectExpr(
            "*", *partition_exprs.values()
        )
        if record["key"]:
            df = df.hint("rebalance", "bucket")
        if settled is not None:
            df = df.union(settled.to(schema).selectExpr("*", *partition_exprs.values()))
        df.write.partitionBy(list(partition_exprs)).parquet(
            path
            if "quarantined" in partition_exprs
            else f"{path}/{_ACCEPTED_PARTITION}"
        )
        if files is not None:
            files.write.parquet(f"{path}/files")
        return StagedWrite(self, record | {"schema": schema.jsonValue()})

    def _move_into_place(self, record: dict) -> None:
        """Archive replaced folders and move staged data into place. Safe to retry after a failure at any point."""
        root, folder = self._root, record["folder"]
        if root.has(f"{folder}/_in_place"):
            return
        if not root.has(f"{folder}/_made_room"):
            for name in filter(root.has, record["replaced"]):
                root.move(name, f"{folder}/replaced/{name}")
            root.publish_text(f"{folder}/_made_room", "")
        for partition, suffix in _PARTITION_SUFFIXES.items():
            if root.has(f"{folder}/rows/{partition}"):
                self._merge(
                    f"{folder}/rows/{partition}",
                    self.name + suffix,
                    flatten=bool(suffix and record["key"]),
                )
        if all(name.startswith("_") for name in root.names(self.name)):
            empty_df = create_small_df(
                self.spark, [], StructType.fromJson(record["schema"])
            )
            empty_df.write.mode("append").parquet(
                f"{self.path}/bucket=0" if record["key"] else self.path
            )
        root.publish_text(f"{folder}/_in_place", "")

    def _merge(self, source: str, target: str, flatten: bool) -> None:
        """Move files from ``source`` into ``target``. Only the main table keeps its bucket subfolders."""
        if not flatten and not self._root.has(target):
            return self._root.move(source, target)
        for name in self._root.names(source):
            if name.startswith("bucket="):
                self._merge(
                    f"{source}/{name}",
                    target if flatten else f"{target}/{name}",
                    flatten,
                )
            elif not name.startswith("_"):
                self._root.move(
                    f"{source}/{name}", f"{target}/{uuid.uuid4().hex[:8]}-{name}"
                )

    def _rows(self, folder: str, record: dict) -> DataFrame:
        schema = StructType.fromJson(record["schema"])
        if not self._root.has(folder):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(f"{self._root.path}/{folder}")


class Warehouse:
    """A folder of job outputs, indexed by name: ``warehouse["raw_freq"]`` returns a ``Table``.

    If ``root`` is omitted, the warehouse starts empty in shared scratch storage and is deleted on process exit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.root, name)

    def document(self, name: str) -> VersionedDocument:
        """Return a versioned JSON document, such as ``models/tariff``."""
        return VersionedDocument(self.spark, f"{self.root}/{name}")


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _filter_accepted_rows(df: DataFrame) -> DataFrame:
    return (df.filter("problem IS NULL") if "problem" in df.columns else df).drop(
        "problem", "evidence", "bucket"
    )


def _build_bucket_spec(spark: SparkSession, key: Sequence[str]) -> dict:
    return {
        "key": list(key),
        "n_buckets": int(spark.conf.get("spark.sql.shuffle.partitions")),
    }


def _bucket_sql(record: dict) -> str:
    return f"int(pmod(xxhash64({', '.join(record['key'])}), {record['n_buckets']})) AS bucket"


def _collect_bucket_ids(keys_df: DataFrame, record: dict) -> list[int]:
    return sorted(
        row.bucket
        for row in keys_df.selectExpr(_bucket_sql(record)).distinct().collect()
    )
