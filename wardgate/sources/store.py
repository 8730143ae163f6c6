"""Job output storage: Parquet folders plus a manifest that tracks which of them are published.

Plain Parquet has no atomic multi-table commits. A job therefore stages its results in new folders
that readers cannot see yet, then publishes one small manifest listing them. A failed job leaves the
previous state intact, and nothing is ever overwritten or deleted. Only one job may write at a time.

    <root>/data/<table>/<random name>/*.parquet
    <root>/manifests/<number>.json
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from wardgate.session import OPEN_WRITERS, SETTINGS, run_concurrently, set_conf_default
from wardgate.sources.folders import Folder
from wardgate.sources.scratch import shared_folder

_SPLIT = "split"


@dataclass(frozen=True)
class Files:
    """Paths of Parquet folders or individual files, relative to the store root, and their read schema."""

    schema: StructType
    folders: tuple[str, ...] = ()

    def select(self, columns: Iterable[str]) -> "Files":
        """Return the same files with the schema projected to the given columns."""
        return Files(StructType([self.schema[name] for name in columns]), self.folders)

    def with_columns_of(self, other: "Files") -> "Files":
        """Combine both sets of files and merge their schemas. Columns missing from a file are read as null."""
        new_fields = [
            field for field in other.schema if field.name not in self.schema.names
        ]
        return Files(
            StructType(self.schema.fields + new_fields), self.folders + other.folders
        )

    def __add__(self, other: "Files") -> "Files":
        if self.schema.simpleString() != other.schema.simpleString():
            raise ValueError(
                f"cannot append {other.schema.simpleString()} to {self.schema.simpleString()}"
            )
        return Files(self.schema, self.folders + other.folders)


class Store:
    """The latest published tables and metadata under ``root`` (default: a new subfolder of the shared folder)."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(
            spark, root or f"{shared_folder(spark)}/wardgate-output-{uuid4().hex}"
        )
        self._lock = Lock()
        self._tables: dict[str, Files] = {}
        self.notes: dict[str, Any] = {}
        self.version = 0
        if manifests := [
            name for name in self.folder.names("manifests") if name.endswith(".json")
        ]:
            manifest = json.loads(self.folder.read_text(f"manifests/{manifests[-1]}"))
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            for name, entry in manifest["tables"].items():
                self._tables[name] = Files(
                    StructType.fromJson(entry["schema"]), tuple(entry["folders"])
                )

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(self._tables[table])

    def tables(self) -> list[str]:
        """Return the sorted names of the published tables."""
        return sorted(self._tables)

    def files(self, table: str) -> Files:
        """Return the schema and paths of a published table."""
        return self._tables[table]

    def read(self, files: Files) -> DataFrame:
        """Read files into a DataFrame, whether or not they are published."""
        if not files.folders:
            return self.spark.range(0).select(
                [lit(None).cast(f.dataType).alias(f.name) for f in files.schema]
            )
        return self.spark.read.schema(files.schema).parquet(
            *map(self.folder.child, files.folders)
        )

    def new_folder(self, name: str) -> str:
        """Return a unique output path, relative to the root."""
        return f"data/{name}/{uuid4().hex}"

    def write(self, table: str, df: DataFrame) -> Files:
        """Write a DataFrame without publishing it."""
        folder = self.new_folder(table)
        df.write.parquet(self.folder.child(folder))
        return Files(df.schema, (folder,))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Files]:
        """Write several tables concurrently, without publishing them."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_split(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        expected_values: Iterable[str] = (),
    ) -> dict[str, Files]:
        """Write rows in a single pass, partitioned by ``partition_col``, without publishing them.

        The result is keyed by partition value and includes ``expected_values`` even if they have no rows.
        """
        # Without concurrent output writers, each task would first sort its rows by the partition column.
        set_conf_default(self.spark, OPEN_WRITERS, SETTINGS[OPEN_WRITERS])
        folder = self.new_folder(table)
        df.withColumn(_SPLIT, partition_col).write.partitionBy(_SPLIT).parquet(
            self.folder.child(folder)
        )
        return dict.fromkeys(expected_values, Files(df.schema)) | {
            name.removeprefix(f"{_SPLIT}="): Files(df.schema, (f"{folder}/{name}",))
            for name in self.folder.names(folder)
            if name.startswith(f"{_SPLIT}=")
        }

    def write_judged(
        self, table: str, df: DataFrame, is_accepted: Column
    ) -> tuple[Files, Files]:
        """Write accepted and rejected rows to separate partitions in a single pass, without publishing them."""
        outcome = when(is_accepted, "accepted").otherwise("refused")
        partitions = self.write_split(table, df, outcome, ["accepted", "refused"])
        return partitions["accepted"], partitions["refused"]

    def rewrite(
        self,
        table: str,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Files:
        """Apply a copy-on-write change to a table and return the resulting files, without publishing them.

        Only files containing a row selected by ``filter_affected`` are passed through ``transform`` and
        rewritten. All other files remain in the table unchanged.
        """
        files = self._tables[table]
        if not files.folders:
            return files
        affected_df = filter_affected(
            self.read(files).withColumn("_file", col("_metadata.file_name"))
        )
        affected_names = {
            name for (name,) in affected_df.select("_file").distinct().collect()
        }
        output_paths, affected_paths = [], []
        for entry in files.folders:
            paths = (
                [entry]
                if entry.endswith(".parquet")
                else [f"{entry}/{name}" for name in self.folder.names(entry)]
            )
            matches = {
                path for path in paths if path.rpartition("/")[2] in affected_names
            }
            output_paths += (
                [
                    path
                    for path in paths
                    if path.endswith(".parquet") and path not in matches
                ]
                if matches
                else [entry]
            )
            affected_paths += sorted(matches)
        if affected_paths:
            updated_df = transform(
                self.read(Files(files.schema, tuple(affected_paths)))
            )
            output_paths += self.write(
                table, updated_df.select(files.schema.names)
            ).folders
        return Files(files.schema, tuple(output_paths))

    def publish(
        self,
        replace: Mapping[str, Files] | None = None,
        append: Mapping[str, Files] | None = None,
        notes: Mapping[str, Any] | None = None,
        withdraw: Iterable[str] = (),
    ) -> None:
        """Atomically commit written files and ``notes`` metadata, and unpublish the tables in ``withdraw``.

        Raises FileExistsError if another job has published since this store was opened.
        """
        with self._lock:
            tables = {**self._tables, **(replace or {})}
            for name, files in (append or {}).items():
                tables[name] = tables[name] + files if name in tables else files
            for name in withdraw:
                del tables[name]
            version = self.version + 1
            merged_notes = {**self.notes, **(notes or {})}
            entries = {
                name: {"schema": f.schema.jsonValue(), "folders": f.folders}
                for name, f in tables.items()
            }
            manifest = {"version": version, "notes": merged_notes, "tables": entries}
            self.folder.create_text(
                f"manifests/{version:012d}.json", json.dumps(manifest)
            )
            self._tables, self.notes, self.version = tables, merged_notes, version

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Write and publish one table, and read it back."""
        self.publish(replace={table: self.write(table, df)})
        return self[table]
