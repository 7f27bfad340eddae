"""A store that commits a job's output tables atomically.

Every write goes to a new Parquet folder, and a versioned manifest, written last, lists the current folders. An
interrupted job therefore leaves the previous tables readable, and a table can be rebuilt from itself.
Superseded folders are left for the storage's retention policy: nothing is deleted here.

    <path>/manifests/000002.json
    <path>/data/000002-snapshot-<random>/part-*.parquet
"""

import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from pathlib import PurePosixPath
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhawk.sources.column_types import evolve_schema
from tallyhawk.sources.files import Folder

MANIFESTS_DIR = "manifests"
DATA_DIR = "data"
# Spark's partition discovery works across several writes only if their folders are also named like partitions.
_WRITE_DIR_PREFIX = "write="


class TableStore:
    """The tables under one path as of the last commit, plus this instance's uncommitted writes.

    `notes` holds small JSON metadata values, such as a progress marker, that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.version = max(
            (
                int(name.removesuffix(".json"))
                for name in self._folder.sizes(MANIFESTS_DIR)
            ),
            default=0,
        )
        manifest = (
            self._folder.read_json(_manifest_name(self.version)) if self.version else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self._entry(name)["schema"])

    def layout(self, name: str) -> dict[str, Any]:
        """Return the partition layout recorded by a table's writer, or an empty dict if there is none."""
        return self._tables.get(name, {}).get("layout", {})

    def data_path(self, folder: str = "") -> str:
        """Return the full path of a data folder in the store."""
        return self._folder.child(f"{DATA_DIR}/{folder}")

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's folders or individual files, for tools that read plain Parquet."""
        return [self.data_path(folder) for folder in self._entry(name)["folders"]]

    def superseded_paths(self) -> list[str]:
        """List unreferenced folders and files from earlier commits or aborted jobs, for a retention job to delete."""
        referenced = {
            folder for table in self._tables.values() for folder in table["folders"]
        }
        referenced_parents = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unreferenced(entry: str) -> Iterator[str]:
            if entry in referenced_parents:
                for child in self._folder.sizes(f"{DATA_DIR}/{entry}"):
                    yield from find_unreferenced(f"{entry}/{child}")
            elif entry not in referenced:
                yield self.data_path(entry)

        versions = {
            folder: int(folder.removeprefix(_WRITE_DIR_PREFIX).partition("-")[0])
            for folder in self._folder.sizes(DATA_DIR)
        }
        return sorted(
            path
            for folder in versions
            if versions[folder] <= self.version
            for path in find_unreferenced(folder)
        )

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given folders. The result stays readable after later commits."""
        schema = self.schema(name)
        paths = (
            self.paths(name) if folders is None else list(map(self.data_path, folders))
        )
        reader = self.spark.read.schema(schema)
        if paths and "partitioned_by" in self.layout(name):
            return (
                reader.option("basePath", self.data_path())
                .parquet(*paths)
                .select(schema.names)
            )
        return reader.parquet(*paths)

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(name) if name in self else None

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it as written."""
        return self._write(name, df, append=False)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return the whole table."""
        return self._write(name, df, append=True)

    def append_part(self, name: str, df: DataFrame) -> DataFrame:
        """Like `append`, but return only the newly written rows, without listing the table's existing folders."""
        folder = self.new_folder(name)
        df.write.parquet(self.data_path(folder))
        self._register(name, df.schema, [folder], append=True)
        return self.spark.read.schema(df.schema).parquet(self.data_path(folder))

    def append_partitioned(
        self, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Like `append`, but partition by `partition_column` to enable partition pruning.

        The new rows are aligned with the stored schema using `evolve_schema`.
        """
        df, schema = evolve_schema(df, self.schema(name) if name in self else df.schema)
        folder = _WRITE_DIR_PREFIX + self.new_folder(name)
        df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(self.data_path(folder))
        new_folders = [folder] if self._folder.sizes(f"{DATA_DIR}/{folder}") else []
        existing_folders = self._tables.get(name, {}).get("folders", [])
        self.define(
            name,
            schema,
            [*existing_folders, *new_folders],
            {"partitioned_by": partition_column},
        )
        return self.read(name)

    def split(
        self,
        df: DataFrame,
        partition_column: str,
        columns_by_table: Mapping[str, Sequence[str]],
        *,
        append: bool = False,
    ) -> DataFrame:
        """Write several tables in one pass, and return all the rows as written.

        `partition_column` holds each row's target table name, and `columns_by_table` lists each table's columns.
        """
        folder = self.new_folder("-".join(columns_by_table))
        df.write.partitionBy(partition_column).parquet(self.data_path(folder))
        partitions = self._folder.sizes(f"{DATA_DIR}/{folder}")
        for name, columns in columns_by_table.items():
            new_folders = (
                [f"{folder}/{partition_column}={name}"]
                if f"{partition_column}={name}" in partitions
                else []
            )
            self._register(name, df.select(*columns).schema, new_folders, append)
        return self.spark.read.schema(df.schema).parquet(self.data_path(folder))

    def take_out_files(self, name: str, file_names: Collection[str]) -> DataFrame:
        """Remove Parquet files from a table's manifest entry and return their rows. The files are not deleted."""
        files = [
            uri.rpartition(f"/{DATA_DIR}/")[2] for uri in self.read(name).inputFiles()
        ]
        removed_files = {file for file in files if basename(file) in file_names}
        affected_folders = set(map(dirname, removed_files))
        remaining_paths = (
            {
                *self._entry(name)["folders"],
                *(file for file in files if dirname(file) in affected_folders),
            }
            - affected_folders
            - removed_files
        )
        self.define(name, self.schema(name), sorted(remaining_paths))
        return self.read(name, sorted(removed_files))

    def new_folder(self, name: str) -> str:
        """Generate a unique folder name for the next commit."""
        return f"{self.version + 1:06d}-{name}-{uuid.uuid4().hex[:12]}"

    def define(
        self,
        name: str,
        schema: StructType,
        folders: Sequence[str],
        layout: Mapping | None = None,
    ) -> None:
        """Register written folders as a table, replacing any table with the same name."""
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "folders": list(folders),
            "layout": layout or {},
        }

    def compact(self) -> None:
        """Compact each table or partition fragmented by appends into one folder, and commit. The data is unchanged."""
        original_tables = dict(self._tables)
        for name, table in original_tables.items():
            if "partitioned_by" in self.layout(name):
                self._compact_partitions(name)
            elif table["folders"][1:] and not self.layout(name):
                self.replace(name, self.read(name))
        if self._tables != original_tables:
            self.commit()

    def commit(self, **notes: Any) -> None:
        """Publish all writes and notes atomically.

        Raises `FileExistsError` if another job has committed since this store was opened.
        """
        notes = {**self.notes, **notes}
        self._folder.create_json(
            _manifest_name(self.version + 1), {"tables": self._tables, "notes": notes}
        )
        self.version += 1
        self.notes = notes

    def _compact_partitions(self, name: str) -> None:
        """Compact only the partitions that span several folders, to avoid rewriting unchanged historical data."""
        folders, layout = [], self.layout(name)
        for entry in self._entry(name)["folders"]:
            if basename(entry).startswith(_WRITE_DIR_PREFIX):
                folders += [
                    f"{entry}/{partition}"
                    for partition in self._folder.sizes(f"{DATA_DIR}/{entry}")
                ]
            else:
                folders.append(entry)
        folder_counts = Counter(map(basename, folders))
        if fragmented_folders := [
            folder for folder in folders if folder_counts[basename(folder)] > 1
        ]:
            self.define(
                name,
                self.schema(name),
                sorted(set(folders) - set(fragmented_folders)),
                layout,
            )
            self.append_partitioned(
                name, self.read(name, fragmented_folders), layout["partitioned_by"]
            )

    def _write(self, name: str, df: DataFrame, append: bool) -> DataFrame:
        folder = self.new_folder(name)
        df.write.parquet(self.data_path(folder))
        self._register(name, df.schema, [folder], append)
        return self.read(name)

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self._tables:
            raise FileNotFoundError(f"no table {name!r} in {self._folder.path}")
        return self._tables[name]

    def _register(
        self, name: str, schema: StructType, folders: list[str], append: bool
    ) -> None:
        existing_folders = (
            self._tables[name]["folders"] if append and name in self else []
        )
        self.define(name, schema, [*existing_folders, *folders])


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS_DIR}/{version:06d}.json"
