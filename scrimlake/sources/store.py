"""Named tables in a warehouse folder, with atomic multi-table commits.

Every write goes to a new folder, so existing data is never overwritten. A versioned JSON manifest
in `_commits` lists each table's folders and which of their files have been replaced, so creating
one small file publishes changes to any number of tables. Nothing is deleted: data that the latest
manifest no longer references is left to the owner's retention policy.
"""

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from posixpath import dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrimlake.sources.folders import HadoopFolder
from scrimlake.sources.formats import read_folders, write_files
from scrimlake.sources.scratch import new_scratch_path

# The column holding a row's rejection reason; null for accepted rows.
REASON = "reason"
FILE = "_file"

_PART = "part"
_COMMIT_LOCK = threading.Lock()

log = logging.getLogger(__name__)


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer has modified a table since this writer read it."""


class Store:
    """A snapshot of the warehouse taken when opened, plus this writer's uncommitted changes.

    Besides tables it holds `marks`: small metadata values, such as a job's progress, that are
    committed atomically with the tables they describe.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._folder = HadoopFolder(spark, root)
        self._start_from(self._newest_manifest()[1])

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def format_of(self, name: str) -> str:
        return self._entry(name)["format"]

    def folders(self, name: str) -> list[str]:
        """Return a table's folders, oldest first, relative to the warehouse root."""
        return self._entry(name)["folders"]

    def paths(self, name: str, subset: Collection[str] | None = None) -> list[str]:
        """Return full paths to a table's active data, or to a `subset` of its folders or files, for external tools."""
        return [
            self._folder.path(path)
            for path in self._in_use(
                name, self.folders(name) if subset is None else subset
            )
        ]

    def sizes(self, name: str, newest: int | None = None) -> list[int]:
        """Return the size in bytes of each of a table's folders, optionally only the last `newest` of them."""
        return [
            self._folder.size(folder) for folder in self.folders(name)[-(newest or 0) :]
        ]

    def unused_paths(self) -> list[str]:
        """Return the tables' unreferenced folders and files: replaced data and uncommitted writes."""
        active_folders = {
            folder for name in self.tables() for folder in self.folders(name)
        }
        partitioned_dirs = {
            folder.rpartition(f"/{_PART}=")[0] for folder in active_folders
        }
        unused = [
            file
            for name in self.tables()
            for file in self._replaced(name)
            if self._folder.exists(file)
        ]
        for name in filter(self._folder.exists, self.tables()):
            for output_dir in self._folder.subfolders(name):
                folders = (
                    self._folder.subfolders(output_dir)
                    if output_dir in partitioned_dirs
                    else [output_dir]
                )
                unused += [folder for folder in folders if folder not in active_folders]
        return [self._folder.path(path) for path in unused]

    def read(self, name: str, subset: Collection[str] | None = None) -> DataFrame:
        """Read a table, or a `subset` of its folders or files, with the schema recorded at write time."""
        return read_folders(
            self.spark,
            self.paths(name, subset),
            self.format_of(name),
            self.schema(name),
        )

    def read_since(self, name: str, processed_folders: Collection[str]) -> DataFrame:
        """Read rows written since `processed_folders`: all new and updated rows, plus some rewritten with them."""
        processed = set(processed_folders)
        processed |= {
            folder
            for folder, sources in self._copies(name).items()
            if processed.issuperset(sources)
        }
        return self.read(name, sorted(set(self.folders(name)) - processed))

    def read_with_files(self, name: str) -> DataFrame:
        """Read a table with each row's source file in the FILE column, so `append` can replace that file."""
        relative_path = F.regexp_extract(
            "_metadata.file_path",
            rf"/([^/]+/[0-9a-f]{{32}}/(?:{_PART}=[^/]+/)?[^/]+)\z",
            1,
        )
        return self.read(name).withColumn(
            FILE, relative_path if self.folders(name) else F.lit("")
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create or replace a table."""
        self._declare(
            name,
            df,
            file_format,
            [self._write_files(name, df, file_format, partition_by)],
        )

    def write_sorted_out(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> None:
        """Write rows with no rejection reason to `name` and the rest to its quarantine table, in a single pass."""
        labelled_df = df.withColumn(
            _PART, F.when(F.col(REASON).isNull(), "accepted").otherwise("rejected")
        )
        folders = self._folder.subfolders(
            self._write_files(name, labelled_df, file_format, [_PART])
        )
        for table, schema_df, label in (
            (name, df.drop(REASON), "accepted"),
            (quarantine_table_name(name), df, "rejected"),
        ):
            self._declare(
                table,
                schema_df,
                file_format,
                [folder for folder in folders if folder.endswith(label)],
            )

    def append(
        self,
        name: str,
        df: DataFrame,
        replacing: Collection[str] = (),
        copied_from: Collection[str] = (),
    ) -> None:
        """Append rows to a Parquet table, creating it if missing, and supersede the folders and files in `replacing`.

        If all rows are `copied_from` existing files, incremental readers that have processed those files skip them.
        """
        new_folder = self._write_files(name, df, "parquet", [])
        folders, removed = (
            (self.folders(name), {*self._replaced(name), *replacing})
            if self.has(name)
            else ([], set())
        )
        affected_folders = set(map(dirname, replacing)).intersection(folders)
        removed |= {
            folder
            for folder in affected_folders
            if removed.issuperset(self._folder.data_files(folder))
        }
        retained = dict.fromkeys(folder for folder in folders if folder not in removed)
        copy_sources = {
            folder: self._copies(name)[folder]
            for folder in retained
            if folder in self._copies(name)
        }
        if copied_from:
            copy_sources[new_folder] = sorted(set(map(dirname, copied_from)))
        self._declare(
            name,
            df,
            "parquet",
            [*retained, new_folder],
            sorted(file for file in removed if dirname(file) in retained),
        )
        self._tables[name]["copies"] = copy_sources

    def commit(self) -> None:
        """Commit all changes atomically. Concurrent changes to other tables do not conflict."""
        with _COMMIT_LOCK:
            while True:
                version, latest = self._newest_manifest()
                manifest = {
                    "tables": _rebase(
                        self._tables, self._opened["tables"], latest["tables"]
                    ),
                    "marks": _rebase(
                        self.marks, self._opened["marks"], latest["marks"]
                    ),
                }
                if self._folder.create_text(
                    _manifest_name(version + 1), json.dumps(manifest)
                ):
                    changed_tables = (
                        ", ".join(
                            _find_changed_keys(self._tables, self._opened["tables"])
                        )
                        or "no table"
                    )
                    log.info(
                        "commit %d in %s changed %s",
                        version + 1,
                        self.root,
                        changed_tables,
                    )
                    self._start_from(manifest)
                    return

    def save(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table, commit, and return the stored rows."""
        self.write(name, df, file_format, partition_by)
        self.commit()
        return self.read(name)

    def new_path(self, name: str) -> str:
        """Return a unique warehouse path for a non-table artifact, such as a model."""
        return self._folder.path(f"{name}/{uuid.uuid4().hex}")

    def _entry(self, name: str) -> dict:
        if not self.has(name):
            raise LookupError(f"{self.root} has no table {name}")
        return self._tables[name]

    def _write_files(
        self, name: str, df: DataFrame, file_format: str, partition_by: Sequence[str]
    ) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        write_files(df, self._folder.path(folder), file_format, partition_by)
        return folder

    def _replaced(self, name: str) -> list[str]:
        return self._entry(name).get("replaced", [])

    def _copies(self, name: str) -> dict[str, list[str]]:
        """Map each folder that contains only copied rows to its source folders."""
        return self._entry(name).get("copies", {})

    def _in_use(self, name: str, paths: Collection[str]) -> Iterator[str]:
        """Yield the given paths, expanding each partially replaced folder into its active files."""
        replaced = set(self._replaced(name))
        affected_folders = set(map(dirname, replaced))
        for path in paths:
            yield from (
                sorted(set(self._folder.data_files(path)) - replaced)
                if path in affected_folders
                else [path]
            )

    def _declare(
        self,
        name: str,
        schema_df: DataFrame,
        file_format: str,
        folders: list[str],
        replaced: Sequence[str] = (),
    ) -> None:
        schema = schema_df.schema.jsonValue()
        self._tables[name] = {
            "format": file_format,
            "schema": schema,
            "folders": folders,
            "replaced": list(replaced),
        }

    def _start_from(self, manifest: dict) -> None:
        self._opened = manifest
        self._tables: dict[str, dict] = dict(manifest["tables"])
        self.marks: dict[str, Any] = dict(manifest["marks"])

    def _newest_manifest(self) -> tuple[int, dict]:
        """Return the latest version and manifest. Versions are contiguous, so binary search avoids a file listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if version == 0:
            return 0, {"tables": {}, "marks": {}}
        return version, json.loads(self._folder.read_text(_manifest_name(version)))


def resolve_warehouse(spark: SparkSession, warehouse: str | None) -> str:
    """Return the given warehouse path, or a temporary one that is deleted when the application exits."""
    return warehouse or new_scratch_path(spark, "warehouse")


def open_store(spark: SparkSession, warehouse: str | None) -> Store:
    return Store(spark, resolve_warehouse(spark, warehouse))


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from `name`."""
    return f"{name}_rejects"


def _manifest_name(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _find_changed_keys(local: dict, base: dict) -> list[str]:
    return sorted(
        name for name in local.keys() | base.keys() if local.get(name) != base.get(name)
    )


def _rebase(local: dict, base: dict, latest: dict) -> dict:
    """Apply the changes between `base` and `local` on top of `latest`, raising on conflicts."""
    changed = _find_changed_keys(local, base)
    if conflicts := [name for name in changed if latest.get(name) != base.get(name)]:
        raise ConcurrentModificationError(
            f"changed by another writer: {', '.join(conflicts)}"
        )
    unchanged = {name: value for name, value in latest.items() if name not in changed}
    return unchanged | {name: value for name, value in local.items() if name in changed}
