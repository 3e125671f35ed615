"""A directory of Parquet tables that jobs update in named, atomic steps.

Plain Parquet has no transactions, so each step writes its rows to new directories and then records
their paths in one small file under ``_log``. Readers follow this transaction log, so they never see
a partial step, and a restarted job knows which steps completed. Nothing is overwritten or deleted.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from recordflow.functions.times import utc_now
from recordflow.schemas import TABLES
from recordflow.sources import files
from recordflow.sources.workspace import run_concurrently

logger = logging.getLogger(__name__)

# Log entries per bundle file. Bundling keeps a store fast to open after months of streaming.
COMMITS_PER_BUNDLE = 100
# Commit metadata key: the step only moved rows to other files, without changing data.
SAME_ROWS = "same_rows"
# Commit metadata key: the step kept all rows and changed only the listed columns.
CHANGED_COLUMNS = "changed_columns"


class InputChangedError(RuntimeError):
    """Raised when a completed step is rerun with different input, which would be lost if it were skipped."""


@dataclass(frozen=True)
class Written:
    """The paths and schema of data already written to Parquet."""

    paths: list[str]
    ddl: str

    @classmethod
    def of(cls, df: DataFrame, paths: list[str]) -> "Written":
        """Reference ``paths`` using the schema of ``df``. An empty list represents an empty table."""
        return cls(paths, ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(*self.paths)

    def without(self, other: "Written") -> "Written":
        excluded_paths = set(other.paths)
        return Written(
            [path for path in self.paths if path not in excluded_paths], self.ddl
        )


@dataclass(frozen=True)
class Changes:
    """One step's appends and replacements, keyed by table name, and its commit metadata (``facts``)."""

    append: dict[str, DataFrame | Written] = field(default_factory=dict)
    replace: dict[str, DataFrame | Written] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def __or__(self, other: "Changes") -> "Changes":
        """Merge two change sets. ``other`` takes precedence on conflicting keys."""
        return Changes(
            self.append | other.append,
            self.replace | other.replace,
            self.facts | other.facts,
        )


def _get_table_entry(entry: dict, table: str) -> dict | None:
    return entry["replace"].get(table) or entry["append"].get(table)


class Store:
    """A snapshot of the tables under ``root`` at open time, plus the steps committed through this instance.

    A store has one writer at a time: a commit fails with ``FileExistsError`` if another writer
    has committed since this one opened the store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._committing = Lock()
        self._log: list[dict] = []
        while files.exists(
            spark, bundle_path := self._bundle(len(self._log) + COMMITS_PER_BUNDLE)
        ):
            self._log += json.loads(files.read_text(spark, bundle_path))
        while files.exists(spark, self._next_entry()):
            self._log.append(json.loads(files.read_text(spark, self._next_entry())))

    def _bundle(self, last_commit: int) -> str:
        return f"{self.root}/_log/{last_commit - COMMITS_PER_BUNDLE + 1:08d}-{last_commit:08d}.json"

    def _next_entry(self) -> str:
        return f"{self.root}/_log/{len(self._log) + 1:08d}.json"

    @property
    def steps(self) -> dict[str, dict[str, Any]]:
        """The completed steps in commit order, mapped to their metadata."""
        return {entry["step"]: entry["facts"] for entry in self._log}

    @property
    def log(self) -> tuple[dict, ...]:
        """All commits in order, each with its ``step``, timestamp, metadata and the files written per table."""
        return tuple(self._log)

    def __contains__(self, table: str) -> bool:
        return any(_get_table_entry(entry, table) for entry in self._log)

    def last_change(self, table: str) -> int:
        """Return the 1-based number of the last commit that may have changed a table's rows, or 0 if none did."""
        commit_numbers = (
            number
            for number, entry in enumerate(self._log, 1)
            if _get_table_entry(entry, table)
        )
        return max(
            (
                number
                for number in commit_numbers
                if SAME_ROWS not in self._log[number - 1]["facts"]
            ),
            default=0,
        )

    def appended_after(
        self, commit_no: int, table: str, columns: Sequence[str]
    ) -> Written | None:
        """Return the files appended to a table after ``commit_no``, if they contain all changes to ``columns``.

        Return ``None`` if a rewrite may have changed those columns, or if an appended file has been vacuumed.
        """
        later_commits = self._log[commit_no:]
        paths = [
            path
            for entry in later_commits
            if table in entry["append"]
            for path in entry["append"][table]["paths"]
        ]
        rewrites = [
            entry["facts"] for entry in later_commits if table in entry["replace"]
        ]
        changed_columns = (
            metadata.get(CHANGED_COLUMNS, columns)
            for metadata in rewrites
            if SAME_ROWS not in metadata
        )
        if not all(map(set(columns).isdisjoint, changed_columns)):
            return None
        if rewrites and not all(
            files.list_data_files(self.spark, [path]) for path in paths
        ):
            return None
        return Written(paths, self.locate(table).ddl)

    @property
    def tables(self) -> list[str]:
        return sorted(
            {
                table
                for entry in self._log
                for table in entry["append"] | entry["replace"]
            }
        )

    def parts(self, table: str) -> list[Written]:
        """Return the files each step wrote to a table, starting from its last replacement."""
        parts = []
        for entry in self._log:
            if table in entry["replace"]:
                parts.clear()
            if part := _get_table_entry(entry, table):
                parts.append(Written(**part))
        if not parts:
            raise KeyError(f"no table {table} in {self.root}")
        return parts

    def locate(self, table: str) -> Written:
        """Return the files in a table's current snapshot."""
        parts = self.parts(table)
        return Written(
            [path for part in parts for path in part.paths],
            TABLES.get(table, parts[-1]).ddl,
        )

    def read(self, table: str, origin: str | None = None) -> DataFrame:
        """Read a table's current snapshot.

        Jobs write lineage columns alongside the declared schema. Pass their DDL as ``origin`` to
        include them, for example 'record_id bigint'; they are null for rows from other sources.
        """
        current = self.locate(table)
        return Written(
            current.paths, f"{current.ddl}, {origin}" if origin else current.ddl
        ).read(self.spark)

    def written_by(self, step_prefix: str, table: str) -> DataFrame:
        """Read the rows written to a table by steps starting with ``step_prefix``, including lineage columns.

        Files that have since been replaced and vacuumed are skipped.
        """
        parts = [
            part
            for entry in self._log
            if entry["step"].startswith(step_prefix)
            and (part := _get_table_entry(entry, table))
        ]
        current = self.locate(table)
        ddl = parts[-1]["ddl"] if parts else current.ddl
        written = Written([path for part in parts for path in part["paths"]], ddl)
        deleted_paths = [
            path
            for path in written.without(current).paths
            if not files.exists(self.spark, path)
        ]
        return written.without(Written(deleted_paths, written.ddl)).read(self.spark)

    def write(self, table: str, df: DataFrame, *partition_by: str) -> Written:
        """Stage rows for a table. They are not visible to readers until committed."""
        if table in TABLES:
            df = TABLES[table].conform(df)
        path = f"{self.root}/{table}/{uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return Written.of(df, [path])

    def write_all(self, changes: Changes) -> Changes:
        """Stage all DataFrames in ``changes`` concurrently and return a change set that is ready to commit."""
        parts = changes.append | changes.replace
        pending_tables = [
            table for table, data in parts.items() if isinstance(data, DataFrame)
        ]
        writes = [partial(self.write, table, parts[table]) for table in pending_tables]
        parts.update(
            zip(pending_tables, run_concurrently(self.spark, *writes), strict=True)
        )
        append, replace = (
            {table: parts[table] for table in tables}
            for tables in (changes.append, changes.replace)
        )
        return Changes(append, replace, changes.facts)

    def commit(self, step: str, changes: Changes) -> None:
        """Write the changes and commit them atomically."""
        entry = {
            "step": step,
            **asdict(self.write_all(changes)),
            "committed_at": utc_now().isoformat(),
        }
        with self._committing:
            files.create_text(
                self.spark, self._next_entry(), json.dumps(entry, indent=1)
            )
            self._log.append(entry)
            if len(self._log) % COMMITS_PER_BUNDLE == 0:
                self._write_bundles()
        logger.info(
            "committed %s to %s: %s",
            step,
            self.root,
            ", ".join(entry["append"] | entry["replace"]),
        )

    def _write_bundles(self) -> None:
        """Write the latest log bundle and backfill any that an interrupted job left missing."""
        for last_commit in range(len(self._log), 0, -COMMITS_PER_BUNDLE):
            if files.exists(self.spark, self._bundle(last_commit)):
                break
            files.create_text(
                self.spark,
                self._bundle(last_commit),
                json.dumps(self._log[last_commit - COMMITS_PER_BUNDLE : last_commit]),
            )

    def once(
        self,
        step: str,
        build_changes: Callable[[], Changes],
        input_signature: str | None = None,
    ) -> None:
        """Call ``build_changes`` and commit the result, unless ``step`` is already committed.

        Raises ``InputChangedError`` if the step was committed with a different ``input_signature``.
        """
        if step not in self.steps:
            self.commit(
                step,
                build_changes()
                | Changes(facts={"covers": input_signature} if input_signature else {}),
            )
        elif (
            input_signature
            and self.steps[step].get("covers", input_signature) != input_signature
        ):
            raise InputChangedError(
                f"{step} in {self.root} had other input; give new rows a run of their own"
            )
        else:
            logger.info("skipping %s, which is already in %s", step, self.root)

    def publish(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Replace a table with ``df`` and return a DataFrame over the committed files."""
        written = self.write(table, df, *partition_by)
        self.commit(f"publish/{table}", Changes(replace={table: written}))
        return written.read(self.spark)
