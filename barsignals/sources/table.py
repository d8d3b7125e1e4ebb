"""Parquet tables with atomic writes.

Spark's built-in overwrite deletes the old files before the new ones are complete, and an interrupted
append can leave partial results visible. Here each write goes to a new directory and is committed by
a small versioned manifest that lists the table's paths::

    fact_prices/write=w3f9c.../month=2026_03/part-....parquet
    fact_prices/_versions/00000007.json

The latest manifest defines the table's contents. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsignals.sources.location import Location, path_of_uri
from barsignals.sources.parquet import new_folder_name, write_rebalanced
from barsignals.sources.periods import Partitioning, Span


@dataclass(frozen=True)
class _Version:
    """A table snapshot. Managed ``paths`` are relative to the table root; adopted external paths are absolute."""

    number: int = 0
    paths: Sequence[str] = ()
    batch: int = -1


@dataclass(frozen=True)
class Table:
    """A table with an explicit schema and key, optionally partitioned by one of the key columns.

    Write methods accept a monotonically increasing ``batch`` ID, which is committed together with the
    rows. Batches that are already committed are skipped, making replays idempotent.
    """

    spark: SparkSession
    path: str
    ddl: str
    key: tuple[str, ...]
    partitioning: Partitioning | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def exists(self) -> bool:
        return self._current().number > 0

    def last_batch(self) -> int:
        return self._current().batch

    def revision(self) -> int:
        """Return a number that increases with every commit and every file added to an adopted external directory."""
        current = self._current()
        external_file_counts = [
            Location(self.spark, path).entry_count()
            for path in current.paths[:1]
            if ":" in path
        ]
        return (current.number << 32) + sum(external_file_counts)

    def paths(self) -> list[str]:
        """Return the current version's directories and files for any Parquet reader. All other paths are stale."""
        return [self._absolute(path) for path in self._current().paths]

    def partitions(self) -> list[str]:
        """Return all written or registered partitions, including empty ones."""
        return sorted(set(map(_parse_partition_value, self._current().paths)) - {None})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``."""
        if partitions is None:
            return self._scan(self._current().paths)
        return self.during(*map(Span.of_period, partitions))

    def during(self, *spans: Span) -> DataFrame:
        """Read the rows within any of the ``spans``, pruning other partitions before listing files."""

        def may_overlap(path: str) -> bool:
            period = _parse_partition_value(path)
            return any(
                period is None or span.overlaps(Span.of_period(period))
                for span in spans
            )

        return self._scan(list(filter(may_overlap, self._current().paths))).filter(
            self.partitioning.within(spans)
        )

    def read_near(
        self,
        df: DataFrame,
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
    ) -> DataFrame:
        """Read a superset of the stored rows within ``[t - before, t + after]`` for any timestamp ``t`` in ``df``."""
        if not (self.partitioning and self._current().paths):
            return self.read()
        return self.during(
            *(span.widened(before, after) for span in self.partitioning.spans_of(df))
        )

    def create(self, adopt: str | None = None) -> None:
        """Create the table if it does not exist, either empty or referencing the files at ``adopt`` in place."""
        if not self.exists():
            self._publish(
                _Version(1, [Location(self.spark, adopt).absolute()] if adopt else [])
            )

    def add_partitions(self, partitions: Iterable[str]) -> list[str]:
        """Register any missing ``partitions`` and return the ones added."""
        missing = sorted(set(partitions) - set(self.partitions()))
        write_dir = new_folder_name()
        partition_dirs = [
            f"{write_dir}/{self.partitioning.name}={partition}" for partition in missing
        ]
        for partition_dir in partition_dirs:
            self._at(partition_dir).make_folder()
        self._commit([*self._current().paths, *partition_dirs])
        return missing

    def clear(self) -> None:
        self._commit([])

    def overwrite(self, df: DataFrame, batch: int | None = None) -> None:
        self._commit([], df, batch=batch)

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``df`` and return the written rows, read back from the new files."""
        return self._scan(self._commit(self._current().paths, df, batch=batch))

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table. ``df`` may be evaluated twice."""
        self.append(
            df.join(
                self.read_near(df).selectExpr(*self.key), list(self.key), "left_anti"
            )
        )

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` is evaluated more than once.

        Only files containing a matching key are rewritten. Their unchanged rows are written separately
        from the incoming ones, so frequent updates to hot rows do not keep rewriting cold ones.
        """
        keys = df.selectExpr(*self.key)
        paths = self._current().paths
        existing_df = self.read_near(df)
        matched_files = []
        if existing_df.inputFiles():
            matched_df = existing_df.selectExpr(*self.key, "_metadata.file_path").join(
                keys, list(self.key), "left_semi"
            )
            matched_files = [
                path_of_uri(uri)
                for (uri,) in matched_df.select("file_path").distinct().collect()
            ]
        if matched_files:
            unchanged_df = self._scan(matched_files).join(
                keys, list(self.key), "left_anti"
            )
            self._commit(
                self._without(paths, set(matched_files)), unchanged_df, df, batch=batch
            )
        else:
            self.append(df, batch)

    def _without(self, paths: Sequence[str], excluded_files: set[str]) -> list[str]:
        """Return ``paths`` without ``excluded_files``, expanding affected directories into their remaining files."""
        affected_paths = excluded_files | {
            file.rpartition("/")[0] for file in excluded_files
        }
        unaffected_paths = [
            path for path in paths if self._absolute(path) not in affected_paths
        ]
        expanded_files = map(
            path_of_uri, self._scan(sorted({*paths} - {*unaffected_paths})).inputFiles()
        )
        return unaffected_paths + [
            file.removeprefix(f"{self._root}/")
            for file in expanded_files
            if file not in excluded_files
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.sql(f"SELECT {', '.join(self._typed('NULL'))} LIMIT 0")
        return self.spark.read.schema(self.ddl).parquet(*map(self._absolute, paths))

    def _commit(
        self,
        retained_paths: Sequence[str],
        *new_dfs: DataFrame,
        batch: int | None = None,
    ) -> list[str]:
        """Commit ``retained_paths`` plus the rows in ``new_dfs``, skipping no-op commits. Return the new paths."""
        current = self._current()
        if batch is not None and current.batch >= batch:
            return []
        paths = [*retained_paths, *(path for df in new_dfs for path in self._write(df))]
        if current.number == 0 or paths != current.paths or batch is not None:
            self._publish(
                _Version(
                    current.number + 1, paths, current.batch if batch is None else batch
                )
            )
        return paths[len(retained_paths) :]

    def _write(self, df: DataFrame) -> list[str]:
        written_paths = write_rebalanced(
            df.selectExpr(*self._typed()), self._root, self.key, self.partitioning
        )
        return [path.removeprefix(f"{self._root}/") for path in written_paths]

    def _typed(self, value: str | None = None) -> list[str]:
        return [
            f"CAST({value or field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]

    def _current(self) -> _Version:
        manifest_name = self._at(f"_versions/{'[0-9]' * 8}.json").last_match()
        return (
            _Version(
                **json.loads(self._at(f"_versions/{manifest_name}").read_text())[
                    "version"
                ]
            )
            if manifest_name
            else _Version()
        )

    def _publish(self, version: _Version) -> None:
        metadata = {
            "columns": self.schema.simpleString(),
            "partitioned_by": getattr(self.partitioning, "name", None),
        }
        temp_manifest = self._at(f"_versions/draft-{uuid.uuid4().hex}")
        temp_manifest.write_text(
            json.dumps({**metadata, "version": asdict(version)}, indent=1)
        )
        temp_manifest.rename_to(self._at(f"_versions/{version.number:08d}.json"))

    @cached_property
    def _root(self) -> str:
        return Location(self.spark, self.path).absolute()

    def _absolute(self, path: str) -> str:
        return path if ":" in path else f"{self._root}/{path}"

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.path}/{relative_path}")


def _parse_partition_value(path: str) -> str | None:
    """Extract the partition value from the second segment of a managed path, if present."""
    match = re.match(r"write=\w+/\w+=([^/]+)", path)
    return match and match[1]
