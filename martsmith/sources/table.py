"""A Parquet table that supports atomic, incremental updates.

Plain Parquet folders can't be merged into safely: a failed job leaves a partially written table. Here each
write creates a new ``load=`` folder and then a small commit file that lists the table's current paths,
together with the loader's progress. Files are never modified in place or deleted. A table supports only
one writer at a time.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsmith.sizing import collect_bounded
from martsmith.sources.files import Folder
from martsmith.sources.folds import MergeSpec
from martsmith.sources.layout import TableLayout

MAX_FILES = 2_000_000

# A size tier is compacted at this many loads; large loads are exempt. A row is rewritten once per eightfold growth.
LOADS_PER_SIZE_TIER = 8
LARGE_LOAD_BYTES = 2**30

Progress = Mapping[str, Any]


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``paths`` are load folders or individual files, relative to the table root.

    ``pending`` loads hold changes that are merged on read using ``fold``. ``sizes`` gives each load's size in bytes.
    """

    version: int = 0
    schema: dict[str, Any] | None = None
    partition_by: Sequence[str] = ()
    paths: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)
    pending: Sequence[str] = ()
    fold: dict[str, Any] | None = None
    sizes: Mapping[str, int] = field(default_factory=dict)


class Table:
    """A handle to the table at ``path``. It sees the snapshot from when it was opened, plus its own later commits."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._commit = _find_latest_commit(self._folder)
        self._partition_by = tuple(
            self._commit.partition_by if self.exists else layout.partition_by
        )
        self._layout = replace(layout, partition_by=self._partition_by)
        self._listed: DataFrame | None = None

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def progress(self) -> Progress:
        """Loader state committed with the data, such as the last loaded ID or batch."""
        return self._commit.progress

    @property
    def pending(self) -> Sequence[str]:
        """The paths of the pending changes, which are merged on every read."""
        return self._commit.pending

    @property
    def pending_share(self) -> float:
        """The approximate fraction of the table's bytes taken up by pending changes."""
        return sum(self._commit.sizes[load_dir] for load_dir in self.pending) / max(
            1, sum(self._commit.sizes.values())
        )

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table with pending changes merged, or only the given ``paths``."""
        df = self._scan_all() if paths is None else self._scan(paths)
        if paths is None and self.pending:
            df = MergeSpec(**self._commit.fold).onto(df, self._scan(self.pending))
        return df.select(*self._schema.names) if self._partition_by else df

    def files_holding(self, row_filter: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the non-pending files with rows matching ``row_filter``. Reads only the columns the filter uses."""
        if not self._commit.paths:
            return []
        matched = row_filter(
            self._scan_all().selectExpr("*", "_metadata.file_path AS _file")
        )
        file_paths = matched.selectExpr(
            f"substring_index(_file, '/', -{len(self._partition_by) + 2})"
        ).distinct()
        return sorted(
            unquote(path) for (path,) in collect_bounded(file_paths, MAX_FILES)
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> str:
        """Append ``df``. Like the other write methods, this returns the path of the new load."""
        return self._write(self._tidied(self._commit.paths), self.pending, df, progress)

    def defer(
        self,
        changes: DataFrame,
        merge_spec: MergeSpec,
        progress: Progress | None = None,
    ) -> str:
        """Append ``changes`` for merge-on-read, without scanning the base data. Requires an unpartitioned table."""
        return self._write(
            self._commit.paths,
            self._tidied(self.pending),
            changes,
            progress,
            merge_spec,
        )

    def replace(self, df: DataFrame, progress: Progress | None = None) -> str:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write((), (), df, progress)

    def replace_files(
        self, files: Sequence[str], df: DataFrame, progress: Progress | None = None
    ) -> str:
        """Replace the given ``files`` or pending loads with ``df``."""
        removed = set(files)
        affected_loads = {file.split("/")[0] for file in files}
        paths = [
            p
            for path in self._commit.paths
            for p in (self._files_in(path) if path in affected_loads else [path])
        ]
        retained, pending = (
            [path for path in group if path not in removed]
            for group in (paths, self.pending)
        )
        return self._write(retained, pending, df, progress)

    def compact(self) -> None:
        """Rewrite the table into evenly sized files, with all pending changes applied."""
        df = self.read()
        self.replace(df if self._partition_by else df.hint("rebalance"))

    def superseded_files(self) -> list[str]:
        """Return the data files this version does not reference. A retention job may delete them while no load runs."""
        live_paths = {*self._commit.paths, *self.pending}
        unreferenced = [
            file
            for file in self._files_in("load=*")
            if not {file, file.split("/")[0]} & live_paths
        ]
        return [f"{self._folder.path}/{file}" for file in unreferenced]

    @property
    def _schema(self) -> StructType:
        if self._commit.schema is None:
            raise FileNotFoundError(f"nothing has been loaded into {self._folder.path}")
        return StructType.fromJson(self._commit.schema)

    def _files_in(self, load_dir: str) -> list[str]:
        return self._folder.glob(
            f"{load_dir}/{'*=*/' * len(self._partition_by)}*.parquet"
        )

    def _scan_all(self) -> DataFrame:
        if self._listed is None:
            self._listed = self._scan(self._commit.paths)
        return self._listed

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        if self._partition_by:
            reader = reader.option("basePath", self._folder.path)
        return reader.parquet(*(f"{self._folder.path}/{path}" for path in paths))

    def _tidied(self, paths: Sequence[str]) -> Sequence[str]:
        """Compact the small loads in any full size tier and return the updated paths."""
        size_tiers = defaultdict(list)
        for path in paths:
            if (
                size := self._commit.sizes.get(path, math.inf)
            ) < LARGE_LOAD_BYTES and not self._partition_by:
                size_tiers[int(math.log(size + 1, LOADS_PER_SIZE_TIER))].append(path)
        eligible = [
            path
            for tier in size_tiers.values()
            if len(tier) >= LOADS_PER_SIZE_TIER
            for path in tier
        ]
        if not eligible:
            return paths
        return [
            *(path for path in paths if path not in eligible),
            self._new_load(self._scan(eligible).hint("rebalance")),
        ]

    def _new_load(self, df: DataFrame) -> str:
        load_dir = f"load=v{self.version + 1}_{uuid4().hex[:8]}"
        self._layout.writer(df).save(f"{self._folder.path}/{load_dir}")
        return load_dir

    def _write(
        self,
        retained: Sequence[str],
        pending: Sequence[str],
        df: DataFrame,
        progress: Progress | None,
        merge_spec: MergeSpec | None = None,
    ) -> str:
        schema, previous = df.schema, self._commit
        if retained and _column_types(schema) != _column_types(self._schema):
            raise ValueError(
                f"{self._folder.path} holds {self._schema.simpleString()}, not {schema.simpleString()}"
            )
        load_dir = self._new_load(df)
        paths, pending = (
            (retained, [*pending, load_dir])
            if merge_spec
            else ([*retained, load_dir], pending)
        )
        load_dirs = {path.split("/")[0] for path in (*paths, *pending)}
        commit = Commit(
            version=previous.version + 1,
            schema=schema.jsonValue(),
            partition_by=self._partition_by,
            paths=paths,
            progress={**previous.progress, **(progress or {})},
            pending=pending,
            fold=asdict(merge_spec) if merge_spec else previous.fold,
            sizes={
                name: previous.sizes.get(name) or self._folder.size(name)
                for name in load_dirs
            },
        )
        self._folder.create_text(
            _commit_path(commit.version), json.dumps(asdict(commit))
        )
        self._commit, self._listed = commit, None
        return load_dir


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _find_latest_commit(folder: Folder) -> Commit:
    """Find the latest commit. Versions are contiguous, so binary search keeps this fast for long-running streams."""
    upper = 1
    while folder.exists(_commit_path(upper)):
        upper *= 2
    latest = (
        bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda n: not folder.exists(_commit_path(n)),
        )
        - 1
    )
    return (
        Commit(**json.loads(folder.read_text(_commit_path(latest))))
        if latest
        else Commit()
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
