"""The storage layer that jobs use to read tables and write results.

`source` is read-only and holds each input table as a file or directory named `<name>.<format>`.
Each write creates a commit: a separate plain Parquet directory under `<target>/<name>/`. Commits
are staged under a hidden name and then renamed, so batch and streaming readers never see a partial
write. Commits are never overwritten or deleted. Each table supports one writer at a time.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snaptrain.operators.keyed import latest_by
from snaptrain.sources import files, scratch
from snaptrain.sources.tables import Table

_APPEND = "append"
_UPSERT = "upsert"
_REPLACE = "replace"
# Directory suffixes for commits with new rows and for commits that only compact earlier ones.
_NEW, _COMPACTED = "commit", "compacted"

# Above this many active commits, the newest are compacted. Compaction does not affect results.
MAX_LIVE_COMMITS = 16


@dataclass(frozen=True)
class _Commit:
    """Metadata for a commit, which supersedes the commits from `first` up to its own `number`."""

    number: int
    first: int
    kind: str
    label: str
    location: str


@dataclass(frozen=True)
class Workspace:
    """The input tables in `source`, overlaid with the commits in `target`.

    An optional `label` makes a write idempotent: if the table already has a commit with that label,
    the write is skipped, so a restarted job does not repeat a step. Every write returns its
    committed rows, read back from storage. If `keeps_empty` is false, empty appends and upserts
    create no commit.
    """

    spark: SparkSession
    source: str
    target: str | None = None
    source_format: str = "parquet"
    keeps_empty: bool = True

    @classmethod
    def temporary(cls, spark: SparkSession, source: str) -> Self:
        """Create a scratch workspace whose results last until the application ends."""
        return cls(spark, source, scratch.create_scratch_folder(spark))

    def read(self, table: Table) -> DataFrame:
        """Return the current contents of `table`."""
        commits = _get_active_commits(self._commits(table))
        is_replaced = bool(commits) and commits[0].kind == _REPLACE
        sources = [] if is_replaced else self._source_locations(table)
        reader = self.spark.read.format(self.source_format).schema(table.schema)
        scans = [
            reader.load(files.literal(source)).to(table.schema) for source in sources
        ]
        return self._combine(table, scans, commits)

    def read_commit(self, table: Table, label: str) -> DataFrame | None:
        """Return the rows committed to `table` under `label`, or None if no such commit exists."""
        matches = (commit for commit in self._commits(table) if commit.label == label)
        return next((self._scan(table, commit.location) for commit in matches), None)

    def last_label(self, table: Table) -> str | None:
        """Return the label of the latest labeled commit to `table`."""
        return next((c.label for c in reversed(self._commits(table)) if c.label), None)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read `table` as a stream of the files that arrive in `source` and `target`."""
        reader = self.spark.readStream.schema(table.schema)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        sources = self._source_locations(table)
        is_folder = any(files.is_folder(self.spark, source) for source in sources)
        # Streaming from a single file, or a path that does not exist yet, requires a glob pattern.
        name = f"{table.name}.{self.source_format}"
        pattern = name if is_folder else "{" + name + "}"
        source_stream = reader.load(
            f"{files.literal(self.source)}/{pattern}", self.source_format
        )
        if table.external:
            return source_stream
        commit_stream = reader.parquet(
            f"{files.literal(self.path(table.name))}/*.{_NEW}"
        )
        return source_stream.unionByName(commit_stream)

    def append(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append `rows` to `table`."""
        return self._write(table, rows, _APPEND, label)

    def replace(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Replace an output table's contents with `rows`, superseding any source data."""
        return self._write(table, rows, _REPLACE, label)

    def upsert(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Upsert `rows`, which must be unique by key, without rewriting the rest of `table`."""
        if not table.key:
            raise ValueError(f"Table {table.name} has no key to upsert by.")
        return self._write(table, rows, _UPSERT, label)

    def path(self, *parts: str) -> str:
        """Build a path under `target`."""
        if self.target is None:
            raise ValueError("This workspace has no target to write to.")
        return "/".join([self.target, *parts])

    def _source_locations(self, table: Table) -> list[str]:
        """Return the table's path in `source` as a list, empty if an optional table is missing."""
        location = f"{self.source}/{table.name}.{self.source_format}"
        if files.exists(self.spark, location):
            return [location]
        if table.external or not files.exists(self.spark, self.source):
            raise FileNotFoundError(f"There is no table {table.name} in {self.source}.")
        return []

    def _commits(self, table: Table) -> list[_Commit]:
        if self.target is None:
            return []
        commits = []
        for folder in files.list_folder(self.spark, self.path(table.name)):
            name, _, suffix = folder.rpartition(".")
            if suffix in (_NEW, _COMPACTED):
                number, first, kind, label = name.split("_", 3)
                location = self.path(table.name, folder)
                commits.append(_Commit(int(number), int(first), kind, label, location))
        return commits

    def _combine(
        self, table: Table, scans: list[DataFrame], commits: list[_Commit]
    ) -> DataFrame:
        locations = [commit.location for commit in commits]
        if any(commit.kind == _UPSERT for commit in commits):
            return _merge_layers(
                table, scans + [self._scan(table, location) for location in locations]
            )
        if commits or not scans:
            scans = [*scans, self._scan(table, *locations)]
        return reduce(DataFrame.unionByName, scans)

    def _scan(self, table: Table, *locations: str) -> DataFrame:
        if not locations:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in table.schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        return self.spark.read.schema(table.schema).parquet(
            *map(files.literal, locations)
        )

    def _write(
        self, table: Table, rows: DataFrame, kind: str, label: str | None
    ) -> DataFrame:
        commits = self._commits(table)
        existing_commit = next(
            (commit for commit in commits if commit.label == label), None
        )
        if existing_commit:
            return self._scan(table, existing_commit.location)
        number = commits[-1].number + 1 if commits else 1
        deltas = [
            commit for commit in _get_active_commits(commits) if commit.kind != _REPLACE
        ]
        if kind != _REPLACE and len(deltas) >= MAX_LIVE_COMMITS:
            self._compact(table, deltas, number)
            number += 1
        first = 0 if kind == _REPLACE else number
        name = f"{number:08d}_{first}_{kind}_{label or ''}.{_NEW}"
        return self._publish(table, rows, name, self.keeps_empty or kind == _REPLACE)

    def _compact(self, table: Table, commits: list[_Commit], number: int) -> None:
        """Compact the newest `commits`, stopping before one larger than all later ones combined."""
        sizes = [files.total_bytes(self.spark, commit.location) for commit in commits]
        start = len(commits) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        to_compact = commits[start:]
        kind = (
            _UPSERT if any(commit.kind == _UPSERT for commit in to_compact) else _APPEND
        )
        name = f"{number:08d}_{to_compact[0].first}_{kind}_.{_COMPACTED}"
        self._publish(
            table, self._combine(table, [], to_compact), name, even_if_empty=True
        )

    def _publish(
        self, table: Table, rows: DataFrame, name: str, even_if_empty: bool
    ) -> DataFrame:
        with files.staging_folder(self.spark, self.path(table.name)) as staging_path:
            rows.to(table.schema).write.parquet(staging_path)
            if not even_if_empty and self._scan(table, staging_path).isEmpty():
                return self._scan(table)
            files.rename(self.spark, staging_path, self.path(table.name, name))
        return self._scan(table, self.path(table.name, name))


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the `commits` that have not been superseded by a later commit."""
    active = []
    for commit in commits:
        active = [
            *(earlier for earlier in active if earlier.number < commit.first),
            commit,
        ]
    return active


def _merge_layers(table: Table, layers: list[DataFrame]) -> DataFrame:
    """Merge `layers`, ordered oldest to newest, resolving each key by precedence and then recency.

    The base layer is usually by far the largest. It is not shuffled while the deltas are small.
    """
    base, *deltas = layers
    if not deltas:
        return base
    key = list(table.key)
    updated_keys = reduce(DataFrame.union, deltas).select(key)
    candidates = (
        [base.join(updated_keys, key, "semi"), *deltas] if table.precedence else deltas
    )
    indexed = (
        df.withColumn("_layer", lit(index)) for index, df in enumerate(candidates)
    )
    latest = latest_by(
        reduce(DataFrame.unionByName, indexed), key, [*table.precedence, "_layer"]
    )
    unchanged = base.join(updated_keys, key, "anti")
    return unchanged.unionByName(latest.drop("_layer")).select(table.columns)
