"""Atomic updates for a versioned table stored as plain Parquet.

Each update is written to its own directory and becomes visible only once its commit marker exists,
so a failure at any point leaves either the old or the new version. An update writes only the changed
keys, and recommitting a version is a no-op, which makes micro-batch replay idempotent. Files are
sorted by key and use small pages, so lookups can skip most non-matching rows. Concurrent writers
are not supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from rakewell.operators.joins import join_lookup
from rakewell.session import materialize
from rakewell.sources import files

_MAX_LISTED_KEYS = 10_000
_MAX_RANGES = 64
_PAGE_ROWS = 500


def build_pushdown_filter(df: DataFrame, *columns: str) -> Column:
    """Build a predicate on ``columns`` that lets Parquet skip pages containing none of the keys in ``df``.

    Small key sets are matched exactly and larger ones by range. If there are too many keys to collect,
    or any is null, fall back to fewer columns and finally to the min/max range of the first.
    """
    keys = df.select(*columns).distinct().take(_MAX_LISTED_KEYS + 1)
    if len(keys) <= _MAX_LISTED_KEYS and not any(None in tuple(key) for key in keys):
        return _in_any_range(columns, sorted(keys), _MAX_RANGES)
    if len(columns) > 1:
        return build_pushdown_filter(df, *columns[:-1])
    return isnull(*columns) | col(*columns).between(
        *df.agg(F.min(*columns), F.max(*columns)).first()
    )


class _Part(NamedTuple):
    """A data directory covering versions ``first`` through ``last``."""

    first: int
    last: int

    @classmethod
    def parse(cls, name: str) -> "_Part":
        kind, *versions = name.split("-")
        return cls(0 if kind == "snapshot" else int(versions[0]), int(versions[-1]))

    @property
    def name(self) -> str:
        if self.first == self.last:
            return f"update-{self.last}"
        return (
            f"updates-{self.first}-{self.last}"
            if self.first
            else f"snapshot-{self.last}"
        )


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``. Updates replace all rows with a matching ``key``, or append if no key is set.

    Files are sorted by ``order``, falling back to the key and then to the first column.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    _written: set[_Part] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(
        self,
        where: Column | None = None,
        before: int | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``where`` may reference only key columns and is pushed down to the scan. If ``schema`` is given,
        only its columns are read.
        """
        parts = self._parts(before)
        if not parts:
            raise FileNotFoundError(f"No version of {self.path} has been committed")
        return (
            self._newest(parts, where, schema)
            .filter("NOT _removed")
            .drop("_version", "_removed")
        )

    def read_matching(
        self,
        keys: DataFrame,
        before: int | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read rows matching ``keys``, a materialized DataFrame of distinct values of the leading sort columns."""
        return join_lookup(
            self.read(build_pushdown_filter(keys, *keys.columns), before, schema),
            keys,
            keys.columns,
            "inner",
        )

    def update(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Commit ``df`` as the given or next version, also deleting existing rows for the keys in ``removed``."""
        if version is None:
            version = self.next_version()
        changes = df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones = removed.select(*self.key, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, _Part(version, version))

    def compact(self, since: int = 0) -> None:
        """Compact versions from ``since`` onward into one sorted part, leaving earlier versions unchanged."""
        parts = self._parts()
        recent_parts = [part for part in parts if part.last >= since]
        if len(recent_parts) > 1:
            is_full_compaction = recent_parts == parts
            df = self._newest(recent_parts).filter(
                "NOT _removed" if is_full_compaction else "true"
            )
            compacted_part = _Part(
                0 if is_full_compaction else recent_parts[0].first,
                recent_parts[-1].last,
            )
            self._commit(df.repartitionByRange(*self._sort_columns(df)), compacted_part)

    def superseded(self, before: int | None = None) -> list[str]:
        """List directories replaced by compaction and no longer needed for reads with this or a later ``before``."""
        return [f"{self.path}/{part.name}" for part in sorted(self._superseded(before))]

    def expire(self, before: int | None = None) -> None:
        """Delete the ``superseded`` directories written by this instance. Others are left to a retention policy."""
        for part in self._written & self._superseded(before):
            files.delete_path(self.spark, self._marker(part))
            files.delete_path(self.spark, f"{self.path}/{part.name}")
            self._written.remove(part)

    def exists(self, before: int | None = None) -> bool:
        return bool(self._committed(before))

    def next_version(self) -> int:
        return max((part.last for part in self._committed()), default=-1) + 1

    def _newest(
        self,
        parts: list[_Part],
        where: Column | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(
                f"{schema.toDDL()}, _version bigint, _removed boolean"
            )
        df = reader.parquet(*[f"{self.path}/{part.name}" for part in parts])
        if where is not None:
            df = df.filter(where)
        if self.key and len(parts) > 1:
            # The first part holds most of the data, so shuffle or broadcast only the keys of later updates.
            updates = df.filter(col("_version") > parts[0].last)
            latest_versions = materialize(
                updates.groupBy(*self.key).agg(F.max("_version").alias("_newest"))
            )
            df = (
                join_lookup(df, latest_versions, self.key)
                .filter("_newest IS NULL OR _newest = _version")
                .drop("_newest")
            )
        return df

    def _commit(self, df: DataFrame, part: _Part) -> None:
        if not files.exists(self.spark, self._marker(part)):
            versioned = df.withColumn("_version", lit(part.last).cast("long"))
            writer = versioned.sortWithinPartitions(*self._sort_columns(df)).write.mode(
                "overwrite"
            )
            path = files.output_path(self.spark, self.path, part.name)
            writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)
            files.create_marker(self.spark, self._marker(part))
            self._written.add(part)

    def _sort_columns(self, df: DataFrame) -> Sequence[str]:
        return self.order or self.key or df.columns[:1]

    def _marker(self, part: _Part) -> str:
        return f"{self.path}/_committed/{part.name}"

    def _committed(self, before: int | None = None) -> set[_Part]:
        parts = map(
            _Part.parse, files.list_names(self.spark, f"{self.path}/_committed")
        )
        return {part for part in parts if before is None or part.last < before}

    def _superseded(self, before: int | None) -> set[_Part]:
        return self._committed(before) - set(self._parts(before))

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the minimal set of parts covering all versions, oldest first."""
        active_parts: list[_Part] = []
        for part in sorted(
            self._committed(before), key=lambda part: (-part.last, part.first)
        ):
            if not active_parts or part.last < active_parts[-1].first:
                active_parts.append(part)
        return active_parts[::-1]


def _in_any_range(columns: Sequence[str], keys: list[Row], max_ranges: int) -> Column:
    """Build a predicate that covers the sorted ``keys`` with at most ``max_ranges`` ranges."""
    if not keys:
        return lit(False)
    if max_ranges == 1 or len(keys) == 1:
        return _between(columns, keys[0], keys[-1])
    mid = math.ceil(len(keys) / 2)
    return _in_any_range(columns, keys[:mid], max_ranges // 2) | _in_any_range(
        columns, keys[mid:], max_ranges // 2
    )


def _between(columns: Sequence[str], low: Sequence, high: Sequence) -> Column:
    """Express a key range as scalar comparisons, since struct comparisons cannot be pushed down to Parquet."""
    first_col = col(columns[0])
    if len(columns) == 1:
        return first_col.between(low[0], high[0])
    if low[0] == high[0]:
        return (first_col == low[0]) & _between(columns[1:], low[1:], high[1:])
    second_col = col(columns[1])
    on_boundary = ((first_col == low[0]) & (second_col >= low[1])) | (
        (first_col == high[0]) & (second_col <= high[1])
    )
    return on_boundary | ((first_col > low[0]) & (first_col < high[0]))
