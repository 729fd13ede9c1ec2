"""Hash-bucketed keyed tables that can be updated without shuffling the whole table.

A regular merge shuffles the whole table once the delta has too many keys to broadcast. Here only the delta is
shuffled: each task reads one bucket, joins it to the matching delta partition and rewrites the bucket. For large
tables only the recently changed rows are rewritten, so a small delta does not trigger a full table rewrite.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.predicates import non_null
from tierhouse.operators.joins import (
    null_safe_semi_join,
    semi_join,
    null_safe_anti_join,
    anti_join,
)
from tierhouse.operators.merge import current_rows, upsert
from tierhouse.operators.rows import PERIOD, union_by_name
from tierhouse.operators.skew import aggregate_for_skew_join
from tierhouse.session import run_concurrently
from tierhouse.sources.catalog import write_buckets
from tierhouse.sources.scratch import materialize, temporary_folder
from tierhouse.sources.tables import (
    BucketSpec,
    Version,
    VersionedTable,
    conform_to_schema,
)

Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Buckets target roughly this many bytes, and a table is rebucketed once they exceed four times that size. The task
# that writes a bucket holds its rows uncompressed, which takes several times as much memory.
BUCKET_BYTES = 32 << 20
FEWEST_BUCKETS = 8
GROWTH = 4

# The recent part is compacted once it exceeds this fraction of the settled part, or if that part is cheap to rewrite.
RECENT_SHARE, CHEAP_BYTES = 1 / 3, 16 << 20

# Approximate on-disk bytes per value, used to estimate the size of rows that have not been written yet.
VALUE_BYTES = 3

# Maximum delta keys per bucket for a shuffle hash join. Above this, a sort-merge join is used.
HASHED_KEYS = 1_000_000


@dataclass(frozen=True)
class _BucketPartitioner:
    """Partitions an update of `n_keys` keys into `count` buckets, excluding rows with a null or `hot` key."""

    keys: list[str]
    count: int
    n_keys: int
    hot: DataFrame | None

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is neither null nor hot, with one partition per bucket."""
        non_null_df = df.filter(non_null(*self.keys))
        rows = (
            non_null_df
            if self.hot is None
            else anti_join(non_null_df, self.hot, self.keys)
        )
        return rows.repartition(self.count, *self.keys)

    def left_out(self, df: DataFrame) -> DataFrame:
        """Return rows excluded from bucketing because their key is null or hot."""
        null_key_df = df.filter(~non_null(*self.keys))
        return (
            null_key_df
            if self.hot is None
            else null_key_df.union(semi_join(df, self.hot, self.keys))
        )

    def with_notes(self, bucketed_df: DataFrame, key_stats: DataFrame) -> DataFrame:
        """Left join `key_stats`, which has at most one row per key, while preserving the bucket partitioning.

        Spark would push an anti join below a repartition and shuffle twice. It would also repartition two freshly
        shuffled sides to the default shuffle partition count, which the `distinct` prevents.
        """
        # A broadcast join would disable the bucketed scan, multiplying the number of files with each update.
        join_hint = (
            "shuffle_hash" if self.n_keys <= self.count * HASHED_KEYS else "merge"
        )
        return bucketed_df.join(
            key_stats.repartition(self.count, *self.keys).distinct().hint(join_hint),
            self.keys,
            "left",
        )


@dataclass(frozen=True)
class BucketedTableWriter:
    """Updates a versioned `table` by `keys`, storing up to three parts that readers see as one table.

    The settled and recent parts are bucketed; see `BucketSpec`. A bucket cannot be split across tasks, so rows with
    a null key column, and keys with more than `hot_rows` rows, are stored in a separate unbucketed part.
    Rows from other writers, or stored with a different bucket count, are treated as unbucketed until the next update
    buckets them. The bucket count is stored with each version and scales with table size unless `count` is set.
    """

    table: VersionedTable
    keys: Sequence[str]
    count: int | None = None
    hot_rows: int = 100_000

    def merge(
        self, delta: DataFrame, *periods: str, onto: Version | None = None
    ) -> None:
        """Upsert a delta of one or more periods into `onto` (default: the current version) and publish the result."""
        label = "..".join(dict.fromkeys([min(periods), max(periods)]))
        self._change(
            delta, lambda old, new: upsert(old, new, self.keys, *periods), label, onto
        )

    def merge_newest(self, rows: DataFrame, label: str | None = None) -> None:
        """Merge rows from any periods using `current_rows` semantics, creating the table if needed.

        The latest period per key is computed from the key and period columns alone. Full rows are shuffled only
        once, into their bucket.
        """
        base = (
            self.table.current()
            if self.table.exists()
            else Version(0, rows.schema.jsonValue(), {})
        )
        keys, rows = list(self.keys), conform_to_schema(
            rows, StructType.fromJson(base.schema)
        )
        count = self.count or self._fitting_count(base, rows)
        bucketed_dfs, unbucketed_df = self._parts(base, count)
        period = F.col(PERIOD).cast("bigint")
        is_hot = F.col("_rows") > self.hot_rows
        keyed_df = union_by_name(
            rows.withColumn("_new", F.lit(True)), unbucketed_df, *bucketed_dfs
        ).filter(non_null(*keys))
        aggregates = (
            F.count("*").alias("_rows"),
            F.max(period).alias("_newest"),
            F.bool_or("_new").alias("_new"),
        )
        with temporary_folder(self.table.spark) as scratch:
            key_stats = materialize(
                aggregate_for_skew_join(keyed_df, keys, *aggregates)
                .filter(F.col("_new") | is_hot)
                .drop("_new"),
                scratch,
            )
            n_keys, n_hot = key_stats.agg(F.count("*"), F.count_if(is_hot)).first()
            partitioner = _BucketPartitioner(
                keys,
                count,
                n_keys,
                materialize(key_stats.filter(is_hot), scratch) if n_hot else None,
            )

            joined_dfs = [
                partitioner.with_notes(part, key_stats)
                for part in (
                    *bucketed_dfs,
                    partitioner.ordinary(rows.union(unbucketed_df)),
                )
            ]
            should_keep = F.isnull("_rows") | (~is_hot & (period == F.col("_newest")))
            bucketed_output = (
                union_by_name(*joined_dfs).filter(should_keep).select(rows.columns)
            )

            existing_df = partitioner.left_out(
                union_by_name(unbucketed_df, *bucketed_dfs) if n_hot else unbucketed_df
            )
            incoming_df = materialize(partitioner.left_out(rows), scratch)
            merged_df = current_rows(
                semi_join(existing_df, incoming_df, keys).union(incoming_df), keys
            )
            unbucketed_output = anti_join(existing_df, incoming_df, keys).union(
                merged_df
            )
            parts = self._write(
                self._bucketing(count).settled,
                bucketed_output,
                unbucketed_output,
                count,
            )
        self.table.publish(
            Version(base.number + 1, base.schema, parts, label, base.number)
        )

    def replace_groups(self, rows: DataFrame, label: str) -> None:
        """Publish a version in which `rows` replace all stored rows with matching keys. Matching is null-safe."""
        self._change(
            rows,
            lambda old, new: null_safe_anti_join(old, new, self.keys).unionByName(new),
            label,
        )

    def groups_of(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `rows`. Matching is null-safe."""
        version = self.table.current()
        bucketed_dfs, unbucketed_df = self._parts(version, self.stored_count(version))
        return union_by_name(
            *(semi_join(part, rows, self.keys) for part in bucketed_dfs),
            null_safe_semi_join(unbucketed_df, rows, self.keys),
        )

    def stored_count(self, version: Version) -> int:
        """Return the version's bucket count, or 0 if it is not bucketed by these keys."""
        spec = version.bucketing()
        return spec.buckets if spec and spec.keys == tuple(self.keys) else 0

    def _change(
        self,
        delta: DataFrame,
        combine: Combine,
        label: str,
        onto: Version | None = None,
    ) -> None:
        current = self.table.current()
        base = onto or current
        keys = list(self.keys)
        delta = conform_to_schema(delta, StructType.fromJson(base.schema))
        count = self.count or self._fitting_count(base, delta)
        spec, (bucketed_dfs, unbucketed_df) = self._bucketing(count), self._parts(
            base, count
        )
        incoming_df = union_by_name(
            delta.withColumn("_new", F.lit(True)), unbucketed_df
        ).filter(non_null(*keys))
        key_stats = aggregate_for_skew_join(
            incoming_df,
            keys,
            F.count("*").alias("_rows"),
            F.bool_or("_new").alias("_new"),
        )
        is_hot = F.col("_rows") > self.hot_rows
        n_keys, n_hot, n_keys_to_rebucket, n_rows = key_stats.agg(
            F.count("*"),
            F.count_if(is_hot),
            F.count_if(~is_hot & F.isnull("_new")),
            F.sum(F.when(~is_hot, F.col("_rows"))),
        ).first()
        with temporary_folder(self.table.spark) as scratch:
            partitioner = _BucketPartitioner(
                keys,
                count,
                n_keys,
                materialize(key_stats.filter(is_hot), scratch) if n_hot else None,
            )
            name, reused_parts = spec.settled, {}
            # Recent rows shadow settled rows with the same key. Rebucketed rows must not, and hot-key rows cannot.
            fits_in_recent = not n_keys_to_rebucket and self._has_room(
                base, spec, (n_rows or 0) * len(delta.columns) * VALUE_BYTES
            )
            if fits_in_recent and (
                not n_hot or semi_join(bucketed_dfs[0], partitioner.hot, keys).isEmpty()
            ):
                name, reused_parts, bucketed_dfs = (
                    spec.recent,
                    {spec.settled: base.parts[spec.settled]},
                    bucketed_dfs[1:],
                )

            delta_keys = aggregate_for_skew_join(
                delta, keys, F.count("*").alias("_replacing")
            )
            existing_dfs = (
                [*bucketed_dfs, partitioner.ordinary(unbucketed_df)]
                if n_keys_to_rebucket
                else bucketed_dfs
            )
            unchanged_dfs = [
                partitioner.with_notes(part, delta_keys).filter(F.isnull("_replacing"))
                for part in existing_dfs
            ]
            bucketed_output = union_by_name(
                partitioner.ordinary(delta),
                *(part.drop("_replacing") for part in unchanged_dfs),
            )
            parts = self._write(
                name,
                bucketed_output,
                combine(
                    partitioner.left_out(unbucketed_df), partitioner.left_out(delta)
                ),
                count,
            )
        self.table.publish(
            Version(
                current.number + 1,
                base.schema,
                reused_parts | parts,
                label,
                base.number,
            )
        )

    def _has_room(
        self, version: Version, spec: BucketSpec, incoming_bytes: int
    ) -> bool:
        """Return whether `incoming_bytes` can be added to the recent part instead of running a full compaction."""
        if spec.settled not in version.parts or self.table.is_in_catalog():
            return False
        settled_bytes = self.table.folder.size(version.parts[spec.settled])
        recent_bytes = (
            self.table.folder.size(version.parts[spec.recent])
            if spec.recent in version.parts
            else 0
        )
        return (
            settled_bytes > CHEAP_BYTES
            and recent_bytes + incoming_bytes <= settled_bytes * RECENT_SHARE
        )

    def _fitting_count(self, version: Version, delta: DataFrame) -> int:
        total_bytes = sum(map(self.table.folder.size, version.parts.values()))
        current_count = self.stored_count(version)
        if current_count and total_bytes <= current_count * BUCKET_BYTES * GROWTH:
            return current_count
        total_bytes += delta.count() * len(delta.columns) * VALUE_BYTES
        return max(1 << (total_bytes // BUCKET_BYTES).bit_length(), FEWEST_BUCKETS)

    def _bucketing(self, count: int) -> BucketSpec:
        return BucketSpec(count, tuple(self.keys))

    def _parts(self, version: Version, count: int) -> tuple[list[DataFrame], DataFrame]:
        """Return the version's parts that are stored in `count` buckets, and a DataFrame of all remaining rows."""
        if version.bucketing() == self._bucketing(count):
            return self.table.read_apart(version)
        return [], self.table.read(version)

    def _write(
        self, name: str, bucketed_df: DataFrame, unbucketed_df: DataFrame, count: int
    ) -> dict[str, str]:
        """Write the bucketed part `name` and the unbucketed part, and return their folders by part name."""
        writes = partial(self._write_buckets, bucketed_df, count), partial(
            self.table.write, unbucketed_df
        )
        return dict(
            zip([name, self.table.BASE], run_concurrently(self.table.spark, writes))
        )

    def _write_buckets(self, df: DataFrame, count: int) -> str:
        folder = self.table.new_folder()
        write_buckets(df, self.table.folder.uri(folder), self.keys, count)
        return folder
