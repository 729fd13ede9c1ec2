"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

Based on Li et al., "LES3: Learning-based Exact Set Similarity Search" (2021), with hash partitioning in place
of their learned partitioning:

1. Deduplicate identical sets and drop shingles that occur in only one set (see `shingles`).
2. Partition similar sets into groups of bounded size. The matrix stores the union of each group's shingles.
3. Use a set's overlap with a union as an upper bound on its overlap with each member, and prune groups that fail it.

The bound is only computed for groups that share a prefix shingle, since two matching sets always have one of their
rarest shingles in common. Matching pairs (links) are never fully materialized. Each task emits link counts and
just enough edges to preserve connectivity.

A large cluster of near-duplicates spans many groups. These are first searched against one anchor group to build a
seed component, whose sets are not compared with each other again unless link counts are requested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.chunks import lengths_to_offsets
from tierhouse.llm.expressions import let, text_of, exclude_ids
from tierhouse.llm.shingles import SET_KEY, find_shared_shingles, summarise_sets
from tierhouse.llm.tasks import Batches, as_columns, map_batches
from tierhouse.operators.components import collapse_to_stars
from tierhouse.operators.skew import aggregate_for_skew_join
from tierhouse.session import settings
from tierhouse.sources.scratch import materialize, temporary_folder

Store = Callable[[DataFrame], DataFrame]

# Approximate cap on the total shingles across a group's members. Limits the size of groups of long texts.
_MAX_GROUP_SHINGLES = 200_000

# Number of incidence matrix columns processed at a time when computing overlaps.
_COLUMN_BLOCK_SIZE = 4096

_STEP_SPARK_CONF = {
    # Each step materializes its output, so its shuffle files can be deleted afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: some intermediate tables have megabyte-sized rows.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = False,
    group_size: int = 256,
    shingles_per_task: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning the integer id, `n_shingles` and `component_id` for each row of `docs`.

    Two rows are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `percent` %.
    `component_id` is the minimum id in the row's connected component, including its own. Shingles and sets are
    compared by 64-bit hashes; the result is otherwise exact.

    `group_size` and `shingles_per_task` only affect how the work is partitioned. A Python worker needs about
    100 bytes per shingle, so increase `shingles_per_task` where memory allows to reduce the number of tasks.

    `count_links` adds `n_links`, the number of other rows directly linked to each row. This requires comparing all
    distinct texts in a large near-duplicate cluster, group by group.

    Null or blank texts have no shingles and no links. Repeated rows count as duplicates of each other. Rows with
    a null id are dropped.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text")
    ).dropna()
    with temporary_folder(spark) as scratch, settings(spark, _STEP_SPARK_CONF):
        checkpoint = partial(materialize, within=scratch)
        summary = checkpoint(summarise_sets(texts, width))
        distinct_sets = checkpoint(_distinct_sets(summary))
        shared_shingles = find_shared_shingles(
            texts, summary, width, percent, shingles_per_task, scratch
        )
        candidates = checkpoint(
            _with_families(shared_shingles, percent).join(distinct_sets, SET_KEY)
        )
        candidates = candidates.withColumn("flood", F.lit(None).cast("long"))
        if not count_links:
            candidates = _with_seed_components(
                candidates, percent, group_size, checkpoint
            )
        matrix = checkpoint(
            _build_token_group_matrix(
                candidates, _family_sizes(candidates, group_size), percent
            )
        )
        links = checkpoint(
            _search(
                matrix, checkpoint(_candidate_group_pairs(matrix, percent)), percent
            )
        )
        components = collapse_to_stars(
            _pairs_to_edges(
                links.drop("n_links").union(candidates.select("node", "flood"))
            ),
            scratch,
        )
        clusters = _assign_clusters(
            summary, distinct_sets, components, links if count_links else None
        )
        return materialize(clusters.withColumnRenamed("id", id_column))


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options: int | str
) -> DataFrame:
    """Keep rows that have their cluster's minimum id or a null id, unchanged. See `cluster_near_duplicates`."""
    clusters = cluster_near_duplicates(docs, id_column=id_column, **options)
    duplicates = clusters.filter(F.col(id_column) != F.col("component_id")).select(
        id_column
    )
    return exclude_ids(docs, materialize(duplicates), id_column)


def _distinct_sets(summary: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, recording each one's minimum id as `node` and its row count as `copies`."""
    non_empty = summary.filter(F.col("n_shingles") > 0)
    return non_empty.groupBy(SET_KEY).agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )


def _prefix_length(percent: int) -> Column:
    """Return how many of a set's rarest shared shingles are needed to guarantee an overlap with every linked set."""
    min_overlap = F.floor((F.col("n_shingles").cast("long") * percent + 99) / 100)
    return (F.size("shingles") - min_overlap + 1).cast("int")


def _with_families(shared_shingles: DataFrame, percent: int) -> DataFrame:
    """Add the blocking key `family`: the minimum shingle with a frequency close to that of the last prefix shingle.

    A plain minimum would separate near-duplicates on their rare edits and group unrelated texts on a common line.
    """

    def min_shingle_in_band(reference_frequency: Column) -> Column:
        def keep_if_in_band(shingle: Column, frequency: Column) -> Column:
            return F.when(
                frequency.between(reference_frequency / 2, reference_frequency * 2),
                shingle,
            )

        return F.array_min(F.zip_with("shingles", "frequencies", keep_if_in_band))

    family = let(
        F.element_at("frequencies", _prefix_length(percent)).cast("double"),
        min_shingle_in_band,
    )
    return shared_shingles.select(*SET_KEY, "shingles", family.alias("family"))


def _family_sizes(candidates: DataFrame, group_size: int) -> DataFrame:
    """Compute `parts`, the number of groups each family needs to bound the members and shingles per group."""
    groups_needed = F.greatest(
        F.count("*") / group_size, F.sum("n_shingles") / _MAX_GROUP_SHINGLES
    )
    return aggregate_for_skew_join(
        candidates, ["family"], F.ceil(groups_needed).alias("parts")
    )


def _build_token_group_matrix(
    candidates: DataFrame, family_sizes: DataFrame, percent: int
) -> DataFrame:
    """Build one row per group in the given families, with its `members`, shingle `union` and prefixes (`leading`).

    `largest_partner` is an upper bound on the size of any set that can link to a member.
    """
    prefix = F.slice("shingles", 1, _prefix_length(percent))
    max_partner_size = F.floor(
        F.size("shingles").cast("long") * (100 + percent) / percent
    ) - F.col("n_shingles")
    return (
        candidates.join(family_sizes, "family")
        .withColumn("group", F.xxhash64("family", F.pmod("digest", "parts")))
        .repartition("group")
        .groupBy("group", "family", "flood")
        .agg(
            F.collect_list(F.struct("node", "copies", "n_shingles", "shingles")).alias(
                "members"
            ),
            F.array_distinct(F.flatten(F.collect_list(prefix))).alias("leading"),
            F.min("n_shingles").alias("smallest"),
            F.max(max_partner_size).alias("largest_partner"),
            F.count("*").alias("n_members"),
        )
        .withColumn(
            "union", F.sort_array(F.array_distinct(F.flatten("members.shingles")))
        )
    )


def _with_seed_components(
    candidates: DataFrame, percent: int, group_size: int, checkpoint: Store
) -> DataFrame:
    """Search each multi-group family against an anchor group and mark the largest component found as its seed.

    Sets in a seed component get its representative node in the `flood` column and move to a separate family.
    """
    large_families = checkpoint(
        _family_sizes(candidates, group_size).filter(F.col("parts") > 1)
    )
    if large_families.isEmpty():
        return candidates
    matrix = checkpoint(_build_token_group_matrix(candidates, large_families, percent))
    anchors = aggregate_for_skew_join(
        matrix, ["family"], F.min("group").alias("target")
    )
    links = checkpoint(
        _search(
            matrix, matrix.join(anchors, "family").select("group", "target"), percent
        )
    )
    roots = links.select(
        F.col("node").alias("partner"), F.col("partner").alias("flood")
    )
    labelled = checkpoint(
        links.join(roots, "partner").join(candidates.select("node", "family"), "node")
    )
    largest = (
        labelled.groupBy("family", "flood")
        .count()
        .groupBy("family")
        .agg(F.max(F.struct("count", "flood"))["flood"])
    )
    seed_nodes = checkpoint(
        labelled.join(largest.toDF("family", "flood"), ["family", "flood"]).select(
            "node", "flood"
        )
    )
    family = F.when(F.isnull("flood"), F.col("family")).otherwise(
        F.xxhash64("family", "flood")
    )
    return (
        candidates.drop("flood")
        .join(seed_nodes, "node", "left")
        .withColumn("family", family)
    )


def _candidate_group_pairs(matrix: DataFrame, percent: int) -> DataFrame:
    """Return the distinct group pairs that pass the prefix and size filters, with the larger group as `target`.

    Groups with multiple members are also paired with themselves. Groups in the same seed component share a
    `party` key and are never paired with themselves or each other.
    """

    def explode_prefixes(side: str) -> DataFrame:
        group_stats = F.struct("n_members", "group", "smallest", "largest_partner")
        exclusion_key = F.when(F.isnull("flood"), F.col("group")).otherwise(
            F.col("family")
        )
        return matrix.select(
            F.explode("leading").alias("shingle"),
            exclusion_key.alias(f"{side}_party"),
            group_stats.alias(side),
        )

    query, target = F.col("query"), F.col("target")
    size_filter = (query["smallest"] <= target["largest_partner"]) & (
        target["smallest"] <= query["largest_partner"]
    )
    return (
        explode_prefixes("query")
        .join(explode_prefixes("target").drop("target").distinct(), "shingle")
        .filter(F.col("query_party") != F.col("target_party"))
        .join(explode_prefixes("target"), ["shingle", "target_party"])
        .filter((query < target) & size_filter)
        .select(query["group"].alias("group"), target["group"].alias("target"))
        .distinct()
        .union(
            matrix.filter((F.col("n_members") > 1) & F.isnull("flood")).select(
                "group", "group"
            )
        )
    )


def _search(matrix: DataFrame, group_pairs: DataFrame, percent: int) -> DataFrame:
    """Compare group pairs and return (node, partner, n_links) rows: an edge and a partial link count for the node.

    Each target group is shuffled once and sorted ahead of the groups that query it.
    """
    targets = group_pairs.select(F.col("target").alias("group"), "target").distinct()
    assignments = group_pairs.filter(F.col("group") != F.col("target")).union(targets)
    sorted_groups = (
        assignments.join(matrix, "group")
        .select(
            "target",
            "members",
            F.when(F.col("group") == F.col("target"), F.col("union")).alias("union"),
        )
        .repartition("target")
        .sortWithinPartitions("target", F.isnull("union"))
    )

    def search_partition(batches: Batches) -> Iterator[tuple[int, int, int]]:
        target = None
        for batch in batches:
            for members, union in zip(batch["members"], batch["union"]):
                if union.is_valid:
                    yield from target.findings() if target else ()
                    target = _TargetGroup(
                        _ShingleSets.of(members.values),
                        union.values.to_numpy(),
                        percent,
                    )
                else:
                    yield from target.match(_ShingleSets.of(members.values))
        yield from target.findings() if target else ()

    return map_batches(
        sorted_groups,
        lambda batches: as_columns(search_partition(batches)),
        "node long, partner long, n_links long",
    )


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    """Convert (node, partner) pairs to distinct edges with the smaller id as `parent`, dropping self-loops."""
    endpoints = F.greatest("node", "partner").alias("node"), F.least(
        "node", "partner"
    ).alias("parent")
    return pairs.filter(F.col("node") != F.col("partner")).select(*endpoints).distinct()


def _assign_clusters(
    summary: DataFrame,
    distinct_sets: DataFrame,
    components: DataFrame,
    links: DataFrame | None,
) -> DataFrame:
    """Join each set's component id back to its rows, along with link counts if `links` is given."""
    labelled = distinct_sets.join(components, "node", "left")
    columns = [
        F.col("n_shingles").cast("long"),
        F.coalesce("parent", "node", "id").alias("component_id"),
    ]
    if links is not None:
        labelled = labelled.join(
            links.groupBy("node").agg(F.sum("n_links").alias("outside")), "node", "left"
        )
        columns.append(
            (
                F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("outside", F.lit(0))
            ).alias("n_links")
        )
    return summary.join(labelled, SET_KEY, "left").select("id", *columns)


class _ShingleSets(NamedTuple):
    """A group's members as flat arrays. `owners` holds the member index for each entry in `shingles`."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> _ShingleSets:
        nodes, copies, sizes, shingles = members.flatten()
        owners = np.repeat(np.arange(len(nodes)), np.diff(shingles.offsets.to_numpy()))
        return cls(
            *(
                np.asarray(column, np.int64)
                for column in (nodes, copies, sizes, shingles.flatten())
            ),
            owners,
        )


class _TargetGroup:
    """Search state for a target group, tracking its members' link counts and connected components."""

    def __init__(self, members: _ShingleSets, union: np.ndarray, percent: int):
        self.members = members
        self.union = union
        self.percent = percent
        self.columns = np.searchsorted(union, members.shingles)
        self.leaders = np.arange(len(members.nodes))
        adjacency = np.identity(len(members.nodes), bool)
        is_candidate, internal_links = self._links(members)
        adjacency[is_candidate] |= internal_links
        for row in adjacency:
            self._connect(row)
        self.n_links = adjacency @ members.copies - members.copies

    def match(self, queries: _ShingleSets) -> Iterator[tuple[int, int, int]]:
        """Yield (node, partner, n_links) for each linked query, merging the components of the members it matches."""
        is_candidate, adjacency = self._links(queries)
        self.n_links += queries.copies[is_candidate] @ adjacency
        for node, row, n_links in zip(
            queries.nodes[is_candidate], adjacency, adjacency @ self.members.copies
        ):
            if n_links:
                yield node, self.members.nodes[self._connect(row)], n_links

    def findings(self) -> Iterator[tuple[int, int, int]]:
        """Return (node, component root, n_links) for each member with at least one link."""
        has_links = self.n_links > 0
        return zip(
            self.members.nodes[has_links],
            self.members.nodes[self.leaders[has_links]],
            self.n_links[has_links],
        )

    def _connect(self, member_mask: np.ndarray) -> int:
        """Merge the components of the selected members and return the index of their root."""
        roots = self.leaders[member_mask]
        if (roots != roots[0]).any():
            self.leaders[np.isin(self.leaders, roots)] = roots[0]
        return roots[0]

    def _links(self, queries: _ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of queries that pass the upper-bound filter, and their query-by-member adjacency matrix."""
        columns = np.searchsorted(self.union[:-1], queries.shingles)
        hits = self.union[columns] == queries.shingles
        max_overlaps = np.bincount(queries.owners[hits], minlength=len(queries.nodes))
        min_union_sizes = queries.sizes + np.maximum(
            self.members.sizes.min() - max_overlaps, 0
        )
        is_candidate = 100 * max_overlaps >= self.percent * min_union_sizes
        hits &= is_candidate[queries.owners]
        overlaps = self._overlaps(
            lengths_to_offsets(is_candidate)[queries.owners[hits]],
            columns[hits],
            is_candidate.sum(),
        )
        union_sizes = queries.sizes[is_candidate, None] + self.members.sizes - overlaps
        return is_candidate, 100 * overlaps >= self.percent * union_sizes

    def _overlaps(
        self, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Compute intersection sizes by multiplying the queries' incidence matrix (in COO form) by the members'."""
        overlaps = np.zeros((n_rows, len(self.leaders)), np.int64)
        if n_rows:
            column_mask = np.bincount(columns, minlength=len(self.union)) > 0
            column_map = lengths_to_offsets(column_mask)
            member_hits = column_mask[self.columns]
            query_coords = rows, column_map[columns]
            member_coords = (
                self.members.owners[member_hits],
                column_map[self.columns[member_hits]],
            )
            for start in range(0, column_map[-1], _COLUMN_BLOCK_SIZE):
                span = range(start, min(start + _COLUMN_BLOCK_SIZE, column_map[-1]))
                overlaps += (
                    _to_dense_block(query_coords, n_rows, span)
                    @ _to_dense_block(member_coords, len(self.leaders), span).T
                ).astype(np.int64)
        return overlaps


def _to_dense_block(
    coords: Sequence[np.ndarray], n_rows: int, span: range
) -> np.ndarray:
    """Densify the columns in `span` of a binary matrix, given the (rows, columns) of its nonzero entries."""
    rows, columns = coords
    in_span = (columns >= span.start) & (columns < span.stop)
    matrix = np.zeros((n_rows, len(span)), np.float32)
    matrix[rows[in_span], columns[in_span] - span.start] = 1
    return matrix
