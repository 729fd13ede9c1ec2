"""The delivery archive: a table of all delivered files, with one (`file_path`, `line_text`) row per line.

A row with null `line_text` is a placeholder that only records the file's existence, so empty files are represented.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.delimited import first_unparseable_field, split_line
from tierhouse.functions.periods import (
    PERIOD_PLACEHOLDER,
    Grain,
    substitute_period,
    is_period,
    periods_between,
)
from tierhouse.functions.predicates import any_of, non_null
from tierhouse.operators.rows import union_with_label, union_by_name
from tierhouse.sources.feeds import Feed
from tierhouse.sources.files import Folder


def _extract_period_from_path(feed: Feed, drop_folder: str, template: str) -> Column:
    """Extract the period from `file_path`, or null unless it matches `drop_folder/template` with a valid period."""
    period = F.regexp_extract(
        "file_path", rf"^{feed.name_pattern(f'{drop_folder}/{template}')}\z", 1
    )
    return F.when(is_period(period, feed.grain), period)


def _path_prefix_filter(drop_folder: str, template: str) -> Column:
    """Build a coarse prefix filter on `file_path` that can be pushed down to the scan."""
    return F.col("file_path").startswith(
        f"{drop_folder}/{template.split(PERIOD_PLACEHOLDER)[0]}"
    )


def feed_files_filter(
    feeds: Iterable[Feed], drop_folder: str, period: str | None = None
) -> Column:
    """Build a filter matching only the feeds' data and check files in `drop_folder`, for one period or all periods."""
    feeds_by_template = {
        template: feed
        for feed in feeds
        for template in (feed.data_file, feed.check_file)
    }
    if period:
        return F.col("file_path").isin(
            [
                f"{drop_folder}/{substitute_period(template, period)}"
                for template in feeds_by_template
            ]
        )
    path_pattern = "|".join(
        feed.name_pattern(f"{drop_folder}/{template}")
        for template, feed in feeds_by_template.items()
    )
    return any_of(
        _path_prefix_filter(drop_folder, template) for template in feeds_by_template
    ) & F.col("file_path").rlike(rf"^({path_pattern})\z")


def archive_files(root: Folder, drop_folder: str) -> DataFrame:
    """Read the files currently in `drop_folder` under `root` as archive rows, for storage or validation."""
    folder = Folder(root.spark, root / drop_folder)
    lines = root.spark.read.text(folder.path, recursiveFileLookup=True)
    # Spark reports the path as a URI, where "+" is literal. Escape it so it isn't decoded as a space.
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    file_name = F.substring_index(
        F.substring_index(decoded_path, folder.uri("") + "/", -1), "/", 1
    )
    visible_names = F.lit(
        [entry for entry in folder.names() if not entry.startswith(("_", "."))]
    ).cast("array<string>")
    files = root.spark.range(1).select(F.explode(visible_names).alias("name"))
    return union_by_name(lines.select(file_name.alias("name"), "value"), files).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.concat(F.lit(f"{drop_folder}/"), "name").alias("file_path"),
        F.col("value").alias("line_text"),
    )


def restore_files(archive: DataFrame, root: Folder) -> None:
    """Restore archived files under `root` so they can be reloaded.

    Each non-empty file becomes a same-named directory of part files, so large files can be written in parallel.
    Paths are fetched to the driver one partition at a time, with one rename per file.
    """
    hashed_archive = archive.withColumn("file", F.md5("file_path"))
    with root.staging() as staging:
        lines = hashed_archive.filter(non_null("line_text")).select("line_text", "file")
        lines.hint("rebalance", "file").write.partitionBy("file").text(staging.path)
        staged_partitions = set(staging.names())
        manifest = (
            archive.select("file_path")
            .distinct()
            .withColumn("file", F.md5("file_path"))
        )
        for path, path_hash in manifest.toLocalIterator():
            if ".." in path.split("/"):
                raise ValueError(f"the archived path {path!r} leads out of its folder")
            if f"file={path_hash}" in staged_partitions:
                root.move_in(staging / f"file={path_hash}", path)
            else:
                root.touch(path)


def parse_archived_rows(
    archive: DataFrame, feed: Feed, drop_folder: str, period: str
) -> DataFrame:
    """Parse one period's archived data file as the landing job would, whether or not its check file exists."""
    is_data_file = (
        F.col("file_path")
        == f"{drop_folder}/{substitute_period(feed.data_file, period)}"
    )
    return feed.parse(archive.filter(is_data_file & non_null("line_text")), "line_text")


def find_malformed_lines(archive: DataFrame, feed: Feed, drop_folder: str) -> DataFrame:
    """Return lines that would lose data on ingestion, annotated with `field_count`, `problem` and `bad_column`."""
    has_wrong_field_count = F.size("_fields") != len(feed.fields)
    unparseable_field = first_unparseable_field("_fields", feed.fields)
    validation_result = F.struct(
        F.size("_fields").alias("field_count"),
        F.when(~has_wrong_field_count, unparseable_field).alias("bad_column"),
    )
    error_type = F.when(F.col("field_count") != len(feed.fields), "field_count").when(
        non_null("bad_column"), "unreadable"
    )
    return (
        archive.filter(
            _path_prefix_filter(drop_folder, feed.data_file) & non_null("line_text")
        )
        .withColumn("_fields", split_line("line_text", feed.separator))
        # Emit the validation result through a generator so the downstream filter doesn't re-evaluate it.
        .select(*archive.columns, F.inline(F.array(validation_result)))
        .select(
            *archive.columns, "field_count", error_type.alias("problem"), "bad_column"
        )
        # The full file name match is expensive, so only evaluate it for malformed lines.
        .filter(
            F.when(
                non_null("problem"),
                non_null(_extract_period_from_path(feed, drop_folder, feed.data_file)),
            )
        )
    )


def delivery_calendar(
    archive: DataFrame, feeds: Mapping[str, Feed], drop_folder: str
) -> DataFrame:
    """Report which files arrived and the data file's line count for each feed and period.

    Daily and monthly feeds also get a row for each missing period between their first and last deliveries.
    """
    line_counts = (
        archive.filter(F.col("file_path").startswith(f"{drop_folder}/"))
        .groupBy("file_path")
        .agg(F.count("line_text").alias("_lines"))
    )
    return union_with_label(
        "feed",
        {
            name: _feed_calendar(line_counts, feed, drop_folder)
            for name, feed in feeds.items()
        },
    )


def _feed_calendar(line_counts: DataFrame, feed: Feed, drop_folder: str) -> DataFrame:
    template_matches = [
        F.struct(
            _extract_period_from_path(feed, drop_folder, template).alias("_period"),
            F.lit(is_data).alias("_is_data"),
        )
        for template, is_data in ((feed.data_file, True), (feed.check_file, False))
    ]
    deliveries = line_counts.select(
        "_lines", F.inline(F.array(*template_matches))
    ).filter(non_null("_period"))
    if feed.grain is Grain.SECOND:
        calendar = deliveries.withColumn("run_period", F.col("_period"))
    else:
        # Fill gaps between each file's period and the next. The unpartitioned window has at most two rows per period.
        next_period = F.coalesce(
            F.lead("_period").over(Window.orderBy("_period")), "_period"
        )
        calendar = deliveries.withColumn("_next", next_period).withColumn(
            "run_period", F.explode(periods_between("_period", "_next", feed.grain))
        )
    is_delivery_period = F.col("run_period") == F.col("_period")
    return calendar.groupBy("run_period").agg(
        F.bool_or(is_delivery_period & F.col("_is_data")).alias("has_data"),
        F.bool_or(is_delivery_period & ~F.col("_is_data")).alias("has_check"),
        F.max(F.when(is_delivery_period & F.col("_is_data"), F.col("_lines"))).alias(
            "line_count"
        ),
    )
