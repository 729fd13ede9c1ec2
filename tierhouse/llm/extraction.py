"""Main-text extraction using consensus across a host's pages.

Single-page heuristics are unreliable, as a page's comments may be longer than its article. However, a host's pages
share a few templates. Each page therefore votes for the generalised tag-and-class path of its best container,
Spark aggregates the votes per host, and a second pass extracts each page's text using the consensus paths.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.expressions import text_of
from tierhouse.llm.page_outline import Outline
from tierhouse.llm.tasks import map_rows
from tierhouse.operators.skew import aggregate_for_skew_join
from tierhouse.sources.scratch import materialize, temporary_folder

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)"


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return each host's consensus paths: `host`, the hashed `path`, its readable `selector` and its `votes`.

    A path needs at least `min_votes` votes and `min_share` of its host's total, which bounds the number of paths
    per host. Pages with no prose or no host do not vote.
    """
    eligible_pages = _with_hosts(pages).select("host", "html").dropna()
    votes = map_rows(
        eligible_pages, _vote_for_path, "host string, path long, selector string"
    )
    with temporary_folder(pages.sparkSession) as temp_dir:
        vote_counts = materialize(
            votes.groupBy("host", "path", "selector").agg(F.count("*").alias("votes")),
            temp_dir,
        )
        host_totals = aggregate_for_skew_join(
            vote_counts, ["host"], F.sum("votes").alias("turnout")
        )
        meets_threshold = F.col("votes") >= F.greatest(
            F.lit(min_votes), min_share * F.col("turnout")
        )
        return materialize(
            vote_counts.join(host_totals, "host")
            .filter(meets_threshold)
            .drop("turnout")
        )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return the id, URL, main `text` and `by_consensus` flag for each row of `pages` (`page_id`, `url`, `html`).

    Text comes from the containers on the host's highest-voted path present in the page. `paths` defaults to
    `find_consensus_paths(pages)`. A page with no matching path, or no host, falls back to its own best container.
    Nested menus, notices, adverts, forms, comments and hidden elements are removed. Character references are
    decoded, and whitespace between words or blocks is collapsed to a single space.

    Null or empty HTML yields empty text. Rows are not deduplicated: each duplicate votes and is returned.
    """
    paths = find_consensus_paths(pages) if paths is None else paths
    ranked_paths = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)[
        "path"
    ]
    paths_by_host = materialize(paths.groupBy("host").agg(ranked_paths.alias("paths")))
    pages_with_paths = (
        _with_hosts(pages)
        .join(paths_by_host, "host", "left")
        .select("page_id", "url", "html", "paths")
    )
    return map_rows(
        pages_with_paths,
        _extract_page,
        "page_id long, url string, text string, by_consensus boolean",
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = F.make_valid_utf8("url")
    host = F.nullif(F.regexp_extract(F.lower(url), _HOST, 1), F.lit(""))
    return pages.select(
        "page_id", url.alias("url"), host.alias("host"), text_of("html").alias("html")
    )


def _vote_for_path(host: str, html: str) -> Iterator[tuple]:
    best_container = Outline(html).best_container()
    if best_container.prose:
        yield host, best_container.path, best_container.selector()


def _extract_page(
    page_id: int, url: str, html: str, consensus_paths: list[int] | None
) -> Iterator[tuple]:
    outline = Outline(html)
    best_container = outline.best_container()
    page_paths = {element.path for element in outline.containers()}
    for path in (path for path in consensus_paths or () if path in page_paths):
        text = outline.text_of(path)
        # Treat an empty container as an empty article, unless a landmark shows that the article is elsewhere.
        if text or not best_container.has_landmark:
            yield page_id, url, text, True
            return
    yield page_id, url, outline.text_of(best_container.path), False
