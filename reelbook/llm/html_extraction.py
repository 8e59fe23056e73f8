"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a page in isolation is unreliable when it has a short article and long comments. Pages on the same host share
templates, so each page votes for the DOM path (tags and classes) of its highest-scoring container, and text is then
extracted from the winning paths.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.llm.html_page import Page
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize

MIN_VOTES = 2

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def find_content_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return one ``host, path_key, path, votes`` row per winning content path.

    A path needs at least ``min_votes`` and a majority among the host's pages that contain it, so each template can have
    its own winner. Votes are aggregated before the shuffle. Pages without a host or without prose are ignored.
    """
    return _select_majority_paths(_compute_page_votes(pages), min_votes)


def extract_main_text(
    pages: DataFrame, winners: DataFrame | None = None, separator: str = "\n"
) -> DataFrame:
    """Extract the main text from ``page_id, url, html`` rows, returning ``page_id, url, text, path, by_consensus``.

    ``text`` is the article's blocks joined by ``separator``, with character references decoded and whitespace
    collapsed. ``path`` is the most-voted of the host's ``winners`` present in the page, falling back to the page's
    highest-scoring path, and ``by_consensus`` indicates whether a winning path was used. By default, ``winners`` is
    computed from ``pages``. Null pages, empty pages and pages without an article produce empty text. Malformed HTML is
    parsed on a best-effort basis.
    """

    def extract_articles(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            articles = [
                _extract_article(_parse_page(html), paths.as_py() or (), separator)
                for html, paths in zip(*batch)
            ]
            yield pa.array(
                articles,
                pa.struct(
                    {
                        "text": pa.string(),
                        "path": pa.string(),
                        "by_consensus": pa.bool_(),
                    }
                ),
            )

    pages = pages.select("page_id", "url", "html")
    page_votes = _compute_page_votes(pages)
    pages_with_paths = _with_paths(
        pages,
        page_votes,
        _select_majority_paths(page_votes, MIN_VOTES) if winners is None else winners,
    )
    article = F.arrow_udf(
        extract_articles, "text string, path string, by_consensus boolean"
    )("html", "paths")
    return pages_with_paths.select("page_id", "url", article.alias("article")).select(
        "page_id", "url", "article.*"
    )


def _compute_page_votes(pages: DataFrame) -> DataFrame:
    def compute_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        candidate_type = pa.struct({"path_key": pa.int64(), "path": pa.string()})
        for batch in batches:
            yield pa.array(
                [list(_parse_page(html).ballot().items()) for html in batch],
                pa.list_(candidate_type),
            )

    votes = F.arrow_udf(compute_votes, "array<struct<path_key bigint, path string>>")(
        "html"
    )
    return materialize(
        pages.filter(_extract_host() != "").select(
            "url", _extract_host(), _html_digest(), votes.alias("ballot")
        )
    )


def _select_majority_paths(page_votes: DataFrame, min_votes: int) -> DataFrame:
    candidates = page_votes.filter(
        "exists(ballot, choice -> choice.path IS NOT NULL)"
    ).select("host", F.inline("ballot"))
    vote_counts = candidates.groupBy("host", "path_key").agg(
        *named_columns(path="max(path)", votes="count(path)", voters="count(*)")
    )
    return materialize(
        vote_counts.filter(f"2 * votes > voters AND votes >= {min_votes}").drop(
            "voters"
        )
    )


def _with_paths(
    pages: DataFrame, page_votes: DataFrame, winners: DataFrame
) -> DataFrame:
    """Add up to two ``paths`` per page: the host's most-voted path, then the best other winner present in the page.

    The primary path is joined by host, so only pages with secondary templates add rows to the per-page lookup table.
    """
    top_path_expr = "max(struct(votes, path)).path"
    primary_paths = materialize(
        winners.groupBy("host").agg(*named_columns(host_path=top_path_expr))
    )
    secondary_paths = materialize(
        lookup_join(winners, primary_paths, ["host"], spread_by=["path_key"]).filter(
            "path != host_path"
        )
    )
    page_path_keys = page_votes.selectExpr(
        "url", "host", "digest", "explode(ballot.path_key) AS path_key"
    )
    matched_paths = lookup_join(
        page_path_keys,
        secondary_paths,
        ["host", "path_key"],
        spread_by=["url", "digest"],
    )
    page_paths = materialize(
        matched_paths.groupBy("host", "digest").agg(
            *named_columns(page_path=top_path_expr)
        )
    )

    keyed_pages = pages.select("*", _extract_host(), _html_digest())
    spread_by = ["page_id", "url"]
    joined = lookup_join(
        keyed_pages, primary_paths, ["host"], "left", spread_by=spread_by
    )
    joined = lookup_join(
        joined,
        page_paths,
        ["host", "digest"],
        "left",
        spread_by=spread_by,
        probe=keyed_pages,
    )
    return joined.withColumn(
        "paths", F.array_compact(F.array("host_path", "page_path"))
    )


def _html_digest() -> Column:
    """Hash the HTML for use as a join key, since page IDs and URLs may be duplicated or null."""
    return F.expr("unhex(sha2(coalesce(html, ''), 256))").alias("digest")


def _extract_host() -> Column:
    return F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)).alias("host")


def _parse_page(html: pa.Scalar) -> Page:
    return Page(
        html.as_buffer().to_pybytes().decode(errors="replace") if html.is_valid else ""
    )


def _extract_article(
    page: Page, winners: Sequence[str], separator: str
) -> tuple[str, str | None, bool]:
    """Return ``(text, path, by_consensus)``. An empty container at a winning path does not trigger the fallback."""
    consensus_path = next(filter(page.has_path, winners), None)
    path = consensus_path or page.best_path()
    return (
        separator.join(page.blocks_at(path) if path else ()),
        path,
        consensus_path is not None,
    )
