"""Extract the main text of HTML pages using a per-host consensus on the article's DOM path.

Scoring a page in isolation can fail, for example when a short article is next to a long teaser.
A host's pages share a few templates, so each page votes for the path of its best container, and all
pages are then re-extracted using the winning paths. Paths consist of tags and classes with serial
numbers replaced by wildcards, such as `body/div.page/div.post-*`. Voting also identifies template
boilerplate: subpaths of a winning path whose text is the same across articles.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.llm.batches import Columns, map_batches
from namepoll.llm.page_layout import Page
from namepoll.operators.skew import skew_safe_join
from namepoll.sources.scratch import store

_VOTE_COLUMNS = ["host", "path", "part", "article", "content"]

# Minimum ratio of distinct articles to distinct subpath texts for a subpath to be boilerplate.
_ARTICLES_PER_BOILERPLATE_TEXT = 8


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return `winners` per `host`: each `path` with enough votes and its boilerplate (`fixed`) paths.

    A host has at most 1 / `min_share` winners, ordered by votes descending, then by path. Pages
    with no host or no prose do not vote.
    """

    def generate_votes(batch: pa.RecordBatch) -> Columns:
        rows = [
            row for page in batch.to_pylist() for row in _generate_path_votes(**page)
        ]
        return {name: [row[i] for row in rows] for i, name in enumerate(_VOTE_COLUMNS)}

    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), "html"
    ).dropna()
    schema = "host string, path string, part string, article binary, content binary"
    votes = store(map_batches(pages_with_host, "html", generate_votes, schema))
    vote_counts = (
        votes.filter("part is null")
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    winners = skew_safe_join(store(vote_counts), host_totals, ["host"]).filter(
        F.col("votes") >= F.greatest(F.lit(min_votes), min_share * F.col("turnout"))
    )
    subpaths = votes.filter("part is not null").groupBy("host", "path", "part")
    subpaths = subpaths.agg(
        F.count("*").alias("pages"),
        (F.count_distinct("article") / F.count_distinct("content")).alias("reuse"),
    )
    subpaths = subpaths.filter(F.col("reuse") >= _ARTICLES_PER_BOILERPLATE_TEXT)
    is_common = F.col("pages") >= min_share * F.col("votes")
    boilerplate_paths = F.sort_array(
        F.collect_list(F.when(is_common, F.col("part")))
    ).alias("fixed")
    winners = (
        winners.join(subpaths, ["host", "path"], "left")
        .groupBy(*vote_counts.columns)
        .agg(boilerplate_paths)
    )
    entry = F.struct((-F.col("votes")).alias("negated_votes"), "path", "fixed")
    return winners.groupBy("host").agg(
        F.sort_array(F.collect_list(entry)).alias("winners")
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract each page's article as `text`, along with `n_chars`, `path` and `by_consensus`.

    Uses the host's first winning path that is present in the page. `paths` defaults to
    `find_consensus_paths(pages)`. A page with no matching path or no host falls back to its own
    best container. Character references are decoded and whitespace is collapsed to single spaces.

    Returns one row per input row, including duplicates and null ids. Null or empty HTML, or a page
    containing only boilerplate, produces an empty text.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        articles = map(
            _extract_article, batch["html"].to_pylist(), batch["winners"].to_pylist()
        )
        results = dict(zip(["text", "path", "by_consensus"], zip(*articles)))
        return {"page_id": batch["page_id"], "url": batch["url"], **results}

    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        extract_host(F.col("url")).alias("host"),
    )
    pages_with_paths = skew_safe_join(
        pages_with_host,
        find_consensus_paths(pages) if paths is None else paths,
        ["host"],
        "left",
    )
    schema = "page_id long, url string, text string, path string, by_consensus boolean"
    n_chars = F.length("text").cast("long").alias("n_chars")
    return map_batches(pages_with_paths, "html", extract_batch, schema).select(
        "page_id", "url", "text", n_chars, "path", "by_consensus"
    )


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def _generate_path_votes(host: str, html: str) -> Iterator[tuple]:
    """Yield a vote for the page's best path, then article and content digests for each subpath."""
    page = Page(html)
    if path := page.best_path():
        yield host, path, None, None, None
        article_hash = xxhash.xxh3_64()
        subpath_hashes = defaultdict(xxhash.xxh3_64)
        for block in page.blocks_at(path):
            article_hash.update(block.text.encode())
            subpath_hashes[block.owner.path].update(block.text.encode())
        for subpath in sorted(subpath_hashes.keys() - {path}):
            yield host, path, subpath, article_hash.digest(), subpath_hashes[
                subpath
            ].digest()


def _extract_article(
    html: str | None, winners: list[dict] | None
) -> tuple[str, str | None, bool]:
    page = Page(html or "")
    for winner in winners or ():
        if blocks := page.blocks_at(winner["path"], winner["fixed"]):
            return " ".join(block.text for block in blocks), winner["path"], True
    fallback_path = page.best_path()
    return (
        " ".join(block.text for block in page.blocks_at(fallback_path)),
        fallback_path,
        False,
    )
