"""Main text extraction from web pages by diffing each page against its nearest neighbour.

Each host's pages are sorted by URL path. Adjacent pages are assumed to share a template, so the
lines in their longest common subsequence are removed as boilerplate.

Diffing misses adverts, menus and comments that vary between pages, and would remove a paragraph
that two articles happen to share. Explicit markup therefore takes precedence: elements marked as
boilerplate are dropped, and plain paragraphs in an <article> are kept.

Only line hashes are sorted and compared, and sorting is done in slices to handle hosts of any size.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, regexp_extract, struct, xxhash64
from xxhash import xxh3_64_intdigest

from starloom.llm.alignment import find_lcs_indices
from starloom.llm.batches import map_values
from starloom.llm.columns import sanitize_utf8
from starloom.llm.html_lines import Line, Page
from starloom.operators.lookup import lookup
from starloom.operators.ordered import WindowColumns
from starloom.storage.scratch import materialize

# Captures the host (group 1) and the path with its query string (group 2).
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)

# A neighbour with the same headline and at least this fraction of a page's text is a near-duplicate.
COPY_SHARE = 0.8

# Lines with a link density above this are treated as menu entries or teasers.
LINK_SHARE = 0.6

# When locating the article, a line's length is multiplied by this once per content signal: being in
# <main> or <article>, in the headline's container, or in the container following the headline.
MARKED_WEIGHT = 3

# Lines outside the article are dropped only if it has at least this fraction of the total weight.
ARTICLE_SHARE = 1 / 3

OUTLINE_TYPE = pa.struct(
    {
        "headline": pa.int64(),
        "hashes": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "protected": pa.list_(pa.bool_()),
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, the main `text` and its `n_chars` for each (page_id, url, html) row.

    Blocks are joined by a blank line, in page order. A null or empty page gives an empty string.
    Pages without a host or neighbours are extracted using markup alone. Pages on a host with
    identical lines, including duplicate rows, count as one and get the same text. Ties on path are
    broken by a hash of the lines. Other columns are ignored, and empty input produces empty output.
    """
    keyed_pages = pages.select(
        "page_id", "url", "html", xxhash64("url", "html").alias("page_hash")
    )
    join_keys = ["page_id", "page_hash"]
    annotated = lookup(
        keyed_pages,
        _find_template_lines(keyed_pages),
        join_keys,
        spread=join_keys,
        nulls_match=True,
    )
    page = struct(sanitize_utf8("html").alias("html"), "shared")
    text = map_values(
        lambda row: extract_page_text(row["html"], row["shared"] or ()),
        page,
        pa.string(),
    )
    extracted = annotated.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(html: str, template_indices: Sequence[int] = ()) -> str:
    """Extract the main text of one page, excluding the lines at `template_indices`."""
    excluded = set(template_indices)
    lines = [
        line
        for index, line in enumerate(Page(html).lines)
        if index not in excluded
        and (
            line.link_share <= LINK_SHARE
            or line.is_article_prose()
            or line.block.tag == "h1"
        )
    ]
    return "\n\n".join(line.text for line in _select_article_lines(lines))


def outline(html: str) -> tuple[int, list[int], list[int], list[bool]]:
    """Summarize a page for diffing: headline hash, line hashes, line lengths and protected flags."""

    def hash_text(text: str) -> int:
        return xxh3_64_intdigest(text.encode()) >> 1

    page = Page(html)
    headlines = [line.text for line in page.lines if line.block.tag == "h1"]
    return (
        hash_text("\n".join([page.title, *headlines])),
        [hash_text(line.text) for line in page.lines],
        [len(line.text) for line in page.lines],
        [line.is_article_prose() for line in page.lines],
    )


def shared_lines(page: dict, neighbours: Sequence[dict | None]) -> list[int]:
    """Return the indices of the unprotected lines that a page shares with its nearest neighbour.

    The nearest neighbour has the longest common directory prefix, ignoring near-duplicates of the
    page. On a tie, a line must be shared with all tied neighbours.
    """
    hashes = np.array(page["hashes"])
    lengths = np.array(page["lengths"])
    directories = page["path"].split("/")[:-1]
    shared_by_depth: dict[int, set[int]] = {}
    for neighbour in filter(None, neighbours):
        lcs_indices = find_lcs_indices(hashes, np.array(neighbour["hashes"]))
        is_similar = lengths[lcs_indices].sum() >= COPY_SHARE * lengths.sum()
        if not (is_similar and neighbour["headline"] == page["headline"]):
            common_depth = len(
                commonprefix([directories, neighbour["path"].split("/")[:-1]])
            )
            matched = set(lcs_indices.tolist())
            shared_by_depth[common_depth] = (
                shared_by_depth.get(common_depth, matched) & matched
            )
    shared_indices = shared_by_depth[max(shared_by_depth)] if shared_by_depth else ()
    return sorted(index for index in shared_indices if not page["protected"][index])


def _find_template_lines(pages: DataFrame) -> DataFrame:
    """Return the template line indices (`shared`) of each page that has any."""
    outlines = pages.select(
        "page_id",
        "page_hash",
        lower(regexp_extract("url", URL_PATTERN, 1)).alias("host"),
        regexp_extract("url", URL_PATTERN, 2).alias("path"),
        map_values(outline, sanitize_utf8("html"), OUTLINE_TYPE).alias("outline"),
    )
    outlines = materialize(outlines.where("host != ''"), "outlines")
    outlines = outlines.where("size(outline.hashes) > 0").withColumn(
        "lines", xxhash64("outline")
    )
    deduplicated = outlines.groupBy("host", "lines", "outline").agg(
        F.min("path").alias("path")
    )
    page = struct("path", "outline.*")
    with_neighbours = WindowColumns(
        ["path", "lines"],
        previous={"before": col("page")},
        following={"after": col("page")},
    ).in_slices(
        deduplicated.select("host", "lines", "path", page.alias("page")), ["host"]
    )

    shared_indices = map_values(
        lambda row: shared_lines(row["page"], [row["before"], row["after"]]),
        struct("page", "before", "after"),
        pa.list_(pa.int32()),
    )
    matches = materialize(
        with_neighbours.select("host", "lines", shared_indices.alias("shared")),
        "shared-lines",
    )
    page_keys = outlines.select("page_id", "page_hash", "host", "lines")
    annotated = lookup(
        page_keys,
        matches.where("size(shared) > 0"),
        ["host", "lines"],
        spread=["page_id"],
        how="inner",
    )
    return materialize(
        annotated.select("page_id", "page_hash", "shared").distinct(), "template-lines"
    )


def _select_article_lines(lines: list[Line]) -> list[Line]:
    """Select the article from the lines left after boilerplate removal.

    An <article> containing a headline takes precedence. Otherwise the article spans the container
    with the highest text weight and all containers styled like it, extended back to the headline.
    """
    headlines = [line for line in lines if line.block.tag == "h1"]
    articles_with_headline = {line.block.article for line in headlines} - {None}
    if articles_with_headline or not lines:
        return [line for line in lines if line.block.article in articles_with_headline]

    headline_span = range(0)
    if headlines:
        headline_span = range(headlines[0].block.box.start, headlines[0].block.box.end)
    containers_after_headline = {
        line.block.box
        for previous, line in pairwise(lines)
        if previous.block.tag == "h1"
    }

    def compute_weight(line: Line) -> int:
        signals = (
            line.block.in_main,
            line.number in headline_span,
            line.block.box in containers_after_headline,
        )
        return len(line.text) * (
            1 if line.block.tag == "h1" else MARKED_WEIGHT ** sum(signals)
        )

    weights = Counter()
    for line in lines:
        weights[line.block.box] += compute_weight(line)
    best_route = max(weights, key=weights.get).route
    containers = [container for container in weights if container.route == best_route]
    start, end = min(container.start for container in containers), max(
        container.end for container in containers
    )
    start = max(
        (line.number for line in headlines if line.number <= start), default=start
    )
    article_lines = [line for line in lines if start <= line.number < end]
    return (
        article_lines
        if sum(map(compute_weight, article_lines)) >= ARTICLE_SHARE * weights.total()
        else lines
    )
