"""Extract the main text of web pages by removing site-wide templates.

Every element subtree of every page is hashed, Spark counts the pages containing each hash per host,
and a second pass removes the frequent subtrees. Counting cannot detect adverts, menus and comments
that differ from page to page, or anything on a single-page host, so boilerplate identified by the
markup itself is removed as well (see `page`).

The first pass shuffles only hashes. Templates are aggregated to one row per host. Spark broadcasts
the materialized table if it is small enough; otherwise the join is salted for large hosts.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.page import Page
from ticketloom.llm.text import sanitize_text
from ticketloom.llm.workers import with_arrow_columns
from ticketloom.operators.skew import skew_join
from ticketloom.sources.scratch import Scratch, materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_NUMBER = re.compile(r"\d+")

# Sentinel added to every page's subtrees, so the same aggregation also counts pages per host.
_WHOLE_PAGE_HASH = 0


@dataclass(frozen=True)
class TemplateThreshold:
    """The minimum number of `pages`, and `share` of a host's pages, a template must appear on."""

    pages: int
    share: float

    def is_reached(self) -> Column:
        page_count = F.col("found_on")
        return (page_count >= self.pages) & (
            page_count >= self.share * F.col("host_pages")
        )


DEFAULT_TEMPLATE_THRESHOLD = TemplateThreshold(pages=3, share=0.5)
ARTICLE_TEMPLATE_THRESHOLD = TemplateThreshold(pages=5, share=0.8)

# On a large host, a notice specific to one section or language never reaches the share threshold.
WIDESPREAD_MIN_ARTICLES = 100


def find_templates(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    threshold: TemplateThreshold = DEFAULT_TEMPLATE_THRESHOLD,
    in_articles: TemplateThreshold = ARTICLE_TEMPLATE_THRESHOLD,
    widespread_articles: int = WIDESPREAD_MIN_ARTICLES,
) -> DataFrame:
    """Return template hashes per `host`, in the arrays `templates`, `in_articles` and `widespread`.

    Inside a declared article, a subtree must also meet the stricter `in_articles` threshold. A
    subtree found in the content of at least `widespread_articles` articles is a template on any
    page, regardless of its share of the host. Duplicates of an article count as one page, so
    duplication alone does not make a text a template. The widespread count also deduplicates
    versions that differ only in numbers, such as dates and counters.
    """

    def hash_pages(markups: pa.Array) -> dict[str, pa.Array]:
        columns = {"article": [], "wording": [], "subtree": [], "in_content": []}
        for page in map(Page, markups.to_pylist()):
            content_mask, _ = _find_content_runs(page)
            article = page.text(content_mask)
            subtrees = _hash_subtrees(page, content_mask)
            columns["article"].append(_hash_text(article))
            columns["wording"].append(_hash_text(_NUMBER.sub("0", article)))
            columns["subtree"].append(list(subtrees))
            columns["in_content"].append(list(subtrees.values()))
        return {name: pa.array(values) for name, values in columns.items()}

    pages_with_host = (
        pages.select(_extract_host(url_column), html_column)
        .toDF("host", "html")
        .where("host <> ''")
    )
    schema = (
        "article long, wording long, subtree array<long>, in_content array<boolean>"
    )
    counts = (
        with_arrow_columns(pages_with_host, hash_pages, schema, sanitize_text("html"))
        .select(
            "host",
            "article",
            "wording",
            F.inline_outer(F.arrays_zip("subtree", "in_content")),
        )
        .groupBy("host", "subtree")
        .agg(
            F.count_distinct("article").alias("found_on"),
            F.count_distinct(F.when(F.col("in_content"), F.col("wording"))).alias(
                "wordings"
            ),
        )
        .where(F.col("found_on") >= min(threshold.pages, widespread_articles))
    )
    subtree = F.col("subtree")
    is_widespread = F.col("wordings") >= widespread_articles
    conditions = {
        "templates": threshold.is_reached(),
        "in_articles": threshold.is_reached() & in_articles.is_reached(),
        "widespread": is_widespread,
    }
    with Scratch(pages.sparkSession, "templates") as scratch:
        counts = scratch.keep(counts)
        host_totals = counts.where(subtree == _WHOLE_PAGE_HASH).selectExpr(
            "host", "found_on AS host_pages"
        )
        candidates = skew_join(counts, host_totals, ["host"], ["subtree"], "inner")
        return materialize(
            candidates.where(
                (subtree != _WHOLE_PAGE_HASH) & (threshold.is_reached() | is_widespread)
            )
            .groupBy("host")
            .agg(
                *(
                    F.collect_list(F.when(cond, subtree)).alias(name)
                    for name, cond in conditions.items()
                )
            )
        )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, URL and main `text`, in page order with whitespace collapsed.

    `templates` is the output of `find_templates`, computed from `pages` by default. A null, empty
    or boilerplate-only page yields an empty text, and a page whose URL has no host has no
    templates. Malformed markup is parsed on a best-effort basis. Duplicate rows are preserved, and
    other columns are ignored.
    """

    def extract_batch(*inputs: pa.Array) -> dict[str, pa.Array]:
        columns = (column.to_pylist() for column in inputs)
        return {"text": pa.array(map(_extract_page_text, *columns), pa.string())}

    if templates is None:
        templates = find_templates(pages, url_column, html_column)
    pages_with_host = pages.select(
        id_column, url_column, html_column, _extract_host(url_column)
    )
    pages_with_host = pages_with_host.toDF("id", "url", "html", "host")
    joined = skew_join(
        pages_with_host, templates, ["host"], ["id", "url"], shaped_like=pages_with_host
    )
    inputs = (
        sanitize_text("html"),
        F.col("templates"),
        F.col("in_articles"),
        F.col("widespread"),
    )
    extracted = with_arrow_columns(joined, extract_batch, "text string", *inputs)
    return extracted.select("id", "url", "text").toDF(id_column, url_column, "text")


def _extract_host(url_column: str) -> Column:
    return F.regexp_extract(F.lower(url_column), _HOST_PATTERN, 1)


def _find_content_runs(page: Page) -> tuple[list[int], bool]:
    """Return a mask of the page's content runs and whether its markup declares a content region."""
    boilerplate = [
        element for element in page.elements if element.purpose == "furniture"
    ]
    candidate_mask = page.without([True] * len(page.runs), boilerplate)
    for purpose in ("article", "main"):
        if regions := [
            e
            for e in page.elements
            if e.purpose == purpose and candidate_mask[e.end - 1]
        ]:
            return page.without(page.covered(regions), boilerplate), True
    menus = [e for e in page.elements if e.link_chars > 0.8 * e.chars and e.tag != "h1"]
    return page.without(candidate_mask, menus), False


def _hash_subtrees(page: Page, content_mask: list[int]) -> dict[int, bool]:
    """Map each subtree hash to whether the subtree contains any text selected by `content_mask`."""
    is_text = (
        bool(is_content and run.strip())
        for is_content, run in zip(content_mask, page.runs, strict=True)
    )
    prefix_sums = list(accumulate(is_text, initial=0))
    content_hashes = {
        e.digest: True
        for e in page.elements
        if prefix_sums[e.end] > prefix_sums[e.start]
    }
    return (
        dict.fromkeys([_WHOLE_PAGE_HASH, *(e.digest for e in page.elements)], False)
        | content_hashes
    )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _extract_page_text(
    markup: str,
    templates: Collection[int] | None,
    in_articles: Collection[int] | None,
    widespread: Collection[int] | None,
) -> str:
    page = Page(markup)
    content_mask, is_declared = _find_content_runs(page)
    if widespread_hashes := set(widespread or ()):
        content_mask = page.without(
            content_mask, (e for e in page.elements if e.digest in widespread_hashes)
        )
    template_hashes = set((in_articles if is_declared else templates) or ())
    full_text = page.text(content_mask)
    if not template_hashes:
        return full_text
    filtered_text = page.text(
        page.without(
            content_mask, (e for e in page.elements if e.digest in template_hashes)
        )
    )
    # If most of a declared article repeats but is not widespread, it has multiple versions: keep it.
    return (
        full_text
        if is_declared and 2 * len(filtered_text) < len(full_text)
        else filtered_text
    )
