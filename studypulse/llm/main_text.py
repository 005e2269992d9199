"""Extract the main text of web pages using per-host consensus on the content's DOM path.

Each page scores its containers and votes for the tag and class path of the highest-scoring one.
Spark aggregates the votes by host. A second pass extracts text using the host's consensus paths, so
a page with a short article and a long comment thread is handled like the host's other pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.corpus import read_table, skew_aware_join, stored, sanitise_text
from studypulse.llm.html_outline import HEADINGS, Block, Element, Outline
from studypulse.llm.workers import map_batches
from studypulse.operators.ranking import top_per_group

# A host may have several templates. A path qualifies with at least _MIN_SHARE of the top path's votes.
_MAX_PATHS_PER_HOST = 8
_MIN_VOTES = 2
_MIN_SHARE = 0.1

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
)
# Tags that structure text within an article and are not candidate article containers.
_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure header hgroup li ol p pre table tbody tfoot thead tr ul".split()
)
_MENU_LINK_DENSITY = 0.7
# Boost the score of the container holding the first sufficiently long paragraph after the headline.
_OPENING_CHARS = 60
_OPENING_WEIGHT = 3


class Page:
    """A parsed HTML page with boilerplate removed and a content score for each container."""

    def __init__(self, html: str | None):
        outline = Outline(html or "")
        boilerplate = _find_boilerplate(outline)
        self._elements = [
            element for element in outline.elements if element not in boilerplate
        ]
        self._blocks = [
            block for block in outline.blocks if block.element not in boilerplate
        ]
        self._scores = _score_containers(self._elements, self._blocks)

    def best_path(self) -> list[str] | None:
        """Return the DOM path from the body to the best container, or None if there is no content."""
        element, steps = self._best_container(), []
        while element is not None:
            steps.append(element.step)
            element = element.parent
        return steps[::-1] or None

    def text(self, paths: Sequence[Sequence[str]] = ()) -> str:
        """Return the article text at the first path with content, falling back to the page's best container."""
        container = (
            next(filter(None, map(self._container_at, paths)), None)
            or self._best_container()
        )
        if container is None:
            return ""
        # An article split by ads continues in sibling elements of the same class.
        include_siblings = container.tag == "section" or (
            container.tag == "div" and container.step != "div"
        )
        included = {container}
        for element in self._elements:
            is_continuation = (
                include_siblings
                and element.parent is container.parent
                and element.step == container.step
            )
            if is_continuation or element.parent in included:
                included.add(element)
        selected = [
            i for i, block in enumerate(self._blocks) if block.element in included
        ]
        headlines = [
            i
            for i, block in enumerate(self._blocks[: selected[-1] + 1])
            if block.element.tag == "h1"
        ]
        if headlines and headlines[-1] < selected[0]:
            selected.insert(0, headlines[-1])
        return "\n\n".join(self._blocks[i].text for i in selected)

    def _best_of(self, elements: list[Element]) -> Element | None:
        """Return the first element with the highest nonzero score, or None if there is none."""
        return max(
            filter(self._scores.get, elements), key=self._scores.get, default=None
        )

    def _best_container(self) -> Element | None:
        best = ancestor = self._best_of(self._elements)
        while ancestor is not None and ancestor.tag != "article":
            ancestor = ancestor.parent
        return ancestor or best

    def _container_at(self, path: Sequence[str]) -> Element | None:
        steps_matched: dict[Element | None, int] = {None: 0}
        for element in self._elements:
            matched = steps_matched.get(element.parent, len(path))
            if matched < len(path) and element.step == path[matched]:
                steps_matched[element] = matched + 1
        return self._best_of(
            [
                element
                for element, matched in steps_matched.items()
                if matched == len(path)
            ]
        )


def _score_containers(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Score containers by non-link text length, halving the contribution at each enclosing container."""
    after_headline = dropwhile(lambda block: block.element.tag != "h1", blocks)
    paragraphs = (
        block for block in after_headline if block.element.tag not in HEADINGS
    )
    opening = next(
        (block.element for block in paragraphs if len(block.text) >= _OPENING_CHARS),
        None,
    )
    content_chars = Counter()
    n_blocks = Counter()
    scores = {}
    for block in blocks:
        content_chars[block.element] += len(block.text) - block.link_chars
        n_blocks[block.element] += 1
    with_own_text = set(n_blocks)
    for element in reversed(elements):
        wraps_paragraph = (
            element.step == "div"
            and n_blocks[element] == 1
            and element not in with_own_text
        )
        is_container = element.tag not in _TEXT_TAGS and not wraps_paragraph
        if is_container:
            scores[element] = content_chars[element] * (
                _OPENING_WEIGHT if element is opening else 1
            )
        elif element is opening:
            opening = element.parent
        content_chars[element.parent] += (
            content_chars[element] / 2 if is_container else content_chars[element]
        )
        n_blocks[element.parent] += n_blocks[element]
    return scores


def _find_boilerplate(outline: Outline) -> set[Element]:
    """Return boilerplate (menus, sidebars, etc.) and its descendants, except suspects wrapping the main content."""
    chars = Counter()
    link_chars = Counter()
    content_chars = Counter()
    for block in outline.blocks:
        chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
        content_chars[block.element] += (
            0 if block.element.tag in HEADINGS else len(block.text) - block.link_chars
        )
    main_elements = {
        element for element in outline.elements if element.tag in ("h1", "main")
    }
    for element in reversed(outline.elements[1:]):
        if not element.is_furniture:
            for counter in (chars, link_chars, content_chars):
                counter[element.parent] += counter[element]
            if element in main_elements:
                main_elements.add(element.parent)
    boilerplate = set()
    for element in outline.elements[1:]:
        is_wrapper = (
            element in main_elements
            and 2 * content_chars[element] > content_chars[outline.elements[0]]
        )
        is_menu = (
            element.tag in ("div", "ol", "ul")
            and link_chars[element] > _MENU_LINK_DENSITY * chars[element]
        )
        is_likely_boilerplate = (element.is_suspect and not is_wrapper) or (
            is_menu and element not in main_elements
        )
        if (
            element.is_furniture
            or is_likely_boilerplate
            or element.parent in boilerplate
        ):
            boilerplate.add(element)
    return boilerplate


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    host = F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))
    return pages.select(
        F.col("page_id").cast("long"),
        url,
        sanitise_text("html").alias("html"),
        host.alias("host"),
    )


def find_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with a consensus and its ``paths``, sorted by descending votes, then alphabetically."""

    def compute_votes(batch: pa.RecordBatch) -> dict:
        paths = [Page(html).best_path() for html in batch["html"].to_pylist()]
        return {"host": batch["host"], "path": pa.array(paths, pa.list_(pa.string()))}

    host_pages = (
        _with_hosts(pages).filter(F.col("host").isNotNull()).select("host", "html")
    )
    votes = map_batches(
        host_pages, compute_votes, "host string, path array<string>"
    ).filter(F.col("path").isNotNull())
    vote_counts = (
        votes.groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
        .filter(F.col("votes") >= _MIN_VOTES)
    )
    top_paths = top_per_group(
        vote_counts, ["host"], [F.desc("votes"), "path"], _MAX_PATHS_PER_HOST
    )
    ranked = top_paths.groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("place", "votes", "path"))).alias("top")
    )
    consensus = F.filter(
        "top", lambda entry: entry["votes"] >= _MIN_SHARE * F.col("top")[0]["votes"]
    )
    return ranked.select("host", consensus["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` per row, with article blocks in order and separated by blank lines.

    Pass ``host_paths`` to reuse the ``find_consensus_paths`` output of an earlier crawl. A page falls back
    to its own best container if its URL is null, its host has no consensus, or no consensus path matches.
    Ties go to the first container. Null HTML and pages without an article produce an empty string.

    Rows with null or duplicate ids still vote and appear in the output. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        rows = zip(batch["html"].to_pylist(), batch["paths"].to_pylist(), strict=True)
        texts = pa.array(
            [Page(html).text(paths or ()) for html, paths in rows], pa.string()
        )
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    if host_paths is None:
        host_paths = stored(find_consensus_paths(pages), "paths")
    pages_with_paths = skew_aware_join(
        _with_hosts(pages), host_paths, "host", "page_id", "left"
    )
    texts = map_batches(
        pages_with_paths, extract_batch, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
