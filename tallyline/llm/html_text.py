"""Extract the main text of a page using tag path ratios (Wu, Li, Hu and Wu, CIKM 2013).

Body text shares a few root-to-leaf tag paths whose nodes are long and well punctuated, while boilerplate sits in
short nodes on other paths. Length and punctuation are therefore summed per path and fused into a score. Scores
are smoothed across neighbouring paths, so that a heading inherits the score of its paragraphs. Paths that reach a
given fraction of the top score are kept as content. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import read_corpus
from tallyline.workers import distribute_library

CONTENT_THRESHOLD = 0.2

# Multipliers for a score that propagates out of a container, and for one outside the page's <article> or <main>.
_CONTAINER_DECAY = 0.1
_OUTSIDE_ARTICLE_WEIGHT = 0.01

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article body center div form html main td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li menu nav ol p pre section summary table tbody tfoot th thead tr ul".split()
)
_NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object script select style "
    "svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"br"},
}
# Words in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sidebar social sponsor sponsored subscribe".split()
)
_MODIFIER_WORDS = {"has", "no", "with", "without"}

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class TagPath:
    """The elements that share a path of tags and class names, with aggregate statistics for their direct text."""

    parent: TagPath | None
    tag: str
    block: TagPath | None = None
    excluded_by: str = ""
    in_link: bool = False
    in_main: bool = False
    in_article: bool = False
    children: dict[tuple, TagPath] = field(default_factory=dict)
    elements: int = 0
    nodes: int = 0
    length: int = 0
    marks: int = 0

    def extended(self, tag: str, is_furniture: bool) -> TagPath:
        # Some sites wrap the whole page in a form, or in a div that is named after its sidebar.
        resets_exclusion = (self.excluded_by, tag) in {
            ("form", "article"),
            ("form", "main"),
            ("div", "main"),
        }
        path = TagPath(
            self,
            tag,
            excluded_by=("" if resets_exclusion else self.excluded_by)
            or (tag if is_furniture else ""),
            in_link=self.in_link or tag == "a",
            in_main=self.in_main or tag in ("article", "main"),
            in_article=self.in_article or tag == "article",
        )
        path.block = path if tag in _BLOCK_TAGS else self.block
        return path

    def fused_score(self) -> float:
        """Combine the path's text length and punctuation count, using the total and per-node average of each."""
        punctuation_count = self.marks + 1
        return math.sqrt(
            self.length
            * (self.length / self.nodes)
            * punctuation_count
            * (punctuation_count / self.nodes)
        )


class _PageParser(HTMLParser):
    """Parse a page into tag paths (parents first) and text blocks (in document order)."""

    def __init__(self, html: str):
        super().__init__()
        self._path = TagPath(None, "")
        self._path.block = self._path
        self._open: Counter[str] = Counter()
        self._pieces: list[str] | None = None
        self.paths = [self._path]
        self.blocks: list[tuple[TagPath, list[str]]] = []
        # HTMLParser fails on some marked sections and on very long numeric character references.
        # Handle both as a browser would.
        self.feed(
            re.sub("&#[0-9]{99,};?", "\N{REPLACEMENT CHARACTER}", html).replace(
                "<![", "<! ["
            )
        )
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._pieces = None
            while tag in _IMPLICITLY_CLOSED_BY.get(self._path.block.tag, ()):
                self._leave(self._path.block.tag)
        if tag in _VOID_TAGS:
            return
        segment = _build_path_segment(tag, dict(attrs))
        if segment not in self._path.children:
            self.paths.append(self._path.extended(tag, is_furniture=segment[-1]))
            self._path.children[segment] = self.paths[-1]
        self._path = self._path.children[segment]
        self._path.elements += 1
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._pieces = None
        elif tag not in _NON_CONTENT_TAGS and self._path.tag in _BLOCK_TAGS:
            return
        if self._open[tag]:
            self._leave(tag)

    def _leave(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._path = self._path.tag, self._path.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        path = self._path
        if path.excluded_by:
            return
        if self._pieces is None:
            self._pieces = []
            self.blocks.append((path.block, self._pieces))
        self._pieces.append(data)
        if length := len(data.strip()):
            path.nodes += 1
            path.length += length
            path.marks += len(_PUNCTUATION.findall(data))


def _build_path_segment(
    tag: str, attributes: dict[str, str | None]
) -> tuple[str, str, bool]:
    """Return an element's tag, its class, id and role names, and whether the markup identifies it as non-content."""
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    is_boilerplate = tag not in ("html", "body", "main") and _has_boilerplate_name(
        names
    )
    return tag, names, bool(tag in _NON_CONTENT_TAGS or is_hidden or is_boilerplate)


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str) -> bool:
    word_sets = [
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names.split()
    ]
    return any(
        words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS
        for words in word_sets
    )


def _compute_prose_weights(leaves: list[TagPath]) -> dict[TagPath, float]:
    """Return a weight per block path, penalizing link lists and text outside the page's <article> or <main>."""
    text_length = Counter()
    link_length = Counter()
    link_count = Counter()
    for path in leaves:
        text_length[path.block] += path.length
        if path.in_link:
            link_length[path.block] += path.length
            link_count[path.block] += path.nodes
    outside_weight = (
        _OUTSIDE_ARTICLE_WEIGHT if any(path.in_main for path in leaves) else 1
    )
    return {
        block: (
            1 - link_length[block] / text_length[block] if link_count[block] > 1 else 1
        )
        * (1 if block.in_main else outside_weight)
        for block in text_length
    }


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Sum the scores within each container or article, decaying the total as it propagates out of each container.

    When several containers share a path, text directly inside one does not inherit the score of another's paragraphs.
    """

    def get_context_path(block: TagPath) -> TagPath:
        return (
            block.parent
            if block.tag in _CONTAINER_TAGS and block.elements > 1
            else block
        )

    smoothed = dict.fromkeys(paths, 0.0) | scores
    for path in reversed(paths[1:]):
        if path.tag in _CONTAINER_TAGS and not path.parent.in_article:
            smoothed[path.parent] = max(
                smoothed[path.parent], _CONTAINER_DECAY * smoothed[path]
            )
        else:
            smoothed[path.parent] += smoothed[path]
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return {
        path: max(score, smoothed[get_context_path(path.block)])
        for path, score in scores.items()
    }


def main_text(html: str | None, threshold: float = CONTENT_THRESHOLD) -> str:
    """Return the content blocks, one per line, with character references decoded and whitespace collapsed.

    A path is content if its smoothed score is at least ``threshold`` times the page's top score; tied paths are
    treated alike. A block is kept or dropped as a whole, including its links and emphasis. Malformed markup is
    parsed on a best-effort basis.
    """
    page = _PageParser(html or "")
    leaves = [path for path in page.paths if path.nodes]
    weights = _compute_prose_weights(leaves)
    smoothed = _smooth_scores(
        page.paths, {path: weights[path.block] * path.fused_score() for path in leaves}
    )
    scores = {path: weights[path.block] * smoothed[path] for path in leaves}
    min_score = threshold * max(scores.values(), default=0)
    content_blocks = {
        path.block for path, score in scores.items() if score >= min_score and score > 0
    }
    lines = (
        " ".join("".join(fragments).split())
        for block, fragments in page.blocks
        if block in content_blocks
    )
    return "\n".join(filter(None, lines))


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` and its length in code points, ``n_chars``.

    Existing columns with those names are overwritten. Every row is returned, including duplicates. A null or empty
    page, or one without content, produces an empty text.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), threshold) for html in html_batch], pa.string()
        )

    distribute_library(pages.sparkSession)
    extracted = pages.withColumn(
        "text", F.arrow_udf(extract_batch, "string")(F.make_valid_utf8("html"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint")).drop("html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page, without menus, ads, comments or markup."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )
