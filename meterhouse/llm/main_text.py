"""Extract a page's main content using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised for links. The element with the largest sum of child
densities is the article's core, and the minimum density on the path from the core to the body is the threshold for
including other blocks. Text that the markup identifies as boilerplate counts as link text in these sums.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Page,
)
from meterhouse.llm.furniture import flag_boilerplate
from meterhouse.llm.texts import apply_arrow_udf, sanitize_text

# Minimum fraction of link text for a block to be classified as a link list.
_LINK_LIST_SHARE = 2 / 3

# A sibling with no class or below the threshold may be a footer, so it needs this fraction of the core's density sum.
_PART_SHARE = 1 / 5


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, entities decoded and whitespace collapsed.

    Null and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis,
    with no limit on size or nesting depth. This is a narrow transformation.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                DensityTree(Page(source)).main_text()
                for source in html_batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", apply_arrow_udf(lambda: extract_batch, "string", sanitize_text(html))
    )


class DensityTree:
    """A DOM tree annotated with ``density`` and ``density_sum``. Each metric is a list indexed by element."""

    def __init__(self, page: Page):
        self._page = page
        self._tags = page.tags
        self._parents = page.parents
        self._elements = elements = range(len(page.tags))
        direct_chars = [0] * len(elements)
        for element, text in page.texts:
            if element is not None:
                direct_chars[element] += len(" ".join(text.split()))

        self._chars = page.totals(direct_chars)
        self._titles = page.totals(tag == "h1" for tag in page.tags)
        self._text_blocks = page.totals(tag in TEXT_BLOCK_TAGS for tag in page.tags)
        is_link = [
            tag == "a" and "href" in attributes
            for tag, attributes in zip(page.tags, page.attributes)
        ]
        in_link = page.inherited(is_link)
        self._noise = is_boilerplate = flag_boilerplate(page, direct_chars)
        self._wanted = page.totals(
            direct_chars[n] * (not is_boilerplate[n]) for n in elements
        )
        self._prose = page.totals(
            direct_chars[n] * (not is_boilerplate[n] and not in_link[n])
            for n in elements
        )
        self._links = page.totals(
            is_link[n] and not is_boilerplate[n] for n in elements
        )

        # Exclude inline formatting tags; otherwise one emphasised word would halve its paragraph's density.
        is_counted = [page.tags[n] in BLOCK_TAGS or is_link[n] for n in elements]
        tag_counts = page.totals(is_counted)
        link_counts = page.totals(
            is_counted[n] and (in_link[n] or is_boilerplate[n]) for n in elements
        )
        self.density = [
            self._density(self._chars[n], self._prose[n], tag_counts[n], link_counts[n])
            for n in elements
        ]
        # Treat an element's direct text as an additional child.
        self.density_sum = [
            (
                0.0
                if is_boilerplate[n] or in_link[n]
                else self._density(direct_chars[n], direct_chars[n], 1, 0)
            )
            for n in elements
        ]
        for element in elements[1:]:
            self.density_sum[page.parents[element]] += self.density[element]

    def main_text(self) -> str:
        candidates = [element for element in self._elements if self._prose[element]]
        if not candidates:
            return ""
        path = [max(candidates, key=self.density_sum.__getitem__)]
        while path[-1]:
            path.append(self._parents[path[-1]])
        threshold = min(self.density[element] for element in path)

        # A paragraph or section may have the largest sum; use its container to include the title and short siblings.
        articles = [element for element in path if self._tags[element] == "article"]
        core = (
            articles[0]
            if articles
            else next(
                element for element in path if self._tags[element] in CONTAINER_TAGS
            )
        )
        ancestors = set(path[path.index(core) + 1 :])
        is_content = [False] * len(self._elements)
        for element in self._elements:
            in_article = is_content[self._parents[element]] or self._continues(
                element, core, ancestors, threshold
            )
            is_content[element] = element == core or (
                in_article and not self._noise[element] and not self._is_links(element)
            )
        return " ".join(
            "".join(
                text
                for parent, text in self._page.texts
                if parent is None or is_content[parent]
            ).split()
        )

    def _density(
        self, chars: int, prose_chars: int, tag_count: int, link_count: int
    ) -> float:
        """Compute composite text density, with add-one smoothing to avoid division by zero."""
        link_chars = chars - prose_chars + 1
        page_link_ratio = 1 - self._prose[0] / (self._chars[0] + 1)
        base = math.log(
            (chars + 1) / (prose_chars + 1) * link_chars
            + page_link_ratio * chars
            + math.e
        )
        return (
            chars
            / max(1, tag_count)
            * math.log(
                (chars + 1) / link_chars * (tag_count + 1) / (link_count + 1), base
            )
        )

    def _continues(
        self, element: int, core: int, ancestors: set[int], threshold: float
    ) -> bool:
        """Return whether an element outside the core belongs to the article, as a similar block or sibling text."""
        tag = self._tags[element]
        parent = self._parents[element]
        is_dense = self.density[element] >= threshold
        if element in ancestors or not self._prose[element]:
            return False
        is_sibling = parent == self._parents[core]
        is_title = (
            element < core
            and not self._titles[core]
            and (tag in HEADING_TAGS or (parent and self._titles[element]))
        )
        if is_sibling and (
            is_title
            or (
                tag in TEXT_BLOCK_TAGS
                and (is_dense or (parent and self._titles[parent]))
            )
        ):
            return True
        if self._look(element) != self._look(core):
            return False
        has_class = "class" in self._page.attributes[element]
        if has_class and is_dense:
            return True
        is_large = self.density_sum[element] >= _PART_SHARE * self.density_sum[core]
        return is_sibling and (
            tag == "section" or (is_large and (is_dense or has_class))
        )

    def _look(self, element: int) -> tuple:
        """Return the signature used to match article parts: tag, class, and whether the element has text blocks."""
        return (
            self._tags[element],
            self._page.attributes[element].get("class"),
            self._text_blocks[element] > 0,
        )

    def _is_links(self, element: int) -> bool:
        """Return whether a block is a link list (menu or teaser). A single linked heading, paragraph or cell is not."""
        tag = self._tags[element]
        content_chars = self._wanted[element]
        is_list = tag in BLOCK_TAGS and self._links[element] >= (
            1 if tag in ("div", "section") else 3 if tag == "p" else 2
        )
        return (
            is_list
            and not self._titles[element]
            and content_chars - self._prose[element] >= _LINK_LIST_SHARE * content_chars
        )
