"""Non-recursive HTML parser that builds an element tree and a list of text nodes, tolerating unclosed tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

# HTML tag categories: void elements, non-rendered content, headings, text blocks and block containers.
# All other tags are inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table tbody tfoot th"
    " thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section td".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS

# Start tag -> (open tags it implicitly closes, boundary tags that limit the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{9,})")


class Page(HTMLParser):
    """A parsed HTML page. Elements are indexed in document order (body is 0), so parents precede their children.

    ``texts`` holds (element, decoded text) pairs, with ``(None, " ")`` marking each block boundary or line break.
    ``unclosed`` holds the elements that were still open at the end of the input.
    """

    def __init__(self, html: str):
        super().__init__()
        self.tags = ["body"]
        self.attributes = [{}]
        self.parents = [0]
        self.texts: list[tuple[int | None, str]] = []
        self._stack = [0]
        self._open = defaultdict(list)
        self._unseen = 0
        html = _LONG_CHAR_REFERENCE.sub(
            lambda match: "&#0" + match[1].lstrip("0")[:8], html
        )
        # Browsers treat "<![" as the start of a comment, whereas HTMLParser would require an SGML keyword.
        self.feed(html.replace("<![", "<! ["))
        # Flush leftover input only if it is plain text; otherwise it is a truncated tag or comment.
        if not self.rawdata.startswith("<"):
            self.close()
        self.unclosed = frozenset(self._stack)

    def totals(self, values: Iterable[int]) -> list[int]:
        """Sum the per-element values over each element's subtree, including the element itself."""
        totals = list(values)
        for element in range(len(totals) - 1, 0, -1):
            totals[self.parents[element]] += totals[element]
        return totals

    def inherited(self, element_flags: Iterable[bool]) -> list[bool]:
        """Return whether each element or any of its ancestors is flagged."""
        flags = list(element_flags)
        for element, parent in enumerate(self.parents):
            flags[element] = flags[element] or flags[parent]
        return flags

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._break()
        if tag in BLOCK_TAGS and not self._unseen:
            self._end(("p",), ("button", "td", "th"))
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag not in VOID_TAGS:
            element = len(self.tags)
            self.tags.append(tag)
            self.attributes.append({name: value or "" for name, value in attrs})
            self.parents.append(self._stack[-1])
            self._stack.append(element)
            self._open[tag].append(element)
            self._unseen += tag in NON_CONTENT_TAGS

    def handle_endtag(self, tag: str) -> None:
        self._end(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            () if tag in ("table", "tbody", "tr") else ("table",),
        )
        if tag in BLOCK_TAGS:
            self._break()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self.texts.append((self._stack[-1], data))

    def _break(self) -> None:
        if not self._unseen:
            self.texts.append((None, " "))

    def _end(self, tags, boundary_tags) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is open inside it."""
        element = self._innermost(tags)
        if element and element > self._innermost(boundary_tags):
            while self._stack[-1] >= element:
                tag = self.tags[self._stack.pop()]
                self._open[tag].pop()
                self._unseen -= tag in NON_CONTENT_TAGS

    def _innermost(self, tags) -> int:
        return max((self._open[tag][-1] for tag in tags if self._open[tag]), default=0)
