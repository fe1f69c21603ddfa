"""Detect boilerplate from HTML markup: menus, notices, ads, forms and reader comments."""

import re
from collections import defaultdict

from meterhouse.llm.dom import CONTAINER_TAGS, HEADING_TAGS, Page

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer header menu nav".split())
_DISCUSSION_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _DISCUSSION_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies dialog footer header mainmenu mainnav masthead menu menubar modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related share sidebar sidenav social sponsor"
    " sponsored submenu subnav subscribe toolbar topbar topnav widget".split()
)

# Keywords that distinguish an article header (e.g. "entry-header") from the site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Names containing these words (e.g. "has-sidebar") describe the page rather than the element itself.
_QUALIFYING_WORDS = frozenset("category has no tag with without".split())
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Comment section headings in English, German, French and Spanish, and the block tags that contain the comments.
_THREAD_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|responses|replies|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    "|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_THREAD_BLOCKS = CONTAINER_TAGS | {"ol", "ul"}

# An untitled article or main element counts as main content only above this share of the non-boilerplate text.
_MIN_MAIN_CONTENT_SHARE = 1 / 5


def flag_boilerplate(page: Page, char_counts: list[int]) -> list[bool]:
    """Flag each element that is boilerplate or lies outside the page's article or main element, if it has one."""
    features = _MarkupFeatures(page, char_counts)
    comments = features.headed_threads() | features.comment_articles()
    boilerplate = page.inherited(
        i in comments or features.is_furniture(i) for i in range(len(page.tags))
    )
    content_chars = page.totals(
        chars * (not flagged) for chars, flagged in zip(char_counts, boilerplate)
    )
    for content_role in ("article", "main"):
        root_flags = [
            role == content_role
            and chars > (0 if n_titles else _MIN_MAIN_CONTENT_SHARE * content_chars[0])
            for role, chars, n_titles in zip(
                features.roles, content_chars, features.titles
            )
        ]
        if any(root_flags):
            return [
                bool(flagged or not inside)
                for flagged, inside in zip(boilerplate, page.inherited(root_flags))
            ]
    return boilerplate


class _MarkupFeatures:
    """Markup features stored as lists indexed by element. ``roles`` holds the tag or an equivalent ARIA role."""

    def __init__(self, page: Page, char_counts: list[int]):
        self._page, tags = page, page.tags
        aria_roles = (attributes.get("role") for attributes in page.attributes)
        self.roles = roles = [
            role if role in ("article", "main") else tag
            for tag, role in zip(tags, aria_roles)
        ]
        self._chars = page.totals(char_counts)
        self.titles, self._paragraphs, self._mains, self._articles = (
            page.totals(role == name for role in roles)
            for name in ("h1", "p", "main", "article")
        )
        self._headings = page.totals(tag in HEADING_TAGS for tag in tags)
        self._in_article = page.inherited(role in ("article", "main") for role in roles)
        self._in_code = page.inherited(tag in ("pre", "code") for tag in tags)
        self._paragraph_parents = {
            parent for tag, parent in zip(tags, page.parents) if tag == "p"
        }

    def is_furniture(self, element: int) -> bool:
        tag = self._page.tags[element]
        attributes = self._page.attributes[element]
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return True
        n_titles = self.titles[element]
        n_articles = self._articles[element]
        n_paragraphs = self._paragraphs[element]
        if self._mains[element] or (
            n_titles and (n_articles or self._in_article[element])
        ):
            return False
        words = (
            set()
            if self._in_code[element] or tag in HEADING_TAGS
            else _extract_attribute_words(attributes)
        )
        if (
            tag == "header" or words & _BOILERPLATE_WORDS == {"header"}
        ) and self._heads_article(element, words):
            return False
        if tag in _BOILERPLATE_TAGS:
            # A menu with a missing end tag appears to contain the rest of the page.
            return not (n_titles and n_paragraphs and element in self._page.unclosed)
        if words & _DISCUSSION_WORDS:
            return not n_titles
        # Some layouts wrap the whole page in a form, or in a container named after the sidebar it makes room for.
        text_share = self._chars[element] / max(1, self._chars[0])
        wraps_page = (
            text_share > 0.5
            if n_titles or n_articles
            else text_share > 0.9 and n_paragraphs > 1
        )
        return (tag == "form" or bool(words & _BOILERPLATE_WORDS)) and not wraps_page

    def _heads_article(self, header: int, words: set[str]) -> bool:
        """Check if a header is in an article, has an article keyword, or holds its sibling paragraphs' only title."""
        parent = self._page.parents[header]
        is_sole_title = (
            parent
            and parent in self._paragraph_parents
            and self.titles[header] == self.titles[parent] > 0
        )
        return bool(
            self._headings[header]
            and (self._in_article[header] or words & _ARTICLE_WORDS or is_sole_title)
        )

    def headed_threads(self) -> set[int]:
        """Find headings like "3 comments" and the blocks after them, ignoring section headings above paragraphs."""
        page, heading_text = self._page, defaultdict(str)
        for element, text in page.texts:
            if element is not None and page.tags[element] in HEADING_TAGS:
                heading_text[element] += text
        headings = {
            element
            for element, text in heading_text.items()
            if _THREAD_HEADING.fullmatch(" ".join(text.split()))
        }
        thread_elements, heading_by_parent = set(), {}
        for element in range(min(headings, default=len(page.tags)), len(page.tags)):
            parent = page.parents[element]
            if element in headings and not self.titles[element]:
                heading_by_parent[parent] = element
            elif page.tags[element] not in _THREAD_BLOCKS or self.titles[element]:
                heading_by_parent.pop(parent, None)
            elif parent in heading_by_parent:
                thread_elements |= {heading_by_parent[parent], element}
        return thread_elements

    def comment_articles(self) -> set[int]:
        """Find untitled articles nested in or following an article that has a title and its own paragraphs."""
        nearest_article = [0] * len(self.roles)
        content_articles = set()
        for element, (role, parent) in enumerate(zip(self.roles, self._page.parents)):
            nearest_article[element] = (
                element if role == "article" else nearest_article[parent]
            )
            if (
                role == "p"
                and nearest_article[element]
                and self.titles[nearest_article[element]]
            ):
                content_articles.add(nearest_article[element])
        first_article = min(content_articles, default=len(self.roles))
        return {
            article
            for article in set(nearest_article)
            if article > first_article and not self.titles[article]
        }


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    """Tokenize the classes, ids, roles and single-word ARIA labels that describe the element itself."""
    names = " ".join(
        attributes.get(attr, "") for attr in ("class", "id", "role")
    ).split()
    if attributes.get("aria-label", "").isalpha():
        names.append(attributes["aria-label"])
    word_sets = ({word.lower() for word in _NAME_WORDS.findall(name)} for name in names)
    return {
        word for words in word_sets if not words & _QUALIFYING_WORDS for word in words
    }
