"""Heuristics for detecting page boilerplate from markup and captions."""

import re

from slotwise.llm.dom import HEADING_TAGS, Element

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog fieldset footer form header label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
SIDEBAR_MARKERS = frozenset({"aside", "complementary", "sidebar"})
MENU_MARKERS = frozenset({"menu", "nav", "navbar", "navigation"})

# Headings of sections that follow an article, and captions of in-article ads.
POST_ARTICLE_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+|no|reader|user) )?comments?(?: \(\d+\))?:?|\d+ (?:responses?|repl(?:y|ies))(?: to .*)?"
    r"|(?:leave|add|post) a (?:comment|reply)|related (?:articles|posts|stories)|you (?:may|might) also like",
    re.IGNORECASE,
)
AD_CAPTION_PATTERN = re.compile(
    r"(?:advertisement|sponsored(?: content| links?)?):?", re.IGNORECASE
)

# Common phrases in copyright lines and cookie notices.
LEGAL_NOTICE_PATTERN = re.compile(
    r"^(?:©|copyright (?:©|\d{4}))|all rights reserved|(?:we|site) uses? cookies",
    re.IGNORECASE,
)

_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_STATE_LABEL_PATTERN = re.compile(r"(?:has|is|no|with|tag|category)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden=["']?true""",
    re.IGNORECASE,
)


def find_boilerplate_markers(
    element: Element, in_content: bool, in_code: bool
) -> set[str]:
    """Return the tag and attribute keywords, if any, that flag an element as boilerplate.

    An article's header is not flagged because it contains the title. Keywords inside code blocks are
    ignored because they are only used for syntax highlighting.
    """
    words = (
        _extract_label_words(element) if element.attributes and not in_code else set()
    )
    markers = (words & _BOILERPLATE_KEYWORDS) | ({element.tag} & _BOILERPLATE_TAGS)
    if in_content or words & {"article", "entry", "post"}:
        markers.discard("header")
    if element.attributes and _is_hidden(element.attributes):
        markers.add("hidden")
    return markers


def _extract_label_words(element: Element) -> set[str]:
    """Return the lowercase words in an element's class, id and role attributes.

    Heading ids are skipped because they are link anchors that repeat the heading text.
    """
    matches = _LABEL_ATTRIBUTE_PATTERN.findall(element.attributes)
    values = [
        value
        for name, value in matches
        if name.lower() != "id" or element.tag not in HEADING_TAGS
    ]
    labels = [label for value in values for label in value.strip("\"'").split()]
    label_text = " ".join(
        label for label in labels if not _STATE_LABEL_PATTERN.match(label)
    )
    return {word.lower() for word in re.findall("[A-Z]?[a-z0-9]+|[A-Z]+", label_text)}


def _is_hidden(attributes: str) -> bool:
    attribute_names = (
        re.sub(r"""=\s*(?:"[^"]*"|'[^']*'|\S*)""", " ", attributes).lower().split()
    )
    return "hidden" in attribute_names or bool(_HIDDEN_STYLE_PATTERN.search(attributes))
