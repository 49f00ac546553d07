"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Each element's density is its characters per tag, penalised for links. The element with the highest sum of
child densities contains the article. The minimum density on the path from that element to the body is the
threshold for any additional content region. Navigation, ads and comments are detected by markup, caption or
structure and excluded from the counts, because a long comment is as dense as an article.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.corpus import sanitize_text
from slotwise.llm.dom import HEADING_TAGS, INLINE_TAGS, Document, Element, parse_html
from slotwise.llm.furniture import (
    AD_CAPTION_PATTERN,
    POST_ARTICLE_HEADING_PATTERN,
    MENU_MARKERS,
    LEGAL_NOTICE_PATTERN,
    SIDEBAR_MARKERS,
    find_boilerplate_markers,
)

# Text flow tags. These are never selected as the article container; the enclosing element is used instead.
_FLOW_TAGS = (
    INLINE_TAGS
    | HEADING_TAGS
    | frozenset(
        "blockquote dd dl dt figure li ol p pre table tbody thead tr ul".split()
    )
)

# Density sum multiplier. Applied once inside <main>, again inside <article>, and, when selecting the
# best subtree, once more for the parent of a headline.
_LANDMARK_FACTOR = 4.0

# Link density above which a list or container is treated as a menu, regardless of its position.
_MENU_LINK_DENSITY = 0.7

# Upper bound on the length of a site name and tagline.
_MASTHEAD_CHARS = 200

# Maximum length of a copyright line, cookie notice or sidebar description.
_NOTICE_CHARS = 400

# Maximum length of a caption or comment byline (author and date).
_CAPTION_CHARS = 60


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each input row.

    The text is empty for null or empty HTML and for pages without an article. Malformed markup is repaired,
    and there is no limit on page length or depth. Ids, duplicate rows and other columns do not affect extraction.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py()) for page in html),
            pa.string(),
            size=len(html),
        )

    return pages.select("page_id", "url", extract(sanitize_text("html")).alias("text"))


def extract_article_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line and separated by blank lines."""
    page = _Page(parse_html(html))
    return "\n\n".join(
        block for region in page.regions() for block in page.blocks(region) if block
    )


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_density: float
) -> float:
    """Return characters per tag, scaled by a logarithmic factor that approaches 0 as link density increases."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    non_link_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_density * chars + math.e
    )
    return (
        chars / tags * math.log(max(chars / link_chars * tags / max(links, 1), 1), base)
    )


class _Node:
    """An element and its text statistics. Counts cover its subtree, excluding boilerplate."""

    def __init__(self, element: Element, parent: "_Node | None", title: str):
        self.element = element
        self.tag = element.tag
        self.parent = parent
        self.children: list[_Node] = []
        self.article = self if self.tag == "article" else parent and parent.article
        self.in_main = self.tag == "main" or bool(parent and parent.in_main)
        self.is_link = self.tag == "a" and "href" in element.attributes.lower()
        self.in_link = self.is_link or bool(parent and parent.in_link)
        self.in_code = bool(
            parent and (parent.in_code or parent.tag in ("code", "pre"))
        )
        self.marks = find_boilerplate_markers(
            element, bool(self.article) or self.in_main, self.in_code
        )
        self.is_furniture = bool(self.marks)
        self.in_furniture = self.is_furniture or bool(parent and parent.in_furniture)
        self.own_chars = sum(
            len(part.strip()) for part in element.content if isinstance(part, str)
        )
        self.chars, self.link_chars = self.own_chars, self.own_chars * self.in_link
        self.tags = self.links = self.paragraphs = 0
        self.repeats_title = (
            self.tag in HEADING_TAGS
            and 2 * self.own_chars > len(title)
            and self.own_text in title
        )
        self.is_headline = self.tag == "h1" or self.repeats_title
        self.has_headline, self.has_main = self.is_headline, self.tag == "main"
        self.has_sidebar = self.has_menu = False
        self.opener: _Node | None = None
        self.density = self.density_sum = 0.0

    def add(self, child: "_Node") -> None:
        self.children.append(child)
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.tags += child.tags + 1
        self.links += child.links + child.is_link
        self.paragraphs += child.tag == "p"
        self.has_headline |= child.has_headline
        self.has_main |= child.has_main

    @property
    def own_text(self) -> str:
        return " ".join(
            " ".join(
                part for part in self.element.content if isinstance(part, str)
            ).split()
        )

    @property
    def score(self) -> float:
        return self.density_sum * _LANDMARK_FACTOR ** (
            self.in_main + bool(self.article)
        )

    @property
    def is_titled(self) -> bool:
        return self.parent is not None and any(
            child.is_headline for child in self.children
        )

    @property
    def is_running_text(self) -> bool:
        """Whether most text is in paragraphs, rather than the per-item containers used by comments and teasers."""
        return (
            2
            * sum(child.chars for child in self.children if child.tag not in _FLOW_TAGS)
            < self.chars
        )

    @property
    def is_menu(self) -> bool:
        is_prose = (
            self.tag in ("p", "body") or self.tag in INLINE_TAGS or self.has_headline
        )
        return (
            not is_prose
            and self.links >= (1 if self.tag == "div" else 2)
            and self.is_mostly_links
        )

    @property
    def is_side_box(self) -> bool:
        """Whether this is a menu with a short site description."""
        return (
            self.has_menu
            and not self.has_headline
            and self.chars - self.link_chars <= _NOTICE_CHARS
        )

    @property
    def is_mostly_links(self) -> bool:
        return self.link_chars > _MENU_LINK_DENSITY * self.chars

    @property
    def caption(self) -> str:
        """The leading text if it is short, in its own element and followed by more text; otherwise empty."""
        first_text_node = self.opener
        if first_text_node in (None, self) or first_text_node.own_chars > min(
            _CAPTION_CHARS, self.chars - 1
        ):
            return ""
        return first_text_node.own_text

    @property
    def is_notice(self) -> bool:
        return 0 < self.chars <= _NOTICE_CHARS and bool(
            LEGAL_NOTICE_PATTERN.search(self.opener.own_text)
        )

    @property
    def is_one_line(self) -> bool:
        return all(
            node.tag in INLINE_TAGS
            for child in self.children
            for node in child.subtree()
        )

    @property
    def is_loose_line(self) -> bool:
        """Whether this is a single notice-length line (bare text or a paragraph) with no sibling paragraphs."""
        return (
            self.is_one_line
            and self.chars <= _NOTICE_CHARS
            and self.parent.paragraphs <= (self.tag == "p")
        )

    @property
    def is_post(self) -> bool:
        """Whether this contains a byline followed by a text block. Article sections start with a heading instead."""
        is_container = self.tag in ("div", "li") and any(
            child.tag not in INLINE_TAGS for child in self.children
        )
        return (
            is_container
            and bool(self.caption)
            and not {self.opener.tag, self.opener.parent.tag} & (HEADING_TAGS | {"p"})
        )

    @property
    def is_thread(self) -> bool:
        items = [
            child
            for child in self.children
            if child.chars and child.tag not in HEADING_TAGS
        ]
        return (
            len(items) > 1
            and not self.own_chars
            and all(item.is_post for item in items)
        )

    @property
    def is_row_of_boxes(self) -> bool:
        """Whether this holds only three or more cards: containers that, unlike sections, have no leading heading."""
        items = [child for child in self.children if child.chars]
        are_cards = (
            item.tag in ("article", "div") and item.opener.tag not in HEADING_TAGS
            for item in items
        )
        return len(items) > 2 and not self.own_chars and all(are_cards)

    def subtree(self) -> Iterator["_Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def path_to_body(self) -> list["_Node"]:
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


class _ContentOutline:
    """The distribution of text not flagged as boilerplate, used to classify elements with ambiguous markup."""

    def __init__(self, nodes: list[_Node]):
        self._chars_by_article: Counter[_Node | None] = Counter()
        paragraph_chars: Counter[_Node] = Counter()
        long_paragraphs: Counter[_Node] = Counter()
        content_nodes = [
            node for node in nodes if not node.in_furniture and not node.in_link
        ]
        for node in content_nodes:
            self._chars_by_article[node.article] += node.own_chars
            if node.tag == "p":
                paragraph_chars[node.parent] += node.own_chars
                long_paragraphs[node.parent] += node.own_chars > _CAPTION_CHARS
        self._chars = self._chars_by_article.total()

        # _story holds each element with both a headline and paragraph text, plus its descendants.
        # A headline that does not match the title may be the site name, so it needs more text than a tagline.
        self._story = {
            node.parent
            for node in content_nodes
            if node.is_headline
            and paragraph_chars[node.parent]
            > (_CAPTION_CHARS if node.repeats_title else _MASTHEAD_CHARS)
        }
        self._is_more_than_lead = any(long_paragraphs[node] > 1 for node in self._story)
        for node in nodes:
            if node.parent in self._story:
                self._story.add(node)

    def is_wrapper(self, node: _Node) -> bool:
        """Whether a marked element holds the whole article, like a page-wide form or a layout named after its sidebar.

        It must outweigh the unmarked text and show two of three signs: a headline, a page's layout, and length.
        """
        non_link_chars = node.chars - node.link_chars
        is_layout = (node.marks == {"sidebar"} and node.has_sidebar) or (
            node.marks == {"form"} and node.has_menu
        )
        signal_count = (
            node.has_headline + is_layout + (non_link_chars > _MASTHEAD_CHARS)
        )
        return node.has_main or (non_link_chars > self._chars and signal_count >= 2)

    def is_addition(self, node: _Node) -> bool:
        """Return whether an unflagged element holds comments, teasers, a notice or an ad.

        The check uses the element's position, structure and text.
        """
        if (
            node.has_headline
            or node.has_main
            or (node.tag in _FLOW_TAGS and node.tag not in ("ol", "ul"))
        ):
            return False
        parent_article = node.parent.article
        if (
            node.tag == "article"
            and parent_article
            and self._chars_by_article[parent_article] > _MASTHEAD_CHARS
        ):
            return True
        outside_story = bool(self._story) and node not in self._story
        if outside_story and (
            node.is_thread
            or node.is_notice
            or (self._is_more_than_lead and node.is_row_of_boxes)
        ):
            return True
        if POST_ARTICLE_HEADING_PATTERN.fullmatch(caption := node.caption):
            return node.opener.tag in HEADING_TAGS
        return (
            bool(AD_CAPTION_PATTERN.fullmatch(caption)) and 2 * node.chars < self._chars
        )


class _Page:
    def __init__(self, document: Document):
        self.nodes: list[_Node] = []
        for element in document.elements:
            parent = None if element.parent is None else self.nodes[element.parent]
            self.nodes.append(_Node(element, parent, document.title))
        self.body = self.nodes[0]
        self._count()
        self._measure()

    def regions(self) -> list[_Node]:
        """Return the article's disjoint subtrees in document order, excluding content before the headline."""
        best = max(
            self.body.subtree(),
            key=lambda node: node.score * _LANDMARK_FACTOR**node.is_titled,
        )
        if best.chars == best.link_chars:
            return []
        best = best.article or next(
            node for node in best.path_to_body() if node.tag not in _FLOW_TAGS
        )
        path = best.path_to_body()
        threshold = min(node.density for node in path)
        path_nodes = set(path)
        paragraph_chars = sum(node.chars for node in best.subtree() if node.tag == "p")

        selected = {best, *_find_article_siblings(best)}
        for branch in (
            child
            for ancestor in path[1:]
            for child in ancestor.children
            if child not in path_nodes
        ):
            if branch.density >= threshold and not (best.article and best.has_headline):
                for region in _find_text_regions(branch, threshold):
                    is_standalone_notice = (
                        region.is_loose_line and region.chars < paragraph_chars
                    )
                    if not is_standalone_notice and bool(region.article) == bool(
                        best.article
                    ):
                        selected.add(region)
        selected |= _find_subheadings(selected - {best})

        regions, headline, article_started = [], [], False
        for node in self.body.subtree():
            if node in selected:
                regions.append(node)
                article_started |= bool(headline) or node.has_headline or node is best
            elif (
                node.is_headline
                and not article_started
                and node not in path_nodes
                and not node.link_chars
            ):
                is_site_name = (
                    node.parent not in path_nodes and node.parent.is_mostly_links
                )
                if not is_site_name:
                    regions, headline = [], [node]
        from_headline = list(
            dropwhile(
                lambda region: not region.has_headline and region is not best, regions
            )
        )
        return (
            from_headline
            if any(region.has_headline for region in regions)
            else headline + regions
        )

    def blocks(self, region: _Node) -> Iterator[str]:
        """Yield each block's text with whitespace collapsed. ``None`` on the stack marks a block boundary."""
        fragments: list[str] = []
        stack = [None, *reversed(region.element.content)]
        while stack:
            part = stack.pop()
            if part is None:
                yield " ".join("".join(fragments).split())
                fragments = []
            elif isinstance(part, str):
                fragments.append(part)
            else:
                node = self.nodes[part]
                content = (
                    []
                    if node.is_furniture or node.is_menu
                    else node.element.content[::-1]
                )
                stack += (
                    content
                    if node.tag in INLINE_TAGS or node.parent.tag == "p"
                    else [None, *content, None]
                )

    def _count(self) -> None:
        """Aggregate counts bottom-up, excluding boilerplate, and set each ``opener`` to the first node with text."""
        outline = _ContentOutline(self.nodes)
        for node in reversed(self.nodes[1:]):
            node.opener = next(
                filter(
                    None, (self._opener(node, part) for part in node.element.content)
                ),
                None,
            )
            node.is_furniture = (
                not outline.is_wrapper(node)
                if node.marks
                else outline.is_addition(node)
            )
            node.parent.has_sidebar |= node.has_sidebar or bool(
                node.marks & SIDEBAR_MARKERS
            )
            node.parent.has_menu |= (
                node.has_menu
                or bool(node.marks & MENU_MARKERS)
                or (node.links > 2 and node.is_menu)
            )
            if not node.is_furniture:
                node.parent.add(node)

    def _opener(self, node: _Node, part: str | int) -> _Node | None:
        if isinstance(part, str):
            return node if part.strip() else None
        return None if self.nodes[part].is_furniture else self.nodes[part].opener

    def _measure(self) -> None:
        """Compute each node's density and density sum. An element's direct text counts as an extra child."""
        link_density = self.body.link_chars / max(self.body.chars, 1)
        for node in reversed(self.nodes):
            node.density = composite_density(
                node.chars, node.tags, node.link_chars, node.links, link_density
            )
            own_density = composite_density(
                node.own_chars, 1, node.own_chars * node.in_link, 0, link_density
            )
            node.density_sum = own_density + sum(
                child.density for child in node.children
            )


def _find_text_regions(branch: _Node, threshold: float) -> Iterator[_Node]:
    """Yield the outermost prose regions in a branch that meet the density threshold, regardless of length."""
    stack = [branch]
    while stack:
        node = stack.pop()
        if node.is_headline or node.is_side_box or node.is_thread or node.is_notice:
            continue
        if node.is_running_text and node.density >= threshold:
            yield node
        else:
            stack += [child for child in node.children if child.tag not in INLINE_TAGS]


def _find_subheadings(regions: set[_Node]) -> set[_Node]:
    """Return the headings that immediately precede the regions. Children are stored in reverse document order."""
    return {
        previous
        for parent in {region.parent for region in regions}
        for node, previous in pairwise(parent.children)
        if node in regions
        and previous.tag in HEADING_TAGS
        and not previous.is_headline
        and previous.is_one_line
    }


def _find_article_siblings(best: _Node) -> Iterator[_Node]:
    """The siblings that carry on the same article, however short: like sections, and a lead beside the headline."""
    if best.parent is None or best.article:
        return
    is_section = best.tag == "section" or bool(best.element.attributes.strip())
    has_lead = (
        best.parent.parent is not None
        and best.parent.has_headline
        and not best.has_headline
    )
    for sibling in best.parent.children:
        has_same_markup = (sibling.tag, sibling.element.attributes) == (
            best.tag,
            best.element.attributes,
        )
        is_flow = sibling.tag in _FLOW_TAGS and sibling.tag not in INLINE_TAGS
        if not sibling.is_menu and (
            (is_section and has_same_markup) or (has_lead and is_flow)
        ):
            yield sibling
