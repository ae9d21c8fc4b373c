"""Split a web page into text blocks and separate boilerplate (menus, ads, comments, etc.) from content.

Tags and ARIA roles identify boilerplate reliably. Class names and ids only mark an element as suspect, since
``comments-open`` may appear on an article and ``related-work`` on one of its sections. Suspects are therefore
classified by their content: an article section is kept, a possible article is *fenced* (scored separately, with a
penalty), and everything else is boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML elements grouped by parsing and rendering behavior.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
CONTROL_TAGS = frozenset("button form input select".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr li main menu nav ol p pre search section summary table td th tr ul""".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and ARIA roles that identify boilerplate, and words in class names and ids that suggest it.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object search select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot adv advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookiebar cookies copyright crumbs discussion disqus foot footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted
    recommended related replies reply respond responses share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
HEADER_WORDS = frozenset({"head", "header"})
ARTICLE_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_NAME = re.compile(
    r"(?:has|with|without|no|is|js|tag|category)[-_]|(?:active|odd|even|first|last)$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_COMMENTS_HEADING = re.compile(
    r"(?i)[\W\d]*((reader )?comments?|replies|kommentare|commentaires|comentarios)[\W\d]*"
)
_BYLINE = re.compile(r"(?i)(?:by|posted|published|updated|written)\b")
_SENTENCE_END = re.compile(r"[.!?…。]\W*$")
_LINK_SEPARATORS = " \t\r\n\xa0|/>-,·•»›"
_MENU_LINK_DENSITY = 0.75
_PROSE_LINK_DENSITY = 0.2
_MIN_SENTENCE_WORDS, _MIN_PARAGRAPH_WORDS = 4, 20


@dataclass(eq=False)
class Element:
    """An HTML element. Counts include its descendants, and ``is_furniture`` marks it as boilerplate.

    For a suspect element, ``topic`` holds the words of its suspicious class names and ids, provided that those names
    could describe a subject rather than boilerplate.
    """

    tag: str
    parent: Element | None = field(default=None, repr=False)
    names: tuple[str, ...] = ()
    is_furniture: bool = False
    is_suspect: bool = False
    topic: frozenset[str] = frozenset()
    is_anchor: bool = False
    is_fenced: bool = False
    is_header: bool = False
    is_main: bool = False
    suggests_article: bool = False
    in_article: bool = False
    in_data_table: bool = False
    holds_main: bool = False
    holds_article: bool = False
    holds_controls: bool = False
    heading: str = ""
    heading_tag: str = ""
    n_blocks: int = 0
    n_links: int = 0
    link_chars: int = 0
    plain_chars: int = 0


@dataclass(frozen=True)
class Block:
    """Text rendered as one paragraph, with its enclosing block-level element and non-link character count."""

    element: Element
    text: str
    plain_chars: int


def _split_name_words(name: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME_WORD.findall(name))


def _classify_by_names(element: Element, classes: list[str], ids: list[str]) -> None:
    element.names = tuple(
        sorted({name for name in classes + ids if not _STATE_NAME.match(name)})
    )
    name_words = {name: _split_name_words(name) for name in element.names}
    suspicious = {
        name: words for name, words in name_words.items() if words & BOILERPLATE_WORDS
    }
    has_article_name = any(
        words & ARTICLE_WORDS
        for name, words in name_words.items()
        if name not in suspicious
    )
    element.is_header |= element.tag in ("div", "section", "td") and any(
        w & HEADER_WORDS for w in name_words.values()
    )
    element.suggests_article |= element.is_main or has_article_name
    if suspicious:
        element.is_suspect, element.is_anchor = True, suspicious.keys().isdisjoint(
            classes
        )
        if all(words - BOILERPLATE_WORDS - BLOCK_TAGS for words in suspicious.values()):
            element.topic = frozenset().union(*suspicious.values())


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        is_furniture=tag in BOILERPLATE_TAGS,
        is_header=tag == "header",
        is_main=tag == "main",
    )
    element.is_suspect, element.suggests_article = tag == "form", tag in (
        "article",
        "main",
    )
    element.in_article, element.in_data_table = (
        parent.in_article or parent.suggests_article,
        parent.in_data_table,
    )
    if attribute_text:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        role = attributes.get("role", "").lower()
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_hidden |= bool(_INVISIBLE.search(attributes.get("style", "")))
        element.is_furniture |= is_hidden or role in BOILERPLATE_ROLES
        element.is_main |= role == "main" or attributes.get("itemprop") == "articleBody"
        ids = [] if tag in HEADING_TAGS else attributes.get("id", "").split()
        _classify_by_names(element, attributes.get("class", "").split(), ids)
    return element


class _PageParser:
    """Linear-time HTML parser for a single page that tolerates malformed markup like a browser."""

    def __init__(self) -> None:
        self.current = Element("body")
        self.elements = [self.current]
        self.blocks: list[Block] = []
        self._open_blocks: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._plain_chars = self._n_links = 0
        self._in_link = False
        self._muted_tag, self._muted_depth, self._muted_in = "", 0, self.current

    def text(self, raw_text: str) -> None:
        if raw_text and not self._muted_depth:
            fragment = (
                html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(fragment)
            if self._in_link:
                self.current.link_chars += len(fragment.strip())
            else:
                self._plain_chars += len(fragment.strip(_LINK_SEPARATORS))

    def end_block(self) -> None:
        is_link_list = (
            self._n_links > 1
            and not self._plain_chars
            and self.current.tag not in HEADING_TAGS
        )
        if not is_link_list and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(Block(self.current, text, self._plain_chars))
            if self.current.tag in HEADING_TAGS:
                self.current.heading, self.current.heading_tag = text, self.current.tag
            self.current.n_blocks += 1
            self.current.plain_chars += self._plain_chars
        self._pieces, self._plain_chars, self._n_links = [], 0, 0

    def _leave(self) -> str:
        closed, self.current = self.current, self.current.parent
        self._open_blocks[closed.tag] -= 1
        self._in_link &= not closed.n_links
        if closed is self._muted_in:
            self._muted_depth = 0
        return closed.tag

    def start(self, tag: str, attribute_text: str) -> None:
        self.current.holds_controls |= tag in CONTROL_TAGS
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self.current.tag, ()):
                self._leave()
            if tag not in VOID_TAGS:
                self.current = _build_element(tag, attribute_text, self.current)
                self.current.is_furniture |= (
                    tag == "article" and self._open_blocks[tag] > 0
                )
                self.current.in_data_table |= tag == "table" and self._stands_in_text(
                    self.current
                )
                self.elements.append(self.current)
                self._open_blocks[tag] += 1
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._start_inline(tag, attribute_text)

    def _stands_in_text(self, element: Element) -> bool:
        return element.in_article or any(
            last.element.parent is element.parent for last in self.blocks[-1:]
        )

    def _is_muted(self, element: Element) -> bool:
        """Return whether to skip an inline element's text.

        A suspect whose name could describe a subject is kept if it is an anchor or appears mid-sentence.
        """
        if element.is_furniture or not element.topic:
            return element.is_furniture or element.is_suspect
        return not element.is_anchor and (
            not self._plain_chars or bool(_SENTENCE_END.search(self._pieces[-1][-8:]))
        )

    def _start_inline(self, tag: str, attribute_text: str) -> None:
        if tag != "a" and attribute_text.endswith("/"):
            return
        if self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif not self._open_blocks["pre"] and self._is_muted(
            _build_element(tag, attribute_text, self.current)
        ):
            self._muted_tag, self._muted_depth, self._muted_in = tag, 1, self.current
        elif (
            tag == "a"
            and "href" in attribute_text.lower()
            and not self._is_in_data_cell()
        ):
            self._in_link = True
            self._n_links += 1
            self.current.n_links += 1

    def _is_in_data_cell(self) -> bool:
        """Return whether the current element is a cell of a table in body text, where links are data, not a menu."""
        return self.current.in_data_table and self.current.tag in ("td", "th")

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._open_blocks[tag] and self._leave() != tag:
                pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_tag
        elif tag == "a":
            self._in_link = False

    def read(self, page: str) -> None:
        position = 0
        while markup := _MARKUP.search(page, position):
            self.text(page[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                self.end(tag)
            elif tag in RAW_TEXT_TAGS and not markup[3].endswith("/"):
                end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                    page, position
                )
                position = end_tag.end() if end_tag else len(page)
            elif tag:
                self.start(tag, markup[3])
        self.text(page[position:])
        self.end_block()


def _propagate_to_parents(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.holds_main |= element.holds_main or element.is_main
        parent.holds_article |= element.holds_article or element.suggests_article
        parent.holds_controls |= element.holds_controls
        if element.heading and element.heading_tag <= (parent.heading_tag or "h6"):
            parent.heading, parent.heading_tag = element.heading, element.heading_tag
        parent.n_blocks += element.n_blocks
        parent.plain_chars += element.plain_chars
        is_mostly_links = element.link_chars > _MENU_LINK_DENSITY * (
            element.link_chars + element.plain_chars
        )
        is_menu = (
            is_mostly_links
            and element.n_links > 1
            and element.tag not in ("p", "blockquote", *HEADING_TAGS)
        )
        element.is_furniture |= is_menu and not (
            element.heading_tag == "h1" or element.suggests_article
        )
        if not element.is_furniture and (element.topic or not element.is_suspect):
            parent.n_links += element.n_links
            parent.link_chars += element.link_chars


def _is_content_section(suspect: Element) -> bool:
    """Return whether a suspect is prose named after its subject, via a section anchor or a matching heading."""
    if (
        not suspect.topic
        or suspect.holds_controls
        or suspect.plain_chars <= len(suspect.heading)
    ):
        return False
    if any(map(_COMMENTS_HEADING.fullmatch, suspect.topic)):
        return False
    if suspect.is_anchor and suspect.tag == "section":
        return suspect.link_chars <= _PROSE_LINK_DENSITY * suspect.plain_chars
    return (
        suspect.topic <= _split_name_words(suspect.heading) and not suspect.link_chars
    )


def _may_be_article(suspect: Element, top_heading: str) -> bool:
    """Return whether a suspect could be the article.

    Its name or tag must be one that is also used for layout wrappers, and it must have either a top-level heading
    with text or an article-like tag or name, on itself or a descendant.
    """
    has_title = "" < suspect.heading_tag <= top_heading and suspect.plain_chars > len(
        suspect.heading
    )
    has_article_hint = suspect.suggests_article or suspect.holds_article
    return bool(suspect.topic or suspect.tag == "form") and (
        has_title or has_article_hint
    )


def _find_boilerplate(root: Element, descendants: list[Element]) -> set[Element]:
    """Return boilerplate elements and their descendants. Suspects that may be the article are fenced instead.

    Wrappers around the main content are not boilerplate. An ``article`` that follows the one with the top-level
    heading is treated as a reply to it.
    """

    def is_wrapper(element: Element) -> bool:
        dominates = (
            element.heading_tag == "h1"
            and element.n_blocks > 2
            and 2 * element.plain_chars > root.plain_chars
        )
        return element.holds_main or dominates

    dropped, first_articles = set(), {}
    for element in descendants:
        is_plain_suspect = (
            element.is_suspect and not element.topic and element.tag != "form"
        )
        is_boilerplate = (
            element.is_furniture
            or is_plain_suspect
            or (element.is_header and not element.in_article)
        )
        if element.parent in dropped or (is_boilerplate and not is_wrapper(element)):
            dropped.add(element)
    headings = (
        node for node in descendants if node.tag in HEADING_TAGS and node not in dropped
    )
    top_heading = min(
        [
            "h6",
            *(
                node.tag
                for node in headings
                if node.in_article or node.parent.n_blocks > 1
            ),
        ]
    )
    for element in descendants:
        element.is_fenced = element.is_suspect and not (
            is_wrapper(element) or _is_content_section(element)
        )
        if element.parent in dropped or (
            element.is_fenced and not _may_be_article(element, top_heading)
        ):
            dropped.add(element)
        if element.tag == "article" and element not in dropped:
            first_article = first_articles.setdefault(element.parent, element)
            current_heading, first_heading = (
                article.heading_tag or "none" for article in (element, first_article)
            )
            element.is_fenced |= (
                first_article is not element and first_heading <= current_heading
            )
            if first_heading <= top_heading < current_heading:
                dropped.add(element)
    return dropped


def _is_prose(text: str) -> bool:
    is_sentence = _SENTENCE_END.search(text[-8:]) and not _BYLINE.match(text)
    return text.count(" ") + 1 >= (
        _MIN_SENTENCE_WORDS if is_sentence else _MIN_PARAGRAPH_WORDS
    )


def _drop_comment_sections(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop the blocks from a heading such as "3 comments" to the end of that heading's parent element.

    A plain "Comments" heading is treated as a regular section if a later heading of the same level has its own prose.
    """
    if not any(
        block.element.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(block.text)
        for block in blocks
    ):
        return blocks
    end_indices = Counter({block.element: i + 1 for i, block in enumerate(blocks)})
    for element in reversed(elements[1:]):
        end_indices[element.parent] = max(
            end_indices[element.parent], end_indices[element]
        )
    last_section_starts = {
        (block.element.parent, block.element.tag): i
        for i, block in enumerate(blocks)
        if block.element.tag in HEADING_TAGS
        and _split_name_words(block.text).isdisjoint(BOILERPLATE_WORDS)
        if i + 1 < end_indices[block.element.parent] and _is_prose(blocks[i + 1].text)
    }
    content_blocks, resume_at = [], 0
    for i, block in enumerate(blocks):
        parent = block.element.parent
        tag = block.element.tag
        if (
            tag in HEADING_TAGS
            and tag != "h1"
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            if (
                not block.text.isalpha()
                or last_section_starts.get((parent, tag), i) <= i
            ):
                resume_at = max(resume_at, end_indices[parent])
        if i >= resume_at:
            content_blocks.append(block)
    return content_blocks


def extract_content_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block-level elements (parents first) and its non-boilerplate text blocks in document order.

    For a header inside an article, headings and the lead paragraph are kept; bylines, dates, etc. are dropped.
    """
    parser = _PageParser()
    parser.read(page.lstrip("\ufeff"))
    root, *descendants = parser.elements
    _propagate_to_parents(parser.elements)
    dropped = _find_boilerplate(root, descendants)
    header_elements = set()
    for element in descendants:
        if element.parent in header_elements or (
            element.is_header and element.in_article
        ):
            header_elements.add(element)
    blocks = [
        block
        for block in parser.blocks
        if block.element not in dropped
        and (
            block.element not in header_elements
            or block.element.tag in HEADING_TAGS
            or _is_prose(block.text)
        )
    ]
    return parser.elements, _drop_comment_sections(parser.elements, blocks)
