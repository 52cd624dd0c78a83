"""Parse an HTML page into lines of text annotated with their markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|[!?][^>]*+>?"
    r"|(?P<raw>script|style|textarea|title)(?=[\s/>])[^>]*+>?"
    r"(?:(?<=/>)|(?P<content>.*?)(?:</(?P=raw)\s*>|\Z))"
    r"|(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Qualifiers such as "has-sidebar" describe an element's contents or topic, not its role.
QUALIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table "
    "tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header html legend "
    "main menu nav section summary td".split()
)
# The ids of these tags reflect their text (e.g. id="social-security") or their table position.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 th thead tr".split())
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | {"hr"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object select svg "
    "template video".split()
)
# Tokens in a class, id, role or custom tag that indicate boilerplate. A page-level wrapper may
# have an advert or layout name, but rarely a widget name.
ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
LAYOUT_NAMES = frozenset(
    "banner breadcrumb breadcrumbs byline complementary contentinfo footer masthead menu nav "
    "navbar navigation pagination share sharing sidebar social toolbar".split()
)
WIDGET_NAMES = frozenset(
    "comment comments consent cookie cookies dialog modal newsletter notice popup related replies "
    "subscribe".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | LAYOUT_NAMES | WIDGET_NAMES
ARTICLE_NAMES = frozenset("article entry post story".split())

# Maps ARIA roles to the equivalent names above.
ROLE_NAMES = {
    "alert": "notice",
    "alertdialog": "dialog",
    "main": "article",
    "menubar": "menu",
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the state inherited from its ancestors.

    `block`, `box`, `article` and `suspect` are the nearest enclosing block, container, article and
    boilerplate candidate, including the element itself. A candidate is a form or an element with a
    boilerplate name, and is `cleared` if it turns out to wrap the main content. `in_main` is based
    on tags only, while `in_story` also uses names. `route` hashes the tags and names of the
    containers on the path from the root. A container spans the line range [`start`, `end`).
    """

    tag: str
    names: frozenset[str] = frozenset()
    outer_suspect: "Element | None" = None
    hidden: bool = False
    linked: bool = False
    in_main: bool = False
    in_story: bool = False
    plain: bool = False
    route: int = 0
    block: "Element | None" = None
    box: "Element | None" = None
    article: "Element | None" = None
    suspect: "Element | None" = None
    cleared: bool = False
    start: int = 0
    end: int = 0

    def clear_suspects(self) -> None:
        candidate = self.suspect
        while candidate and not candidate.cleared:
            candidate.cleared, candidate = True, candidate.outer_suspect


class Line(NamedTuple):
    number: int
    text: str
    link_share: float
    block: Element

    def is_furniture(self) -> bool:
        return self.block.suspect is not None and not self.block.suspect.cleared

    def is_article_prose(self) -> bool:
        """Return whether the line is in an <article>, nested only in unnamed prose elements."""
        return self.block.plain


class Page:
    """Single-pass parser that extracts a page's `title` and `lines`, tolerating malformed HTML.

    A line is the text of a block, with character references decoded and whitespace collapsed. One
    <br> becomes a space, and two end the line. Scripts, styles and content that the markup
    identifies as hidden or boilerplate are skipped.
    """

    def __init__(self, html: str):
        root = Element("")
        root.block = root.box = root
        self.title = ""
        self.lines: list[Line] = []
        self._open, self._open_tags = [root], Counter()
        self._pieces = []
        self._linked = 0
        self._after_break = False

        position = 0
        for match in MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            raw_tag, content, slash, tag, attributes = match.groups()
            if slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or content or ""
        self._add_text(html[position:])
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)
        self._clear_frames()
        self.lines = [line for line in self.lines if not line.is_furniture()]

    def _clear_frames(self) -> None:
        """Clear boilerplate candidates that wrap the main content, not just their own headline.

        A wrapper contains a headline and most of the page's text. If there is none, and no headline
        or article outside boilerplate, fall back to the largest candidate with a headline.
        """
        offsets = [0, *accumulate(len(line.text) for line in self.lines)]

        def get_candidate_length(block: Element) -> int:
            return offsets[block.suspect.end] - offsets[block.suspect.start]

        main_lines = [
            line for line in self.lines if line.block.tag == "h1" or line.block.in_main
        ]
        flagged_blocks = [line.block for line in main_lines if line.is_furniture()]
        for block in flagged_blocks:
            may_be_wrapper = block.tag == "h1" or block.suspect.tag == "form"
            is_widget = block.suspect.names & WIDGET_NAMES
            if (
                may_be_wrapper
                and not is_widget
                and 2 * get_candidate_length(block) > offsets[-1]
            ):
                block.clear_suspects()
        headlines = [block for block in flagged_blocks if block.tag == "h1"]
        if headlines and all(line.is_furniture() for line in main_lines):
            max(headlines, key=get_candidate_length).clear_suspects()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.hidden and element.suspect is element.block.suspect:
            decoded = (
                unescape(LONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(decoded)
            self._linked += element.linked and len(decoded.strip())
            self._after_break = self._after_break and text.isspace()

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = self._linked / len(text)
                self.lines.append(
                    Line(len(self.lines), text, link_density, self._open[-1].block)
                )
            self._pieces, self._linked, self._after_break = [], 0, False

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
            while self._open[-1].block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block.tag)
        elif tag == "br" and self._after_break:
            self._end_line()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS and not _is_self_closing(tag, attributes):
            self._open.append(self._element(tag, attributes))
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open_tags.get(tag):
            while True:
                if self._open[-1].tag in BLOCK_TAGS:
                    self._end_line()
                element = self._open.pop()
                element.end = len(self.lines)
                self._open_tags[element.tag] -= 1
                if element.tag == tag:
                    return

    def _element(self, tag: str, attributes: str) -> Element:
        parent = self._open[-1]
        names, is_hidden = _parse_attributes(tag, attributes)
        in_main = parent.in_main or tag in ("article", "main")
        in_story = in_main or parent.in_story or bool(names & ARTICLE_NAMES)
        has_header_name = (
            "header" in names and len(names) <= 2 and tag not in HEADING_TAGS
        )
        is_page_header = (tag == "header" or has_header_name) and not in_story
        element = Element(
            tag,
            names,
            parent.suspect,
            parent.hidden or is_hidden or tag in BOILERPLATE_TAGS or is_page_header,
            parent.linked or (tag == "a" and "href" in attributes.lower()),
            in_main,
            in_story,
            parent.plain,
            parent.route,
            parent.block,
            parent.box,
            parent.article,
            parent.suspect,
            start=len(self.lines),
        )
        # Inside a paragraph or code block, a name such as "comment" is only inline styling.
        within_prose = tag not in BLOCK_TAGS and parent.block.tag in PROSE_TAGS
        if tag == "form" or names & (
            ADVERT_NAMES if within_prose else BOILERPLATE_NAMES
        ):
            element.suspect = element
        if tag not in BLOCK_TAGS:
            return element

        element.block = element
        element.plain = tag == "article" or (
            parent.plain and tag in PROSE_TAGS and not names
        )
        if tag in CONTAINER_TAGS:
            element.box, element.route = element, hash((parent.route, tag, names))
        if tag == "article":
            element.article = element
        elif tag == "main":
            element.clear_suspects()
        elif tag in ("html", "body"):
            element.hidden, element.in_story, element.suspect = (
                False,
                False,
                parent.suspect,
            )
        return element


def _is_self_closing(tag: str, attributes: str) -> bool:
    """Return whether a tag is self-closing. A trailing slash in an unquoted URL does not count."""
    if tag in BOILERPLATE_TAGS:
        return attributes.endswith("/")
    return tag not in BLOCK_TAGS and f" {attributes}".endswith((" /", '"/', "'/"))


def _parse_attributes(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id, role and custom tag tokens, and whether it is hidden."""
    tokens = tag.split("-") if "-" in tag else []
    is_hidden = False
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name == "role":
            value = ROLE_NAMES.get(value.strip("\"'"), value)
        if name in ("class", "role") or (name == "id" and tag not in HEADING_TAGS):
            tokens += NAME_PART_PATTERN.findall(QUALIFIER_PATTERN.sub("", value))
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return frozenset(map(str.lower, tokens)), is_hidden
