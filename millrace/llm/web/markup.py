"""Parse HTML into a tree of block elements, flattening inline markup into text."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TAG = "#text"
MAX_DEPTH = 48

# Block tags by role: text flow, page layout, and boilerplate excluded from the main text.
FLOW_TAGS = {
    TEXT_TAG,
    *"p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split(),
}
LAYOUT_TAGS = set(
    "div section article main table tr td th caption center details summary".split()
)
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog template".split())
BLOCK_TAGS = FLOW_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS
BREAK_TAGS = set("br hr address hgroup fieldset body".split())
INLINE_BOILERPLATE_TAGS = set("button select svg canvas video audio object".split())
VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr html".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = re.compile(
    r"""\b(?:
        ads? | advert\w* | sponsor\w* | promo\w* | banner | nav | navbar | navigation | menu\w*
      | breadcrumbs? | pager | pagination | header | masthead | footer | contentinfo | copyright
      | side | sidebar | aside | complementary | widgets? | related | share | sharing | social
      | cookies? | consent | notices? | alert | popup | modal | dialog | newsletter | subscribe
      | signup | search | comments? | reply | replies | respond | discussion
    )\b""",
    re.VERBOSE,
)
ARTICLE_WORDS = re.compile(r"\b(?:article|entry|post|story)\b")

_TOKEN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z) | [!?][^>]*+>?
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_RELEVANT_ATTRIBUTE = re.compile(r"\s(?:class|id|role|style|hidden)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(eq=False)
class Element:
    """A block element or ``text`` node. Elements are matched to one another by ``label``."""

    tag: str
    label: str
    text: str = ""
    link_chars: int = 0
    names: str = ""
    is_furniture: bool = False
    has_headline: bool = False
    has_landmark: bool = False
    paragraphs: int = 0
    children: list["Element"] = field(default_factory=list)


def parse(page_html: str) -> Element:
    """Parse possibly malformed HTML and return the root. Nesting past ``MAX_DEPTH`` is flattened."""
    builder, pos = _TreeBuilder(), 0
    for token in _TOKEN.finditer(page_html):
        if pos < token.start():
            builder.text(page_html[pos : token.start()])
        pos, (_, slash, tag, attributes) = token.end(), token.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(page_html[pos:])
    return builder.finish()


class _TreeBuilder:
    """Builds an element tree from tag and text tokens, balancing tags as a browser would."""

    def __init__(self):
        self.open = [Element("body", "body")]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.muting = []

    def text(self, raw_text: str) -> None:
        if not self.muting:
            self.pieces.append(_unescape(raw_text))
            self.link_chars += self.in_link and len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
            while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            element = _build_element(tag, attributes)
            element.is_furniture |= (
                len(self.open) > MAX_DEPTH and self.open[-1].is_furniture
            )
            self.open[min(len(self.open), MAX_DEPTH) - 1].children.append(element)
            self.open.append(element)
            self.open_tags[tag] += 1
        elif tag in BREAK_TAGS:
            self._flush()
        elif tag not in VOID_TAGS and not attributes.endswith((" /", '"/')):
            self.in_link |= tag == "a"
            is_boilerplate = (
                _RELEVANT_ATTRIBUTE.search(attributes)
                and _build_element(tag, attributes).is_furniture
            )
            if (
                is_boilerplate
                or tag in INLINE_BOILERPLATE_TAGS
                or tag in self.muting[-1:]
            ):
                self.muting.append(tag)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self._flush()
            self.muting.clear()
            while self.open_tags[tag] and self._close().tag != tag:
                pass
        elif tag in self.muting[-1:]:
            self.muting.pop()
        self.in_link &= tag != "a" and tag not in BLOCK_TAGS

    def finish(self) -> Element:
        self._flush()
        while len(self.open) > 1:
            self._close()
        return self.open[0]

    def _flush(self) -> None:
        if not self.pieces:
            return
        text = "".join(self.pieces).strip()
        # The ASCII space is the only printable whitespace, so isprintable() detects all the others.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            block = Element(TEXT_TAG, TEXT_TAG, text, min(self.link_chars, len(text)))
            block.is_furniture = (
                len(self.open) > MAX_DEPTH and self.open[-1].is_furniture
            )
            self.open[min(len(self.open), MAX_DEPTH) - 1].children.append(block)
        self.pieces, self.link_chars = [], 0

    def _close(self) -> Element:
        element, parent = self.open.pop(), self.open[-1]
        self.open_tags[element.tag] -= 1
        if element.is_furniture and element.has_headline:
            self._reconsider(element)
        if element.is_furniture:
            element.label += "!"
        elif element.label in LAYOUT_TAGS and element.children:
            # With no class, id or role, use the first child's tag to tell siblings apart.
            element.label += f">{element.children[0].tag}"
        if not element.is_furniture:
            parent.has_headline |= element.has_headline
            parent.has_landmark |= element.has_landmark
            parent.paragraphs += element.paragraphs
        return element

    def _reconsider(self, element: Element) -> None:
        """Clear the boilerplate flag to keep an article container or an article header's headline."""
        is_header = element.tag == "header" or "header" in element.names
        in_article = self.open_tags["article"] or self.open_tags["main"]
        if element.has_landmark or (element.paragraphs > 1 and not is_header):
            element.is_furniture = False
        elif is_header and (in_article or ARTICLE_WORDS.search(element.names)):
            element.is_furniture = False
            element.children = [
                child for child in element.children if child.has_headline
            ]


def _build_element(tag: str, attributes: str) -> Element:
    element = Element(
        tag, tag, is_furniture=tag in BOILERPLATE_TAGS or tag in INLINE_BOILERPLATE_TAGS
    )
    element.has_headline, element.has_landmark = tag == "h1", tag in ("article", "main")
    element.paragraphs = int(tag == "p")
    if not attributes:
        return element
    parsed_attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if names := " ".join(
        parsed_attrs.get(key, "") for key in ("class", "id", "role")
    ).split():
        # Heading and paragraph ids are slugs of their text, so they don't indicate a role.
        names = (
            parsed_attrs.get("class", "").split()
            if tag in FLOW_TAGS - {"ul", "ol"}
            else names
        )
        element.label += "".join(
            f".{re.sub(r'[0-9]+', '', name)[:40]}" for name in names[:1]
        )
        element.names = " ".join(
            re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(names))
        ).lower()
        element.has_landmark |= parsed_attrs.get("role") == "main"
        element.is_furniture |= tag != "h1" and bool(
            BOILERPLATE_WORDS.search(element.names)
        )
    style = parsed_attrs.get("style", "").replace(" ", "")
    element.is_furniture |= "hidden" in parsed_attrs or "display:none" in style
    return element


def _unescape(raw_text: str) -> str:
    # Replace huge numeric references to avoid Python's int digit limit; code points need at most 7.
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", raw_text))
        if "&" in raw_text
        else raw_text
    )
