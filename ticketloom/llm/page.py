"""Parse a web page into text runs and hashed element subtrees.

The parser makes a single lenient pass: missing end tags are inferred, unmatched end tags are
ignored, and a truncated page keeps everything parsed up to that point.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, compress

import xxhash

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?][^>]*+>?
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CAMEL_CASE_WORD = re.compile("[A-Za-z][a-z]{2,}")

# Eight digits already exceed the Unicode range, and thousands would make `html.unescape` raise.
_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_BLOCK_TAGS = set(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header iframe menu nav noscript object select
    svg template video""".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice popup
    promo related share sidebar social sponsor sponsored subscribe""".split()
)


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text runs from `start` (inclusive) to `end` (exclusive).

    Attributes:
        purpose: The category inferred from the markup: 'article', 'main', 'header', 'furniture'
            (boilerplate) or ''.
        digest: A signed 64-bit hash of the subtree's tags and text. Attributes are excluded because
            they vary too much.
        chars: The length of the element's text.
        link_chars: The length of the text inside links.
    """

    tag: str
    purpose: str
    start: int
    end: int = 0
    digest: int = 0
    chars: int = 0
    link_chars: int = 0
    content: list[str] = field(default_factory=list)


class Page:
    """A parsed HTML page.

    Attributes:
        runs: The decoded text runs, in document order.
        elements: The elements that can be extracted or removed, in post-order: all articles, plus
            any block or boilerplate element that contains text.
    """

    def __init__(self, markup: str) -> None:
        self.runs: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._content_depths: list[int] = []
        self._acquitted_depth = 0

        parts = _MARKUP.split(markup)
        self._add_text(parts[0])
        for tag, attributes, run in zip(
            parts[2::4], parts[3::4], parts[4::4], strict=True
        ):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if run:
                self._add_text(run)
        self._close_from(1)

    def covered(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of `elements` contain each text run."""
        deltas = [0] * (len(self.runs) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas[:-1]))

    def without(self, mask: list[int], elements: Iterable[Element]) -> list[int]:
        """Return a copy of `mask` that excludes the text runs inside `elements`."""
        return [
            keep and not drop
            for keep, drop in zip(mask, self.covered(elements), strict=True)
        ]

    def text(self, mask: list[int]) -> str:
        """Join the runs selected by `mask`, collapsing whitespace and block breaks to one space."""
        return " ".join("".join(compress(self.runs, mask)).split())

    def _add_text(self, run: str) -> None:
        self.runs.append(
            html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", run)) if "&" in run else run
        )
        if trimmed := self.runs[-1].strip():
            parent = self._open[-1]
            parent.content.append(trimmed)
            parent.chars += len(trimmed)
            parent.link_chars += len(trimmed) if self._depths["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and tag != "br":
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open[self._block_depths[-1]].tag in tags_to_close:
                self._close_from(self._block_depths[-1])
        if is_block:
            self.runs.append(" ")
        is_self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or is_self_closing:
            return
        purpose = _classify_element(tag, attributes)
        if purpose == "header":
            # A header inside the main content holds the headline rather than the site banner.
            purpose = "" if self._content_depths else "furniture"
        if purpose in ("article", "main"):
            self._content_depths.append(len(self._open))
        if self._content_depths and (purpose == "main" or tag == "h1"):
            self._acquit_wrappers()
        self._depths[tag].append(len(self._open))
        if is_block:
            self._block_depths.append(len(self._open))
        self._open.append(Element(tag, purpose, len(self.runs)))

    def _acquit_wrappers(self) -> None:
        """Clear the boilerplate label on main content wrappers, e.g. a form or "has-sidebar" div."""
        for wrapper in self._open[self._acquitted_depth : self._content_depths[0]]:
            if wrapper.purpose == "furniture" and wrapper.tag in ("div", "form"):
                wrapper.purpose = ""
        self._acquitted_depth = self._content_depths[0]

    def _end(self, tag: str) -> None:
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            # An inline formatting end tag, such as </b>, does not close a block opened inside it.
            if (
                tag in _BLOCK_TAGS
                or depth > self._block_depths[-1]
                or self._open[depth].purpose
            ):
                self._close_from(depth)
        elif tag in _BLOCK_TAGS:
            self.runs.append(" ")

    def _close_from(self, depth: int) -> None:
        self._acquitted_depth = min(self._acquitted_depth, depth)
        while len(self._open) > depth:
            element, parent = self._open.pop(), self._open[-1]
            self._depths[element.tag].pop()
            if element.purpose in ("article", "main"):
                self._content_depths.pop()
            if is_block := element.tag in _BLOCK_TAGS:
                self._block_depths.pop()
                self.runs.append(" ")
            element.end = len(self.runs)
            if not element.chars and not (is_block and element.purpose == "article"):
                continue
            serialized = "\0".join([element.tag, *element.content])
            element.digest = xxhash.xxh3_64_intdigest(serialized.encode()) - 2**63
            parent.content.append(str(element.digest))
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            if is_block or element.purpose:
                self.elements.append(element)


def _classify_element(tag: str, attributes: str) -> str:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").lower().replace(
        " ", ""
    ):
        return "furniture"
    role = attrs.get("role", "").lower()
    return _classify_by_markup(tag, role, attrs.get("class", ""), attrs.get("id", ""))


@lru_cache(maxsize=4_096)
def _classify_by_markup(tag: str, role: str, classes: str, identifier: str) -> str:
    # Ignore a heading's id, which is usually a slug of its text, such as "related-work".
    names = classes if re.fullmatch(r"h\d", tag) else f"{classes} {identifier}"
    words = re.findall("[A-Za-z]+", names) + _CAMEL_CASE_WORD.findall(names)
    hints = _BOILERPLATE_NAMES.intersection(map(str.lower, words)) | (
        _BOILERPLATE_TAGS & {tag}
    )
    if "main" in (tag, role):
        return "main"
    if "article" in (tag, role) and not hints & {
        "comment",
        "ad",
        "promo",
        "related",
        "sponsored",
    }:
        return "article"
    if role in _BOILERPLATE_ROLES or hints - {"header"}:
        return "furniture"
    return "header" if hints else ""
