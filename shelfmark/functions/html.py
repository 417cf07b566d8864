"""Reading book fields and links out of fetched HTML pages.

A small, lenient element tree is built with the standard library's ``html.parser`` (character
references decoded in text and attribute values; a stray end tag is ignored; an end tag closes
every element opened after its match; void elements never take children). The selectors below
mirror how the crawl job read the pages:

* title  - text of the first ``h1``;
* genre  - text of the third ``a`` inside the first ``ul`` whose class list has ``breadcrumb``;
* rating - second class token of the first ``p`` whose class list has ``star-rating``;
* price  - text of the first ``p`` whose class list has ``price_color``;
* upc    - text of the first ``td`` among the following siblings of the first ``th`` whose
           whole text is exactly ``UPC``;
* links  - ``href`` of every ``a`` that is a direct child of an ``h3``, in document order.

Element text joins all descendant text, untrimmed. These functions run per page inside Arrow
batches (see ``shelfmark.sources.pages``); nothing here touches Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr", "basefont", "bgsound", "frame", "keygen", "spacer",
})
# Text inside these elements is not part of an element's readable text.
NON_TEXT_ELEMENTS = frozenset({"script", "style", "template"})


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in NON_TEXT_ELEMENTS or node is self:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self):
        """Descendant elements in document order (pre-order)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]

    def handle_starttag(self, tag, attrs):
        parent = self.open[-1]
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.open[-1]
        parent.children.append(Element(tag, {k: (v if v is not None else "") for k, v in attrs},
                                       parent))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """A declaration such as ``<![x[ y ]]>`` is a comment up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or -1


def parse(html: str | None) -> Element | None:
    """The element tree of a page; None for a missing page."""
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _first(root: Element, tag: str, klass: str | None = None) -> Element | None:
    for el in root.iter():
        if el.tag == tag and (klass is None or klass in el.classes()):
            return el
    return None


def title_of(root: Element | None) -> str | None:
    if root is None:
        return None
    h1 = _first(root, "h1")
    return h1.text() if h1 is not None else None


def book_fields(root: Element | None) -> tuple[str | None, ...]:
    """(title, genre, rating, price, upc) of a detail page; a missing element gives None."""
    if root is None:
        return (None,) * 5
    title = title_of(root)
    genre = None
    crumbs = _first(root, "ul", "breadcrumb")
    if crumbs is not None:
        anchors = [el for el in crumbs.iter() if el.tag == "a"]
        if len(anchors) >= 3:
            genre = anchors[2].text()
    rating = None
    stars = _first(root, "p", "star-rating")
    if stars is not None:
        tokens = stars.classes()
        if len(tokens) >= 2:
            rating = tokens[1]
    price_el = _first(root, "p", "price_color")
    price = price_el.text() if price_el is not None else None
    upc = None
    for el in root.iter():
        if el.tag == "th" and el.text() == "UPC":
            siblings = el.parent.children
            after = siblings[siblings.index(el) + 1:]
            cell = next((s for s in after if isinstance(s, Element) and s.tag == "td"), None)
            if cell is not None:
                upc = cell.text()
            break
    return title, genre, rating, price, upc


def listing_links(root: Element | None) -> list[str]:
    """``href`` values of ``a`` elements that are direct children of ``h3``, in order."""
    if root is None:
        return []
    return [el.attrs["href"] for el in root.iter()
            if el.tag == "a" and el.parent is not None and el.parent.tag == "h3"
            and "href" in el.attrs]
