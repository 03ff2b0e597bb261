"""A forgiving HTML reader for page extraction.

Pages arrive with unclosed tags, entities, ``"</p>"`` inside scripts and missing
``</html>``.  :func:`parse` builds a light element tree with the standard library's
``html.parser``: void elements never open, an end tag closes the nearest open element
of that name (and everything opened inside it), an end tag with no open element is
ignored, and whatever is still open at the end is closed.  Script and style content
is parsed as raw text and never counted as text.

Only the selectors the extractors need are supported: element by id, elements by
class (optionally with a tag), the first element of a tag, and child elements.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset({
    "area", "base", "br", "col", "embed", "frame", "hr", "img", "input", "keygen",
    "link", "meta", "param", "source", "track", "wbr",
})
RAW_TEXT = frozenset({"script", "style"})


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element)]

    def iter(self):
        """All descendant elements in document order (self first)."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def raw_text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node is not None and node.tag not in RAW_TEXT:
                stack.extend(reversed(node.children))
        return "".join(out)

    def text(self) -> str:
        """Descendant text without script/style, white-space runs made one space."""
        return " ".join(self.raw_text().split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_comment(self, data):
        # A comment is a child node without text.
        self.stack[-1].children.append(None)

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


def parse(markup: str | None) -> Element:
    builder = _TreeBuilder()
    try:
        builder.feed(markup or "")
        builder.close()
    except Exception:
        # html.parser only raises on pathological input; keep what was built so far.
        pass
    return builder.root


class Document:
    """Parsed page with index lookups built in one pass over the tree."""

    def __init__(self, markup: str | None):
        self.root = parse(markup)
        self.by_id: dict[str, Element] = {}
        self.by_class: dict[str, list[Element]] = {}
        self.by_tag: dict[str, list[Element]] = {}
        for el in self.root.iter():
            if el is self.root:
                continue
            eid = el.attrs.get("id")
            if eid is not None and eid not in self.by_id:
                self.by_id[eid] = el
            for c in el.classes:
                self.by_class.setdefault(c, []).append(el)
            self.by_tag.setdefault(el.tag, []).append(el)

    def id(self, name: str) -> Element | None:
        return self.by_id.get(name)

    def cls(self, name: str, tag: str | None = None) -> list[Element]:
        found = self.by_class.get(name, [])
        return [e for e in found if tag is None or e.tag == tag]

    def first_tag(self, tag: str) -> Element | None:
        found = self.by_tag.get(tag)
        return found[0] if found else None


def within(el: Element, candidates: list[Element]) -> list[Element]:
    """The candidates that are descendants of ``el``, in document order."""
    out = []
    for c in candidates:
        p = c.parent
        while p is not None and p is not el:
            p = p.parent
        if p is el:
            out.append(c)
    return out
