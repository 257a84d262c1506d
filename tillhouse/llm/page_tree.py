"""A page's block elements and texts as a flat tree, and what a classifier looks at in them."""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

REST = r"(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+"  # of a tag, up to its end
BODY = (r"(?:article|aside|blockquote|body|dl|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|ul)\b")
# Comments, elements whose content is no text of the page, and tags. An svg ends where the page's own
# elements go on, if it is not closed; a select or button without an end is left to its tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|iframe|textarea)\b.*?(?:</\1\s*>|\Z)"
    rf"|<svg\b{REST}(?:(?<=/)>|>(?:[^<]++|<foreignobject\b.*?</foreignobject\s*>|<(?!/svg\b|/?(?:div\b|{BODY})))*+(?:</svg\s*>)?)"
    rf"|<(select|button)\b{REST}>(?:[^<]++|<(?!/?\2\b|{BODY}))*+</\2\s*>"
    rf"|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)({REST})/?>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Tags that begin no block. A head needs no end: what it may hold is no text, and anything else belongs to the body.
INLINE = {"a", "abbr", "acronym", "b", "base", "bdi", "bdo", "big", "br", "button", "cite", "code", "data", "del", "dfn", "em", "font", "head", "i", "img",
          "input", "ins", "kbd", "label", "link", "mark", "meta", "picture", "q", "s", "samp", "select", "small", "source", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
KEEP_TAGS = {"article", "main"}
DROP_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
KEEP_WORDS = {"article", "content", "post", "entry", "main", "story", "body", "text", "prose"}
# Words that say where a part stands or how it looks, not what it is about.
LAYOUT_WORDS = {"site", "page", "list", "item", "items", "box", "block", "wrapper", "container", "section", "area", "top", "bottom", "left", "right",
                "inner", "outer", "row", "col", "column", "grid", "global", "primary", "secondary", "bar", "panel", "links", "wrap", "hidden", "mobile"}
DROP_GROUPS = (
    {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "tabs", "skip"},
    {"header", "masthead", "footer", "copyright", "legal", "banner", "contentinfo", "topbar", "logo"},
    {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "outbrain", "taboola"},
    {"sidebar", "aside", "complementary", "related", "recommended", "widget", "trending", "popular", "share", "social", "tags"},
    {"cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup",
     "form", "search", "login", "paywall"},
    {"comment", "comments", "reply", "replies", "respond", "disqus", "discussion", "reader"},
)
FEATURES = 28
HEADINGS = {f"h{n}": 7.0 - n for n in range(1, 7)}
KNOWN_WORDS = LAYOUT_WORDS.union(KEEP_WORDS, *DROP_GROUPS)


ENDS = (".", "!", "?", ":", "\"", "”", "…", "。")


@dataclass
class Node:
    """A block element, or a run of text directly inside one (``text`` is then set)."""
    tag: str
    words: frozenset[str]
    parent: int
    depth: int
    text: str = ""
    links: int = 0
    size: int = 0
    elements: int = 1
    place: int = 0  # among the children of its parent
    longest: int = 0  # text below
    texts: int = 0  # how many there are below
    sentences: int = 0  # how many of these end like one
    children: list[int] = field(default_factory=list)


def parse(page: str | None) -> list[Node]:
    """The page's nodes in document order, from the root. Unclosed and stray tags are tolerated."""
    page = page or ""
    nodes, open_ = [Node("#root", frozenset(), -1, 0)], [0]
    parts: list[str] = []
    links = in_link = 0

    def end_text():
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            at = open_[-1]
            nodes.append(Node("#text", frozenset(), at, nodes[at].depth + 1, text, min(links, len(text)), len(text), place=len(nodes[at].children),
                              longest=len(text), texts=1, sentences=text.endswith(ENDS)))
            nodes[at].children.append(len(nodes) - 1)
        links = 0

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            links += (m.start() - at) * in_link
        at = m.end()
        if not (name := m[4]):
            continue
        name, closing = name.lower(), bool(m[3])
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        end_text()
        if closing:
            for i in range(len(open_) - 1, 0, -1):
                if nodes[open_[i]].tag == name:
                    del open_[i:]
                    break
            continue
        if nodes[open_[-1]].tag == "p":
            open_.pop()
        while len(open_) > 1 and nodes[open_[-1]].tag in CLOSES.get(name, ()):
            open_.pop()
        if name == "hr":
            continue
        words = frozenset(re.findall(r"[a-z]+", " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(m[5])).lower())) if m[5] else frozenset()
        parent = open_[-1]
        open_.append(len(nodes))
        nodes.append(Node(name, words, parent, nodes[parent].depth + 1, place=len(nodes[parent].children)))
        nodes[parent].children.append(len(nodes) - 1)
    parts.append(page[at:])
    end_text()
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.size += node.size
        above.links += node.links
        above.elements += node.elements
        above.texts += node.texts
        above.sentences += node.sentences
        above.longest = max(above.longest, node.longest)
    return nodes


def describe(nodes: list[Node]) -> list[list[float]]:
    """FEATURES numbers for each node: tags, attribute words, density, sentences, depth, siblings and ancestors."""
    out: list[list[float]] = []
    for i, node in enumerate(nodes):
        above = nodes[node.parent] if i else node
        up = out[node.parent] if i else [0.0] * FEATURES
        keep = node.tag in KEEP_TAGS or bool(node.words & KEEP_WORDS)
        # An article's name may also say what it is about, such as "post social-studies".
        topic = keep and bool(node.words - KNOWN_WORDS)
        own = [1.0 if node.words & group and not topic else 0.0 for group in DROP_GROUPS]
        # A heading block within the article belongs to it; one of the page does not.
        page_header = float(node.tag == "header" and not up[18])
        drop = float(node.tag in DROP_TAGS or page_header or any(own))
        tag = above.tag if node.tag == "#text" else node.tag
        place = node.place / len(above.children) if i else 0.5
        beside = [nodes[above.children[n]].size if i and 0 <= n < len(above.children) else 0 for n in (node.place - 1, node.place + 1)]
        out.append([
            *own, float(node.tag in DROP_TAGS), page_header, float(keep), float(tag in ("p", "blockquote", "pre")),
            HEADINGS.get(tag, 0.0), float(tag in ("ul", "ol", "li")), math.log1p(node.size),
            node.links / max(1, node.size), node.size / node.elements, float(node.depth), node.size / max(1, above.size),
            place, float(keep and not drop or up[18]), float(drop or up[19]), float(len(above.children)),
            math.log1p(node.longest), node.sentences / max(1, node.texts), *map(math.log1p, beside),
            math.log1p(above.longest), node.longest / max(1, nodes[0].longest),
            float(len(node.words - KNOWN_WORDS))])
    return out
