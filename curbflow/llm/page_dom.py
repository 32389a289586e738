"""A light reading of HTML pages into block elements and the runs of text between them."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from html import unescape

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|noframes|template|svg|iframe|textarea|select|title)\b"
    r"""(?:(?:[^>]*[\s"'])?/>|[^>]*>.*?(?:</(?P=raw)\s*>|\Z))"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
TOKEN = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table menu body".split())

#: Words in tag names, classes, ids and roles, by what they tell about a part of a page.
WORDS = {
    "article": "article story news entry post main content text body prose blog maincontent",
    "menu": "nav navigation menu menubar breadcrumb breadcrumbs toolbar tabs pagination pager toc",
    "edge": "header footer masthead banner contentinfo copyright colophon top bottom head foot",
    "side": "aside sidebar side complementary related recommended more widget rail teaser trending tags",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promoted promotion outbrain taboola",
    "comment": "comment comments discussion disqus reply replies respond reader feedback",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog warning message",
    "form": "form search login signup subscribe subscription newsletter register input button share social follow",
}
GROUP_OF = {word: k for k, words in enumerate(WORDS.values()) for word in words.split()}
TAGS = {tag: k for k, tag in enumerate("p h1 h2 h3 h4 h5 h6 li ul ol div section article main blockquote pre table td nav footer header aside form".split(), 1)}


@dataclass
class Node:
    """A block element; texts are (position in the page, text, characters of it inside links)."""

    tag: str
    parent: int
    depth: int
    place: int
    groups: list[int]
    hidden: bool = False
    children: int = 0
    texts: list[tuple[int, str, int]] = field(default_factory=list)


def read_page(html: str) -> list[Node]:
    """The block elements of a page in the order of their start tags; the first stands for the page."""
    nodes = [Node("body", -1, 0, 0, [0] * len(WORDS))]
    current, links, parts, linked, runs, at = 0, 0, [], 0, 0, 0

    def end_run() -> None:
        nonlocal parts, linked, runs
        if parts and (text := " ".join("".join(parts).split())):
            nodes[current].texts.append((runs, text, linked))
            runs += 1
        parts, linked = [], 0

    def opened(tags: frozenset | tuple, within: frozenset) -> int:
        """The nearest open element of ``tags`` that isn't outside one of ``within``, or -1."""
        node = current
        while node > 0 and nodes[node].tag not in tags:
            if nodes[node].tag in within:
                return -1
            node = nodes[node].parent
        return node if node > 0 else -1

    for match in MARKUP.finditer(html):
        if match.start() > at:
            text = unescape(html[at:match.start()])
            parts.append(text)
            linked += len(text) if links else 0
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        closing = bool(match["end"])
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            continue
        end_run()
        if tag == "head":  # Its end tag may be missing; what it can hold has no text of the page.
            continue
        if tag in ("html", "body"):
            if not closing:
                nodes[0].groups = _groups(tag, match["attributes"], nodes[0])
            continue
        if closing:
            if (node := opened((tag,), frozenset())) > 0:
                current = nodes[node].parent
            continue
        links = 0
        if tag in ENDS_PARAGRAPH and (node := opened(("p",), ENDS_PARAGRAPH - {"p"})) > 0:
            current = nodes[node].parent
        if tag in SIBLINGS and (node := opened(SIBLINGS[tag], LISTS)) > 0:
            current = nodes[node].parent
        if tag in VOID:
            continue
        parent = nodes[current]
        child = Node(tag, current, parent.depth + 1, parent.children, [])
        child.hidden = parent.hidden
        child.groups = _groups(tag, match["attributes"], child)
        parent.children += 1
        nodes.append(child)
        current = len(nodes) - 1
    parts.append(unescape(html[at:]))
    end_run()
    return nodes


def _groups(tag: str, attributes: str, node: Node) -> list[int]:
    """How many words of each group the tag and its attributes hold. Marks the node if it is hidden."""
    counts = [0] * len(WORDS)
    words = [tag]
    if attributes.strip():
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                node.hidden = True
            elif name in ("class", "id", "role"):
                words += [w.lower() for w in TOKEN.findall(value)]
    for word in words:
        if word in GROUP_OF:
            counts[GROUP_OF[word]] += 1
    return counts


def node_features(nodes: list[Node]) -> list[list[float]]:
    """Features of each element: its subtree's text, links and elements, attribute words of it and those above, depth, siblings."""
    count = len(nodes)
    characters, linked, elements, paragraphs, stops = ([0] * count for _ in range(5))
    for i in range(count - 1, -1, -1):
        node = nodes[i]
        for _, text, in_links in node.texts:
            characters[i] += len(text)
            linked[i] += min(in_links, len(text))
            stops[i] += text.count(".") + text.count(",")
        elements[i] += 1
        paragraphs[i] += node.tag == "p"
        if i:
            for total in (characters, linked, elements, paragraphs, stops):
                total[node.parent] += total[i]
    above: list[list[int]] = []
    rows = []
    whole = characters[0] + 1
    for i, node in enumerate(nodes):
        parent = max(node.parent, 0)
        above.append([min(3, a + g) for a, g in zip(above[parent], nodes[parent].groups, strict=True)] if i else [0] * len(WORDS))
        own = characters[i] + 1
        rows.append([
            TAGS.get(node.tag, 0), node.depth, node.place, nodes[parent].children, node.children, math.log(own), own / whole, own / (characters[parent] + 1),
            linked[i] / own, linked[parent] / (characters[parent] + 1), own / elements[i], paragraphs[i], paragraphs[parent], stops[i] / own,
            TAGS.get(nodes[parent].tag, 0), *node.groups, *above[i]])
    return rows
