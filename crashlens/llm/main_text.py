"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read as blocks of text.  Elements, class names, links and length say
how much each block looks like content or like boilerplate; these are its
capacities from the source and to the sink.  Neighbouring blocks are joined by
edges, stronger ones within the same element.  Maximum flow finds the cheapest
cut, so a short line among paragraphs stays with them, and a long one inside a
menu doesn't.

Forms and names such as "sidebar" also stand on elements that wrap a whole page.
An element that holds most of the page's text outside links is no boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*+"|'[^']*+'|[^"'>])*+|[^>]*)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements whose contents are no text of the page.
_SILENT = set("script style template noscript title textarea select button svg iframe object canvas audio video datalist".split())
#: Elements inside a line of text; all others begin a new block.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks that hold no others.
_LEAVES = set("p li dt dd h1 h2 h3 h4 h5 h6 pre hr tr td th caption figcaption summary link meta base input option source col".split())
_BOILERPLATE_ELEMENTS = set("nav footer aside form menu dialog".split())
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer form login menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promotion related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names that tell what an element has beside or below it, not what it is.
_BESIDE = re.compile(r"\b(?:has|have|with|without|no)[-_][\w-]+|\b[a-z]+[-_](?:open|closed|enabled|disabled)\b")
#: A form, or an element with a name of boilerplate, wraps the page if it holds more than this share of the words outside links.
_FORM_SHARE, _NAMED_SHARE = 0.5, 0.9
_HEADER_NAMES = {"header", "masthead"}
_CONTENT_NAMES = set("article content entry main post story".split())


class Block(NamedTuple):
    text: str
    #: Content if positive, boilerplate if negative, and how surely.
    evidence: int
    #: Counts the elements that hold blocks; equal for blocks of one element.
    parent: int


class _Element(NamedTuple):
    name: str
    attributes: str
    #: Place of the element around it.
    above: int
    #: Number of blocks before it.
    first: int


class _Text(NamedTuple):
    text: str
    #: Number of words, and whether most of the text is in links.
    words: int
    linked: bool
    #: The block's own element, with its attributes, and the place of the one around it.
    leaf: str
    attributes: str
    parent: int


def _context(name: str, attributes: str, above: tuple[int, bool], wraps: bool = False) -> tuple[int, bool]:
    """Evidence from an element and its names, and whether it is boilerplate, which nothing inside it can undo.

    If it ``wraps`` the page, being a form or its names don't make it boilerplate."""
    score, boilerplate = above
    names = {word for value in _NAMES.findall(attributes) for word in re.findall("[a-z]+", _BESIDE.sub("", value.lower()))} if attributes else set()
    if boilerplate:
        return above
    in_content = score > 0
    wraps = wraps or name in ("body", "html", "main")
    if name in _BOILERPLATE_ELEMENTS and not (wraps and name == "form") or names & _BOILERPLATE_NAMES and not wraps or attributes and _HIDDEN.search(attributes):
        return -80, True
    if (name == "header" or names & _HEADER_NAMES) and not in_content:
        return -60, True
    if name in ("article", "main"):
        return 60, False
    return (max(score, 20) if names & _CONTENT_NAMES else score), False


def read_blocks(html: str) -> list[Block]:
    """The page's blocks in order, without markup, scripts or styles."""
    texts, elements, ends = _read(html)
    words = [0, *accumulate(0 if text.linked else text.words for text in texts)]
    contexts = [(0, False)]
    for element, end in zip(elements[1:], ends[1:], strict=True):  # each one after that around it
        share = _FORM_SHARE if element.name == "form" else _NAMED_SHARE
        wraps = words[end] - words[element.first] > share * words[-1]
        contexts.append(_context(element.name, element.attributes, contexts[element.above], wraps))
    blocks = []
    # Short texts are rarely content, but on a page of few words all are short, so there they count for more.
    longest = max((text.words for text in texts if not text.linked and not contexts[text.parent][1]), default=0)
    worth = max(1.0, 24 / max(1, longest))
    for text in texts:
        score, boilerplate = _context(text.leaf, text.attributes, contexts[text.parent]) if text.attributes else contexts[text.parent]
        evidence = score + min(round(text.words * worth), 40) - 8
        if text.linked:
            evidence -= 40
        if text.text[0] == "©":
            evidence -= 40
        if text.leaf[:1] == "h" and not boilerplate:
            evidence += 10
        blocks.append(Block(text.text, evidence, text.parent))
    return blocks


def _read(html: str) -> tuple[list[_Text], list[_Element], list[int]]:
    """The page's texts; its elements that may hold several, the page itself being the first; and the number of texts up to each one's end."""
    texts: list[_Text] = []
    elements, ends = [_Element("", "", 0, 0)], [0]
    inside, open_names = [0], Counter()
    leaf, leaf_attributes = "", ""
    parts: list[str] = []
    linked, in_link, at, end = 0, False, 0, len(html)
    tags_end = html.rfind(">") + 1  # what is not closed is no tag

    def close_block() -> None:
        nonlocal parts, linked
        words = unescape("".join(parts)).split()
        if words:
            text = " ".join(words)
            texts.append(_Text(text, len(words), linked > len(text) / 2, leaf, leaf_attributes, inside[-1]))
        parts, linked = [], 0

    while at < end:
        found = _TAG.search(html, at, tags_end) if at < tags_end else None
        text = html[at : found.start() if found else end]
        if text:
            parts.append(text)
            if in_link:
                linked += len(text)
        if not found:
            break
        at = found.end()
        closing, name, attributes = found.groups()
        if not name:
            continue
        name = name.lower()
        if name in _INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        if name in _SILENT:
            if not closing and not attributes.endswith("/"):
                close = re.compile(f"</{name}", re.I).search(html, at)
                at = close.start() if close else end
            continue
        close_block()
        in_link = False
        leaf = leaf_attributes = ""
        if name in _LEAVES:
            if not closing:
                leaf, leaf_attributes = name, attributes
        elif not closing:
            elements.append(_Element(name, attributes, inside[-1], len(texts)))
            ends.append(0)
            inside.append(len(elements) - 1)
            open_names[name] += 1
        elif open_names[name]:
            closed = ""
            while closed != name:
                place = inside.pop()
                closed, ends[place] = elements[place].name, len(texts)
                open_names[closed] -= 1
    close_block()
    for place in inside:
        ends[place] = len(texts)
    return texts, elements, ends


def content_side(evidence: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The source's side of the minimum cut; ``edges`` have two nodes and a capacity, which holds both ways.

    Flow runs from nodes with positive evidence to those with negative, in
    phases: each sends all it can along shortest paths."""
    left = list(evidence)
    links: list[list[list[int]]] = [[] for _ in evidence]  # for each node: other node, capacity left, place of the way back
    for a, b, capacity in edges:
        links[a].append([b, capacity, len(links[b])])
        links[b].append([a, capacity, len(links[a]) - 1])
    while True:
        level = [0 if x > 0 else -1 for x in left]
        queue = deque(i for i, x in enumerate(left) if x > 0)
        reached = False
        while queue:
            i = queue.popleft()
            for j, capacity, _ in links[i]:
                if capacity > 0 and level[j] < 0:
                    level[j] = level[i] + 1
                    reached |= left[j] < 0
                    queue.append(j)
        if not reached:
            return [x >= 0 for x in level]
        following = [0] * len(left)
        for source in [i for i, x in enumerate(left) if x > 0]:
            path: list[list[int]] = []
            node = source
            while left[source] > 0:
                if left[node] < 0:
                    sent = min(left[source], -left[node], *(link[1] for link in path))
                    left[source] -= sent
                    left[node] += sent
                    for link in path:
                        link[1] -= sent
                        links[link[0]][link[2]][1] += sent
                    path, node = [], source
                elif following[node] == len(links[node]):
                    if not path:
                        break
                    path.pop()
                    node = path[-1][0] if path else source
                    following[node] += 1
                else:
                    link = links[node][following[node]]
                    if link[1] > 0 and level[link[0]] == level[node] + 1:
                        path.append(link)
                        node = link[0]
                    else:
                        following[node] += 1


def main_text(html: str | None) -> str:
    """The content blocks, a line each.  A null page has none."""
    blocks = read_blocks(html or "")
    # Neighbours of one element whose evidence points the same way are one node.
    node, evidence, parents, edges, latest = [], [], [], [], {}
    for block in blocks:
        if not parents or parents[-1] != block.parent or (evidence[-1] > 0) != (block.evidence > 0):
            here = len(parents)
            if here:
                edges.append((here - 1, here, 15 if parents[-1] == block.parent else 4))
            if latest.get(block.parent, here - 1) != here - 1:
                edges.append((latest[block.parent], here, 10))
            latest[block.parent] = here
            parents.append(block.parent)
            evidence.append(0)
        evidence[-1] += block.evidence
        node.append(len(parents) - 1)
    content = content_side(evidence, edges)
    return "\n".join(block.text for block, i in zip(blocks, node, strict=True) if content[i])


def extracted_text(html: Column) -> Column:
    """The main text of a whole page."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``; the text is empty if a page has none.

    Repeated rows are kept, other columns ignored.  An empty table gives an empty result."""
    return pages.select("page_id", "url", extracted_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
