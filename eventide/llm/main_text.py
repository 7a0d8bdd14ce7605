"""The main text of web pages by a minimum cut.

A page is cut into blocks of text. A linear classifier gives each block a cost for either label, content or boilerplate,
from the elements it lies in, their class names, its links and its sentences. The costs become capacities to the two ends of
a network, and blocks that follow each other or share a parent element are joined by edges, which make it costly to label
them differently. The minimum cut of the network is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page. The first go on to the end of the page if nothing closes them; of the
# others, only what is closed is left out.
_RAW, _SILENT = "script|style|noscript|iframe|textarea|title", "template|svg|object|canvas|select|button"
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
_PART = re.compile(rf"<!--.*?(?:-->|$)|<({_RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)|<({_SILENT})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?</\2\s*>"
                   rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({_ATTRIBUTES})>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
# Elements that stay within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that can hold blocks and so are parents; others, such as p, may be left open.
HOLDERS = frozenset("article aside blockquote body details div dl fieldset figure footer form header html main menu nav ol "
                    "section table ul".split())
ASIDE = frozenset("nav footer aside menu".split())
# Class names of boilerplate. Those of a place in the page are often part of a longer name for something else, such as
# "section-header" or "has-sidebar", and then say little.
PLACES = re.compile(r"(?<=[_-])(?:banner|footer|header|menu|nav\w*|notice|search|sidebar|toolbar|widget)(?![^\s_-])"
                    r"|(?<![^\s_-])(?:banner|footer|header|menu|nav\w*|notice|search|sidebar|toolbar|widget)(?=[_-])", re.I)
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|login|menu|modal|"
    r"nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|related|repl(?:y|ies)|respond|search|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# The classifier: what speaks for content, and against it.
WEIGHTS = {"constant": -0.5, "article": 5.0, "aside": -12.0, "named": -8.0, "place": -2.0, "links": -3.0, "sentence": 1.0, "length": 1.0}
# Cost of different labels for neighbours in the page, and for neighbours within one parent.
NEXT, SIBLING = 0.3, 0.7


@dataclass
class Block:
    text: str
    parent: int
    article: bool
    aside: bool
    # What class names say, and what those say that may belong to a wrapper of the whole text.
    names: float
    around: float
    links: float

    def score(self) -> float:
        """Positive for content; what the other label costs."""
        w = WEIGHTS
        return (w["constant"] + w["article"] * self.article + w["aside"] * self.aside + self.names + self.around
                + w["links"] * self.links
                + w["sentence"] * self.text.endswith((".", "!", "?", "…", ":", "。")) + w["length"] * min(1, len(self.text) / 100))


def named(names: str) -> tuple[float, float]:
    """What the class names of an element add to the scores in it: those of boilerplate, and those of places."""
    rest = PLACES.sub("", names)
    return (WEIGHTS["named"] * bool(ASIDE_NAMES.search(rest)), WEIGHTS["place"] * (rest != names))


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text in order, white space turned into single spaces.

    Names around an article tell it from other articles, such as comments. If they leave no article, or no text at all,
    they belong to a wrapper of the page and don't count.
    """
    found: list[Block] = []
    held: list[str] = []
    # Open elements: name, number, whether within an article and within an aside, and what names say in and around it.
    stack = [("", 0, False, False, 0.0, 0.0)]
    number = linked = in_link = 0

    def close() -> None:
        nonlocal linked
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                _, parent, article, aside, names, around = stack[-1]
                found.append(Block(text, parent, article, aside, names, around, min(1.0, linked / len(text))))
            held.clear()
        linked = 0

    for part in _PART.finditer(page):
        raw, silent, ending, name, attributes, text = part.groups()
        if text:
            held.append(text)
            linked += len(text.strip()) * in_link
        elif name:
            name = name.lower()
            if name == "a":
                in_link = int(not ending)
            if name in INLINE:
                if name in ("br", "img"):
                    held.append(" ")
                continue
            close()
            in_link = 0
            if name not in HOLDERS:
                continue
            if ending:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
            elif not attributes.endswith("/"):
                number += 1
                _, _, article, aside, names, around = stack[-1]
                aside = aside or name in ASIDE or (name == "header" and not article)
                if name in ("article", "main"):
                    if not article:
                        names, around = 0.0, min(names, around)
                    article = True
                elif name not in ("body", "html"):
                    own = " ".join(x.strip("\"'") for x in _NAMES.findall(attributes)) if attributes else ""
                    sure, place = named(own) if own else (0.0, 0.0)
                    names = min(names, sure, WEIGHTS["named"] * (name == "form"))
                    around = min(around, place)
                stack.append((name, number, article, aside, names, around))
        elif raw or silent and silent.lower() not in ("svg", "button"):
            close()
    close()
    if not any(b.score() > 0 for b in [b for b in found if b.article] or found):
        for b in found:
            b.around = 0.0
    return found


def cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A positive score is the capacity from the source, a negative one that to the sink; edges hold both ways. Each node with
    flow to give sends it to the nearest nodes that can take it. Once none is left in its reach, nothing can ever leave that
    reach again: it stays with the source and is not searched any more.
    """
    rest = list(scores)
    flow: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), capacity in edges.items():
        flow[a][b] = flow[a].get(b, 0) + capacity
        flow[b][a] = flow[b].get(a, 0) + capacity
    kept = [False] * len(scores)
    for source in range(len(scores)):
        while rest[source] > 1e-9 and not kept[source]:
            came, queue, end = {source: -1}, deque([source]), None
            while queue and end is None:
                a = queue.popleft()
                for b, capacity in flow[a].items():
                    if capacity > 1e-9 and b not in came and not kept[b]:
                        came[b] = a
                        if rest[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for a in came:
                    kept[a] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            amount = min(rest[source], -rest[end], *(flow[a][b] for a, b in steps))
            rest[source] -= amount
            rest[end] += amount
            for a, b in steps:
                flow[a][b] -= amount
                flow[b][a] += amount
    return kept


def main_text(page: str | None) -> str:
    """The blocks of ``page`` that the cut leaves as content, a line each; empty for a page without any."""
    blocks = blocks_of(page or "")
    edges, latest = {}, {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT
        if block.parent in latest:
            pair = latest[block.parent], i
            edges[pair] = edges.get(pair, 0) + SIBLING
        latest[block.parent] = i
    kept = cut([b.score() for b in blocks], edges)
    return "\n".join(b.text for b, k in zip(blocks, kept) if k)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of its column ``html``, in place of ``html``. Null pages have an empty text."""
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p) for p in batch.column(batch.num_columns - 1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*others, "text"])

    others = [c for c in pages.columns if c not in ("html", "text")]
    return pages.select(*others, F.col("html").cast("string").alias("_html")).mapInArrow(
        extract, pages.select(*others, F.lit("").alias("text")).schema)
