"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block elements. The first pass decides the clear cases by
stop-word density, length, link density and the element a block stands in; short or doubtful
blocks stay open. The second pass gives each open block the label of its nearest decided
neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of the languages expected.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have in is it not of on or that the this to was were will with you
    au aux avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui se sur un une
    als auf auch das dem den der des die ein eine er es für im in ist mit nicht sich sie und von war zu
    al como con de del el en es la las lo los más no para por que se su un una y""".split()
)
#: A text of fewer characters is short, and of more than LONG is long.
SHORT, LONG = 70, 200
STOP_DENSITY = 0.2
LINK_DENSITY = 0.5

#: Elements that start a new block.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
#: Elements that hold blocks and must be closed.
CONTAINERS = frozenset("article aside details dialog div fieldset footer form header main menu nav ol search section table ul".split())
EDGES = frozenset("dialog header menu search".split())
#: Names in class, id or role attributes of what surrounds an article.
EDGE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|disqus|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination"
    r"|popup|promo|promoted|promotion|recommended|related|repl(?:y|ies)|search|share|sharing|sidebar|signup|social|sponsor"
    r"|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[\s_-])", re.I)

#: Names that only say what an element has, or in what state that is.
STATE_NAMES = re.compile(r"(?:has|no|with|without|is)[_-].*|.*[_-](?:closed|open|opened|enabled|disabled|on|off|count)", re.I)

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|button|svg|iframe|object|title|head)(?=[\s/>])[^>]*+>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:_-]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Elements that run to the end of the page if nothing closes them.
ENDLESS = frozenset("script style".split())
#: Elements that cannot hold their like: the next opening tag ends them too.
UNNESTED = frozenset("button select".split())
_LINK = re.compile(r"<(/?)a(?=[\s/>])", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)", re.I)


@dataclass
class Block:
    text: str
    linked: int  # characters within links
    section: int  # number of the container that sets the block's place
    place: str  # "main", "edge", "out" or "" where no container tells; see _place


def _names(attributes: str) -> str:
    """The names in class, id and role attributes that say what an element is."""
    if not attributes:
        return ""
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).split()
    return " ".join(n for n in names if not STATE_NAMES.fullmatch(n))


def _place(name: str, attributes: str, outer: str) -> str:
    """Where the blocks of a container stand, given where the container itself does.

    "named" is what a name alone marks as comments. An article within it is "inner": comments are
    often articles themselves, but if the page has no other, it is the main text after all.
    """
    names = _names(attributes)
    if _HIDDEN.search(_NAMED.sub("", attributes)) or outer == "out":
        return "out"
    if COMMENT_NAMES.search(names):
        return "named"
    if name in ("article", "main"):
        return "inner" if outer in ("named", "inner") else "main"
    if outer == "named" or name == "header" and outer in ("main", "inner"):
        return outer
    if name == "form":  # some pages are one large form
        return "edge" if outer in ("main", "inner") else outer
    if name in ("aside", "nav", "footer"):
        return "out"
    return "edge" if name in EDGES or EDGE_NAMES.search(names) else outer


def blocks(html: str) -> list[Block]:
    """The blocks of a page that hold text, in page order, with character references decoded."""
    found: list[Block] = []
    open_containers: list[tuple[str, str, int]] = []
    open_names: Counter[str] = Counter()
    place, section, sections = "", 0, 0
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, linked, section, place))
        parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = unescape(piece)
            parts.append(piece)
            if in_link:
                linked += len(piece.strip())

    never_closed: set[str] = set()  # names without a further closing tag
    at = 0
    while m := _MARKUP.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        if raw := m["raw"]:
            raw = raw.lower()
            if raw in never_closed or raw == "svg" and m[0].endswith("/>"):
                continue
            ended = re.compile(rf"<(?:/{raw}\s*>|{raw}(?=[\s/>]))" if raw in UNNESTED else rf"</{raw}\s*>", re.I).search(html, at)
            if ended and ended[0][1] == "/":
                at = ended.end()
            elif raw in ENDLESS:
                at = len(html)
            elif not ended:
                never_closed.add(raw)
            continue
        name = (m["name"] or "").lower()
        if name == "a":
            # A link may hold whole blocks, but only if something closes it before the next one.
            after = None if m["end"] else _LINK.search(html, at)
            in_link = bool(after and after[1])
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close()
            if name not in CONTAINERS:
                continue
            if not m["end"]:
                open_containers.append((name, place, section))
                open_names[name] += 1
                inner = _place(name, m["attributes"], place)
                if inner != place or name in ("article", "main"):
                    sections += 1
                    section = sections
                place = inner
            elif open_names[name]:
                while True:
                    last, place, section = open_containers.pop()
                    open_names[last] -= 1
                    if last == name:
                        break
    add(html[at:])
    close()
    return found


def _decide(block: Block) -> bool | None:
    """First pass: whether a block is main text, or None if that is open."""
    if block.place in ("edge", "out", "named", "inner"):
        return False
    n = len(block.text)
    if block.linked > LINK_DENSITY * n:
        return None if block.place == "main" else False
    if n < SHORT:
        return None
    tokens = block.text.lower().split()
    if sum(w.strip(".,;:!?\"'()#*$%&|<>") in STOP_WORDS for w in tokens) >= STOP_DENSITY * len(tokens):
        return True
    return False if n > LONG and not block.place else None


def main_blocks(found: list[Block]) -> list[Block]:
    """The blocks of the main text.

    An open block takes the label of the nearest decided block of its section, of two equally
    near ones the main text's. In a section without a decided block, what stands in an article
    is main text, and elsewhere the nearest decided block of the page counts; a page without
    any decided block is main text as a whole. If a page has an article, the rest is left out.
    """
    if not any(b.place == "main" for b in found):
        found = [replace(b, place="main") if b.place == "inner" else b for b in found]
    article = any(b.place == "main" for b in found)
    labels = [False if article and b.place != "main" else _decide(b) for b in found]

    def nearest(of: list[int]) -> dict[int, bool]:
        """The label for each open block among ``of``; none if no block there is decided."""
        near: dict[int, tuple[int, bool]] = {}
        for order in (range(len(of)), range(len(of) - 1, -1, -1)):
            last = None
            for k in order:
                if labels[of[k]] is not None:
                    last = k
                elif last is not None:
                    option = (abs(k - last), not labels[of[last]])
                    near[of[k]] = min(near.get(of[k], option), option)
        return {i: not bad for i, (_, bad) in near.items()}

    sections: dict[int, list[int]] = {}
    for i, b in enumerate(found):
        sections.setdefault(b.section, []).append(i)
    taken: dict[int, bool] = {}
    for of in sections.values():
        taken |= nearest(of)
    for i, label in nearest(list(range(len(found)))).items():
        taken.setdefault(i, label or found[i].place == "main")
    return [b for i, b in enumerate(found) if (taken.get(i, True) if labels[i] is None else labels[i])]


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks separated by an empty line; empty if there is none."""
    return "\n\n".join(b.text for b in main_blocks(blocks(html or "")))


def main_text_of(html: Column) -> Column:
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return F.pandas_udf(extract, "string")(html)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` without the column ``html`` and with the main text in the column ``into``.

    A null or empty page gives an empty text. A column that already has the name ``into`` is
    replaced. Repeated rows stay, and an empty table gives an empty result.
    """
    kept = [c for c in pages.columns if c not in (html, into)]
    return pages.select(*[F.col(f"`{c}`") for c in kept], main_text_of(F.col(html)).alias(into))
