"""Main text of web pages by tag-path ratios.

Text nodes that share a root-to-leaf tag path usually play the same part on a
page. Each path gets two ratios, text length and punctuation per node. Both
are smoothed with those of the path's container, so that a short heading
counts with the article around it, and fused into one score. Lists and tables also
count with the text beside them, unless they are made of links, as menus are.
Paths that reach a share of the best score hold the content.

Names such as ``sidebar`` or ``comments`` lower a path's score by a factor. They
do not count for an element that holds most of a page's text, such as a body
that is named for the sidebar in it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from math import log1p

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never read as part of the page.
UNREAD = frozenset("title script style noscript template button select textarea iframe svg "
                   "object".split())
#: Elements that hold other parts of a page; one with nothing else has no main text.
BESIDE = frozenset("nav header footer aside dialog menu".split())
#: Tags and words of class, id and role attributes that hint at such parts.
HINTS = BESIDE | frozenset("form ad ads advert adverts advertisement banner sponsor sponsored promo "
                           "navigation breadcrumb breadcrumbs sidebar cookie cookies consent notice "
                           "popup modal newsletter subscribe share sharing social related comment "
                           "comments disqus replies contentinfo search".split())
HINTED = "!"  # begins the step of such an element in a path
#: An element on the left ends open elements on the right.
CLOSES = {tag: frozenset({"p"}) for tag in
          "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
          "main nav ol p pre section table ul".split()}
CLOSES |= {"li": frozenset({"li", "p"}), "dt": frozenset({"dt", "dd", "p"}),
           "dd": frozenset({"dt", "dd", "p"}), "tr": frozenset({"tr", "td", "th", "p"}),
           "td": frozenset({"td", "th", "p"}), "th": frozenset({"td", "th", "p"})}
#: An element on the left does not end anything outside its nearest one of these.
SCOPES = frozenset("table ul ol dl article section div body main blockquote".split())
CONTENT = frozenset({"article", "main"})
#: Lists and tables, and what they consist of.
LISTED = frozenset("ul ol dl li dt dd table caption thead tbody tfoot tr td th".split())
PUNCTUATION = frozenset(".,;:!?。，、；：！？…")


@dataclass(frozen=True)
class Ratios:
    """container: weight of the container's ratios in a path's own ones.
    threshold: share of the best score that content paths reach.
    marked: factor for paths inside an article or main element.
    beside: factor for each element around a path whose tag or names hint at
    another part of the page.
    most: a hint is wrong for an element with this many times the text that no
    hint concerns (as much is enough for an article or main element)."""

    container: float = 0.8
    threshold: float = 0.2
    marked: float = 3.0
    beside: float = 0.001
    most: float = 10.0


class _Nodes(HTMLParser):
    """Collects (path, block number, text, whether in a link) of the text nodes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = []  # tag, path, unread, in a link
        self.nodes: list[tuple[str, int, str, bool]] = []
        self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.block += 1
        ends = CLOSES.get(tag, ())
        for i in range(len(self.open) - 1, -1, -1) if ends else ():
            if self.open[i][0] in ends:
                del self.open[i:]
                break
            if self.open[i][0] in SCOPES:
                break
        if tag in VOID:
            return
        words = {w for name, value in attrs if name in ("class", "id", "role") and value
                 for w in value.lower().replace("-", " ").replace("_", " ").split()}
        _, path, unread, linked = self.open[-1] if self.open else ("", "", False, False)
        hint = "" if HINTS.isdisjoint({tag, *words}) else HINTED
        if tag not in INLINE or hint:
            path = ".".join([f"{path}/{hint}{tag}", *sorted(words)])
        self.open.append((tag, path, unread or tag in UNREAD, linked or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        _, path, unread, linked = self.open[-1] if self.open else ("", "", False, False)
        if not unread:
            self.nodes.append((path, self.block, data, linked))


def tags(path: str) -> list[str]:
    """The tags along a path."""
    return [step.partition(".")[0].removeprefix(HINTED) for step in path.split("/")]


def container(path: str) -> str:
    """The article or main element around a path, or else its parent."""
    steps = path.split("/")
    inner = [i for i, tag in enumerate(tags(path)) if tag in CONTENT]
    return "/".join(steps[:inner[-1] + 1 if inner else -1])


def list_holder(path: str) -> str | None:
    """The block around the whole list or table that a path's container is part of."""
    steps = container(path).split("/")
    n = len(steps)
    while steps and tags(steps[-1])[0] in LISTED:
        steps.pop()
    return "/".join(steps) if len(steps) < n else None


def hints_per_path(nodes: list[tuple[str, int, str, bool]], ratios: Ratios) -> dict[str, int]:
    """How many elements around each path hint at another part of the page."""
    letters: dict[str, int] = defaultdict(int)
    for path, _, text, _ in nodes:
        letters[path] += len(text.strip())
    hinted = {}
    for path in letters:
        steps = path.split("/")
        hinted[path] = {"/".join(steps[:i + 1]) for i, step in enumerate(steps) if step.startswith(HINTED)}
    marked = {path: not CONTENT.isdisjoint(tags(path)) for path in letters}
    while True:
        free = [path for path in letters if not hinted[path] and letters[path]]
        if any(marked[path] for path in free):
            break
        held: dict[str, float] = defaultdict(float)  # by elements that alone hint at their text
        for path, elements in hinted.items():
            if len(elements) == 1 and letters[path]:
                held[min(elements)] += letters[path] * (ratios.most if marked[path] else 1)
        wrong = max((e for e in held if tags(e)[-1] not in BESIDE), key=held.get, default=None)
        if wrong is None or held[wrong] < ratios.most * sum(letters[path] for path in free):
            break
        for elements in hinted.values():
            elements.discard(wrong)
    return {path: len(elements) for path, elements in hinted.items()}


def content_paths(nodes: list[tuple[str, int, str, bool]], ratios: Ratios) -> set[str]:
    """The paths whose smoothed and fused ratios reach the threshold."""
    # nodes, letters, punctuation, letters in links; of paths, and of what a
    # container holds under as many hints
    sums: dict[str | tuple[str, int], list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    hints = hints_per_path(nodes, ratios)
    for path, _, text, linked in nodes:
        if text.strip():
            for key in (path, (container(path), hints[path])):
                s = sums[key]
                s[0] += 1
                s[1] += len(text)
                s[2] += sum(map(text.count, PUNCTUATION))
                s[3] += len(text) if linked else 0
    scores = {}
    for path in [p for p in sums if isinstance(p, str)]:
        own, blocks = sums[path], [(container(path), hints[path])]
        holder = list_holder(path)
        if holder is not None and own[3] <= own[1] / 2:
            blocks += [block for block in (holder, (holder, hints[path]))
                       if block in sums and hints.get(holder, hints[path]) == hints[path]]
        factor = ratios.beside ** hints[path]
        if not CONTENT.isdisjoint(tags(path)):
            factor *= ratios.marked
        for around in map(sums.get, blocks):
            length, points = ((1 - ratios.container) * own[i] / own[0]
                              + ratios.container * around[i] / around[0] for i in (1, 2))
            scores[path] = max(length * (1 + log1p(points)) * factor, scores.get(path, 0))
    best = max(scores, key=scores.get, default="")
    if not BESIDE.isdisjoint(tags(best)):
        return set()
    return {path for path, score in scores.items() if score >= ratios.threshold * scores[best]}


def page_text(html: str, ratios: Ratios = Ratios()) -> str:
    """Main text of one page; blocks are joined by one space."""
    parser = _Nodes()
    parser.feed(html)
    if not parser.rawdata.startswith("<!"):  # a comment left open runs to the end of the page
        parser.close()
    kept = content_paths(parser.nodes, ratios)
    pieces, last = [], None
    for path, block, text, _ in parser.nodes:
        if path in kept:
            pieces.append(text if block == last else f" {text}")
            last = block
    return " ".join("".join(pieces).split())


def main_text(html: Column, ratios: Ratios = Ratios()) -> Column:
    """Main text of every page in a column; null and empty pages give ''. Pages are read
    whole, one at a time, however long they are."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([page_text(p, ratios) if p else "" for p in pages], dtype=object)

    return extract(html)
