"""The main text of web pages, from containers that the pages of a host agree on."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.urls import host_of
from transitlake.session import materialize

# Elements whose content is never part of an article.  Those inside a line of text don't end it.
SKIPPED = {"aside", "dialog", "footer", "form", "head", "menu", "nav"}
SKIPPED_INLINE = {"button", "canvas", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea"}
# Words in a class, id or role that mark such content.  An id often says what a part is about, as in "related-work", so all
# of its words must be of this kind, or say nothing about the subject.
SKIPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pagination",
    "popup", "promo", "promotion", "related", "replies", "respond", "responses", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
VAGUE_NAMES = {"area", "bar", "block", "box", "container", "form", "inner", "links", "list", "main", "outer", "posts", "section", "wrap", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
BLOCKS = CONTAINERS | SKIPPED | {
    "address", "blockquote", "caption", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hr", "html", "li", "ol", "p", "pre", "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul",
}
# A start tag of the first kind ends an open element of these kinds.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
VOID = {"hr"}

_NAME = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The text of a page outside skipped elements, as blocks in a tree of containers.

    Containers of one name next to each other are one node.  A node knows its parent and comes after it, so sums
    over the tree take one pass from the last node to the first, however deep it is.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.names, self.parents = [""], [0]
        self.children: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str, int]] = []  # node, text, linked characters
        self.open: list[tuple[str, int, bool]] = []  # element, node around it, whether it is skipped
        self.count: Counter[str] = Counter()  # open elements by name
        self.node = self.skipped = 0
        self.inline: list[str] = []  # open elements that are skipped within a line
        self.text: list[str] = []
        self.linked = self.in_link = 0
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.skipped:
            self.blocks.append((self.node, text, min(self.linked, len(text))))
        self.text, self.linked, self.in_link = [], 0, 0

    def leave(self) -> str:
        tag, self.node, skipped = self.open.pop()
        self.skipped -= skipped
        self.count[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SKIPPED_INLINE:
            self.inline.append(tag)
        elif tag == "a":
            self.in_link = 1
        elif tag == "br":
            self.text.append("\n")
        if tag not in BLOCKS:
            return
        self.inline = []  # an element within a line ends with it, also if its end tag is missing
        self.flush()
        ended = CLOSES.get(tag, {"p"})
        while self.open and self.open[-1][0] in ended:
            self.leave()
        if tag in VOID:
            return
        names = {key: (value or "").lower() for key, value in attrs if key in ("class", "id", "role", "hidden")}
        kind = {w for key in ("class", "role") for w in _NAME.findall(names.get(key, ""))}
        subject = set(_NAME.findall(names.get("id", "")))
        named = kind & SKIPPED_NAMES or (subject & SKIPPED_NAMES and subject <= SKIPPED_NAMES | VAGUE_NAMES)
        skipped = tag in SKIPPED or "hidden" in names or (tag == "header" and not self.count["article"] + self.count["main"]) or (
            tag not in HEADINGS | {"article", "body", "html", "main"} and bool(named) and not {"has", "no", "with"} & kind)
        self.open.append((tag, self.node, skipped))
        self.skipped += skipped
        self.count[tag] += 1
        if tag in CONTAINERS:
            key = self.node, ".".join([tag, *sorted(kind | subject)])
            self.node = self.children.setdefault(key, len(self.names))
            if self.node == len(self.names):
                self.names.append(key[1])
                self.parents.append(key[0])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SKIPPED_INLINE:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.inline:
            del self.inline[self.inline.index(tag):]
        elif tag == "a":
            self.in_link = 0
        if tag in BLOCKS:
            self.inline = []
            self.flush()
            if self.count[tag]:
                while self.leave() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self.inline:
            self.text.append(data)
            self.linked += self.in_link * len(data.strip())

    def best_container(self) -> str | None:
        """The path of the article: from the innermost container with most of a page's unlinked text outwards.

        The article is at least the ``article`` or ``main`` element around that container, and never
        reaches beyond the outermost of them.  It grows by title, lead and other parts beside it, as long
        as most of what an outer container adds is not linked.  The ``body`` is taken only if all
        that it adds stands directly in it, since its other containers are other parts of the page.

        A path names the elements from the outermost in, each with the words of its class and
        id.  Digits are left out, so numbered containers of one template share a path.
        """
        size, linked, count = ([0] * len(self.names) for _ in range(3))  # of a node and all below it
        for node, text, links in self.blocks:
            size[node] += len(text)
            linked[node] += links
            count[node] += 1
        direct = count.copy()
        for node in range(len(self.names) - 1, 0, -1):
            for sums in (size, linked, count):
                sums[self.parents[node]] += sums[node]
        path, most = [], size[0] - linked[0]
        # containers with over half of the text lie within each other, and each comes after the one around it
        inner = max((node for node in range(1, len(self.names)) if 2 * (size[node] - linked[node]) > most), default=0)
        while inner:
            path.append(inner)
            inner = self.parents[inner]
        if not path:
            return None
        path.reverse()
        elements = [self.names[node].split(".")[0] for node in path]
        named = [depth for depth, element in enumerate(elements, 1) if element in ("article", "main")]
        best = max(named, default=len(path))
        for depth in range(best - 1, min(named, default=1) - 1, -1):
            outer, taken = path[depth - 1], path[best - 1]
            added = count[outer] - count[taken]
            if not added:
                continue
            if 2 * (linked[outer] - linked[taken]) >= size[outer] - size[taken]:
                break
            if elements[depth - 1] == "body" and added > direct[outer]:
                break
            best = depth
        return "/".join(self.names[node] for node in path[:best])

    def text_in(self, container: str | None) -> str | None:
        """The blocks of the container with this path, one to a line; None if the page has none."""
        node: int | None = 0
        for name in container.split("/") if container else ():
            node = self.children.get((node, name))
            if node is None:
                return None
        within = [False] * len(self.names)
        for i, parent in enumerate(self.parents):
            within[i] = i == node or (i > 0 and within[parent])
        found = [text for i, text, _ in self.blocks if within[i]]
        return "\n".join(found) if found else None


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text)``: the article of every page, one block to a line.

    First every page names the container that holds most of its text, and the pages of a
    host vote.  Then the text of the winning container is taken from every page of
    the host, so a page whose comments or teasers outweigh a short article still gives the article.  A
    page without that container gives the one that it named itself.

    White space inside a block becomes one space, and character references are decoded.
    Null, empty and textless pages give an empty text.  Pages without a host vote together.
    Repeated rows each give a row; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [Page(html.as_py() or "").best_container() for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.string())], ["host", "container"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, container in zip(batch["html"], batch["container"], strict=True):
                page = Page(html.as_py() or "")
                text = page.text_in(container.as_py()) if container.as_py() else None
                texts.append(text if text is not None else page.text_in(page.best_container()) or "")
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], [id_col, url_col, "text"])

    votes = rows.select("host", "html").mapInArrow(name, "host string, container string").where("container is not null")
    votes = votes.groupBy("host", "container").agg(F.count("*").alias("votes"))
    winners = votes.groupBy("host").agg(F.max_by("container", F.struct("votes", "container")).alias("container"))
    # written first, so that its size is known when the join with the pages is planned
    chosen = rows.join(materialize(winners, "containers"), "host", "left")
    return chosen.select("id", "url", "html", "container").mapInArrow(
        extract, f"`{id_col}` {types['id']}, `{url_col}` {types['url']}, text string")
