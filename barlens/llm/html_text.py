"""Main text of web pages by minimum-cut labelling of their text blocks.

Every block gets a cost for either label from a logistic classifier over simple
page features; these are the capacities of its edges to the two terminals. The
classifier can be fitted on pages whose text is known. Neighbouring blocks, and
blocks of one parent element, are joined by smoothness edges, so labels change
where the page structure changes. The maximum flow separates the content from
the boilerplate at the least total cost.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end the running block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split())
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN_TAGS = frozenset("head title script style noscript template svg math iframe object canvas audio video button select textarea".split())
#: Elements that hold an article, and those that hold anything else.
CONTENT_TAGS = frozenset("article main".split())
CHROME_TAGS = frozenset("nav footer aside header form menu dialog".split())
#: Words of a class, id or role that mark menus, notices, adverts and comments.
CHROME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies"
    " consent disqus footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo promoted related reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget".split())

#: Elements whose class, id or role says what they hold; on a paragraph it often means something else.
MARKED_TAGS = frozenset("article aside center details div dl fieldset figure ol section table ul".split())
#: First words of class names that tell about the surroundings: a "has-sidebar" is none.
RELATIVE_WORDS = frozenset("has no with without".split())

#: Log odds of content, for every block and for each feature of ``BlockReader.features``.
WEIGHTS = (2.0, -6.0, -5.0, -4.0, -1.0, 2.0)
SHORT = 80  # characters
SAMPLE_PAGES = 2000  # pages with a known text that the classifier learns from
TRUST = 0.2  # how firmly it holds on to ``WEIGHTS``, for each block
NEAR, SIBLING = 1.0, 0.5


class BlockReader(HTMLParser):
    """Collects a page's text blocks, their costs and their smoothness edges."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [("", False, 0, False, 0)]  # tag, in content, number of the mark around it, hidden, element number
        self.elements = self.links = self.low = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[str] = []
        self.facts: list[tuple[bool, int, float, bool, float]] = []
        self.marks = [(0, False)]  # of each element that seems to be boilerplate: the one around it, and whether that may be wrong
        self.plain = [0]  # characters outside of links in each of them
        self.titled: set[int] = set()  # those that hold a main heading
        self.edges: list[tuple[int, int, float]] = []
        self.parents: dict[int, int] = {}
        self.depth = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCK_TAGS or tag == "body":
            self.flush()
            if tag != "html":
                self._close({"head"}, set())
        if tag in BLOCK_TAGS:
            self._close({"p", tag} if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else {"p"}, {"ul", "ol", "dl", "table"} if tag != "p" else set())
        if tag in VOID_TAGS:
            return
        _, content, mark, hidden, _ = self.stack[-1]
        names = " ".join(value.lower() for name, value in attrs if name in ("class", "id", "role") and value).split() if tag in MARKED_TAGS else []
        words = [w for w in (re.findall("[a-z]+", name) for name in names) if w and w[0] not in RELATIVE_WORDS]
        if tag in CHROME_TAGS or any(CHROME_WORDS.intersection(w) for w in words):
            self.marks.append((mark, tag == "form" or tag not in CHROME_TAGS))
            self.plain.append(0)
            mark = len(self.marks) - 1
        if tag in ("h1", "main"):
            self.titled.add(mark)
        content = content or tag in CONTENT_TAGS
        self.elements += 1
        self.links += tag == "a"
        self.stack.append((tag, content, mark, hidden or tag in HIDDEN_TAGS, self.elements))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.flush()
        self._close({tag}, set())

    def handle_data(self, data):
        if not self.stack[-1][3]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # as browsers read a "<![" outside of scripts

    def _close(self, tags: set[str], scope: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``scope`` is opened inside it."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in scope:
                return
            if self.stack[i][0] in tags:
                self.links -= sum(x[0] == "a" for x in self.stack[i:])
                del self.stack[i:]
                self.low = min(self.low, i)
                return

    def flush(self) -> None:
        """End the running block."""
        text, linked = " ".join("".join(self.parts).split()), self.linked
        self.parts, self.linked = [], 0
        if not text:
            return
        _, content, mark, _, _ = self.stack[-1]
        self.plain[mark] += max(0, len(text) - linked)
        sentences = len(re.findall(r"[.!?…。](?:\s|$)", text))
        self.facts.append((content, mark, min(1.0, linked / len(text)), len(text) <= SHORT, min(4, sentences) / 4))
        self.blocks.append(text)
        now, depth = len(self.blocks) - 1, len(self.stack)
        self.low = min(self.low, depth)
        if now:
            self.edges.append((now - 1, now, NEAR / (1 + self.depth + depth - 2 * self.low)))
        parent = self.stack[-2][4] if len(self.stack) > 1 else 0
        if self.parents.get(parent, now) < now - 1:
            self.edges.append((self.parents[parent], now, SIBLING))
        self.parents[parent] = now
        self.depth = self.low = depth

    def features(self) -> np.ndarray:
        """A row for each block: 1, whether it lies in boilerplate, outside of the page's article, its share of links, whether it is short, its sentences.

        A form, or an element with a telling class, that holds the main heading and
        most of the page is a wrapper and no boilerplate. Without such a heading
        it must hold nearly all of the page.
        """
        inside, titled = list(self.plain), set(self.titled)
        for mark in range(len(self.marks) - 1, 0, -1):
            inside[self.marks[mark][0]] += inside[mark]
            if mark in titled:
                titled.add(self.marks[mark][0])
        chrome = [False]
        for mark, (around, doubtful) in enumerate(self.marks[1:], 1):
            wrapper = doubtful and inside[mark] > (0.5 if 0 in titled else 0.9) * inside[0] and (mark in titled or 0 not in titled)
            chrome.append(chrome[around] or not wrapper)
        article = any(content for content, *_ in self.facts)
        rows = [(1.0, chrome[mark], article and not content, *rest) for content, mark, *rest in self.facts]
        return np.array(rows, float).reshape(-1, len(WEIGHTS))


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves on the content side.

    A positive score is the capacity from the content terminal, a negative one
    that to the boilerplate terminal. Flow is pushed along shortest residual
    paths; nodes that can no longer reach the boilerplate terminal are settled
    and never searched again.
    """
    left = list(scores)
    around: list[list[int]] = [[] for _ in left]
    spare: list[dict[int, float]] = [{} for _ in left]
    for a, b, weight in edges:
        for x, y in ((a, b), (b, a)):
            if y not in spare[x]:
                around[x].append(y)
            spare[x][y] = spare[x].get(y, 0.0) + weight
    settled = [False] * len(left)
    for start, score in enumerate(scores):
        while score > 0 and left[start] > 1e-9 and not settled[start]:
            came, queue, end = {start: -1}, [start], -1
            for x in queue:
                if left[x] < -1e-9:
                    end = x
                    break
                for y in around[x]:
                    if y not in came and not settled[y] and spare[x][y] > 1e-9:
                        came[y] = x
                        queue.append(y)
            if end < 0:
                for x in queue:
                    settled[x] = True
                break
            path, flow = [end], min(left[start], -left[end])
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            hops = list(zip(path[1:], path[:-1], strict=True))
            flow = min([flow, *(spare[x][y] for x, y in hops)])
            for x, y in hops:
                spare[x][y] -= flow
                spare[y][x] += flow
            left[start] -= flow
            left[end] += flow
    return settled


def read_blocks(html: str) -> BlockReader:
    """The blocks of a whole page."""
    reader = BlockReader()
    reader.feed(html)
    if re.match("<[!?/a-zA-Z]", reader.rawdata):
        reader.rawdata = ""  # a tag or comment that never ends is no text
    reader.close()
    reader.flush()
    return reader


def main_text(html: str, weights: tuple[float, ...] = WEIGHTS) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    reader = read_blocks(html)
    keep = content_side((reader.features() @ np.array(weights)).tolist(), reader.edges)
    return "\n".join(text for text, kept in zip(reader.blocks, keep, strict=True) if kept)


def fit_weights(known: DataFrame) -> tuple[float, ...]:
    """Classifier weights learned from ``(html, text)``: blocks that are lines of the known text are content.

    Blocks that are only a part of a line, such as a title cut short, may be either and teach nothing.
    Give it ``SAMPLE_PAGES`` rows at most: their features come to the driver.
    The fit starts at ``WEIGHTS`` and stays near them where the pages tell
    little. Rows with a null, and pages without any line of their text, are left out.
    """
    width = len(WEIGHTS)

    def measure(batches):
        for batch in batches:
            rows = []
            for html, text in zip(batch.column("html").to_pylist(), batch.column("text").to_pylist(), strict=True):
                reader, lines = read_blocks(html), [" ".join(line.split()) for line in text.split("\n")]
                whole, lines = "\n".join(lines), set(lines)
                labels = np.array([block in lines for block in reader.blocks], bool)
                clear = labels | np.array([block not in whole for block in reader.blocks], bool)
                if labels.any():
                    rows += np.column_stack([reader.features(), labels])[clear].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["row"])

    found = known.select("html", "text").dropna().mapInArrow(measure, "row array<double>").groupBy("row").agg(F.count("*").alias("n")).toPandas()
    table = np.array(found["row"].tolist(), float).reshape(-1, width + 1)
    values, labels, n = table[:, :width], table[:, width], found["n"].to_numpy(float)
    weights, start, trust = np.array(WEIGHTS), np.array(WEIGHTS), TRUST * max(1.0, n.sum())
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        slope = values.T @ (n * (labels - odds)) - trust * (weights - start)
        step = np.linalg.solve((values.T * (n * odds * (1 - odds))) @ values + trust * np.eye(width), slope)
        weights = weights + step * min(1.0, 2 / max(np.linalg.norm(step), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def extract_main_text(pages: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row, from its whole ``html``.

    Character references are decoded and white space inside a block becomes
    one space. A null or empty page gives an empty text.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(html.as_py() or "", weights) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
