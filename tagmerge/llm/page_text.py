"""Main text of web pages, chosen by boosted trees over the nodes of the document tree.

Nodes are the block elements of a page and, as leaves, the text blocks in them. The model is
trained on pages whose markup names the main part (article, main), and sees each of them a
second time without that markup, so that it also learns what text looks like by its density,
links and place. Decoding picks the most likely set of nodes in which every chosen node has a
chosen parent: a menu's entry is never kept without the menu.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmerge.llm import boosted_trees
from tagmerge.llm.words import add_columns

#: Pages that the model is trained on, at most.
TRAINING_PAGES = 400

#: Elements whose text is not shown. What is in the first ones is never markup, so that without
#: an end tag they run to the end of the page. Only the last ones can hold others of their kind.
_RAW = "script style title textarea".split()
_NESTED = {"template", "object", "svg"}
_HIDDEN = {"noscript", "iframe", "select", "button"} | _NESTED
_MAIN_TAGS = {"article", "main"}
_SIDE_TAGS = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE = {"p", "blockquote", "pre", "figcaption", "dd"}
_LISTS = {"ul", "ol", "li", "dl", "dt", "menu"}
_TABLES = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
_BLOCKS = _MAIN_TAGS | _SIDE_TAGS | _HEADINGS | _PROSE | _LISTS | _TABLES | set(
    "html body div section figure address details summary fieldset center hgroup search".split()
)
#: Elements that end when a sibling of theirs begins, and where the search for them stops.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"ul", "ol", "dl", "table", "menu"}
#: Words in class, id and role that name the main part or something beside it.
_MAIN_WORDS = set("article content main post entry story body text prose".split())
_SIDE_WORDS = set(
    "ad ads advert advertisement sponsor sponsored promo banner nav navigation menu breadcrumb breadcrumbs header footer "
    "sidebar aside widget related recommended comment comments reply replies disqus cookie cookies consent notice gdpr "
    "newsletter subscribe subscription signup login share sharing social popup modal toolbar pagination tags search form".split()
)
_QUOTED = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_RAW)})\b(?:{_QUOTED}|[^>]*+>).*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)({_QUOTED}|[^>]*+>)|<[!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

#: Columns of the feature table that depend on markup naming the parts of a page.
_MARKUP = slice(0, 7)


def _hidden_ends(tokens: list[re.Match], names: list[str]) -> dict[int, int]:
    """The token at which each hidden element ends, by the token that begins it.

    That is its end tag. An element without one ends at the next block or element of its kind.
    """
    ends, opened = {}, {name: [] for name in _HIDDEN}
    following = dict.fromkeys(_HIDDEN, len(tokens))
    for i, name in enumerate(names):
        if name in _HIDDEN:
            if tokens[i][2]:
                if opened[name]:
                    ends[opened[name].pop()] = i
            elif not (name == "svg" and tokens[i][4].endswith("/>")):
                if name not in _NESTED:
                    opened[name].clear()
                opened[name].append(i)
                ends[i] = -1
    if -1 in ends.values():
        for i in range(len(tokens) - 1, -1, -1):
            if ends.get(i) == -1:
                ends[i] = following[names[i]]
            if names[i] in _BLOCKS:
                following = dict.fromkeys(_HIDDEN, i)
            elif names[i] in _HIDDEN:
                following[names[i]] = i
    return ends


class Page:
    """The nodes of a page in page order: parent, tag, marks of markup, and text of leaves."""

    def __init__(self, source: str):
        self.parent, self.tag, self.marks, self.depth, self.text, self.linked = [-1], ["html"], [(0, 0)], [0], [""], [0]
        self.stack, self.parts, self.links, self.in_link = [0], [], 0, False
        tokens = list(_TOKEN.finditer(source or ""))
        names = [(m[3] or "").lower() for m in tokens]
        ends = _hidden_ends(tokens, names)
        at = shown = 0
        for i, (match, name) in enumerate(zip(tokens, names, strict=True)):
            if i < shown:
                continue
            self._add_text(source[at : match.start()])
            at, closing = match.end(), match[2]
            if i in ends:
                shown = ends[i]
                at = tokens[shown].start() if shown < len(tokens) else len(source)
            elif name == "a":
                self.in_link = not closing
            elif name in ("br", "hr"):
                self.parts.append(" ")
            elif name in _BLOCKS:
                self._flush()
                self._close(name) if closing else self._open(name, match[4])
        self._add_text((source or "")[at:])
        self._flush()

    def _add_text(self, text: str) -> None:
        if text:
            self.parts.append(text)
            self.links += len(text) * self.in_link

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self._node("", (0, 0), text, min(self.links, len(text)))
        self.parts, self.links = [], 0

    def _node(self, tag: str, marks: tuple[int, int], text: str = "", linked: int = 0) -> int:
        self.parent.append(self.stack[-1])
        self.depth.append(len(self.stack))
        self.tag.append(tag)
        self.marks.append(marks)
        self.text.append(text)
        self.linked.append(linked)
        return len(self.tag) - 1

    def _open(self, name: str, attributes: str) -> None:
        if self.tag[self.stack[-1]] == "p":
            self.stack.pop()
        for depth in range(len(self.stack) - 1, 0, -1):
            open_tag = self.tag[self.stack[depth]]
            if open_tag in _SIBLINGS.get(name, ()):
                del self.stack[depth:]
                break
            if open_tag in _SCOPES or name not in _SIBLINGS:
                break
        words = {w for _, value in _ATTRIBUTE.findall(attributes) for w in _WORD.findall(value.lower())} if len(attributes) > 5 else set()
        main = name in _MAIN_TAGS or bool(words & _MAIN_WORDS)
        side = name in _SIDE_TAGS or bool(words & _SIDE_WORDS)
        self.stack.append(self._node(name, (int(main and not side), int(side))))

    def _close(self, name: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.tag[self.stack[depth]] == name:
                del self.stack[depth:]
                return

    def features(self) -> np.ndarray:
        """A row for each node; the columns in `_MARKUP` come first."""
        n, parent = len(self.tag), self.parent
        size, linked, stops = [len(t) for t in self.text], list(self.linked), [t.count(".") + t.count(",") for t in self.text]
        nodes, children, place = [1] * n, [0] * n, [0] * n
        main_above, side_above = [m for m, _ in self.marks], [s for _, s in self.marks]
        start, total = [0] * n, 0
        for i in range(n):
            start[i] = total
            total += size[i]
            if i:
                place[i] = children[parent[i]]
                children[parent[i]] += 1
                main_above[i] |= main_above[parent[i]]
                side_above[i] |= side_above[parent[i]]
        for i in range(n - 1, 0, -1):
            for column in (size, linked, stops, nodes):
                column[parent[i]] += column[i]
        rows = []
        named = int(any(m for m, _ in self.marks))
        for i in range(n):
            tag, p = self.tag[i] or self.tag[parent[i]], max(parent[i], 0)
            rows.append((
                named, *self.marks[i], main_above[i], side_above[i], tag in _MAIN_TAGS, tag in _SIDE_TAGS,
                tag in _HEADINGS, tag in _PROSE, tag in _LISTS, tag in _TABLES, not self.tag[i], self.depth[i],
                place[i] / max(1, children[p]), children[p], nodes[i], size[i], size[i] / nodes[i], linked[i] / max(1, size[i]),
                stops[i] / max(1, size[i]), size[i] / max(1, total), start[i] / max(1, total), size[p] / max(1, children[p]),
            ))
        return np.array(rows, dtype=np.float64)

    def known(self) -> np.ndarray | None:
        """Whether each node holds main text, if the markup says so by itself."""
        if not any(t in _MAIN_TAGS for t in self.tag):
            return None
        inside, beside = [t in _MAIN_TAGS for t in self.tag], [bool(s) for _, s in self.marks]
        for i in range(1, len(self.tag)):
            inside[i] |= inside[self.parent[i]]
            beside[i] |= beside[self.parent[i]]
        kept = [a and not b for a, b in zip(inside, beside, strict=True)]
        for i in range(len(kept) - 1, 0, -1):
            kept[self.parent[i]] |= kept[i]
        return np.array(kept, dtype=np.float64)

    def choose(self, logits: np.ndarray) -> str:
        """Text of the leaves in the most likely set of nodes that is closed under parents."""
        value = (logits * np.log2([2 + len(t) for t in self.text])).tolist()
        for i in range(len(value) - 1, 0, -1):
            if value[i] > 0:
                value[self.parent[i]] += value[i]
        kept = [value[0] > 0] * len(value)
        for i in range(1, len(value)):
            kept[i] = kept[self.parent[i]] and value[i] > 0
        return "\n\n".join(t for t, k in zip(self.text, kept, strict=True) if k and t)


@dataclass
class PageModel:
    trees: boosted_trees.BoostedTrees

    def extract(self, sources: list[str | None]) -> list[str]:
        pages = [Page(s or "") for s in sources]
        if not pages:
            return []
        features = [p.features() for p in pages]
        logits = np.split(self.trees.logits(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
        return [p.choose(x) for p, x in zip(pages, logits, strict=True)]


def train(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> PageModel:
    """Fit on the different pages, at most so many by hash of their html, whose markup names a main part.

    Without any such page the model keeps whatever no markup sets aside.
    """
    sample = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select(F.col("html").alias("text"))
    sample = sample.withColumn("hash", F.xxhash64("text"))
    first = sample.select("hash").distinct().orderBy("hash").limit(training_pages)
    sample = sample.join(F.broadcast(first), "hash").dropDuplicates(["hash"]).select("text")

    def rows(texts: pa.Array) -> list:
        found = [Page(t) for t in texts.to_pylist()]
        x = [p.features().ravel() for p in found]
        y = [p.known() if p.known() is not None else np.zeros(0) for p in found]
        return [pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.list_(pa.float64()))]

    table = add_columns(sample, "x array<double>, y array<double>", rows, keep_text=False).where("size(y) > 0").toPandas()
    if len(table):
        y = np.concatenate(table["y"].to_list())
        x = np.concatenate(table["x"].to_list()).reshape(len(y), -1)
    else:
        x = np.zeros((40, Page("").features().shape[1]))
        x[::2, 4] = 1
        y = 1 - x[:, 4]
    plain = x.copy()
    plain[:, _MARKUP] = 0
    return PageModel(boosted_trees.fit(np.concatenate([x, plain]), np.concatenate([y, y])))


def extract(pages: DataFrame, model: PageModel, keep_html: bool = False) -> DataFrame:
    """Add `text`, the main text (blocks joined by an empty line), and `n_chars` to every page.

    A null or empty page has the text ''. Only whole blocks are left out, never parts of one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def compute(sources: pa.Array) -> list:
        texts = shared.value.extract(sources.to_pylist())
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return add_columns(pages, "text string, n_chars long", compute, text="html", keep_text=keep_html)
