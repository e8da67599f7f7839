"""Main text of web pages from a tree-structured graphical model.

The block elements of a page are the nodes of the model, each either main text
or not. A node's own evidence is its tag, the words of its class, id and role,
how much text it holds and how much of that is links. Potentials between
parent and child carry the evidence along the tree: a short line inside an
article is main text, a long paragraph inside a comment is not. Sum-product
message passing, upward to the root and back down, gives every node its
marginal probability, for all pages of a batch at once. The weights maximise
the likelihood of labelled pages; its gradient needs the same marginals.

Text in scripts, styles, templates, the head and comments of the markup is
never main text. White space inside a block becomes one space, blocks are
joined by newlines in page order, character references are decoded.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leadflow.llm.html_training_pages import labelled_pages
from leadflow.sources.tables import read_table

INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark
meta link q s samp small span strike strong sub sup time tt u var wbr
math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom
mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none
semantics""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript svg iframe object canvas textarea".split())
#: Anything else, text too, ends a head that is still open: its end tag and the start tag of the body may be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: An open element of the key ends where one of these begins.
ENDED_BY = {
    "p": frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "option": frozenset(["option", "optgroup"]),
    "head": frozenset(["body"]),
}
#: Lists and tables inside an item keep its end from reaching outside them.
SCOPES = frozenset("ul ol dl table select body html".split())
LEARNING_STEPS, STEP_SIZE, PENALTY = 250, 0.5, 1e-3


class PageTree(HTMLParser):
    """Block elements of one page: parent, evidence and, for training pages, label; and the text blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.evidence, self.labels = [-1], [["tag:root"]], [0]
        self.chars, self.link_chars = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._stack, self._text, self._links, self._unseen = [("root", 0)], [], 0, 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((self._stack[-1][1], text))

    def _pop_to(self, depth: int) -> None:
        self._end_block()
        for tag, _ in self._stack[depth:]:
            self._unseen -= tag in UNSEEN
        del self._stack[depth:]
        self._links = 0

    def _end_head(self) -> None:
        if self._stack[-1][0] == "head":
            self._pop_to(len(self._stack) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE:
            self._links += tag == "a"
            if tag == "br":
                self._text.append(" ")
            return
        for depth in range(len(self._stack) - 1, 0, -1):
            name = self._stack[depth][0]
            if tag in ENDED_BY.get(name, ()):
                self._pop_to(depth)
                break
            if name in SCOPES:
                break
        self._end_block()
        if tag in VOID:
            return
        values = {k: v or "" for k, v in attrs}
        parent = self._stack[-1][1]
        names = re.findall(r"[a-z]+", " ".join(values.get(k, "") for k in ("class", "id", "role")).lower())
        self.parents.append(parent)
        self.evidence.append(["tag:" + tag, *{"name:" + n for n in names}])
        self.labels.append(int(values["data-label"]) if values.get("data-label") in ("0", "1") else self.labels[parent])
        self.chars.append(0)
        self.link_chars.append(0)
        self._stack.append((tag, len(self.parents) - 1))
        self._unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._links = max(0, self._links - (tag == "a"))
            return
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth][0] == tag:
                self._pop_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self._unseen:
            return
        self._text.append(data)
        node = self._stack[-1][1]
        self.chars[node] += len(data)
        self.link_chars[node] += len(data) if self._links else 0

    def features(self, node: int) -> list[str]:
        chars = self.chars[node]
        size = "none" if chars == 0 else "short" if chars < 40 else "line" if chars < 150 else "long"
        links = 2 * self.link_chars[node] > chars
        return [*self.evidence[node], "text:" + size, *(["links"] if links else [])]


class Forest:
    """The trees of many pages as arrays, nodes grouped by depth for message passing."""

    def __init__(self, trees: list[PageTree], known: dict[str, int]):
        sizes = [len(t.parents) for t in trees]
        self.first = np.append(0, np.cumsum(sizes)).astype(np.int64)
        parents = [np.array(t.parents, dtype=np.int64) for t in trees]
        self.parent = np.concatenate([np.where(p < 0, -1, p + a) for p, a in zip(parents, self.first, strict=False)])
        depth = np.zeros(len(self.parent), dtype=np.int64)
        for i in np.flatnonzero(self.parent >= 0):
            depth[i] = depth[self.parent[i]] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        pairs = [(a + node, known[f]) for t, a in zip(trees, self.first, strict=False)
                 for node in range(len(t.parents)) for f in t.features(node) if f in known]
        self.node, self.feature = np.array(pairs, dtype=np.int64).reshape(-1, 2).T

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(node is main text), and P(parent, child) for every node with a parent, by sum-product messages."""
        n = len(self.parent)
        own = np.zeros((n, 2))
        own[:, 1] = np.bincount(self.node, weights[self.feature], minlength=n)
        up = np.zeros((n, 2))      # message of each node to its parent
        below = own.copy()         # own evidence and all messages from children
        for level in self.levels[:0:-1]:
            up[level] = np.logaddexp(below[level, None, 0] + pair[:, 0], below[level, None, 1] + pair[:, 1])
            np.add.at(below, self.parent[level], up[level])
        belief = below.copy()
        joint = np.zeros((n, 2, 2))
        for level in self.levels[1:]:
            above = belief[self.parent[level]] - up[level]
            both = above[:, :, None] + pair[None] + below[level][:, None, :]
            joint[level] = both
            belief[level] = np.logaddexp(both[:, 0], both[:, 1])
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint[self.parent >= 0]


class PageModel:
    """Weights learned from pages whose elements carry data-label attributes."""

    def __init__(self, pages: list[str]):
        trees = [PageTree(p) for p in pages]
        names = sorted({f for t in trees for node in range(len(t.parents)) for f in t.features(node)})
        self.known = {f: i for i, f in enumerate(names)}
        self.weights, self.pair = np.zeros(len(names)), np.zeros((2, 2))
        forest = Forest(trees, self.known)
        labels = np.concatenate([t.labels for t in trees]).astype(np.int64)
        child = np.flatnonzero(forest.parent >= 0)
        seen_pairs = np.zeros((2, 2))
        np.add.at(seen_pairs, (labels[forest.parent[child]], labels[child]), 1)
        seen = np.bincount(forest.feature, labels[forest.node], minlength=len(names))
        past, past_pair = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
        for _ in range(LEARNING_STEPS):
            marginal, joint = forest.marginals(self.weights, self.pair)
            slope = (seen - np.bincount(forest.feature, marginal[forest.node], minlength=len(names))) / len(pages)
            slope -= PENALTY * self.weights
            slope_pair = (seen_pairs - joint.sum(axis=0)) / len(pages) - PENALTY * self.pair
            past += slope ** 2
            past_pair += slope_pair ** 2
            self.weights += STEP_SIZE * slope / np.sqrt(past)
            self.pair += STEP_SIZE * slope_pair / np.sqrt(past_pair)

    def extract(self, pages: list[str]) -> list[str]:
        """Main text of each page."""
        trees = [PageTree(p) for p in pages]
        if not trees:
            return []
        forest = Forest(trees, self.known)
        main = forest.marginals(self.weights, self.pair)[0] > 0.5
        return ["\n".join(text for node, text in t.blocks if main[at + node])
                for t, at in zip(trees, forest.first, strict=False)]


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return PageModel(labelled_pages())


def main_text(html: Column, model: PageModel | None = None) -> Column:
    """Main text of each whole page; empty for a NULL or empty page or one without main text."""
    model = model or default_model()

    def extract(pages: pa.Array) -> pa.Array:
        values = [p or "" for p in pages.to_pylist()]
        return pa.array([t for at in range(0, len(values), 500) for t in model.extract(values[at:at + 500])], pa.string())

    return F.arrow_udf(extract, StringType())(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, base_dir, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
