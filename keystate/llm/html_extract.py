"""Main text of web pages, by a linear-chain conditional random field over leaf blocks.

A page is read as the sequence of its leaf blocks: stretches of text between block-level
tags.  Each block is described by the tags, classes and ids around it and by its text.  The
field weighs these features and how often main text follows main text; the Viterbi
algorithm then finds the best labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.session import ship_package

BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SILENT = frozenset("script style template noscript svg iframe title head textarea select object canvas".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a following one of the same set ends without an end tag.
IMPLIED = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"})
#: Elements that say nothing about the text in them.
PLAIN = frozenset("html body div span b i".split())
_NAME = re.compile(r"[a-z]+")


@dataclass
class Leaf:
    """A leaf block: its text, features of the open elements around it, its own block element and the share of text inside links."""

    text: str
    around: frozenset[str]
    block: str
    linked: float


class _LeafParser(HTMLParser):
    """Collects leaf blocks in time proportional to the page, however deep its elements nest.

    Places in the stack of open elements are also kept by tag, and the features of all open
    elements as counts, so that nothing walks the stack.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, set[str]]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.around: Counter[str] = Counter()
        self.leaves: list[Leaf] = []
        self.parts: list[str] = []
        self.silent = self.links = self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            block = self.open[self.blocks[-1]][0] if self.blocks else ""
            self.leaves.append(Leaf(text, frozenset(self.around), block, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def push(self, tag: str, names: list[str]) -> None:
        found = {f"name:{n}" for n in names} | (set() if tag in PLAIN else {f"in:{tag}"})
        self.places[tag].append(len(self.open))
        if tag in BLOCKS:
            self.blocks.append(len(self.open))
        self.open.append((tag, found))
        self.around.update(found)
        self.silent += tag in SILENT
        self.links += tag == "a"

    def pop_to(self, place: int) -> None:
        for tag, found in self.open[place:]:
            self.places[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()
            for feature in found:
                self.around[feature] -= 1
                if not self.around[feature]:
                    del self.around[feature]
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[place:]

    def last_open(self, tags: Iterable[str], within: Iterable[str]) -> int:
        """The place of the innermost open element of ``tags``, or -1 if there is none inside the innermost of ``within``."""
        last = lambda some: max((self.places[t][-1] for t in some if self.places.get(t)), default=-1)
        place = last(tags)
        return place if place > last(within) else -1

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.flush()
            if tag == "body" and self.places.get("head"):
                self.pop_to(self.places["head"][-1])
            if self.blocks and self.open[self.blocks[-1]][0] == "p":
                self.pop_to(self.blocks[-1])
            for alike in IMPLIED:
                if tag in alike and (place := self.last_open(alike, ("ul", "ol", "dl", "table"))) >= 0:
                    self.pop_to(place)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in EMPTY:
            self.push(tag, _NAME.findall(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        places = self.places.get(tag)
        if places and (tag in BLOCKS or not self.blocks or places[-1] > self.blocks[-1]):  # other tags end within their block
            self.pop_to(places[-1])

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[Leaf]:
    """The leaf blocks of a page in order; scripts, styles and comments have none."""
    parser = _LeafParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.leaves


def leaf_features(leaf: Leaf) -> set[str]:
    found = set(leaf.around)
    found.add(f"leaf:{leaf.block}")
    found.add(f"length:{min(8, len(leaf.text).bit_length())}")
    found.add(f"links:{round(3 * leaf.linked)}")
    found.add(f"ends:{leaf.text[-1] in '.!?:;\"'}")
    if "©" in leaf.text:
        found.add("copyright")
    return found


@dataclass(frozen=True)
class PageModel:
    """Weights for main text against the rest: per feature, for the first block, and between neighbours."""

    features: dict[str, float]
    bias: float
    first: float
    follow: np.ndarray  # 2 x 2: score of label b after label a

    def label(self, leaves: list[Leaf]) -> list[bool]:
        """The best labelling of a page's blocks, by the Viterbi algorithm."""
        if not leaves:
            return []
        known = self.features.get
        scores = [self.bias + sum(known(f, 0.0) for f in leaf_features(x)) for x in leaves]
        (aa, ab), (ba, bb) = self.follow.tolist()
        rest, main, back = 0.0, self.first + scores[0], []
        for s in scores[1:]:
            back.append((main + ba > rest + aa, main + bb > rest + ab))
            rest, main = max(rest + aa, main + ba), max(rest + ab, main + bb) + s
        labels = [main > rest]
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        leaves = leaf_blocks(html)
        return "\n\n".join(x.text for x, main in zip(leaves, self.label(leaves)) if main)


def train_page_model(pages: list[tuple[str, list[str]]], rounds: int = 200, decay: float = 1e-3) -> PageModel:
    """Fits the field to labelled pages: their HTML and the texts of their main blocks.

    Maximises the likelihood of the labels by gradient steps; the expected counts come from
    the forward-backward algorithm, run for all pages at once.
    """
    parsed = [(leaf_blocks(html), set(main)) for html, main in pages]
    parsed = [(leaves, main) for leaves, main in parsed if leaves]
    n, longest = len(parsed), max((len(x) for x, _ in parsed), default=0)
    index: dict[str, int] = {}
    cell, column = [], []
    truth, valid = np.zeros((longest, n), dtype=np.int64), np.zeros((longest, n), dtype=bool)
    for p, (leaves, main) in enumerate(parsed):
        for t, leaf in enumerate(leaves):
            truth[t, p], valid[t, p] = leaf.text in main, True
            for f in sorted(leaf_features(leaf)):
                cell.append(t * n + p)
                column.append(index.setdefault(f, len(index)))
    if not n:
        return PageModel({}, -1.0, 0.0, np.zeros((2, 2)))
    cell, column, width = np.array(cell), np.array(column), len(index)
    weights = np.zeros(width + 6)  # features, bias, first block, follow (2 x 2)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    pairs = valid[1:]
    for step in range(1, rounds + 1):
        follow = weights[-4:].reshape(2, 2)
        emit = np.zeros((longest, n, 2))
        emit[..., 1] = (np.bincount(cell, weights=weights[column], minlength=longest * n) + weights[width]).reshape(longest, n)
        emit[0, :, 1] += weights[width + 1]
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for t in range(1, longest):
            ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, :, None] + follow[None], axis=1)
            ahead[t][~valid[t]] = ahead[t - 1][~valid[t]]
        for t in range(longest - 2, -1, -1):
            behind[t] = np.logaddexp.reduce(follow[None] + (emit[t + 1] + behind[t + 1])[:, None, :], axis=2)
            behind[t][~valid[t + 1]] = 0
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        chance = np.exp(ahead + behind - total[None, :, None])[..., 1] * valid
        both = np.exp(ahead[:-1, :, :, None] + follow + (emit + behind)[1:, :, None, :] - total[None, :, None, None]) * pairs[..., None, None]
        off = (chance - truth * valid) / n
        seen = np.array([[((truth[:-1] == a) & (truth[1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
        slope = np.concatenate(
            [np.bincount(column, weights=off.ravel()[cell], minlength=width), [off.sum(), off[0].sum()], ((both.sum(axis=(0, 1)) - seen) / n).ravel()]
        )
        slope += decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return PageModel({f: float(weights[i]) for f, i in index.items()}, float(weights[width]), float(weights[width + 1]), weights[-4:].reshape(2, 2))


def extract_main_text(spark: SparkSession, html: Column, model: PageModel) -> Column:
    """The main text of each page: its blocks joined by a blank line; empty for null, empty or bare pages."""
    ship_package(spark)

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([model.main_text(p) for p in pages], dtype=object)

    return texts(html)


def page_texts(spark: SparkSession, pages: DataFrame, model: PageModel) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points).

    Repeated rows are read each; other columns of ``pages`` are ignored.
    """
    found = pages.select("page_id", "url", extract_main_text(spark, F.col("html").cast("string"), model).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
