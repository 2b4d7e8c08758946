"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read into its leaf blocks in page order: runs of text between block-level
tags, with the tags, classes and ids of their ancestors.  A conditional random field
labels the chain of blocks as article or other.  Its features describe ancestors
and text; it is trained on labelled pages by maximum likelihood and decoded by the
Viterbi algorithm, so a short block is judged together with its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.labelled_pages import PAGES
from visitstar.llm.words import sliced

SKIPPED = frozenset("script style noscript template head title textarea select option button svg iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
# Tags that may stand in a head; anything else ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Tags that an opening tag closes when they are still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}}
# Controls that are often left open, and tags that never stand in one and so end it.
CONTROLS = frozenset("button select option".split())
OUTSIDE_CONTROLS = frozenset("address article aside blockquote dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                             "main nav ol p pre section table ul".split())
# Elements that hold articles as well as anything else; only their names tell something.
NEUTRAL = frozenset("html body div section center".split())
_TAG_START = re.compile(r"<[A-Za-z/]")
_TOKEN = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Block:
    """A leaf block: its text, the text inside links, and its ancestors' names."""

    __slots__ = ("text", "linked", "path", "leaf", "main")

    def __init__(self, text: str, linked: int, path: tuple[str, ...], leaf: str, main: bool):
        self.text, self.linked, self.path, self.leaf, self.main = text, linked, path, leaf, main


class PageReader(HTMLParser):
    """Reads a page into leaf blocks; broken markup never loses text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, tuple[str, ...], bool]] = []
        self._parts: list[str] = []
        self._linked = self._skipped = self._links = 0

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self._parts)).strip()
        if text:
            outer = [x for x in self._open if x[0] not in INLINE]
            names = tuple(name for _, own, _ in outer for name in own)
            self.blocks.append(Block(text, self._linked, names, outer[-1][0] if outer and outer[-1][0] not in NEUTRAL else "",
                                     outer[-1][2] if outer else False))
        self._parts.clear()
        self._linked = 0

    def _close_to(self, depth: int) -> None:
        for tag, _, _ in self._open[depth:]:
            self._skipped -= tag in SKIPPED
            self._links -= tag == "a"
        del self._open[depth:]

    def _end_head(self) -> None:
        if self._open and self._open[-1][0] == "head":
            self._close_to(len(self._open) - 1)

    def _end_controls(self) -> None:
        for depth, (tag, _, _) in enumerate(self._open):
            if tag in CONTROLS:
                self._close_to(depth)
                break

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if self._skipped and tag in OUTSIDE_CONTROLS:
            self._end_controls()
        if tag in VOID:
            if tag in ("br", "img"):
                self._parts.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            closed = CLOSES.get(tag, ())
            for depth in range(len(self._open) - 1, -1, -1):
                name = self._open[depth][0]
                if name == "p" or name in closed:
                    self._close_to(depth)
                elif name not in INLINE:
                    break
        main = self._open[-1][2] if self._open else False
        names = [] if tag in NEUTRAL else [f"tag={tag}"]
        for key, value in attrs:
            if key in ("class", "id", "role"):
                names += [f"name={token}" for token in _TOKEN.findall((value or "").lower())]
            elif key == "data-main":
                main = value != "no"
        self._open.append((tag, tuple(names), main))
        self._skipped += tag in SKIPPED
        self._links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE and tag not in VOID:
            self._end_block()
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                self._close_to(depth)
                break

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self._skipped:
            self._parts.append(data)
            if self._links:
                self._linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """Leaf blocks of a page in page order; an empty or NULL page has none.

    A tag that the page's end cuts off is no text, as in browsers.
    """
    if not html:
        return []
    cut = _TAG_START.search(html, html.rfind(">") + 1)
    reader = PageReader()
    reader.feed(html[:cut.start()] if cut else html)
    reader.close()
    reader._end_block()
    return reader.blocks


TELLING = ("©", "copyright", "all rights reserved", "cookie", "subscribe", "newsletter", "sign in", "advertisement")


def block_features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    words = block.text.count(" ") + 1
    features = ["any", f"leaf={block.leaf}", *{f"in:{name}" for name in block.path}]
    features.append("words=" + ("1" if words == 1 else "few" if words < 6 else "some" if words < 25 else "many"))
    if block.linked * 2 > len(block.text):
        features.append("mostly links")
    if block.text[-1] in ".!?":
        features.append("ends a sentence")
    lowered = block.text.lower()
    if any(phrase in lowered for phrase in TELLING):
        features.append("telling words")
    return features


class ChainModel:
    """A two-label conditional random field: 0 is other text, 1 is the article."""

    def __init__(self, index: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.index, self.weights, self.moves = index, weights, moves

    def scores(self, blocks: list[Block]) -> np.ndarray:
        get = self.index.get
        known = ([k for name in block_features(b) if (k := get(name)) is not None] for b in blocks)
        return np.array([self.weights[rows].sum(axis=0) for rows in known])

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of the whole chain (Viterbi)."""
        if not blocks:
            return []
        (a, b), (c, d) = self.moves.tolist()
        first, *rest = self.scores(blocks).tolist()
        other, main = first
        back = []
        for s0, s1 in rest:
            back.append((int(main + c > other + a), int(main + d > other + b)))
            other, main = max(other + a, main + c) + s0, max(other + b, main + d) + s1
        labels = [int(main > other)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def without_names(chain: list[Block], all_blocks: bool) -> list[Block]:
    """The chain as of a site that marks its article, or any part, by neither tags nor names."""
    return [Block(b.text, b.linked, (), b.leaf, b.main) if b.main or all_blocks else b for b in chain]


def train_model(pages: list[str] = PAGES, rounds: int = 150, rate: float = 0.3,
                penalty: float = 0.01) -> ChainModel:
    """Fit the field to labelled pages by regularised maximum likelihood.

    Each page counts three times: as it is, with its article in plain elements, and with
    all text in plain elements, so that pages without telling names are read by their text.
    """
    chains = [read_blocks(page) for page in pages]
    chains += [without_names(chain, all_blocks) for chain in chains for all_blocks in (False, True)]
    names = sorted({name for chain in chains for block in chain for name in block_features(block)})
    index = {name: i for i, name in enumerate(names)}
    data = [([[index[n] for n in block_features(b)] for b in chain], [int(b.main) for b in chain])
            for chain in chains if chain]
    weights, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
    seen_w, seen_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        grad_w, grad_m = -penalty * weights, -penalty * moves
        for rows, labels in data:
            scores = np.array([weights[r].sum(axis=0) for r in rows])
            size = len(rows)
            ahead, behind = np.zeros((size, 2)), np.zeros((size, 2))
            ahead[0] = scores[0]
            for t in range(1, size):
                ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, None] + moves, 0)
            for t in range(size - 2, -1, -1):
                behind[t] = _log_sum(moves + scores[t + 1] + behind[t + 1], 1)
            total = _log_sum(ahead[-1], 0)
            belief = np.exp(ahead + behind - total)
            for t, r in enumerate(rows):
                grad_w[r] += np.eye(2)[labels[t]] - belief[t]
                if t:
                    pair = np.exp(ahead[t - 1][:, None] + moves + scores[t] + behind[t] - total)
                    grad_m -= pair
                    grad_m[labels[t - 1], labels[t]] += 1
        seen_w += grad_w ** 2
        seen_m += grad_m ** 2
        weights += rate * grad_w / np.sqrt(seen_w)
        moves += rate * grad_m / np.sqrt(seen_m)
    return ChainModel(index, weights, moves)


def article_text(model: ChainModel, html: str | None) -> str:
    """The article's blocks of one page, joined by newlines."""
    blocks = read_blocks(html)
    return "\n".join(b.text for b, label in zip(blocks, model.decode(blocks), strict=True) if label)


def extract_main_text(pages: DataFrame, html_col: str = "html", model: ChainModel | None = None) -> DataFrame:
    """``pages`` with ``text`` (the article) and ``n_chars`` in place of the html column.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined in page order by newlines.  A NULL or empty page, or one
    without an article, gives an empty text.  Repeated rows get equal results.
    Columns of ``pages`` named ``text`` or ``n_chars`` are replaced.
    """
    model = model or train_model()
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    source = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                          F.col(f"`{html_col}`").alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            texts = [article_text(model, html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["row", "text", "n_chars"])

    row = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(extract, f"row {row}, text string, n_chars long").select("row.*", "text", "n_chars")
