"""Main text of web pages, by a recurrent labeller over the page's text blocks.

A page becomes a sequence of blocks. Each block is a vector of its hashed element path and its
hashed words, with its length and share of links. A bidirectional LSTM reads the sequence both ways,
so each block is judged in the light of the whole page, and the blocks judged as main text are
joined in page order.

The labeller is trained on a sample of the pages at hand. Pages that mark their parts, with elements
such as ``article`` and ``nav`` or with class names, supply the labels. Each sampled page is also
shown rebuilt in another layout, so that the labeller learns from text and order as well as names.

A null or empty page has an empty text. Pages are judged one by one, so repeated pages agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.blocks import text_blocks
from claimscope.llm.html_blocks import Block, Path, blocks
from claimscope.llm.tasks import map_batches

SAMPLE_PAGES = 300  # pages that the labeller is trained on, at most
TRAIN_BLOCKS = 80  # a longer page is trained on in parts of this many blocks
PATH_SLOTS, WORD_SLOTS, HIDDEN_UNITS = 128, 64, 16
BATCH_BLOCKS = 4096  # blocks scored side by side, padding included, or one longer page

# Words in element names, classes, ids and roles that mark main text, and those that mark anything else.
MAIN = frozenset("article main content post entry story articlebody".split())
ASIDE = frozenset("""head title nav navigation menu header masthead footer aside sidebar cookie cookies consent notice
    banner ad ads advert advertisement sponsored promo form search login newsletter subscribe share social related
    breadcrumb breadcrumbs comment comments reply replies disqus dialog alert pagination widget toolbar""".split())
BESIDE = frozenset("has with no without".split())

# Layouts for rebuilt pages: paths around main text, and around each kind of other text.
MAIN_PATHS = (("article",), ("main",), ("main", "article"), ("div", "content"), ("div", "post"), ("div", "entry", "content"),
              ("section", "story"), ("div", "main", "div", "article", "body"), ("div", "page", "article"))
BEFORE_PATHS = (("nav", "ul", "li"), ("div", "menu", "ul", "li"), ("header",), ("div", "header"), ("div", "ad"),
                ("div", "cookie", "notice"), ("div", "banner"), ("aside",), ("div", "sidebar"), ("form",),
                ("div", "breadcrumb"), ("div", "search", "form"))
AFTER_PATHS = (("footer",), ("div", "footer"), ("aside",), ("div", "sidebar"), ("section", "comments", "div", "comment"),
               ("div", "comments", "p"), ("div", "related", "ul", "li"), ("div", "share"), ("form", "newsletter"),
               ("div", "ad"), ("div", "advert"), ("div", "sponsored"), ("ul", "comments", "li"))


def _slot(word: str, slots: int) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % slots


@lru_cache(1 << 14)
def name_words(name: str) -> tuple[str, ...]:
    """Words of an element's name, class, id or role, up to one that tells what else the page has, as in ``has-sidebar``."""
    return tuple(takewhile(lambda w: w not in BESIDE, filter(None, re.split(r"[\W_]+", name))))


@lru_cache(1 << 12)
def _element_slots(element: tuple[str, ...]) -> frozenset[int]:
    return frozenset(_slot(word, PATH_SLOTS) for name in element for word in name_words(name))


def _path_slots(around: frozenset[int] | None, element: tuple[str, ...]) -> frozenset[int]:
    own = _element_slots(element)
    return own if around is None else around if own <= around else around | own


def vector(block: Block) -> np.ndarray:
    """A block's input to the labeller."""
    out = np.zeros(PATH_SLOTS + WORD_SLOTS + 3, np.float32)
    if block.path:
        out[list(block.path.fold(_path_slots))] = 1
    words = block.text.split()
    counts = np.bincount([_slot(w, WORD_SLOTS) for w in words], minlength=WORD_SLOTS)
    out[PATH_SLOTS:-3] = np.sqrt(counts / max(1, len(words)))
    out[-3:] = np.log1p(len(words)) / 5, min(1.0, block.linked / max(1, len(block.text))), block.text[-1:] in ".!?"
    return out


def _mark(around: str | None, element: tuple[str, ...]) -> str | None:
    tag, *names = element
    if around == "never" or tag != "form" and tag in ASIDE or not ASIDE.isdisjoint(names):  # some pages are one form
        return "never"
    words = {w for name in (tag, *names) for w in name_words(name)}
    if tag != "main" and words & ASIDE:
        return "aside"
    return "main" if words & MAIN else around


def marked(block: Block) -> bool | None:
    """Whether the page marks the block as main text; None where it marks nothing.

    The innermost element that marks anything decides, as layouts name the parts they hold: an article may stand in a
    ``content-sidebar-wrap``. But all of an element named by such a word alone, as ``aside`` or ``sidebar``, is that part.
    """
    mark = block.path.fold(_mark) if block.path else None
    return None if mark is None else mark == "main"


class Labeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def fresh(cls, rng: np.random.Generator, inputs: int = PATH_SLOTS + WORD_SLOTS + 3, units: int = HIDDEN_UNITS) -> Labeller:
        weights = {"out": rng.normal(0, 0.1, 2 * units), "bias": np.zeros(1)}
        for way in ("on", "back"):
            weights |= {f"{way}_in": rng.normal(0, 1 / np.sqrt(inputs), (inputs, 4 * units)),
                        f"{way}_own": rng.normal(0, 1 / np.sqrt(units), (units, 4 * units)),
                        f"{way}_bias": np.repeat([0.0, 1.0, 0.0, 0.0], units)}
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def _run(self, way: str, x: np.ndarray, there: np.ndarray, learning: bool = True) -> tuple[np.ndarray, list]:
        """States after each block of (blocks, pages, inputs), and what the gradient needs if ``learning``."""
        w, steps = self.weights, []
        given, units = x @ w[f"{way}_in"] + w[f"{way}_bias"], w[f"{way}_own"].shape[0]
        h = c = np.zeros((x.shape[1], units), np.float32)
        states = np.zeros((*x.shape[:2], units), np.float32)
        for t in range(len(x)) if way == "on" else reversed(range(len(x))):
            z = given[t] + h @ w[f"{way}_own"]
            gates = 1 / (1 + np.exp(-z[:, :3 * units]))
            enter, keep, show, new = *np.split(gates, 3, 1), np.tanh(z[:, 3 * units:])
            cell = keep * c + enter * new
            shown = np.tanh(cell)
            if learning:
                steps.append((t, h, c, enter, keep, show, new, shown))
            m = there[t][:, None]
            h, c = m * show * shown + (1 - m) * h, m * cell + (1 - m) * c
            states[t] = h
        return states, steps

    def scores(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Score of every block; above 0 is main text."""
        states = np.concatenate([self._run(way, x, there, learning=False)[0] for way in ("on", "back")], 2)
        return states @ self.weights["out"] + self.weights["bias"]

    def gradient(self, x: np.ndarray, there: np.ndarray, y: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss over the known labels."""
        w, runs = self.weights, {way: self._run(way, x, there) for way in ("on", "back")}
        states = np.concatenate([runs["on"][0], runs["back"][0]], 2)
        miss = (1 / (1 + np.exp(-(states @ w["out"] + w["bias"]))) - y) * known / max(1, known.sum())
        grads = {"out": np.einsum("tb,tbu->u", miss, states), "bias": miss.sum(keepdims=True).ravel()}
        units = w["on_own"].shape[0]
        for way, out in (("on", w["out"][:units]), ("back", w["out"][units:])):
            dz, own = np.zeros((*x.shape[:2], 4 * units), np.float32), np.zeros_like(w[f"{way}_own"])
            dh = dc = np.zeros((x.shape[1], units), np.float32)
            for t, h, c, enter, keep, show, new, shown in reversed(runs[way][1]):
                m = there[t][:, None]
                dh = dh + miss[t][:, None] * out
                cell = m * (dh * show * (1 - shown**2) + dc)
                z = np.concatenate([cell * new * enter * (1 - enter), cell * c * keep * (1 - keep),
                                    m * dh * shown * show * (1 - show), cell * enter * (1 - new**2)], 1)
                dz[t], own = z, own + h.T @ z
                dh, dc = (1 - m) * dh + z @ w[f"{way}_own"].T, (1 - m) * dc + cell * keep
            grads |= {f"{way}_in": np.einsum("tbi,tbz->iz", x, dz, optimize=True), f"{way}_own": own,
                      f"{way}_bias": dz.sum((0, 1))}
        return grads


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, blocks first, and which blocks are there."""
    longest = max(map(len, pages))
    x, there = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32), np.zeros((longest, len(pages)), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], there[:len(page), i] = page, 1
    return x, there


def _rebuilt(page: list[tuple[Block, bool]], rng: np.random.Generator, spare: list[str]) -> list[tuple[Block, bool]]:
    """The page's main text in another layout, between other text taken from ``spare``."""
    pick = lambda options: options[rng.integers(len(options))]
    def around(paths: tuple[tuple[str, ...], ...]) -> list[tuple[Block, bool]]:
        found = []
        for _ in range(rng.integers(1, 5)):
            path = ("html", "body", *pick(paths))
            for _ in range(rng.integers(1, 6)):
                words = pick(spare).split()
                few = " ".join(words[:rng.integers(1, 60 if "comment" in " ".join(path) else 12)])
                found.append((Block(Path(None, path), few, len(few) * int("li" in path and "comments" not in path)), False))
        return found
    path = pick(MAIN_PATHS)
    main = [(Block(Path(Path(None, ("html", "body", *path)), b.path.element), b.text, b.linked), True) for b, y in page if y]
    return [*around(BEFORE_PATHS), *main, *around(AFTER_PATHS)]


def train(pages: list[str], steps: int = 300, batch: int = 24, rate: float = 0.02, seed: int = 5) -> Labeller:
    """Fit a labeller on HTML pages that mark their parts."""
    rng = np.random.default_rng(seed)
    labelled = [[(b, y) for b, y in ((b, marked(b)) for b in blocks(html)) if y is not None] for html in pages]
    labelled = [page for page in labelled if page]
    spare = [b.text for page in labelled for b, _ in page] or ["menu"]
    if not any(y for page in labelled for _, y in page):  # nothing marked: learn from the layouts alone
        labelled += [[(Block(Path(None, ("html", "body", "article", "p")), text, 0), True)] for text in spare]
    cases = []
    for page in [*labelled, *(_rebuilt(page, rng, spare) for page in labelled)]:
        for a in range(0, len(page), TRAIN_BLOCKS):
            part = page[a:a + TRAIN_BLOCKS]
            cases.append((np.array([vector(b) for b, _ in part]), np.array([y for _, y in part], np.float32)))
    cases.sort(key=lambda case: len(case[0]))
    model = Labeller.fresh(rng)
    mean, spread = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        a = rng.integers(max(1, len(cases) - batch + 1))  # neighbours are of similar length
        some = cases[a:a + batch]
        x, there = padded([x for x, _ in some])
        y, known = np.zeros_like(there), there
        for i, (_, labels) in enumerate(some):
            y[:len(labels), i] = labels
        for k, g in model.gradient(x, there, y, known).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            move = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
            model.weights[k] = model.weights[k] - np.float32(rate * (1 - step / (steps + 1))) * move.astype(np.float32)
    return model


def main_texts(model: Labeller, pages: list[list[Block]]) -> list[str]:
    """The main text of each page, one line for each block."""
    out = [""] * len(pages)
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    while order:
        some = [order.pop()]  # the longest page left, then others as long as the padded blocks stay few
        longest = len(pages[some[0]])
        while order and longest * (len(some) + 1) <= BATCH_BLOCKS:
            some.append(order.pop())
        x = np.zeros((longest, len(some), PATH_SLOTS + WORD_SLOTS + 3), np.float32)
        there = np.zeros((longest, len(some)), np.float32)
        for k, i in enumerate(some):
            there[:len(pages[i]), k] = 1
            for t, block in enumerate(pages[i]):
                x[t, k] = vector(block)
        scores = model.scores(x, there)
        for k, i in enumerate(some):
            out[i] = "\n".join(b.text for b, score in zip(pages[i], scores[:, k]) if score > 0)
    return out


def sample_pages(pages: DataFrame, rows: int = SAMPLE_PAGES) -> list[str]:
    """HTML of up to ``rows`` pages, chosen by a hash of ``page_id``, so the same on every run."""
    known = pages.where(F.col("page_id").isNotNull() & (F.length("html") > 0))
    ids = [r[0] for r in known.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(rows).collect()]
    found = known.where(F.col("page_id").isin(ids)).select("page_id", "html").limit(rows).collect()
    return [r["html"] for r in sorted(found, key=lambda r: (r["page_id"], r["html"]))]


def extract(pages: DataFrame, model: Labeller) -> DataFrame:
    """Add ``text``, the main text of ``html``; an existing column ``text`` is replaced."""
    pages = pages.drop("text")
    known = pages.sparkSession.sparkContext.broadcast(model.weights)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(known.value)
        for block, _, _ in text_blocks(batches, "html"):
            html = block.column(block.schema.get_field_index("html")).to_pylist()
            texts = main_texts(labeller, [blocks(page or "") for page in html])
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.string())],
                                             names=[*block.schema.names, "text"])

    return map_batches(pages, read, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))
