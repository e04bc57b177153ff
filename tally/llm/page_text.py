"""Main text of web pages, by a recurrent labeller of their blocks.

A page is read as the sequence of its blocks: the stretches of text between
block-level tags. A bidirectional LSTM reads, for every block, hashed vectors of the
tags, classes and ids around it and of its words, and labels it as main text or not
in the light of the whole page.

It is trained on the blocks of sampled pages, labelled by the names of the regions
they lie in, and on layouts drawn from the same texts and region names, so that it
knows more layouts than the sample shows.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.common import with_columns
from tally.llm.training import Weights, fitted, sigmoid
from tally.sources.tables import load_table

#: Tags that don't end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Tags without an end tag.
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Tags that end an open tag of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Names of regions that hold a page's main text, and of those that don't.
MAIN = "article main content post entry story text".split()
OTHER = (
    "nav menu navbar navigation breadcrumb breadcrumbs header masthead topbar footer bottom aside"
    " sidebar widget ad ads advert advertisement banner sponsored promo cookie cookies notice consent"
    " alert popup modal newsletter subscribe form login search share social related recommended"
    " comments comment reply replies discussion respond tags pagination copyright legal"
).split()

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PATHS, WORDS = 384, 32
#: Each region's name has a place of its own among the PATHS; all other names share the rest.
REGIONS = {name: place for place, name in enumerate([*MAIN, *OTHER])}
FEATURES = PATHS + WORDS + 3
#: Blocks of a page that the labeller learns from in a row.
STRETCH = 300


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float


def blocks(page: str | None) -> list[Block]:
    """The page's non-empty blocks in order, white space collapsed and references decoded."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                path = tuple(name for _, names in stack for name in names)
                found.append(Block(path, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page or ""):
        text, tag = token["text"], token["tag"]
        if text:
            parts.append(text)
            linked += len(text) * in_link
        elif tag:
            tag = tag.lower()
            if tag in INLINE:
                in_link = in_link if tag != "a" else not token["end"]
                if tag == "br":
                    parts.append(" ")
                continue
            close()
            names = [name for name, _ in stack]
            if token["end"]:
                if tag in names:
                    del stack[len(names) - 1 - names[::-1].index(tag) :]
            elif tag not in VOID:
                if tag in SELF_CLOSING and names and names[-1] == tag:
                    stack.pop()
                given = "" if tag in ("html", "body") else " ".join(map("".join, NAMES.findall(token["more"])))
                stack.append((tag, (tag, *re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", given).lower()))))
    close()
    return found


@lru_cache(maxsize=4096)
def path_places(path: tuple[str, ...]) -> np.ndarray:
    hashed = PATHS - len(REGIONS)
    return np.unique([REGIONS.get(n, len(REGIONS) + crc32(n.encode()) % hashed) for n in path]).astype(np.int64)


def vectors(page: list[Block]) -> np.ndarray:
    """One row for each block: its path's names, its words, length, links and place in the page."""
    out = np.zeros((len(page), FEATURES), np.float32)
    for i, (row, block) in enumerate(zip(out, page)):
        row[path_places(block.path)] = 1
        words = block.text.lower().split()
        hashed = np.bincount([crc32(w.encode()) % WORDS for w in words], minlength=WORDS)
        row[PATHS : PATHS + WORDS] = hashed / (2 * len(words))
        row[-3:] = np.log1p(len(block.text)) / 8, block.linked, i / len(page)
    return out


def walk(x: np.ndarray, recur: np.ndarray) -> tuple[np.ndarray, list]:
    """States of an LSTM over x (steps, pages, 4 * width), and what its gradient needs."""
    width = recur.shape[0]
    state = cell = np.zeros((x.shape[1], width), np.float32)
    states, kept = [], []
    for step in x:
        z = step + state @ recur
        gates, new = sigmoid(z[:, : 3 * width]), np.tanh(z[:, 3 * width :])
        let, keep, show = np.split(gates, 3, axis=1)
        before, cell_before = state, cell
        cell = keep * cell + let * new
        state = show * np.tanh(cell)
        states.append(state)
        kept.append((let, keep, show, new, np.tanh(cell), before, cell_before))
    return np.stack(states), kept


def walk_back(slope: np.ndarray, kept: list, recur: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of `walk`'s inputs x and recur, from that of its states."""
    to_x, to_recur = [], np.zeros_like(recur)
    to_state = to_cell = np.zeros_like(slope[0])
    for part, (let, keep, show, new, seen, before, cell_before) in zip(slope[::-1], kept[::-1]):
        to_state = to_state + part
        to_cell = to_cell + to_state * show * (1 - seen**2)
        z = np.concatenate(
            [
                to_cell * new * let * (1 - let),
                to_cell * cell_before * keep * (1 - keep),
                to_state * seen * show * (1 - show),
                to_cell * let * (1 - new**2),
            ],
            axis=1,
        )
        to_recur += before.T @ z
        to_state, to_cell = z @ recur.T, to_cell * keep
        to_x.append(z)
    return np.stack(to_x[::-1]), to_recur


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side (steps, pages, features), which places are real, and the reversed order."""
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
    steps = np.arange(len(x))[:, None]
    return x, steps < sizes, np.where(steps < sizes, sizes - 1 - steps, steps)


def label(w: Weights, pages: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """How likely each block is main text (steps, pages), and what the gradient needs."""
    x, real, turned = padded(pages)
    column = np.arange(x.shape[1])
    ahead, ahead_kept = walk(x @ w["in_ahead"] + w["bias_ahead"], w["ahead"])
    back, back_kept = walk((x @ w["in_back"] + w["bias_back"])[turned, column], w["back"])
    states = np.concatenate([ahead, back[turned, column]], axis=2)
    return sigmoid(states @ w["out"] + w["out_bias"]), x, real, turned, states, ahead_kept, back_kept


def region_label(path: tuple[str, ...], page_has_main: bool) -> int:
    """1 for a block inside a main region, or anywhere if the page names none, unless inside another."""
    return int(not {"head", *OTHER} & set(path) and (not page_has_main or bool(set(MAIN) & set(path))))


def drawn_page(random: np.random.Generator, texts: list[str]) -> tuple[list[Block], list[int]]:
    """A made-up layout of regions, filled with texts of real pages."""
    out: list[Block] = []
    labels: list[int] = []

    def fill(path: tuple[str, ...], leaves: list[tuple[str, ...]], count: int, main: int) -> None:
        for _ in range(count):
            text = texts[random.integers(len(texts))]
            leaf = leaves[random.integers(len(leaves))]
            out.append(Block(path + leaf, text, float(random.random() < (0.03 if main else 0.4))))
            labels.append(main)

    def other(path: tuple[str, ...]) -> None:
        name = OTHER[random.integers(len(OTHER))]
        outer = (name,) if random.random() < 0.4 else (("div", "section", "ul", "p")[random.integers(4)], name)
        fill(path + outer, [(), ("p",), ("ul", "li"), ("div",), ("h3",), ("div", "p"), ("label",), ("article", "p")], random.integers(1, 7), 0)

    body = ("html", "body") + (("div",), ("div", "wrapper"), ())[random.integers(3)]
    fill(("html", "head"), [("title",)], 1, 0)
    for _ in range(random.integers(0, 5)):
        other(body)
    name = MAIN[random.integers(len(MAIN))]
    inner = [(name,), ("div", name), ("section", name), ("main", "article"), ("div", name, "div"), ("main", "div", name)]
    main = body + inner[random.integers(len(inner))]
    fill(main, [("h1",)], random.integers(0, 2), 1)
    for _ in range(random.integers(1, 4)):
        fill(main, [("p",), ("p",), ("p",), ("h2",), ("ul", "li"), ("blockquote",), ("pre",), ("table", "tr", "td"), ()], random.integers(1, 9), 1)
        if random.random() < 0.3:
            other(main)
    for _ in range(random.integers(0, 5)):
        other(body)
    return out, labels


def fit(pages: DataFrame, sample: int = 400, drawn: int = 2000, steps: int = 350, width: int = 16) -> Weights:
    """A block labeller, learned from `sample` pages (those of least hashed page_id) and `drawn` layouts."""
    rows = pages.select("page_id", "html").where(F.length("html") > 0)
    # Ids are drawn first, so that only the pages drawn leave their tasks; a repeated id gives one page.
    ids = rows.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    rows = rows.join(F.broadcast(ids), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
    rows = rows.orderBy(F.xxhash64("page_id"), "page_id").collect()
    random = np.random.default_rng(0)
    read = [found for r in rows if (found := blocks(r.html))]
    texts = [b.text for page in read for b in page] or ["text", "some more text"]
    known = []
    for page in read:
        has_main = any(set(MAIN) & set(b.path) for b in page)
        seen, truth = vectors(page), [region_label(b.path, has_main) for b in page]
        # A long page is learned in stretches, which bounds a step's time and leaves no block out.
        known += [(seen[i : i + STRETCH], truth[i : i + STRETCH]) for i in range(0, len(page), STRETCH)]
    made = [drawn_page(random, texts) for _ in range(drawn)]
    known += [(vectors(p), labels) for p, labels in made]
    shape = {"in_ahead": (FEATURES, 4 * width), "in_back": (FEATURES, 4 * width), "ahead": (width, 4 * width), "back": (width, 4 * width), "out": (2 * width,)}
    start = {k: random.normal(0, 0.1, s) for k, s in shape.items()}
    start |= {"bias_ahead": np.zeros(4 * width), "bias_back": np.zeros(4 * width), "out_bias": np.zeros(())}

    def gradient(w: Weights, step: int) -> Weights:
        some = np.random.default_rng(step).integers(0, len(known), 48)
        score, x, real, turned, states, ahead_kept, back_kept = label(w, [known[i][0] for i in some])
        truth, _, _ = padded([np.array(known[i][1], np.float32)[:, None] for i in some])
        wrong = ((score - truth[:, :, 0]) * real / real.sum()).astype(np.float32)
        to_states = wrong[:, :, None] * w["out"]
        column = np.arange(x.shape[1])
        to_ahead, ahead = walk_back(to_states[:, :, :width], ahead_kept, w["ahead"])
        to_back, back = walk_back(to_states[:, :, width:][turned, column], back_kept, w["back"])
        to_back = to_back[turned, column]
        flat = x.reshape(-1, FEATURES)
        return {
            "in_ahead": flat.T @ to_ahead.reshape(len(flat), -1), "bias_ahead": to_ahead.sum(axis=(0, 1)),
            "in_back": flat.T @ to_back.reshape(len(flat), -1), "bias_back": to_back.sum(axis=(0, 1)),
            "ahead": ahead, "back": back,
            "out": np.tensordot(wrong, states, 2), "out_bias": wrong.sum(),
        }

    return fitted(start, gradient, steps, rate=0.02)


def main_text(pages: DataFrame, model: Weights, batch_blocks: int = 16384) -> DataFrame:
    """`pages` with `text`: the main blocks of `html`, one a line; empty if there are none.

    NULL and empty pages give an empty text. Pages of similar length are labelled together.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        read = [blocks(page) for page in batch["html"].to_pylist()]
        texts = [""] * len(read)
        order = sorted((i for i, page in enumerate(read) if page), key=lambda i: len(read[i]))
        while order:
            some = [order.pop()]
            longest = len(read[some[0]])
            while order and (len(some) + 1) * longest <= batch_blocks:
                some.append(order.pop())
            scores = label(shared.value, [vectors(read[i]) for i in some])[0]
            for column, i in enumerate(some):
                texts[i] = "\n".join(b.text for b, s in zip(read[i], scores[:, column]) if s >= 0.5)
        return [pa.array(texts, pa.string())]

    return with_columns(pages, [T.StructField("text", T.StringType())], compute)


def page_texts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = load_table(spark, base_dir, "pages").select("page_id", "url", "html")
    found = main_text(pages, fit(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
