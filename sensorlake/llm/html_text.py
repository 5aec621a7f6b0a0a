"""Main text of web pages by labelling every block of text with a recurrent network.

A page becomes the sequence of its text blocks.  The network reads, for each,
the tags and attribute words on the way down to it and its own hashed words,
in both directions over the whole page, and tells article text from menus,
notices, adverts, comments and the like.  It is trained here, on pages
composed from many layouts whose parts are known.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.gated_network import Adam
from sensorlake.llm.sequence_labeller import Params, gradients, logits, new_params
from sensorlake.sources.tables import read_table

PATH_BUCKETS = 384
WORD_BUCKETS = 128
N_INPUTS = PATH_BUCKETS + WORD_BUCKETS + 4
TRAINING_PAGES = 2500

# Text in these is never shown as part of the page.
UNSEEN = frozenset("script style noscript template head title svg math iframe object textarea select option canvas audio video".split())
# All that a head can hold: anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Text runs on across these; any other tag starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Layout parts of the composed training pages: tags and attribute words seen on the web.
ARTICLE_TAGS = ("article", "main", "div", "section")
ARTICLE_NAMES = ("", "article", "content", "post", "entry-content", "story", "article-body", "main-content", "post-body", "text")
OTHER_PARTS = {
    "menu": (("nav", "div", "ul"), ("", "menu", "navbar", "navigation", "main-nav", "breadcrumbs", "topnav"), "home about contact products news login search"),
    "header": (("header", "div"), ("", "header", "site-header", "masthead", "branding", "top"), "welcome official site search login"),
    "footer": (("footer", "div"), ("", "footer", "site-footer", "bottom", "copyright", "legal"), "copyright rights reserved privacy terms imprint"),
    "sidebar": (("aside", "div"), ("", "sidebar", "widget", "related", "recommended", "popular", "side"), "related popular recent posts more archive tags"),
    "notice": (("div", "section"), ("cookie", "notice", "banner", "consent", "alert", "popup", "newsletter"), "cookies accept consent policy subscribe notice"),
    "advert": (("div", "aside", "ins"), ("ad", "ads", "advert", "sponsored", "promo", "banner-ad", "adsbygoogle"), "sponsored advertisement buy now offer sale"),
    "form": (("form",), ("", "search", "login", "subscribe", "contact-form"), "email password submit subscribe name sign"),
    "comments": (("div", "section", "ol"), ("comments", "comment-list", "comment", "replies", "discussion", "responses"), "reply says comment posted report thanks"),
}


class _Blocks(HTMLParser):
    """Collects (path, words with links share, text) of every text block, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str]] = []
        self.blocks: list[tuple[list[str], float, str]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.leave("head")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd") and any(t == tag for t, _ in self.stack[-3:]):
                self.leave(tag)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.stack.append((tag, names))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def leave(self, tag: str) -> None:
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                break
            if tag in INLINE and self.stack[k][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not any(t in UNSEEN for t, _ in self.stack):
            self.parts.append(data)
            if any(t == "a" for t, _ in self.stack):
                self.linked += len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = [w for tag, names in self.stack if tag not in INLINE for w in (tag, *re.split(r"[^a-z]+", names.lower())) if w]
            self.blocks.append((path, min(1.0, self.linked / len(text)), text))
        self.parts, self.linked = [], 0


def page_blocks(html: str) -> list[tuple[list[str], float, str]]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=100_000)
def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def _inputs(blocks: list[tuple[list[str], float, str]]) -> np.ndarray:
    x = np.zeros((len(blocks), N_INPUTS), np.float32)
    for k, (path, linked, text) in enumerate(blocks):
        for word in path:
            x[k, _bucket(word, PATH_BUCKETS)] = 1
        words = text.lower().split()
        for word in set(words):
            x[k, PATH_BUCKETS + _bucket(word.strip(".,:;!?()"), WORD_BUCKETS)] += 1
        x[k, PATH_BUCKETS:-4] /= np.sqrt(len(words))
        x[k, -4:] = linked, np.log1p(len(words)) / 5, text[-1] in ".!?", k / len(blocks)
    return x


def compose_page(rng: np.random.Generator) -> tuple[str, list[int]]:
    """A page with known parts: its markup and, per text block, 1 for article text."""
    letters = "".join(map(chr, range(97, 123)))
    lexicon = ["".join(rng.choice(list(letters), rng.integers(2, 10))) for _ in range(60)]
    html, label = ["<html><head><title>x</title><style>p{}</style></head><body>"], []
    pick = lambda options: options[rng.integers(len(options))]

    def words(low: int, high: int, hints: str = "") -> str:
        return " ".join(pick(hints.split()) if hints and rng.random() < 0.3 else pick(lexicon) for _ in range(rng.integers(low, high)))

    def other(kind: str) -> None:
        tags, names, hints = OTHER_PARTS[kind]
        tag, name = pick(tags), pick(names)
        if not name and tag in ("div", "ul", "section", "ol"):
            name = names[1]
        html.append(f'<{tag} {pick(("class", "id"))}="{name}">' if name else f"<{tag}>")
        for _ in range(rng.integers(1, 8)):
            inner = pick(("li", "p", "div", "span", "h3")) if kind != "menu" else pick(("li", "div"))
            text = words(1, 40 if kind in ("comments", "advert", "notice", "sidebar", "footer") else 5, hints)
            block = "div" if inner == "span" else inner
            html.append(f"<{block}><a href='/x'>{text}</a></{block}>" if kind == "menu" or rng.random() < 0.3 else f"<{block}>{text}.</{block}>")
            label.append(0)
        html.append(f"</{tag}>")

    kinds = list(OTHER_PARTS)
    wrap = rng.random() < 0.5
    html.append('<div id="wrapper" class="page container">' if wrap else "")
    for kind in ("header", "menu", *rng.choice(kinds, rng.integers(0, 3))):
        if rng.random() < 0.7:
            other(kind)
    tag, name = pick(ARTICLE_TAGS), pick(ARTICLE_NAMES)
    name = name or ("content" if tag in ("div", "section") else "")
    html.append(f'<{tag} class="{name}">' if name else f"<{tag}>")
    for k in range(rng.integers(1, 16)):
        if k and rng.random() < 0.06:
            other(pick(("advert", "sidebar", "notice", "form")))
        inner = "h1" if k == 0 and rng.random() < 0.8 else pick(("p", "p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"))
        text = words(1, 12) if inner[0] == "h" else words(1, 90) + pick((".", ".", ".", "!", ""))
        text = f"<b>{text}</b>" if rng.random() < 0.1 else text
        text = f"{text} <a href='/y'>{words(1, 4)}</a>" if rng.random() < 0.15 else text
        html.append(f"<{inner}>{text}</{inner}>")
        label.append(1)
    html.append(f"</{tag}>")
    for kind in (*rng.choice(kinds, rng.integers(0, 4)), "footer"):
        if rng.random() < 0.8:
            other(kind)
    html.append("</div></body></html>" if wrap else "</body></html>")
    return "".join(html), label


def train_block_labeller(pages: int = TRAINING_PAGES, epochs: int = 4, seed: int = 3) -> Params:
    """Fit the network on ``pages`` composed pages."""
    rng = np.random.default_rng(seed)
    composed = [compose_page(rng) for _ in range(pages)]
    examples = [(_inputs(page_blocks(html)), label) for html, label in composed]
    examples = sorted(((x, y) for x, y in examples if len(x) == len(y)), key=lambda e: len(e[1]))
    params = new_params(N_INPUTS, 12, seed)
    optimiser = Adam(params, 0.01)
    batches = [examples[k : k + 32] for k in range(0, len(examples), 32)]
    for _ in range(epochs):
        for k in rng.permutation(len(batches)):
            x, mask = _stack([e[0] for e in batches[k]])
            target = np.zeros(mask.shape, np.float32)
            for row, (_, label) in enumerate(batches[k]):
                target[: len(label), row] = label
            optimiser.apply(gradients(x, mask, target, params)[1])
    return params


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), N_INPUTS), np.float32)
    for row, page in enumerate(pages):
        x[: len(page), row] = page
    return x, np.arange(lengths.max())[:, None] < lengths


def main_text(html: list[str | None], params: Params) -> list[str]:
    """Article blocks of each page, joined by line ends."""
    blocks = [page_blocks(h) if h else [] for h in html]
    out = [""] * len(html)
    order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]))
    start = 0
    while start < len(order):
        # Pages of similar length share a batch; its padded size is bounded, unless one page exceeds it alone.
        stop = start + 1
        while stop < len(order) and (stop + 1 - start) * len(blocks[order[stop]]) <= 8192:
            stop += 1
        part = order[start:stop]
        x, mask = _stack([_inputs(blocks[k]) for k in part])
        article = logits(x, mask, params) > 0
        for row, k in enumerate(part):
            out[k] = "\n".join(text for (_, _, text), kept in zip(blocks[k], article[:, row]) if kept)
        start = stop
    return out


def extract_main_text(pages: DataFrame, params: Params, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Append ``text_col``, the main text of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one line end.  Null and empty
    pages, and pages without article text, give an empty text.  All rows and
    columns are kept; an existing ``text_col`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        rows = html.to_pylist()
        return pa.array([t for k in range(0, len(rows), 256) for t in main_text(rows[k : k + 256], params)], pa.string())

    html = F.col(html_col).cast("string")
    return pages.withColumn("_main", extract(html)).drop(text_col).withColumnRenamed("_main", text_col)


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    text = extract_main_text(pages, train_block_labeller())
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
