"""Main text of web pages, found by a conditional random field over the blocks of a page.

A page becomes a sequence of leaf blocks: stretches of text without a block element inside. Each
block is described by the tags and class names above it and by the text itself. A linear-chain
model labels the whole sequence at once (Viterbi), so that a short paragraph inside an article is
kept and a long notice between menus is not.

The model learns from pages that ``training_pages`` writes in the layouts that sites commonly use,
with every block labelled.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotpulse.llm.text_blocks import text_slices

TRAINING_PAGES = 600
# A quote opens a value only right after an equals sign; anywhere else it is a character like others.
_TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r'data-main="(\d)"')

# Elements whose content is never text of the page.
SILENT = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object", "textarea", "select"}
# Those whose content is plain characters up to their end tag, or else up to the end of the page.
RAW = {"script", "style", "title", "textarea"}
# Elements that hold no content.
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}
# Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
# An opening tag ends these elements if they are still open.
CLOSES = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

TAGS = ["article", "main", "section", "p", "h1", "h2", "h3", "li", "ul", "td", "blockquote", "pre", "figure", "figcaption",
        "nav", "header", "footer", "aside", "form", "button", "address", "dialog", "div"]
# Parts of class names and ids, by what they usually mark.
MARKS = {
    "content": ("content", "article", "post", "entry", "story", "body", "main", "text"),
    "menu": ("nav", "menu", "breadcrumb", "pagination", "tabs", "toc"),
    "frame": ("header", "footer", "masthead", "topbar", "copyright", "legal", "colophon"),
    "side": ("sidebar", "aside", "related", "widget", "recommend", "trending", "more"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner"),
    "notice": ("cookie", "notice", "consent", "alert", "popup", "modal", "newsletter", "subscribe", "signup", "paywall"),
    "comment": ("comment", "comments", "reply", "replies", "disqus", "respond", "discussion"),
    "social": ("share", "social", "follow", "like", "rating", "byline", "meta", "tags"),
}
_MARK_OF = {word: mark for mark, words in MARKS.items() for word in words}
FEATURES = [*TAGS, *MARKS, "always", "words<4", "words<12", "words<40", "words>=40", "links", "mostly links", "ends a sentence", "has ©", "first"]
_AT = {name: i for i, name in enumerate(FEATURES)}


def page_tags(page: str) -> tuple[list[re.Match[str]], dict[int, int]]:
    """The tags and comments of a page, and where the silent elements end, by where they start.

    A silent element that closes itself, or has no end tag of its own, is not among them: only its
    tag is silent, and the page goes on after it.
    """
    tags, ends, position = [], {}, 0
    unclosed: dict[str, list[int]] = {name: [] for name in SILENT}
    # No tag begins behind the last of these, so what looks like one is not searched to the end each time.
    last = max(page.rfind(">"), page.rfind("<!--"))
    while position <= last and (tag := _TAG.search(page, position)):
        tags.append(tag)
        position = tag.end()
        name = (tag[2] or "").lower()
        if name not in SILENT:
            continue
        if tag[1]:
            if unclosed[name]:
                ends[unclosed[name].pop()] = position
        elif tag[3].endswith("/") and (name == "svg" or unclosed["svg"]):
            continue
        elif name in RAW:
            # Scripts may hold anything that looks like a tag, so only their own end counts.
            end = re.compile(rf"</{name}\s*>", re.I).search(page, position)
            ends[tag.start()] = position = end.end() if end else len(page)
        else:
            unclosed[name].append(tag.start())
    return tags, ends


def leaf_blocks(page: str) -> tuple[list[str], np.ndarray, list[int]]:
    """The texts of a page's leaf blocks, their features, and their labels where the page has any."""
    texts, rows, labels = [], [], []
    stack: list[tuple[str, frozenset[int], int]] = []
    parts: list[str] = []
    linked = [0, 0]  # open links; characters inside links

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            words = text.count(" ") + 1
            marks = set(stack[-1][1]) if stack else set()
            marks.add(_AT["words<4" if words < 4 else "words<12" if words < 12 else "words<40" if words < 40 else "words>=40"])
            marks |= {_AT[name] for name, true in (
                ("always", True), ("links", linked[1] > 0), ("mostly links", 2 * linked[1] > len(text)),
                ("ends a sentence", text[-1] in ".!?…\"”»。"), ("has ©", "©" in text or "all rights" in text.lower()),
            ) if true}
            texts.append(text)
            rows.append(marks)
            labels.append(stack[-1][2] if stack else 0)
        linked[1] = 0

    def close(names: set[str], outside: set[str]) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in names:
                del stack[k:]
                return
            if stack[k][0] in outside:
                return

    position = 0
    tags, ends = page_tags(page)
    for tag in tags:
        if tag.start() < position:
            continue
        if tag.start() > position:
            parts.append(page[position : tag.start()])
            linked[1] += (tag.start() - position) * (linked[0] > 0)
        position = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in SILENT:
            position = ends.get(tag.start(), position)
        elif name == "a":
            linked[0] = 0 if tag[1] else 1
        elif name in INLINE:
            continue
        else:
            flush()
            if tag[1]:
                close({name}, set())
            elif name not in VOID:
                close({"p"}, {"td", "th", "button"})
                close(CLOSES.get(name, set()), {"ul", "ol", "table", "dl", "select"})
                above, main = (stack[-1][1], stack[-1][2]) if stack else (frozenset(), 0)
                own = {_AT[name]} if name in _AT else set()
                for value in _NAMES.findall(tag[3]):
                    for word in re.split(r"[^a-z]+", "".join(value).lower()):
                        if word in _MARK_OF:
                            own.add(_AT[_MARK_OF[word]])
                label = _LABEL.search(tag[3])
                stack.append((name, above | own if own else above, int(label[1]) if label else main))
    parts.append(page[position:])
    flush()
    features = np.zeros((len(rows), len(FEATURES)))
    for i, marks in enumerate(rows):
        features[i, list(marks)] = 1
    if len(rows):
        features[0, _AT["first"]] = 1
    return texts, features, labels


class BlockTagger:
    """A linear-chain conditional random field with two labels: 1 for main text, 0 for the rest."""

    def __init__(self, features: list[np.ndarray], labels: list[list[int]], rounds: int = 300):
        n, longest = len(features), max(map(len, features))
        x = np.zeros((n, longest, len(FEATURES)))
        y = np.zeros((n, longest), int)
        real = np.arange(longest) < np.array([len(f) for f in features])[:, None]
        for i, (f, label) in enumerate(zip(features, labels, strict=True)):
            x[i, : len(f)], y[i, : len(f)] = f, label
        self.weights, self.steps = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
        truth = np.eye(2)[y] * real[..., None]
        pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        speed = [np.full_like(self.weights, 1e-6), np.full_like(self.steps, 1e-6)]
        for _ in range(rounds):
            single, double = self._expected(x @ self.weights, real)
            slopes = (
                np.einsum("ntf,nta->fa", x, single - truth) / n + 0.002 * self.weights,
                (double - pairs) / n + 0.002 * self.steps,
            )
            for value, slope, seen in zip((self.weights, self.steps), slopes, speed, strict=True):
                seen += slope**2
                value -= 0.5 * slope / np.sqrt(seen)

    def _expected(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of every label and, in sum, of every pair of neighbours, by the forward-backward algorithm."""
        n, longest, _ = scores.shape
        add = np.logaddexp.reduce
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            step = add(ahead[:, t - 1, :, None] + self.steps, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        total = add(ahead[:, -1], axis=1)
        for t in range(longest - 2, -1, -1):
            step = add(self.steps + (scores[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        single = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        joint = ahead[:, :-1, :, None] + self.steps + (scores + behind)[:, 1:, None]
        return single, (np.exp(joint - total[:, None, None, None]) * real[:, 1:, None, None]).sum((0, 1))

    def tag(self, features: np.ndarray) -> list[int]:
        """The most probable labels of one page's blocks (Viterbi)."""
        if not len(features):
            return []
        scores, ((a, b), (c, d)) = (features @ self.weights).tolist(), self.steps.tolist()
        zero, one = scores[0]
        back = []
        for s, t in scores[1:]:
            back.append((int(one + c > zero + a), int(one + d > zero + b)))
            zero, one = max(zero + a, one + c) + s, max(zero + b, one + d) + t
        labels = [int(one > zero)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def training_pages(number: int = TRAINING_PAGES, seed: int = 11) -> Iterator[str]:
    """Made-up pages in common layouts. ``data-main`` labels the parts; the features never see it."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(500)]
    say = lambda low, high: " ".join(rng.choices(words, k=rng.randint(low, high)))
    sentence = lambda low, high: say(low, high).capitalize() + rng.choice([".", ".", ".", "!", "", ","])
    links = lambda: "".join(f'<li><a href="/x">{say(1, 3)}</a></li>' for _ in range(rng.randint(2, 8)))
    other = [
        lambda: f"<nav><ul>{links()}</ul></nav>",
        lambda: f'<div class="{rng.choice(["menu", "main-nav", "breadcrumb"])}"><ul>{links()}</ul></div>',
        lambda: f"<header><h1>{say(1, 4)}</h1><p>{sentence(2, 9)}</p></header>",
        lambda: f'<div class="{rng.choice(["ad", "ads", "sponsored", "promo-box"])}">{sentence(2, 40)}</div>',
        lambda: f'<div id="{rng.choice(["cookie-notice", "newsletter", "alert"])}"><p>{sentence(6, 40)}</p></div>',
        lambda: f"<aside><h3>{say(1, 3)}</h3><p>{sentence(3, 40)}</p><ul>{links()}</ul></aside>",
        lambda: f'<div class="{rng.choice(["sidebar", "related", "widget"])}"><h3>{say(1, 4)}</h3><p>{sentence(5, 40)}</p></div>',
        lambda: f"<form><label>{say(1, 3)}</label>{''.join(f'<p>{sentence(3, 60)}</p>' for _ in range(rng.randint(1, 3)))}<button>{say(1, 2)}</button></form>",
        lambda: f'<div class="share">{say(1, 5)}</div>',
    ]
    comments = lambda: f'<{(t := rng.choice(["div", "section"]))} class="comments"><h3>{say(1, 3)}</h3>' + "".join(
        f'<div class="{rng.choice(["comment", "reply", "x"])}"><p>{sentence(3, 60)}</p></div>' for _ in range(rng.randint(1, 6))
    ) + f"</{t}>"
    footers = [
        lambda: f"<footer>&copy; {say(1, 4)} &middot; {sentence(3, 30)}</footer>",
        lambda: f'<div class="footer"><p>{sentence(3, 20)}</p><ul>{links()}</ul></div>',
        lambda: f"<div>&copy; {say(1, 4)} All rights reserved.</div>",
    ]
    parts = [
        lambda: f"<p>{sentence(1, 90)}</p>", lambda: f"<p>{sentence(20, 90)} <b>{say(1, 5)}</b> {sentence(1, 9)}</p>",
        lambda: f"<p>{sentence(1, 30)}<br>{sentence(1, 30)}", lambda: f"<h2>{say(1, 8)}</h2><p>{sentence(5, 60)}</p>",
        lambda: f"<ul><li>{sentence(1, 15)}</li><li>{sentence(1, 15)}</li></ul>", lambda: f"<blockquote>{sentence(5, 40)}</blockquote>",
        lambda: f'<p>{sentence(5, 40)} <a href="/y">{say(1, 4)}</a> {sentence(1, 20)}</p>', lambda: f"<pre>{say(3, 30)}</pre>",
        # Articles quote notices of rights too, often as their last line.
        lambda: f"<p>{rng.choice(['&copy; ', ''])}{say(0, 4)} All rights reserved.</p>",
    ]
    frames = [
        ("<article{}>", "</article>"), ("<main{}>", "</main>"), ('<div class="post-content"{}>', "</div>"), ('<div id="content"{}>', "</div>"),
        ('<section class="story"{}>', "</section>"), ("<main><article{}>", "</article></main>"), ("<div{}>", "</div>"), ("<table><tr><td{}>", "</td></tr></table>"),
    ]
    for _ in range(number):
        start, end = rng.choice(frames)
        body = [f"<h1>{say(2, 12)}</h1>"] * (rng.random() < 0.8) + [rng.choice(parts)() for _ in range(rng.randint(1, 14))]
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            body.insert(rng.randint(1, len(body)), f'<div data-main="0">{rng.choice(other[3:])()}</div>')
        if rng.random() < 0.2:
            body.append(f'<div data-main="0">{comments()}</div>')
        before = "".join(rng.choice(other)() for _ in range(rng.randint(0, 4)))
        after = "".join(rng.choice(other)() for _ in range(rng.randint(0, 2))) + comments() * (rng.random() < 0.3)
        foot = rng.choice(footers)() if rng.random() < 0.7 else ""
        yield f"<html><head><title>{say(2, 8)}</title></head><body>{before}{start.format(' data-main="1"')}{''.join(body)}{end}{after}{foot}</body></html>"


def train_tagger(pages: Iterator[str] | None = None) -> BlockTagger:
    """A tagger that learned from labelled pages."""
    blocks = [leaf_blocks(page) for page in pages or training_pages()]
    return BlockTagger([f for _, f, _ in blocks], [labels for _, _, labels in blocks])


def main_text(page: str, tagger: BlockTagger) -> str:
    """The blocks of main text, in page order, joined by a space."""
    texts, features, _ = leaf_blocks(page)
    return " ".join(t for t, label in zip(texts, tagger.tag(features), strict=True) if label)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    A null page, or one without main text, has an empty text. Repeated rows stay; columns other
    than ``page_id``, ``url`` and the page are ignored.
    """
    tagger = pages.sparkSession.sparkContext.broadcast(train_tagger())
    source = pages.select("page_id", "url", html_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sources in text_slices(batch, 2):
                texts = [main_text(page, tagger.value) for page in sources]
                columns = [rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kinds = dict(source.dtypes)
    return source.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page below ``root``."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
