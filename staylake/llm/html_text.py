"""Main text of web pages, by message passing over the page's tree."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.common import blocks

#: Pages whose texts the training pages are composed of, and how many are composed.
SAMPLE_PAGES = 100
#: Longer pages lend no texts for training, so that the sample fits the driver; they are extracted like all others.
SAMPLE_CHARS = 1_000_000
TRAINING_PAGES = 600
#: Elements that stand inside a line of text; all others begin a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("head title script style noscript template svg iframe object canvas audio video select textarea button".split())
#: Elements that may stand in a page's head, and those of them that have content.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
HEAD_CONTENT = frozenset("noframes noscript script style template title".split())
#: Elements that an open element of the same group ends at.
ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Names that authors give to the parts of a page, for training.
CONTENT_NAMES = "content post entry article story body main text page-content post-content entry-content article-body".split()
OTHER_NAMES = {
    "nav": "nav menu navbar breadcrumbs pagination toc tabs".split(),
    "header": "header masthead topbar site-header branding logo".split(),
    "footer": "footer copyright legal site-footer colophon bottom".split(),
    "aside": "sidebar widget related recommended trending popular most-read tags author-bio side".split(),
    "notice": "notice cookie-banner consent gdpr alert banner popup modal overlay paywall warning disclaimer message".split(),
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion adsense ad-slot".split(),
    "form": "form newsletter subscribe signup login search contact-form".split(),
    "comment": "comments comment comment-list reply replies disqus discussion responses respond".split(),
    "share": "share social follow buttons toolbar".split(),
}


class Page(HTMLParser):
    """The tree of a page: its blocks and, as leaves, the pieces of text in them.

    Nodes are in page order, so a parent comes before its children. Unclosed
    elements end where the next element of their kind, or their parent, does;
    an unclosed head ends at the first text or element that may not stand in it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.features, self.texts, self.given = [-1], [["tag:root"]], {}, [None]
        self._open: list[tuple[str, int]] = [("root", 0)]
        self._hidden: list[str] = []
        self._leaf, self._links = -1, 0
        self._linked: Counter = Counter()
        self.feed(html)
        self.close()
        for leaf, parts in self.texts.items():
            self.texts[leaf] = text = " ".join("".join(parts).split())
            self.features[leaf] += self._shape(text, self._linked[leaf])

    @staticmethod
    def _shape(text: str, linked: int) -> list[str]:
        share = min(3, 4 * linked // max(len(text), 1))
        return [f"size:{min(len(text).bit_length(), 9)}", f"links:{share}", f"stop:{text[-1:] in '.!?…:;\"'}" if text else "empty"]

    def _add(self, features: list[str], given=None) -> int:
        self.parent.append(self._open[-1][1])
        self.features.append(features)
        self.given.append(given if given is not None else self.given[self.parent[-1]])
        return len(self.parent) - 1

    def _close(self, at: int) -> None:
        self._links -= sum(tag == "a" for tag, _ in self._open[at:])
        del self._open[at:]
        self._leaf = -1

    def handle_starttag(self, tag: str, attrs) -> None:
        if self._hidden:
            if self._hidden == ["head"]:
                if tag in HEAD_CONTENT:
                    self._hidden.append(tag)
                elif tag not in IN_HEAD:
                    self._hidden.clear()
            elif tag == self._hidden[-1]:
                self._hidden.append(tag)
            elif self._hidden[0] == "head" and tag == "body":
                self._hidden.clear()
            if self._hidden:
                return
        if tag in HIDDEN:
            self._hidden = [tag]
            return
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            elif tag not in VOID:
                self._links += tag == "a"
                self._open.append((tag, self._open[-1][1]))
            return
        while len(self._open) > 1 and self._open[-1][0] in INLINE:
            self._close(len(self._open) - 1)
        if self._open[-1][0] in ENDS.get(tag, ("p",) if tag not in VOID else ()):
            self._close(len(self._open) - 1)
        self._leaf = -1
        if tag in VOID:
            return
        named = dict(attrs)
        names = re.findall(r"[a-z]+", " ".join(str(named.get(k) or "") for k in ("class", "id", "role", "itemprop", "aria-label")).lower())
        given = named.get("data-main")
        node = self._add([f"tag:{tag}", *{f"name:{n.rstrip('s')}" for n in names}], None if given is None else given == "1")
        self._open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.pop()
            elif tag == "head" == self._hidden[0]:
                self._hidden.clear()
            return
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                if tag in INLINE:
                    self._links -= tag == "a"
                    del self._open[at]
                else:
                    self._close(at)
                return
            if tag in INLINE and self._open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self._hidden == ["head"] and data.strip():
            self._hidden.clear()
        if self._hidden or (self._leaf < 0 and not data.strip()):
            return
        if self._leaf < 0:
            self._leaf = self._add([f"in:{self._block()}"])
            self.texts[self._leaf] = []
        self.texts[self._leaf].append(data)
        if self._links:
            self._linked[self._leaf] += len(data)

    def _block(self) -> str:
        return next((tag for tag, _ in reversed(self._open) if tag not in INLINE), "root")


class PageModel:
    """Which nodes of a page belong to its main text.

    A tree-shaped graphical model: each node has a hidden label, tied to its
    parent's by a potential and to its own features by others. The first are
    counted in labelled pages; the weights of features are then fitted so that
    the marginals meet the labels. Sum-product messages, first up the tree and
    then down, give the exact marginal of every node.
    """

    def __init__(self, pages: Sequence[Page], rounds: int = 8):
        pairs: dict[bool, Counter] = {False: Counter(), True: Counter()}
        for page in pages:
            for node, up in enumerate(page.parent[1:], 1):
                pairs[node in page.texts][bool(page.given[up]), bool(page.given[node])] += 1
        share = lambda leaf, up: (pairs[leaf][up, True] + 1) / (pairs[leaf][up, True] + pairs[leaf][up, False] + 2)
        #: Chance that a child belongs to the main text, by kind (element, leaf) and label of its parent.
        self.child = [[share(leaf, up) for up in (False, True)] for leaf in (False, True)]
        self.weight: dict[str, float] = defaultdict(float)
        for i in range(rounds):
            for page in pages:
                for chance, label, features in zip(self.marginals(page), page.given, page.features):
                    step = 0.3 / (1 + i) * (bool(label) - chance)
                    if abs(step) > 1e-4:
                        for f in features:
                            self.weight[f] += step
        self.weight = dict(self.weight)

    def marginals(self, page: Page) -> list[float]:
        """Chance of each node to belong to the main text."""
        n = len(page.parent)
        own = [math.exp(min(max(sum(self.weight.get(f, 0.0) for f in fs), -30.0), 30.0)) for fs in page.features]
        below = own[:]  # odds of a node from its features and all below it
        sent: list[tuple[float, float]] = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            other, main = self.child[i in page.texts]
            odds = below[i]
            sent[i] = (1 - other + other * odds, 1 - main + main * odds)
            up = page.parent[i]
            below[up] = min(max(below[up] * sent[i][1] / sent[i][0], 1e-100), 1e100)
        out = [0.0] * n
        for i in range(1, n):
            up = page.parent[i]
            rest = out[up] / (1 - out[up]) * sent[i][0] / sent[i][1] if out[up] < 1 else 1e100  # the parent without this child
            other, main = self.child[i in page.texts]
            odds = below[i] * (other + rest * main) / (1 - other + rest * (1 - main))
            out[i] = odds / (1 + odds)
        return out

    def main_text(self, html: str) -> str:
        """The blocks of the main text, in page order, with an empty line between them."""
        page = Page(html)
        chance = self.marginals(page)
        return "\n\n".join(text for leaf, text in page.texts.items() if text and chance[leaf] > 0.5)


def compose_page(paragraphs: Sequence[str], phrases: Sequence[str], draw: Random) -> str:
    """A labelled training page: real texts in a layout drawn at random.

    Elements carry ``data-main``, 1 for the main text and 0 for the rest.
    """
    esc = lambda t: t.replace("&", "&amp;").replace("<", "&lt;")
    cut = lambda t: " ".join(t.split()[: draw.choice((1, 3, 8, 20, 10**6, 10**6, 10**6))])  # short pieces stand everywhere
    some = lambda texts, low, high: [esc(cut(draw.choice(texts))) for _ in range(draw.randint(low, high))]

    def other(kind: str) -> str:
        name = draw.choice(OTHER_NAMES[kind])
        tag = kind if kind in ("nav", "header", "footer", "aside", "form") and draw.random() < 0.6 else draw.choice(("div", "div", "section"))
        attr = "" if tag not in ("div", "section") and draw.random() < 0.5 else f' {draw.choice(("class", "id"))}="{name}"'
        if kind in ("nav", "share") or (kind in ("aside", "footer") and draw.random() < 0.5):
            inner = "<ul>" + "".join(f'<li><a href="/">{" ".join(t.split()[:3])}</a></li>' for t in some(phrases, 2, 8)) + "</ul>"
        elif kind == "comment":
            inner = "".join(f'<div class="{draw.choice(("comment", "reply", "user"))}"><p>{t}</p></div>' for t in some(paragraphs, 1, 4))
        else:
            wrap = draw.choice(("{}", "<p>{}</p>", "<span>{}</span>", "<h3>{}</h3>"))
            inner = "".join(wrap.format(t) for t in some([*phrases, *paragraphs], 1, 2))
        return f'<{tag}{attr} data-main="0">{inner}</{tag}>'

    body = [f"<h1>{esc(' '.join(draw.choice(paragraphs).split()[:8]))}</h1>"] if draw.random() < 0.8 else []
    for t in some(paragraphs, 1, 9):
        body.append(draw.choices(("<p>{}</p>", "<h2>{}</h2>", "<h3>{}</h3>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>"), (12, 1, 1, 1, 1, 1, 1, 1))[0].format(t))
    for kind in draw.sample(("ad", "share", "aside", "notice", "form"), draw.choice((0, 0, 1, 2))):
        body.insert(draw.randint(0, len(body)), other(kind))
    if draw.random() < 0.3:
        body.append(other("comment"))
    tag = draw.choice(("article", "article", "main", "div", "section"))
    attr = f' {draw.choice(("class", "id"))}="{draw.choice(CONTENT_NAMES)}"' if tag in ("div", "section") or draw.random() < 0.3 else ""
    before = [other(k) for k in draw.sample(("nav", "header", "ad", "notice", "form"), draw.randint(1, 4))]
    after = [other(k) for k in draw.sample(("comment", "aside", "ad", "footer", "notice", "share", "form"), draw.randint(1, 4))]
    return f'<html><body data-main="0">{"".join(before)}<{tag}{attr} data-main="1">{"".join(body)}</{tag}>{"".join(after)}</body></html>'


def train_page_model(pages: Sequence[str], n: int = TRAINING_PAGES, seed: int = 5) -> PageModel:
    """Fit the model on pages composed of the texts of some real ones: long pieces as paragraphs, short ones as phrases."""
    pieces = [t for html in pages for t in Page(html).texts.values() if t]
    paragraphs = [t for t in pieces if len(t) > 60] or ["Some words that make up a sentence of common length, and then a few more."]
    phrases = [t for t in pieces if len(t) <= 60] or ["Read more"]
    draw = Random(seed)
    return PageModel([Page(compose_page(paragraphs, phrases, draw)) for _ in range(n)])


def _sample(pages: DataFrame, html: str, n: int) -> list[str]:
    """Sources of ``n`` different pages, picked by hash; only those pages leave their tasks."""
    marked = pages.select(F.xxhash64(html).alias("mark"), F.col(html).alias("html")).where(F.length("html") < SAMPLE_CHARS)
    marks = [r[0] for r in marked.select("mark").distinct().orderBy("mark").limit(n).collect()]
    return [r["html"] for r in marked.where(F.col("mark").isin(marks)).groupBy("mark").agg(F.min("html").alias("html")).orderBy("mark").collect()]


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", sample: int = SAMPLE_PAGES) -> DataFrame:
    """``text`` (main text, empty if none) and ``n_chars`` of every page.

    The model is trained first, on layouts filled with the texts of ``sample``
    different pages of less than ``SAMPLE_CHARS`` characters, and sent to the
    executors; its size does not depend on the number of pages. Every page is then judged by itself, from its whole source. A
    null source counts as empty.
    """
    model = pages.sparkSession.sparkContext.broadcast(train_page_model(_sample(pages, html, sample)))
    kind = pages.schema[page_id].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, html):
            texts = [model.value.main_text(h or "") for h in block.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[page_id, url, "text", "n_chars"])

    return pages.select(page_id, F.col(url).cast("string").alias(url), html).mapInArrow(extract, f"{page_id} {kind}, {url} string, text string, n_chars long")
