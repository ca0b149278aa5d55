"""Main text of web pages: the best-scoring stretch of a page.

A page is read as a row of tags and words.  Words of running text score positive;
tags, and words in menus, adverts and the like, score negative, with weights
counted on labelled pages: pages whose authors marked the text with an `article` or
`main` element.  One linear scan finds the contiguous stretch with the largest sum;
parts of it whose words score negative, such as an advert between paragraphs, are
left out.  Names say little about an element that holds most of the page: a form or
a "sidebar" layout around everything is no menu.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwatch.llm.batches import by_text

#: Most labelled pages that training reads, and the longest of them in characters.
MOST_PAGES = 1000
LONGEST_SAMPLE = 20_000
#: Words to a tag from which a form is running text and not fields.
DENSE = 3

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<hidden>title|noscript|template|textarea|select|button|svg|iframe)\b[^>]*>.*?</(?P=hidden)\s*>
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^"'>]|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "div", "dl", "dt", "figcaption", "figure", "footer", "form",
          "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td",
          "th", "tr", "ul"}
#: Elements that say what their words are; others do so by their class, id or role.
PARTS = {"article", "main", "nav", "header", "footer", "aside", "form"}
CONTAINERS = PARTS | {"div", "section", "ul", "ol", "table", "figure", "body"}
LABELS = {"article", "main"}
#: Words in names of elements that hold no running text.
ASIDE = re.compile(r"(?<!has[-_])(?<!no[-_])(?<!with[-_])(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|discussion|disqus|footer|form|header|login|menu"
                   r"|modal|nav\w*|newsletter|notices?|popup|promo\w*|reactions|related|replies|responses|share|sidebar|social|sponsor\w*|subscribe"
                   r"|thread|toolbar|widget|aside|complementary|contentinfo)(?:$|[^a-z])", re.IGNORECASE)


@dataclass
class Element:
    """A container on the page: its name with class, id and role, if they tell anything, and what it holds."""

    tag: str
    kind: str
    parent: Element | None
    closed: bool = False
    parts: int = 0
    words: int = 0
    tags: int = 1
    headed: bool = False
    marked: bool = False
    context: str = "page"

    def settle(self, words: int) -> None:
        """Decide what the element says about the text in it; `words` counts the whole page."""
        aside = bool(ASIDE.search(self.kind))
        self.marked = self.parent.marked or (self.tag in LABELS and not aside)
        whole = 2 * self.words >= words and (self.headed or self.tag == "form" and self.words >= DENSE * self.tags)
        if aside and whole and self.closed:
            self.kind = ""
        # an unclosed menu or the like ends where the next container starts
        self.context = self.kind if self.kind and (self.closed or not aside) else self.parent.context


def tokens(page: str) -> list[tuple[str, str, str | None, bool, bool]]:
    """Tags as (tag, kind, None, breaks a block, marked) and stretches of text as (text, kind, text, False, marked).

    The kind of a text is that of the innermost element around it that tells:
    its name with its class, id and role.  Marked is what lies in an `article` or
    `main` element.  Unclosed elements end with those around them.
    """
    root = Element("", "", None, closed=True)
    around, elements = [root], []
    found: list[tuple[str, str, str | None, bool, Element, bool]] = []

    def add_text(text: str) -> None:
        around[-1].words += len(text.split())
        found.append(("text", "", text, False, around[-1], not around[-1].parts))

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            add_text(page[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            if m["raw"] is None and m["hidden"]:
                found.append(("tag", f"<{m['hidden'].lower()}>", None, False, around[-1], False))
            continue
        if name in CONTAINERS:
            if m["end"]:
                match = next((k for k in range(len(around) - 1, 0, -1) if around[k].tag == name), None)
                if match is not None:
                    around[match].closed = True
                    del around[match:]
            else:
                named = " ".join(a or b or c for a, b, c in NAMED.findall(m["attributes"])).lower() if name != "body" else ""
                around[-1].parts += 1
                around.append(Element(name, " ".join([name, named]).strip() if named or name in PARTS else "", around[-1]))
                elements.append(around[-1])
        around[-1].tags += 1
        around[-1].headed |= name == "h1" or name in LABELS and not ASIDE.search(around[-1].kind)
        found.append(("tag", f"<{m['end']}{name}>", None, name in BLOCKS, around[-1], False))
    if at < len(page):
        add_text(page[at:])
    for e in reversed(elements):
        e.parent.words += e.words
        e.parent.tags += e.tags
        e.parent.headed |= e.headed
    for e in elements:
        e.settle(root.words)
    return [(what, kind or (direct and e.kind or e.context), text, breaks, e.marked) for what, kind, text, breaks, e, direct in found]


def train(pages: list[str]) -> dict[str, float]:
    """Weights of tags and of words by kind: the log odds of lying inside the labelled element."""
    inside, outside = Counter(), Counter()
    for page in pages:
        for _, kind, text, _, marked in tokens(page):
            if kind.strip("</>") not in LABELS or text:
                (inside if marked else outside)[kind] += len(text.split()) if text else 1
    return {k: log((inside[k] + 0.5) / (outside[k] + 0.5)) for k in inside | outside if not ASIDE.search(k)}


def weight_of(weights: dict[str, float], what: str, kind: str) -> float:
    """The learned weight; a word of an unknown kind counts 1, or -1 where names tell otherwise; a tag costs little."""
    if what == "text" and ASIDE.search(kind):
        return min(-1.0, weights.get(kind, -1.0))
    return weights.get(kind, 1.0 if what == "text" else -0.5 if ASIDE.search(kind) else -0.1)


def main_text(page: str, weights: dict[str, float]) -> str:
    """Blocks of the best stretch, joined by empty lines; white space inside a block becomes one space."""
    found = tokens(page)
    weight = [weight_of(weights, what, kind) for what, kind, *_ in found]
    words = np.array([len(text.split()) if text else 0 for _, _, text, *_ in found])
    marked = np.array([m for *_, m in found], dtype=bool)
    running = words * (np.array(weight) > 0)
    if 2 * running[marked].sum() > running.sum():  # this page's author marked its text
        weight = [w if m or text is None else min(w, -1.0) for w, m, (_, _, text, *_) in zip(weight, marked, found, strict=True)]
    score = np.array([w * n if text is not None else w for w, n, (_, _, text, *_) in zip(weight, words, found, strict=True)])
    if not len(score):
        return ""
    sums = np.concatenate([[0.0], np.cumsum(score)])
    gain = sums[1:] - np.minimum.accumulate(sums[:-1])
    stop = int(np.argmax(gain)) + 1
    if gain[stop - 1] <= 0:
        return ""
    start = int(np.argmin(sums[:stop]))
    blocks = [[]]
    for w, (_, kind, text, breaks, _) in zip(weight[start:stop], found[start:stop], strict=True):
        if breaks:
            blocks.append([])
        elif kind == "<br>":
            blocks[-1].append(" ")
        elif text is not None and w > 0:
            blocks[-1].append(html.unescape(text))
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n\n".join(x for x in lines if x)


def extracted(pages: DataFrame) -> DataFrame:
    """The pages with column `text`: their main text, or an empty one if there is none.

    Weights come from at most MOST_PAGES labelled pages of up to LONGEST_SAMPLE
    characters, chosen by a hash; without any, general ones are used.  Missing html
    is empty.  All other columns but `html`, and repeated rows, stay; a column named
    `text` is replaced.
    """
    labelled = pages.where(F.col("html").rlike("(?i)<(?:article|main)[ >]") & (F.length("html") <= LONGEST_SAMPLE))
    order = F.xxhash64("html")
    chosen = labelled.select(order.alias("order")).distinct().orderBy("order").limit(MOST_PAGES).collect()
    sample = labelled.where(order <= chosen[-1].order).select("html").distinct().collect() if chosen else []
    weights = train(sorted(r.html for r in sample))
    pages = pages.drop("text")
    kept = [f for f in pages.schema if f.name != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "html"):
            texts = [main_text(page or "", weights) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(texts, pa.string())],
                                             names=[*(f.name for f in kept), "text"])

    return pages.mapInArrow(extract, StructType([*kept, StructField("text", StringType())]))
