"""Main text of web pages: the run of a page's tokens with the largest score.

A page is read as a row of tokens. Words score positive and tags negative, so a long run of words
with few tags wins over menus and lists of links, and one linear scan finds the best contiguous run.
How much a token counts is learned from pages that mark their own article: the share of such tokens
that lie inside it. Elements that are never main text, such as menus, forms, adverts or reader
comments, count as one tag each and leave no text, wherever they are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A comment, an element whose content is no markup, a tag with its quoted values, or a broken tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe|noembed|noframes|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)([^>"']*+(?:"[^"]*"[^>"']*+|'[^']*'[^>"']*+)*+)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody "
    "tfoot thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset(["article", "main"])
# An end tag that may be missing: the next element of the kind closes the one before.
REPEATED = frozenset("dd dt li option p td th tr".split())
# Elements that hold no main text, by tag and by the words of their class, id and role.
NEVER = frozenset("nav aside footer form menu dialog search button select noscript template object svg canvas audio video".split())
REMARKS = frozenset("comment comments commentlist reply replies respond disqus".split())
NAMES = REMARKS | frozenset(
    "ad ads adv advert adverts advertisement adsbygoogle alert banner breadcrumb breadcrumbs consent contentinfo cookie cookies "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination "
    "popup promo promoted promotion recommended related search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription toolbar widget".split())

# Beliefs before any page is seen: for how many tokens inside and outside of an article they stand.
BELIEFS = {"word": (20, 2), "heading": (20, 2), "link": (10, 10), "beyond": (1, 20), "<p": (40, 1), "<br": (40, 1),
           "<div": (20, 4), "<a": (20, 5), "<li": (20, 3), "<article": (0, 20), "<main": (0, 20), "hole": (20, 5),
           **{f"<{h}": (40, 1) for h in sorted(HEADINGS)}}
OTHER_TAG = (20, 1)
TAG_COST = 4.0

Token = tuple[str, str]  # what it counts as, and its text or tag


def _holds_no_text(name: str, labels: str, in_main: bool) -> bool:
    """Whether an element is a menu, a form, an advert or the like."""
    if name in NEVER or HIDDEN.search(labels):
        return True
    if name in ("html", "body", "main") or "=" not in labels:
        return name == "header" and not in_main
    words = {w.lower() for value in LABELS.findall(labels) for w in PARTS.findall(value)}
    if name in MAIN:
        return not REMARKS.isdisjoint(words)
    return not NAMES.isdisjoint(words) or not in_main and (name == "header" or "header" in words)


def page_tokens(page: str) -> tuple[list[Token], list[bool]]:
    """The tokens of a page in order, and for each whether a ``main`` or ``article`` element holds it."""
    tokens: list[Token] = []
    inside: list[bool] = []
    stack: list[tuple[str, int]] = []  # open elements and, for those without main text, their first token
    opened, holes, mains = Counter(), [], []

    def add(kind: str, text: str) -> None:
        tokens.append((kind, text))
        inside.append(opened["article"] + opened["main"] > 0)

    def close() -> None:
        name, start = stack.pop()
        opened[name] -= 1
        if start >= 0:
            holes.append((start, len(tokens)))

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            kind = "link" if opened["a"] else "heading" if any(opened[h] for h in HEADINGS) else "word"
            add(kind, page[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            if opened[name] > 0:
                while stack[-1][0] != name:
                    close()
                add("<" + name, name)
                close()
            continue
        if stack and (stack[-1][0] == name and name in REPEATED or stack[-1][0] == "p" and name in BLOCKS):
            close()
        in_main = opened["article"] + opened["main"] > 0
        hole = name not in VOID and _holds_no_text(name, found[4], in_main)
        start = len(tokens) if hole else -1
        if name in MAIN and not hole:
            mains.append(len(tokens))
        add("<" + name, name)
        if name not in VOID:
            opened[name] += 1
            stack.append((name, start))
    if at < len(page):
        add("word", page[at:])
    # An element that is never closed ends where the main text begins.
    for _, start in stack:
        if start >= 0:
            holes.append((start, min((m for m in mains if m > start), default=len(tokens))))

    kept, kept_inside, done = [], [], 0
    for start, end in sorted(holes):
        if end > done:
            kept += tokens[done:start]
            kept_inside += inside[done:start]
            kept.append(("hole", "div"))
            kept_inside.append(inside[start])
            done = end
    kept += tokens[done:]
    kept_inside += inside[done:]
    if any(kept_inside):
        kept = [(kind if here or kind[0] == "<" or kind == "hole" else "beyond", text)
                for (kind, text), here in zip(kept, kept_inside, strict=True)]
    return kept, kept_inside


def token_score(kind: str, share: float) -> float:
    """What one word or tag counts, given the share of its kind that lies inside of articles."""
    return share if kind in ("word", "heading", "link", "beyond") else -0.01 - TAG_COST * (1 - share)


def scores(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Scores of all kinds of tokens from how many were seen inside and outside of articles."""
    out = {}
    for kind in BELIEFS.keys() | counts.keys():
        within, beyond = (a + b for a, b in zip(BELIEFS.get(kind, OTHER_TAG), counts.get(kind, (0, 0)), strict=True))
        out[kind] = token_score(kind, within / (within + beyond))
    return out


def best_run(values: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the largest sum, the first of several; empty if none is positive."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, value in enumerate(values):
        if total <= 0:
            total, start = 0.0, i
        total += value
        if total > best:
            best, bounds = total, (start, i + 1)
    return bounds


def joined_text(tokens: list[Token]) -> str:
    """Blocks of text in page order, one a line, with single spaces."""
    blocks, parts = [], []
    for kind, text in [*tokens, ("<div", "div")]:
        if kind[0] != "<" and kind != "hole":
            parts.append(html.unescape(text))
        elif text in BLOCKS:
            if block := " ".join("".join(parts).split()):
                blocks.append(block)
            parts = []
        elif text in ("br", "td", "th"):
            parts.append(" ")
    return "\n".join(blocks)


def main_text(page: str, values: dict[str, float]) -> str:
    """The main text of one page."""
    tokens, _ = page_tokens(page)
    unknown = token_score("<", OTHER_TAG[0] / sum(OTHER_TAG))
    start, end = best_run([values.get(kind, unknown) * (1 if kind[0] == "<" or kind == "hole" else len(text.split()))
                           for kind, text in tokens])
    return joined_text(tokens[start:end])


def learned_scores(pages: DataFrame, sample_pages: int = 2000) -> dict[str, float]:
    """Token scores learned from about ``sample_pages`` pages that mark their article or main element.

    The pages are chosen by a hash of the page. Only known tags have a count of their own."""
    total = pages.count()
    share = min(1.0, sample_pages / max(total, 1))
    sample = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for page in batch.column(0).to_pylist():
                tokens, inside = page_tokens(page or "")
                if any(inside):
                    for (kind, text), here in zip(tokens, inside, strict=True):
                        if kind[0] != "<" or text in BLOCKS or kind in BELIEFS:
                            seen[here][kind] += 1 if kind[0] == "<" or kind == "hole" else len(text.split())
        kinds = sorted(seen[True].keys() | seen[False].keys())
        yield pa.record_batch([pa.array(kinds, pa.string()), pa.array([seen[True][k] for k in kinds], pa.int64()),
                               pa.array([seen[False][k] for k in kinds], pa.int64())], names=["kind", "within", "beyond"])

    counts = sample.select("html").mapInArrow(count, "kind string, within long, beyond long").groupBy("kind").agg(
        F.sum("within").alias("within"), F.sum("beyond").alias("beyond")).collect()  # one row a known tag
    return scores({r.kind: (r.within, r.beyond) for r in counts})


def extract_main_text(pages: DataFrame, values: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    ``values`` are token scores; without them they are learned from the pages themselves. Character
    references are decoded, white space within a block becomes one space, and blocks are joined by line
    ends. A page without main text, an empty and a null one give an empty text. Repeated rows stay
    repeated, further columns are not read, and an empty table gives no rows. Pages of any length are
    read whole and in linear time; a task holds one batch of them."""
    values = values or learned_scores(pages)
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, values) if page else "" for page in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
