"""The main text of web pages: which parts of a page's element tree are the article.

Every block element gets features of its subtree, its attributes, its depth and
its siblings, and boosted trees estimate whether it holds any main text. The
decisions of a page are then taken together: the likeliest labelling in which
nothing below a dropped element is kept. The trees learn from page layouts that
``page_layouts`` draws, so no labelled pages are needed.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwell.llm.boosted_trees import BoostedTrees
from alertwell.llm.tables import free_name, prepare_workers

# Markup that never ends reaches to the end of the page, as in browsers; so no part is read twice.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL
)
ATTRIBUTES = re.compile(r"\b(?:class|id|role|aria-label|itemprop|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
TOKENS = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "title", "textarea", "select", "object", "canvas"}
# Elements that stand within a line; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
KINDS = [
    {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside", "dialog"}, {"form", "fieldset", "button"},
    {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl", "li", "dt", "dd"},
    {"table", "tbody", "thead", "tr", "td", "th", "figure", "figcaption"}, {"div", "section"}, {"html", "body"},
]
# Words of class, id and role that name what a part of a page is for.
MAIN_WORDS = set("article articlebody body content contents entry main post story text".split())
SIDE_WORDS = set(
    "ad ads advert advertisement alert author banner breadcrumb breadcrumbs byline consent cookie cookies disclaimer footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination pager paywall popup promo "
    "promotion recommended related search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "tags toolbar widget complementary contentinfo".split()
)
REMARK_WORDS = set("comment comments commentlist discussion disqus replies reply respond reviews".split())


PLAIN = re.compile(r"<(/?)(?:nav|header|footer|aside|section|div)\b(?: (?:class|id)=\"[^\"]*\")?")  # what names a part


@dataclass
class Page:
    """Block elements in page order, and runs of text with the element and block they belong to."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    runs: list[tuple[int, int, str, bool]] = field(default_factory=list)  # element, block, text, whether in a link
    fields: list[int] = field(default_factory=lambda: [0])  # inputs and buttons directly within


def parse(html: str) -> Page:
    """Reads markup of any quality; unclosed elements end with their parent."""
    page, stack, block, at, links = Page(), [0], 0, 0, 0
    opened: Counter[str] = Counter()  # elements on the stack by tag

    def text(end: int) -> None:
        if end > at and not html[at:end].isspace():
            page.runs.append((stack[-1], block, unescape(html[at:end]), links > 0))
        elif end > at:
            page.runs.append((stack[-1], block, " ", False))

    while found := TAG.search(html, at):
        text(found.start())
        at = found.end()
        closing, name, rest = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if name in HIDDEN:
            if not closing and not rest.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            elif name == "br":
                page.runs.append((stack[-1], block, " ", False))
            elif name == "input":
                page.fields[stack[-1]] += 1
        elif closing:
            block += 1
            ended = not opened[name]
            while not ended:
                last = page.tags[stack.pop()]
                opened[last] -= 1
                ended = last == name
        else:
            block += 1
            if page.tags[stack[-1]] == "p" or page.tags[stack[-1]] in CLOSED_BY.get(name, ()):
                opened[page.tags[stack.pop()]] -= 1
            if name in ("html", "body") and len(stack) == 1:
                continue
            page.tags.append(name)
            page.attributes.append(" ".join(filter(None, (x for m in ATTRIBUTES.finditer(rest) for x in m.groups()))))
            page.parents.append(stack[-1])
            page.fields.append(int(name == "button"))
            if name not in VOID:
                stack.append(len(page.tags) - 1)
                opened[name] += 1
    text(len(html))
    return page


def features(page: Page) -> np.ndarray:
    """A row of numbers for each block element."""
    n = len(page.tags)
    chars, linked, marks = np.zeros(n), np.zeros(n), np.zeros(n)
    for element, _, text, link in page.runs:
        size = len(text)
        chars[element] += size
        linked[element] += size * link
        marks[element] += text.count(",") + text.count(".")
    blocks, inputs = np.ones(n), np.array(page.fields, dtype=float)
    kinds = [next((k for k, names in enumerate(KINDS) if tag in names), len(KINDS)) for tag in page.tags]
    above = np.zeros((n, 5))  # main tag, side tag, and main, side and remark words, of the element or any above it
    own, depth, place, children = np.zeros((n, 5)), np.zeros(n), np.zeros(n), np.zeros(n)
    for i, parent in enumerate(page.parents):
        words = {w.lower() for w in TOKENS.findall(page.attributes[i])}
        own[i] = kinds[i] == 0, 1 <= kinds[i] <= 5, bool(words & MAIN_WORDS), bool(words & SIDE_WORDS), bool(words & REMARK_WORDS)
        above[i] = own[i]
        if parent >= 0:
            above[i] = np.maximum(own[i], above[parent])
            depth[i] = depth[parent] + 1
            place[i] = children[parent]
            children[parent] += 1
    holds_main = own[:, 0] * (1 - above[:, 4])  # readers' remarks may be articles too
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        holds_main[parent] = max(holds_main[parent], holds_main[i])
        for total in (chars, linked, marks, blocks, inputs):
            total[parent] += total[i]
    parents = np.maximum(page.parents, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        shares = np.nan_to_num(np.stack([linked / chars, marks / chars, chars / chars[parents], chars / chars[0], inputs / blocks]))
    numbers = [np.log1p(chars), np.log1p(chars / blocks), np.log1p(blocks), depth, place, children[parents] * (depth > 0), np.log1p(children)]
    elsewhere = holds_main[0] * (1 - np.maximum(holds_main, above[:, 0]))  # the page marks its main part, and this is outside
    return np.column_stack([*numbers, *shares, holds_main, elsewhere, own, above, np.eye(len(KINDS) + 1)[kinds]])


def choose(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """The likeliest labels under which no element below a dropped one is kept."""
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    for i in range(len(keep) - 1, 0, -1):
        keep[page.parents[i]] += max(keep[i], drop[i])
        drop[page.parents[i]] += drop[i]
    kept = keep > drop
    for i in range(1, len(kept)):
        kept[i] &= kept[page.parents[i]]
    return kept


def text_of(page: Page, kept: np.ndarray) -> str:
    """Text of the kept elements: white space within a block as one space, blocks joined by line breaks."""
    blocks: dict[int, list[str]] = {}
    for element, block, text, _ in page.runs:
        if kept[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def page_layouts(pages: int, seed: int = 0) -> Iterator[str]:
    """Made-up pages for training, of many layouts; elements with main text of their own carry ``data-main="1"``."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def words(most: int) -> str:
        style = rng.choice(["{}", "{}", "{}", "{},", "{}***", "{} |", "{}."])
        count = max(1, int(most ** rng.random()))
        return " ".join(style.format("".join(rng.choices(letters, k=rng.randint(1, 9)))) for _ in range(count)) + rng.choice([".", "", "."])

    def links(count: int) -> str:
        return "".join(f'<li><a href="/x">{words(4)}</a></li>' for _ in range(count))

    def inside(most: int) -> str:
        return rng.choice([words(most), f"<p>{words(most)}</p>", f"<div>{words(most)}</div>", f"<ul>{links(rng.randint(1, 9))}</ul>", f"<h3>{words(4)}</h3><p>{words(most)}</p>"])

    def named(words_for: set[str], tags: list[str], content: str) -> str:
        word, tag = rng.choice(sorted(words_for)), rng.choice(tags)
        name = rng.choice([word, f"{word}-{rng.choice(letters)}x", f"site-{word}", f"{word} x{rng.choice(letters)}"])
        return f'<{tag} {rng.choice(["class", "id"])}="{name}">{content}</{tag}>'

    def side() -> str:
        return rng.choice([
            lambda: f"<nav>{inside(6)}</nav>", lambda: f"<nav><ul>{links(rng.randint(2, 12))}</ul></nav>",
            lambda: f"<footer>{inside(60)}</footer>", lambda: f"<header>{inside(20)}</header>", lambda: f"<aside>{inside(80)}</aside>",
            lambda: f"<form>{words(12)}<input><button>{words(2)}</button></form>",
            lambda: named(SIDE_WORDS, ["div", "div", "section", "aside"], inside(80)),
            lambda: named(SIDE_WORDS, ["div"], words(60)),
            lambda: named(REMARK_WORDS, ["div", "section", "ol"], "".join(f"<{t}>{words(60)}</{t}>" for t in rng.choices(["p", "div", "article"], k=rng.randint(1, 5)))),
        ])()

    def main_block() -> str:
        own = ' data-main="1"'
        return rng.choice([
            *[lambda: f"<p{own}>{words(200)}</p>"] * 6, lambda: f"<p{own}>{words(40)} <a href='/'>{words(5)}</a> {words(9)}</p>",
            lambda: f"<h2{own}>{words(8)}</h2>", lambda: f"<blockquote{own}>{words(60)}</blockquote>", lambda: f"<pre{own}>{words(40)}</pre>",
            lambda: "<ul>" + "".join(f"<li{own}>{words(20)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>",
            lambda: "<table>" + "".join(f"<tr><td{own}>{words(4)}</td><td{own}>{words(4)}</td></tr>" for _ in range(rng.randint(1, 5))) + "</table>",
            lambda: f"<div{own}>{words(90)}</div>", lambda: f"<section><h3{own}>{words(6)}</h3><p{own}>{words(90)}</p></section>",
        ])()

    for _ in range(pages):
        blocks = [f'<h1 data-main="1">{words(12)}</h1>'] * rng.choice([0, 1, 1]) + [main_block() for _ in range(rng.choice([1, 1, 2, 4, 9, 20]))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            blocks.insert(rng.randint(0, len(blocks)), side())
        story = "".join(blocks)
        marked = rng.random() < 0.6
        if marked:
            story = rng.choice([f"<article>{story}</article>", f"<main>{story}</main>", f"<main><article>{story}</article></main>"])
        else:
            story = rng.choice([named(MAIN_WORDS, ["div", "section"], story), f"<div>{story}</div>", story])
        telling = rng.random() < 0.5  # or only text and place tell what surrounds the article

        def around() -> str:
            if telling:
                return side()
            return PLAIN.sub(r"<\1div", side()) if marked else f"<div><ul>{links(rng.randint(2, 12))}</ul></div>"

        parts = [around() for _ in range(rng.choice([0, 1, 2, 3, 5]))] + [story] + [around() for _ in range(rng.choice([0, 1, 2, 3]))]
        body = "".join(parts)
        yield f"<html><head><title>x</title></head><body>{body if rng.random() < 0.7 else f'<div>{body}</div>'}</body></html>"


@lru_cache(maxsize=1)
def layout_model(pages: int = 2000) -> BoostedTrees:
    """Trees fitted on made-up layouts; an element is positive if it or anything in it holds main text."""
    rows, labels = [], []
    for html in page_layouts(pages):
        page = parse(html)
        holds = np.array([a.split()[-1:] == ["1"] for a in page.attributes])
        page.attributes = [a.removesuffix("1") for a in page.attributes]
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parents[i]] |= holds[i]
        rows.append(features(page))
        labels.append(holds)
    return BoostedTrees().fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def extract_main_text(df: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Adds ``text_col``: the article of each whole page, as blocks joined by line breaks.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader
    comments are left out, character references are decoded. A null page counts
    as empty, and a page without an article has an empty text. An existing
    ``text_col`` is replaced; all rows and other columns pass through.
    """
    prepare_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(layout_model())
    kept_columns = [F.col(f"`{c}`") for c in df.columns if c.lower() != text_col.lower()]
    source = free_name(df.columns, "source_html")
    schema = T.StructType([*df.select(*kept_columns).schema.fields, T.StructField(text_col, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [parse(h.as_py() or "") for h in batch.column(batch.num_columns - 1)]
            texts = []
            if pages:
                rows = [features(p) for p in pages]
                odds = np.split(shared.value.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                texts = [text_of(p, choose(p, o)) for p, o in zip(pages, odds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return df.select(*kept_columns, F.col(f"`{html_col}`").alias(source)).mapInArrow(run, schema)
