"""Extract the main text of web pages with wrappers inferred per host.

Pages of one host come from a few templates. Each page becomes a stream of text
tokens, and the streams of a host are aligned one after the other into its
wrapper, a union-free regular expression: texts that agree stay, texts that
differ become slots, neighbours that repeat become one repeated token, and what
only some pages have becomes optional. Slots tell where a page's article and its
title are; elements inside it that hold only agreed text belong to the template.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrow import map_rows, slices
from emberline.llm.host_trust import url_host
from emberline.llm.hot_keys import join_hot_keys
from emberline.session import workspace

# Elements without content of their own, and those that don't break a line of text.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without readable text, and those that stand beside an article.
UNREAD = frozenset("button canvas head iframe math noscript object option script select style svg template "
                   "textarea title".split())
BESIDE = frozenset("aside dialog footer menu nav".split())
# Class names and ids of what stands beside an article.
BESIDE_WORDS = frozenset("ad ads adverts advert advertisement banner breadcrumb breadcrumbs comment comments "
                         "consent cookie cookies discussion disqus footer header menu modal nav navbar navigation "
                         "newsletter notice popup promo related replies reply share sharing sidebar social "
                         "sponsor sponsored subscribe toolbar widget".split())
ARTICLES = ("article", "main")
NEVER_BESIDE = frozenset("article body html main".split())
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
PARAGRAPH_ENDS = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header "
                           "hr main nav ol p pre section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are part of a text and never the one around an article.
TEXT_ELEMENTS = HEADINGS | frozenset("blockquote dd dl dt figcaption li ol p pre ul".split())
# The part of a page's text that makes a form, or an element named like a sidebar, the one around its article.
MAIN_PART = 0.75
# With less text of its own, a page is an edited copy of others, and what they agree on is no template.
LEAST_OWN = 0.2
LONGEST_UNIT = 6
MERGED_PARTS = 64


class Element(NamedTuple):
    tag: str
    name: str
    # "" for what can hold an article, "beside" for what can't, "perhaps" where the text decides.
    kind: str


class Block(NamedTuple):
    """A text with the numbers of the elements around it."""

    around: tuple[int, ...]
    text: str


class PageReader(HTMLParser):
    """Reads a page as elements and text blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.open: list[int] = []
        self.unread = 0
        self.blocks: list[Block] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        if words:
            self.blocks.append(Block(tuple(self.open), words))
        self.text.clear()

    def inside(self, tags: tuple[str, ...]) -> bool:
        return any(self.elements[number].tag in tags for number in self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            return
        self.end_block()
        ends = CLOSED_BY.get(tag, set()) | ({"p"} if tag in PARAGRAPH_ENDS else set())
        while self.open and self.elements[self.open[-1]].tag in ends:
            self.close_top()
        if tag in EMPTY:
            return
        given = {name: (value or "").lower() for name, value in attrs}
        # Long numbers in names, as in post-1234, differ from page to page.
        classes = re.sub(r"\d{3,}|/", "", f"{given.get('class', '')} {given.get('id', '')}").split()
        name = ".".join([tag, *sorted(set(classes))])
        kind = ""
        if given.get("role") == "main":
            tag = "main"
        elif tag in BESIDE or "hidden" in given or (tag == "header" and not self.inside(ARTICLES)):
            kind = "beside"
        elif tag == "form" or not (tag in NEVER_BESIDE or BESIDE_WORDS.isdisjoint(classes)):
            kind = "perhaps"
        self.unread += tag in UNREAD
        self.open.append(len(self.elements))
        self.elements.append(Element(tag, name, kind))

    def close_top(self) -> None:
        self.unread -= self.elements[self.open.pop()].tag in UNREAD

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.end_block()
        tags = [self.elements[number].name.split(".")[0] for number in self.open]
        if tag in tags:
            for _ in range(tags[::-1].index(tag) + 1):
                self.close_top()

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.text.append(data)


class Page:
    """A page's blocks, those beside its article left out but for titles in page headers."""

    def __init__(self, html: str | None):
        reader = PageReader()
        reader.feed(html or "")
        reader.close()
        reader.end_block()
        self.elements = reader.elements
        sizes: Counter = Counter()
        for around, text in reader.blocks:
            sizes.update(dict.fromkeys(around, len(text)))
        named = {number for number, element in enumerate(self.elements) if element.tag in ARTICLES and sizes[number]}
        total = sum(len(block.text) for block in reader.blocks)
        holds_main = {number for around, _ in reader.blocks if not named.isdisjoint(around)
                      for number in around[:max(k for k, n in enumerate(around) if n in named)]}
        beside = {number for number, element in enumerate(self.elements) if element.kind == "beside" or (
            element.kind == "perhaps" and number not in holds_main
            and (named or sizes[number] < MAIN_PART * total))}
        self.blocks, self.in_header = [], set()
        for block in reader.blocks:
            hiding = [self.elements[number].tag for number in block.around if number in beside]
            if hiding == ["header"] and self.tag(block) == "h1":
                self.in_header.add(len(self.blocks))
            elif hiding:
                continue
            self.blocks.append(block)

    def tag(self, block: Block) -> str:
        return self.elements[block.around[-1]].tag if block.around else ""

    def tokens(self) -> list[Token]:
        """The stream of this page; its mark tells it from pages with other texts."""
        mark = hashed("\n".join(block.text for block in self.blocks)) or 1
        return fold([Token(hashed("/".join(self.elements[number].name for number in around)), hashed(text) or 1,
                           mark, "", (k,)) for k, (around, text) in enumerate(self.blocks)])


class Token(NamedTuple):
    """A place with its text; text 0 is a slot, and mark 0 says that different pages agree on the text."""

    place: int
    text: int
    mark: int
    # "+" repeats, "?" is optional.
    often: str
    blocks: tuple[int, ...] = ()


def hashed(value: str) -> int:
    return int.from_bytes(blake2b(value.encode("utf-8", "replace"), digest_size=6).digest())


def repeated(tokens: list[Token]) -> Token:
    """One token for several with the same place."""
    texts = [token.text for token in tokens]
    text = 0 if 0 in texts else texts[0] if len(set(texts)) == 1 else hashed(str(texts))
    return Token(tokens[0].place, text, max(token.mark for token in tokens), "+",
                 tuple(k for token in tokens for k in token.blocks))


def fold(tokens: list[Token]) -> list[Token]:
    """Turn runs of tokens whose places repeat into one repeated group, short units first."""
    for unit in range(1, LONGEST_UNIT + 1):
        places = [token.place for token in tokens]
        if len(set(places)) == len(places):
            break
        out, at = [], 0
        while at < len(tokens):
            end = at + unit
            while places[end:end + unit] == places[at:at + unit]:
                end += unit
            if end > at + unit and end <= len(tokens):
                out += [repeated(tokens[at + k:end:unit]) for k in range(unit)]
                at = end
            else:
                out.append(tokens[at])
                at += 1
        tokens = out
    return tokens


def matched(wrapper: list[Token], stream: list[Token]) -> Iterator[tuple[slice, slice, bool]]:
    """Parts of a wrapper and a stream in order, and whether their places are the same."""
    places = [token.place for token in wrapper], [token.place for token in stream]
    if places[0] == places[1]:
        yield slice(len(wrapper)), slice(len(stream)), True
        return
    for step, a, b, c, d in SequenceMatcher(None, *places, autojunk=False).get_opcodes():
        yield slice(a, b), slice(c, d), step == "equal"


def agreed(a: Token, b: Token) -> Token:
    """What fits both tokens: their text where it is the same, else a slot."""
    often = "".join(sorted({*a.often, *b.often}))
    if not a.text or a.text != b.text:
        return Token(a.place, 0, 0, often)
    return Token(a.place, a.text, a.mark if a.mark == b.mark else 0, often)


def align(wrapper: list[Token], stream: list[Token]) -> list[Token]:
    """Generalise a wrapper so that it fits another stream."""
    out = []
    for one, other, same in matched(wrapper, stream):
        if same:
            out += map(agreed, wrapper[one], stream[other])
        else:
            out += [token._replace(often="".join(sorted({*token.often, "?"})), blocks=())
                    for token in (*wrapper[one], *stream[other])]
    return fold(out)


def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host, the wrapper of this partition's pages, and their number."""
    wrappers: dict[str, list[Token]] = {}
    pages: Counter = Counter()
    for batch in slices(batches, "html"):
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            stream = Page(html).tokens()
            wrappers[host] = align(wrappers.get(host, stream), stream)
            pages[host] += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(wrappers, pa.string()), pa.array([packed(wrapper) for wrapper in wrappers.values()], pa.string()),
         pa.array([pages[host] for host in wrappers], pa.int64())], names=["host", "wrapper", "pages"])


def packed(wrapper: list[Token]) -> str:
    return json.dumps([token[:4] for token in wrapper])


def unpacked(wrapper: str | None) -> list[Token]:
    return [Token(*token) for token in json.loads(wrapper or "[]")]


def merge_wrappers(parts: pd.DataFrame) -> pd.DataFrame:
    """Align partial wrappers of one host."""
    first, *others = sorted(parts.wrapper)
    wrapper = unpacked(first)
    for other in others:
        wrapper = align(wrapper, unpacked(other))
    return pd.DataFrame({"host": [parts.host.iloc[0]], "wrapper": [packed(wrapper)], "pages": [parts.pages.sum()]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per ``host``: its ``wrapper`` as JSON, learnt from all its pages, and their number ``pages``.

    Partial wrappers are merged in two steps, so that those of a host with pages
    in very many partitions don't all meet in one task.
    """
    kind = "host string, wrapper string, pages bigint"
    parts = pages.select("host", "html").mapInArrow(learn, kind)
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGED_PARTS))).applyInPandas(merge_wrappers, kind)
    return some.groupBy("host").applyInPandas(merge_wrappers, kind)


def main_text(html: str | None, wrapper: list[Token]) -> str:
    """The text of a page's article, as its host's wrapper shows it."""
    page = Page(html)
    varies, template = set(), set()
    stream = page.tokens()
    for one, other, same in matched(wrapper, stream):
        for token, own in zip(wrapper[one], stream[other], strict=True) if same else ():
            if not token.text:
                varies.update(own.blocks)
            elif not token.mark and token.text == own.text:
                template.update(own.blocks)
    root, region = article_region(page, varies)
    if not any(page.tag(page.blocks[k]) == "h1" for k in region):
        titles = {k for k, block in enumerate(page.blocks) if page.tag(block) == "h1" and k not in template
                  and (k in varies or k not in page.in_header)}
        region = sorted({*region, *titles})
    own_elements = {number for k in region if k not in template or page.tag(page.blocks[k]) in HEADINGS
                    for number in page.blocks[k].around}
    own = [k for k in region if all(number in own_elements or number in root or page.elements[number].tag in TEXT_ELEMENTS
                                    for number in page.blocks[k].around)]
    if sum(len(page.blocks[k].text) for k in own) < LEAST_OWN * sum(len(page.blocks[k].text) for k in region):
        own = region
    return " ".join(page.blocks[k].text for k in own)


def article_region(page: Page, varies: set[int]) -> tuple[set[int], list[int]]:
    """The elements around a page's article, and the numbers of the blocks in it.

    That is the article or main element, or else the smallest one around all texts that vary.
    """
    shown = [k for k in range(len(page.blocks)) if k not in page.in_header]
    for tag in ARTICLES:
        root = {number for number, element in enumerate(page.elements) if element.tag == tag}
        inside = [k for k in shown if not root.isdisjoint(page.blocks[k].around)]
        if inside:
            return {number for k in inside for number in page.blocks[k].around
                    if number <= max(root.intersection(page.blocks[k].around))}, inside
    paths = [[number for number in page.blocks[k].around if page.elements[number].tag not in TEXT_ELEMENTS]
             for k in shown if k in varies]
    if not paths:
        return set(), shown
    common = {number for number in paths[0] if all(number in path for path in paths)}
    return common, [k for k in shown if common.issubset(page.blocks[k].around)]


def main_texts(pages: list[str | None], wrappers: list[str | None]) -> list[tuple[str]]:
    read = {wrapper: unpacked(wrapper) for wrapper in set(wrappers)}
    return [(main_text(html, read[wrapper]),) for html, wrapper in zip(pages, wrappers, strict=True)]


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. So are elements inside the article
    that hold the same text, without a heading, on all of the host's pages that have them.
    The article's title is kept where it stands beside it. Character references
    are decoded, white space within a block becomes one space, and blocks are
    joined by one space. A NULL or empty page gives an empty text. Pages without a
    host have no wrapper.
    """
    located = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), "html")
    table = workspace(pages.sparkSession, "wrappers", uuid.uuid4().hex)
    infer_wrappers(located).withColumn(
        "wrapper", F.when(F.col("host") != "", F.col("wrapper"))).write.parquet(table)
    known = pages.sparkSession.read.parquet(table)
    total = known.agg(F.sum("pages")).first()[0] or 0
    read = map_rows(join_hot_keys(located, known, "host", "pages", total), "html", main_texts, "text string",
                    also=("wrapper",))
    return read.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
