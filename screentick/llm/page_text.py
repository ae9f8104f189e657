"""Main text of web pages, found by consensus of the pages of a host.

Pages of a host share a template. Each page scores its containers by the prose
in them and votes for the best one's path of tags and classes. Spark counts the
votes per host, and each page's text is then taken from the container at its
host's winning path, widened to the article around it. A page without such a
container uses its own best one.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.llm.tables import corpus_table, stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>"
    # Quotes count only behind an equals sign; elsewhere they are ordinary characters.
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

# Elements without content of their own.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text that isn't shown, up to their end tag.
_RAW = frozenset("script style noscript template textarea title iframe object svg math select".split())
# Elements that begin and end a block of text.
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody tfoot thead tr ul "
    "caption".split()
)
_CONTAINER = frozenset("article blockquote body center div main section table tbody td tr".split())
# Elements that hold no main text.
_ASIDE = frozenset("nav footer aside form button menu dialog head".split())
_ASIDE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer masthead topbar cookie cookies consent gdpr notice notices alert popup modal "
    "overlay newsletter subscribe signup login comment comments commentlist disqus respond replies reply share sharing social "
    "related recommended pagination pager widget toolbar complementary contentinfo search skip".split()
)
# Of these, names for what readers write. It may be longer than the text they write about.
_REPLY_NAMES = frozenset("comment comments commentlist disqus respond replies reply".split())
# Elements that hold no main text whatever their size.
_NEVER = frozenset("nav footer aside button menu dialog".split())
_LINK_SHARE = 0.5
# An open element that a new one of these closes, and where the search for it ends.
_CLOSES = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
}


@dataclass
class _Element:
    tag: str
    path: str
    number: int
    aside: bool
    # Elements around it, and itself, that look like asides but may hold the whole page.
    doubts: tuple[int, ...] = ()


@dataclass
class Block:
    """A block of text with the containers around it, outermost first."""

    text: str
    link_chars: int
    containers: tuple[tuple[str, int], ...]


def _names(attributes: str) -> tuple[list[str], set[str]]:
    """Classes without their digits, and the words of class, id and role."""
    classes, words = [], set()
    for name, value in _ATTRIBUTE.findall(attributes):
        value = value.strip("\"'").lower()
        if name.lower() == "class":
            classes = sorted({re.sub(r"\d+", "", x) for x in value.split()} - {""})
        words.update(x for part in value.split() for x in re.split(r"[-_\d]+", part))
    return classes, words


def page_blocks(source: str) -> list[Block]:
    """Blocks of shown text in page order, without those in menus, adverts and the like.

    A form, or an element named like an aside, may be a wrapper around the page.
    If it holds an article, or most of the prose of a page that marks none, its
    parts are judged one by one.
    """
    stack = [_Element("", "", 0, False)]
    found_blocks: list[tuple[list, tuple]] = []
    text: list[tuple[str, bool, tuple[int, ...]]] = []
    marks: dict[str, list[tuple[int, ...]]] = {"article": [], "main": []}
    replies: dict[int, bool] = {}
    depth = 0
    at, number = 0, 0

    def close_block() -> None:
        if text:
            found_blocks.append((text.copy(), tuple((x.path, x.number) for x in stack if x.tag in _CONTAINER)))
            text.clear()

    def close_element(index: int) -> None:
        nonlocal depth
        if any(x.tag in _BLOCK for x in stack[index:]):
            close_block()
        depth -= sum(x.tag == "a" for x in stack[index:])
        del stack[index:]

    def read(part: str) -> None:
        if part and not stack[-1].aside:
            text.append((html.unescape(part), depth > 0, stack[-1].doubts))

    while found := _TOKEN.search(source, at):
        read(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            index = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if index:
                close_element(index)
            elif tag == "p":
                close_block()
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in ("br", "td", "th"):
            text.append((" ", False, stack[-1].doubts))
        if tag in _BLOCK:
            if paragraphs := [i for i, x in enumerate(stack) if x.tag == "p"]:
                close_element(paragraphs[-1])
            close_block()
        if tag in _CLOSES:
            closed, borders = _CLOSES[tag]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in closed:
                    close_element(i)
                if i >= len(stack) or stack[i].tag in borders:
                    break
        if tag in _VOID or found[3].endswith("/") and tag not in _BLOCK:
            continue
        classes, words = _names(found[3]) if found[3] else ([], set())
        main = any(x.tag in ("article", "main") for x in stack)
        doubtful = tag in _ASIDE or tag == "header" and not main or tag not in ("body", "html", "article", "main") and bool(words & _ASIDE_NAMES)
        number += 1
        path = stack[-1].path
        if tag in _CONTAINER:
            path = f"{path}/{'.'.join([tag, *classes])}"
        depth += tag == "a"
        doubts = stack[-1].doubts
        if doubtful:
            doubts = (*doubts, number)
            replies[number] = bool(words & _REPLY_NAMES)
        aside = stack[-1].aside or tag in _NEVER
        if tag in marks and not aside:
            marks[tag].append(doubts)
        stack.append(_Element(tag, path, number, aside, doubts))
    read(source[at:])
    close_block()
    wrappers = _wrappers([piece for pieces, _ in found_blocks for piece in pieces], marks, replies)
    blocks = []
    for pieces, around in found_blocks:
        shown = [(part, link) for part, link, doubts in pieces if wrappers.issuperset(doubts)]
        if joined := " ".join("".join(part for part, _ in shown).split()):
            blocks.append(Block(joined, sum(len(part) for part, link in shown if link), around))
    return blocks


def _wrappers(pieces: list, marks: dict[str, list[tuple[int, ...]]], replies: dict[int, bool]) -> set[int]:
    """Which of the elements that look like asides hold the page's text."""
    prose: dict[int, int] = defaultdict(int)
    total = 0
    for part, link, doubts in pieces if replies else ():
        size = 0 if link else len(part.strip())
        total += size
        for number in doubts:
            prose[number] += size
    # Where a page marks its articles, size tells nothing: an advert may be longer than a short text.
    marked = marks["main"] or marks["article"]
    return {
        number
        for number, reply in replies.items()
        if any(number in x for x in marks["main"])
        or not reply and any(number in x for x in marks["article"])
        or not marked and prose[number] > (0.9 if reply else 0.5) * total
    }


def best_path(blocks: list[Block]) -> tuple[str, float] | None:
    """Path of the container with most prose, and its score.

    A block counts for its length without links: fully for the container right
    around it and less for each one further out. So the innermost container
    that holds nearly all prose wins.
    """
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        prose = len(block.text) - block.link_chars
        if block.link_chars > _LINK_SHARE * len(block.text):
            continue
        weight = 1.0
        for path in dict.fromkeys(path for path, _ in reversed(block.containers)):
            scores[path] += prose * weight
            weight *= 0.9
    return max(((path, score) for path, score in scores.items()), key=lambda x: (x[1], x[0]), default=None)


def _widened(blocks: list[Block], path: str) -> list[Block]:
    """Blocks of the containers at ``path`` and of what belongs to them.

    That is the article or main element around them or, without one, the
    outermost container that adds only text without links.
    """
    linked: dict[int, int] = defaultdict(int)
    for block in blocks:
        for _, number in block.containers:
            linked[number] += block.link_chars > 0
    wanted: dict[int, int] = {}
    for block in blocks:
        at = next((i for i, (around, _) in enumerate(block.containers) if around == path), None)
        if at is None or block.containers[at][1] in wanted:
            continue
        around = block.containers[: at + 1]
        tags = [x[len(outer) + 1 :].partition(".")[0] for (outer, _), (x, _) in zip([("", 0), *around], around)]
        marked = [i for tag in ("main", "article") for i, x in enumerate(tags) if x == tag]
        if marked:
            chosen = around[marked[-1]][1]
        else:
            chosen = next(number for _, number in around if linked[number] == linked[around[-1][1]])
        wanted[around[-1][1]] = chosen
    inner, outer = set(wanted), set(wanted.values())
    return [
        block
        for block in blocks
        if any(number in inner for _, number in block.containers)
        or any(number in outer for _, number in block.containers) and block.link_chars <= _LINK_SHARE * len(block.text)
    ]


def text_at(blocks: list[Block], path: str | None) -> str:
    """Text of the containers at ``path``, or where the page has none, at its best path, and what belongs to it."""
    inside = _widened(blocks, path) if path is not None else []
    if not inside and (best := best_path(blocks)):
        inside = _widened(blocks, best[0])
    return "\n\n".join(block.text for block in inside or blocks)


def host_paths(pages: DataFrame) -> DataFrame:
    """The path most pages of each host vote for: ``host``, ``path``.

    ``pages`` has ``host`` and ``html``. Of equal votes, more prose wins.
    """

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list] = defaultdict(lambda: [0, 0])
            for host, source in zip(batch.column("host"), batch.column("html")):
                if best := best_path(page_blocks(source.as_py() or "")):
                    vote = found[host.as_py(), best[0]]
                    vote[0] += 1
                    vote[1] += int(best[1])
            if found:
                hosts, paths = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hosts, pa.string()), pa.array(paths), *map(pa.array, zip(*found.values()))],
                    names=["host", "path", "votes", "prose"],
                )

    counted = (
        pages.select("host", "html")
        .mapInArrow(votes, "host string, path string, votes long, prose long")
        .groupBy("host", "path")
        .agg(F.sum("votes").alias("votes"), F.sum("prose").alias("prose"))
    )
    return counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "prose", "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text``, ``n_chars``.

    Blocks are joined by an empty line; white space within one is a single
    space. Null and empty pages have empty text. Pages without a host vote and
    look up their path together. Repeated rows stay.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    # Written first, so that Spark knows its size when it joins it to the pages.
    paths = stored(host_paths(pages), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text_at(page_blocks(source.as_py() or ""), path.as_py())
                for source, path in zip(batch.column("html"), batch.column("path"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.join(paths, "host", "left").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), "html", "path"
    ).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(corpus_table(spark, data_dir, "pages"))
