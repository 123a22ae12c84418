"""The main text of web pages, by rules on their blocks in two passes.

The first pass judges each block alone by its length, the share of stop words
and the share of text in links: running prose is good, menus and link lists
are bad. Short blocks can't be judged so; in the second pass they follow the
nearest blocks that could. What the markup itself says goes first: navigation,
forms, adverts and the like are left out wherever they stand, and an
``article`` element is all good but for them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.llm.chunks import by_size

#: Frequent words of English, German, French and Spanish that prose can't do without.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i if in is it its not of on one or she
    that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im
    ist mit nach nicht noch nur oder sich sie sind so über um und von vor war wie wird zu zum zur
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
    qu que qui sa se ses son sont sur un une vous
    al con como del el ella entre era es esta este fue ha hay la las lo los más me muy no o para pero por porque
    se sin sobre su sus también un una y ya
    """.split()
)

#: A block with fewer characters is too short to judge by its words ...
SHORT_CHARS = 70
#: ... and one with fewer is good only next to good ones.
LONG_CHARS = 200
#: Prose has at least this share of stop words, ...
STOP_SHARE = 0.25
#: ... and at most this share of its characters in links.
LINK_SHARE = 0.4

#: Elements whose content is never shown as text.
_HIDDEN = frozenset("head title script style noscript template iframe object svg math canvas audio video".split())
#: Elements that hold no part of an article.
_ASIDE = frozenset("nav footer aside form menu dialog button select textarea datalist".split())
_BLOCKS = _ASIDE | frozenset(
    """
    address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    header hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An item ends where the next one begins, but for items of a list or table inside it.
_ITEMS = frozenset("li dt dd tr td th option".split())
_ITEM_LISTS = frozenset("ul ol menu dl table select".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
#: Words in class names and ids of what stands around an article.
_ASIDE_NAMES = frozenset(
    """
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer
    discussion footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager pagination
    popup promo promotion recommended related respond share sharing sidebar signup social sponsor sponsored subscribe
    subscription teaser toolbar widget
    """.split()
)
#: Class names such as "has-sidebar" describe a page, not a sidebar.
_ABOUT_OTHERS = frozenset("has with no without".split())
_PAGE_ELEMENTS = frozenset("html body main".split())
_WORDS = re.compile(r"[^\W\d_]+")

#: An attribute with its value in double, single or no quotes.
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>][^\s>]*+)?))?"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|" + re.sub(r"\((?!\?)", "(?:", _ATTRIBUTE) + r")*+)>")
#: Everything up to their end tag is text, not markup.
_END_OF_RAW = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "iframe", "noscript", "xmp", "noembed", "noframes")
}


@dataclass(slots=True)
class Block:
    """Text between two block elements."""

    text: str
    linked_chars: int
    heading: bool
    #: Whether it stands in an ``article`` or at least in the ``main`` part of the page.
    in_article: bool
    in_main: bool


@dataclass(slots=True)
class _Open:
    """An open element and what holds for the text in it."""

    tag: str
    aside: bool = False
    header: bool = False
    in_article: bool = False
    in_main: bool = False
    #: Place of the innermost open item of the same list among the open elements; -1 is none.
    item: int = -1


def _names(attributes: dict[str, str]) -> Iterator[list[str]]:
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        yield re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-")


def _tags(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Text, then the tag behind it: a slash if it ends an element, its name and attributes.

    The last text has no tag. A tag or comment that never ends takes the rest of the page with it.
    """
    begin = at = 0
    while (at := html.find("<", at)) >= 0:
        if found := _TAG.match(html, at):
            slash, name, attributes = found.groups()
            name, end = name.lower(), found.end()
            yield html[begin:at], slash, name, attributes
            if not slash and name in _END_OF_RAW:
                closing = _END_OF_RAW[name].search(html, end)
                if not closing:
                    return
                end = closing.start()
        elif html.startswith("<!--", at):
            # "<!-->" is a whole comment.
            closing = html.find("-->", at + 2)
            end = closing + 3 if closing > 0 else 0
        elif html.startswith(("<!", "<?", "</"), at):
            end = html.find(">", at) + 1
        elif html[at + 1 : at + 2].isalpha() and html[at + 1].isascii():
            end = 0
        else:
            at += 1
            continue
        if not found:
            yield html[begin:at], "", "", ""
        if end <= at:
            return
        begin = at = end
    yield html[begin:], "", "", ""


def _attributes(written: str) -> dict[str, str]:
    found = _ATTRIBUTES.findall(written) if written.strip(" /") else ()
    return {name.lower(): a or b or c for name, a, b, c in reversed(found)}


def _is_aside(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element says that it doesn't belong to the main text."""
    if tag in _HIDDEN or tag in _ASIDE:
        return True
    if not attributes or tag in _PAGE_ELEMENTS:
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role") in _ASIDE_ROLES:
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    return any(
        words[0] not in _ABOUT_OTHERS and (words[0] in _ASIDE_NAMES or words[-1] in _ASIDE_NAMES)
        for words in _names(attributes)
    )


class _BlockReader:
    """Cuts a page into blocks and leaves out what its markup says isn't main text."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open = [_Open("")]
        self.count: Counter[str] = Counter()
        #: Number of open elements where the open link began; 0 is no link.
        self.link = 0
        self.pieces: list[str] = []
        self.linked: list[str] = []
        self.heading = False

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            at = self.open[-1]
            linked = len(" ".join("".join(self.linked).split()))
            self.blocks.append(Block(text, linked, self.heading, at.in_article, at.in_main))
        self.pieces, self.linked = [], []

    def close_until(self, size: int) -> None:
        for element in self.open[size:]:
            self.count[element.tag] -= 1
        del self.open[size:]
        if self.link > size:
            self.link = 0

    def start(self, tag: str, written: str) -> None:
        if tag == "br":
            self.add(" ")
        if tag == "a":
            self.link = len(self.open)
        if tag in _BLOCKS:
            self.end_block()
            if self.open[-1].tag == "p":
                self.close_until(len(self.open) - 1)
            self.heading = tag in _HEADINGS
        attributes = _attributes(written)
        aside = _is_aside(tag, attributes)
        if tag in _VOID or not (aside or tag in _BLOCKS):
            return
        if tag in _ITEMS and self.open[-1].item > 0:
            self.close_until(self.open[-1].item)
        at = self.open[-1]
        main = tag == "main" or attributes.get("role") == "main"
        self.open.append(
            _Open(
                tag,
                aside=(at.aside and not main) or aside,
                header=at.header or tag == "header",
                in_article=at.in_article or tag == "article",
                in_main=at.in_main or main,
                item=len(self.open) if tag in _ITEMS else -1 if tag in _ITEM_LISTS else at.item,
            )
        )
        self.count[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        if tag in _BLOCKS:
            self.end_block()
            self.heading = False
        if self.count[tag]:
            size = len(self.open) - 1
            while self.open[size].tag != tag:
                size -= 1
            self.close_until(size)

    def add(self, text: str) -> None:
        at = self.open[-1]
        # The header of an article says its title, but also who wrote it when.
        if at.aside or (at.header and not (at.in_article and self.heading)):
            return
        self.pieces.append(text)
        if self.link:
            self.linked.append(text)


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without those that its markup sets aside."""
    reader = _BlockReader()
    for text, slash, tag, attributes in _tags(html):
        if text:
            reader.add(unescape(text) if "&" in text else text)
        if slash:
            reader.end(tag)
        elif tag:
            reader.start(tag, attributes)
    reader.end_block()
    return reader.blocks


def _stop_share(text: str) -> float:
    words = _WORDS.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def _judge(block: Block, knows_language: bool) -> bool | None:
    """First pass: True is good, False is bad, None undecided.

    ``knows_language`` says whether the page has stop words at all; in other
    languages length and links decide.
    """
    if block.linked_chars > LINK_SHARE * len(block.text):
        return False
    if block.in_article:
        return True
    if "©" in block.text:
        return False
    if len(block.text) < SHORT_CHARS:
        return False if block.linked_chars else None
    if knows_language and _stop_share(block.text) < STOP_SHARE:
        return False
    return True if len(block.text) >= LONG_CHARS else None


def _follow(labels: list[bool | None], blocks: list[Block]) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest decided one.

    A heading belongs to what comes after it. Between a good and a bad block at
    the same distance, only a block long enough to be prose is good. Without
    any decided block all are good.
    """
    unknown = (len(labels), None)
    before, after = [unknown] * len(labels), [unknown] * len(labels)
    for nearest, order in ((before, range(len(labels))), (after, range(len(labels) - 1, -1, -1))):
        distance, label = unknown
        for k in order:
            distance, label = (0, labels[k]) if labels[k] is not None else (distance + 1, label)
            nearest[k] = (distance, label)
    followed = []
    for block, (back, earlier), (ahead, later) in zip(blocks, before, after, strict=True):
        if earlier is None or later is None:
            label = next((x for x in (earlier, later) if x is not None), True)
        elif block.heading or ahead < back:
            label = later
        elif back < ahead or earlier == later:
            label = earlier
        else:
            label = len(block.text) >= SHORT_CHARS
        followed.append(label)
    return followed


def extract(html: str | None) -> str:
    """The main text of a page: its blocks joined by line feeds, white space within each made one blank."""
    blocks = read_blocks(html or "")
    outside = [b for b in blocks if not b.in_article and len(b.text) >= SHORT_CHARS]
    knows_language = any(_stop_share(b.text) >= STOP_SHARE for b in outside)
    judged = [(b, _judge(b, knows_language)) for b in blocks]
    prose = sum(len(b.text) for b, label in judged if label)
    for inside in ("in_article", "in_main"):
        # A page may use the element for something else, such as teasers.
        within = [(b, label) for b, label in judged if getattr(b, inside)]
        if 2 * sum(len(b.text) for b, label in within if label is not False) > prose:
            judged = within
            break
    good = _follow([label for _, label in judged], [b for b, _ in judged])
    return "\n".join(b.text for (b, _), is_good in zip(judged, good, strict=True) if is_good)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (with ``html``).

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments; a page without any, and null, give an empty
    text. Repeated rows give repeated results; other columns are left out.
    """
    schema = StructType(
        [pages.schema["page_id"], pages.schema["url"], StructField("text", StringType()), StructField("n_chars", LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "html"):
                texts = [extract(html) for html in part.column("html").to_pylist()]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
