"""Main text of web pages by wrapper induction.

Pages of one host come from the same templates. Each page is reduced to the tree of
its block elements, where like siblings, such as the entries of a menu or the
paragraphs of an article, make one slot. Siblings then differ in their labels, so
simple tree matching pairs exactly the slots that are reached by the same labels.
A slot's key is therefore a hash of its labels from the root on, and all pages of a host
are aligned at once by counting keys. A block of text that stands in the same slot of
at least half the pages that have the slot is template. Pages that say the same under
several addresses count once, so copies are no evidence.

What varies isn't all content: adverts, comments or a footer's date change too.
So elements that HTML or their class names mark as menus, headers, footers,
sidebars, notices, adverts, forms or comments are left out as well, and where a
page marks its article, only that and the parts beside it are read. Neither a class
name nor a form removes the main element or most of the text that varies. If nothing
is left, the marked article counts even where it is constant.

All steps go through a page's elements a fixed number of times, whatever their depth.
A null or empty page has no text. Pages without a host in their URL are aligned
with each other. Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.common import packed, stored, unpacked

#: A block is template where so many pages have it, and this share of those that have its slot.
LEAST_PAGES, TEMPLATE_SHARE = 3, 0.5

# Elements that end a block of text, elements without an end tag, and elements whose content is no text of the page.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style head title noscript template textarea select option button iframe object svg canvas audio video map datalist".split())
_RAW = frozenset("script style title textarea".split())
# Elements, class or id words, and roles of page furniture.
ASIDE = frozenset("nav aside footer menu dialog".split())
_FORMS = frozenset(("form", "fieldset"))
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "notification alert popup modal overlay newsletter subscribe signup menu nav navbar navigation breadcrumb breadcrumbs sidebar widget widgets "
    "footer masthead topbar comment comments disqus respond reply replies share sharing social related recommended pagination pager toolbar "
    "copyright complementary contentinfo search".split()
)
_ARTICLE = frozenset(("article", "main"))

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?=[\s=>/])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass(slots=True)
class Page:
    """Elements in page order, each after the one that holds it, and blocks of text as (element, text)."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [0])
    slots: list[int] = field(default_factory=lambda: [0])
    aside: list[bool] = field(default_factory=lambda: [False])
    named: list[bool] = field(default_factory=lambda: [False])  # furniture unless it holds the content
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def add(self, tag: str, names: str, parent: int, aside: bool, named: bool) -> int:
        # Numbers in names, as in post-17, tell pages apart and not slots.
        label = f"{self.slots[parent]} {tag} {' '.join(sorted(re.sub('[0-9]+', '', names).split()))}"
        for column, value in ((self.tags, tag), (self.parents, parent), (self.slots, _hash(label)), (self.aside, aside), (self.named, named)):
            column.append(value)
        return len(self.tags) - 1


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _is_furniture(name: str) -> bool:
    """Whether all words of a class, id or role are furniture: ``cookie-notice`` is, ``has-sidebar`` isn't."""
    words = _WORD.findall(name)
    return bool(words) and all(word.lower() in FURNITURE for word in words)


def _closed(tag: str, rest: str) -> bool:
    """Whether a start tag is an end tag too, which of the hidden elements only ``svg`` can be."""
    return tag == "svg" and rest.endswith("/>")


def parse(html: str) -> Page:
    page, at, pending = Page(), 0, []
    within = Counter()  # open elements by tag

    def end_block() -> None:
        if pending:
            text = " ".join(unescape("".join(pending)).split())
            pending.clear()
            if text:
                page.blocks.append((at, text))

    def leave() -> int:
        within[page.tags[at]] -= 1
        return page.parents[at]

    position, skipped, depth = 0, "", 0  # the hidden element being skipped, and how deep it nests
    while m := _TAG.search(html, position):
        if not skipped and m.start() > position:
            pending.append(html[position : m.start()])
        position = m.end()
        if m[2] is None:
            continue
        closing, tag = bool(m[1]), m[2].lower()
        if skipped:
            if tag == skipped and not (_closed(tag, m[3]) or tag == "button" and not closing):  # a button ends the one before
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            continue
        if tag in HIDDEN:
            if not closing:
                if tag in _RAW:  # no tags in there
                    end = re.compile(f"</{tag}[^>]*>", re.I).search(html, position)
                    position = end.end() if end else len(html)
                elif tag != "head" and not _closed(tag, m[3]):
                    skipped, depth = tag, 1
            continue
        if tag == "br":
            pending.append(" ")
        if tag in VOID and tag != "hr":
            continue
        if closing:
            if tag in BLOCKS or within[tag]:
                end_block()
                while within[tag]:
                    found = page.tags[at] == tag
                    at = leave()
                    if found:
                        break
            continue
        names, furniture, hidden = "", False, False
        if len(m[3]) > 1:
            for name, value in _NAMED.findall(m[3]):
                hidden |= name.lower() == "hidden"
                names += " " + value.strip("\"'")
            furniture = hidden or any(map(_is_furniture, names.split()))
        if tag not in BLOCKS and not furniture:
            continue
        end_block()
        if tag in ("html", "body", "hr"):
            continue
        # A paragraph ends where another block begins, a list entry or cell where the next one does.
        while at and (page.tags[at] == "p" or page.tags[at] == tag and tag in ("li", "dd", "dt", "td", "th", "tr")):
            at = leave()
        aside = hidden or tag in ASIDE
        at = page.add(tag, names, at, aside, not aside and (tag in _FORMS or furniture and tag not in _ARTICLE))
        within[tag] += 1
    if not skipped:
        pending.append(html[position:])
    end_block()
    return page


def _keys(page: Page) -> list[int]:
    """What identifies each block on the pages of a host: its slot and its text."""
    return [_hash(f"{page.slots[node]} {text}") for node, text in page.blocks]


def _held(page: Page, own: list[int]) -> list[int]:
    """Sums over each element and all within it."""
    sums = list(own)
    for node in range(len(sums) - 1, 0, -1):
        sums[page.parents[node]] += sums[node]
    return sums


def _spread(page: Page, own: list[bool]) -> list[bool]:
    """Whether an element or one around it is marked."""
    marked = list(own)
    for node in range(1, len(marked)):
        marked[node] |= marked[page.parents[node]]
    return marked


def main_text(html: str, constant: frozenset[int] = frozenset()) -> str:
    """Blocks of a page's article, joined by blank lines, without those whose keys are constant on the host."""
    page = parse(html)
    template = [key in constant for key in _keys(page)] if constant else [False] * len(page.blocks)
    elements = range(len(page.tags))
    aside = _spread(page, page.aside)

    def lengths(but: list[bool], every: bool = False) -> list[int]:
        own = [0] * len(elements)
        for (node, text), fixed in zip(page.blocks, template):
            if not but[node] and (every or not fixed):
                own[node] += len(text)
        return _held(page, own)

    varying, mains = lengths(aside), _held(page, [tag == "main" for tag in page.tags])
    furniture = _spread(page, [page.aside[i] or page.named[i] and not mains[i] and 2 * varying[i] <= varying[0] for i in elements])
    weight = lengths(furniture, every=True)
    articles = [i for i in elements if page.tags[i] in _ARTICLE and not furniture[i] and weight[i]]
    region = [True] * len(elements)
    if articles:
        # Of nested articles with the same text the inner one counts, and with it the article's other parts beside it.
        best = max(articles, key=lambda i: (weight[i], i))
        region = _spread(page, [i == best or page.tags[i] == page.tags[best] and page.parents[i] == page.parents[best] for i in elements])
    else:
        furniture = _spread(page, [furniture[i] or page.tags[i] == "header" for i in elements])
    kept, fixed = [], []
    for (node, text), constant_here in zip(page.blocks, template):
        if region[node] and not furniture[node]:
            (fixed if constant_here else kept).append(text)
    return "\n\n".join(kept or fixed)


_BLOCKS = T.StructType().add("page", T.LongType()).add("slots", T.ArrayType(T.LongType())).add("keys", T.ArrayType(T.LongType()))


@F.arrow_udf(_BLOCKS)
def _blocks(pages: pa.Array) -> pa.Array:
    """Slots and keys of each page's blocks, and a hash of all it says."""
    found = []
    for html in pages:
        page = parse(html.as_py() or "")
        keys = _keys(page)
        distinct = dict(zip(keys, (page.slots[node] for node, _ in page.blocks)))
        found.append({"page": _hash(",".join(map(str, keys))), "slots": list(distinct.values()), "keys": list(distinct)})
    return pa.array(found, pa.struct([("page", pa.int64()), ("slots", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))]))


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array, constants: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "", frozenset(constant.as_py() or ())) for page, constant in zip(pages, constants)], pa.string())


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, constant): keys of each host's template blocks, at most twice as many as an average page has. ``pages`` has host and html."""
    said = stored(pages.select("host", _blocks("html").alias("said")).select("host", "said.*"), "page-blocks").dropDuplicates(["host", "page"])
    blocks = said.select("host", F.explode(F.arrays_zip("slots", "keys")).alias("block")).groupBy("host", F.col("block.keys").alias("key")).agg(F.count("*").alias("n"), F.first("block.slots").alias("slot"))
    slots = said.select("host", F.explode(F.array_distinct("slots")).alias("slot")).groupBy("host", "slot").agg(F.count("*").alias("pages"))
    fixed = blocks.where(F.col("n") >= LEAST_PAGES).join(slots, ["host", "slot"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return fixed.groupBy("host").agg(F.collect_list("key").alias("constant"))


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    induced = stored(wrappers(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "wrappers")
    joined = packed(pages, F.col(html_col).alias("html"), host.alias("host")).join(induced, "host", "left")
    return unpacked(joined, **{into: _main_text("html", "constant")})
