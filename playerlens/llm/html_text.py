"""HTML extraction with site template removal.

The elements of a page form subtrees. The subtrees beside a page's main text are
hashed, Spark counts on how many different pages of a host each stands, and those
that recur across many of them are deleted as parts of the site's template. Menus,
adverts, forms and the like that say so by tag, role or name go too. What is left
of the article is returned block by block.

A subtree within the main text, or one that holds most of its page's text, is never
deleted for recurring.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.url_filter import url_host
from playerlens.session import stored_step

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: A start tag of the key ends an open element of the values.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",), "thead": ("tr",), "tbody": ("thead", "tr"), "tfoot": ("tbody", "tr")}
#: Where the search for an element to end stops.
SCOPES = frozenset("table ul ol dl article main section body html td th template".split())
CONTENT = frozenset(("article", "main"))
CONTAINERS = frozenset("aside center details div dl figure footer form header menu nav ol section table ul".split())
DROPPED = frozenset("aside button canvas datalist dialog embed footer form head iframe menu nav noscript object script select style svg template textarea title".split())
#: Dropped whatever they hold.
NEVER_TEXT = frozenset("head noscript script style template".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words that mean furniture wherever they name a part of a page.
FURNITURE = frozenset(
    "ad ads adsense advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies disqus gdpr navbar navigation newsletter "
    "outbrain popup respond share sharing sidebar sponsored subscribe taboola toolbar".split())
#: Words that also name parts of a text, like the menu of a restaurant. They count beside the main text, around articles of their own, or if links make up most of the part.
DOUBTFUL = frozenset("aside banner footer masthead menu modal nav notice promo promotion related social sponsor widget".split())
#: Words that may stand beside them in a name without changing what it means.
NEUTRAL = frozenset("area bar block bottom box container content global group holder inline inner item left link links list main module outer page post primary right row secondary section site slot thread top unit user wrap wrapper".split())
#: Elements whose content holds no tags.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements nested deeper belong to the one at this depth, as in browsers.
DEEPEST = 512

#: A comment, a declaration, or a tag with its name and attributes. A quote that never ends doesn't hide the tag's end.
_TOKEN = re.compile(r"""<(?:!--(?:.*?)(?:--!?>|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"<]*+"|'[^'<]*+')*+|[^>]*+)(?:>|\Z))""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Marks(NamedTuple):
    """What the attributes of an element say about it."""

    hidden: bool = False
    role: str = ""
    furniture: bool = False
    doubtful: bool = False
    comment: bool = False
    names: str = ""


@lru_cache(4096)
def marks(attributes: str) -> Marks:
    """Read the attributes of a tag. A name counts as furniture only if all of its words do or are neutral: not ``ad-hoc`` or ``social-history``."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values))
    names = [*found.get("class", "").split(), *found.get("id", "").split()]
    words = [{w.lower() for w in _WORD.findall(name)} for name in names]
    named = lambda known: any(w & known and w <= FURNITURE | DOUBTFUL | NEUTRAL for w in words)
    return Marks("hidden" in found or found.get("aria-hidden", "").lower() == "true", found.get("role", "").strip().lower(), named(FURNITURE), named(DOUBTFUL),
                 named({"comment", "comments", "disqus", "respond"}), " ".join(names))


class Page:
    """The elements of a page in order, with their parents, and its texts with the element and block that hold them."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.marks = ["#root"], [0], [Marks()]
        self.texts: list[tuple[int, int, str]] = []
        self.open, self.opened, self.beyond, self.block = [0], Counter(), 0, 0
        at, search = 0, _TOKEN.search
        while token := search(html, at):
            if token.start() > at:
                self._text(html[at:token.start()])
            at = token.end()
            close, name, attributes = token.groups()
            if name is None:
                continue
            name = name.lower()
            if close:
                self._close(name)
                continue
            self._start(name, attributes)
            if name in RAW:
                end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
                if name in ("textarea", "title", "xmp"):
                    self._text(html[at:end.start() if end else len(html)])
                at = end.start() if end else len(html)
        if at < len(html):
            self._text(html[at:])

    def _text(self, text: str) -> None:
        self.texts.append((self.open[-1], self.block, unescape(text) if "&" in text else text))

    def _end(self, names: tuple[str, ...], stop: Collection[str] = ()) -> None:
        if not any(map(self.opened.get, names)):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                self.opened.subtract(self.tags[k] for k in self.open[depth:])
                del self.open[depth:]
                return
            if tag in stop:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.block += 1
            self._end(("p",), SCOPES)
            for name in ENDS.get(tag, ()):
                self._end((name,), SCOPES - set(ENDS[tag]))
        elif tag == "br":
            self.texts.append((self.open[-1], self.block, " "))
        if tag in VOID:
            return
        if len(self.open) > DEEPEST:
            self.beyond += 1
            return
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.marks.append(marks(attributes) if attributes else self.marks[0])
        self.open.append(len(self.tags) - 1)
        self.opened[tag] += 1

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if self.beyond:
            self.beyond -= 1
            return
        self._end((tag,), () if tag not in INLINE else SCOPES)

    def _sums(self, own: list[int]) -> list[int]:
        """For each element, the sum over it and all elements within."""
        for k in range(len(own) - 1, 0, -1):
            own[self.parents[k]] += own[k]
        return own

    def main_text(self) -> list[bool]:
        """For each element, whether it is an article, the main part, or else the element whose paragraphs hold most of the text."""
        main = [tag in CONTENT and not m.comment for tag, m in zip(self.tags, self.marks)]
        if any(main):
            return main
        held = [0] * len(self.tags)
        for element, _, text in self.texts:
            while self.tags[element] in INLINE:
                element = self.parents[element]
            held[self.parents[element] if self.tags[element] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre") else element] += len(text.strip())
        hub = max(range(len(held)), key=held.__getitem__)
        main[hub] = 2 * held[hub] > sum(held) and self.tags[hub] not in ("#root", "html", "body")
        return main

    def read(self) -> dict:
        """See :func:`page_parts`."""
        tags, parents, count = self.tags, self.parents, len(self.tags)
        sizes, linked = [0] * count, [0] * count
        for element, _, text in self.texts:
            sizes[element] += len(text.strip())
        links = [tag == "a" for tag in tags]
        for k in range(1, count):
            links[k] = links[k] or links[parents[k]]
            linked[k] = sizes[k] if links[k] else 0
        for k in range(count):
            if tags[k] in NEVER_TEXT or tags[k] in RAW:
                sizes[k] = 0
        sizes, linked, main = self._sums(sizes), self._sums(linked), self.main_text()
        holds = self._sums([int(m) for m in main])
        inside, gone, part = main, [False] * count, [0] * count
        for k in range(1, count):
            tag, mark, up = tags[k], self.marks[k], parents[k]
            most = 2 * sizes[k] > sizes[0]
            if gone[up] or tag in NEVER_TEXT or mark.hidden:
                gone[k] = True
            elif not most and tag != "body" and (mark.furniture or mark.doubtful and (not inside[up] and not inside[k] or holds[k] or 2 * linked[k] > sizes[k])):
                gone[k] = True
            elif not most and (tag in DROPPED or mark.role in DROPPED_ROLES or tag == "header" and not inside[up]):
                # What holds the main text, like a form around the page, isn't dropped, unless it stands beside other text.
                gone[k] = not holds[k] or tag == "aside"
            inside[k] = inside[k] or inside[up]
            part[k] = max(part[up], {"article": 2, "main": 1}.get(tag, 0))
        blocks = self._blocks(gone)
        size = [sum(len(text) for text, element in blocks if part[element] >= least) for least in range(3)]
        # If most of the text stands in articles, or else in the main part, what recurs beside them doesn't matter.
        least = next((k for k in (2, 1) if 2 * size[k] > size[0]), 0)
        subtrees = self._subtrees([not gone[k] and not inside[k] and not holds[k] and 2 * sizes[k] <= sizes[0] for k in range(count)])
        place, containers = [-1] * count, []
        for k in range(1, count):
            place[k] = place[parents[k]]
            if k in subtrees:
                containers.append({"hash": subtrees[k], "up": place[k]})
                place[k] = len(containers) - 1
        text = "\n\n".join(text for text, element in blocks if part[element] >= least)
        return {"content": xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1, "containers": containers, "text": text if least or not containers else None,
                "blocks": [] if least or not containers else [{"text": text, "container": place[element], "part": part[element]} for text, element in blocks]}

    def _subtrees(self, counted: list[bool]) -> dict[int, int]:
        """Hashes of the containers among the ``counted`` elements: tags, names and texts of the whole subtree."""
        if not any(counted[1:]):
            return {}
        parts: list[list[bytes]] = [[f"<{t} {m.names}>".encode("utf-8", "surrogatepass")] if c else [] for t, m, c in zip(self.tags, self.marks, counted)]
        for element, _, text in self.texts:
            if counted[element]:
                parts[element].append(" ".join(text.split()).encode("utf-8", "surrogatepass"))
        found = {}
        for k in range(len(parts) - 1, 0, -1):
            if counted[k]:
                digest = xxhash.xxh3_64_intdigest(b"\0".join(parts[k])) >> 1
                parts[self.parents[k]].append(digest.to_bytes(8, "big"))
                if self.tags[k] in CONTAINERS:
                    found[k] = digest
        return found

    def _blocks(self, gone: list[bool]) -> list[tuple[str, int]]:
        """The blocks that aren't gone: their texts and the element of their first text."""
        joined: dict[int, list[str]] = {}
        places: dict[int, int] = {}
        for element, block, text in self.texts:
            if not gone[element]:
                joined.setdefault(block, []).append(text)
                places.setdefault(block, element)
        found = ((b, " ".join("".join(parts).split())) for b, parts in joined.items())
        return [(text, places[b]) for b, text in found if text]


_PARTS = pa.struct([("content", pa.int64()), ("containers", pa.list_(pa.struct([("hash", pa.int64()), ("up", pa.int32())]))), ("text", pa.string()),
                    ("blocks", pa.list_(pa.struct([("text", pa.string()), ("container", pa.int32()), ("part", pa.int32())])))])
_PARTS_SQL = "struct<content bigint, containers array<struct<hash bigint, up int>>, text string, blocks array<struct<text string, container int, part int>>>"


def page_parts(html: str | None) -> dict:
    """What a page holds.

    ``content`` is a hash of its text, ``containers`` lists the subtrees beside the
    main text (``hash``, and ``up``, the place of the next one around it or -1), and
    ``text`` is the finished text. It is null if recurring subtrees may still have to
    go; then ``blocks`` lists the blocks: ``text``, ``container``, and ``part``, which
    is 2 in an article, 1 in the main part or else 0.
    """
    return Page(html or "").read()


def without_templates(blocks: list[dict], containers: list[dict], templates: Collection[int]) -> str:
    """The text of a page without the containers whose hashes are among ``templates``."""
    gone: list[bool] = []
    for c in containers:
        gone.append(c["hash"] in templates or c["up"] >= 0 and gone[c["up"]])
    left = [b for b in blocks if b["container"] < 0 or not gone[b["container"]]]
    size = [sum(len(b["text"]) for b in left if b["part"] >= least) for least in range(3)]
    least = next((k for k in (2, 1) if 2 * size[k] > size[0]), 0)
    return "\n\n".join(b["text"] for b in left if b["part"] >= least)


def extract_text(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), url_col: str = "url", html_col: str = "html",
                 min_pages: int = 10) -> DataFrame:
    """``id_cols`` and ``main_text`` of every page: the blocks of its main part joined by blank lines.

    A subtree beside the main text is deleted if it stands on at least ``min_pages``
    pages of the host. Pages with the same text count once, so copies of an article
    don't turn it into a template. A null or empty page gives an empty text. Pages
    with a null URL or one without a host count as one site. Repeated rows stay
    repeated. Other columns are not looked at.
    """

    @F.arrow_udf(_PARTS_SQL)
    def parse(htmls: pa.Array) -> pa.Array:
        return pa.array([page_parts(item.as_py()) for item in htmls], type=_PARTS)

    @F.arrow_udf("string")
    def finish(blocks: pa.Array, containers: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([without_templates(b.as_py(), c.as_py(), frozenset(t.as_py() or ())) for b, c, t in zip(blocks, containers, templates)], pa.string())

    # Stored once: most pages are finished here, and only the others are shuffled.
    parts = stored_step(pages.select(F.struct(*id_cols).alias("own"), url_host(url_col).alias("host"), parse(html_col).alias("p")).select("own", "host", "p.*"), "page-parts")
    seen = parts.select("host", "content", F.explode("containers.hash").alias("subtree")).distinct()
    recurring = seen.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).select("host", "subtree")
    open_pages = parts.where(F.col("text").isNull())
    held = open_pages.select("host", "content", F.explode("containers.hash").alias("subtree")).distinct()
    templates = (held.join(recurring, ["host", "subtree"]).groupBy(F.col("host").alias("site"), F.col("content").alias("page"))
                 .agg(F.collect_set("subtree").alias("templates")))
    joined = open_pages.join(templates, (F.col("host") == F.col("site")) & (F.col("content") == F.col("page")), "left")
    finished = joined.select("own.*", finish("blocks", "containers", "templates").alias("main_text"))
    return parts.where(F.col("text").isNotNull()).select("own.*", F.col("text").alias("main_text")).unionByName(finished)
