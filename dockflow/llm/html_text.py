"""Main text of web pages: what a page's markup offers as content, less the lines it shares with its neighbour.

Within articles only lines that most pages of the host repeat are left out, such
as a notice without a mark of its own; other sentences may stand in two articles.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dockflow.llm.keys import RUN, attach, with_run
from dockflow.operators.sequences import with_next, with_previous
from dockflow.session import materialize, ship_to_executors

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|iframe|textarea|title|svg|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?/][^<>]*+>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
#: Elements within a line; all others end it.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(["article", "main"])
AROUND = frozenset(["nav", "header", "footer", "aside", "dialog", "head"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Classes, ids and roles of what readers add to a text, however long it is.
REPLIES = frozenset("comment comments comment-list disqus disqus_thread".split())
#: Other classes, ids and roles that mark what surrounds a text.
MARKED = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent contentinfo cookie cookies cookie-banner
    cookie-consent cookie-notice footer header main-menu main-nav menu nav navbar navigation newsletter notice page-footer
    page-header popup promo related related-articles related-posts search share share-buttons sharing sidebar site-footer
    site-header social social-links sponsored subscribe widget""".split()
)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Elements whose start ends an open paragraph.
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header
    hgroup hr li main menu nav ol p pre section summary table ul""".split()
)
#: Elements that may lack an end tag, by those whose start ends them.
ENDED_BY = {
    **dict.fromkeys(BLOCKS, ("p",)),
    "li": ("p", "li"),
    **dict.fromkeys(["dt", "dd"], ("p", "dt", "dd")),
    **dict.fromkeys(["td", "th"], ("td", "th")),
    "tr": ("tr",),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ("thead", "tbody", "tfoot")),
}
CELLS = frozenset(["td", "th", "caption", "table"])
#: Elements that hide from a tag inside them the open elements around them; for other names, CELLS do.
HIDE = {
    **dict.fromkeys("td th tr thead tbody tfoot caption table".split(), frozenset(["table"])),
    "li": CELLS | {"ul", "ol", "menu"},
    **dict.fromkeys(["dt", "dd"], CELLS | {"dl"}),
}

OUTLINE = "host string, digest binary, path string, around array<bigint>, main array<bigint>"
#: Pages of a host that a line of their articles must stand on, besides being on most of them, to count as the host's.
REPEATED = 5
#: Parts that the copies of a page are spread over.
SPREAD = 256


@dataclass
class Line:
    """A block's text, and whether it stands in an article or main element."""

    text: str
    main: bool

    @property
    def key(self) -> int:
        """Stands for the line where pages are compared; a line of an article never equals one outside."""
        place = b"main" if self.main else b"around"
        return int.from_bytes(blake2b(self.text.encode(), digest_size=8, person=place).digest(), signed=True)


@dataclass
class KnownLine:
    """A line of another page, of which only the key is at hand."""

    key: int


@dataclass
class Part:
    """An element that seems to surround the text, and the one around it; a wrapper holds the page's content after all."""

    around: Part | None
    name: str
    certain: bool
    wrapper: bool = False


def _surrounds(name: str, more: str, around: Part | None) -> Part | None:
    """What an element is by its name, class, id and role, if not content."""
    if name in AROUND:
        return Part(around, name, True)
    if name in HEADINGS or name in ("html", "body"):
        return None
    names = {word for value in NAMED.findall(more) for word in value.strip("\"'").lower().split()}
    if name != "form" and names.isdisjoint(MARKED | REPLIES):
        return None
    return Part(around, name, not names.isdisjoint(REPLIES))


class _OpenElements:
    """The elements open at a place in a page, innermost last; finding one takes the same time however many there are."""

    def __init__(self):
        # Name, whether in an article or main element, the innermost surrounding part, and where the innermost block is.
        self.stack: list[tuple[str, bool, Part | None, int]] = [("", False, None, 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def start(self, name: str, main: bool, part: Part | None) -> None:
        at = len(self.stack)
        self.stack.append((name, main, part, self.stack[-1][3] if name in INLINE else at))
        self.places[name].append(at)

    def reach(self, name: str) -> int:
        """Where the innermost open ``name`` is; 0 if there is none, or one that a tag here can't end.

        Blocks outlast an element of a line that began before them.
        """
        at = self.places[name][-1] if self.places[name] else 0
        if name in INLINE:
            return at if at > self.stack[-1][3] else 0
        hidden = any(self.places[other] and self.places[other][-1] > at for other in HIDE.get(name, CELLS))
        return 0 if hidden else at

    def end(self, at: int) -> None:
        """End the open elements from place ``at`` on."""
        for name, *_ in self.stack[at:]:
            self.places[name].pop()
        del self.stack[at:]


def lines_of(page: str | None) -> list[Line]:
    """Text lines of a page in order, without what its markup names as surroundings; NULL has none.

    Elements end where HTML ends them, with or without an end tag. An element
    marked by class, id or role wraps the page's content, and doesn't surround
    it, if it stands outside the article and holds the page's main heading; so
    does a form that holds a menu, header, footer or sidebar. Takes time in
    proportion to the page's length.
    """
    page = page or ""
    found: list[tuple[Line, Part | None]] = []
    parts: list[Part] = []
    pieces: list[str] = []
    elements = _OpenElements()

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            _, main, part, _ = elements.stack[-1]
            found.append((Line(text, main), part))

    def end(at: int) -> None:
        if at:
            if elements.stack[-1][2] is not elements.stack[at - 1][2]:
                close()
            elements.end(at)

    at = 0
    for tag in MARKUP.finditer(page):
        pieces.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if tag["end"]:
            end(elements.reach(name))
            continue
        for ended in ENDED_BY.get(name, ()):
            end(elements.reach(ended))
        if name in VOID:
            continue
        _, main, part, _ = elements.stack[-1]
        if not main:
            holder = part
            while name == "h1" and holder and not holder.certain and not holder.wrapper:
                holder.wrapper, holder = True, holder.around
            if name in AROUND and part and part.name == "form":
                part.wrapper = True
        if name in MAIN:
            main, part = True, part if main else None
        elif inner := _surrounds(name, tag["more"], part):
            close()
            parts.append(inner)
            part = inner
        elements.start(name, main, part)
    pieces.append(page[at:])
    close()
    for part in parts:  # those around others come first
        part.wrapper &= part.around is None or part.around.wrapper
    return [line for line, part in found if part is None or part.wrapper]


def common_lines(a: list[Hashable], b: list[Hashable]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    The table of subsequence lengths grows by one line of ``b`` at a time; a row is
    one integer whose zero bits are the places of ``a`` where the length rises.
    """
    places: dict[Hashable, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(a)) - 1
    rows = [full]
    for line in b:
        row, match = rows[-1], places.get(line, 0)
        rows.append(((row + (row & match)) | (row & ~match)) & full)
    found, i, j = set(), len(a) - 1, len(b)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(i)
            i, j = i - 1, j - 1
    return found


def main_text(lines: list[Line], neighbour: list[Line | KnownLine]) -> str:
    """A page's content: its main lines if it marks any, or else all, less what its neighbour shares.

    Lines of an article are compared with those of the neighbour's article only.
    """
    content = [line for line in lines if line.main] or lines
    shared = common_lines([line.key for line in content], [line.key for line in neighbour]) if neighbour else ()
    return " ".join(line.text for i, line in enumerate(content) if i not in shared)


def _alike(a: str, b: str) -> int:
    """Length of the common start of two URL paths."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _outlines(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each page can share with others: the keys of its lines outside and inside article and main elements."""
    for part in parts:
        pages = [lines_of(page) for page in part.html]
        yield part[["host", "digest", "path"]].assign(
            around=[[line.key for line in lines if not line.main] for lines in pages],
            main=[[line.key for line in lines if line.main] for lines in pages],
        )


def _repeated(outlines: DataFrame) -> DataFrame:
    """For each host the article lines that most of its pages have, if any: at most twice as many as a page has on average."""
    lines = outlines.select("host", F.explode(F.array_distinct("main")).alias("line"))
    often = lines.groupBy("host", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= REPEATED)
    pages = outlines.groupBy("host").agg(F.count("*").alias("pages"))
    most = often.join(pages, "host").where("2 * with_line > pages")
    return most.groupBy("host").agg(F.collect_list("line").alias("repeated"))


def _neighbours(outlines: DataFrame) -> DataFrame:
    """For each page of ``outlines`` (distinct pages) the lines that the nearest other page of its host may share with it.

    These are the other page's lines outside articles, and those inside that the
    host repeats. Pages are sorted by host and path over the whole cluster, so
    even a host with most of the pages is spread out. Only hosts, paths and
    digests are compared with the rows before and after; the lines of the page
    chosen are then looked up, by two pages at most.
    """
    n = int(outlines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["path", "digest"]
    outlines = materialize(with_run(outlines))

    @pandas_udf("boolean")
    def first_is_nearer(path: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([_alike(x, p) >= _alike(y, p) for p, x, y in zip(path, before, after, strict=True)], dtype=bool)

    lines = attach(outlines.select("host", F.col("digest").alias("other"), "around", "main", RUN), _repeated(outlines), ["host"])
    inside = F.filter("main", lambda line: F.coalesce(F.array_contains("repeated", line), F.lit(False)))
    lines = lines.select("host", "other", F.concat("around", inside).alias("shared")).where(F.size("shared") > 0)

    places = outlines.select("host", *order).repartitionByRange(n, "host", *order).withColumn("part", F.spark_partition_id())
    place = F.struct(*order)
    places = with_previous(places, ["host"], order, place, F.col("part"), out="before")
    places = with_next(places, ["host"], order, place, F.col("part"), out="after")
    nearer = first_is_nearer("path", F.coalesce("before.path", F.lit("")), F.coalesce("after.path", F.lit("")))
    chosen = F.when(F.col("after").isNull(), F.col("before")).when(F.col("before").isNull(), F.col("after"))
    chosen = chosen.when(nearer, F.col("before")).otherwise(F.col("after"))
    wanted = places.select("host", "digest", chosen["digest"].alias("other")).where("other is not null")
    return wanted.join(lines, ["host", "other"]).drop("other")


def _contents(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The lines that may be a page's content, one after the other, and whether they are from its article."""
    for part in pages:
        found = [lines_of(page) for page in part]
        main = [any(line.main for line in lines) for lines in found]
        texts = ["\n".join(line.text for line in lines if line.main == own) for lines, own in zip(found, main, strict=True)]
        yield pd.DataFrame({"lines": texts, "main": main})


def _texts(pages: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Main texts of pages, each compared with the lines that came with it."""
    for contents, main, shared in pages:
        yield pd.Series(
            [
                main_text([Line(text, own) for text in lines.split("\n")], [] if keys is None else [KnownLine(key) for key in keys])
                for lines, own, keys in zip(contents, main, shared, strict=True)
            ],
            dtype=object,
        )


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, url, main text (empty if none) and n_chars, the text's code points.

    Each page is compared with the nearest different page of its host by URL
    path and loses the lines that both have; an article loses only those that most
    pages of the host have in theirs, at least ``REPEATED``. Identical pages of a host count as
    one, at the first of their paths, and get the same text. Defined results
    for odd input: a NULL page has an empty text; pages without a URL are
    neighbours of each other; repeated rows each get a row; other columns are
    ignored; an empty table gives an empty result.
    """
    ship_to_executors(pages.sparkSession)
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.substring(F.unhex(F.sha2(F.coalesce(F.col(html_col), F.lit("")), 256)), 1, 16).alias("digest"),
        F.col(html_col).alias("html"),
        F.pmod(F.xxhash64(id_col, url_col), F.lit(SPREAD)).alias(RUN),
    )
    first = F.min(F.struct("path", "around", "main")).alias("first")
    outlines = rows.select("host", "digest", "path", "html").mapInPandas(_outlines, OUTLINE)
    distinct = outlines.groupBy("host", "digest").agg(first).select("host", "digest", "first.*")
    contents = rows.withColumn("content", pandas_udf(_contents, "lines string, main boolean")("html")).drop("path", "html")
    found = attach(contents, _neighbours(distinct), ["host", "digest"])
    text = pandas_udf(_texts, "string")("content.lines", "content.main", "shared")
    texts = found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
