"""Main text of web pages, by a style tree of each host.

A page is a tree of containers (sections, lists, tables) around text blocks.
Pages of one host are merged into one tree: for each place in it, how its
content is laid out and what it says on each page is counted.  An article is
laid out differently on every page; a menu, an advert or a footer always has
the same form, or says the same.  Places of low entropy are dropped from each
page, unless a place inside them matters.  Copies of a page count once.  A host
with few pages leans on the tree of all hosts.
"""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.plans.context import read_table
from neardup.session import scratch_path

# Normalized entropy below which a place is template, and the pages that the tree of all hosts counts as.
MIN_IMPORTANCE = 0.15
# Bits of entropy that count as full variety. Layouts have only so many forms, however many pages a host has.
FULL_BITS = 5.0
POOLED_PAGES = 20.0

# Containers deeper than this count as part of the one at this depth.
MAX_DEPTH = 64

# Never article text, whatever the host: code and controls, which can stand within a sentence, and page furniture.
HIDDEN = frozenset("script style noscript template button select textarea iframe svg object".split())
DROPPED = frozenset("head nav footer aside form dialog menu".split())
# Words in a class or id that name such a part, and words that may stand beside them.
FURNITURE = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                      "footer header menu nav navbar navigation newsletter notice popup promo related share sharing "
                      "sidebar social sponsor sponsored subscribe widget".split())
NEUTRAL = frozenset("area bar block bottom box button buttons container content group inner item items left links list main outer "
                    "page panel posts right section site slot top unit wrap wrapper".split())
CONTAINERS = frozenset("html body main article section div ul ol dl table thead tbody tfoot tr header figure "
                       "details".split()) | DROPPED
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre address summary "
                   "legend hr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = frozenset(["article", "main"])
_WORD = re.compile(r"[a-z]+")


def _names_furniture(attributes: list[tuple[str, str | None]]) -> bool:
    """Does a class, id or role name a part of the page and nothing else? ``site-footer`` does, ``article-header`` doesn't."""
    for name in " ".join(v for k, v in attributes if k in ("class", "id", "role") and v).lower().split():
        words = set(_WORD.findall(name))
        if words & FURNITURE and words <= FURNITURE | NEUTRAL:
            return True
    return False


class _Page(HTMLParser):
    """Reads a page into text blocks, each with the places that enclose it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int]] = []  # tag, place and number of each open container
        self.drops: list[bool] = []  # does it hold no article text?
        self.children: dict[int, list[str]] = {}
        self.places: dict[int, str] = {}
        self.blocks: list[tuple[str, tuple[int, ...]]] = []
        self.parts: list[str] = []
        self.block = ""
        self.block_drops = False
        self.dropped = 0
        self.hidden: list[tuple[str, int]] = []  # tags whose content isn't text, and the containers around them

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.parts = []
            if text:
                self.blocks.append((text, tuple(n for _, _, n in self.open[:MAX_DEPTH])))
                if self.open:
                    self.children[self.open[-1][2]].append(self.block or "text")
        self.block, self.block_drops = "", False

    def _is_dropped(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED:
            return True
        if tag in ("html", "body") or tag in _ARTICLE:
            return False
        if tag == "header" and not any(t in _ARTICLE for t, _, _ in self.open):
            return True
        return _names_furniture(attributes)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden.append((tag, len(self.open)))
        elif tag in CONTAINERS:
            self._end_block()
            name = next((v for k, v in attributes if k == "class" and v), "")
            label = tag + ("." + " ".join(sorted(name.replace("/", "|").split())) if name else "")  # "/" parts places
            if self.open:
                self.children[self.open[-1][2]].append(label)
            if len(self.open) < MAX_DEPTH:
                number = len(self.places)
                self.places[number], self.children[number] = (self.open[-1][1] + "/" if self.open else "") + label, []
            else:
                number = self.open[-1][2]
            self.drops.append(self._is_dropped(tag, attributes))
            self.dropped += self.drops[-1]
            self.open.append((tag, self.places[number], number))
        elif tag in BLOCKS:
            self._end_block()
            self.block, self.block_drops = tag, _names_furniture(attributes)
        elif tag == "br":
            self.parts.append(" ")

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            places = [i for i, (t, _) in enumerate(self.hidden) if t == tag]
            del self.hidden[places[-1] if places else len(self.hidden):]
        elif tag in BLOCKS:
            self._end_block()
        elif tag in CONTAINERS and any(t == tag for t, _, _ in self.open):
            self._end_block()
            while self.open:
                self.dropped -= self.drops.pop()
                if self.open.pop()[0] == tag:
                    break
            # What was left open inside ends with its container.
            self.hidden = [h for h in self.hidden if h[1] <= len(self.open)]

    def handle_data(self, data: str) -> None:
        if not self.dropped and not self.hidden and not self.block_drops:
            self.parts.append(data)

    # Browsers read any markup that starts with "<!" as a comment, up to the end of the page if nothing closes it.
    def parse_html_declaration(self, i: int) -> int:
        comment = self.rawdata.startswith("<!--", i)
        end = self.rawdata.find("-->" if comment else ">", i + 2)
        return end + (3 if comment else 1) if end >= 0 else len(self.rawdata)

    def parse_comment(self, i: int, report: int = 1) -> int:
        return self.parse_html_declaration(i)


def parse(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    return page


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _styles(column: pa.Array) -> pa.Array:
    """For each page: a digest of all it shows, and every place that holds text with digests of its layout and its text."""
    out = []
    for html in column:
        page = parse(html.as_py())
        texts: dict[int, list[str]] = {}
        for text, around in page.blocks:
            for number in around:
                texts.setdefault(number, []).append(text)
        styles = [{"place": page.places[n], "layout": _digest("\n".join(page.children[n])), "content": _digest("\n".join(t))}
                  for n, t in texts.items()]
        out.append({"page": _digest(repr([tuple(s.values()) for s in styles])), "styles": styles})
    style = pa.struct([("place", pa.string()), ("layout", pa.int64()), ("content", pa.int64())])
    return pa.array(out, pa.struct([("page", pa.int64()), ("styles", pa.list_(style))]))


def _entropy(seen: DataFrame, keys: list[str], kind: str) -> DataFrame:
    """Number of pages and normalized entropy of ``kind`` for each place; ``seen`` has counts ``n``."""
    kinds = seen.groupBy(*keys, kind).agg(F.sum("n").alias("n"))
    sums = kinds.groupBy(*keys).agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("weighted"))
    bits = F.log2("pages") - F.col("weighted") / F.col("pages")
    share = F.least(F.lit(1.0), bits / F.least(F.lit(FULL_BITS), F.log2("pages")))
    return sums.select(*keys, "pages", F.when(F.col("pages") > 1, share).otherwise(1.0).alias(kind))


def template_places(pages: DataFrame) -> DataFrame:
    """``host, template``: the places of each host that carry no article text; ``pages`` has ``host`` and ``html``."""
    styles = arrow_udf(_styles, "struct<page:long,styles:array<struct<place:string,layout:long,content:long>>>").asNondeterministic()
    shown = pages.select("host", styles("html").alias("s")).select("host", "s.page", F.posexplode("s.styles").alias("nth", "s"))
    path = scratch_path(pages.sparkSession, "page-styles")
    shown.select("host", "page", "nth", "s.*").distinct().write.parquet(path)
    distinct = pages.sparkSession.read.parquet(path)
    kinds = ["place", "layout", "content"]
    seen = distinct.groupBy("host", *kinds).agg(F.count("*").alias("n"))
    # A page that many hosts show counts once among all hosts.
    anywhere = distinct.drop("host").distinct().groupBy(*kinds).agg(F.count("*").alias("n"))
    own = _entropy(seen, ["host", "place"], "layout").join(
        _entropy(seen, ["host", "place"], "content").drop("pages"), ["host", "place"])
    pooled = _entropy(anywhere, ["place"], "layout").join(_entropy(anywhere, ["place"], "content").drop("pages"), "place")
    both = own.join(pooled.select("place", (F.col("layout") * F.col("content")).alias("pooled")), "place")
    importance = ((F.col("layout") * F.col("content") * F.col("pages") + F.col("pooled") * POOLED_PAGES)
                  / (F.col("pages") + POOLED_PAGES))
    # A place matters as much as the most important one inside it.
    parts = F.split("place", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    branches = both.select("host", importance.alias("importance"), F.explode(around).alias("place")).groupBy(
        "host", "place").agg(F.max("importance").alias("importance"))
    # The page itself is never template.
    low = branches.where((F.col("importance") < MIN_IMPORTANCE) & ~F.col("place").rlike("^(html[^/]*/?)?(body[^/]*)?$"))
    return low.groupBy("host").agg(F.collect_set("place").alias("template"))


def _texts(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    out = []
    for html, template in zip(htmls, templates):
        page, low = parse(html.as_py()), set(template.as_py() or ())
        gone = {n for n, place in page.places.items() if place in low}
        out.append("\n".join(text for text, around in page.blocks if gone.isdisjoint(around)))
    return pa.array(out, pa.string())


def host_of(url):
    """The host of a URL in lower case, without its port; an empty one if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page: its blocks in page order, one a line, with white space made single spaces.

    A null or empty page has an empty text. Pages without a URL share a host.
    An existing column named ``out`` is replaced.
    """
    path = scratch_path(pages.sparkSession, "host-templates")
    template_places(pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))).write.parquet(path)
    # Read back, so that the planner sees its true size and sends it whole to the pages only while it is small.
    templates = pages.sparkSession.read.parquet(path).toDF("_template_host", "_template")
    joined = pages.join(templates, host_of(F.col(url_col)) == F.col("_template_host"), "left")
    texts = arrow_udf(_texts, "string").asNondeterministic()
    return joined.withColumn(out, texts(F.col(html_col), F.col("_template"))).drop("_template_host", "_template")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
