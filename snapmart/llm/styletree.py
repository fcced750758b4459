"""Main text of web pages, found by what the pages of a site have in common.

The pages of each host are merged into one style tree: elements with the same way
down from the root, by tag, class and id, are one node. Two things make a node
important. Its presentation is the entropy of the inline markup it holds; its
content is high if its texts differ from page to page. A branch in which both are
low belongs to the template and is removed from every page, and so is a text that
over half of a host's pages repeat. Hosts with few pages use the tree of all pages.

What the markup itself declares not to be the article (``nav``, ``footer``, an
element of class ``comments``, and so on) has no importance and never enters the tree.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import free_name
from snapmart.session import cut_lineage

#: Importance below which a branch is removed: in general, and inside a declared article.
LEAST, LEAST_INSIDE = 0.3, 0.1
#: Different pages that a tree needs, and the share of them (one in so many) that hold a node it judges.
PAGES, RARE = 20, 20

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
PARAGRAPH, NO_PARAGRAPH = {"p"}, BLOCKS - {"p"}
SPACE = {"br", "td", "th"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the text of an article.
NO_TEXT = set("aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script search select style svg template textarea video".split())
NO_TEXT_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search status tablist toolbar".split())
#: Words in a class or id that say the same of any element.
NO_TEXT_WORDS = set(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus follow footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification overlay pager pagination paywall popup "
    "promo promotion recommendations recommended related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription toolbar topbar trending widget".split()
)
#: Words with which a class speaks of the page around it, as in ``has-sidebar``.
ABOUT = {"has", "no", "open", "with", "without"}
ARTICLE_WORDS = {"article", "content", "entry", "story"}
#: What the start of an element ends, if it is still open, and the elements that keep it open.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr"), "th": ("td th", "tr")}
ENDS = {tag: (set(ended.split()), set(kept.split())) for tag, (ended, kept) in ENDS.items()}

OUT, PLAIN, ARTICLE = -1, 0, 1
#: Kinds of features of a node: that a page has it, its inline markup, and a text.
HERE, STYLE, TEXT = 0, 1, 2


def number(*parts: object) -> int:
    """A signed 64-bit hash that is the same in every process."""
    value = xxhash.xxh3_64_intdigest("\x1f".join(map(str, parts)))
    return value - (1 << 64) if value >> 63 else value


@lru_cache(1 << 16)
def below(node: int, tag: str, names: str) -> int:
    """The tree's node for an element under ``node``; digits in its names, often those of one page, don't count."""
    return number(node, tag, re.sub(r"\d+", "", names))


@lru_cache(1 << 16)
def declared(tag: str, names: str, role: str) -> int:
    """What an element's markup says of its text: not the article, the article, or nothing."""
    if tag in NO_TEXT or role in NO_TEXT_ROLES:
        return OUT
    words = [set(re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) for name in names.split()]
    words = [found for found in words if not found & ABOUT]
    if tag not in ("html", "body", "main") and any(found & NO_TEXT_WORDS for found in words):
        return OUT
    return ARTICLE if tag in ("article", "main") or role in ("article", "main") or any(found & ARTICLE_WORDS for found in words) else PLAIN


#: A comment, an element whose text is no markup, a tag, or what only looks like one.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:script|style|textarea|title)\b[^>]*>.*?(?:</(?:script|style|textarea|title)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?>[^>"']|"[^"]*"|'[^']*')*)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


@lru_cache(1 << 16)
def attributes(tag: str, rest: str) -> tuple[str, int]:
    """An element's class and id, and what is declared for its text."""
    given: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(rest):
        given.setdefault(name.lower(), unescape("".join(values)))
    names = f"{given.get('class', '')} {given.get('id', '')}"
    unseen = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
    return names, OUT if unseen else declared(tag, names, given.get("role", ""))


class Page:
    """The texts of a page's blocks in order: ``found`` has (node, whether in a declared article, inline markup, text)."""

    def __init__(self, html: str) -> None:
        self.found: list[tuple[int, bool, str, str]] = []
        #: Open elements: tag, node, and what is declared for the text in them.
        self.open: list[tuple[str, int, int]] = [("", 0, PLAIN)]
        self.tags: dict[str, int] = defaultdict(int)
        self.parts: list[str] = []
        self.inline: list[str] = []
        at = 0
        for token in TOKEN.finditer(html):
            if at < token.start():
                self.text(html[at : token.start()])
            at, tag = token.end(), token["tag"]
            if tag:
                (self.end if token["end"] else self.start)(tag.lower(), token["rest"])
        self.text(html[at:])
        self.end_block()

    def text(self, data: str) -> None:
        if self.open[-1][2] != OUT:
            self.parts.append(unescape(data) if "&" in data else data)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            _, node, says = self.open[-1]
            if text:
                self.found.append((node, says == ARTICLE, " ".join(self.inline), text))
            self.parts = []
        self.inline = []

    def leave(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``within`` lies between."""
        if any(self.tags[tag] for tag in tags):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in tags:
                    for tag, *_ in self.open[at:]:
                        self.tags[tag] -= 1
                    del self.open[at:]
                    return
                if self.open[at][0] in within:
                    return

    def start(self, tag: str, rest: str) -> None:
        block = tag in BLOCKS
        if block:
            self.end_block()
            self.leave(PARAGRAPH, NO_PARAGRAPH)
            if tag == "body":
                self.leave({"head"}, set())
        elif tag in SPACE:
            self.parts.append(" ")
        elif self.inline[-1:] != [tag]:
            self.inline.append(tag)
        if tag in ENDS:
            self.leave(*ENDS[tag])
        if tag in VOID:
            return
        _, node, says = self.open[-1]
        names = ""
        if says != OUT:
            # The addresses of links differ on every page; without a class they say nothing and needn't be kept.
            names, own = attributes(tag, "" if tag == "a" and "class" not in rest else rest)
            # A page's header is no text of the article, an article's is; an article inside another one is a reader's comment.
            outside = own == OUT or (tag == "header" and says != ARTICLE) or (tag == "article" and self.tags[tag])
            says = OUT if outside else max(says, own)
        self.open.append((tag, below(node, tag, names) if block else node, says))
        self.tags[tag] += 1

    def end(self, tag: str, rest: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.leave({tag}, set())
        elif tag not in VOID:
            self.leave({tag}, BLOCKS)


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def nodes(html: Column) -> Column:
    """(page, features): a hash of the article's text, and (node, inside, kind, id) of all that the page adds to the tree.

    Copies of an article have one hash and so count as one page, however many there are.
    """
    feature = pa.struct([("node", pa.int64()), ("inside", pa.bool_()), ("kind", pa.int32()), ("id", pa.int64())])

    @F.arrow_udf("struct<page: long, features: array<struct<node: long, inside: boolean, kind: int, id: long>>>")
    def parse(column: pa.Array) -> pa.Array:
        out = []
        for text in column:
            found = Page(text.as_py() or "").found
            features = {(0, False, HERE, 0)}
            for node, inside, style, words in found:
                features |= {(node, inside, HERE, node), (node, inside, STYLE, number(style)), (node, inside, TEXT, number(node, words))}
            own = [words for _, inside, _, words in found if inside] or [words for *_, words in found]
            out.append({"page": number(*own), "features": [dict(zip(("node", "inside", "kind", "id"), x, strict=True)) for x in sorted(features)]})
        return pa.array(out, pa.struct([("page", pa.int64()), ("features", pa.list_(feature))]))

    return parse(html)


def template(counts: DataFrame, *site: str) -> DataFrame:
    """(site, pages, low): nodes and texts of low importance in the tree of each site.

    ``counts`` has the number of different pages for each feature. Every node and
    text in ``low`` is on a fair share of the site's pages, so that there are at
    most some times as many as a page has on average.
    """
    pages, of = F.col("pages"), lambda kind, x: F.when(F.col("kind") == kind, x)
    total = F.sum(of(STYLE, pages))
    tree = counts.where("node != 0").groupBy(*site, F.col("node").alias("id")).agg(
        F.max(of(HERE, pages)).alias("pages"),
        F.max("inside").alias("inside"),
        F.avg(of(TEXT, F.log(pages))).alias("repeated"),
        (F.log(total) - F.sum(of(STYLE, pages * F.log(pages))) / total).alias("styles"),
    )
    content, presentation = 1 - F.col("repeated") / F.log("pages"), F.col("styles") / F.log("pages")
    least = F.when(F.col("inside"), LEAST_INSIDE).otherwise(LEAST)
    dull = tree.where(pages >= PAGES).where(F.greatest(content, presentation) < least).select(*site, "id", (pages * RARE).alias("reach"))
    texts = counts.where((F.col("kind") == TEXT) & (pages * 2 > PAGES)).select(*site, "id", (pages * 2 - 1).alias("reach"))
    sizes = counts.where((F.col("node") == 0) & (pages >= PAGES)).select(*site, pages.alias("size"))
    low = dull.unionByName(texts)
    low = low.join(sizes, list(site)) if site else low.crossJoin(sizes)  # a single row
    found = low.where("reach >= size").groupBy(*site).agg(F.collect_list("id").alias("low"))
    return sizes.join(found, list(site), "left") if site else found


def main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """All rows and columns, with the main text of the page in the column ``into``, which replaces one of that name.

    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by line breaks. A null or empty page, or one without an article's
    text, gives an empty text. Rows without a host share the tree of all pages. Copies
    of a page count once in the tree, and each gets its text.
    """
    site, low = free_name(pages, "site"), free_name(pages, "low")
    parsed = pages.select(host(F.col(url)).alias("site"), nodes(F.col(html)).alias("parsed")).select("site", "parsed.page", F.explode("parsed.features").alias("feature"))
    counts = cut_lineage(parsed.select("site", "page", "feature.*").groupBy("site", "node", "kind", "id").agg(F.count_distinct("page").alias("pages"), F.max("inside").alias("inside")))
    everywhere = template(counts.groupBy("node", "kind", "id").agg(F.sum("pages").alias("pages"), F.max("inside").alias("inside"))).first()
    common = frozenset(everywhere["low"]) if everywhere else frozenset()
    # Written out, the table's size is known before the join, so that pages are only moved if it is too large to send to them.
    sites = cut_lineage(template(counts.where("site != ''"), "site").select(F.col("site").alias(site), F.coalesce("low", F.array().cast("array<long>")).alias(low)))

    @F.arrow_udf("string")
    def extract(column: pa.Array, lows: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(column, lows, strict=True):
            removed = common if not own.is_valid else set(own.as_py())
            blocks = Page(text.as_py() or "").found
            out.append("\n".join(words for node, _, _, words in blocks if node not in removed and not (removed and number(node, words) in removed)))
        return pa.array(out, pa.string())

    placed = pages.withColumn(site, host(F.col(url))).join(sites, site, "left")
    return placed.withColumn(into, extract(F.col(html), F.col(low))).drop(site, low)
