"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: a node is a chain of elements with their
classes, and knows the texts that pages have at this place.  Menus and notices repeat from
page to page, so their texts have low entropy; articles differ.  Copies of a page say
nothing about that and count once.  Nodes whose markup says what they are count as it says,
all others by entropy, and unimportant branches are cut from each page.  Forms and words in a
class, id or role only suggest what a branch is: one that holds most of a page stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.storage import Workspace

#: Elements that never hold a page's main text, and words in a class, id or role that suggest it.
SIDE_ELEMENTS = set("head nav footer aside dialog menu button select textarea noscript template iframe object svg canvas audio video script style".split())
SIDE_WORDS = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice notices notification
    popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer share sharing social related recommended newsletter subscribe
    signup login search pagination pager widget""".split())
COMMENT_WORDS = set("comment comments disqus reply replies respond".split())
#: These introduce a page outside of its article, and the article inside of it.
HEADER_WORDS = {"header", "masthead", "topbar"}
MAIN_ELEMENTS = {"article", "main"}

#: Elements that start a new block of text, and those without an end.
BLOCKS = SIDE_ELEMENTS | MAIN_ELEMENTS | set("""html body address blockquote caption dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6
    header hr legend li ol p pre section summary table tbody tfoot thead tr ul""".split())
SPACES = {"br", "td", "th", "img", "wbr"}
NO_END = {"hr"}
#: An open element that ends where one of these starts.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "head": {"body"}}

#: Headings and their ranks: each belongs to the text below it, up to one of the same or a higher rank.
HEADINGS = {f"h{k}": k for k in range(1, 7)} | dict.fromkeys(("dt", "caption", "legend", "summary"), 7)

#: A suggestion is wrong where the branch holds more than this part of a page's varying text.
#: Comments are often longer than what they are about.
MOST, MOST_COMMENTS = 0.5, 0.9
#: Before it is known what varies, branches with more than this part of the text tell pages apart.
TELLING = 0.2

#: Places with so many pages of other sites are as telling as those of the own site.
ELSEWHERE = 5


@dataclass(eq=False)
class Node:
    """An open element: its place in the style tree, and what its markup or a parent's says.

    doubts are the branches around it that may be no main text; an article leaves behind
    those that it stands in, unless they are comments.  within has them all.
    """

    element: str
    path: str
    side: bool = False
    main: bool = False
    above: Node | None = None
    comments: bool = False
    doubts: tuple[Node, ...] = ()
    within: tuple[Node, ...] = ()

    @property
    def place(self) -> int:
        return _hash(self.path)


class PageBlocks(HTMLParser):
    """The blocks of a page in order, each with its node and its text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open, self.blocks, self.text = [Node("", "")], [], []
        end = html.rfind("<")
        self.feed(html[:end] if end >= 0 and re.match(r"</?[a-zA-Z][^>]*\Z", html[end:]) else html)  # a tag that never ends is no text
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.open[-1], text))
        self.text = []

    def handle_data(self, data: str) -> None:
        if self.open[-1].element not in ("script", "style"):
            self.text.append(data)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends no element in HTML

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in SPACES:
            self.text.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        while tag in ENDS.get(self.open[-1].element, ()):
            self.open.pop()
        if tag in NO_END:
            return
        named = dict(attrs)
        words = set(re.findall(r"[a-z]+", " ".join(named.get(x) or "" for x in ("class", "id", "role")).lower())) if tag not in ("html", "body") else set()
        above = self.open[-1]
        comments = bool(words & COMMENT_WORDS)
        main = above.main or tag in MAIN_ELEMENTS
        starts = main and not above.main
        side = (above.side and not starts) or tag in SIDE_ELEMENTS or (tag == "header" and not main) or "hidden" in named
        style = tag + "".join(f".{x}" for x in sorted((named.get("class") or "").split()))
        doubts = tuple(x for x in above.doubts if x.comments) if starts else above.doubts
        node = Node(tag, f"{above.path}/{style}", side, main, above, comments, doubts, above.within)
        if comments or not starts and (tag == "form" or words & SIDE_WORDS or words & HEADER_WORDS and not main):
            node.doubts, node.within = (*doubts, node), (*above.within, node)
        self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.text.append(" ")
        depth = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k].element == tag), 0) if tag in BLOCKS else 0
        if depth:
            self.end_block()
            del self.open[depth:]


def main_text(pages: DataFrame, least: float = 0.5, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Adds `text`, the main text of each page, and takes its HTML away.

    A branch is cut when its markup names it a menu, header, footer, sidebar, notice, advert,
    form, script or reader comments.  Where only a form or a word in a class, id or role says
    so, it stays if it holds most of the page's varying text.  Articles stay.  Of other branches the entropy of their
    texts among the pages of the host decides, on a scale from 0 (always the same) to 1: those
    below `least` are cut.  Hosts with few pages borrow from the same place on other hosts;
    a place that only one page has stays.  Equal pages count as one.  A heading that recurs,
    such as 'Summary', stays where text below it does.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds.  Null, empty and text-free pages have an empty text.  A
    page without a URL belongs to a host of its own kind.  Columns other than `html_col` are
    kept, but for an earlier `text`.
    """
    space = Workspace(pages.sparkSession, "page-text")
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    found = pages.select(host.alias("host"), F.col(html_col).alias("html")).mapInArrow(_style_nodes, "host string, page long, nodes array<struct<place:long,content:long>>")
    different = space.keep(found.groupBy("host", "page").agg(F.min("nodes").alias("nodes")), "different")
    own = _entropy(different, "host", "place")
    everywhere = _entropy(different.groupBy("page").agg(F.min("nodes").alias("nodes")), "place").withColumnsRenamed({"pages": "all_pages", "entropy": "all_entropy"})
    own_weight, other_weight = F.when(F.col("pages") > 1, F.col("pages")).otherwise(0), F.when(F.col("all_pages") > 1, ELSEWHERE).otherwise(0)
    importance = (own_weight * F.col("entropy") + other_weight * F.col("all_entropy")) / F.nullif(own_weight + other_weight, F.lit(0))
    cut = own.join(everywhere, "place").where(importance < least).groupBy(F.col("host").alias("cut_host")).agg(F.collect_set("place").alias("cut"))
    cut = space.keep(cut, "cut")

    kept = [c for c in pages.columns if c not in (html_col, "text")]
    row = pages.select(F.struct(*kept).alias("page"), host.alias("host"), F.col(html_col).alias("html"))
    schema = row.select("page").schema.add("text", "string")
    return row.join(cut, F.col("host") == F.col("cut_host"), "left").select("page", "html", "cut").mapInArrow(_texts, schema).select("page.*", "text")


def _entropy(pages: DataFrame, *place: str) -> DataFrame:
    """Pages of each place, and the entropy of their texts as a share of the highest possible."""
    nodes = pages.withColumn("node", F.explode("nodes")).select("*", "node.*").groupBy(*place, "content").agg(F.count("*").alias("pages"))
    total, mean = F.sum("pages"), F.sum(F.col("pages") * F.log("pages")) / F.sum("pages")
    return nodes.groupBy(*place).agg(total.alias("pages"), F.when(total > 1, 1 - mean / F.log(total)).otherwise(1.0).alias("entropy"))


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _style_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page a hash of all that may stay, and the places that markup does not decide with a hash of their text."""
    for batch in batches:
        pages, nodes = [], []
        for html in batch.column("html"):
            texts: dict[str, list[str]] = {}
            whole = xxhash.xxh64()
            blocks = [(node, text) for node, text in PageBlocks(html.as_py() or "").blocks if not node.side]
            for (node, text), stays in zip(blocks, _undoubted(blocks, [True] * len(blocks), TELLING, TELLING)):
                if stays:  # adverts and the like differ between copies
                    whole.update(f"{node.path}\n{text}\n")
                if not node.main:
                    texts.setdefault(node.path, []).append(text)
            pages.append(whole.intdigest() - (1 << 63))
            nodes.append([{"place": _hash(path), "content": _hash("\n".join(x))} for path, x in texts.items()])
        kind = pa.list_(pa.struct([("place", pa.int64()), ("content", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(pages, pa.int64()), pa.array(nodes, kind)], ["host", "page", "nodes"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, cut in zip(batch.column("html"), batch.column("cut")):
            unimportant = set(cut.as_py() or ())
            blocks = [(node, text) for node, text in PageBlocks(html.as_py() or "").blocks if not node.side]
            varies = [node.main or node.place not in unimportant for node, _ in blocks]
            allowed = _undoubted(blocks, varies)
            stays = [x and y for x, y in zip(varies, allowed)]
            nodes = [node for node, _ in blocks]
            texts.append("\n".join(text for k, (_, text) in enumerate(blocks) if stays[k] or allowed[k] and _heads(nodes, k, stays)))
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])


def _undoubted(blocks: list[tuple[Node, str]], varies: list[bool], most: float = MOST, most_comments: float = MOST_COMMENTS) -> list[bool]:
    """Whether each block is free of doubts, but for those about branches that hold most of the text that varies.

    No branch beside an article is taken for the main text, nor comments on it.
    """
    total, article, held, named = 0, 0, Counter(), Counter()
    for (node, text), counts in zip(blocks, varies):
        size = len(text) if counts else 0
        total += size
        held.update(dict.fromkeys(node.within, size))
        if node.main and not node.doubts:
            article += size
            named.update(dict.fromkeys(node.within, size))
    wrong = {x for x in held if held[x] > (most_comments if x.comments else most) * total
             and (named[x] == article or x.main and not x.comments)}
    return [wrong.issuperset(node.doubts) for node, _ in blocks]


def _heads(nodes: list[Node], at: int, stays: list[bool]) -> bool:
    """Whether this block is the heading of a text that stays.

    The text lies in the smallest branch that holds the heading and what follows it.  A title
    of the first rank that recurs and has a branch of its own is the site's name.
    """
    heading, branch = nodes[at], None
    rank = HEADINGS.get(heading.element)
    for k in range(at + 1, len(nodes) if rank else 0):
        if HEADINGS.get(nodes[k].element, 8) <= rank:
            return False
        above = _branches(nodes[k])
        if branch is None:
            branch = next(x for x in _branches(heading)[1:] if x in above)
            if rank == 1 and branch is not heading.above:
                return False
        if branch not in above:
            return False
        if stays[k]:
            return True
    return False


def _branches(node: Node | None) -> list[Node]:
    """The node and all above it."""
    found = []
    while node:
        found.append(node)
        node = node.above
    return found
