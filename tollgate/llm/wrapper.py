"""Main text of web pages, by wrappers learned from the pages of the same host.

The trees of a host's pages are aligned with a reference page by simple tree
matching: equal children pair up from both ends, then around those that occur once,
and what is left pairs by tag where it shares most text. Text that stands unchanged
at the same node of nearly all different pages is template; the other nodes are slots
with varying content, and a page's main text is what its slots hold, outside of
the parts that markup sets apart as navigation, adverts, notices, forms or comments.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import textbuf as tb
from tollgate.llm.store import stored

#: Template text stands in so many different pages at least, and in this share of those aligned with a reference.
LEAST_PAGES, SHARE = 4, 0.9
#: A template is at most this part of its pages' text. Pages with more in common are near copies, and what they share is content.
MOST_TEMPLATE = 0.5

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe xmp template svg".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
_APART = frozenset("nav header footer aside button select dialog menu head object canvas audio video".split()) | _RAW
#: Names in class, id or role that mark such parts, alone or as the last part of a longer name, such as site-footer.
_APART_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "skip social sponsor sponsored subscribe toolbar widget".split())
#: Those of them that mark a part also as the first part of a name, such as comments-area.
_APART_FIRST = frozenset("ad ads advert comments cookie disqus nav newsletter sidebar social sponsored".split())
#: A name that starts so says what a page has elsewhere, such as has-sidebar.
_SAYS_OF_PAGE = frozenset("has no with without is".split())
#: An end tag left out: these end where the next of them begins.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements of the content itself, whose use differs among pages of one layout.
_CONTENT = re.compile(r"/(?:p|h[1-6]|ul|ol|dl|table|blockquote|pre|figure|hr)\..*", re.S)
_SPACE = re.compile(r"[ \t\n\r\f\v ]+")


def _marked(name: str) -> bool:
    """Whether a name in class, id or role marks a part beside the main text."""
    parts = [w for w in re.split(r"[^a-z0-9]+", name) if w] or [""]
    return parts[0] not in _SAYS_OF_PAGE and (parts[-1] in _APART_NAMES or parts[0] in _APART_FIRST)


class Node:
    """An element with its names, whether it is apart from the main text, and its children: nodes and text blocks."""

    __slots__ = ("apart", "children", "label", "tag")

    def __init__(self, tag: str, label: str, apart: bool):
        self.tag, self.label, self.apart, self.children = tag, label, apart, []


def parse(page: str) -> Node:
    """The tree of block elements. Inline markup is dropped; runs of text become blocks."""
    root = Node("", "", False)
    stack, run, at = [root], [], 0

    def flush() -> None:
        if run:
            text = "".join(run)
            text = _SPACE.sub(" ", html.unescape(text) if "&" in text else text).strip()
            run.clear()
            if text:
                stack[-1].children.append(text)

    while (token := _TOKEN.search(page, at)) is not None:
        if token.start() > at:
            run.append(page[at : token.start()])
        at = token.end()
        end, tag, rest = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _RAW and not end and rest.endswith("/"):
            continue
        if tag in _RAW and not end:
            close = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        names = {w for m in _NAMES.findall(rest) for w in "".join(m).lower().split()} if rest and not end else ()
        apart = tag == "form" or tag not in ("html", "body") and any(map(_marked, names))
        if tag in _INLINE and not (apart and tag not in _VOID) and not (end and stack[-1].tag == tag):
            if tag == "br":
                run.append(" ")
            continue
        flush()
        if end:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
        elif tag not in _VOID:
            if stack[-1].tag == "p" or stack[-1].tag in _CLOSES.get(tag, ()):
                stack.pop()
            node = Node(tag, tag + "." + ".".join(sorted(w for w in names if not re.search("[0-9]", w))), apart or tag in _APART)
            stack[-1].children.append(node)
            if not rest.endswith("/"):
                stack.append(node)
    run.append(page[at:])
    flush()
    _keep_articles(root)
    return root


def _keep_articles(root: Node) -> None:
    """Parts that only names or a form set apart belong to the page if they hold paragraphs and most of its text."""
    order = [root]
    for node in order:
        order += [c for c in node.children if isinstance(c, Node) and c.tag not in _APART]
    size, prose = {}, {}
    for node in reversed(order):
        inner = [c for c in node.children if id(c) in size]
        size[id(node)] = sum(len(c) for c in node.children if isinstance(c, str)) + sum(size[id(c)] for c in inner)
        prose[id(node)] = node.tag in ("p", "h1", "article", "main") or any(prose[id(c)] for c in inner)
    for node in order:
        if node.apart and prose[id(node)] and 2 * size[id(node)] > size[id(root)]:
            node.apart = False


def flat(root: Node) -> tuple[list[int], list[str], list[str | None], set[str]]:
    """Depth, tag and text of all nodes outside of parts set apart, in page order, and the paths to texts. Texts have no tag."""
    depths, tags, texts, paths = [], [], [], set()
    waiting = [(root, "", 0)]
    while waiting:
        node, path, depth = waiting.pop()
        depths.append(depth)
        if isinstance(node, str):
            tags.append("")
            texts.append(node)
            paths.add(path)
        else:
            tags.append(node.tag)
            texts.append(None)
            path = f"{path}/{node.label}"
            waiting += [(c, path, depth + 1) for c in reversed(node.children) if isinstance(c, str) or not c.apart]
    return depths, tags, texts, paths


class Tree:
    """A node with the number of its first text, how many it holds, and a hash that equal trees share."""

    __slots__ = ("children", "count", "first", "hash", "tag", "words")

    @classmethod
    def build(cls, depths: list[int], tags: list[str], texts: list[str | None]) -> Tree:
        waiting, left = {}, sum(t is not None for t in texts)
        for depth, tag, text in zip(reversed(depths), reversed(tags), reversed(texts), strict=True):
            node = cls()
            node.tag, node.children = tag, waiting.pop(depth + 1, [])[::-1]
            left -= text is not None
            node.first = left
            node.count = (text is not None) + sum(c.count for c in node.children)
            node.hash = hash((tag, text, *(c.hash for c in node.children)))
            node.words = frozenset([node.hash] if text is not None else ()).union(*(c.words for c in node.children))
            waiting.setdefault(depth, []).append(node)
        return waiting[0][0]


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of pairs, sorted by their first number, in which the second numbers grow too."""
    ends, at, back = [], [], []
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(ends, b)
        ends[k:k + 1], at[k:k + 1] = [b], [i]
        back.append(at[k - 1] if k else -1)
    i, out = at[-1] if at else -1, []
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def _matched(one: list[Tree], other: list[Tree]) -> list[tuple[Tree, Tree]]:
    """Pairs in order of nodes with equal tags, for the most text in common. Nodes that share no text needn't pair."""
    shared = frozenset().union(*(a.words for a in one)) & frozenset().union(*(b.words for b in other))
    one, other = ([n for n in nodes if n.children and not shared.isdisjoint(n.words)] for nodes in (one, other))
    best = np.zeros((len(one) + 1, len(other) + 1), np.int64)
    for i, a in enumerate(one):
        for j, b in enumerate(other):
            common = 1 + len(a.words & b.words) if a.tag == b.tag else 0
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + common)
    i, j, out = len(one), len(other), []
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.append((one[i], other[j]))
    return out


def align(reference: Tree, page: Tree) -> list[int]:
    """For each text of ``page``, the number of the reference's text that stands unchanged at the same node, or -1."""
    out = [-1] * page.count
    waiting = [(reference, page)]
    while waiting:
        one, other = (n.children for n in waiting.pop())
        low, most = 0, min(len(one), len(other))
        while low < most and one[low].hash == other[low].hash:
            low += 1
        high = 0
        while high < most - low and one[-1 - high].hash == other[-1 - high].hash:
            high += 1
        equal = [(i, i) for i in range(low)] + [(len(one) - k, len(other) - k) for k in range(high, 0, -1)]
        a, b = one[low : len(one) - high], other[low : len(other) - high]
        once = [{h for h, n in Counter(c.hash for c in nodes).items() if n == 1} for nodes in (a, b)]
        place = {c.hash: i for i, c in enumerate(b) if c.hash in once[0] & once[1]}
        middle = _in_order([(i, place[c.hash]) for i, c in enumerate(a) if c.hash in place])
        for i, j in equal + [(low + i, low + j) for i, j in middle]:
            out[other[j].first : other[j].first + other[j].count] = range(one[i].first, one[i].first + one[i].count)
        for (i, j), (k, m) in zip([(-1, -1), *middle], [*middle, (len(a), len(b))], strict=True):
            if k - i > 1 and m - j > 1:
                waiting += _matched(a[i + 1 : k], b[j + 1 : m])
    return out


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _host(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^/]*//([^/?#:]*)", 1), F.lit("")))


def parsed(pages: DataFrame) -> DataFrame:
    """The tree of each page as lists, with a number for its content and one for its layout."""

    def parse_all(batches):
        for batch in tb.slices(batches, "html"):
            rows = []
            for page in tb.column(batch, "html").to_pylist():
                depths, tags, texts, paths = flat(parse(page))
                number = _number("\n".join(f"{d}{t}{x}" for d, t, x in zip(depths, tags, texts, strict=True)))
                rows.append((number, _number("\n".join(sorted({_CONTENT.sub("", p) for p in paths}))), depths, tags, texts))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.string()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("page_id", "url", "host")] + columns, schema)

    kind = pages.schema["page_id"].dataType.simpleString()
    schema = ["page_id", "url", "host", "content", "layout", "depths", "tags", "texts"]
    rows = pages.select("page_id", F.col("url").cast("string"), "html", _host("url").alias("host"))
    return stored(rows.mapInArrow(parse_all, f"page_id {kind}, url string, host string, content long, layout long, depths array<int>, tags array<string>, texts array<string>"), "page-trees")


def references(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reference page of each layout, and which one the pages of every layout are aligned with.

    A layout with few different pages goes with the most frequent layout of its host.
    """
    layouts = rows.groupBy("host", "layout").agg(F.count_distinct("content").alias("pages"), F.min("content").alias("reference"))
    main = layouts.groupBy("host").agg(F.max(F.struct("pages", "reference")).alias("main"))
    choice = F.when(F.col("pages") >= LEAST_PAGES, F.col("reference")).otherwise(F.col("main.reference"))
    used = stored(layouts.join(main, "host").where(f"main.pages >= {LEAST_PAGES}").select("host", "layout", choice.alias("reference")), "layouts")
    wanted = used.select("host", F.col("reference").alias("content")).distinct()
    trees = rows.join(wanted, ["host", "content"]).dropDuplicates(["host", "content"])
    return stored(trees.select("host", F.col("content").alias("reference"), *[F.col(c).alias(f"r_{c}") for c in ("depths", "tags", "texts")]), "reference-pages"), used


def aligned(rows: DataFrame) -> DataFrame:
    """Each page's texts with the ``places`` in its reference where they stand unchanged.

    This is computed where it is read, once to learn templates and once to apply
    them, since a stored copy would hold all texts a second time.
    """
    trees, used = references(rows)
    names = ["page_id", "url", "host", "content", "reference", "texts", "places"]

    def align_all(batches):
        last = tree = None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("host", "reference", "depths", "tags", "texts")]
            found, plain = [], []
            for i, (host, reference, depths, tags, texts) in enumerate(zip(*columns, strict=True)):
                plain.append([t for t in texts if t is not None])
                if batch.column("r_depths")[i].as_py() is None:
                    found.append([-1] * len(plain[-1]))
                    continue
                if (host, reference) != last:
                    last, tree = (host, reference), Tree.build(*(batch.column(f"r_{c}")[i].as_py() for c in ("depths", "tags", "texts")))
                found.append(align(tree, Tree.build(depths, tags, texts)))
            same = [batch.column(c) for c in names[:5]]
            yield pa.RecordBatch.from_arrays(same + [pa.array(plain, pa.list_(pa.string())), pa.array(found, pa.list_(pa.int32()))], names)

    kind = rows.schema["page_id"].dataType.simpleString()
    both = rows.join(used, ["host", "layout"], "left").join(trees, ["host", "reference"], "left")
    return both.mapInArrow(align_all, f"page_id {kind}, url string, host string, content long, reference long, texts array<string>, places array<int>")


def templates(pages: DataFrame) -> DataFrame:
    """The places of each reference page whose text is template. Copies of one page count once."""
    size = F.expr("aggregate(texts, 0L, (n, t) -> n + length(t))")
    different = pages.where("reference is not null").groupBy("host", "reference", "content").agg(
        F.first(F.struct("places", size.alias("chars"), F.expr("transform(texts, t -> length(t))").alias("sizes"))).alias("p"))
    different = stored(different.select("host", "reference", "p.*"), "different-pages")
    totals = different.groupBy("host", "reference").agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
    each = different.select("host", "reference", F.explode(F.arrays_zip("places", "sizes")).alias("at")).where("at.places >= 0")
    counts = each.groupBy("host", "reference", F.col("at.places").alias("place")).agg(F.count("*").alias("n"), F.sum("at.sizes").alias("same"))
    often = counts.join(totals, ["host", "reference"]).where(f"n >= {LEAST_PAGES} and n >= {SHARE} * pages")
    return stored(often.groupBy("host", "reference").agg(F.collect_set("place").alias("template"), F.sum("same").alias("same"), F.first("chars").alias("chars"))
                  .where(f"same <= {MOST_TEMPLATE} * chars").select("host", "reference", "template"), "templates")


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (page_id, url, html) and its length in characters.

    Blocks are joined by an empty line. Null, empty and text-free pages have empty texts.
    Further columns are ignored, and rows that repeat an id are extracted one by one.
    Hosts with fewer than four different pages have no template; only marked parts are left out there.
    """
    rows = aligned(parsed(pages))
    text = F.expr("array_join(filter(texts, (t, i) -> template is null or not array_contains(template, places[i])), '\n\n')")
    return rows.join(templates(rows), ["host", "reference"], "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
