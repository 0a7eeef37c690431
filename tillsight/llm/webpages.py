"""Main text of web pages, with a style tree for each site.

Some elements tell by themselves what they are for: articles are kept whole, and menus, forms,
footers, adverts and the like are left out. The site decides about all others. Its pages are merged
into one tree of styles, with an element's path of tags and classes as a branch, and
a branch matters by two entropies over the host's distinct pages:

* presentation: the layouts of the branch, which are its elements on a page with the blocks in each. A branch
  laid out alike everywhere comes from a template.
* content: its texts. Texts found only once say most; texts that return on every page say nothing.

With few pages to compare, a branch gets the benefit of the doubt. Branches of low importance are
cut from every page of the host; inside an article they must matter less to be cut than elsewhere.
"""

from __future__ import annotations

import hashlib
import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import read_table, short_batches, small_or_shuffled
from tillsight.session import checkpointed

FEW_PAGES = 4  # so many pages' worth of trust that a branch matters
PRESENTATION_SHARE = 0.25  # of a branch's importance; the rest is its content's
BROADCAST_HOSTS = 100_000

BRANCHES = pa.list_(pa.struct({"path": pa.int64(), "weight": pa.float64(), "layout": pa.int64(), "contents": pa.list_(pa.int64())}))

# A comment, an empty drawing, a script-like element with its content, a tag, or a declaration.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*/>
    |<(script|style|template|noscript|textarea|svg|iframe|select)(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>
    |<[!?][^>]*>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# A new element of these kinds ends an open one; an open paragraph ends with any block.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

WHOLE = frozenset("html body".split())
MAIN = frozenset("article main".split())
FORMS = frozenset("form fieldset".split())  # some sites put the whole page in one
SIDE = frozenset("head title nav footer aside menu dialog button".split())
SIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                       "consent contentinfo cookie cookies disclaimer footer masthead menu nav navbar navigation newsletter notice popup "
                       "promo promotion related search share sharing sidebar social sponsor sponsored subscribe widget".split())


class _Element:
    """An element of a page with the length of its own text and of all text in it."""

    __slots__ = ("tag", "names", "parent", "path", "own", "chars", "side", "below_side", "below_side_tag", "holds_main", "cut", "weight")

    def __init__(self, tag: str, attributes: str = "", parent: _Element | None = None):
        self.tag, self.parent, self.own, self.chars, self.weight = tag, parent, 0, 0, 0.5
        named = [(kind.lower(), name.lower()) for kind, *found in NAMES.findall(attributes) for name in " ".join(found).split()]
        self.names = {name for _, name in named}
        styles = sorted({name for kind, name in named if kind != "id"})  # ids can differ on every page
        self.path = f"{parent.path}/{'.'.join([tag, *styles])}" if parent else ""
        self.side = self.below_side = self.below_side_tag = self.holds_main = self.cut = False

    @property
    def branch(self) -> str:
        return f"{self.path} {self.weight}"


def page_blocks(page: str) -> list[tuple[str, float, str]]:
    """The blocks of text of a page in order: style path, weight, text.

    The weight is 1 in main text, 0 in side matter, and between them where the site decides. It also
    depends on what an element holds, so paths end with it."""
    return [(element.branch, element.weight, words) for element, words in _parsed(page)[1]]


def _parsed(page: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """All elements of a page, weighed, and its blocks of text with the element that holds each."""
    blocks, text, at = [], [], 0
    elements = [_Element("")]
    stack = elements[:]

    def flush():
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((stack[-1], words))
            stack[-1].own += len(words)
        text.clear()

    for match in MARKUP.finditer(page):
        text.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if not tag:
            continue
        flush()
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
        elif tag not in EMPTY:
            while stack[-1].tag in SELF_CLOSING.get(tag, ()) or stack[-1].tag == "p":
                stack.pop()
            stack.append(_Element(tag, match[4], stack[-1]))
            elements.append(stack[-1])
    text.append(page[at:])
    flush()
    _weigh(elements)
    return elements, blocks


def _weigh(elements: list[_Element]) -> None:
    """Set the importance of all elements of a page, given in the order of their start tags.

    Whole names such as "sidebar" mark side matter, but not on elements around the main element or the
    article. Parts of names ("has-sidebar") and forms mark it only on inner blocks, which have
    at most half of the text that is left, as wrappers of whole pages have them too."""
    for element in reversed(elements):
        element.chars += element.own
        if element.parent:
            element.parent.chars += element.chars
    for element in elements[1:]:
        element.side = element.tag not in WHOLE and (element.tag in SIDE or not SIDE_NAMES.isdisjoint(element.names))
        element.below_side = element.parent.below_side or element.side
        element.below_side_tag = element.parent.below_side_tag or element.tag in SIDE
    mains = [e for e in elements if e.chars and (e.tag == "main" or ("main" in e.names and not e.side))]
    articles = [e for e in elements if e.tag == "article"]
    # Comments and teasers can be articles too: those in side matter count only if the page has no other.
    articles = [e for e in articles if not e.below_side] or [
        e for e in articles if not mains and (not e.below_side_tag or 2 * e.chars > elements[0].chars)]
    for found in (mains, articles):
        element = max(found, key=lambda e: (not e.below_side, e.chars), default=None)
        while element:
            element.holds_main, element = True, element.parent
    for element in elements[1:]:
        element.cut = element.parent.cut or (element.side and not element.holds_main)
    half = sum(element.own for element in elements if not element.cut) / 2
    for element in elements[1:]:
        above = element.parent.weight
        inside_main = above >= 0.75
        if element.cut or above == 0 or (not element.holds_main and (
                (element.tag == "header" and not inside_main) or (element.chars <= half and _inner_side(element)))):
            element.weight = 0.0
        elif element.tag in MAIN or "main" in element.names:
            element.weight = 1.0
        else:
            element.weight = 0.75 if inside_main and (element.names or above < 1) else above


def _inner_side(element: _Element) -> bool:
    return element.tag in FORMS or (element.tag not in MAIN and element.tag not in WHOLE and any(
        not SIDE_NAMES.isdisjoint(re.split(r"[-_\d]+", name)) for name in element.names))


def _host(url):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line breaks in the order of the page. A page without main text, or NULL html, has an
    empty text. Pages without a host form one site. Rows may repeat; other columns are ignored."""
    short_batches(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), _host(F.col("url")).alias("host"))
    seen = pages.select("host", "html").mapInArrow(
        _style_rows, "host string, page long, branches array<struct<path: long, weight: double, layout: long, contents: array<long>>>")
    distinct = seen.groupBy("host", "page").agg(F.first("branches").alias("branches"))  # copies of a page say nothing about its site
    cuts = checkpointed(_branch_importance(distinct).where(F.col("importance") <= 1 - F.col("weight"))
                        .groupBy("host").agg(F.collect_set("path").alias("cuts")))
    return pages.join(small_or_shuffled(cuts, BROADCAST_HOSTS), "host", "left").select("page_id", "url", "html", "cuts").mapInArrow(
        _kept_texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def _branch_importance(pages: DataFrame) -> DataFrame:
    """(host, path, weight, importance) of every branch of the merged style trees."""
    held = (pages.select("host", F.explode("branches").alias("branch"))
            .select("host", "branch.path", "branch.weight", F.explode(F.expr(
                "concat(array(struct(true as is_layout, branch.layout as item)), "
                "transform(branch.contents, text -> struct(false as is_layout, text as item)))")).alias("held"))
            .groupBy("host", "path", "weight", "held.is_layout", "held.item").agg(F.count("*").alias("n")))
    is_layout, n = F.col("is_layout"), F.col("n")
    repeated = lambda which: F.sum(F.when(which, n * F.ln(n))) / F.sum(F.when(which, n))
    # Every page has one layout of a branch, so layouts also count its pages. The entropy of layouts is
    # taken as their effective number, which many pages of few lengths don't push down.
    presentation = 1 - F.exp(F.col("same_layouts") - F.ln("pages"))
    content = 1 - F.col("same_texts") / F.ln("pages")
    varied = PRESENTATION_SHARE * presentation + (1 - PRESENTATION_SHARE) * content
    return (held.groupBy("host", "path", "weight")
            .agg(F.sum(F.when(is_layout, n)).alias("pages"), repeated(is_layout).alias("same_layouts"), repeated(~is_layout).alias("same_texts"))
            .select("host", "path", "weight", F.when(F.col("pages") > 1, 1 - (1 - varied) * F.col("pages") / (F.col("pages") + FEW_PAGES))
                    .otherwise(1.0).alias("importance")))


def _style_rows(batches):
    """For each page a key of what it shows, and its branches that the site decides about, with keys of their layout and texts."""
    for batch in batches:
        keys, rows = [], []
        for page in batch.column("html").to_pylist():
            elements, blocks = _parsed(page)
            keys.append(_text_key(repr([(element.branch, words) for element, words in blocks])))
            contents, layouts = {}, {}
            for element, words in blocks:
                if 0 < element.weight < 1:
                    contents.setdefault((element.branch, element.weight), {})[_text_key(words)] = None
            if contents:
                for element in elements[1:]:
                    layouts.setdefault(element.branch, []).append("/")
                    layouts.setdefault(element.parent.branch, []).append(element.tag)
            rows.append([{"path": _text_key(path), "weight": weight, "layout": _text_key(" ".join(layouts.get(path, ()))), "contents": list(texts)}
                         for (path, weight), texts in contents.items()])
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(keys, pa.int64()), pa.array(rows, BRANCHES)], names=["host", "page", "branches"])


def _text_key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _kept_texts(batches):
    for batch in batches:
        texts = []
        for page, cuts in zip(batch.column("html").to_pylist(), batch.column("cuts").to_pylist()):
            gone = set(cuts or ())
            texts.append("\n".join(text for path, weight, text in page_blocks(page)
                                   if weight == 1 or (weight and (not gone or _text_key(path) not in gone))))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_texts(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
