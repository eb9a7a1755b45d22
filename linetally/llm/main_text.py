"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, raised where
little of the text is link text and lowered where much is.  The element whose
children's densities have the largest sum holds the article.  The least density
on the path from ``body`` to it is the threshold that further parts, next to
that path, must reach, unless they hold running text or their tag says what
they are (a paragraph, a list, a section).  Parts that are mostly links stay
out, save headings.  Elements that by their name or role are not part of an
article (menus, notices, forms, comments and the like) are left out before.  A
class or id alone does not outweigh the content: an element that contains
``main`` or ``article`` stays, and on a page without those, one that contains
most of the text outside links.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linetally.sources.tables import read_table

#: Elements that can be in ``head``; any other one ends it.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks whose tag says that they hold text of the page.
TELLING = BLOCKS - frozenset("address div fieldset hr".split())
PARAGRAPHS = frozenset("blockquote dd dt figcaption li p pre td".split())
#: Characters outside links from which text counts as running text.
RUNNING = 80
#: Elements that never hold article text.
OUTSIDE = frozenset(
    "aside audio button canvas datalist dialog footer head iframe input label menu nav noscript object "
    "option script select style svg template textarea title video".split()
)
OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Classes and ids that say the same.  A longer name must consist of such words
#: only: "nav-menu" is one, "has-sidebar" is not.
_OUTSIDE_WORD = (
    r"(ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|gdpr|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|"
    r"respond|share|sharing|sidebar|social|sponsor(ed)?|subscribe|toolbar|widget)"
)
OUTSIDE_NAMES = re.compile(rf"(?<!\S){_OUTSIDE_WORD}([_-]+{_OUTSIDE_WORD})*[_-]*\d*(?!\S)", re.IGNORECASE)
#: Elements that an opening tag ends, unless one of the second set lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_CELLS = frozenset({"td", "th", "br"})


class Element:
    __slots__ = ("tag", "parent", "parts", "outside", "named", "chars", "tags", "link_chars", "link_tags",
                 "heading_chars", "running", "density", "density_sum")

    def __init__(self, tag: str, parent: Element | None, outside: bool = False, named: bool = False):
        self.tag, self.parent, self.parts, self.outside, self.named = tag, parent, [], outside, named
        self.density = self.density_sum = 0.0


class _Tree(HTMLParser):
    """Builds the element tree, with the end tags that HTML lets one omit.

    For every tag it knows how deep its open elements lie, so that a tag costs the
    same in whatever depth it stands."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("body", None)
        self.open = [self.root]
        self.depths = defaultdict(list)
        self.kept = 1

    def handle_starttag(self, tag, attrs):
        if self.depths["head"] and not self.depths["template"] and tag not in HEAD_PARTS:
            self._close(self.depths["head"][0])
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end({"p"}, {"td", "th", "li", "table", "button", "object"})
        if tag in CLOSES:
            self._end(*CLOSES[tag])
        found = dict(attrs)
        names = f"{found.get('class') or ''} {found.get('id') or ''}"
        marks_article = tag in ("article", "main")
        outside = (
            tag in OUTSIDE
            or (found.get("role") or "").lower() in OUTSIDE_ROLES
            or "hidden" in found
            or (found.get("aria-hidden") or "").lower() == "true"
            or "display:none" in (found.get("style") or "").replace(" ", "").lower()
            or (tag == "header" and not self.depths["article"] and not self.depths["main"])
        )
        named = tag == "form" or (names != " " and OUTSIDE_NAMES.search(names) is not None and not marks_article)
        if marks_article and not outside:
            self._keep_around()
        element = Element(tag, self.open[-1], outside, named)
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(element)

    def handle_endtag(self, tag):
        self._end({tag}, {"article", "main", "table"} - {tag})

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        self.open[-1].parts.append(data)

    def _keep_around(self):
        """No name drops an element that is open now."""
        for element in self.open[self.kept :]:
            element.named = False
        self.kept = len(self.open)

    def _end(self, tags, barriers):
        """Close up to the nearest open element of ``tags``, if no barrier is nearer."""
        nearest = max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)
        if nearest and all(not self.depths[tag] or self.depths[tag][-1] < nearest for tag in barriers):
            while len(tags) > 1 and nearest > 1 and self.open[nearest - 1].tag in tags:
                nearest -= 1
            self._close(nearest)

    def _close(self, depth):
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()
        self.kept = min(self.kept, depth)


def _elements(root: Element) -> list[Element]:
    """Every element that may hold article text, parents first."""
    found, i = [root], 0
    while i < len(found):
        found[i].parts = [p for p in found[i].parts if isinstance(p, str) or not p.outside]
        found += [p for p in found[i].parts if not isinstance(p, str)]
        i += 1
    return found


def _without_named(elements: list[Element]) -> list[Element]:
    """The elements without those that a class or id puts outside the article.

    Where no ``article`` or ``main`` has text, an element with most of the
    page's text outside links stays.  Where one has, a long advertisement next
    to a short article still goes."""
    if not any(e.named for e in elements):
        return elements
    _count(elements)
    marked = any(e.tag in ("article", "main") and e.chars > e.link_chars for e in elements)
    most = (elements[0].chars - elements[0].link_chars) / 2
    for e in elements:
        e.outside = e.named and (marked or e.chars - e.link_chars <= most)
    return _elements(elements[0])


def _count(elements: list[Element]) -> None:
    for e in reversed(elements):
        inner = [p for p in e.parts if not isinstance(p, str)]
        own = sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        e.chars = own + sum(p.chars for p in inner)
        e.tags = len(inner) + sum(p.tags for p in inner)
        e.link_chars = e.chars if e.tag == "a" else sum(p.link_chars for p in inner)
        e.link_tags = sum(p.link_tags + (p.tag == "a") for p in inner)
        e.heading_chars = e.chars if e.tag in HEADINGS else sum(p.heading_chars for p in inner)
        if e.tag in PARAGRAPHS:
            e.running = e.chars - e.link_chars
        else:
            e.running = sum(p.running for p in inner) + (own if own >= RUNNING and e.tag != "a" else 0)


def _measure(elements: list[Element]) -> None:
    _count(elements)
    body = elements[0]
    link_share = body.link_chars / max(body.chars, 1)
    for e in elements:
        if e.chars:
            tags, linked = max(e.tags, 1), max(e.link_chars, 1)
            base = math.log(e.chars / max(e.chars - e.link_chars, 1) * e.link_chars + link_share * e.chars + math.e)
            weight = math.log(max(e.chars / linked * tags / max(e.link_tags, 1), 1.0)) / max(math.log(base + 1), 1e-9)
            e.density = e.chars / tags * weight
    for e in elements:
        e.density_sum = sum(p.density for p in e.parts if not isinstance(p, str))
        e.density_sum += sum(len(p.strip()) for p in e.parts if isinstance(p, str))


def _article(elements: list[Element]) -> list[Element | str | None]:
    """The parts of the page that make up the article, in page order; None is
    the edge of a block around it.

    An ``article`` around the densest element is taken whole.  From there to
    ``body``, each element adds those of its other parts that belong."""
    path = [max(elements, key=lambda e: e.density_sum)]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    start = max((i for i, e in enumerate(path) if e.tag == "article"), default=0)
    if path[start] is elements[0]:
        return elements[0].parts
    before, after = [], []
    for inner, around in zip(path[start:], path[start + 1 :]):
        place = around.parts.index(inner)
        edge = [None] * (around.tag in BLOCKS)
        before.append(edge + _belonging(around.parts[:place], threshold))
        after += _belonging(around.parts[place + 1 :], threshold) + edge
    return [*chain.from_iterable(reversed(before)), path[start], *after]


def _belonging(parts: list[Element | str], threshold: float) -> list[Element | str]:
    """Those of the parts next to the article that belong to it.  Bare text is
    judged together with the links and marked words in it."""
    kept = []
    for block, run in groupby(parts, lambda p: not isinstance(p, str) and p.tag in BLOCKS):
        run = list(run)
        inner = [p for p in run if not isinstance(p, str)]
        bare = [p for p in run if isinstance(p, str)]
        chars = sum(len(p.strip()) for p in bare) + sum(p.chars for p in inner)
        if not block and any(c.isalnum() for p in bare for c in p) and 2 * sum(p.link_chars for p in inner) < chars:
            kept += run
        else:
            kept += [p for p in inner if _belongs(p, threshold)]
    return kept


def _belongs(e: Element, threshold: float) -> bool:
    if 2 * e.link_chars >= e.chars:
        return e.tag in HEADINGS
    return (
        e.tag in TELLING
        or e.density >= threshold
        or e.running >= RUNNING
        or 2 * e.heading_chars >= e.chars
    )


def _mostly_links(e: Element) -> bool:
    return e.tag in ("ul", "ol", "div", "section", "table") and e.link_tags > 1 and 5 * e.link_chars > 4 * e.chars


def main_text(html: str) -> str:
    """The article of a page: one line per block, white space made one space."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    elements = _without_named(_elements(tree.root))
    _measure(elements)
    lines, line = [], []
    todo = list(reversed(_article(elements)))
    while todo:
        part = todo.pop()
        if part is None:
            lines.append("".join(line))
            line = []
        elif isinstance(part, str):
            line.append(part)
        elif not _mostly_links(part):
            block = part.tag in BLOCKS
            if block:
                lines.append("".join(line))
                line = []
            elif part.tag in _CELLS:
                line.append(" ")
            todo += [None] * block + part.parts[::-1]
    lines.append("".join(line))
    return "\n".join(filter(None, (" ".join(x.split()) for x in lines)))


def _extracted(batches: Iterator[pa.RecordBatch], html: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(x.as_py() or "") for x in batch.column(html)], pa.string())
        yield pa.RecordBatch.from_arrays([texts if n == "text" else batch.column(n) for n in names], names=names)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of each whole page, in place of a
    column of that name.  A null page, or one without article text, gives ''."""
    pages = pages.drop("text")
    schema = StructType([*pages.schema.fields, StructField("text", StringType())])
    return pages.mapInArrow(partial(_extracted, html=html_column, names=schema.names), schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
