"""Main text of web pages by wrapper induction.

Pages of one host share a layout. Their element trees are aligned with one
reference page of the host by simple tree matching; elements whose text is the same
on most pages form the host's template, and what varies is content. Elements that
say what they are (navigation, adverts, comments and the like) are not content, so
that a host with a single page is handled too. Names can mislead, as in a page that
lies in one form or in a "sidebar-left" container: a named element is read if it holds the
main article, or if the page has no text outside such elements. Inside an article the template
covers labels and lists of links only, so that a passage which several articles repeat is kept.

Pages are read in one pass by the rules that browsers follow for tags and attributes. Subtrees
of the same shape match as a whole, so only what differs between two pages is searched.
"""

from __future__ import annotations

import html as references
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.staging import read_table, stage

#: References of all hosts up to this size are sent to every executor.
BROADCAST_BYTES = 32 << 20
#: An element is template if its text is the same on this share of at least LEAST_PAGES pages.
CONSTANT_SHARE, LEAST_PAGES = 0.5, 2
#: Neighbouring elements that are matched at a time where their shapes differ.
WINDOW = 64
#: Text of more words than this reads as running text, in whatever element it is.
LABEL_WORDS = 10

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)(>?)")
#: An attribute: a name, and a value in quotes or up to the next white space or end of the tag.
_ATTRIBUTE = re.compile(r"""[\s/]*+(?:(=?[^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|[^\s>]*+))?+)""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template svg".split())
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I) for tag in RAW}
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup td th time tt u var wbr".split())
#: Elements that end an open element of the given kinds, unless one of the BARRIERS lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "option": ("option",), "p": ("p",)} | {
    tag: ("p",) for tag in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}
BARRIERS = frozenset("ul ol table dl div article section".split())
#: Elements that are never part of an article, and words in class, id or role that hint at it.
ASIDE = frozenset("aside button dialog footer head menu nav select".split()) | RAW
ASIDE_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|responses|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
ARTICLE = frozenset(("article", "main"))
#: Elements of running text.
PROSE = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 p pre table".split())


class Element:
    """An element that is not inline: its child elements and text runs in order.

    place counts elements in page order. shape stands for the tags of the element and all below it,
    size for their number, and text for all text
    below, 0 if there is none. fixed says whether the element may be template; it is None where an article lies in it.
    """

    __slots__ = ("tag", "parts", "children", "aside", "hinted", "place", "within", "prose", "shape", "size", "text", "fixed")

    def __init__(self, tag: str, marks: str, parent: Element | None, place: int):
        self.tag, self.place = tag, place
        self.parts: list[str | Element] = []
        self.children: list[Element] = []
        self.within = parent is not None and (parent.within or parent.tag in ARTICLE)
        self.prose = tag in PROSE or parent is not None and parent.prose
        # A header outside articles and sections is that of the site.
        self.aside = tag in ASIDE or tag == "header" and not self.within and parent.tag != "section"
        self.hinted = tag == "form" or tag != "main" and bool(marks and ASIDE_MARKS.search(marks))


def read_tag(html: str, at: int) -> tuple[int, str]:
    """From behind a tag's name: where the tag ends, and the values of its class, id and role."""
    marks = []
    while at < len(html) and html[at] != ">":
        match = _ATTRIBUTE.match(html, at)
        at = match.end()
        if match[2] and match[1].lower() in ("class", "id", "role"):
            marks.append(match[2].strip("\"'"))
    return at + 1, " ".join(marks)


def parse(html: str) -> list[Element]:
    """The elements of a page in page order, the page itself first.

    Missing and stray end tags are accepted, and a tag that never ends hides the rest, as in a browser.
    """
    elements = [Element("html", "", None, 0)]
    stack, open_tags, at = elements[:], Counter(), 0

    def close(depth: int) -> None:
        open_tags.subtract([e.tag for e in stack[depth:]])
        del stack[depth:]

    while at < len(html):
        if html[at] != "<":
            end = html.find("<", at)
            end = len(html) if end < 0 else end
            stack[-1].parts.append(references.unescape(html[at:end]))
            at = end
            continue
        match = _TAG.match(html, at)
        if match is None:
            if html.startswith(("<!", "<?", "</"), at):
                mark = "-->" if html.startswith("<!--", at) else ">"
                end = html.find(mark, at + 2)
                at = len(html) if end < 0 else end + len(mark)
            else:
                stack[-1].parts.append("<")
                at += 1
            continue
        closing, tag, ended = match.groups()
        tag = tag.lower()
        at, marks = (match.end(), "") if ended else read_tag(html, match.end())
        if tag in RAW and not closing:
            if html[at - 2] != "/" or tag != "svg":
                end = _RAW_END[tag].search(html, at)
                at = end.end() if end else len(html)
        elif tag in ("br", "td", "th", "wbr"):
            stack[-1].parts.append(" ")
        elif tag in VOID or tag in INLINE and not (marks and ASIDE_MARKS.search(marks)) and not (closing and open_tags[tag]) or tag in ("html", "body"):
            continue
        elif closing:
            if open_tags[tag] > 0:
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag))
        else:
            if any(open_tags[t] > 0 for t in ENDS.get(tag, ())):
                depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag in ENDS[tag] or stack[d].tag in BARRIERS), 0)
                if depth and stack[depth].tag in ENDS[tag]:
                    close(depth)
            element = Element(tag, marks, stack[-1], len(elements))
            stack[-1].parts.append(element)
            stack[-1].children.append(element)
            stack.append(element)
            elements.append(element)
            open_tags[tag] += 1
    for element in reversed(elements):
        _describe(element)
    return elements


def _describe(element: Element) -> None:
    """Join the text between an element's children, and sum up what is below it; its children come first."""
    parts: list[str | Element] = []
    texts: list[str] = []
    for part in [*element.parts, None]:
        if isinstance(part, str):
            texts.append(part)
            continue
        if joined := " ".join("".join(texts).split()):
            parts.append(joined)
        texts = []
        if part is not None:
            parts.append(part)
    element.parts = parts
    said = [hash(p) if isinstance(p, str) else p.text for p in parts if isinstance(p, str) or p.text]
    element.text = said[0] if len(said) == 1 else hash(tuple(said)) if said else 0
    element.shape = hash((element.tag, *(c.shape for c in element.children)))
    element.size = 1 + sum(c.size for c in element.children)
    element.prose |= any(c.prose for c in element.children) or any(isinstance(p, str) and p.count(" ") >= LABEL_WORDS for p in parts)
    holds_article = element.tag in ARTICLE or any(not c.within and c.fixed is None for c in element.children)
    element.fixed = None if holds_article and not element.within else not (element.within and element.prose)


def _ends(one: list[Element], other: list[Element]) -> tuple[int, int]:
    """How many elements of equal shape two lists have in common at their start, and after that at their end."""
    most = min(len(one), len(other))
    start = next((i for i in range(most) if one[i].shape != other[i].shape), most)
    end = next((i for i in range(most - start) if one[-1 - i].shape != other[-1 - i].shape), most - start)
    return start, end


class Matcher:
    """Simple tree matching of two pages: the largest matching that keeps order and parents; elements match if their tags do.

    How much of two subtrees matches depends on their shapes alone, and is worked out once for each pair of shapes.
    """

    def __init__(self) -> None:
        self.known: dict[tuple[int, int], int] = {}

    def common(self, a: Element, b: Element) -> int:
        """The number of elements that match if a is matched with b."""
        above = 0
        while a.shape != b.shape:
            if a.tag != b.tag:
                return above
            if (a.shape, b.shape) in self.known:
                return above + self.known[a.shape, b.shape]
            start, end = _ends(a.children, b.children)
            one, other = a.children[start:len(a.children) - end], b.children[start:len(b.children) - end]
            equal = 1 + sum(c.size for c in a.children[:start]) + sum(c.size for c in a.children[len(a.children) - end:])
            if len(one) != 1 or len(other) != 1:
                found = self.known[a.shape, b.shape] = equal + sum(self.common(x, y) for x, y in self.chosen(one, other))
                return above + found
            above, a, b = above + equal, one[0], other[0]
        return above + a.size

    def chosen(self, one: list[Element], other: list[Element]) -> Iterator[tuple[Element, Element]]:
        """The pairs of a best matching of two lists of siblings, found within windows that move on behind the last pair."""
        i = j = 0
        while i < len(one) and j < len(other):
            start, _ = _ends(one[i:i + WINDOW], other[j:j + WINDOW])
            if start:
                yield from zip(one[i:i + start], other[j:j + start])
                i, j = i + start, j + start
                continue
            left, right = one[i:i + WINDOW], other[j:j + WINDOW]
            pairs = self._best(left, right)
            yield from ((left[x], right[y]) for x, y in pairs)
            i, j = (i + pairs[-1][0] + 1, j + pairs[-1][1] + 1) if pairs else (i + len(left), j + len(right))

    def _best(self, one: list[Element], other: list[Element]) -> list[tuple[int, int]]:
        if len(one) == len(other) == 1:
            return [(0, 0)] if one[0].tag == other[0].tag else []
        gain = [[self.common(a, b) if a.tag == b.tag else 0 for b in other] for a in one]
        best = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
        for i in range(len(one)):
            for j in range(len(other)):
                best[i + 1][j + 1] = max(best[i + 1][j], best[i][j + 1], best[i][j] + gain[i][j])
        pairs, i, j = [], len(one), len(other)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((i, j))
        return pairs[::-1]


def matching(one: Element, other: Element) -> Iterator[tuple[Element, Element]]:
    """All matched pairs below two pages."""
    # Only Python frames are nested, at most one for each level of elements.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1 << 20))
    matcher, waiting = Matcher(), [(one, other)]
    while waiting:
        a, b = waiting.pop()
        start, end = _ends(a.children, b.children)
        left, right = len(a.children) - end, len(b.children) - end
        pairs = [*zip(a.children[:start], b.children[:start]), *matcher.chosen(a.children[start:left], b.children[start:right]),
                 *zip(a.children[left:], b.children[right:])]
        yield from pairs
        waiting.extend(pairs)


def settle_hints(elements: list[Element], template: set[int]) -> None:
    """Make asides of forms and marked elements, unless they hold the main article or all text of the page.

    The main article is a main element or an article with a first-level heading; teasers have lower ones.
    If all text lies in such elements, the one with most of it is read, and judged inside in the same way.
    """
    sizes, headed, main = [0] * len(elements), set(), set()
    for element in reversed(elements):
        if element.aside or element.place in template:
            continue
        sizes[element.place] = sum(len(p) if isinstance(p, str) else sizes[p.place] for p in element.parts)
        if element.tag == "h1" or any(c.place in headed for c in element.children):
            headed.add(element.place)
        if element.tag == "main" or element.tag == "article" and element.place in headed or any(c.place in main for c in element.children):
            main.add(element.place)
    scope = elements[0]
    while True:
        marked, free, waiting = [], False, [scope]
        while waiting:
            element = waiting.pop()
            free = free or any(isinstance(p, str) for p in element.parts)
            for child in element.children:
                if child.hinted and child.place not in main:
                    marked.append(child)
                elif not child.aside and child.place not in template:
                    waiting.append(child)
        largest = max(marked, key=lambda e: sizes[e.place], default=None)
        for element in marked:
            element.aside = free or element is not largest or not sizes[element.place]
        if largest is None or largest.aside:
            return
        scope = largest


def main_text(elements: list[Element], template: set[int]) -> str:
    """Text blocks outside the template (places of elements) and asides, one to a line.

    If the page marks an article, only that is read.
    """
    settle_hints(elements, template)
    regions: list[Element] = []
    waiting: list[Element | str] = [elements[0]]
    while waiting:
        element = waiting.pop()
        if element.tag in ARTICLE and not element.aside:
            regions.append(element)
        elif not element.aside:
            waiting.extend(reversed(element.children))
    blocks: list[str] = []
    waiting = (regions or elements[:1])[::-1]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            blocks.append(part)
        elif not part.aside and part.place not in template:
            waiting.extend(reversed(part.parts))
    return "\n".join(blocks)


class _References:
    """Parsed reference pages by host; the last few hundred are kept."""

    def __init__(self) -> None:
        self.known: dict[str, Element] = {}

    def get(self, host: str, html: str) -> Element:
        if host not in self.known:
            if len(self.known) > 300:
                self.known.clear()
            self.known[host] = parse(html)[0]
        return self.known[host]


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, place, pages, same): how many pages have the reference's element, and how many its text."""
    known = _References()
    for batch in batches:
        counts: dict[tuple[str, int], list[int]] = {}
        for host, html, reference in zip(*(batch.column(c) for c in ("host", "html", "reference"))):
            host = host.as_py()
            root, page = known.get(host, reference.as_py()), parse(html.as_py() or "")[0]
            if page.text == root.text:
                continue
            for a, b in matching(root, page):
                count = counts.setdefault((host, a.place), [0, 0])
                count[0] += 1
                count[1] += a.text != 0 and a.text == b.text
        if counts:
            yield pa.RecordBatch.from_pydict({"host": [k[0] for k in counts], "place": [k[1] for k in counts],
                                              "pages": [v[0] for v in counts.values()], "same": [v[1] for v in counts.values()]})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _References()
    for batch in batches:
        texts = []
        for host, html, reference, constant in zip(*(batch.column(c) for c in ("host", "html", "reference", "constant"))):
            page = parse(html.as_py() or "")
            template: set[int] = set()
            if constant.is_valid and len(constant):
                places = set(constant.as_py())
                template = {b.place for a, b in matching(known.get(host.as_py(), reference.as_py()), page[0]) if a.place in places and b.fixed}
            texts.append(main_text(page, template))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, reference, constant) for each host: a reference page and the places of its template elements."""
    hosted = pages.select(_host().alias("host"), "page_id", "html").where("html is not null")
    chosen = stage(hosted.groupBy("host").agg(F.min_by("html", F.xxhash64("page_id", "html")).alias("reference")), "references")
    votes = (hosted.join(_small(chosen), "host").select("host", "html", "reference")
             .mapInArrow(_votes, "host string, place long, pages long, same long")
             .groupBy("host", "place").agg(F.sum("pages").alias("pages"), F.sum("same").alias("same")))
    constant = (votes.where((F.col("pages") >= LEAST_PAGES) & (F.col("same") >= CONSTANT_SHARE * F.col("pages")))
                .groupBy("host").agg(F.collect_list("place").alias("constant")))
    return stage(chosen.join(constant, "host", "left"), "wrappers")


def _host():
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def _small(table: DataFrame) -> DataFrame:
    """The table of references, marked for broadcast if it is small enough."""
    size = table.agg(F.sum(F.octet_length("reference"))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every (page_id, url, html) row.

    A null or empty html gives an empty text; pages without a host form one group.
    Rows may repeat.
    """
    joined = pages.select("page_id", "url", "html", _host().alias("host")).join(_small(learn_wrappers(pages)), "host", "left")
    return joined.select("page_id", "url", "host", "html", "reference", "constant").mapInArrow(_texts, "page_id long, url string, text string")


def run_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
