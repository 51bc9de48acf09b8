"""Main text of web pages by consensus of each host's pages.

Pages of one host share a template, so the element that holds the article has the same path
on most of them.  Every page first names its best container, by the amount of running text
outside links and furniture, as a generalised path of tags and classes; where title, lead or
other running text stands around that container, the one that holds them all.  Votes are summed per
host and path, and every page is then extracted from the container with its host's winning
path.  A page without such an element, or without a host, falls back on its own best one.

Pages are read in one pass over their tags, so that unclosed and cut-off markup does no harm.
What is furniture is decided afterwards, as an element may well be called after a sidebar and
hold the whole article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.hosts import with_host_columns
from tablelab.session import stored

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*(?:>|\Z)"
                  r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_VARIABLE = re.compile(r"\d+")
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements without any article text.
NO_TEXT = set("button select input dialog menu object audio video canvas head".split()) | RAW
#: Elements that hold article text only if they are the frame of the whole page.
FURNITURE = {"nav", "header", "footer", "aside", "form"}
#: Those that often do, as some pages lie in a form or never end their menu.
UNSURE = {"nav", "form"}
#: Words in class, id or role that mark such parts in plain elements.
_WORDS = (r"(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|breadcrumbs?|header|footer|masthead|side-?bar|widget"
          r"|cookies?|consent|popup|modal|overlay|newsletter|subscribe|signup|login|pagination|pager|toolbar"
          r"|complementary|contentinfo)(?=$|[\s_-])")
FURNITURE_NAMES = re.compile(rf"(?:^|\s){_WORDS}", re.IGNORECASE)
#: The same words at the end of a name, as in site-header, may belong to the frame of a page.
FRAME_NAMES = re.compile(rf"[_-]{_WORDS}", re.IGNORECASE)
#: Names that say what else is on the page, not what the element holds.
_ABOUT_PAGE = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)-\S+", re.IGNORECASE)
#: Names of reader comments.
COMMENT_NAMES = re.compile(r"(?:^|\s)(?:comments?(?!-(?:open|closed))|commentlist|replies|disqus)(?=$|[\s_-])", re.IGNORECASE)
#: Names that decide on paragraphs and within a line of text, too.
_SMALL_PARTS = re.compile(r"(?:^|\s)(?:ads?|advert|advertisement|comments?)(?=$|\s)", re.IGNORECASE)
#: Words that mark furniture as a whole name; within a longer one, as in related-work, they may also name a topic.
_TOPICS = (r"(?:nav|navbar|navigation|menu|aside|respond|notice|notification|alert|subscription|share|sharing|social"
           r"|related|recommended|search)")
FURNITURE_TOPICS = re.compile(rf"(?:^|\s){_TOPICS}(?=$|\s)", re.IGNORECASE)
TOPICS = re.compile(rf"(?:^|[\s_-])(?:{_TOPICS}|nav\w*)(?=$|[\s_-])", re.IGNORECASE)
#: Names of an article's own header.
TITLE_NAMES = re.compile(r"(?:^|\s)(?:entry|post|article|story|page|content)[_-]header(?=$|\s)", re.IGNORECASE)
#: Elements that can hold an article.
CONTAINERS = {"article", "main", "section", "div", "td", "body", "center"}
#: Elements within which containers have paths of their own; deeper ones belong to the last of these.
DEEPEST = 200
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that are text whatever their names, which are often made from the words of a heading.
NAMED_FREELY = {"body", "html", "article", "main", "p"} | HEADINGS | INLINE
#: Characters outside links from which a block is running text wherever it stands.
RUNNING = 80
#: Elements that an opening one of the same kind closes.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


#: How sure it is that an element is furniture: if links make up half of it, unless it frames the page, always.
TEXT, DOUBTFUL, FRAME, SURE, ALWAYS = range(5)


class Element:
    """An element of a page with what it holds, its furniture included until that has been removed.

    ``loose`` is text outside links that no inner block holds, ``running`` that of long blocks,
    ``lead`` that of short paragraphs and headings outside inner containers, ``title`` that of h1.
    """

    __slots__ = ("tag", "path", "parent", "level", "block", "kind", "article", "linked", "titled", "start", "end",
                 "own_text", "own_links", "loose", "gone", "text", "links", "running", "given", "lead", "title")

    def __init__(self, tag: str, path: str, parent: Element | None, start: int):
        self.tag, self.path, self.parent, self.start, self.end = tag, path, parent, start, start
        self.level = 0 if parent is None else parent.level + 1
        self.block = self if parent is None or tag not in INLINE else parent.block
        self.kind = TEXT
        self.article = parent is not None and (parent.article or parent.tag in ("article", "main"))
        self.linked = tag == "a" or parent is not None and parent.linked
        self.own_text = self.own_links = self.loose = 0
        self.gone = self.titled = False


class Span(NamedTuple):
    """A closed container: its pieces of text, its score, and what it adds to the container around it."""

    path: str
    parent: str
    start: int
    end: int
    score: float
    text: int
    running: int
    given: int
    lead: int
    title: int


@dataclass
class Page:
    """Text pieces of a page in order with the elements that hold them, and its containers."""

    pieces: list[tuple[str, Element]]
    spans: list[Span]

    def text(self, spans: list[tuple[int, int]]) -> str:
        blocks = ("".join(text for text, e in self.pieces[a:b] if not e.gone) for a, b in spans)
        return " ".join(" ".join(block.split()) for block in blocks).strip()


def _step(tag: str, attributes: str) -> str:
    """Tag and classes of one element, without what varies between pages."""
    if not attributes or not (found := _CLASS.search(attributes)):
        return tag
    names = sorted({n for c in (found[1] or found[2] or found[3] or "").lower().split() if (n := _VARIABLE.sub("", c))})
    return ".".join([tag, *names])


def _judge(e: Element, attributes: str) -> int:
    """How sure the names of an element mark it as furniture.

    Ids of sections and within an article are often made from headings, so they never decide alone,
    except those of reader comments.
    """
    if not attributes or e.tag in ("body", "html", "main") or not (found := _NAMES.findall(attributes)):
        return TEXT
    ids = " ".join(a or b or c for name, a, b, c in found if name.lower() == "id")
    names = _ABOUT_PAGE.sub("", " ".join(a or b or c for name, a, b, c in found if name.lower() != "id"))
    if e.tag in NAMED_FREELY:
        return ALWAYS if _SMALL_PARTS.search(names) else TEXT
    if COMMENT_NAMES.search(f"{names} {ids}"):
        return ALWAYS
    by_heading = e.article or e.tag == "section" or "section" in names.split()
    decisive = names if by_heading else f"{names} {ids}"
    e.titled = bool(TITLE_NAMES.search(names))
    if FURNITURE_NAMES.search(decisive) or FURNITURE_TOPICS.search(decisive):
        return SURE
    if FRAME_NAMES.search(decisive):
        return FRAME
    return DOUBTFUL if TOPICS.search(f"{names} {ids}") or by_heading and FURNITURE_NAMES.search(ids) else TEXT


def _parse(html: str, by_name: bool) -> tuple[list[tuple[str, Element]], list[Element]]:
    """Text pieces with their elements, and all elements in the order in which they open."""
    root = Element("", "", None, 0)
    pieces, elements, stack = [], [root], [root]
    opened: dict[str, int] = defaultdict(int)
    at, size = 0, len(html)

    def close(upto: int) -> None:
        while len(stack) > upto:
            e = stack.pop()
            e.end = len(pieces)
            opened[e.tag] -= 1

    def say(text: str) -> None:
        if not text:
            return
        top = stack[-1]
        text = unescape(text) if "&" in text else text
        pieces.append((text, top))
        if n := len(text.strip()):
            top.own_text += n
            if top.linked:
                top.own_links += n
            else:
                top.block.loose += n

    while at < size:
        found = _TAG.search(html, at)
        if not found:
            say(html[at:])
            break
        say(html[at:found.start()])
        at = found.end()
        if not (tag := found[2]):
            continue
        tag = tag.lower()
        if tag not in INLINE:
            pieces.append((" ", root))
        if found[1]:
            for k in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[k].tag == tag:
                    close(k)
                    break
                if stack[k].tag in CONTAINERS and tag not in CONTAINERS and tag not in FURNITURE:
                    break
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else size
        elif tag not in VOID and not found[3].rstrip().endswith("/"):
            if same := _SIBLINGS.get(tag):
                if stack[-1].block.tag in same:
                    close(stack[-1].block.level)
                while stack[-1].tag in same:
                    close(len(stack) - 1)
            top = stack[-1]
            path = f"{top.path}/{_step(tag, found[3])}" if tag in CONTAINERS and len(stack) < DEEPEST else top.path
            e = Element(tag, path, top, len(pieces))
            named = _judge(e, found[3]) if by_name else TEXT
            e.kind = ALWAYS if tag in NO_TEXT else max(named, FRAME if tag in UNSURE else SURE if tag in FURNITURE else TEXT)
            stack.append(e)
            elements.append(e)
            opened[tag] += 1
    close(0)
    return pieces, elements


def _measure(elements: list[Element]) -> None:
    """Sum up what every element holds, without what is gone."""
    for e in elements:
        e.gone = e.gone or e.parent is not None and e.parent.gone
        e.text, e.links, e.title, e.running, e.lead = e.own_text, e.own_links, 0, 0, 0
        if e.tag == "h1":
            e.title = e.loose
        elif e.tag not in INLINE and e.loose >= RUNNING:
            e.running = e.loose
        elif e.tag == "p" or e.tag in HEADINGS:
            e.lead = e.loose
    for e in reversed(elements):
        # Teasers and lists of links give no running text.
        e.given = 0 if e.tag in CONTAINERS and 4 * e.links >= e.text else e.running
        if e.parent is not None and not e.gone:
            top = e.parent
            top.text += e.text
            top.links += e.links
            top.running += e.given
            top.title += e.title
            if e.tag not in CONTAINERS:
                top.lead += e.lead


def _remove_furniture(elements: list[Element]) -> None:
    """Mark as gone what is furniture, once all of the page is known.

    An element that holds the page's largest article is its frame and stays, whatever its names.  So does a
    form, a menu or the bearer of a frame's name that holds most of the running text that is left.
    """
    _measure(elements)
    if not any(e.kind for e in elements):
        return
    for e in elements:
        e.gone = e.kind == ALWAYS or e.parent is not None and e.parent.gone
    articles = [e for e in elements if e.tag in ("article", "main") and not e.gone]
    frame = set()
    if articles:
        e = max(articles, key=lambda a: a.text - 2 * a.links)
        while e is not None:
            frame.add(e)
            e = e.parent

    def remove(e: Element) -> None:
        e.gone = True
        if e.titled or e.tag == "header" and e.article:
            heads.add(e)

    heads: set[Element] = set()
    for e in elements:
        if e not in frame and (e.kind == SURE or e.kind == DOUBTFUL and 2 * e.links >= e.text):
            remove(e)
    _keep_headings(heads, elements)
    _measure(elements)
    most = elements[0].running or elements[0].text - elements[0].links
    heads.clear()
    for e in elements:
        if e.kind == FRAME and e not in frame and 2 * (e.running if elements[0].running else e.text - e.links) <= most:
            remove(e)
    _keep_headings(heads, elements)
    _measure(elements)


def _keep_headings(heads: set[Element], elements: list[Element]) -> None:
    """Move the headings of an article's header out of it."""
    if heads:
        for e in elements:
            if e.tag in HEADINGS and e.kind == TEXT:
                top = e.parent
                while top is not None and top not in heads and not top.kind:
                    top = top.parent
                if top in heads:
                    e.parent, e.gone = top.parent, False


def read_page(html: str, by_name: bool = True) -> Page:
    """Text outside furniture, and all containers with their scores; names can be left out of account."""
    pieces, elements = _parse(html, by_name)
    _remove_furniture(elements)
    return Page(pieces, [Span(e.path, e.parent.path, e.start, e.end, e.text - 2.0 * e.links, e.text, e.running, e.given,
                              e.lead, e.title)
                         for e in elements[1:] if e.path != e.parent.path and not e.gone and e.text > e.links])


def best_container(page: Page) -> tuple[str, float] | None:
    """Path and score of the innermost container with nearly as much running text as any other, widened."""
    scores: dict[str, float] = defaultdict(float)
    for span in page.spans:
        scores[span.path] += span.score
    if not scores:
        return None
    most = max(scores.values())
    path = max((p for p, s in scores.items() if s >= 0.8 * most and s > 0), key=lambda p: (_rank(p), p.count("/"), p), default=None)
    if path and not _rank(path):
        path = _widened(page, path)
    return (path, scores[path]) if path else None


def _widened(page: Page, path: str) -> str:
    """The outermost container around ``path`` that adds mostly title, lead and other running text.

    An h1 outside counts only if there is none inside, as it otherwise names the site.
    """
    parents = {s.path: s.parent for s in page.spans}
    sums = {p: [0] * 5 for p in parents}
    for s in page.spans:
        sums[s.path] = [a + b for a, b in zip(sums[s.path], s[5:])]
    inner, best = path, path
    while (outer := parents[inner]) in sums and not _rank(inner):
        text, _, given, _, title = sums[inner]
        all_text, running, _, lead, titles = sums[outer]
        if added := all_text - text:
            if 2 * (running - given + lead + (0 if title else titles)) < added:
                break
            best = outer
        inner = outer
    return best


def _rank(path: str) -> int:
    """Semantic article elements win over plain ones."""
    last = path.rsplit("/", 1)[-1].split(".")[0]
    return {"article": 2, "main": 1}.get(last, 0)


def main_text(html: str | None, path: str | None = None) -> str:
    """Text of the containers at ``path``, or of the page's own best one where there is none.

    White space within a block becomes one space, and blocks are joined by one.  A page without
    any container with text gives the text outside furniture; where that is empty, the names of
    elements are left out of account.
    """
    for by_name in (True, False):
        page = read_page(html or "", by_name)
        own = best_container(page)
        for wanted in (path, own and own[0]):
            outer, end = [], -1
            for a, b in sorted((s.start, s.end) for s in page.spans if s.path == wanted):
                if b > end:
                    outer.append((a, b))
                    end = b
            if text := page.text(outer):
                return text
        if text := page.text([(0, len(page.pieces))]):
            return text
    return ""


def host(url: Column) -> Column:
    """Lower-case host name of a URL without port and user; null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its winning container ``path``: the one with the most votes, then the highest score.

    Votes are summed per task before the shuffle, so a host with most of the pages costs one
    row per task and path.
    """
    @F.pandas_udf("path string, score double")
    def vote(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_container(read_page(h or "")) or (None, None) for h in html], columns=["path", "score"])

    votes = (pages.select(host(F.col("url")).alias("host"), vote("html").alias("v"))
             .filter("host is not null and v.path is not null")
             .groupBy("host", "v.path").agg(F.count(F.lit(1)).alias("n"), F.sum("v.score").alias("score")))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("n", F.round("score", 3), "path")).alias("path"))


def extract_pages(pages: DataFrame, broadcast_bytes: int = 16 << 20) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    The winning paths are broadcast if they take up to ``broadcast_bytes``, so that pages needn't
    move; beyond that, pages meet them in a join that splits large hosts.
    Null and empty pages have the empty text.  Repeated rows stay; other columns are ignored.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(html, path)], dtype=object)

    winners = stored(host_paths(pages), "host-paths")
    read = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    return (with_host_columns(read, winners, ["page_id", "url"], broadcast_bytes)
            .select("page_id", "url", extract("html", F.col("path")).alias("text"))
            .withColumn("n_chars", F.length("text")))
