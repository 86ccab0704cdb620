"""Extract the main text of web pages by scoring their element trees.

Every paragraph earns points for its length and its commas, less for the share
of it that is link text, and passes them to its ancestors: all to its parent,
half to the next, less further up. The element with the most points is the
article's container. Siblings that read like prose belong to it, however short.
Classes and ids that name something beside the article drop an element, unless
it turns out to be a wrapper of the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, declarations and tags. Quoted attribute values may hold ">"; a tag cut off at the end counts, too.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)[^>]*>?""",
                    re.DOTALL)
# Elements whose content is text that a tag cannot interrupt.
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
PARAGRAPHS = {"p", "pre", "blockquote", "td", "li", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "div", "section",
              "article", "main", "body", "figcaption", ""}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Their own text counts for themselves; "" is the page.
CONTAINERS = {"div", "section", "article", "main", "body", ""}
# A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "main", "body", "blockquote", "td", "th"}
DROPPED = RAW_TEXT | {"head", "nav", "footer", "aside", "button", "select", "template", "svg", "canvas",
                      "object", "audio", "video", "dialog", "menu", "math", "datalist", "fieldset", "input"}
DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu",
                 "menubar", "alertdialog"}
# Words in an element's class or id that mark it as something beside the article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|disclaimer|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|overlay|pager|pagination|popup|promo\w*|"
    r"recommended|related|replies|respond|share|sharing|sidebar|signup|site-header|social|sponsor\w*|subscribe|"
    r"subscription|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
# Readers' texts and forms for them, which may be longer than the article.
READERS = re.compile(r"(?:comments?|disqus|replies|respond)$", re.IGNORECASE)
# Classes that describe the layout around an element, not the element.
LAYOUT = re.compile(r"(?:^|\s)(?:has|no|with|without)-[\w-]+", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""(?<![^\s=/"'>])([^\s=/"'>]++)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# What is nested deeper belongs to the element at this depth, as in browsers.
MAX_DEPTH = 512


class Element:
    """An element of a page: its tag, its parent, and its texts and elements in order."""

    __slots__ = ("tag", "parent", "depth", "content", "dropped", "marks", "points", "length", "link_length", "commas")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.depth = parent.depth + 1 if parent else 0
        self.marks: set[str] = set()
        self.content: list[str | Element] = []
        self.points = 0.0
        self.length = self.link_length = self.commas = 0


def _stands_beside(tag: str, attributes: str, parent: Element) -> bool:
    """Whether an element is no part of an article by its tag, role or visibility."""
    if tag in DROPPED:
        return True
    if tag == "header":
        inside = parent
        while inside and inside.tag not in ("article", "main"):
            inside = inside.parent
        if not inside:
            return True
    if not attributes.strip():
        return False
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if found.get("role", "").lower() in DROPPED_ROLES or found.get("aria-hidden", "").lower() == "true":
        return True
    return bool(HIDDEN.search(found.get("style", ""))
                or re.search(r"(?:^|\s)hidden(?:$|[\s=/])", ATTRIBUTE.sub(" ", attributes)))


def _marks(tag: str, attributes: str) -> set[str]:
    """What hints that an element stands beside the article: classes and ids, each up to the telling word."""
    marks = {"form"} if tag == "form" else set()
    if tag in ("html", "body", "article", "main") or not attributes.strip():
        return marks
    for match in ATTRIBUTE.finditer(attributes):
        if match[1].lower() in ("class", "id"):
            for name in LAYOUT.sub(" ", match[2] or match[3] or match[4] or "").split():
                at = 0
                while found := BESIDE.search(name, at):
                    at = max(found.end() - 1, at + 1)
                    marks.add(name[:found.end()].rstrip("-_").lower())
    return marks


def _drop_marked(root: Element, readers: bool) -> None:
    """Drop the elements with a mark, except where those with the same mark hold most of the page's prose.

    Such a mark belongs to a wrapper of the article. Only widgets and forms may
    lack a heading, an article or a main element then.
    """
    elements = _depth_first(root)
    marked = [e for e in elements if any(bool(READERS.search(m)) == readers for m in e.marks)]
    if not marked:
        return
    prose: dict[Element, int] = {}
    holders: set[Element] = set()
    for element in reversed(elements):
        own = 0 if element.tag == "a" else sum(len(c.strip()) for c in element.content if isinstance(c, str))
        prose[element] = prose.get(element, 0) + own
        if element.tag in ("h1", "main") or element.tag == "article" and not readers:
            holders.add(element)
        if element.parent:
            if element.tag != "a":
                prose[element.parent] = prose.get(element.parent, 0) + prose[element]
            if element in holders:
                holders.add(element.parent)
    held: dict[str, int] = {}
    for element in marked:
        above = set().union(*(e.marks for e in _ancestors(element.parent) if e.marks))
        for mark in element.marks - above:
            if element in holders or mark == "form" or mark.endswith("widget"):
                held[mark] = held.get(mark, 0) + prose[element]
    for element in marked:
        element.dropped = any(2 * held.get(m, 0) <= prose[root] for m in element.marks
                              if bool(READERS.search(m)) == readers)


def parse(html: str) -> Element:
    """Build the tree of a page, as forgiving of missing end tags as browsers are."""
    root = at = Element("", None)
    position = 0
    # Open elements that are nested too deeply for the tree.
    deeper = 0
    while position < len(html):
        match = MARKUP.search(html, position)
        end = match.start() if match else len(html)
        if end > position and not at.dropped:
            at.content.append(unescape(html[position:end]))
        if not match:
            break
        position = match.end()
        if not match[2]:
            continue
        closing, tag = match[1], match[2].lower()
        if closing and deeper:
            deeper -= 1
            if tag not in INLINE:
                at.content.append(" ")
            continue
        if closing:
            open_element = at
            while open_element.parent and open_element.tag != tag:
                open_element = open_element.parent
            if open_element.parent:
                at = open_element.parent
            continue
        if tag in ("html", "body") and any(e.tag == tag for e in _ancestors(at)):
            continue
        holder = _close_implied(at, tag)
        if holder is not at:
            at, deeper = holder, 0
        element = Element(tag, at, at.dropped or _stands_beside(tag, match[3], at))
        if not element.dropped:
            element.marks = _marks(tag, match[3])
            element.dropped = bool(element.marks) and at.depth >= MAX_DEPTH
        at.content.append(element)
        if tag in RAW_TEXT:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(html, position)
            position = close.end() if close else len(html)
        elif tag not in VOID and not match[3].endswith("/"):
            if at.depth < MAX_DEPTH or element.dropped > at.dropped:
                at = element
            else:
                deeper += 1
    return root


def _ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _close_implied(at: Element, tag: str) -> Element:
    """Where a start tag belongs after it has ended the elements that cannot hold it."""
    ends = CLOSES.get(tag, set()) if tag in CLOSES else {"p"} if tag not in INLINE and tag not in VOID else set()
    for element in _ancestors(at):
        if element.tag in ends:
            return element.parent or element
        if element.tag in SCOPES:
            break
    if tag not in INLINE and tag != "body" and at.tag == "head" and tag not in RAW_TEXT | VOID:
        return at.parent or at
    return at


def _depth_first(root: Element) -> list[Element]:
    """The elements that are not dropped, parents before their children."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if not element.dropped:
            found.append(element)
            waiting.extend(c for c in element.content if isinstance(c, Element))
    return found


def score(root: Element) -> list[Element]:
    """Give every element its points and return those that are not dropped, parents first."""
    elements = _depth_first(root)
    for element in reversed(elements):
        own = [c for c in element.content if isinstance(c, str)]
        inline = [c for c in element.content if isinstance(c, Element) and c.tag in INLINE]
        own_commas = sum(c.count(",") for c in own)
        element.length += sum(len(c.strip()) for c in own)
        element.commas += own_commas
        if element.tag == "a":
            element.link_length = element.length
        if element.tag in PARAGRAPHS:
            prose = sum(len(c.strip()) for c in own) + sum(c.length for c in inline)
            if prose:
                links = sum(c.link_length for c in inline) / prose
                commas = own_commas + sum(c.commas for c in inline)
                points = (1 + commas + min(prose / 100, 3)) * (1 - min(links, 1))
                share = 1.0
                above = element.parent if element.tag not in CONTAINERS else element
                while above:
                    above.points += points * share
                    share /= 2
                    above = above.parent
        if element.parent:
            element.parent.length += element.length
            element.parent.link_length += element.link_length
            element.parent.commas += element.commas
    return elements


def _texts(element: Element) -> Iterator[str]:
    """The texts of an element in page order, with spaces around blocks."""
    waiting: list[str | Element] = [element]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield part
        elif not part.dropped:
            if part.tag in INLINE:
                waiting.extend(reversed(part.content))
            else:
                waiting.extend((" ", *reversed(part.content), " "))


def _value(element: Element) -> float:
    return element.points * (1 - element.link_length / element.length) if element.length else 0.0


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if the page has none."""
    root = parse(html or "")
    _drop_marked(root, readers=True)
    _drop_marked(root, readers=False)
    elements = score(root)
    best = max(elements, key=_value)
    if not _value(best):
        return ""
    # An article or main element around the best container is the article, with its headings.
    best = next((e for tag in ("article", "main") for e in _ancestors(best) if e.tag == tag), best)
    chosen = [best]
    if best.parent and best.tag not in ("article", "main", "body"):
        chosen = [e for e in best.parent.content if isinstance(e, Element) and not e.dropped
                  and (e is best or _reads_like_prose(e))]
    return " ".join("".join(text for e in chosen for text in (" ", *_texts(e))).split())


def _reads_like_prose(element: Element) -> bool:
    """Whether an element beside the container belongs to it: it has text, and few links for its length."""
    if not element.length:
        return False
    links = element.link_length / element.length
    return links < 0.25 if element.length > 80 or element.tag in HEADINGS else not links


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns one row per page: ``page_id``, ``url``, ``text`` and ``n_chars``, the
    length of the text. Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments are left out. Character
    references are decoded, and any white space becomes one space. A null or
    empty page, or one without prose, has an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return (pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))
