"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas.  They pass to the
elements around it, fewer with each step up, and an element keeps only the
share of its points that its text outside links has.  The best element is the
article's container.  It is kept with those of its siblings that score well
too; menus, notices, adverts and other parts that say by tag, class or role
that they are no article text are left out everywhere.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.common import read, slices

#: Comments, declarations and tags.  A tag with an unclosed quote ends at the next ">".
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Elements whose content is raw text up to their own end tag, and never shown as text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object"}
#: Elements that are no article text by their tag.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "label", "datalist"}
#: Words in class, id or role of a container that mark a part beside the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal"
    r"|newsletter|subscri\w+|signup|login|sharing|sidebar|widgets?|menu|nav|navbar|breadcrumbs?|pagination|pager"
    r"|toolbar|masthead|footer|copyright|comments?|commentlist|disqus|replies|complementary|contentinfo)(?:[^a-z]|$)"
)
#: Words that an article's own sections may bear too: such a part is left out only if most of its text is links.
DOUBTFUL_NAMES = re.compile(
    r"(?:^|[^a-z])(?:alert|overlay|share|social|related|recommend\w*|trending|side|rail|navigation|search|header"
    r"|discussion|skip)(?:[^a-z]|$)"
)
#: Headings and paragraphs are never left out by name.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = HEADINGS | {"p", "pre", "blockquote", "figcaption"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr", "img", "input",
}
#: A start tag of the key ends an open element of the value, as pages may leave out those end tags.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an implied end does not reach across.
BOUNDS = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "blockquote"}
ARTICLE = {"article", "main"}


#: Steps up that points pass, halved with each.
POINT_STEPS = 30
#: Open elements that are looked through for one whose end tag was left out.
IMPLIED_STEPS = 50


class Element:
    """An element with its place in the tree and the points it has earned."""

    __slots__ = ("tag", "parent", "aside", "doubtful", "link", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.aside, self.doubtful = _role(tag, attributes)
        self.aside |= parent is not None and parent.aside
        self.link = tag == "a" or (parent is not None and parent.link)
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


def _role(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is no article text, and whether it is not if links fill it."""
    if tag in ASIDE:
        return True, False
    given = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", ""):
        return True, False
    if tag in ("html", "body") or tag in ARTICLE or tag in PROSE:
        return False, False
    names = " ".join(given.get(a, "") for a in ("class", "id", "role"))
    return bool(ASIDE_NAMES.search(names)), bool(DOUBTFUL_NAMES.search(names))


def blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All elements of a page, parents first, and its blocks of article text in order, each with its element.

    White space in a block is made single.
    """
    at = root = Element("html", None)
    elements = [root]
    still_open: Counter[str] = Counter()
    found: list[tuple[Element, str, int]] = []
    pieces: list[str] = []
    owner, links, position = root, 0, 0

    def text(raw: str) -> None:
        nonlocal links
        if raw and not at.aside:
            raw = html.unescape(raw)
            pieces.append(raw)
            if at.link:
                links += len(raw)

    def end_block() -> None:
        nonlocal links
        joined = " ".join("".join(pieces).split())
        if joined:
            found.append((owner, joined, min(links, len(joined))))
        pieces.clear()
        links = 0

    def close(element: Element) -> None:
        nonlocal at
        while at is not element.parent:
            still_open[at.tag] -= 1
            at = at.parent

    # No tag ends behind the last ">", and a comment that opens there never does.
    last = page.rfind(">") + 1
    opened = page.find("<!--", last)
    page = page if opened < 0 else page[:opened]
    while token := TOKEN.search(page, position, last):
        text(page[position : token.start()])
        position = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        inline = tag in INLINE
        if not inline:
            end_block()
        if token[1]:
            element: Element | None = at if still_open[tag] > 0 else None
            while element is not None and element.tag != tag:
                # An inline end tag does not end the block it stands in.
                element = None if inline and element.tag not in INLINE else element.parent
            if element is not None and element.parent is not None:
                close(element)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, position)
            position = end.end() if end else len(page)
        elif tag not in VOID:
            ends = ENDS.get(tag, set() if inline else {"p"})
            element = at if any(still_open[t] > 0 for t in ends) else None
            for _ in range(IMPLIED_STEPS):
                if element is None or element.tag in ends or element.tag in BOUNDS:
                    break
                element = element.parent
            if element is not None and element.tag in ends:
                close(element)
            if not token[3].endswith("/"):
                at = Element(tag, at, token[3])
                elements.append(at)
                still_open[tag] += 1
        if not inline:
            owner = at
    text(page[position:])
    end_block()
    _add_up(elements, found)
    for element in elements[1:]:
        filled = element.doubtful and 2 * element.link_chars > element.chars
        element.aside |= filled or element.parent.aside
    found = [x for x in found if not x[0].aside]
    _add_up(elements, found)
    return elements, [(owner, block) for owner, block, _ in found]


def _add_up(elements: list[Element], found: list[tuple[Element, str, int]]) -> None:
    """Characters of text and of links in each element, those inside it included."""
    for element in elements:
        element.chars = element.link_chars = 0
    for owner, block, links in found:
        owner.chars += len(block)
        owner.link_chars += links
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def main_text(page: str | None) -> str:
    """The article's blocks joined by one space; empty for a page without text."""
    elements, found = blocks(page or "")
    if not found:
        return ""
    candidates: dict[int, Element] = {}
    for owner, block in found:
        points = 1 + block.count(",") + min(len(block) / 100, 3)
        element: Element | None = (owner.parent if owner.tag in ("p", "pre", "td", "li") else owner) or owner
        for step in range(POINT_STEPS):
            if element is None:
                break
            element.points += points / 2**step
            candidates[id(element)] = element
            element = element.parent
    best = element = max(candidates.values(), key=Element.score)
    # An element that calls itself the article holds all of it.
    while element is not None:
        if element.tag in ARTICLE:
            best = element
        element = element.parent
    # For every element, the container or the sibling of it that the element lies in.
    part: dict[int, Element] = {}
    before = True
    headings = set()
    for element in elements:
        if element is best or best.tag not in ARTICLE and best.parent is not None and element.parent is best.parent:
            part[id(element)] = element
            before = before and element is not best
            if before and element.tag in HEADINGS:
                headings.add(id(element))
        elif element.parent is not None and id(element.parent) in part:
            part[id(element)] = part[id(element.parent)]
    enough = max(5.0, 0.2 * best.score())
    kept = []
    for owner, block in found:
        own = part.get(id(owner))
        if own is best or own is not None and (id(own) in headings or own.score() >= enough or _is_prose(own, block)):
            kept.append(block)
    return " ".join(kept)


def _is_prose(element: Element, block: str) -> bool:
    return element.tag == "p" and len(block) > 80 and element.link_chars < 0.25 * element.chars


def extract_text(df: DataFrame, id_columns: list[str], html_column: str) -> DataFrame:
    """``id_columns`` and ``text``, the main text of every page; null and empty pages give an empty text.

    Other columns of ``df`` are not read.  Repeated rows give repeated results.
    """
    names = [f"id{i}" for i in range(len(id_columns))]
    rows = df.select(*[F.col(c).alias(n) for c, n in zip(id_columns, names)], F.col(html_column).alias("page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "page"):
            texts = pa.array([main_text(page.as_py()) for page in batch["page"]], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], texts], [*names, "text"])

    schema = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)
    return rows.mapInArrow(extract, f"{schema}, text string").toDF(*id_columns, "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``, with its length in characters."""
    pages = read(spark, tables_dir, "pages")
    return extract_text(pages, ["page_id", "url"], "html").withColumn("n_chars", F.length("text").cast("long"))
