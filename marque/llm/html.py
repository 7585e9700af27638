"""Visible text of web pages with the layout that readers see.

A tree builder adds the end tags that HTML lets authors leave out. Hidden
elements go. Blocks stand on lines of their own, paragraphs between empty
lines, list items behind a mark, and the cells of a table in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.llm.text import chunks, utf8

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript iframe object svg math audio video canvas datalist".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = PARAGRAPHS | set("html body div section article aside header footer main nav address form fieldset li dt dd tr caption figcaption details summary option legend".split())

#: What may stand in a head. Any other start tag ends it, as text does.
IN_HEAD = set("base link meta noframes noscript script style template title".split())

#: Rows and cells in these, other than a table, are no part of the table around them.
TABLES = set("table template noscript iframe svg math".split())
ROW_GROUPS = {"thead", "tbody", "tfoot"}
ROW_HOLDERS = ROW_GROUPS | TABLES
CELL_HOLDERS = ROW_HOLDERS | {"tr"}

#: A start tag ends an open element of these names, looked for up to the named container.
CLOSES = {
    **dict.fromkeys(BLOCKS - set("html body li dt dd tr caption option legend summary figcaption".split()), ({"p"}, {"td", "th", "li", "table", "button"})),
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr", "caption"}, ROW_HOLDERS),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, CELL_HOLDERS)),
    "body": ({"head"}, set()), **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS | {"caption"}, TABLES)),
}

#: Stand for edges of lines and paragraphs, which fall together, for breaks and
#: spaces that stay, until the text is put together.
LINE, PARAGRAPH, BREAK, SPACE = "\x1e", "\x1d", "\x1c", "\x1f"

#: Longer cells do not widen their column.
CELL_WIDTH = 40


class Element:
    def __init__(self, tag: str, hidden: bool = False, pre: bool = False):
        self.tag, self.hidden, self.pre = tag, hidden, pre
        self.parts: list[str | Element] = []
        self.text, self.rows = "", []


class TreeBuilder(HTMLParser):
    """Builds the elements of a page; ``made`` has each after its parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.made = [Element("html")]
        self.open = [self.made[0]]

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        ends, within = CLOSES.get(tag, ((), ()))
        for depth in range(len(self.open) - 1, 0, -1) if ends else ():
            if self.open[depth].tag in within:
                if tag in ROW_GROUPS | {"tr", "td", "th"}:  # parts of a table end all that stands between them
                    del self.open[depth + 1 :]
                break
            if self.open[depth].tag in ends:
                del self.open[depth:]
                break
        attrs, parent = dict(attrs), self.open[-1]
        style = re.sub(r"\s", "", attrs.get("style") or "").lower()
        hidden = tag in HIDDEN or "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
        self.made.append(element := Element(tag, hidden, parent.pre or tag in ("pre", "textarea")))
        parent.parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # of all others HTML ignores the slash
            self.open.pop()

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break
            if self.open[depth].tag in ("table", "td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                break

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip(" \t\n\f\r"):
            self.open.pop()
        data = re.sub(r"[\x1c-\x1f]", " ", data)
        between_cells = self.open[-1].tag in CELL_HOLDERS and not data.strip(" \t\n\f\r")
        if self.open[-1].pre and not between_cells:
            self.open[-1].parts.append(data.replace("\n", BREAK).replace(" ", SPACE))
        else:
            self.open[-1].parts.append(re.sub(r"[ \t\n\f\r]+", " ", data))


def _lines(text: str) -> str:
    """``text`` with line breaks for its edges, and single spaces."""
    text = re.sub(rf" *[{LINE}{PARAGRAPH}][ {LINE}{PARAGRAPH}]*", lambda m: "\n\n" if PARAGRAPH in m[0] else "\n", text)
    return re.sub(" +", " ", re.sub(f" *{BREAK} *", "\n", text)).strip(" \n")


def _table(rows: list[list[str]]) -> str:
    widths: dict[int, int] = {}
    for row in rows:
        for n, cell in enumerate(row):
            widths[n] = max(widths.get(n, 0), len(cell) if len(cell) <= CELL_WIDTH else 0)
    return LINE.join((2 * SPACE).join(cell.ljust(widths[n], SPACE) for n, cell in enumerate(row)).rstrip(SPACE) for row in rows)


def _render(element: Element) -> None:
    """Set the text of an element whose parts have theirs."""
    tag, number, texts, cells = element.tag, 0, [], []
    for part in element.parts:
        if isinstance(part, str):
            texts.append(part)
            continue
        if part.hidden:
            continue
        if part.tag == "li":
            number += 1
            mark = f"{number}. " if tag == "ol" else "- "
            texts.append(LINE + mark + _lines(part.text).replace("\n\n", "\n").replace("\n", LINE + 2 * SPACE) + LINE)
        elif part.tag in ("td", "th") and tag == "tr":
            cells.append(" ".join(_lines(part.text).replace(SPACE, " ").split()))
        else:  # text between cells stands before the table
            element.rows += part.rows
            texts.append(part.text)
    if cells:
        element.rows.insert(0, cells)
    text = "".join(texts)
    if tag == "br":
        text = BREAK
    elif element.rows and tag not in ROW_GROUPS | {"tr"}:
        text += LINE + _table(element.rows) + LINE
        element.rows = []
    edge = PARAGRAPH if tag in PARAGRAPHS else LINE if tag in BLOCKS else ""
    element.text = edge + text + edge
    element.parts = []


def visible_text(html: str) -> str:
    """The text of a page as a reader sees it."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    for element in reversed(builder.made):  # parts before the elements that hold them
        _render(element)
    text = re.sub(r"\n{3,}", "\n\n", _lines(builder.made[0].text))
    return re.sub(rf"[ {SPACE}]+$", "", text, flags=re.M).replace(SPACE, " ")


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, pages in chunks(batches):
        texts = [visible_text(page.decode("utf-8", "replace")) for page in pages]
        yield pa.RecordBatch.from_pydict({"page_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) for each row of ``pages`` (page_id, html).

    A null html gives an empty text. Rows without ``page_id`` and rows that
    repeat one are rendered like all others. Further columns are ignored.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), utf8("html")).mapInArrow(_extract, "page_id long, text string")
