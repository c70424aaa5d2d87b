"""Visible text of web pages, laid out roughly as a browser shows it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist defs desc metadata".split())
#: What may stand in a page's head; anything else ends it.
IN_HEAD = frozenset("title script style template noscript meta link base basefont bgsound".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that stand apart from their neighbours by an empty line.
SPACED = HEADINGS | frozenset("p ul ol dl pre blockquote table figure fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer main nav address form li dt dd details summary dialog figcaption legend "
    "caption center option optgroup hgroup search menu".split())
CELLS = frozenset(("td", "th"))
#: A start tag ends the open elements named here, looked for no further out than the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **{t: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, set()),
}
_HIDDEN = re.compile(r"(?:^|;)\s*display\s*:\s*none\s*(?:!important\s*)?(?:;|$)", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\s*(?:!important\s*)?(?=;|$)", re.I)
_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Builds the element tree, adding the end tags that authors may leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.counts: Counter[str] = Counter()

    def _close(self, first: int) -> None:
        """Close the open elements from this one on."""
        self.counts.subtract(e.tag for e in self.open[first:])
        del self.open[first:]

    def _end(self, tags: set[str] | frozenset[str], within: set[str]) -> None:
        """Close everything from the outermost open element of ``tags`` inside the nearest of ``within``."""
        if not any(self.counts[t] for t in tags):
            return
        cut = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in within:
                break
            if self.open[i].tag in tags:
                cut = i
        if cut:
            self._close(cut)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS and tag not in ("option", "optgroup"):
            self._end({"p"}, {"td", "th", "li", "table", "button", "object"})
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
            return
        if not self.counts[tag]:
            return
        bound = {"table"} if tag in CELLS | {"tr"} else {"td", "th"} if tag not in ("table", "thead", "tbody", "tfoot") else set()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close(i)
                return
            if self.open[i].tag in bound:
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` begins no section in HTML: it is a comment up to the next ``>``."""
        return self.parse_bogus_comment(i, 0)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


def number(text: str | None, otherwise: int) -> int:
    """The whole number that a text begins with."""
    found = _NUMBER.match(text or "")
    return int(found[1]) if found else otherwise


def visible(element: Element) -> bool:
    given = element.attributes
    return not (element.tag in UNSEEN or "hidden" in given or _HIDDEN.search(given.get("style") or "")
                or element.tag == "dialog" and "open" not in given)


class Lines:
    """Lines of text in the making; ``gap`` asks for an empty line before the next text."""

    def __init__(self):
        self.done: list[str] = []
        self.line: list[str] = []
        self.gap, self.lead = False, ""

    def write(self, text: str, preserved: bool = False) -> None:
        if preserved:
            first, *more = text.split("\n")
            self._add(first)
            for part in more:
                self.end(always=True)
                self._add(part)
            return
        text = _SPACE.sub(" ", text)
        self._add(text.lstrip(" ") if not self.line or self.line[-1].endswith(" ") else text)

    def _add(self, text: str) -> None:
        if text:
            self.line.append(text)

    def end(self, always: bool = False) -> None:
        line = "".join(self.line).rstrip()
        if line or always:
            if self.gap and self.done:
                self.done.append("")
            self.done.append((self.lead + line).rstrip())
            self.gap, self.lead = False, ""
        self.line = []


class Table:
    """Rows of cells of lines. A cell may reach into the rows below, whose cells then make room."""

    def __init__(self):
        self.rows: list[list[list[str]]] = []
        self.taken: dict[int, int] = {}

    def add(self, cell: list[str], columns: int, rows: int) -> None:
        row, at = self.rows[-1], len(self.rows)
        while self.taken.get(len(row), 0) >= at:
            row.append([])
        for column in range(len(row), len(row) + columns):
            self.taken[column] = at + rows - 1
        row += [cell, *([] for _ in range(columns - 1))]


def _table_lines(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells of lines, every column as wide as its widest cell."""
    columns = max((len(r) for r in rows), default=0)
    widths = [max((len(line) for r in rows if c < len(r) for line in r[c]), default=0) for c in range(columns)]
    out = []
    for row in rows:
        for k in range(max((len(c) for c in row), default=0)):
            out.append("  ".join((c[k] if k < len(c) else "").ljust(w) for c, w in zip(row, widths)).rstrip())
    return out


def render(root: Element) -> str:
    """The visible text. Walks the tree with a stack of its own, so nesting may be as deep as it likes."""
    lines = Lines()
    outer: list[Lines] = []
    tables: list[Table] = []
    lists: list[int | None] = []
    preserved = 0
    stack: list[tuple[Element | str, bool, bool]] = [(root, False, True)]
    while stack:
        node, leaving, shown = stack.pop()
        if isinstance(node, str):
            if shown:
                lines.write(node, preserved > 0)
            continue
        tag = node.tag
        if not leaving:
            if not visible(node):
                continue
            if found := _VISIBILITY.findall(node.attributes.get("style") or ""):
                # Unlike other hidden elements, such a one may hold others that are seen.
                shown = found[-1].lower() == "visible"
            if tag == "br":
                lines.end(always=True)
                continue
            if tag in BLOCKS or tag == "hr":
                lines.end()
                lines.gap |= tag in SPACED and not (lists and tag in ("ul", "ol"))
            if tag in ("ul", "ol", "menu"):
                lists.append(number(node.attributes.get("start"), 1) if tag == "ol" else None)
            elif tag == "li":
                mark = "- "
                if lists and lists[-1] is not None:
                    mark, lists[-1] = f"{lists[-1]}. ", lists[-1] + 1
                lines.lead = "  " * max(0, len(lists) - 1) + mark
            elif tag == "pre" or tag == "textarea":
                preserved += 1
            elif tag == "table":
                tables.append(Table())
            elif tag == "tr" and tables:
                tables[-1].rows.append([])
            elif tag in CELLS and tables:
                if not tables[-1].rows:
                    tables[-1].rows.append([])
                outer.append(lines)
                lines = Lines()
            children = node.children
            if tag == "details" and "open" not in node.attributes:
                children = [c for c in children if isinstance(c, Element) and c.tag == "summary"][:1]
            stack.append((node, True, shown))
            stack.extend((c, False, shown) for c in reversed(children))
            continue
        if tag in CELLS and tables:
            lines.end()
            cell, lines = lines.done, outer.pop()
            columns, rows = number(node.attributes.get("colspan"), 1), number(node.attributes.get("rowspan"), 1)
            tables[-1].add(cell, min(max(columns, 1), 1000), rows if rows > 0 else 1 << 16)
        elif tag == "table":
            rows = _table_lines(tables.pop().rows)
            lines.end()
            for row in rows:
                lines.write(row, preserved=True)
                lines.end()
        elif tag in ("ul", "ol", "menu"):
            lines.end()
            lists.pop()
        elif tag in ("pre", "textarea"):
            preserved -= 1
        if tag in BLOCKS:
            lines.end()
            lines.gap |= tag in SPACED and not (lists and tag in ("ul", "ol"))
            if tag == "li":
                lines.lead = ""
    lines.end()
    return "\n".join(lines.done).strip("\n")


def visible_text(html: str | None) -> str:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, text`` for each page of ``page_id, html``.

    Hidden elements, scripts and the page's head are left out. Paragraphs, headings, lists and
    tables stand apart by an empty line, list items carry their bullet or number, and a table's
    columns are aligned. A null or empty page gives an empty text, broken markup what a tolerant
    reader makes of it. Repeated rows give repeated results, no rows none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            texts = [visible_text(x.as_py()) for x in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html")).mapInArrow(
        run, "page_id long, text string")
