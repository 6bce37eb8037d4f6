"""The visible text of HTML pages, laid out as a browser would space it.

A small tree builder closes elements whose end tags HTML lets authors leave out. Rendering walks the
tree and leaves out what is not displayed. Blocks start on lines of their own, paragraphs keep a
blank line between them, list items get their marks and table cells line up in columns. A table row
with a cell of several blocks lays out the page: its cells follow one another as blocks. Tags and
attributes are read as browsers do, a tag that never ends included, in time linear in the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.plans.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title".split())  # hold text only, up to their end tag
UNSEEN = set("head script style template noscript title iframe object datalist".split())
IN_HEAD = set("html head base basefont bgsound link meta title noscript noframes script style template".split())
# Drawings and formulas: what they never show, where HTML goes on inside them, and HTML tags that end them.
UNDRAWN = set("desc metadata defs symbol clippath mask pattern marker annotation annotation-xml mphantom".split())
HTML_INSIDE = set("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
HTML_ONLY = set("""b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing
    menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var""".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())  # with a blank line around
BLOCKS = SPACED | set("""address article aside body center dd details dialog div dt fieldset figcaption footer
    form header html legend li main nav option search section summary tr caption""".split())
# A start tag ends these open elements, but not beyond the nearest of the limits.
CELLS = {"td", "th"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}), "tr": ({"tr"} | CELLS, {"table"}),
    "thead": (ROW_GROUPS | {"tr"} | CELLS, {"table"}), "tbody": (ROW_GROUPS | {"tr"} | CELLS, {"table"}),
    "tfoot": (ROW_GROUPS | {"tr"} | CELLS, {"table"}), "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}

# A quote opens a value only after an equals sign. Nothing is given back, so every character is read once.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+(?:"[^"]*+(?:"|\Z) | '[^']*+(?:'|\Z) | [^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""",
                    re.S | re.X)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\r\n\f]+")
_LONG_NUMBER = re.compile(r"&#0*+[0-9]{8,}+;?")
_CDATA = "<![CDATA["


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: str = ""
    children: list[Element | str] = field(default_factory=list)
    kind: str = ""  # "svg" for parts of a drawing, "text" for its text, "math" for parts of a formula


def _kind(tag: str, parent: Element) -> str:
    if tag in ("svg", "math"):
        return tag
    if not parent.kind or parent.tag in HTML_INSIDE:
        return ""
    return "text" if tag == "text" and parent.kind == "svg" else parent.kind


def unescape(text: str) -> str:
    """Character references as characters; numbers too long for any character become U+FFFD."""
    return html.unescape(_LONG_NUMBER.sub("\ufffd", text) if "&#" in text else text)


def _closes_itself(attributes: str) -> bool:
    """Whether a tag ends in a slash that is not part of an unquoted value."""
    if not attributes.endswith("/"):
        return False
    last = re.split(r"[\s\"']", attributes)[-1]
    return "=" not in last and not attributes[:len(attributes) - len(last)].rstrip().endswith("=")


def parse(page: str) -> Element:
    """The element tree of a page. Unmatched end tags are ignored; open elements end with the page."""
    open_ = [Element("#root")]
    depths: dict[str, list[int]] = {}  # where the open elements of each tag are

    def enter(element: Element) -> None:
        depths.setdefault(element.tag, []).append(len(open_))
        open_.append(element)

    def leave(depth: int) -> None:
        while len(open_) > depth:
            depths[open_.pop().tag].pop()

    def deepest(tags: set[str]) -> int:
        return max((depths[t][-1] for t in tags if depths.get(t)), default=0)

    def close(tags: set[str], limits: set[str]) -> None:
        while (depth := deepest(tags)) > deepest(limits):
            leave(depth)
            if len(tags) == 1:
                return

    def add(text: str) -> None:
        if open_[-1].tag == "head" and text.strip(" \t\r\n\f"):
            close({"head"}, set())
        open_[-1].children.append(text)

    at = 0
    while token := _TOKEN.search(page, at):
        if token.start() > at:
            add(unescape(page[at:token.start()]))
        at = token.end()
        if token[2] is None:
            if open_[-1].kind and page.startswith(_CDATA, token.start()):
                end = page.find("]]>", token.start())
                add(page[token.start() + len(_CDATA):end if end >= 0 else len(page)])
                at = end + 3 if end >= 0 else len(page)
            continue
        tag = token[2].lower()
        if token[1]:
            close({tag}, {"table"} if tag not in BLOCKS else set())
            continue
        if open_[-1].tag == "head" and tag not in IN_HEAD:
            close({"head"}, set())
        while tag in HTML_ONLY and _kind(tag, open_[-1]):
            leave(len(open_) - 1)
        if tag in BLOCKS:
            close({"p"}, CELLS | {"table", "button"})
        if tag in IMPLIED_END:
            close(*IMPLIED_END[tag])
        element = Element(tag, token[3], kind=_kind(tag, open_[-1]))
        open_[-1].children.append(element)
        if element.kind:
            if not _closes_itself(token[3]):
                enter(element)
        elif tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>]|\Z)[^>]*+>?|\Z", re.I).search(page, at)
            element.children.append(unescape(page[at:end.start()]) if tag == "textarea" else page[at:end.start()])
            at = end.end()
        elif tag not in VOID:
            enter(element)
    if at < len(page):
        add(unescape(page[at:]))
    return open_[0]


def _attributes(element: Element) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(element.attributes)}


def _visible(element: Element) -> bool:
    if element.tag in UNSEEN or element.kind and element.tag in UNDRAWN:
        return False
    if not element.attributes.strip(" /"):
        return True
    found = _attributes(element)
    return not ("hidden" in found or _HIDING_STYLE.search(found.get("style", ""))
                or element.tag == "input" and found.get("type", "").lower() == "hidden"
                or element.kind and (found.get("display") == "none" or found.get("visibility") in ("hidden", "collapse")))


class _Page:
    """Text written so far, with white space collapsed and line breaks due before the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.due = 0       # line breaks before the next text
        self.space = False  # a space before the next text
        self.mark = ""     # list mark before the next text
        self.ended = False   # a block ended or began since the last text
        self.blocks = False  # there are several blocks of text, or lines that were laid out before

    def break_line(self, lines: int) -> None:
        self.due, self.space, self.ended = max(self.due, lines), False, True

    def write(self, text: str, kept: bool = False) -> None:
        if not kept:
            text = _SPACE.sub(" ", text)
            self.space |= text.startswith(" ")
            last = text.endswith(" ")
            text = text.strip(" ")
            if not text:
                return
        self.blocks |= bool(self.parts) and self.ended or kept and "\n" in text.strip()
        self.ended = False
        if self.parts and self.due:
            self.parts.append("\n" * self.due)
        elif self.parts and self.space and not kept:
            self.parts.append(" ")
        self.parts.append(self.mark + text)
        self.due, self.space, self.mark = 0, False if kept else last, ""

    def text(self) -> str:
        return "".join(self.parts)


def _table_text(rows: list[list[_Page]]) -> str:
    """Rows of cells as text. One-line rows line up, every column as wide as its widest cell; the cells
    of a row in which one has several blocks follow one another, with blank lines around them."""
    plain = [[" ".join(cell.text().split()) for cell in row] for row in rows if not any(cell.blocks for cell in row)]
    widths = [max(map(len, column)) for column in zip_longest(*plain, fillvalue="")]
    lines, out, apart = iter(plain), [], False
    for row in rows:
        blocks = any(cell.blocks for cell in row)
        if blocks:
            text = "\n\n".join(t for cell in row if (t := cell.text().strip("\r\n")).strip())
        else:
            text = "  ".join(c.ljust(w) for c, w in zip(next(lines), widths, strict=False)).rstrip()
        if text:
            out.append(("\n\n" if blocks or apart else "\n") if out else "")
            out.append(text)
            apart = blocks
    return "".join(out)


def render(root: Element) -> str:
    """All visible text below ``root``. Depth is bounded by memory, not by the call stack."""
    pages, tables, lists = [_Page()], [], []
    todo: list[tuple[Element | str, bool, bool]] = [(root, False, False)]
    while todo:
        node, kept, leaving = todo.pop()
        if isinstance(node, str):
            pages[-1].write(node, kept)
            continue
        tag, page = node.tag, pages[-1]
        if not leaving:
            if not _visible(node):
                continue
            if tag == "br":
                page.due, page.space = page.due + 1, False
                continue
            if tag in BLOCKS:
                page.break_line(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
            if tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in CELLS and tables:
                if not tables[-1]:
                    tables[-1].append([])
                pages.append(_Page())
            elif tag in ("ul", "ol"):
                lists.append([tag, 0])
            elif tag == "li":
                if lists:
                    lists[-1][1] += 1
                number = f"{lists[-1][1]}. " if lists and lists[-1][0] == "ol" else "- "
                page.mark = "  " * max(0, len(lists) - 1) + number
            elif tag in ("img", "input"):
                found = _attributes(node)
                page.write(found.get("alt" if tag == "img" else "value", ""))
            elif tag == "text" and node.kind:
                page.space = True
            todo.append((node, kept, True))
            kept = kept or tag in ("pre", "textarea")
            # A drawing shows the characters of its text elements only.
            todo.extend((child, kept, False) for child in reversed(node.children)
                        if node.kind != "svg" or node.tag == "foreignobject" or isinstance(child, Element))
            continue
        if tag in CELLS and tables:
            tables[-1][-1].append(pages.pop())
        elif tag == "table":
            if text := _table_text(tables.pop()):
                page.write(text, kept=True)
        elif tag in ("ul", "ol"):
            lists.pop()
        elif tag == "li":
            page.mark = ""
        elif tag == "text" and node.kind:
            page.space = True
        if tag in BLOCKS:
            page.break_line(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
    return pages[0].text()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(id, text)`` for every row: the page's visible text, empty for a NULL or empty page."""
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({id_col: frame["id"], "text": [render(parse(h)) if h else "" for h in frame["html"]]})

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).mapInPandas(
        extract, f"`{id_col}` {kind}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page of the ``pages`` table."""
    return extract_text(read_table(spark, tables_dir, "pages"))
