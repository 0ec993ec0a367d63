"""The main text of web pages, found by scoring the page's element tree.

Paragraphs earn points for their length and their commas and pass them to the
elements around them, less for each level. A container loses points for text
that sits in links. The best container, with the article it belongs to and the
siblings that score well themselves, is the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre "
    "search section summary table tbody td tfoot th thead tr ul".split())
PARAGRAPH = frozenset("p pre td th li dd dt blockquote h1 h2 h3 h4 h5 h6 figcaption".split())
# Elements that never hold the text of an article.
DROPPED = frozenset(
    "head script style noscript template nav header footer aside form button select textarea input iframe object "
    "svg canvas audio video dialog menu search".split())
DROPPED_ROLES = frozenset(
    "navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar".split())
# Words in a class or id that mark page furniture.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login "
    "sidebar aside menu nav navbar navigation breadcrumb breadcrumbs pagination header masthead topbar footer "
    "copyright comment comments disqus respond reply replies share sharing social related recommended widget".split())
# Those that also say what stands beside a text, as in "content with-sidebar".
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertising banner sidebar aside menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination header masthead topbar footer share sharing social related recommended widget".split())
# Those that a heading, a paragraph or a section about the matter can hold too, as in "section-header" or "share-prices".
TOPIC_WORDS = frozenset("header banner menu nav navigation share sharing social related recommended".split())
# An opening tag closes an open element of these kinds, up to the nearest element of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
CONTAINER_BONUS = {"article": 50.0, "main": 40.0}
SIBLING_SHARE = 0.2
RUNNING_TEXT = 25
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


def _is_slug(names: dict[str, str | None], marks: set[str]) -> bool:
    """Whether the marks come from an id that also holds other words, such as "related-work"."""
    words = lambda name: {w.lower() for w in WORDS.findall(names.get(name) or "")}
    return not marks & words("class") and bool(words("id") - marks)


class PageTree(HTMLParser):
    """Reads a page into lists of elements and pieces of text, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped, self.marked = ["#page"], [-1], [False], [False]
        self.holds_article = [False]
        self.may_wrap, self.holds_title, self.may_be_topic = [False], [False], [False]
        self.forms: set[int] = set()
        self.stack = [0]
        self.block = 0
        self.pieces: list[tuple[int, int, str]] = []

    def _close(self, kinds, within) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.tags[self.stack[depth]]
            if tag in kinds:
                del self.stack[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag, attrs) -> None:
        if tag == "br":
            self.pieces.append((self.stack[-1], self.block, " "))
        if tag in BLOCK:
            self.block += 1
            self._close({"p"}, {"article", "body", "div", "section", "td", "th", "li", "button", "table"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in VOID:
            return
        names = dict(attrs)
        number = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.holds_article.append(False)
        role = (names.get("role") or "").lower()
        self.dropped.append(tag in DROPPED or role in DROPPED_ROLES)
        label = f"{names.get('class') or ''} {names.get('id') or ''}"
        marks = set() if tag in ("html", "body", "main") or label.isspace() else DROPPED_WORDS.intersection(
            w.lower() for w in WORDS.findall(label))
        self.marked.append(bool(marks))
        self.may_wrap.append(marks <= BESIDE_WORDS)
        self.may_be_topic.append(bool(marks) and marks <= TOPIC_WORDS and (
            tag in PARAGRAPH or tag not in BLOCK or _is_slug(names, marks)))
        self.holds_title.append(False)
        if tag == "form" and role in ("", "form") or role == "form" and tag not in DROPPED:
            self.forms.add(number)
        if tag == "h1":
            up = self.stack[-1]
            while up >= 0 and not self.holds_title[up]:
                self.holds_title[up] = True
                up = self.parents[up]
        if tag in CONTAINER_BONUS and not self.marked[-1]:
            up = self.stack[-1]
            while up >= 0 and not self.holds_article[up]:
                self.holds_article[up] = True
                up = self.parents[up]
        self.stack.append(number)

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag) -> None:
        if tag in BLOCK:
            self.block += 1
        for depth in range(len(self.stack) - 1, 0, -1):
            open_tag = self.tags[self.stack[depth]]
            if open_tag == tag:
                del self.stack[depth:]
                return
            if tag not in BLOCK and open_tag in BLOCK:
                return

    def handle_data(self, data) -> None:
        self.pieces.append((self.stack[-1], self.block, data))


def _wrappers(page: PageTree) -> set[int]:
    """Forms and marked elements that hold most of the page's running text, so they wrap the page.

    Comments and notices can outgrow an article, so elements marked as such only count with the page's title
    or an article inside.
    """
    hidden: list[bool] = []
    for i, up in enumerate(page.parents):
        aside = page.marked[i] and not (page.may_wrap[i] or page.holds_title[i] or page.holds_article[i])
        hidden.append(aside or (page.dropped[i] and i not in page.forms) or page.tags[i] == "a"
                      or (up >= 0 and hidden[up]))
    blocks: dict[int, int] = {}
    for at, block, data in page.pieces:
        if not hidden[at]:
            blocks[block] = blocks.get(block, 0) + len(data.strip())
    held = [0] * len(page.tags)
    for at, block, data in page.pieces:
        if not hidden[at] and blocks[block] >= RUNNING_TEXT:
            held[at] += len(data.strip())
    for i in range(len(held) - 1, 0, -1):
        held[page.parents[i]] += held[i]
    return {i for i, size in enumerate(held) if 2 * size > held[0]}


def _below(page: PageTree, own: list[bool]) -> list[bool]:
    """Whether each element or one above it has the property."""
    out: list[bool] = []
    for has, up in zip(own, page.parents):
        out.append(has or (up >= 0 and out[up]))
    return out


def _furniture(page: PageTree) -> list[bool]:
    """Whether each element is page furniture itself. A mark on what holds an article or wraps the page is ignored."""
    wrappers = _wrappers(page) if page.forms or any(page.marked) else set()
    return [(page.dropped[i] and not (i in page.forms and i in wrappers))
            or (page.marked[i] and not page.holds_article[i] and i not in wrappers) for i in range(len(page.tags))]


def _parts_of_text(page: PageTree, taken: list[bool]) -> set[int]:
    """Marked elements inside the main text that belong to it: its title, and what is not mainly links."""
    found = {i for i, inside in enumerate(taken) if inside and page.marked[i] and not page.dropped[i]
             and (page.may_be_topic[i] or (page.holds_title[i] and page.may_wrap[i]))}
    if not found:
        return found
    in_link = _inside(page, lambda tag: tag == "a")
    length, linked = [0] * len(page.tags), [0] * len(page.tags)
    for at, _, data in page.pieces:
        length[at] += len(data.strip())
        linked[at] += len(data.strip()) if in_link[at] >= 0 else 0
    for i in range(len(length) - 1, 0, -1):
        length[page.parents[i]] += length[i]
        linked[page.parents[i]] += linked[i]
    return {i for i in found if 2 * linked[i] < length[i]}


def _inside(page: PageTree, test) -> list[int]:
    """For each element, the nearest element at or above it that passes `test`, or -1."""
    out: list[int] = []
    for i, up in enumerate(page.parents):
        out.append(i if test(page.tags[i]) else out[up] if up >= 0 else -1)
    return out


def _chosen(page: PageTree, furniture: list[bool]) -> set[int]:
    """The elements whose text is the main text."""
    n = len(page.tags)
    in_link = _inside(page, lambda tag: tag == "a")
    block_of = _inside(page, lambda tag: tag in BLOCK or tag == "#page")
    points, length, linked = [0.0] * n, [0] * n, [0] * n
    paragraphs: dict[tuple[int, int], list[str]] = {}
    for at, block, data in page.pieces:
        if not furniture[at] and not data.isspace():
            paragraphs.setdefault((block_of[at], block), []).append(data)
            length[at] += len(data)
            linked[at] += len(data) if in_link[at] >= 0 else 0
    for (at, _), parts in paragraphs.items():
        text = "".join(parts)
        share = 1 + text.count(",") + min(len(text) / 100, 3)
        up = page.parents[at] if page.tags[at] in PARAGRAPH else at
        for level in (1, 2, 4, 8):
            if up < 0:
                break
            points[up] += share / level
            up = page.parents[up]
    for i in range(n - 1, 0, -1):
        length[page.parents[i]] += length[i]
        linked[page.parents[i]] += linked[i]
    for i, tag in enumerate(page.tags):
        if not furniture[i] and length[i]:
            points[i] = (points[i] + CONTAINER_BONUS.get(tag, 0)) * (1 - linked[i] / length[i])
    best = max((i for i in range(n) if length[i] and not furniture[i]), key=lambda i: points[i], default=-1)
    if best < 0:
        return set()
    article = _inside(page, lambda tag: tag in CONTAINER_BONUS)[best]
    best = article if article >= 0 else best
    enough = SIBLING_SHARE * points[best]
    # An article is complete in itself; only other articles can belong beside it.
    return {best} | {i for i in range(n) if page.parents[i] == page.parents[best] and i != best and length[i]
                     and not furniture[i] and points[i] >= enough and linked[i] < length[i] / 4
                     and (article < 0 or page.tags[i] == page.tags[best])}


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, joined by single spaces."""
    page = PageTree()
    page.feed(html or "")
    page.close()
    own = _furniture(page)
    chosen = _chosen(page, _below(page, own))
    taken = _below(page, [i in chosen for i in range(len(own))])
    parts = _parts_of_text(page, taken)
    furniture = _below(page, [is_own and i not in parts for i, is_own in enumerate(own)])
    blocks: dict[int, list[str]] = {}
    for at, block, data in page.pieces:
        if taken[at] and not furniture[at]:
            blocks.setdefault(block, []).append(data)
    return " ".join(" ".join("".join(parts).split()) for parts in blocks.values() if not "".join(parts).isspace())


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """`pages` with the main text of `html_col` in a column `text_col`.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page, or one without text outside its menus, headers,
    footers, sidebars, notices, adverts, forms and comments, has an empty text. A
    form or sidebar that holds most of the page's running text is taken for its frame.
    Broken and unclosed markup is read as browsers do in the common cases. All
    other columns pass through; a column already named `text_col` is replaced.
    """
    pages = pages.drop(text_col) if text_col != html_col else pages
    at = pages.columns.index(html_col)
    names = [c for c in pages.columns if c != text_col]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(at).to_pylist()], pa.string())
            kept = [batch.column(i) for i, c in enumerate(batch.schema.names) if c != text_col]
            yield pa.RecordBatch.from_arrays([*kept, texts], [*names, text_col])

    return pages.mapInArrow(extract, StructType(
        [f for f in pages.schema.fields if f.name != text_col] + [StructField(text_col, StringType())]))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Columns `page_id`, `url`, `text` and `n_chars`, the text's code points, for every page."""
    return with_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
