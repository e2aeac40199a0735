"""Stored HTML fetches -> title and paragraph text.

Markup is read with the standard library's ``html.parser`` and a small tag
stack, page by page; joining, cleaning and counting happen JVM-side afterwards.  The stack
follows a lenient tree builder: an end tag closes the most recent open element of
that name (and everything opened inside it), an end tag with no open match is
ignored, and a ``<p>`` without its end tag stays open until its parent closes -- so
a later paragraph nested in it counts again as part of the outer one.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_text

# Elements that never hold content.
VOID_TAGS = frozenset({
    "area", "base", "basefont", "bgsound", "br", "col", "command", "embed", "frame", "hr",
    "image", "img", "input", "isindex", "keygen", "link", "menuitem", "meta", "nextid",
    "param", "source", "spacer", "track", "wbr",
})
# Elements whose text never counts.
SKIPPED_TAGS = frozenset({"script", "style"})


class _PageReader(HTMLParser):
    """Keeps each piece of text once; a paragraph is the range of pieces read while it was open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int]] = []
        self.texts: list[str] = []
        self.paragraphs: list[tuple[int, int]] = []  # first piece and number of pieces
        self.title: list[str] | None = None
        self.buf: list[str] = []

    def _flush(self) -> None:
        if not self.buf:
            return
        text = "".join(self.buf)
        self.buf = []
        if self.stack and self.stack[-1][0] in SKIPPED_TAGS:
            return
        s = text.strip()
        if not s:
            return
        self.texts.append(s)
        if ("title", 0) in self.stack:
            self.title.append(s)

    def _close_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and everything opened inside it."""
        for tag, idx in self.stack[depth:]:
            if tag == "p":
                start = self.paragraphs[idx][0]
                self.paragraphs[idx] = start, len(self.texts) - start
        del self.stack[depth:]

    def finish(self) -> None:
        self.close()
        self._flush()
        self._close_from(0)

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag in VOID_TAGS:
            return
        idx = -1
        if tag == "p":
            idx = len(self.paragraphs)
            self.paragraphs.append((len(self.texts), 0))
        elif tag == "title":
            if self.title is None:
                self.title = []
                idx = 0
        self.stack.append((tag, idx))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close_from(i)
                break

    def handle_data(self, data):
        self.buf.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()


PAGE = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("paragraphs", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("n", T.IntegerType())]))),
])


def read_page(html: str) -> tuple[str, list[str], list[tuple[int, int]]]:
    """Title, trimmed pieces of text, and each paragraph as its first piece and number of pieces.

    Paragraphs left open hold all later ones, so their joined text can be many times as long
    as the page; these ranges never are."""
    reader = _PageReader()
    reader.feed(html)
    reader.finish()
    return "".join(reader.title or []), reader.texts, reader.paragraphs


def extract_page(html: str) -> tuple[str, str]:
    """(title, text) of one page before cleaning: the first title's trimmed
    strings joined with nothing, and every paragraph's trimmed strings joined
    with one space, paragraphs joined with one space."""
    title, texts, paragraphs = read_page(html)
    return title, " ".join(" ".join(texts[start:start + n]) for start, n in paragraphs)


@F.udf(PAGE, useArrow=False)
def _read(html: str) -> tuple[str, list[str], list[tuple[int, int]]]:
    """``read_page`` for a column.  A plain function gets a hundred pages at a time, an Arrow
    one ten thousand, which do not fit into memory when pages are long."""
    return read_page(html)


def _joined(page: Column) -> Column:
    """The text of a page that was read, as ``extract_page`` joins it."""
    return F.array_join(F.transform(page["paragraphs"], lambda p: F.array_join(F.slice(page["texts"], p["start"] + 1, p["n"]), " ")), " ")


def html_rows(pages: DataFrame) -> DataFrame:
    """One html corpus row per successful fetch (status 200 with a body)."""
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    parsed = ok.select("page_id", "source_name", "url", "fetched_at", _read("html").alias("page"))
    return parsed.select(
        "page_id", F.lit("html").alias("source_type"), "source_name", "url",
        clean_text(F.col("page.title")).alias("title"), clean_text(_joined(F.col("page"))).alias("text"),
        "fetched_at")
