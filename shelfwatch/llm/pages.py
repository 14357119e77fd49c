"""Main text of web pages, by markup and by a suffix array of each host.

Pages are cut into blocks, the text between two block elements.  All blocks outside an article of a
host are taken as one token stream, and its suffixes are put in classes by their first ``run`` tokens:
these are the stretches of a suffix array in which neighbours have that many tokens in common.  A
class with suffixes of several pages is a long substring that repeats across the host, such as a menu
or a notice, and the tokens it covers are boilerplate.  Blocks in an article stand on their own: pages
with the same article keep it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import NOT_SPACE, Words, mix, sequence_hashes, slices
from shelfwatch.llm.urls import url_parts
from shelfwatch.session import run_folder

#: Elements without text of the page, and elements that surround its main text.
_NO_TEXT = frozenset("script style noscript template svg math iframe object select button textarea title head".split())
_AROUND = frozenset("nav footer aside form menu dialog".split())
#: Elements that do not end a block, and elements without an end tag.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark meta link q rp rt ruby s samp small span strike strong sub sup time tt u var wbr input label".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of their kind ends.
_ENDED_BY = {"p": frozenset(), "li": frozenset("ul ol menu".split()), "td": frozenset(["table"]), "tr": frozenset(["table"]), "dd": frozenset(["dl"]), "dt": frozenset(["dl"]), "option": frozenset()}
#: Words in class, id and role that name such surroundings.
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|sponsor|sponsored|promo|banner|nav|navbar|navigation|menu|breadcrumb|breadcrumbs|sidebar|footer|cookie|cookies|consent|notice|popup|modal"
    r"|newsletter|subscribe|share|social|related|recommended|comment|comments|respond|disqus|complementary|contentinfo|search|login)(?:$|[\s_-])",
    re.IGNORECASE,
)
_SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Blocks of one page: (text, in an article, in surroundings)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, no text, article, surroundings
        self.found: list[tuple[str, bool, bool]] = []
        self.parts: list[str] = []

    def state(self) -> tuple[bool, bool, bool]:
        return self.open[-1][1:] if self.open else (False, False, False)

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts = []
        if text:
            self.found.append((text, *self.state()[1:]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag in _ENDED_BY:
            self.close_to(tag, _ENDED_BY[tag] | {"article", "main", "section", "div", "body", "blockquote"})
        if tag in _VOID:
            return
        silent, article, around = self.state()
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" for name, _ in attrs)
        if tag not in ("html", "body", "article", "main") and (tag in _AROUND or tag == "header" and not article or _NAMES.search(names)):
            around = True
        self.open.append((tag, silent or hidden or tag in _NO_TEXT, article or tag in ("article", "main"), around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag not in ("p", "div", "span"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        self.close_to(tag, frozenset())

    def close_to(self, tag: str, stop: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.parts.append(data)


def blocks(html: str | None) -> list[tuple[str, bool, bool]]:
    """(text, in an article, in surroundings) of each block of a page, in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def _parts(html: str | None) -> tuple[list[tuple[str, bool]], str]:
    """Blocks of a page outside surroundings, as (text, in an article), and all text outside articles."""
    found = [(text, in_article) for text, in_article, around in blocks(html) if not around]
    return found, "\n".join(text for text, in_article in found if not in_article)


def extract_text(pages: DataFrame, run: int = 8) -> DataFrame:
    """Main text of every page: blocks joined by an empty line; empty if there is none.

    Surroundings named by the markup are left out, and blocks of an article are kept.  Other blocks lose
    the tokens that a substring of ``run`` or more tokens covers which other pages of the host have too.
    On a page with an article they must then have ``run`` tokens left to be kept.  ``pages`` needs
    ``page_id``, ``url`` and ``html``; other columns are ignored.  Null html is empty, null URLs share
    one host, and repeated rows stay; rows that repeat an id are one page when repeats are counted.

    Pages are parsed once to find repeats and again to cut the text, so that only hashes are stored.

    Returns ``page_id``, ``url``, ``text``.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "page_texts")
    named = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    named = named.withColumns({"host": F.xxhash64(url_parts(F.col("url"))[0]), "row": F.xxhash64("page_id", "url", "html")})

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                words = Words(pa.array([_parts(html.as_py())[1] for html in part.column("html")], pa.string()), NOT_SPACE)
                classes, text = sequence_hashes(words.hashes(), run), words.text_of
                inside = np.flatnonzero(text[: len(classes)] == text[run - 1 :]) if len(classes) else np.empty(0, dtype=np.int64)
                page = text[inside]
                hosts = part.column("host").to_numpy().view(np.uint64)[page]
                starts = (inside - words.offsets[page]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(classes[inside] ^ mix(hosts)).view(np.int64)), part.column("page_id").take(pa.array(page)), part.column("row").take(pa.array(page)), pa.array(starts)],
                    names=["class", "page_id", "row", "start"],
                )

    def unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = []
                for html, starts in zip(part.column("html"), part.column("starts").to_pylist(), strict=True):
                    found, _ = _parts(html.as_py())
                    least = run if any(in_article for _, in_article in found) else 1
                    covered = {start + i for start in starts or () for i in range(run)}
                    at, kept = 0, []
                    for text, in_article in found:
                        if not in_article:
                            tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
                            own = [token for i, token in enumerate(tokens, at) if i not in covered]
                            at += len(tokens)
                            text = "" if len(own) < least else text if len(own) == len(tokens) else " ".join(own)
                        kept.append(text)
                    texts.append("\n\n".join(filter(None, kept)))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    places = named.mapInArrow(suffixes, "class bigint, page_id bigint, row bigint, start int")
    repeated = places.groupBy("class").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    repeated.select("class").write.parquet(f"{folder}/classes")
    repeated = spark.read.schema("class bigint").parquet(f"{folder}/classes")
    cut = named.withColumn("starts", F.lit(None).cast("array<int>"))
    if not repeated.isEmpty():
        # Stored, so that the planner knows if the places are few enough to leave the pages where they are.
        places.join(repeated, "class").groupBy("row").agg(F.collect_set("start").alias("starts")).write.parquet(f"{folder}/places")
        cut = named.join(spark.read.schema("row bigint, starts array<int>").parquet(f"{folder}/places"), "row", "left")
    return cut.select("page_id", "url", "html", "starts").mapInArrow(unique, "page_id bigint, url string, text string")
