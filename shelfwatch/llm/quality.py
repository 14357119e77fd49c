"""Quality rules for documents, among them one on lines that many documents of a host share.

Lines are normalised and hashed, and Spark counts for every host in how many documents each line
stands.  Lines above the limit are boilerplate such as licences and menus; a document that little
else is left of is rejected.  Copies of one document share all their lines without these being
boilerplate, so equal texts count as one document, and so do near copies: texts in which at least
80 % of all runs of five words agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.expressions import SPACES, covered, let, words
from shelfwatch.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"


#: Smallest hashes of five-word runs kept of each text, to tell near copies by.
SKETCH = 64


def _pairs(hashes: Column, distance: int) -> Column:
    """Hash of each element together with the one ``distance`` places on."""
    return let(hashes, lambda h: F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - distance, F.lit(0))), F.slice(h, distance + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))


def repeated_words(hashes: Column) -> Column:
    """Words that stand in a window of 8 words found at least twice, the first included.

    ``hashes`` holds one hash for each word of a text.
    """

    def starts(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        twice = let(placed, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["hash"] == x["hash"]) | (F.get(s, k + 1)["hash"] == x["hash"])))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    windows = _pairs(_pairs(_pairs(hashes, 1), 2), 4)
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(starts(w), 8)).otherwise(F.lit(0).cast("bigint")))


def _sketch(hashes: Column) -> Column:
    """The smallest hashes of all runs of five words, given one hash for each word."""
    fives = F.zip_with(_pairs(_pairs(hashes, 1), 2), F.slice(hashes, 5, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    whole = F.slice(fives, 1, F.greatest(F.size(hashes) - 4, F.lit(0)))
    return F.slice(F.sort_array(F.array_distinct(whole)), 1, SKETCH)


def _line(line: Column) -> Column:
    """Hashes of a line as it is and normalised, and the characters of its words.

    Normalised lines are in lower case, without white space, and each digit is a 0.
    """
    return F.struct(
        F.xxhash64(line).alias("exact"),
        F.xxhash64(F.translate(F.lower(line), "123456789" + SPACES, "0" * 9)).alias("line"),
        F.length(F.translate(line, SPACES, "")).cast("bigint").alias("n"),
    )


def measure(docs: DataFrame, host: str) -> DataFrame:
    """All that the rules need of each text, read once.

    Returns ``doc_id``, ``host``, ``document`` (hash of the whole text), ``sketch`` (the smallest
    hashes of its five-word runs), ``lines`` (those with a word) and the measures of each text on its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    of_words = let(
        F.transform(words(text), lambda word: F.xxhash64(word)),
        lambda h: F.struct(F.size(h).cast("bigint").alias("n_words"), repeated_words(h).alias("n_repeat_words"), _sketch(h).alias("sketch")),
    )
    lines = F.filter(F.transform(F.split(text, "\n"), _line), lambda x: x["n"] > 0)
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint")
    # A generated row is computed once; a plain column would be anew for each field taken from it.
    parsed = F.inline(F.array(F.struct(of_words.alias("of_words"), lines.alias("lines"), symbols.alias("n_symbols"), F.xxhash64(text).alias("document"))))
    exact = F.transform("lines", lambda x: x["exact"])
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), parsed).select(
        "doc_id",
        "host",
        "of_words.n_words",
        F.aggregate("lines", F.lit(0).cast("bigint"), lambda total, x: total + x["n"]).alias("word_chars"),
        "n_symbols",
        (F.size(exact) - F.size(F.array_distinct(exact))).cast("bigint").alias("n_dup_lines"),
        "of_words.n_repeat_words",
        "document",
        "of_words.sketch",
        F.array_distinct(F.transform("lines", lambda x: F.struct(x["line"].alias("line"), x["n"].alias("n")))).alias("lines"),
    )


def alike(a: Column, b: Column, least: float = 0.8) -> Column:
    """Whether two texts share ``least`` of their runs of words, by their sketches.

    This is exact for texts of up to ``SKETCH`` different runs and an estimate for longer ones.
    """
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    both = F.array_intersect(a, b)
    return let(smallest, lambda s: (F.size(s) > 0) & (F.size(F.array_intersect(s, both)) >= least * F.size(s)))


def _frequent(lines: DataFrame, document: str, max_documents: int) -> DataFrame:
    """``host``, ``line`` and ``documents`` of lines that stand in more than ``max_documents``."""
    each = lines.select("host", "line", document).distinct()
    return each.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents)


def common_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """``row``, ``host``, ``line``, ``n`` of all lines that stand in more than ``max_documents`` documents.

    Different texts are counted first.  Only texts with a line above the limit can be near copies that
    matter.  Near copies agree in their rarest such line, but for the few whose own is changed, so each
    text is compared with one other that has the same rarest line.  Those alike count as one document,
    all others one by one, and the lines are counted again.
    """
    lines = measured.select("row", "host", "document", F.inline("lines"))
    held = lines.join(_frequent(lines, "document", max_documents), ["host", "line"]).checkpoint()
    rarest = held.groupBy("row").agg(F.min(F.struct("documents", "line"))["line"].alias("rarest"))
    marked = measured.select("row", "host", "document", "sketch").join(rarest, "row")
    first = marked.groupBy("host", "rarest").agg(F.min_by("sketch", "document").alias("first"))
    counted = F.when(alike(F.col("sketch"), F.col("first")), F.col("rarest")).otherwise(F.col("document")).alias("counted")
    groups = marked.join(first, ["host", "rarest"]).select("row", counted)
    common = _frequent(held.join(groups, "row"), "counted", max_documents)
    return held.select("row", "host", "line", "n").join(common.select("host", "line"), ["host", "line"])


def judge(docs: DataFrame, host: str = "source", max_documents: int = 10, min_left: float = 0.3) -> DataFrame:
    """Measure every document and decide whether to keep it.

    A document fails the basic rules with fewer than 20 words, or with more than 30 % of its words
    in repeated windows of 8 words.  It is depleted if common lines of its host hold more than
    ``1 - min_left`` of the characters in its different lines.  ``docs`` needs ``doc_id``, ``text``
    and the column ``host``; other columns are ignored.  Null texts are empty and a null host is a
    host of its own.  Every row is judged on its own, also where ids repeat or are null.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``share_left`` and ``kept``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = measure(docs, host).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    held = common_lines(measured, max_documents).groupBy("row").agg(F.sum("n").alias("common_chars"))
    total = F.greatest(F.col("word_chars"), F.lit(1))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measured.drop("host", "document", "sketch", "lines")
        .join(held, "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("share_left", 1 - F.coalesce("common_chars", F.lit(0)) / total)
        .withColumn("kept", ~failed & (F.col("share_left") >= min_left))
        .drop("row", "common_chars")
    )


def keep_good(docs: DataFrame, host: str = "source", max_documents: int = 10, min_left: float = 0.3) -> DataFrame:
    """``docs`` without the documents that ``judge`` rejects.

    Rows without an id stay, and so do rows that share an id with a good one.
    """
    rejected = judge(docs, host, max_documents, min_left).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
