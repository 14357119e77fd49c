"""Corpus operators over the stored tables, each a function of (spark, tables_dir).

They run with the operators' default parameters over whole tables and return digests that two runs
can be compared by.  Places in texts count code points.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bpe, decontaminate, likelihood, mixing, pages, personal, quality, repeats, resampling, search, secrets, simhash, urls

#: Hosts and paths judged by hand.
URL_RULES = (
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)

#: Words in host names that mark their pages as bad.
BAD_NAMES = r"(?i)(?:^|[.-])(?:ads|adult|bets|casino|pills|porn|spam)(?:[.-]|$)"

#: Levels of the mixing tree.  The domain of a source is its name without the number.
MIX_LEVELS = {
    "domain": "regexp_extract(source, '^([^0-9]*)', 1)",
    "language": "lang",
    "origin": "source",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and the items they come from."""
    found = decontaminate.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return pages.extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and all places."""
    found = personal.find_personal(table(spark, tables_dir, "documents").select("doc_id", "text"))
    strict = F.filter("spans", lambda s: s["kind"].isin(*personal.STRICT))
    return found.select("doc_id", *map(_count, personal.STRICT), F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat passages of documents with smaller ids."""
    kept = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether to keep it."""
    return quality.judge(table(spark, tables_dir, "documents"))


def secret_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and all places."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", _count("assign"), _count("access"), _count("hex"), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by rules and the reputation of its host.

    Pages have no stored labels.  One counts as bad if its host is named for spam or if more than
    2 % of its html are characters that spam strews between words.
    """
    html = F.col("html")
    strewn = F.length(html) - F.length(F.translate(html, "%*$#", ""))
    bad = urls.url_parts(F.col("url"))[0].rlike(BAD_NAMES) | F.coalesce(50 * strewn > F.length(html), F.lit(False))
    return urls.judge_urls(table(spark, tables_dir, "pages").withColumn("bad", bad), URL_RULES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of each document in a mix that gives all sources of a language equal weight."""
    return mixing.mix(table(spark, tables_dir, "documents"), MIX_LEVELS)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near copies."""
    found = simhash.simhash_components(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of each document under a model of all documents."""
    return likelihood.score_texts(table(spark, tables_dir, "documents"))


def byte_tokens(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Number and digests of each document's tokens and of the text they decode to.

    ``ranks_file`` defaults to the vocabulary for many languages in the folder ``TOKENIZER_DIR``.
    """
    ranks = bpe.read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode_tokens(bpe.encode_texts(table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.expr("bigint(octet_length(ids) / 4)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark."""
    return resampling.draw_like(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
