"""Corpus queries over the stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import chat, lines, mixing, periods, phrases, quality, simhash, substrings, tokens, toxicity, urls, vectors, whitening
from tripwise.llm.lineage import stored
from tripwise.sources.tables import read_table


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash over 3-word shingles, at most 3 bits apart."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document when the sources are mixed to weighted shares of 150% of all words."""
    mix = mixing.mixture_copies(read_table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, max_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document under the word-level byte-pair encoding, and whether it exceeds 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.token_counts(read_table(spark, root, "documents"), tokenizer, limit=2048)


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside a held-out fifth."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every web page without the lines that over a hundredth of its host's pages share."""
    pages = read_table(spark, root, "pages")
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)", 1))
    # Stored once, since counting lines and removing them would each parse every page.
    pages = stored(pages.select("page_id", host.alias("host"), lines.visible_lines(F.col("html")).alias("text")), "visible-text")
    cleaned = lines.drop_site_boilerplate(pages.withColumn("before", F.length("text")), F.col("host"), "text")
    return cleaned.select("page_id", "host", "text", (F.col("before") - F.length("text")).alias("removed_chars"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Share of every document's words that repeat 13-word windows of benchmark items."""
    found = phrases.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), width=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        phrases.items_digest(F.col("item_ids")).alias("items_sha256"), "contaminated",
    )


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that no longer one contains, in chat markup."""
    return chat.render_conversations(read_table(spark, root, "conversations"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every web page by address rules and, where none fits, by its path template."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return urls.judge_urls(read_table(spark, root, "pages"), rules)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector id."""
    return vectors.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document when each repeated 200-byte string is removed."""
    docs = substrings.repeated_spans(read_table(spark, root, "documents"), length=200)
    kept = substrings.outside_spans("text", "spans.start", "spans.stop")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"),
    )


def periodic_word_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the most repeated one, and digests.

    ``runs_sha256`` covers a line ``start,length,period`` for every run, ``collapsed_sha256`` the
    text with each run cut to its first period.
    """
    docs = periods.with_periodic_runs(docs.select("doc_id", "text"), min_length=24, min_periods=3)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = docs.withColumn("top", periods.most_repeated(F.col("runs")))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside a held-out third."""
    return quality.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every stored vector."""
    return whitening.whiten(read_table(spark, root, "embeddings"), components=4, steps=256)
