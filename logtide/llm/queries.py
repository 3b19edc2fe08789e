"""Reports of the text operators over the stored tables; each takes ``(spark, base)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import session
from logtide.llm import decontaminate, jaccard_join, language, line_windows, mixture, near_copies, repeated_spans, warc
from logtide.llm.common import prepare, read


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and report each page's record."""
    pages = read(spark, base, "pages")
    path = session.work_path(spark, "llm", "warc")
    warc.write_archives(pages, path)
    return (
        warc.read_chunks(spark, path).where("is_last")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
    )


def lines_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that repeat an earlier run of three lines."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    return line_windows.drop_repeated_lines(docs)


def quality(spark: SparkSession, base: str) -> DataFrame:
    """Sampling weight per labelled document: good ones come up four times as often as bad ones."""
    labels = read(spark, base, "labels").where("doc_id is not null")
    return labels.groupBy("doc_id").agg(F.max("quality").alias("good")).select(
        F.col("doc_id").alias("labelled_id"), F.when(F.col("good") == 1, 2.0).when(F.col("good") == 0, 0.5).alias("preference"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a weighted mixture of the sources takes."""
    docs = read(spark, base, "documents").select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    docs = docs.join(quality(spark, base), F.col("doc_id") == F.col("labelled_id"), "left")
    mixed = mixture.mix_sources(docs, F.col("size"), F.col("preference"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its class of near copies and its number of links to other texts."""
    return jaccard_join.similar_documents(read(spark, base, "documents"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, by a model that a third of them had no part in."""
    docs = read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark passage, verbatim or reworded, with the passage's id."""
    return decontaminate.find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))


def repeated_spans_removed(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the spans of 50 bytes or more that an earlier one holds too."""
    kept = repeated_spans.drop_repeated_spans(read(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies_found(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its number of shingles, its group of near copies and whether it is the one kept."""
    return near_copies.near_copies(read(spark, base, "documents"))
