"""A training corpus from raw documents, in stages that each write their result.

``run(spark, base)`` reads ``<base>/documents.parquet`` and applies the stages in order. Each one
takes (spark, docs, base) and returns the documents that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import decontaminate, jaccard_join, language, line_windows, mixture, queries
from logtide.llm.common import prepare, read, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def in_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in one of the languages that their own labels teach; texts without letters go.

    Where no document names its language, none is rejected for another reason than having no letter.
    """
    prepare(spark)
    model = language.fit(docs)
    if not model.languages:
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs.select(*COLUMNS), model).where("not rejected").select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Lines that repeat an earlier run of lines go; documents of which nothing is left go too."""
    prepare(spark)
    cleaned = line_windows.drop_repeated_lines(docs.select(*COLUMNS))
    kept = cleaned.where("lines_removed = 0 or trim(text) != ''")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def marked(docs: DataFrame) -> DataFrame:
    """Documents with a ``mark`` of their id and text, so that decisions hit the rows they were made for.

    Ids may be null or shared by different texts; only rows equal in both have one mark.
    """
    return docs.select(*COLUMNS, F.xxhash64("doc_id", "text", F.lit("row")).alias("mark"))


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each class of near copies stays, the one with the smallest id; nulls come last."""
    prepare(spark)
    docs = marked(docs)
    classes = jaccard_join.similar_documents(docs, doc_id="mark").groupBy(F.col("doc_id").alias("mark")).agg(F.min("class_id").alias("class_id"))
    ids = docs.groupBy("mark").agg(F.min("doc_id").alias("doc_id"))  # rows of one mark have one id
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "mark")
    kept = ids.join(classes, "mark").groupBy("class_id").agg(F.min(order).alias("first")).select("first.mark")
    return docs.hint("merge").join(kept, "mark").dropDuplicates(["mark"]).select(*COLUMNS)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    docs = marked(docs)
    leaks = decontaminate.find_leaks(docs.drop("doc_id").withColumnRenamed("mark", "doc_id"), read(spark, base, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("mark")).distinct(), "mark", "left_anti").select(*COLUMNS)


def mixed_by_source(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with the number of words that the mixture takes of each; those not taken go.

    The mixture is drawn on ids and sizes alone, and what it takes is joined to the texts once.
    """
    prepare(spark)
    docs = marked(docs)
    sizes = docs.select("mark", "doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    rated = sizes.join(queries.quality(spark, base), F.col("doc_id") == F.col("labelled_id"), "left")
    mixed = mixture.mix_sources(rated, F.col("size"), F.col("preference"), doc_id="mark")
    taken = mixed.where("taken > 0").select("mark", "size", "source_size", "target", "taken").dropDuplicates(["mark"])
    return docs.hint("merge").join(taken, "mark").select(*COLUMNS, "size", "source_size", "target", "taken")


STAGES = [
    ("language", in_known_languages),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_benchmark_leaks),
    ("source mixture", mixed_by_source),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of ``base``; every stage's result is written and read back."""
    docs = read(spark, base, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base), "pipeline")
    return docs
