"""Log template mining: learn message templates from log bodies and label every line.

Variable-looking tokens are masked first: JSON strings, UUIDs, long hex ids, IP addresses, numbers.
Lines of the same shape (number of tokens, first token and the keys of embedded JSON) are then
compared position by position. A word stays in the template where a good share of these lines have it,
as in clustering by frequent words; any other word becomes a wildcard ``<*>``. So unlike messages of
one shape keep templates of their own. All steps are Spark aggregations over exploded tokens, combined
map-side, so no group of lines is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import session
from logtide.operators import decode as dec
from logtide.plans.logs import DEFAULT_ENV, DEFAULT_YEAR, _lines, once

WILDCARD = "<*>"
# A word stays in a template if at least this share of the lines of its shape, and this many, have it there.
LEAST_SHARE = 0.1
LEAST_LINES = 3
# Masks applied in order: placeholder and pattern. The first takes JSON's strings, but not its keys.
MASKS = [
    ("$1<str>", r'([:\[,]\s*)"[^"\\]*+(?:\\.[^"\\]*+)*+"(?!\s*:)'),
    ("<uuid>", r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b"),
    ("<ip>", r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b"),
    ("<hex>", r"\b(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{8,}\b"),
    ("<num>", r"(?<![A-Za-z_])[-+]?[0-9]+(?:\.[0-9]+)?(?![A-Za-z_])"),
]


def masked_tokens(text) -> F.Column:
    masked = text
    for placeholder, pattern in MASKS:
        masked = F.regexp_replace(masked, pattern, placeholder)
    return F.filter(F.split(masked, r"\s+"), lambda t: t != "")


def mine_templates(lines: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Label each row with ``template`` and ``template_id`` learned from ``text_col``.

    ``params`` lists the masked line's words at the wildcards. A null text counts as empty.
    """
    rows = lines.select(F.col(id_col).alias("__id"), masked_tokens(F.coalesce(F.col(text_col), F.lit(""))).alias("tokens"))
    keys = F.filter("tokens", lambda t: t.endswith('":'))
    rows = rows.withColumn("shape", F.xxhash64(F.size("tokens"), F.get("tokens", F.lit(0)), keys))
    words = rows.select("shape", F.posexplode("tokens").alias("pos", "token")).groupBy("shape", "pos", "token").agg(F.count(F.lit(1)).alias("n"))
    # At most 1 / LEAST_SHARE words stay per position, so a shape's row is no longer than a few of its lines.
    totals = words.where("pos = 0").groupBy("shape").agg(F.sum("n").alias("lines"))
    stays = (F.col("n") == F.col("lines")) | ((F.col("n") >= LEAST_LINES) & (F.col("n") >= LEAST_SHARE * F.col("lines")))
    fixed = (
        words.join(totals, "shape").groupBy("shape", "pos").agg(F.collect_list(F.when(stays, F.col("token"))).alias("words"))
        .groupBy("shape").agg(F.sort_array(F.collect_list(F.struct("pos", "words")))["words"].alias("fixed"))
    )
    joined = rows.join(session.cut_lineage(fixed), "shape", "left")
    is_fixed = lambda t, i: F.array_contains(F.get("fixed", i), t)
    labelled = joined.select(
        "__id", F.concat_ws(" ", F.transform("tokens", lambda t, i: F.when(is_fixed(t, i), t).otherwise(WILDCARD))).alias("template"),
        F.filter("tokens", lambda t, i: ~is_fixed(t, i)).alias("params"))
    return labelled.select(F.col("__id").alias(id_col), F.xxhash64("template").alias("template_id"), "template", "params")


def log_template_mining(spark: SparkSession, base: str) -> DataFrame:
    """Templates learned from log bodies (the whole line when it does not decode), per line."""
    lines = _lines(spark, base).select("line_id", "line")
    logs = dec.decode_logs(lines, DEFAULT_ENV, DEFAULT_YEAR, col="line", keep=["line_id", "line"])
    texts = logs.select("line_id", F.coalesce(F.col("rawlog"), F.col("line")).alias("text"))
    return once(mine_templates(texts, "line_id", "text"))
