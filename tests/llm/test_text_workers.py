"""Text operators run on workers that have no copy of the package on their path."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
PROGRAM = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.checkpoint.dir", sys.argv[2]).config("spark.sql.shuffle.partitions", "2").getOrCreate()
from logtide.llm import fingerprints, jaccard_join, language, near_copies, repeated_spans, spelling
from logtide.llm.common import prepare
docs = prepare(spark).createDataFrame([(k, "some words that all of these texts have in common, by the dozen " * 2, "en") for k in range(9)],
                                      "doc_id long, text string, lang string")
print(fingerprints.fingerprints(docs).count(), jaccard_join.similar_documents(docs).count(), near_copies.near_copies(docs).count(),
      spelling.spelling_variants(spelling.count_words(docs)).count(), repeated_spans.drop_repeated_spans(docs.select("doc_id", "text")).count(),
      language.identify(docs, language.fit(docs)).count())
"""


def test_text_operators_need_no_installed_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", PROGRAM, ROOT, str(tmp_path)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=400)
    assert done.returncode == 0, done.stderr[-3000:]
    assert done.stdout.split() == ["9", "9", "9", "1", "9", "9"]
