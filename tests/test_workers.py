"""Jobs run on workers that have no copy of the package on their path."""

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_elsewhere(folder, code):
    """Run ``code`` with a session whose workers start in ``folder``; only the main process knows the package."""
    program = f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        from pyspark.sql import functions as F
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
            "spark.checkpoint.dir", {str(folder)!r}).config("spark.sql.shuffle.partitions", "2").getOrCreate()
    """
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(program) + textwrap.dedent(code)], cwd=folder, env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout.split()


def test_unbundling_and_delivery(tmp_path, sf001):
    out = run_elsewhere(tmp_path, f"""
        from logtide.plans import delivery, records
        print(records.split_records(spark, {sf001!r}).count() > 0, delivery.deliver_batches(spark, {sf001!r}).count() > 0)
    """)
    assert out == ["True", "True"]
