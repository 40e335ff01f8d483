"""Executors need no copy of this package."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # this process alone finds the package
from pyspark.sql import functions as F
from clientele.session import build_session
from clientele.llm.language_model import score_texts
from clientele.llm.similarity_join import group_similar
spark = build_session("local[2]", 2)
docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "A b c d e f g")], "doc_id bigint, text string")
assert all(r.score < 0 for r in score_texts(docs, F.lit(True), bits=1 << 16).collect())
assert [r.component_id for r in group_similar(docs).collect()] == [1, 1]
"""


def test_jobs_run_where_workers_cannot_import_the_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, ROOT], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]
