"""The command-line runner lists every job and writes a result."""

import os
import tempfile

from docweave.__main__ import main
from tests.conftest import data_dir


def test_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(), "stats")
    main(["corpus_stats", data_dir("sf0.01"), "--output", out])
    assert spark.read.parquet(out).count() == 1
