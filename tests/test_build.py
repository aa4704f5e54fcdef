"""The build stages run end to end with the offline providers and keep failing rows."""

import math

from pyspark.sql import functions as F

from docweave.functions.providers import HeaderDocumentModel
from docweave.operators import models as M
from docweave.plans import build
from docweave.plans.tables import Dataset
from tests.conftest import data_dir


def test_corpus_build(spark, workspace):
    d = data_dir("sf0.01")
    index = build.corpus_build(spark, d, workspace=workspace)
    rows = index.collect()
    assert rows and all(r["combined_vector"] is None or len(r["combined_vector"]) == 64 for r in rows)
    files = Dataset(spark, d).table("patent_files")
    pdfs = files.filter(F.lower(F.substring_index("uri", "/", -1)).endswith(".pdf") & F.col("content").isNotNull()
                        & (F.substring("content", 1, 5) == F.lit(bytearray(b"%PDF-"))))
    assert {r["uri"] for r in rows} <= {r["uri"] for r in pdfs.collect()}


def test_extraction_keeps_failures(spark):
    class Flaky(HeaderDocumentModel):
        def extract(self, contents):
            if any(c.startswith(b"%PDF-bad") for c in contents):
                raise ValueError("cannot read")
            return super().extract(contents)

    # made-up file bytes for the test
    objects = spark.createDataFrame([("gs://b/a.pdf", b"%PDF-1.7\nTitle: A\nApplicant: X\n\nbody"),
                                     ("gs://b/b.pdf", b"%PDF-bad")], "uri string, content binary")
    got = {r["uri"]: r for r in M.extract_documents(objects, Flaky()).collect()}
    assert got["gs://b/a.pdf"]["title"] == "A" and got["gs://b/a.pdf"]["applican"] == "X" and got["gs://b/a.pdf"]["error"] is None
    assert got["gs://b/b.pdf"]["error"] and got["gs://b/b.pdf"]["text"] is None


def test_queries_and_texts(spark):
    d = data_dir("sf0.01")
    vecs = build.embed_queries(spark, d).collect()
    assert vecs and all(r["query_vector"] is None or math.isclose(sum(x * x for x in r["query_vector"]), 1.0) for r in vecs)
    answers = build.generate_text(spark, d).collect()
    assert len(answers) == len(vecs) and all(r["response"] in ("Yes", "No") and r["error"] is None for r in answers)


def test_build_from_a_folder_of_files(spark, workspace):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="pdfs-")
    # made-up documents in the header layout the offline document model reads
    docs = {
        "A-1.pdf": "Title: Pump for fluid handling\nApplicant: Acme\nAbstract: A pump.\n"
                   "Figure: FIG. 1 shows the pump housing in a side view.\nFigure: FIG. 2 shows the valve in a top view.\n\n"
                   "The pump housing holds the valve. The valve seals the pump housing.",
        "B-2.PDF": "Title: Lens for optics\nApplicant: Bolt\nAbstract: A lens.\nFigure: FIG. 1 shows the lens in a top view.\n\n"
                   "The lens focuses light.",
    }
    for name, text in docs.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"%PDF-1.7\n" + text.encode("utf-8"))
    with open(os.path.join(folder, "notes.txt"), "wb") as fh:
        fh.write(b"not a pdf")
    index = build.corpus_build_from_folder(spark, folder, workspace).collect()
    got = sorted((r["uri"].rsplit("/", 1)[-1], r["component_name"]) for r in index)
    assert got == [("A-1.pdf", "pump housing"), ("A-1.pdf", "valve"), ("B-2.PDF", "lens")]
    assert all(r["combined_vector"] is not None and len(r["combined_vector"]) == 64 for r in index)


def test_incremental_build_skips_unchanged_files(spark, workspace):
    d = data_dir("sf0.01")
    first = {(r["uri"], r["component_pos"]): r["combined_vector"] for r in build.incremental_corpus_build(spark, d, workspace=workspace).collect()}
    full = {(r["uri"], r["component_pos"]): r["combined_vector"] for r in build.corpus_build(spark, d, workspace=workspace + "/full").collect()}
    assert first == full and first
    again = {(r["uri"], r["component_pos"]): r["combined_vector"] for r in build.incremental_corpus_build(spark, d, workspace=workspace).collect()}
    assert again == first
    fresh = spark.read.parquet(max(__import__("glob").glob(f"{workspace}/**/incremental-build/staging/fresh/v=*", recursive=True)))
    assert fresh.count() == 0
