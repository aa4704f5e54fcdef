"""Bad model output and changing files cost single rows, never a job."""

import json

import pytest
from pyspark.sql import functions as F

from docweave.functions.providers import HashingEmbedder, HeaderDocumentModel, HeuristicGraphModel
from docweave.functions.text import applicant_key
from docweave.operators import models as M
from docweave.operators.responses import parse_graph_reply
from docweave.plans import build
from docweave.sources.objects import scan_objects


# Replies made up for the test.
@pytest.mark.parametrize("reply", [
    '{"components": [{"component_name": "\\ud83d"}]}', '{"components": [], "x": ' + "[" * 200_000 + "]" * 200_000 + "}",
    '{"components": [], "x": NaN}',
])
def test_replies_that_cannot_be_stored_are_invalid(reply):
    parsed = parse_graph_reply(reply, None)
    assert parsed["reason"] and parsed["components"] is None


def test_a_rejected_text_costs_one_row(spark):
    class Picky(HashingEmbedder):
        def embed(self, texts):
            if "bad" in texts:
                raise ValueError("x" * 900)
            return super().embed(texts)

    rows = spark.createDataFrame([("pump",), ("bad",), (None,)], "t string")
    got = {r.t: (r.vector is not None, r.error) for r in M.embed_text(rows, "t", Picky()).collect()}
    assert got == {"pump": (True, None), "bad": (False, "ValueError: " + "x" * 900), None: (False, None)}


def test_a_completion_that_is_no_text_costs_one_row(spark):
    class Broken:
        def generate(self, prompts, temperature, max_output_tokens):
            return ["\ud83d" if p == "b" else "fine" for p in prompts]

    rows = spark.createDataFrame([("a",), ("b",)], "p string")
    got = {r.p: (r.response, bool(r.error)) for r in M.generate_text(rows, "p", Broken()).collect()}
    assert got == {"a": ("fine", False), "b": (None, True)}


def test_long_component_names_are_kept():
    name = "very " * 30 + "long housing"
    text = f"FIG. 1 shows the {name} in a side view. The {name} holds water."
    assert [c["component_name"] for c in json.loads(HeuristicGraphModel().generate([text])[0])["components"]] == [name]


def test_the_instruction_leaves_query_vectors_alone():
    e = HashingEmbedder()
    assert e.embed([build.QUERY_INSTRUCTION + "valve"]) == e.embed(["valve"])


def test_upper_case_files_are_listed(spark, tmp_path):
    for name in ("a.pdf", "B.PDF", "c.txt"):
        (tmp_path / name).write_bytes(b"%PDF-")
    assert {r.uri[-5:] for r in scan_objects(spark, str(tmp_path)).select("uri").collect()} == {"a.pdf", "B.PDF"}


def test_applicant_key_ignores_case_of_accented_greek(spark):
    rows = spark.createDataFrame([("Ναΐς",), ("Ναΐς".upper(),)], "a string")
    assert rows.select(applicant_key("a").alias("k")).distinct().count() == 1


def test_incremental_build_follows_its_files(spark, workspace, tmp_path):
    """A file changes, changes back, goes away, and a model fails in between: the index is always that of a full build."""
    def doc(part):
        # A made-up document in the layout that the offline document model reads.
        return (f"%PDF-1.7\nTitle: {part} optics\nApplicant: A\nAbstract: x\nFigure: FIG. 1 shows the {part} in a side view.\n\n"
                f"The {part} moves.").encode()

    class Graphs(HeuristicGraphModel):
        def __init__(self, down=False):
            self.down = down

        def generate(self, texts):
            if self.down:
                raise ConnectionError("made-up outage")
            return super().generate(texts)

    folder = tmp_path / "tables"
    folder.mkdir()

    def run(files, down=False):
        rows = [(f"gs://b/{k}.pdf", "application/pdf", len(v), None, v) for k, v in files.items()]
        frame = spark.createDataFrame(rows, "uri string, content_type string, size long, modified timestamp, content binary")
        frame.withColumn("modified", F.current_timestamp()).write.mode("overwrite").parquet(str(folder / "patent_files.parquet"))
        index = build.incremental_corpus_build(spark, str(folder), workspace=workspace, graph_model=Graphs(down))
        return {(r.uri[7:8], r.component_name) for r in index.collect()}

    assert run({"p": doc("pump"), "q": doc("lens")}) == {("p", "pump"), ("q", "lens")}
    assert run({"p": doc("valve"), "q": doc("lens")}) == {("p", "valve"), ("q", "lens")}
    assert run({"p": doc("pump"), "q": doc("lens")}) == {("p", "pump"), ("q", "lens")}
    assert run({"p": doc("pump"), "q": doc("lens")}, down=True) == {("p", "pump"), ("q", "lens")}
    assert run({"p": doc("pump")}) == {("p", "pump")}
    assert run({"p": doc("pump"), "r": doc("gear")}, down=True) == {("p", "pump")}
    assert run({"p": doc("pump"), "r": doc("gear")}) == {("p", "pump"), ("r", "gear")}
    assert run({"p": doc("pump"), "q": doc("lens"), "r": doc("gear")}) == {("p", "pump"), ("q", "lens"), ("r", "gear")}


def test_models_get_few_documents_at_once(spark):
    class Counting(HeaderDocumentModel):
        def extract(self, contents):
            return [doc | {"title": str(len(contents))} for doc in super().extract(contents)]

    class Graphs:
        def generate(self, texts):
            return [json.dumps({"invention_domain": str(len(texts)), "components": []})] * len(texts)

    # Files made up for the test.
    files = spark.range(1000).coalesce(1).select(F.col("id").cast("string").alias("uri"), F.lit(b"%PDF-\n\ntext").alias("content"))
    sizes = [int(r.title) for r in M.extract_documents(files, Counting()).collect()]
    assert len(sizes) == 1000 and max(sizes) <= 200
    texts = files.select("uri", F.lit("text").alias("consolidated_text"))
    sizes = [int(r.invention_domain) for r in M.extract_knowledge_graph(texts, Graphs()).collect()]
    assert len(sizes) == 1000 and max(sizes) <= 200
