"""The build: files to extractions, graphs, flat components, vectors and the search index.

Every model stage is written as a stage table before anything reads it again, so no action
calls a model twice for the same input. The providers default to the offline stand-ins of
`docweave.functions.providers`; pass real ones to run with hosted models.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.providers import QUERY_INSTRUCTION, HashingEmbedder, HeaderDocumentModel, HeuristicGraphModel, KeywordTextModel
from docweave.operators import extraction as X
from docweave.operators import files as FL
from docweave.operators import models as M
from docweave.operators.current import latest_rows
from docweave.operators.graph import flatten_components
from docweave.operators.index import build_search_index
from docweave.operators.search import prepare_queries
from docweave.operators.text_vectors import Directions, learn
from docweave.plans.tables import Dataset
from docweave.sources.objects import scan_objects
from docweave.schemas import COMPONENT_EMBEDDINGS, CONTEXT_EMBEDDINGS, SEARCH_INDEX
from docweave.sources.store import KeyedTable, StageTable, dataset_workspace


def _ws(spark: SparkSession, tables_dir: str, workspace: str | None) -> str:
    return workspace or dataset_workspace(spark, tables_dir)


def generate_text(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Ask the text model, for each prepared query, whether it concerns a technical topic.

    One completion per prompt at temperature 0 with at most 1024 output tokens; failed calls
    stay as rows with an error.
    """
    queries = prepare_queries(Dataset(spark, tables_dir).table("search_queries")).select("query_id", "query")
    prompts = queries.withColumn("prompt", F.concat(F.lit(M.CLASSIFY_PROMPT), F.col("query")))
    return M.generate_text(prompts, "prompt", model or KeywordTextModel(), temperature=0.0, max_output_tokens=1024)


def _extract(spark: SparkSession, files: DataFrame, ws: str, model, require_gs: bool = True) -> DataFrame:
    StageTable(spark, f"{ws}/build/registered_files").write(FL.register_pdf_objects(files, require_gs))
    # A file's status follows from its own row, so its content stays in the scan task. Spark limits the
    # bytes of a batch that it hands to the model, so large files pass a few at a time.
    ok = files.filter(FL.is_pdf_name(F.col("uri")) & (FL.pdf_status(require_gs) == "ok"))
    return StageTable(spark, f"{ws}/build/text_extractions").write(M.extract_documents(ok, model or HeaderDocumentModel()))


def extract_documents(spark: SparkSession, tables_dir: str, workspace: str | None = None, model=None) -> DataFrame:
    """Turn each registered readable PDF into an extraction row and write the extraction table."""
    files = Dataset(spark, tables_dir).table("patent_files")
    return _extract(spark, files, _ws(spark, tables_dir, workspace), model)


def _graphs(spark: SparkSession, extractions: DataFrame, ws: str, model) -> DataFrame:
    current = latest_rows(X.as_current_extractions(extractions), ["uri"], ["extracted_at"])
    texts = X.consolidate_text(current)
    return StageTable(spark, f"{ws}/build/knowledge_graphs").write(M.extract_knowledge_graph(texts, model or HeuristicGraphModel()))


def extract_knowledge_graph(spark: SparkSession, tables_dir: str, workspace: str | None = None, model=None) -> DataFrame:
    """Generate a component graph from each good current extraction and write the graph table."""
    extractions = Dataset(spark, tables_dir).table("text_extractions")
    return _graphs(spark, extractions, _ws(spark, tables_dir, workspace), model)


def _embed_components(spark: SparkSession, graphs: DataFrame, ws: str, embedder) -> DataFrame:
    flat = flatten_components(latest_rows(graphs, ["uri"], ["generated_at"]))
    vectors = M.embed_text(flat.select("uri", "component_pos", "component_name", "component_function"),
                           "component_function", embedder or HashingEmbedder(), "function_vector")
    return StageTable(spark, f"{ws}/build/component_embeddings").write(vectors.withColumn("embedded_at", F.current_timestamp()))


def embed_component_functions(spark: SparkSession, tables_dir: str, workspace: str | None = None, embedder=None) -> DataFrame:
    """Embed each current flat component's function text; write the component vector table."""
    graphs = Dataset(spark, tables_dir).table("knowledge_graphs")
    return _embed_components(spark, graphs, _ws(spark, tables_dir, workspace), embedder)


def _embed_context(spark: SparkSession, extractions: DataFrame, ws: str, embedder) -> DataFrame:
    current = latest_rows(X.as_current_extractions(extractions), ["uri"], ["extracted_at"]).filter(F.col("error").isNull())
    context = F.concat_ws("\n\n", F.col("title"), F.col("abstract"))
    vectors = M.embed_text(current.select("uri", context.alias("context")), "context", embedder or HashingEmbedder(), "context_vector")
    return StageTable(spark, f"{ws}/build/context_embeddings").write(
        vectors.select("uri", "context_vector", F.current_timestamp().alias("embedded_at"), "error"))


def embed_document_context(spark: SparkSession, tables_dir: str, workspace: str | None = None, embedder=None) -> DataFrame:
    """Embed each good current extraction's title and abstract; write the document vector table."""
    extractions = Dataset(spark, tables_dir).table("text_extractions")
    return _embed_context(spark, extractions, _ws(spark, tables_dir, workspace), embedder)


def embed_queries(spark: SparkSession, tables_dir: str, embedder=None, instruction: str = QUERY_INSTRUCTION) -> DataFrame:
    """Embed each prepared query after the fixed task instruction."""
    queries = prepare_queries(Dataset(spark, tables_dir).table("search_queries").select("query_id", "query"))
    return M.embed_text(queries, F.concat(F.lit(instruction), F.col("query")), embedder or HashingEmbedder(), "query_vector")


def run_build(spark: SparkSession, files: DataFrame, workspace: str, document_model=None, graph_model=None,
              embedder=None, weight: float = 0.7, require_gs: bool = True) -> DataFrame:
    """Files to the search index: register, extract, graphs, flatten, embed and blend, each stored."""
    extractions = _extract(spark, files, workspace, document_model, require_gs)
    graphs = _graphs(spark, extractions, workspace, graph_model)
    StageTable(spark, f"{workspace}/build/patent_components_flat").write(
        flatten_components(latest_rows(graphs, ["uri"], ["generated_at"])))
    comps = _embed_components(spark, graphs, workspace, embedder)
    ctx = _embed_context(spark, extractions, workspace, embedder)
    return StageTable(spark, f"{workspace}/build/component_search_index").write(build_search_index(comps, ctx, weight))


def corpus_build(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The whole build from the listed files to the search index, writing every stage."""
    files = Dataset(spark, tables_dir).table("patent_files")
    return run_build(spark, files, _ws(spark, tables_dir, workspace))


def corpus_build_from_folder(spark: SparkSession, pdf_dir: str, workspace: str) -> DataFrame:
    """The same build starting from a folder of PDF files read with the binary-file source."""
    return run_build(spark, scan_objects(spark, pdf_dir), workspace, require_gs=False)


def incremental_corpus_build(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                             document_model=None, graph_model=None, embedder=None, weight: float = 0.7,
                             buckets: int = 32) -> DataFrame:
    """The build for files new or changed since the last run; returns the whole current index.

    A file is left alone when its content has the digest stored at its last successful build.
    Each stage's new rows replace the stored rows of the same documents, and only the touched
    documents' index rows are blended anew. Documents that are no longer listed leave the index.
    A document on which a model failed is tried again on the next run.
    """
    ws = f"{_ws(spark, tables_dir, workspace)}/incremental-build"
    files = Dataset(spark, tables_dir).table("patent_files")
    seen = KeyedTable(spark, f"{ws}/built_documents", "uri", buckets)
    # Files without content get a fixed marker, so an unchanged unreadable file also matches.
    digests = files.select("uri", F.coalesce(F.sha2("content", 256), F.lit("no content")).alias("digest"))
    known = seen.read(_SEEN)
    gone = known.filter(~F.col("digest").eqNullSafe(F.lit(_REMOVED))).join(files.select("uri"), "uri", "left_anti")
    changed = digests.join(known, ["uri", "digest"], "left_anti").unionByName(gone.select("uri", F.lit(_REMOVED).alias("digest")))
    fresh_keys = StageTable(spark, f"{ws}/staging/fresh").write(changed)
    fresh = files.join(fresh_keys.select("uri"), "uri", "left_semi")
    extractions = _extract(spark, fresh, ws, document_model)
    graphs = _graphs(spark, extractions, ws, graph_model)
    comps = _embed_components(spark, graphs, ws, embedder)
    ctx = _embed_context(spark, extractions, ws, embedder)
    vectors = KeyedTable(spark, f"{ws}/component_vectors", "uri", buckets)
    contexts = KeyedTable(spark, f"{ws}/context_vectors", "uri", buckets)
    index = KeyedTable(spark, f"{ws}/component_search_index", "uri", buckets)
    touched = vectors.buckets_of(fresh_keys) | contexts.buckets_of(fresh_keys)
    # Every fresh document's old rows go, whether or not it still yields new ones (a file that
    # became unreadable leaves the index, as in a full build).
    vectors.replace(comps.select(*COMPONENT_EMBEDDINGS.fieldNames()), COMPONENT_EMBEDDINGS, keys=fresh_keys, touched=touched)
    contexts.replace(ctx.select(*CONTEXT_EMBEDDINGS.fieldNames()), CONTEXT_EMBEDDINGS, keys=fresh_keys, touched=touched)
    blended = build_search_index(vectors.read_for(fresh_keys, COMPONENT_EMBEDDINGS, touched),
                                 contexts.read_for(fresh_keys, CONTEXT_EMBEDDINGS, touched), weight)
    index.replace(blended, SEARCH_INDEX, keys=fresh_keys, touched=touched)
    failed = extractions.select("uri", "error")
    for stage in (graphs, comps, ctx):
        failed = failed.unionByName(stage.select("uri", "error"))
    failed = failed.filter(F.col("error").isNotNull()).select("uri", F.lit(True).alias("failed")).distinct()
    built = fresh_keys.join(failed, "uri", "left").select(
        "uri", F.when(F.col("failed").isNull(), F.col("digest")).alias("digest"), F.current_timestamp().alias("built_at"))
    seen.merge_latest(built, ["uri"], ["built_at"], _SEEN, touched)
    return index.read(SEARCH_INDEX)


# The digest of a document's last build: null after a failure, and this mark once its file is gone.
_REMOVED = "removed"
_SEEN = T.StructType([T.StructField("uri", T.StringType()), T.StructField("digest", T.StringType()), T.StructField("built_at", T.TimestampType())])


def learned_directions(spark: SparkSession, tables_dir: str, workspace: str) -> tuple[DataFrame, Directions]:
    """Vectors of all extracted documents, learned from their own words, and the embedder that gives new texts theirs."""
    docs = Dataset(spark, tables_dir).current_extractions("title", "abstract", "text", "error").filter(F.col("error").isNull())
    docs = StageTable(spark, f"{workspace}/learned/documents").write(docs.select("uri", F.concat_ws("\n", "title", "abstract", "text").alias("words")))
    return learn(docs, "uri", F.col("words"), f"{workspace}/learned")


def learn_text_vectors(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Learn document vectors from the corpus, and store the directions for texts to come."""
    ws = _ws(spark, tables_dir, workspace)
    vectors, directions = learned_directions(spark, tables_dir, ws)
    table = pd.DataFrame({"word": directions.words, "rarity": directions.rarity, "direction": directions.basis.tolist()})
    StageTable(spark, f"{ws}/word_directions").write(spark.createDataFrame(table, "word string, rarity double, direction array<double>"))
    return StageTable(spark, f"{ws}/text_vectors").write(vectors)


def stored_directions(spark: SparkSession, workspace: str) -> Directions:
    """The embedder that an earlier run of `learn_text_vectors` stored."""
    table = StageTable(spark, f"{workspace}/word_directions").read().toPandas()
    return Directions(table["word"].tolist(), table["rarity"].to_numpy(), np.vstack(table["direction"]))
