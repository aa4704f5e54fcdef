"""Model stages as Spark jobs: text generation, classification, extraction, graphs, embeddings.

Each stage runs a provider inside `mapInPandas` over Arrow batches. A failing batch is retried
row by row so that one bad input costs one row an `error`, never the batch. Outputs of model
stages should be written (see `write_stage`) before reuse, so that later actions and retries
read stored rows instead of calling the model again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.providers import DocumentModel, Embedder, GraphModel, TextModel
from docweave.functions.text import patent_id_from_uri
from docweave.operators.responses import parse_graph_reply
from docweave.schemas import COMPONENTS, DOUBLE_VECTOR


def _require_text(value) -> None:
    """Raise when a provider's result holds text that is no valid Unicode, such as half a surrogate pair."""
    if isinstance(value, str):
        value.encode("utf-8")
    elif isinstance(value, dict):
        _require_text(list(value.values()))
    elif isinstance(value, list):
        for item in value:
            if not isinstance(item, float):
                _require_text(item)


def _call_rows(fn, inputs: list) -> tuple[list, list]:
    """Call a batch provider; on failure, call it per row and record each row's error."""
    def call(items):
        results = list(fn(items))
        _require_text(results)
        return results

    try:
        results = call(inputs)
        if len(results) != len(inputs):
            raise ValueError("provider returned a batch of another length")
        return results, [None] * len(inputs)
    except Exception:
        results, errors = [], []
        for item in inputs:
            try:
                results.append(call([item])[0])
                errors.append(None)
            except Exception as exc:
                results.append(None)
                errors.append(f"{type(exc).__name__}: {exc}".encode("utf-8", "backslashreplace").decode("utf-8"))
        return results, errors


# Documents that a model gets at once. Texts and graphs take many times their stored size as Python objects.
DOCUMENTS_AT_ONCE = 200


def _few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), DOCUMENTS_AT_ONCE):
            yield pdf.iloc[start:start + DOCUMENTS_AT_ONCE]


def generate_text(df: DataFrame, prompt_col: str, model: TextModel, temperature: float = 0.0,
                  max_output_tokens: int = 1024) -> DataFrame:
    """One completion per prompt row, adding `response` and `error` (rows are never dropped)."""
    schema = T.StructType(df.schema.fields + [T.StructField("response", T.StringType()), T.StructField("error", T.StringType())])

    def run(batches):
        for pdf in batches:
            prompts = pdf[prompt_col].tolist()
            responses, errors = _call_rows(lambda p: model.generate(p, temperature, max_output_tokens), prompts)
            pdf["response"], pdf["error"] = responses, errors
            yield pdf

    return df.mapInPandas(run, schema)


# Put before the user's text to decide whether a search of the patent corpus can help with it.
CLASSIFY_PROMPT = (
    "You guard a search engine over machine parts described in patents. It can only help people who want to know how a "
    "device, a material, a process or a program is built or works. If the request below is of that kind, answer yes; "
    "for anything else answer no. Request: "
)


def classify_technical(df: DataFrame, text_col: str, model: TextModel) -> DataFrame:
    """Ask the text model whether each text is technical; true when the answer contains 'yes'."""
    prompted = df.withColumn("_prompt", F.concat(F.lit(CLASSIFY_PROMPT), F.col(text_col)))
    answered = generate_text(prompted, "_prompt", model)
    return answered.drop("_prompt").withColumn(
        "is_technical", F.coalesce(F.lower(F.col("response")).contains("yes"), F.lit(False))
    )


EMBEDDED = T.StructType([T.StructField("vector", DOUBLE_VECTOR), T.StructField("error", T.StringType())])


def embed_text(df: DataFrame, text_col: str | Column, embedder: Embedder, out_col: str = "vector") -> DataFrame:
    """Add one vector per row of text with the embedder, in Arrow batches, and `error` where the
    embedder rejected the text (the vector is then null)."""

    @F.pandas_udf(EMBEDDED)
    def embed(texts: pd.Series) -> pd.DataFrame:
        vectors, errors = _call_rows(embedder.embed, [None if pd.isna(t) else t for t in texts])
        return pd.DataFrame({"vector": pd.Series(vectors, dtype=object), "error": pd.Series(errors, dtype=object)})

    col = F.col(text_col) if isinstance(text_col, str) else text_col
    # Not deterministic as far as the optimizer knows, so that the two fields cost one call.
    embedded = df.withColumn("_embedded", embed.asNondeterministic()(col))
    return embedded.withColumns({out_col: F.col("_embedded.vector"), "error": F.col("_embedded.error")}).drop("_embedded")


EXTRACTED = T.StructType(
    [
        T.StructField("applican", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("diagram_descriptions", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def extract_documents(objects: DataFrame, model: DocumentModel) -> DataFrame:
    """Turn each file's content into extraction rows: text, applicant, title, abstract, figures.

    The content column is consumed here and not carried further.
    """
    schema = T.StructType([T.StructField("uri", T.StringType())] + EXTRACTED.fields)

    def run(batches):
        for pdf in _few(batches):
            contents = pdf["content"].tolist()
            docs, errors = _call_rows(model.extract, contents)
            rows = []
            for uri, doc, err in zip(pdf["uri"], docs, errors):
                doc = doc or {}
                rows.append({"uri": uri, "applican": doc.get("applicant"), "title": doc.get("title"),
                             "abstract": doc.get("abstract"), "text": doc.get("text"),
                             "diagram_descriptions": doc.get("diagram_descriptions") if err is None else None,
                             "error": err})
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    out = objects.select("uri", "content").mapInPandas(run, schema)
    return out.withColumn("extracted_at", F.current_timestamp())


GRAPH_REPLY = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("invention_domain", T.StringType()),
        T.StructField("components", COMPONENTS),
    ]
)


def extract_knowledge_graph(texts: DataFrame, model: GraphModel, text_col: str = "consolidated_text") -> DataFrame:
    """Generate each document's component graph and validate it against the graph schema.

    Replies that fail validation keep their row with an `error` and null components.
    """
    schema = T.StructType([T.StructField("uri", T.StringType())] + GRAPH_REPLY.fields)

    def run(batches):
        for pdf in _few(batches):
            replies, errors = _call_rows(model.generate, pdf[text_col].fillna("").tolist())
            rows = []
            for uri, reply, err in zip(pdf["uri"], replies, errors):
                parsed = parse_graph_reply(reply, err)
                rows.append({"uri": uri, "reason": err or parsed["reason"], "invention_domain": parsed["invention_domain"],
                             "components": parsed["components"]})
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    out = texts.select("uri", text_col).mapInPandas(run, schema)
    return out.select(
        "uri", patent_id_from_uri("uri").alias("patent_id"), "invention_domain", "components",
        F.col("reason").alias("error"), F.current_timestamp().alias("generated_at"),
    )
