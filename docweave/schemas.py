"""Declared schemas of the stored stage tables.

Tables are never read with schema inference: each reader passes the schema below so that a
missing or retyped column fails at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

STRING = T.StringType()
DOUBLE_VECTOR = T.ArrayType(T.DoubleType())

COMPONENT = T.StructType(
    [
        T.StructField("component_name", STRING),
        T.StructField("component_function", STRING),
        T.StructField("connected_to", T.ArrayType(STRING)),
    ]
)
COMPONENTS = T.ArrayType(COMPONENT)

HIT = T.StructType(
    [
        T.StructField("component_name", STRING),
        T.StructField("component_function", STRING),
        T.StructField("distance", T.DoubleType()),
    ]
)

# Listing of raw objects: one row per file in the landing bucket.
PATENT_FILES = T.StructType(
    [
        T.StructField("uri", STRING),
        T.StructField("content_type", STRING),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Document-model output, one row per extraction attempt. The applicant column is spelled
# `applican` in the landed table; the current-extraction table renames it.
TEXT_EXTRACTIONS = T.StructType(
    [
        T.StructField("uri", STRING),
        T.StructField("applican", STRING),
        T.StructField("title", STRING),
        T.StructField("abstract", STRING),
        T.StructField("text", STRING),
        T.StructField("diagram_descriptions", T.ArrayType(STRING)),
        T.StructField("error", STRING),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

CURRENT_EXTRACTIONS = T.StructType(
    [T.StructField("applicant" if f.name == "applican" else f.name, f.dataType) for f in TEXT_EXTRACTIONS]
)

# Graph-model output after parsing, one row per generation.
KNOWLEDGE_GRAPHS = T.StructType(
    [
        T.StructField("uri", STRING),
        T.StructField("patent_id", STRING),
        T.StructField("invention_domain", STRING),
        T.StructField("components", COMPONENTS),
        T.StructField("error", STRING),
        T.StructField("generated_at", T.TimestampType()),
    ]
)

# Raw graph-model replies not yet merged into the graph table.
GRAPH_RESPONSES = T.StructType(
    [
        T.StructField("uri", STRING),
        T.StructField("response", STRING),
        T.StructField("status", STRING),
        T.StructField("responded_at", T.TimestampType()),
    ]
)

COMPONENT_EMBEDDINGS = T.StructType(
    [
        T.StructField("uri", STRING),
        T.StructField("component_pos", T.IntegerType()),
        T.StructField("component_name", STRING),
        T.StructField("component_function", STRING),
        T.StructField("function_vector", DOUBLE_VECTOR),
        T.StructField("embedded_at", T.TimestampType()),
    ]
)

CONTEXT_EMBEDDINGS = T.StructType(
    [
        T.StructField("uri", STRING),
        T.StructField("context_vector", DOUBLE_VECTOR),
        T.StructField("embedded_at", T.TimestampType()),
    ]
)

SEARCH_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query", STRING),
        T.StructField("query_vector", DOUBLE_VECTOR),
        T.StructField("created_at", T.TimestampType()),
    ]
)

QUERY_VERDICTS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("response", STRING),
        T.StructField("error", STRING),
        T.StructField("answered_at", T.TimestampType()),
    ]
)

FLAT_COMPONENTS = T.StructType(
    [
        T.StructField("uri", STRING),
        T.StructField("patent_id", STRING),
        T.StructField("invention_domain", STRING),
        T.StructField("component_pos", T.IntegerType()),
        T.StructField("component_name", STRING),
        T.StructField("component_function", STRING),
        T.StructField("connected_to", T.ArrayType(STRING)),
    ]
)

SEARCH_INDEX = T.StructType(
    [
        T.StructField("uri", STRING),
        T.StructField("component_pos", T.IntegerType()),
        T.StructField("component_name", STRING),
        T.StructField("component_function", STRING),
        T.StructField("combined_vector", DOUBLE_VECTOR),
    ]
)

STORED_INDEX = T.StructType(
    SEARCH_INDEX.fields + [T.StructField("component_embedded_at", T.TimestampType()), T.StructField("context_embedded_at", T.TimestampType())]
)

DETAIL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("uri", STRING),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Landed tables by name, as stored in a dataset folder.
TABLES = {
    "patent_files": PATENT_FILES,
    "text_extractions": TEXT_EXTRACTIONS,
    "knowledge_graphs": KNOWLEDGE_GRAPHS,
    "graph_responses": GRAPH_RESPONSES,
    "component_embeddings": COMPONENT_EMBEDDINGS,
    "context_embeddings": CONTEXT_EMBEDDINGS,
    "search_queries": SEARCH_QUERIES,
    "query_verdicts": QUERY_VERDICTS,
    "search_index": STORED_INDEX,
    "detail_requests": DETAIL_REQUESTS,
}
