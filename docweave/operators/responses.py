"""Raw graph-model replies: validation, parsing and the merge into the graph table."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.text import patent_id_from_uri
from docweave.operators.extraction import merge_latest
from docweave.schemas import COMPONENTS

PARSED = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("invention_domain", T.StringType()),
        T.StructField("components", COMPONENTS),
    ]
)


class _Invalid(Exception):
    pass


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _string_or_null(value, what: str):
    if value is not None and not isinstance(value, str):
        raise _Invalid(f"{what} is not a string")
    return value


def parse_graph_reply(response: str | None, status: str | None) -> dict:
    """Validate one reply against the graph schema: a reason when invalid, else the parsed graph.

    Valid replies are exactly one JSON object (surrounding white space allowed, nothing else)
    whose 'components' is an array of objects; names and functions are strings or null,
    'connected_to' an array of strings and nulls, or null. Absent keys read as null; other keys
    are ignored.
    """
    try:
        if status is not None:
            raise _Invalid("model call failed")
        if response is None:
            raise _Invalid("no response")
        try:
            obj = json.loads(response.strip(), parse_constant=_no_constant)
            # Half a surrogate pair, written as an escape, cannot be stored as text.
            json.dumps(obj, ensure_ascii=False).encode("utf-8")
        except UnicodeEncodeError:
            raise _Invalid("text is not valid Unicode") from None
        except RecursionError:
            raise _Invalid("nested too deeply") from None
        except ValueError:
            raise _Invalid("not a single JSON document") from None
        if not isinstance(obj, dict):
            raise _Invalid("not a JSON object")
        comps = obj.get("components")
        if not isinstance(comps, list):
            raise _Invalid("components missing or not an array")
        domain = _string_or_null(obj.get("invention_domain"), "invention_domain")
        parsed = []
        for c in comps:
            if not isinstance(c, dict):
                raise _Invalid("component is not an object")
            links = c.get("connected_to")
            if links is not None:
                if not isinstance(links, list) or any(t is not None and not isinstance(t, str) for t in links):
                    raise _Invalid("connected_to is not an array of strings")
            parsed.append(
                {
                    "component_name": _string_or_null(c.get("component_name"), "component_name"),
                    "component_function": _string_or_null(c.get("component_function"), "component_function"),
                    "connected_to": links,
                }
            )
        return {"reason": None, "invention_domain": domain, "components": parsed}
    except _Invalid as bad:
        return {"reason": str(bad), "invention_domain": None, "components": None}


@F.pandas_udf(PARSED)
def _parse_udf(responses: pd.Series, statuses: pd.Series) -> pd.DataFrame:
    rows = [parse_graph_reply(r, s) for r, s in zip(responses.where(responses.notna(), None), statuses.where(statuses.notna(), None))]
    return pd.DataFrame(rows, columns=["reason", "invention_domain", "components"])


def check_graph_responses(responses: DataFrame) -> DataFrame:
    """Each distinct reply (uri, responded_at) with a validity `reason` (null when valid) and the
    parsed domain and components. JSON decoding runs per reply in Arrow batches."""
    distinct = responses.dropDuplicates(["uri", "responded_at"])
    return distinct.select("uri", "responded_at", _parse_udf("response", "status").alias("p")).select(
        "uri", "responded_at", "p.reason", "p.invention_domain", "p.components"
    )


def valid_graphs(checked: DataFrame) -> DataFrame:
    """Valid replies as graph rows: patent id from the file name, graph from the JSON."""
    return checked.filter(F.col("reason").isNull()).select(
        "uri", patent_id_from_uri("uri").alias("patent_id"), "invention_domain", "components", "responded_at"
    )


def invalid_replies(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("uri", "responded_at", "reason")


def graph_candidates(graphs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Stored graph rows and valid replies in one layout; replies win ties on time (priority 1)."""
    stored = graphs.select("uri", "patent_id", "invention_domain", "components", "error", "generated_at",
                           F.lit(0).alias("_priority"))
    replies = parsed.select("uri", "patent_id", "invention_domain", "components", F.lit(None).cast("string").alias("error"),
                            F.col("responded_at").alias("generated_at"), F.lit(1).alias("_priority"))
    return stored.unionByName(replies)


def upsert_graphs(stored: DataFrame | None, graphs: DataFrame, parsed: DataFrame) -> DataFrame:
    """The graph table with every candidate merged: per uri the newest, replies winning ties."""
    incoming = graph_candidates(graphs, parsed)
    if stored is not None:
        stored = stored.withColumn("_priority", F.lit(0))
    merged = merge_latest(stored, incoming, ["uri"], ["generated_at", "_priority"])
    return merged.drop("_priority")
