"""Pieces shared by the DuckDB statements that restate the jobs."""

from docweave.functions.text import WHITESPACE

# The white-space characters stripped by the jobs, as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

CURRENT_GRAPHS = """
current_graphs AS (
  SELECT * FROM knowledge_graphs
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY generated_at DESC) = 1
)"""

CURRENT_EXTRACTIONS = """
current_extractions AS (
  SELECT * FROM text_extractions
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY extracted_at DESC) = 1
)"""

FLAT = """
flat AS (
  SELECT uri, patent_id, invention_domain, pos::INTEGER AS component_pos,
         comp.component_name AS component_name, comp.component_function AS component_function,
         comp.connected_to AS connected_to
  FROM (SELECT uri, patent_id, invention_domain, unnest(components) AS comp,
               unnest(range(len(components))) AS pos
        FROM current_graphs)
)"""


def key(expr: str) -> str:
    """DuckDB twin of the name key: trimmed, lower-cased, null when blank."""
    return f"nullif(lower(trim({expr}, {WS})), '')"


def connections(components: str) -> str:
    """DuckDB twin of total_connections."""
    lists = f"list_filter(list_transform({components}, lambda c: c.connected_to), lambda l: l IS NOT NULL)"
    return f"CASE WHEN len({lists}) > 0 THEN list_sum(list_transform({lists}, lambda l: len(l)))::BIGINT END"
