"""Analytics jobs over the current graphs and extractions of a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import analytics as A
from docweave.operators import figures
from docweave.operators.responses import check_graph_responses, valid_graphs
from docweave.plans.sql_common import CURRENT_EXTRACTIONS, CURRENT_GRAPHS, FLAT, connections
from docweave.plans.tables import Dataset
from docweave.sources.store import StageTable, dataset_workspace


def component_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component count of every current graph that has components."""
    return A.component_counts(Dataset(spark, tables_dir).current_graph_measures("num_components"))


COMPONENT_COUNTS_SQL = f"""
WITH {CURRENT_GRAPHS}
SELECT len(components)::BIGINT AS num_components FROM current_graphs WHERE len(components) > 0
"""


def _stored_sizes(spark: SparkSession, tables_dir: str, workspace: str | None, job: str) -> DataFrame:
    """(uri, invention_domain, num_components) of the current graphs, stored once.

    Outlier jobs read the sizes twice (statistics, then the rows beyond the cut-off); storing the
    narrow table makes the graph table's scan and current-row aggregation happen once.
    """
    ws = workspace or dataset_workspace(spark, tables_dir)
    return StageTable(spark, f"{ws}/analytics/{job}_sizes").write(Dataset(spark, tables_dir).current_graph_measures("num_components"))


def component_outliers(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Current graphs with more components than the corpus mean plus three sample deviations."""
    return A.component_outliers(_stored_sizes(spark, tables_dir, workspace, "outliers"))


_SIZES = f"""
WITH {CURRENT_GRAPHS},
sizes AS (SELECT uri, invention_domain, len(components)::BIGINT AS n FROM current_graphs),
cut AS (SELECT avg(n) + 3 * stddev_samp(n) AS cutoff FROM sizes WHERE n IS NOT NULL)
"""

COMPONENT_OUTLIERS_SQL = _SIZES + "SELECT uri, n AS num_components FROM sizes, cut WHERE n > cutoff"


def outlier_report(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Outliers as a ranked list of file names and counts, largest first."""
    return A.outlier_report(_stored_sizes(spark, tables_dir, workspace, "outlier_report"))


OUTLIER_REPORT_SQL = _SIZES + """
SELECT row_number() OVER (ORDER BY n DESC, uri)::BIGINT AS rank,
       regexp_extract(uri, '[^/]*$') AS file_name, uri, n AS num_components
FROM sizes, cut WHERE n > cutoff
"""


def component_histogram(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Documents per component count, with outliers and the maximum per bin (bin width 1)."""
    return A.component_histogram(_stored_sizes(spark, tables_dir, workspace, "histogram"))


COMPONENT_HISTOGRAM_SQL = _SIZES + """
SELECT n AS bin_start, count(*)::BIGINT AS documents,
       count(*) FILTER (WHERE n > cutoff)::BIGINT AS outlier_documents, max(n) AS max_in_bin
FROM sizes, cut WHERE n > 0 GROUP BY n
"""


def component_histogram_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per component count within each invention domain (bin width 1)."""
    return A.component_histogram_by_domain(Dataset(spark, tables_dir).current_graph_measures("num_components"))


COMPONENT_HISTOGRAM_BY_DOMAIN_SQL = _SIZES + """
SELECT invention_domain, n AS bin_start, count(*)::BIGINT AS documents
FROM sizes WHERE invention_domain IS NOT NULL AND n > 0 GROUP BY ALL
"""


def outliers_by_domain(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Component-count outliers judged within each invention domain."""
    return A.outliers_by_domain(_stored_sizes(spark, tables_dir, workspace, "domain_outliers"))


OUTLIERS_BY_DOMAIN_SQL = _SIZES + """,
s AS (SELECT * FROM sizes WHERE invention_domain IS NOT NULL AND n IS NOT NULL),
st AS (SELECT invention_domain, avg(n) AS domain_mean, stddev_samp(n) AS domain_sd FROM s GROUP BY 1)
SELECT s.invention_domain, uri, n AS num_components, domain_mean, domain_sd
FROM s JOIN st USING (invention_domain) WHERE n > domain_mean + 3 * domain_sd
"""


def _connection_counts(ds: Dataset) -> DataFrame:
    return A.connection_counts(
        ds.current_extractions("applican"), ds.current_graph_measures("total_connections")
    )


def connection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document with known applicant and domain, its total number of connections."""
    return _connection_counts(Dataset(spark, tables_dir))


_COUNTS = f"""
WITH {CURRENT_GRAPHS}, {CURRENT_EXTRACTIONS},
counts AS (
  SELECT e.uri, e.applican AS applicant, g.invention_domain, {connections('g.components')} AS total_connections
  FROM current_extractions e JOIN current_graphs g ON e.uri = g.uri
  WHERE e.applican IS NOT NULL AND g.invention_domain IS NOT NULL
)
"""

CONNECTION_COUNTS_SQL = _COUNTS + "SELECT * FROM counts"


def portfolio_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant portfolios: distinct domains, mean connections and connected document count."""
    return A.portfolio_analysis(_connection_counts(Dataset(spark, tables_dir)))


PORTFOLIO_ANALYSIS_SQL = _COUNTS + """
SELECT applicant, count(DISTINCT invention_domain)::BIGINT AS innovation_breadth,
       ((200 * sum(total_connections) + count(*)) // (2 * count(*))) / 100.0 AS average_connection_density,
       count(*)::BIGINT AS total_patents
FROM counts WHERE total_connections > 0 GROUP BY applicant HAVING count(*) > 1
"""


def portfolio_analysis_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant portfolios with spelling variants of one applicant merged."""
    return A.portfolio_analysis_normalized(_connection_counts(Dataset(spark, tables_dir)))


def applicant_portfolio_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected patents and mean connections per applicant and year of extraction."""
    ds = Dataset(spark, tables_dir)
    current = ds.current_extractions("applican")
    counts = A.connection_counts(current, ds.current_graph_measures("total_connections"))
    return A.portfolio_trend(counts, current)


APPLICANT_PORTFOLIO_TREND_SQL = _COUNTS + """
SELECT c.applicant, year(e.extracted_at AT TIME ZONE 'UTC')::INTEGER AS year, count(*)::BIGINT AS patents,
       ((200 * sum(total_connections) + count(*)) // (2 * count(*))) / 100.0 AS average_connection_density
FROM counts c JOIN current_extractions e ON c.uri = e.uri
WHERE total_connections > 0 GROUP BY 1, 2
"""


def applicant_domain_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per applicant and domain with each domain's share of the applicant's documents."""
    return A.applicant_domain_matrix(_connection_counts(Dataset(spark, tables_dir)))


APPLICANT_DOMAIN_MATRIX_SQL = _COUNTS + """
SELECT applicant, invention_domain, count(*)::BIGINT AS patents,
       count(*) / sum(count(*)) OVER (PARTITION BY applicant) AS share
FROM counts GROUP BY applicant, invention_domain
"""


def applicant_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of applicant names grouped under one key for review."""
    return A.applicant_variants(Dataset(spark, tables_dir).current_extractions("applican"))


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures: distinct patents that have components, and their components, also as text."""
    return A.corpus_stats(Dataset(spark, tables_dir).current_graph_measures("patent_id", "num_components"))


CORPUS_STATS_SQL = f"""
WITH {CURRENT_GRAPHS}, {FLAT}
SELECT count(DISTINCT patent_id)::BIGINT AS patent_count, count(*)::BIGINT AS component_count,
       format('{{:,}}', count(DISTINCT patent_id)) AS patent_count_text, format('{{:,}}', count(*)) AS component_count_text
FROM flat
"""


def domain_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain: documents, components and components per document."""
    return A.domain_summary(Dataset(spark, tables_dir).current_graph_measures("num_components"))


DOMAIN_SUMMARY_SQL = f"""
WITH {CURRENT_GRAPHS}, {FLAT}
SELECT invention_domain, count(DISTINCT uri)::BIGINT AS documents, count(*)::BIGINT AS total_components,
       count(*) / count(DISTINCT uri) AS mean_components
FROM flat WHERE invention_domain IS NOT NULL GROUP BY 1
"""


def domain_connection_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain: documents, connected documents and their mean connection count."""
    return A.domain_connection_density(Dataset(spark, tables_dir).current_graph_measures("total_connections"))


DOMAIN_CONNECTION_DENSITY_SQL = f"""
WITH {CURRENT_GRAPHS},
t AS (SELECT invention_domain, {connections('components')} AS tc FROM current_graphs WHERE invention_domain IS NOT NULL)
SELECT invention_domain, count(*)::BIGINT AS documents, count(*) FILTER (WHERE tc > 0)::BIGINT AS connected_documents,
       avg(tc) FILTER (WHERE tc > 0) AS average_connection_density
FROM t GROUP BY 1
"""


def analytics_refresh(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The analytics entry point: portfolio, component histogram and outlier report, each stored.

    The current graphs are computed once and written, so the three views read one stored
    table instead of re-running the current-row aggregation three times.
    """
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    graphs = StageTable(spark, f"{ws}/analytics/current_graphs").write(
        ds.current_graph_measures("num_components", "total_connections"))
    counts = A.connection_counts(ds.current_extractions("applican"), graphs)
    portfolio = StageTable(spark, f"{ws}/analytics/portfolio").write(A.portfolio_analysis(counts))
    StageTable(spark, f"{ws}/analytics/component_histogram").write(A.component_histogram(graphs))
    StageTable(spark, f"{ws}/analytics/outlier_report").write(A.outlier_report(graphs))
    return portfolio


ANALYTICS_REFRESH_SQL = PORTFOLIO_ANALYSIS_SQL


def refresh_portfolios(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Merge newly arrived graphs into the stored corpus figures, and show which portfolios changed.

    Counts the stored graphs first. The graphs in the replies are then merged from the stored figures alone. Outliers
    and headline figures are brought up to date in the same run.
    """
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    counted = StageTable(spark, f"{ws}/figures/documents").write(figures.document_figures(ds.table("knowledge_graphs"), ds.current_extractions("applican")))
    before = {name: StageTable(spark, f"{ws}/figures/{name}").write(figures.summed(counted, name)) for name in figures.SUMS}
    replies = valid_graphs(check_graph_responses(ds.table("graph_responses"))).withColumnRenamed("responded_at", "generated_at")
    after, now = merge_arrived(spark, ws, counted, before, replies, ds)
    StageTable(spark, f"{ws}/component_outliers").write(figures.outliers(after["sizes"], now))
    StageTable(spark, f"{ws}/corpus_stats").write(figures.headline(after["patents"]))
    same = figures.portfolios(before["portfolios"]).withColumn("changed", F.lit(False))
    rows = figures.portfolios(after["portfolios"])
    return rows.join(same, rows.columns, "left").fillna(True, ["changed"])


def merge_arrived(spark: SparkSession, workspace: str, counted: DataFrame, sums: dict[str, DataFrame], graphs: DataFrame, ds: Dataset) -> tuple[dict[str, DataFrame], DataFrame]:
    """The sums and the documents' figures with new graphs merged in, both stored. Reads only the documents that have one."""
    arrived = StageTable(spark, f"{workspace}/figures/arrived").write(figures.document_figures(graphs, ds.current_extractions("applican", only=graphs.select("uri"))))
    old = counted.join(arrived.select("uri"), "uri", "left_semi")
    new = StageTable(spark, f"{workspace}/figures/newer").write(figures.newer_graphs(old, arrived))
    old = old.join(new.select("uri"), "uri", "left_semi")
    after = {name: StageTable(spark, f"{workspace}/figures/{name}").write(figures.merged(sums[name], old, new, name)) for name in sums}
    now = StageTable(spark, f"{workspace}/figures/documents").write(counted.join(new.select("uri"), "uri", "left_anti").unionByName(new))
    return after, now
