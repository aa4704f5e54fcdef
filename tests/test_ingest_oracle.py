"""Registration, upsert, validation and vector-check jobs agree with their DuckDB restatements."""

import pytest

from docweave.plans import ingest as I
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (I.duplicate_file_groups, I.DUPLICATE_FILE_GROUPS_SQL),
    (I.monthly_file_volume, I.MONTHLY_FILE_VOLUME_SQL),
    (I.pending_extractions, I.PENDING_EXTRACTIONS_SQL),
    (I.orphan_uris, I.ORPHAN_URIS_SQL),
    (I.stage_error_summary, I.STAGE_ERROR_SUMMARY_SQL),
    (I.vector_quality_report, I.VECTOR_QUALITY_REPORT_SQL),
    (I.stale_embeddings, I.STALE_EMBEDDINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_register_pdf_objects(spark, workspace, scale):
    d = data_dir(scale)
    assert_same(I.register_pdf_objects(spark, d, workspace=workspace), duck(d), I.REGISTER_PDF_OBJECTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_extractions(spark, workspace, scale):
    d = data_dir(scale)
    assert_same(I.quarantine_extractions(spark, d, workspace=workspace), duck(d), I.QUARANTINE_EXTRACTIONS_SQL)


def test_upsert_extractions_is_idempotent(spark, workspace):
    d = data_dir("odd")
    con = duck(d)
    assert_same(I.upsert_extractions(spark, d, workspace=workspace), con, I.UPSERT_EXTRACTIONS_SQL)
    assert_same(I.upsert_extractions(spark, d, workspace=workspace), con, I.UPSERT_EXTRACTIONS_SQL)
