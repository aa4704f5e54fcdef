"""Readers for stored tables and raw objects, and the stage-table store."""

from docweave.sources.tables import read_table, table_path
from docweave.sources.objects import scan_objects
from docweave.sources.store import StageTable, dataset_workspace, write_stage

__all__ = ["read_table", "table_path", "scan_objects", "StageTable", "dataset_workspace", "write_stage"]
