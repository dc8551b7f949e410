"""Readers for landed tables and raw files."""

from terrastat.sources.files import (export_records, extract_sheet_block, latest_snapshot_path,
                                     scan_commented_csv, scan_delimited, scan_geojson,
                                     scan_json_pages, scan_text_table, scan_xml_records,
                                     scan_zipped_csv)
from terrastat.sources.tables import read_table

__all__ = ["read_table", "scan_delimited", "scan_commented_csv", "scan_text_table",
           "scan_zipped_csv", "scan_xml_records", "scan_json_pages", "scan_geojson",
           "latest_snapshot_path", "extract_sheet_block", "export_records"]
