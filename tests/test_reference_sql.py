"""Each report whose result SQL can state is compared with its reference SQL
(DuckDB over the same Parquet tables) on the odd tables: nulls, repeated rows
and repeated keys."""

import pytest

from helpers import assert_matches_sql
from tubejoin.plans import (
    bill_reports,
    denormalise,
    landed_files,
    loads,
    publish,
    quality,
    quote_reports,
    similarity,
)

CASES = [
    (denormalise.denormalise_quotes, denormalise.DENORMALISE_QUOTES_SQL),
    (denormalise.denormalise_quotes_two_slots, denormalise.DENORMALISE_QUOTES_TWO_SLOTS_SQL),
    (denormalise.denormalise_all_slots, denormalise.DENORMALISE_ALL_SLOTS_SQL),
    (denormalise.denormalise_one_assembly, denormalise.DENORMALISE_ONE_ASSEMBLY_SQL),
    (denormalise.join_price_bill, denormalise.JOIN_PRICE_BILL_SQL),
    (denormalise.left_join_first_bills_components, denormalise.LEFT_JOIN_FIRST_SQL),
    (denormalise.quotes_view_as_of, denormalise.QUOTES_VIEW_AS_OF_SQL),
    (quote_reports.supplier_quote_summary, quote_reports.SUPPLIER_QUOTE_SUMMARY_SQL),
    (quote_reports.latest_quote_per_bracket, quote_reports.LATEST_QUOTE_PER_BRACKET_SQL),
    (quote_reports.quote_counts_by_month, quote_reports.QUOTE_COUNTS_BY_MONTH_SQL),
    (quote_reports.bracket_price_anomalies, quote_reports.BRACKET_PRICE_ANOMALIES_SQL),
    (quote_reports.cheapest_supplier_per_bracket, quote_reports.CHEAPEST_SUPPLIER_PER_BRACKET_SQL),
    (quote_reports.quotes_without_bill, quote_reports.QUOTES_WITHOUT_BILL_SQL),
    (quote_reports.bills_without_quotes, quote_reports.BILLS_WITHOUT_QUOTES_SQL),
    (quote_reports.late_quote_rows, quote_reports.LATE_QUOTE_ROWS_SQL),
    (quote_reports.filter_quotes_by_key, quote_reports.FILTER_BY_KEY_SQL),
    (quote_reports.repeated_quote_rows, quote_reports.REPEATED_QUOTE_ROWS_SQL),
    (bill_reports.bill_slots_long, bill_reports.BILL_SLOTS_LONG_SQL),
    (bill_reports.component_usage, bill_reports.COMPONENT_USAGE_SQL),
    (bill_reports.slot_fill_profile, bill_reports.SLOT_FILL_PROFILE_SQL),
    (bill_reports.assembly_components_long, bill_reports.ASSEMBLY_COMPONENTS_LONG_SQL),
    (bill_reports.assembly_weight, bill_reports.ASSEMBLY_WEIGHT_SQL),
    (bill_reports.typed_components, bill_reports.TYPED_COMPONENTS_SQL),
    (bill_reports.assembly_component_sets, bill_reports.ASSEMBLY_COMPONENT_SETS_SQL),
    (bill_reports.duplicate_bill_keys, bill_reports.DUPLICATE_BILL_KEYS_SQL),
    (bill_reports.duplicate_component_keys, bill_reports.DUPLICATE_COMPONENT_KEYS_SQL),
    (bill_reports.check_required, bill_reports.CHECK_REQUIRED_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.bad_record_report, quality.BAD_RECORD_REPORT_SQL),
    (quality.quarantine_bad_quotes, quality.QUARANTINE_BAD_QUOTES_SQL),
    (quality.conform_quotes, quality.CONFORM_SCHEMA_SQL),
    (quality.cost_by_component_type, quality.COST_BY_COMPONENT_TYPE_SQL),
    (quality.join_match_summary, quality.JOIN_MATCH_SUMMARY_SQL),
    (quality.cogroup_quotes_bills, quality.COGROUP_SQL),
    (quality.flatten_cogroup, quality.FLATTEN_COGROUP_SQL),
    (quality.duplicate_landed_files, quality.DUPLICATE_LANDED_FILES_SQL),
    (landed_files.scan_lines, landed_files.SCAN_LINES_SQL),
    (landed_files.parse_price_quote, landed_files.PARSE_PRICE_QUOTE_SQL),
    (landed_files.parse_bill_of_materials, landed_files.PARSE_BILL_OF_MATERIALS_SQL),
    (landed_files.parse_component_slot1, landed_files.PARSE_COMPONENT_SLOT1_SQL),
    (landed_files.parse_component_slot2, landed_files.PARSE_COMPONENT_SLOT2_SQL),
    (landed_files.feed_line_errors, landed_files.FEED_LINE_ERRORS_SQL),
    (landed_files.dialect_mismatch_lines, landed_files.DIALECT_MISMATCH_LINES_SQL),
    (landed_files.schema_header_check, landed_files.SCHEMA_HEADER_CHECK_SQL),
    (landed_files.reconcile_feed_loads, landed_files.RECONCILE_FEED_LOADS_SQL),
    (landed_files.scan_csv_typed, landed_files.SCAN_CSV_TYPED_SQL),
    (landed_files.check_bad_records, landed_files.CHECK_BAD_RECORDS_SQL),
    (loads.load_all_tables, loads.LOAD_ALL_TABLES_SQL),
    (publish.write_text_records_job, publish.WRITE_TEXT_RECORDS_SQL),
    (publish.publish_price_bill_comp, publish.PUBLISH_PRICE_BILL_COMP_SQL),
    (publish.publish_price_bill_comp_wide, publish.PUBLISH_PRICE_BILL_COMP_WIDE_SQL),
    (publish.refresh_current_quotes_view, denormalise.DENORMALISE_QUOTES_SQL),
    (publish.upsert_bill_of_materials, bill_reports.UPSERT_BILL_OF_MATERIALS_SQL),
    (publish.upsert_comp_boss, bill_reports.UPSERT_COMP_BOSS_SQL),
    (publish.bill_history, publish.BILL_HISTORY_SQL),
    (publish.export_quotes_partitioned, publish.EXPORT_QUOTES_PARTITIONED_SQL),
    (similarity.similar_assemblies, similarity.SIMILAR_ASSEMBLIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)
