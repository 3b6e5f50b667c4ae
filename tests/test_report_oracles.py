"""Report jobs agree with their SQL statements on every data folder."""

import pytest

from dockyard.plans import reports as R
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (R.task_board_report, R.TASK_BOARD_SQL),
    (R.urgent_task_board_report, R.URGENT_TASK_BOARD_SQL),
    (R.productivity_report, R.PRODUCTIVITY_SQL),
    (R.hourly_productivity_report, R.HOURLY_PRODUCTIVITY_SQL),
    (R.follow_up_report, R.FOLLOW_UP_SQL),
    (R.missing_lines_report, R.MISSING_LINES_SQL),
    (R.shipment_completion_report, R.SHIPMENT_COMPLETION_SQL),
    (R.discrepancy_listing, R.DISCREPANCY_LISTING_SQL),
    (R.discrepancy_summary_report, R.DISCREPANCY_SUMMARY_SQL),
    (R.line_listing, R.LINE_LISTING_SQL),
    (R.deleted_label_listing, R.DELETED_LABEL_LISTING_SQL),
    (R.document_period_report, R.DOCUMENT_PERIOD_SQL),
    (R.part_line_search, R.PART_LINE_SEARCH_SQL),
    (R.bin_search, R.BIN_SEARCH_SQL),
    (R.part_label_queue, R.PART_LABEL_QUEUE_SQL),
    (R.open_scans_report, R.OPEN_SCANS_SQL),
    (R.movement_search, R.MOVEMENT_SEARCH_SQL),
    (R.current_part_positions_report, R.CURRENT_PART_POSITIONS_SQL),
    (R.item_lookup, R.ITEM_LOOKUP_SQL),
    (R.scan_totals_report, R.SCAN_TOTALS_SQL),
    (R.duplicate_line_keys_report, R.DUPLICATE_LINE_KEYS_SQL),
    (R.ledger_consistency_report, R.LEDGER_CONSISTENCY_SQL),
    (R.report_dates, R.REPORT_DATES_SQL),
    (R.user_listing, R.USER_LISTING_SQL),
    (R.sync_user_export, R.SYNC_USER_EXPORT_SQL),
    (R.current_products_report, R.CURRENT_PRODUCTS_SQL),
    (R.table_load_report, R.TABLE_LOAD_SQL),
    (R.putaway_backlog_report, R.PUTAWAY_BACKLOG_SQL),
    (R.operator_cancel_rate_report, R.OPERATOR_CANCEL_RATE_SQL),
    (R.dock_to_stock_report, R.DOCK_TO_STOCK_SQL),
    (R.bin_utilisation_report, R.BIN_UTILISATION_SQL),
    (R.operator_hourly_load_report, R.OPERATOR_HOURLY_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql), job.__name__)
