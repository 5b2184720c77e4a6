"""Test sort order and tie-breaking in the dashboard reports."""

import pytest

from faultlake.plans.reports import REPORTS
from faultlake.storage.catalog import GOLD
from tests.support import make_df

GOLD_ROWS = [
    (4, "Crane", "DECK", 1, 1.0, 40, 1, 1, 1),
    (1, "pump", "GAS", 3, 3.0, 10, 1, 2, 4),
    (1, "pump", "GAS", 3, 3.0, 11, 2, 1, 3),
    (3, "Valve", "GAS", 3, 3.0, 30, 3, 1, 1),
    (2, "Valve", "GAS", 3, 3.0, 20, 3, 1, 1),
]


@pytest.mark.parametrize(
    ("report", "column", "expected"),
    [
        ("equipment_totals", "equipment_id", [1, 1, 2, 3, 4]),
        ("equipment_chart", "equipment_id", [1, 2, 3, 4]),
        ("top_equipment", "equipment_id", [2]),
        ("top_equipment_per_group", "name", ["Valve", "Crane"]),
        ("group_average", "equipment_id", [4, 1, 2, 3]),
        ("sensor_ranking", "sensor_id", [11, 10, 20, 30, 40]),
    ],
)
def test_report_row_order_is_deterministic(spark, report, column, expected):
    rows = REPORTS[report](None, make_df(spark, GOLD_ROWS, GOLD.ddl)).collect()
    assert [row[column] for row in rows] == expected
