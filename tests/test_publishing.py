"""Tests for atomic forecast publishing: a delivery fully replaces its runs or is rejected."""

from __future__ import annotations

from datetime import datetime

import pytest

from brewlake.errors import MissingColumnsError
from brewlake.operators.forecasts import DEMAND, NEXT_CLEANING
from brewlake.plans import warehouse
from brewlake.queries.inputs import Inputs
from brewlake.sources import forecast_files
from tests.support import NOW, collect_sorted_rows, table

MONDAY = datetime(2023, 3, 6, 2)
TUESDAY = datetime(2023, 3, 7, 2)
HEADER = "prod_type,machine_id,week_start,week_end,predicted_count,prediction_run_date"


@pytest.fixture
def machines(spark, lake, tables) -> list[int]:
    """Initialize the warehouse and return the IDs of its current machines."""
    Inputs(spark, tables).warehouse(lake.root)
    current_df = (
        lake.read(warehouse.MACHINES)
        .filter("is_current")
        .select("machine_id")
        .distinct()
    )
    return [machine_id for (machine_id,) in collect_sorted_rows(current_df)]


# These invalid files are synthetic test data.
@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        ("machine_id\n7\n", MissingColumnsError, "prod_type"),
        (
            f"{HEADER}\n2,7,2023-03-06,2023-03-12,many,2023-03-06\n",
            Exception,
            "count: many",
        ),
        (
            f"{HEADER}\n2,7,2023-03-06,2023-03-12,3,\n",
            Exception,
            "prediction_run_date: no value",
        ),
    ],
)
def test_invalid_delivery_file_is_rejected(spark, tmp_path, content, error, message):
    path = tmp_path / "forecast.csv"
    path.write_text(content)
    with pytest.raises(error, match=message):
        forecast_files.read_delivery(spark, str(path), DEMAND, NOW).collect()
