from datetime import date

from tests.support import chains
from tests.support.compare import collect_sorted_rows
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse import dimensions, staging
from tillhouse.warehouse.tables import DIM_DATE


def test_calendar_load_preserves_existing_rows(spark):
    warehouse = Warehouse(spark)
    existing_df = dimensions.build_calendar(spark, date(2014, 12, 31), date(2015, 1, 1))
    warehouse.replace(
        DIM_DATE, existing_df.withColumn("quarter", existing_df.quarter + 10)
    )
    calendar_df = dimensions.fill_calendar(warehouse)
    assert collect_sorted_rows(calendar_df.filter("NOT inserted"), "quarter") == [
        (11,),
        (14,),
    ]
    assert calendar_df.filter("inserted").count() == 5843
    assert dimensions.fill_calendar(warehouse).filter("inserted").count() == 0


def test_each_line_gets_the_first_matching_status(spark, tmp_path):
    # Synthetic input lines mapped to their expected status.
    cases = {
        "7,2025-01-01,-0.005,1": "negative",
        "007, 2025-01-01 ,1.005,1": "accepted",
        "7,2025-01-01,2,2": "duplicate",
        "8,2025-01-01,2,2": "orphan",
        "8,2025-02-30,-2,2": "type",
        "x,,2,2": "missing",
        "7,2025-01-02,2,50,2": "malformed",
    }
    source = chains.write_input_tables(
        tmp_path / "in",
        region_lines=[(1, "r", "North,1,1")],
        store_lines=[
            (1, "s", "7,Town,North,2020-01-01"),
            (2, "s", "8,Town,north,2020-01-01"),
        ],
        store_day_lines=[(line_id, "d", line) for line_id, line in enumerate(cases)],
    )
    report_df = staging.staging_load_store_days(spark, source, str(tmp_path / "out"))
    assert collect_sorted_rows(report_df, "line_id", "status") == list(
        enumerate(cases.values())
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    (accepted,) = collect_sorted_rows(warehouse.read("staged_store_days"))
    assert list(map(str, accepted)) == ["1", "7", "2025-01-01", "1.01", "1"]
    rejects = collect_sorted_rows(
        warehouse.read("refused_store_day_lines"), "line", "status"
    )
    assert dict(rejects) == {
        line: status for line, status in cases.items() if status != "accepted"
    }
