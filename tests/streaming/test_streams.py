import os
import time

import pytest

from tests.support import chains
from tests.support.chains import NOON
from tests.support.compare import collect_sorted_rows
from tillhouse.streaming import monitors
from tillhouse.warehouse.tables import MART_AOV_CI


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    first_update, late_update = (
        (update_id, 1, NOON, 1, "2025-01-01", 1, 1) for update_id in (1, 2)
    )
    source = chains.write_input_tables(tmp_path, store_day_updates=[first_update])
    target = str(tmp_path / "out")
    monitors.stream_delivery_lag(spark, source, target)
    chains.append_input_file(source, "store_day_updates", [late_update])
    os.utime(max((tmp_path / "store_day_updates.parquet").iterdir()), (1e9, 1e9))
    lag_df = monitors.stream_delivery_lag(spark, source, target)
    assert collect_sorted_rows(lag_df) == [("2025-01-10", 2, 0, 0, 2, 9)]
