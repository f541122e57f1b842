"""Fault injection for simulating a job failure at a chosen step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillhouse.sources.warehouse import Warehouse


@contextmanager
def stopped_at_publish(
    when: Callable[[Warehouse], bool], after: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before (or after) publishing a state that matches ``when``."""
    original_publish = Warehouse.publish

    def publish_with_failure(warehouse: Warehouse) -> None:
        if after or not when(warehouse):
            original_publish(warehouse)
        if when(warehouse):
            raise RuntimeError("simulated stop")

    with patch.object(Warehouse, "publish", publish_with_failure), pytest.raises(
        Exception, match="simulated"
    ):
        yield
