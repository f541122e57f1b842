"""Track mart freshness per fact table month, regardless of which job modified the inputs."""

from datetime import date

from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse.tables import DIM_REGIONS, DIM_STORES, FACT_CHANGES, FACT_SALES

_DIMENSIONS = (DIM_REGIONS, DIM_STORES)
_FACTS = (FACT_SALES, FACT_CHANGES)


def mark_current(warehouse: Warehouse, mart: Table) -> None:
    """Record that the mart is up to date with the current warehouse state."""
    warehouse.record_inputs(mart, _DIMENSIONS + _FACTS)
    warehouse.notes_on(mart)["months"] = _month_fingerprints(warehouse)


def is_current(warehouse: Warehouse, mart: Table) -> bool:
    """Return whether the mart was computed from this warehouse and its inputs are unchanged."""
    return warehouse.changed_inputs(mart) == []


def get_current_months(warehouse: Warehouse, mart: Table) -> list[date]:
    """Return the months whose inputs have not changed since the mart was computed."""
    recorded = warehouse.notes_on(mart).get("months", {})
    current = _month_fingerprints(warehouse)
    return [
        date.fromisoformat(month)
        for month, fingerprint in current.items()
        if recorded.get(month) == fingerprint
    ]


def _month_fingerprints(warehouse: Warehouse) -> dict[str, str]:
    # Changing a store's region restates its full history, so dimension changes affect every month.
    dim_fingerprint = "".join(map(warehouse.stamp, _DIMENSIONS))
    return {
        month: dim_fingerprint
        + "".join(warehouse.stamp(table, month) for table in _FACTS)
        for month in warehouse.partitions(FACT_SALES)
        + warehouse.partitions(FACT_CHANGES)
    }
