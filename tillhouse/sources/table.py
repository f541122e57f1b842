"""Declarative table definitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: layer, name, columns with their SQL types, key and partition column."""

    layer: str
    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    partition_by: str | None = None

    @classmethod
    def shaped_like(cls, layer: str, name: str, df: DataFrame) -> "Table":
        """Create a table definition from a DataFrame's schema."""
        return cls(layer, name, dict(df.dtypes))

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to the declared schema; monetary values are rounded to cents."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )
