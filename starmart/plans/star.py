"""The star schema: one fact table and five dimensions.

A :class:`Star` hands out lazily defined DataFrames.  Built from the raw
sources it runs a table's load job the first time that table is asked
for, so a report that needs two tables never plans the other four.
Built from a warehouse version it reads the published tables.  Reports
only ever see a ``Star``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.loads import LOADERS, LoadOutput
from starmart.schema import SOURCE_OF, TABLE_ORDER
from starmart.sources.raw import read_raw


def load_output(spark: SparkSession, source_dir: str, table: str) -> LoadOutput:
    """Run one load job (lazily) on its raw table in ``source_dir``."""
    return LOADERS[table](read_raw(spark, source_dir, SOURCE_OF[table]))


def load_outputs(spark: SparkSession, source_dir: str,
                 tables: tuple[str, ...] = TABLE_ORDER) -> dict[str, LoadOutput]:
    """Run the load jobs (lazily) on the raw tables in ``source_dir``."""
    return {t: load_output(spark, source_dir, t) for t in tables}


class Star:
    def __init__(self, factories: dict[str, Callable[[], DataFrame]]):
        missing = set(TABLE_ORDER) - set(factories)
        if missing:
            raise ValueError(f"star lacks tables: {sorted(missing)}")
        self._factories = dict(factories)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        return cls({t: (lambda df=tables[t]: df) for t in TABLE_ORDER})

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str) -> "Star":
        """The star as the load jobs return it on the raw sources."""
        return cls({t: (lambda t=t: load_output(spark, source_dir, t).table)
                    for t in TABLE_ORDER})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._factories[name]()
        return self._frames[name]

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in TABLE_ORDER}

    @property
    def dim_users(self) -> DataFrame:
        return self.table("dim_users")

    @property
    def dim_card_details(self) -> DataFrame:
        return self.table("dim_card_details")

    @property
    def dim_store_details(self) -> DataFrame:
        return self.table("dim_store_details")

    @property
    def dim_products(self) -> DataFrame:
        return self.table("dim_products")

    @property
    def orders_table(self) -> DataFrame:
        return self.table("orders_table")

    @property
    def dim_date_times(self) -> DataFrame:
        return self.table("dim_date_times")
