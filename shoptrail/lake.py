"""Storage layouts, locations and catalog names of the lake's core tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.storage import catalog
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.table import Table

_LAYOUTS = {
    "bronze": partial(Table, schema=schemas.BRONZE),
    "silver": partial(Table, schema=schemas.SILVER, partition_by="event_date"),
    "dim_date": partial(Table, schema=schemas.DIM_DATE),
    "dim_categories": partial(Table, schema=schemas.DIM_CATEGORIES),
    "dim_products": partial(Table, schema=schemas.DIM_PRODUCTS),
    "dim_brands": partial(Table, schema=schemas.DIM_BRANDS),
    # Most users have no revenue. Using user_id as a tiebreaker lets them span multiple files.
    "dim_users": partial(
        Table,
        schema=schemas.DIM_USERS,
        sort_by_falling=("total_lifetime_revenue", "user_id"),
    ),
    "dim_product_attributes": partial(Table, schema=schemas.DIM_PRODUCT_ATTRIBUTES),
    "dim_product_history": partial(Table, schema=schemas.DIM_PRODUCT_HISTORY),
    "daily_kpi": partial(Table, schema=schemas.DAILY_KPI),
    "fact_product_daily": partial(Table, schema=schemas.FACT_PRODUCT_DAILY),
    "fact_user": partial(Table, schema=schemas.FACT_USER),
    "fact_hourly_traffic": partial(
        Table,
        schema=schemas.FACT_HOURLY_TRAFFIC,
        partition_by="date_key",
        tiny_partitions=True,
    ),
    "fact_session": partial(Table, schema=schemas.FACT_SESSION),
    "churn_features": partial(Table, schema=schemas.LABELLED_FEATURES),
    "propensity_features": partial(Table, schema=schemas.LABELLED_FEATURES),
    "spend_features": partial(Table, schema=schemas.SPEND_FEATURES),
    "scoring_features": partial(Table, schema=schemas.SCORING_FEATURES),
    "feature_snapshots": partial(
        Table, schema=schemas.FEATURE_SNAPSHOTS, partition_by="cutoff_date"
    ),
}

TABLE_NAMES = tuple(_LAYOUTS)

# Batch builds write these unpartitioned, as a few files. Incremental jobs partition them by day.
_INCREMENTAL_DAILY_TABLES = ("daily_kpi", "fact_product_daily")


def table_at_path(name: str, path: str) -> Table:
    """Return the core table ``name``, stored at ``path``."""
    return _LAYOUTS[name](path.rstrip("/"))


@dataclass(frozen=True)
class Lake:
    """Configuration for a data lake.

    Each table is stored at ``root/<name>`` and published as ``database.<name>`` by default.
    Use ``locations`` to override its path and ``table_names`` to override its catalog name.
    """

    root: str
    database: str = "shoptrail"
    locations: Mapping[str, str] = field(default_factory=dict)
    table_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = {*self.locations, *self.table_names} - set(TABLE_NAMES)
        if unknown:
            raise ValueError(
                f"no such tables in the lake: {', '.join(sorted(unknown))}"
            )

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return self.locations.get(name, f"{self.root.rstrip('/')}/{name}")

    def table(self, name: str) -> Table:
        """Return a core table for path-based reads and writes."""
        return table_at_path(name, self.path(name))

    def has(self, spark: SparkSession, name: str) -> bool:
        """Return whether a table's storage path exists."""
        return HadoopFiles(spark, self.path(name)).exists(self.path(name))

    def published_name(self, name: str) -> str:
        """Return a table's database-qualified catalog name."""
        return f"{self.database}.{self.table_names.get(name, name)}"

    def publish(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Register stored tables in the catalog, or refresh their partition metadata."""
        catalog.create_database(spark, self.database, self.path("_database"))
        for name in names:
            table = self.table(name)
            by_day = replace(self.table(name), partition_by="date_key")
            is_partitioned = (
                name in _INCREMENTAL_DAILY_TABLES and by_day.stored_partitions(spark)
            )
            catalog.publish(
                spark, self.published_name(name), by_day if is_partitioned else table
            )

    def read_published(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table through the catalog."""
        return spark.table(self.published_name(name))
