"""JDBC sink for publishing tables to a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


@dataclass(frozen=True)
class Database:
    """Caller-supplied connection settings. ``properties`` are Spark's JDBC options, such as user and password.

    The URL and properties may contain secrets, so they are excluded from ``repr``.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``. Arrays are serialized to JSON, except on PostgreSQL, which supports them."""
        if not self.url.startswith("jdbc:postgresql:"):
            array_columns = [
                column.name
                for column in df.schema
                if isinstance(column.dataType, ArrayType)
            ]
            df = df.withColumns({name: F.to_json(name) for name in array_columns})
        properties = {
            "numPartitions": str(self.max_connections),
            "batchsize": "10000",
            **self.properties,
        }
        df.write.jdbc(self.url, table, mode="overwrite", properties=properties)
