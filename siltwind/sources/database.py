"""Read and write SQL database tables through Spark's JDBC connector."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltwind.functions.times import to_instant, to_wall_clock
from siltwind.storage.scratch import is_local_mode
from siltwind.storage.tables import no_rows

JDBC_URL_CONFIG_KEY = "spark.siltwind.jdbc.url"
EMBEDDED_URL = "jdbc:derby:memory:siltwind;create=true"

JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A database reachable by all executors, with at most ``connections`` open connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.siltwind.jdbc.url``.

        If it is unset, local mode falls back to an embedded in-memory Derby database.
        Other processes cannot access that database, so a cluster must configure an external one.
        """
        url = spark.conf.get(JDBC_URL_CONFIG_KEY, None)
        if url:
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
            )
        return cls(spark, EMBEDDED_URL)

    def recreate(self, table: str, schema: StructType) -> None:
        """Drop the table if it exists and create an empty one with the given schema."""
        no_rows(self.spark, schema).write.jdbc(
            self.url, table, "overwrite", self._options()
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Batch insert rows over parallel connections, matching columns by name."""
        options = self._options(
            batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections
        )
        df = self._convert_times(df, "timestamp_ntz", to_instant)
        df.write.jdbc(self.url, table, "append", options)

    def execute(self, statement: str) -> None:
        """Run a statement that returns no rows, such as ``CREATE INDEX``."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def query(self, sql: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Run a query in the database and return the result as a DataFrame.

        Each of the ``predicates`` defines a partition that is read over its own connection.
        Every row must match exactly one predicate.
        """
        options = self._options(fetchsize=JDBC_BATCH_SIZE)
        result_df = self.spark.read.jdbc(
            self.url,
            f"({sql}) answer",
            predicates=list(predicates) or None,
            properties=options,
        )
        return self._convert_times(result_df, "timestamp", to_wall_clock)

    def _convert_times(
        self,
        df: DataFrame,
        source_type: str,
        convert: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Convert ``source_type`` columns using the JVM time zone, which JDBC uses for timestamps.

        Otherwise, Spark shifts timezone-naive timestamps by that zone's offset for most databases.
        """
        jvm_time_zone = F.lit(self.spark._jvm.java.util.TimeZone.getDefault().getID())
        columns = (name for name, dtype in df.dtypes if dtype == source_type)
        return df.withColumns(
            {name: convert(F.col(name), jvm_time_zone) for name in columns}
        )

    def _options(self, **options: object) -> dict[str, str]:
        return {
            **self.properties,
            **{name: str(value) for name, value in options.items()},
        }


def station_day_predicates(bounds: Iterable[tuple[int, date]]) -> list[str]:
    """Build range partition predicates that split after each (station, day) in ``bounds``.

    Rows must have a non-null station and day.
    """
    upper_bounds, lower_bounds = [], []
    for station_id, day in sorted(set(bounds)):
        date_expr = f"CAST('{day}' AS DATE)"
        for predicates, station_op, day_op in (
            (upper_bounds, "<", "<="),
            (lower_bounds, ">", ">"),
        ):
            predicates.append(
                f'"station_id" {station_op}= {station_id} '
                f'AND ("station_id" {station_op} {station_id} OR "fecha" {day_op} {date_expr})'
            )
    inner_ranges = (
        f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds[1:])
    )
    return [*upper_bounds[:1], *inner_ranges, *lower_bounds[-1:]]
