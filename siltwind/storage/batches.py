"""Tables written in numbered batches, supporting upserts and streaming sinks on plain Parquet.

Each batch is one directory and is committed only once Spark writes its success marker. Writes are
therefore atomic, and idempotent: rewriting a committed batch id is a no-op.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltwind.operators.versions import last_per_key
from siltwind.schemas import BIGINT, BOOLEAN, record
from siltwind.storage import files
from siltwind.storage.scratch import materialize
from siltwind.storage.tables import conform_to_schema, no_rows

# Partition expressions for keyed tables. Sequential ids issued together share a partition.
PARTITION_BY_DAY = "unix_date(date(date_time))"
PARTITION_BY_MONTH = "100 * year(fecha) + month(fecha)"
PARTITION_BY_SAMPLE_ID = "pmod(shiftright(sample_id, 18), 1024)"

LAYER_FOLDER_PATTERN = re.compile(r"batch=(\d+)/part=(-?\d+)/whole=(\d)$")


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of ``batch=N`` directories. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return files.list_partition_numbers(
            self.spark, self.path, "batch", finished=True
        )

    def next_batch(self) -> int:
        """Return the id after the latest committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless it is already committed, and return its stored rows."""
        batch_path = f"{self.path}/batch={batch_id}"
        if not files.exists(self.spark, f"{batch_path}/{files.SUCCESS_MARKER}"):
            self._writer(df).option(files.SUCCESS_MARKER_CONFIG_KEY, "true").mode(
                "overwrite"
            ).parquet(batch_path)
        return self.read_batch(batch_id)

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the rows written in the given batches."""
        return self._scan([f"batch={batch_id}" for batch_id in batch_ids], self.schema)

    def read_last_batch(self) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        return self.read_batch(*self.batches()[-1:])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batch(*self.batches())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, self.schema).write

    def _scan(self, subdirs: list[str], schema: StructType) -> DataFrame:
        if not subdirs:
            return no_rows(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in subdirs)).select(
            *schema.names
        )


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, in which each batch is an upsert.

    ``partition`` is a SQL expression that maps the keys to an integer. A batch adds a delta layer
    to each affected partition, and compacts those that already have ``most_layers`` layers. Other
    partitions are neither read nor written. Layers older than a compacted layer can be expired.
    """

    keys: tuple[str, ...]
    partition: str
    most_layers: int = 8

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._current(self._layers())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the latest rows from only the partitions that ``df`` maps to."""
        return self._current(self._touched(self._layers(), df))

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the rows upserted by the given batches."""
        stored_df = self._scan(
            [f"batch={n}" for n in batch_ids], record(*self.schema, upserted=BOOLEAN)
        )
        return stored_df.filter("upserted").drop("upserted")

    def merge(
        self, batch_id: int, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Upsert ``df``, which has one row per key, after combining it with matching existing rows.

        ``combine`` receives the union of existing and incoming rows and returns one row per key.
        """
        if not any(committed_id < batch_id for committed_id in self.batches()):
            return self.write(batch_id, df)
        df = materialize(conform_to_schema(df, self.schema), "changes")
        existing_df = self.read_near(df).join(df, list(self.keys), "left_semi")
        return self.write(batch_id, combine(existing_df.unionByName(df)))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = conform_to_schema(df, self.schema).withColumn("upserted", F.lit(True))
        to_compact = {
            part: paths
            for part, paths in self._layers().items()
            if len(paths) >= self.most_layers
        }
        if to_compact := self._touched(to_compact, df):
            unchanged_df = self._current(to_compact).join(
                df, list(self.keys), "left_anti"
            )
            df = df.unionByName(unchanged_df.withColumn("upserted", F.lit(False)))
        part = F.expr(self.partition)
        output_df = df.withColumns(
            {"part": part, "whole": part.isin(*to_compact).cast("int")}
        )
        writer = output_df.hint("rebalance", "part").write.option(
            "partitionOverwriteMode", "static"
        )
        return writer.partitionBy("part", "whole")

    def _layers(self) -> dict[int, list[str]]:
        """Return each partition's committed layer directories, from its latest compaction onward."""
        committed_ids = set(self.batches())
        layers = defaultdict(list)
        paths = files.glob_paths(self.spark, f"{self.path}/batch=*/part=*/whole=*")
        for match in sorted(
            map(LAYER_FOLDER_PATTERN.search, paths), key=lambda match: int(match[1])
        ):
            batch_id, part, is_compacted = map(int, match.groups())
            if batch_id in committed_ids:
                layers[part] = [match[0]] if is_compacted else [*layers[part], match[0]]
        return layers

    def _touched(
        self, layers: Mapping[int, list[str]], df: DataFrame
    ) -> dict[int, list[str]]:
        partitions = (
            df.select(F.expr(self.partition)).distinct().collect() if layers else ()
        )
        return {part: layers[part] for (part,) in partitions if part in layers}

    def _current(self, layers: Mapping[int, list[str]]) -> DataFrame:
        """Merge each partition's base and delta layers, aggregating only the deltas."""
        base_df = self._scan([paths[0] for paths in layers.values()], self.schema)
        delta_paths = [path for paths in layers.values() for path in paths[1:]]
        if not delta_paths:
            return base_df
        changes_df = self._scan(delta_paths, record(*self.schema, batch=BIGINT))
        latest_df = last_per_key(changes_df, self.keys, ["batch"]).drop("batch")
        return latest_df.unionByName(
            base_df.join(changes_df, list(self.keys), "left_anti")
        )
