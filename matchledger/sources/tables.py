"""Parquet tables with atomic loads.

Plain Parquet has no transactions, and overwriting a directory in place loses data if the job fails
midway. Each load is therefore written to its own directory and committed by a marker file::

    fact_matches/load=1/season_key=s2023/part-*.parquet
    fact_matches/_load-1.overwrite

An interrupted load leaves an uncommitted directory that readers ignore. Files are never modified
or deleted, so a DataFrame is a snapshot of the table at the time it was opened, and a job can read
the table it is writing to. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from matchledger.operators.changes import MAX_LISTED_VALUES
from matchledger.operators.keys import with_surrogate_key
from matchledger.operators.skew import lookup
from matchledger.schemas import TableSpec
from matchledger.sources.folders import Folder

LOAD_FOLDER = re.compile(r"load=(\d+)")
_LOAD_MARKER = re.compile(r"_load-(\d+)\.(overwrite|append|upsert|replace)")

# Readers list every load and resolve upserts with a join. Either limit triggers compaction.
MAX_PENDING_UPSERTS = 64
MAX_LIVE_LOADS = 1_000

# Much of the data is ids, which Snappy compresses poorly. A codec set on the session overrides this.
DEFAULT_CODEC = "zstd"


class Table:
    """A Parquet table defined by ``spec``, stored under the layer directory ``root``.

    Write methods return the number of rows written. If ``number_by`` names a unique key, they
    assign surrogate ids in key order, above all existing ids. Set ``gathered`` to write
    pre-partitioned rows without a shuffle, producing one file per task and season.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, f"{root}/{spec.name}")

    @classmethod
    def discover(cls, spark: SparkSession, root: str, name: str) -> Table:
        """Open a table written by ``materialize``, inferring the schema from its files."""
        table = cls(spark, root, TableSpec(name, {}))
        if loads := table._live_loads():
            table.spec = TableSpec(
                name, dict(spark.read.parquet(table._path(max(loads))).dtypes)
            )
        return table

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._live_loads())

    def read(self, seasons_of: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, which is empty before the first load.

        If ``seasons_of`` is given, its seasons are used for partition pruning.
        """
        loads = self._live_loads()
        df = self._scan(list(loads))
        if loads and self.spec.by_season and seasons_of is not None:
            keys = (
                seasons_of.select(_season_partition_key())
                .distinct()
                .take(MAX_LISTED_VALUES + 1)
            )
            if len(keys) <= MAX_LISTED_VALUES:
                df = df.filter(col("season_key").isin([key for (key,) in keys]))
        if upserts := [
            load_id for load_id in list(loads)[1:] if loads[load_id] != "append"
        ]:
            key = self.spec.upsert_key
            keys_df = df.filter(col("load").isin(upserts)).select(*key, "load")
            if key_paths := [
                self._path(n, "keys-") for n in upserts if loads[n] == "replace"
            ]:
                keys_df = keys_df.union(
                    self.spark.read.schema(keys_df.schema).parquet(*key_paths)
                )
            keys_df = keys_df.groupBy(*key).agg(F.max("load").alias("replaced_by"))
            df = lookup(df, keys_df, key, "left").filter(
                "load >= coalesce(replaced_by, 0)"
            )
        return (
            df.selectExpr(*(f"`{name}`" for name in self.spec.columns)) if loads else df
        )

    def read_with_replaced(self) -> DataFrame:
        """Read without the join that resolves upserts. The result may include superseded rows."""
        return self._scan(list(self._live_loads()))

    def overwrite(self, rows: DataFrame, gathered: bool = False) -> int:
        """Overwrite the entire table with ``rows``."""
        return self._write(rows, "overwrite", gathered=gathered)

    def append(self, rows: DataFrame, number_by: Sequence[str] = ()) -> int:
        """Append ``rows`` to the table."""
        return self._write(rows, "append", number_by)

    def upsert(
        self,
        rows: DataFrame,
        number_by: Sequence[str] = (),
        replacing: DataFrame | None = None,
        gathered: bool = False,
    ) -> int:
        """Insert ``rows``, replacing all existing rows with a matching upsert key.

        Existing rows with a key in ``replacing`` are also deleted, even if no new row has that key.
        """
        if not self.spec.upsert_key:
            raise ValueError(f"{self.spec.name} has no upsert key")
        mode = "replace" if replacing is not None and self.exists() else "upsert"
        return self._write(
            rows, mode, number_by, replacing=replacing, gathered=gathered
        )

    def absent(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose ``key`` is not in the table, using a null-safe anti join."""
        if not self.exists():
            return rows
        return lookup(rows, self.read().select(*key).distinct(), key, "left_anti")

    def insert_if_absent(
        self, rows: DataFrame, key: Sequence[str], id_offset: int = 0
    ) -> int:
        """Insert only the rows with a new ``key``, assigning new ids above ``id_offset``."""
        return self._write(self.absent(rows, key), "append", key, id_offset)

    def highest(self, column: str) -> int:
        """Return the maximum stored value of an id column, or 0 if there is none."""
        if not self.exists():
            return 0
        return self.read_with_replaced().agg(F.max(column)).first()[0] or 0

    def compact(self) -> int:
        """Rewrite the current snapshot as a single load."""
        return self.overwrite(self.read())

    def unused_folders(self) -> list[str]:
        """List load directories that are no longer referenced, for a retention job to remove."""
        loads = self._live_loads()
        latest_id = max(loads, default=0)
        return [
            self._path(n)
            for n in self._load_numbers()
            if n < latest_id and n not in loads
        ]

    def _path(self, number: int, kind: str = "load=") -> str:
        return f"{self._folder.path}/{kind}{number}"

    def _load_numbers(self) -> list[int]:
        return self._folder.numbers(LOAD_FOLDER)

    def _live_loads(self) -> dict[int, str]:
        """Return the write mode of each committed load since the last overwrite, oldest first."""
        matches = map(_LOAD_MARKER.fullmatch, self._folder.names())
        loads = sorted((int(match[1]), match[2]) for match in matches if match)
        last_overwrite = max(
            (load_id for load_id, mode in loads if mode == "overwrite"), default=0
        )
        return {load_id: mode for load_id, mode in loads if load_id >= last_overwrite}

    def _scan(self, load_ids: Sequence[int]) -> DataFrame:
        if not load_ids:
            null_cols = (
                f"NULL::{dtype} AS `{name}`"
                for name, dtype in self.spec.columns.items()
            )
            return self.spark.sql(
                f"SELECT {', '.join(null_cols) or 'NULL'} WHERE false"
            )
        reader = self.spark.read.schema(f"{self.spec.ddl}, load int, season_key string")
        return reader.option("basePath", self._folder.path).parquet(
            *map(self._path, load_ids)
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        number_by: Sequence[str] = (),
        id_offset: int = 0,
        replacing: DataFrame | None = None,
        gathered: bool = False,
    ) -> int:
        if number_by:
            max_id = max(self.highest(self.spec.id_column), id_offset)
            rows = with_surrogate_key(rows, self.spec.id_column, number_by, max_id)
        rows = self.spec.project(rows)
        if self.spec.by_season:
            rows = rows.withColumn("season_key", _season_partition_key())
        if self.spec.by_season and not gathered and "season" not in number_by[:1]:
            # Avoid writing one small file per task and season. Unlike a repartition, a
            # rebalance splits a skewed season across as many tasks as needed.
            rows = rows.hint("rebalance", "season_key")

        load_id = max(self._load_numbers(), default=0) + 1
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.parquet(
            self._path(load_id),
            partitionBy="season_key" if self.spec.by_season else None,
            compression=self.spark.conf.get(
                "spark.sql.parquet.compression.codec", DEFAULT_CODEC
            ),
        )
        row_count = observation.get["rows"]
        if mode == "replace":
            keys_df = replacing.select(
                *self.spec.upsert_key, lit(load_id).alias("load")
            )
            keys_df.distinct().write.parquet(self._path(load_id, "keys-"))
        if row_count or mode in ("overwrite", "replace"):
            self._folder.mark(f"_load-{load_id}.{mode}")

        modes = list(self._live_loads().values())
        pending_upserts = modes.count("upsert") + modes.count("replace")
        if pending_upserts >= MAX_PENDING_UPSERTS or len(modes) >= MAX_LIVE_LOADS:
            self.compact()
        return row_count


def materialize(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Create or overwrite the table ``name`` with a query result, and read it back."""
    table = Table(rows.sparkSession, root, TableSpec(name, dict(rows.dtypes)))
    table.overwrite(rows)
    return table.read()


def _season_partition_key() -> Column:
    """Derive a short, path-safe partition key from the season label. Unusual labels may collide."""
    return expr("'s' || regexp_replace(left(season, 32), '[^0-9a-z-]', '_')")
