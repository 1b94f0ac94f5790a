"""A versioned Parquet table that can be updated safely while it is being read.

Overwriting a directory in place loses the table if the job fails midway. Instead, each write goes
to a new directory and is committed by a small manifest listing the directories, or *parts*, that
make up the table. Until that manifest exists, readers see the previous version. No files are ever
deleted.
"""

import json
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.sources.files import HadoopFolder

_DEFAULT_PARTITION = "all"
_PARTITION_COLUMN = "part"


class VersionedTable:
    """A single-writer table of named parts, as of the latest version when it was opened."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._spark = spark
        self._folder = str(table_dir)
        self._data = f"{table_dir}/data"
        self._versions = HadoopFolder(spark, f"{table_dir}/versions")
        manifest_names = self._versions.names()
        self._current = (
            json.loads(self._versions.read_text(manifest_names[-1]))
            if manifest_names
            else {"version": 0, "parts": {}}
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._current["version"] > 0

    @property
    def parts(self) -> dict[str, str]:
        """A mapping from part name to directory path."""
        return dict(self._current["parts"])

    def read(self, part_names: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the parts in `part_names`."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored in {self._folder}")
        paths = [
            path
            for name, path in self.parts.items()
            if part_names is None or name in part_names
        ]
        schema = StructType.fromJson(self._current["schema"])
        return self._spark.read.schema(schema).parquet(*paths)

    def adopt(self, path: str, schema: StructType) -> None:
        """Commit an existing Parquet table as the next version, without copying or modifying it."""
        self._publish({_DEFAULT_PARTITION: path}, schema, retire=self.parts)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        self.adopt(self._stage(df), df.schema)

    def put(self, name: str, df: DataFrame, retire: Collection[str] = ()) -> None:
        """Add or replace one part, and remove the parts in `retire` in the same commit."""
        self._publish({name: self._stage(df)}, df.schema, retire)

    def put_by(
        self, part_name: Column, df: DataFrame, retire: Collection[str] = ()
    ) -> None:
        """Like `put`, but write one part per value of `part_name`. Values must be filename-safe."""
        path = self._new_path()
        keyed_df = df.withColumn(_PARTITION_COLUMN, part_name)
        # Rebalancing writes a small part as one file and splits a large one across many tasks.
        keyed_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        staged_parts = {
            dir_name.removeprefix(f"{_PARTITION_COLUMN}="): f"{path}/{dir_name}"
            for dir_name in HadoopFolder(self._spark, path).names()
        }
        self._publish(staged_parts, df.schema, retire)

    def unused_folders(self) -> list[str]:
        """List the unreferenced directories left by earlier versions and failed writes.

        They are safe to delete while no job is writing the table or reading an earlier version.
        """
        referenced = {name for path in self.parts.values() for name in path.split("/")}
        dir_names = HadoopFolder(self._spark, self._data).names()
        return [f"{self._data}/{name}" for name in dir_names if name not in referenced]

    def _stage(self, df: DataFrame) -> str:
        """Write `df` to a new directory that is invisible to readers until it is committed."""
        path = self._new_path()
        df.write.parquet(path)
        return path

    def _publish(
        self,
        staged_parts: Mapping[str, str],
        schema: StructType,
        retire: Collection[str] = (),
    ) -> None:
        """Commit a new version that removes the parts in `retire` and adds `staged_parts`."""
        retained_parts = {
            name: path for name, path in self.parts.items() if name not in retire
        }
        version = self._current["version"] + 1
        manifest = {
            "version": version,
            "parts": {**retained_parts, **staged_parts},
            "schema": schema.jsonValue(),
        }
        self._versions.publish_text(f"{version:012d}.json", json.dumps(manifest))
        self._current = manifest

    def _new_path(self) -> str:
        return f"{self._data}/{uuid.uuid4().hex}"
