"""Output directory management for jobs that can be rerun after a failure or with different inputs."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.files import HadoopFolder, temporary_folder
from claimloom.sources.storage import write_split

# Spark readers ignore files whose names start with an underscore.
_PROVENANCE_FILE = "_made_from"


class RunFolder:
    """A directory of atomically published plain Parquet tables, each with a provenance note.

    Replaced tables are archived under `earlier/` until manually deleted. A directory without a
    provenance note was not written by this class and is never modified.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = str(path)

    def note(self, name: str) -> str | None:
        """Return a published table's provenance note, or None if the table does not exist."""
        table_dir = self._folder(name)
        if table_dir.exists() and not table_dir.exists(_PROVENANCE_FILE):
            raise FileExistsError(f"{table_dir.uri} is in the way")
        return table_dir.read_text(_PROVENANCE_FILE) if table_dir.exists() else None

    def read(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a published table using the schema of `template_df`."""
        return self._spark.read.schema(template_df.schema).parquet(
            f"{self._path}/{name}"
        )

    def write(
        self, name: str, df: DataFrame, get_provenance: Callable[[], str] = str
    ) -> DataFrame:
        """Write a table and read it back. `get_provenance` is called after the data is written."""
        self.retire(name)
        with temporary_folder(self._spark, self._path) as staging_dir:
            df.write.parquet(f"{staging_dir}/{name}")
            self._publish(f"{staging_dir}/{name}", name, get_provenance())
        return self.read(name, df)

    def write_split(
        self, df: DataFrame, partition_column: str, names: Sequence[str]
    ) -> None:
        """Write each row to the table named by its `partition_column` value, in a single pass."""
        self.retire(*names)
        with temporary_folder(self._spark, self._path) as staging_dir:
            write_split(df, f"{staging_dir}/split", partition_column, names)
            for name in names:
                self._publish(
                    f"{staging_dir}/split/{partition_column}={name}", name, ""
                )

    def retire(self, *names: str) -> None:
        """Archive the named tables, skipping any that do not exist."""
        archive_dir = f"{self._path}/earlier/{uuid.uuid4().hex}"
        for name in names:
            if self.note(name) is not None:
                self._folder(name).move_to(f"{archive_dir}/{name}")

    def _publish(self, staging_path: str, name: str, provenance: str) -> None:
        table_dir = HadoopFolder(self._spark, staging_path)
        table_dir.publish_text(_PROVENANCE_FILE, provenance)
        table_dir.move_to(f"{self._path}/{name}")

    def _folder(self, name: str) -> HadoopFolder:
        return HadoopFolder(self._spark, f"{self._path}/{name}")
