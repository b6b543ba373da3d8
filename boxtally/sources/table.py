"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and an interrupted
append leaves partial output. To avoid this, each write goes to its own folder and is committed
only once a small version file references it::

    <table>/data/write_id=<id>/<partition_column>=<value>/part-*.parquet
    <table>/versions/0000000007.json

A write retains the previous version's files, so that in-flight reads can finish, and deletes older
ones. Only files written by the running application are ever deleted; those left by other
applications are listed by ``retired_folders``. A table supports one writer at a time.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxtally.functions.conversions import cast_to_schema
from boxtally.schema import TEXT, struct
from boxtally.sources.files import NO_SUCCESS_FILE, Folder
from boxtally.sources.landing import no_rows

# Values for some or all of a table's partition columns, such as {"season": "2025-26"}.
PartitionSpec = Mapping[str, str]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data folders, commit metadata (``note``) and schema (``shape``)."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    note: dict = field(default_factory=dict)
    shape: dict | None = None


class Table:
    """A versioned, optionally partitioned Parquet table at ``path``.

    ``partitioning`` maps each partition column to the SQL expression that computes its value.
    Files are sorted by ``sort_by``, so that Parquet statistics can skip most of a file when a
    query filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shape: StructType,
        partitioning: Mapping[str, str] | None = None,
        sort_by: Iterable[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.shape = shape
        self._sections = dict(partitioning or {})
        self._sort_by = list(sort_by)
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        partitioning: Mapping[str, str] | None = None,
    ) -> "Table":
        """Open an existing table with the schema of its latest version."""
        schema_json = cls(spark, path, StructType()).version().shape
        if not schema_json:
            raise FileNotFoundError(f"No table at {path}")
        return cls(spark, path, StructType.fromJson(schema_json), partitioning)

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if nothing has been committed."""
        filename = self._versions.last_matching("*.json")
        return (
            TableVersion(**json.loads(self._versions.read_text(filename)))
            if filename
            else TableVersion()
        )

    def sections(self, version: TableVersion | None = None) -> list[PartitionSpec]:
        """Return the partition values of each data folder."""
        return [
            _parse_partition_values(folder)
            for folder in (version or self.version()).folders
        ]

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        return self.read_with_sections(version).drop(*self._sections)

    def read_with_sections(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table with its partition columns, so that filters can prune partitions."""
        version = version or self.version()
        schema = StructType(
            [*self.shape, *struct(**dict.fromkeys(self._sections, TEXT))]
        )
        if not version.folders:
            return no_rows(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        paths = [f"{self._data.path}/{folder}" for folder in version.folders]
        return reader.parquet(*paths).drop("write_id")

    def read_sections(
        self, partitions: list[PartitionSpec], version: TableVersion | None = None
    ) -> DataFrame:
        """Read the given partitions without listing the folders of any others."""
        version = version or self.version()
        folders = [
            folder
            for folder in version.folders
            if _matches_any_partition(folder, partitions)
        ]
        return self.read(TableVersion(folders=folders))

    def start_from(self, rows: DataFrame) -> None:
        """Initialize a new table with ``rows``. Do nothing if the table already exists."""
        if self.version().number == 0:
            self.replace(self.gathered(rows))

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid writing one file per task and partition."""
        partition_columns = {
            name: F.expr(expr) for name, expr in self._sections.items()
        }
        return rows.withColumns(partition_columns).hint("rebalance", *partition_columns)

    def append(
        self,
        rows: DataFrame,
        base_version: TableVersion | None = None,
        note: dict | None = None,
    ) -> None:
        """Append rows, matching columns by name.

        ``base_version`` is the version that the rows were validated against. If a newer version has
        been committed, the write fails with ``FileExistsError`` and leaves the table unchanged.
        """
        base_version = base_version or self.version()
        self._commit(base_version, base_version.folders + self._write(rows), note)

    def replace(self, rows: DataFrame, note: dict | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(self.version(), self._write(rows), note)

    def replace_sections(
        self,
        rows: DataFrame,
        partitions: list[PartitionSpec] | None = None,
        base_version: TableVersion | None = None,
        note: dict | None = None,
    ) -> None:
        """Drop the given partitions and append ``rows``, leaving other partitions' files untouched.

        By default, replace the partitions present in ``rows`` (dynamic partition overwrite).
        """
        base_version = base_version or self.version()
        if partitions == []:
            self.append(rows, base_version, note)
            return
        new_folders = self._write(rows)
        replaced_partitions = partitions or [
            _parse_partition_values(folder) for folder in new_folders
        ]
        retained_folders = [
            folder
            for folder in base_version.folders
            if not _matches_any_partition(folder, replaced_partitions)
        ]
        self._commit(base_version, retained_folders + new_folders, note)

    def free_replaced(self) -> None:
        """Delete the files retained for the previous version. Call only once it has no readers."""
        self._free_all_but(self.version().folders)

    def held_rows(self) -> int:
        """Count the rows in all data files, including superseded and uncommitted ones."""
        if not self._data.matching("write_id=*"):
            return 0
        reader = self.spark.read.schema(self.shape).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._data.path).count()

    def retired_folders(self) -> list[str]:
        """List the superseded and uncommitted data folders, which a retention job may delete."""
        current_folders = set(self.version().folders)
        all_folders = self._data.matching("write_id=*" + self._section_glob())
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in current_folders
        ]

    def _write(self, rows: DataFrame) -> list[str]:
        folder = self._data.fresh_name("write_id=w")
        columns = cast_to_schema(
            self.shape, {name: f"`{name}`" for name in self.shape.names}
        )
        partition_columns = [
            f"string({expr}) AS {name}" for name, expr in self._sections.items()
        ]
        output_df = rows.selectExpr(*columns, *partition_columns)
        if self._sort_by:
            output_df = output_df.sortWithinPartitions(*self._sections, *self._sort_by)
        output_df.write.options(**NO_SUCCESS_FILE).parquet(
            f"{self._data.path}/{folder}", partitionBy=list(self._sections) or None
        )
        return self._data.matching(folder + self._section_glob())

    def _section_glob(self) -> str:
        return "".join(f"/{name}=*" for name in self._sections)

    def _commit(
        self, base_version: TableVersion, folders: list[str], note: dict | None
    ) -> None:
        metadata = base_version.note | (note or {})
        version = TableVersion(
            base_version.number + 1, folders, metadata, self.shape.jsonValue()
        )
        if (self._versions.last_matching("*.json") or "") > _format_version_filename(
            base_version.number
        ):
            raise FileExistsError(
                f"{self.path} has changed since version {base_version.number}"
            )
        self._versions.create_text(
            _format_version_filename(version.number), json.dumps(asdict(version))
        )
        if base_version.number:
            self._versions.discard(_format_version_filename(base_version.number - 1))
            self._free_all_but(base_version.folders + folders)

    def _free_all_but(self, folders: list[str]) -> None:
        retained_folders = {*folders, *(folder.partition("/")[0] for folder in folders)}
        for pattern in dict.fromkeys(
            ["write_id=*", "write_id=*" + self._section_glob()]
        ):
            for folder in set(self._data.matching(pattern)) - retained_folders:
                self._data.discard(folder)


def _format_version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _parse_partition_values(folder: str) -> dict[str, str]:
    """Parse the partition values from a data folder's path."""
    segments = (segment.partition("=") for segment in folder.split("/")[1:])
    return {name: unquote(value) for name, _, value in segments}


def _matches_any_partition(folder: str, partitions: list[PartitionSpec]) -> bool:
    partition_values = _parse_partition_values(folder).items()
    return any(spec.items() <= partition_values for spec in partitions)
