"""Parquet tables with atomic overwrite, append and merge operations that are safe for concurrent readers.

Plain Parquet has no MERGE, and overwriting a folder in place destroys the table if the job fails. Every
write therefore goes to a new folder, and the manifest tracks the current folders. This module never
deletes data; unreferenced folders are left to the owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, regexp_replace
from pyspark.sql.types import StructType

from forecourt.operators.joins import fits_broadcast
from forecourt.operators.sizing import small_tasks
from forecourt.runtime import files
from forecourt.runtime.scratch import materialise, scratch_scope
from forecourt.sources import catalog
from forecourt.sources.layers import WRITE_ID, LayerFolder, new_write_folder
from forecourt.sources.manifest import Manifest


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with ``schema``. The limit lets the optimizer prune it from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


class LoadMarker(NamedTuple):
    """A feed name and load number, committed together with the load's rows to make retries idempotent."""

    feed: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """The manifest metadata for one version of a table."""

    layer: str
    name: str
    columns: str
    folders: list[str]
    partition_by: list[str] = field(default_factory=list)
    appendable: bool = False
    marks: dict[str, int] = field(default_factory=dict)
    greatest_key: int | None = None
    """The highest surrogate key ever assigned. Set for dimensions written by a load."""
    read_by_path: bool = False


class TableStore:
    """Manages the tables under one root folder. Layers in ``sql_schemas`` are also registered in the catalog."""

    _PREFIX = "table/"

    def __init__(self, manifest: Manifest, sql_schemas: Mapping[str, str]):
        self.spark = manifest.spark
        self.root = manifest.root
        self.sql_schemas = sql_schemas
        self._manifest = manifest

    def current(self, layer: str, name: str) -> TableVersion | None:
        """Return the current version of a table, or None if it does not exist."""
        record = self._manifest.read().get(f"{self._PREFIX}{layer}/{name}")
        return TableVersion(**record) if record else None

    def all_current(self) -> list[TableVersion]:
        """Return the current version of every table."""
        return [
            TableVersion(**record)
            for key, record in self._manifest.read().items()
            if key.startswith(self._PREFIX)
        ]

    def publish(self, *versions: TableVersion) -> None:
        """Atomically commit the given versions as current."""
        sql_versions = [
            version for version in versions if version.layer in self.sql_schemas
        ]
        # Catalog entries are altered one at a time, so tables that change together are re-registered instead.
        old = (
            self.current(sql_versions[0].layer, sql_versions[0].name)
            if len(sql_versions) == 1
            else None
        )
        self._manifest.update(
            {
                f"{self._PREFIX}{version.layer}/{version.name}": asdict(version)
                for version in versions
            }
        )
        self.arrange(versions)
        if old is None or not catalog.try_alter_table(
            self.spark, self._external(old), self._external(sql_versions[0])
        ):
            self.register(sql_versions)

    def arrange(self, versions: Sequence[TableVersion]) -> None:
        """Sync the folders of ``read_by_path`` tables with the given versions."""
        for version in versions:
            if version.read_by_path:
                self.folder(version.layer, version.name).show(version.folders)

    def folder(self, layer: str, name: str) -> LayerFolder:
        """Return the root folder of a table."""
        return LayerFolder(self.spark, self.root, f"{layer}/{name}")

    def locate(self, version: TableVersion) -> list[str]:
        """Resolve a version's folders to their current paths."""
        folder = self.folder(version.layer, version.name)
        return (
            folder.locate(version.folders) if version.read_by_path else version.folders
        )

    def register(self, versions: Sequence[TableVersion]) -> None:
        """Sync the catalog with the given versions."""
        catalog.register(
            self.spark,
            [
                self._external(version)
                for version in versions
                if version.layer in self.sql_schemas
            ],
        )

    def _external(self, version: TableVersion) -> catalog.ExternalTable:
        # The catalog allows one location per partition, so each append is registered as a separate partition.
        return catalog.ExternalTable(
            schema=self.sql_schemas[version.layer],
            name=version.name,
            columns=(
                f"{version.columns}, {WRITE_ID} STRING"
                if version.appendable
                else version.columns
            ),
            partition_by=(
                [WRITE_ID, *version.partition_by]
                if version.appendable
                else version.partition_by
            ),
            root=self.folder(version.layer, version.name).path,
            folders=version.folders,
        )


@dataclass(frozen=True)
class Table:
    """A stateless table handle that always reflects the current stored version."""

    store: TableStore = field(repr=False)
    layer: str
    name: str
    schema: StructType = field(repr=False)
    partition_by: Sequence[str] = ()
    appendable: bool = False
    """Whether rows can be appended as new folders. If so, the SQL table exposes a ``write_id`` column."""
    sort_by: Sequence[str] = ()
    """The sort columns within each partition's files, which enable data skipping with Parquet statistics."""
    read_by_path: bool = False
    """Whether the table folder exposes only current rows, for direct Parquet reads. Not for partitioned tables."""

    def current(self) -> TableVersion | None:
        """Return the current version, or None if the table does not exist."""
        return self.store.current(self.layer, self.name)

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.current() is not None

    def last_load(self, feed: str) -> int:
        """Return the last committed load number for ``feed``, or -1 if there is none."""
        current = self.current()
        return current.marks.get(feed, -1) if current else -1

    def has(self, mark: LoadMarker | None) -> bool:
        """Return whether the load ``mark``, or a later load of the same feed, is already committed."""
        return mark is not None and self.last_load(mark.feed) >= mark.number

    def folders(self) -> list[str]:
        """Return the Parquet folders of the current version."""
        current = self.current()
        return list(current.folders) if current else []

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the current version or a staged one. Return an empty DataFrame if the table does not exist."""
        version = version or self.current()
        if version is None or not version.folders:
            return empty_dataframe(self.store.spark, self.schema)
        reader = self.store.spark.read.schema(self.schema)
        if version.partition_by:
            return (
                reader.option("basePath", self.path)
                .parquet(*version.folders)
                .drop(WRITE_ID)
                .to(self.schema)
            )
        return reader.parquet(*self.store.locate(version))

    def adopt(self, path: str) -> None:
        """Register existing Parquet data in place as the table's content. The source path is never modified."""
        self.store.publish(
            TableVersion(
                self.layer,
                self.name,
                self._columns,
                [files.qualify_path(self.store.spark, path)],
            )
        )

    def stage(self, df: DataFrame, mark: LoadMarker | None = None) -> TableVersion:
        """Write a full replacement that stays invisible until :meth:`TableStore.publish`."""
        return self.made_of(self.write(df), mark)

    def made_of(
        self, folders: list[str], mark: LoadMarker | None = None
    ) -> TableVersion:
        """Build a version from already written folders, ready for :meth:`TableStore.publish`."""
        current = self.current()
        marks = {
            **(current.marks if current else {}),
            **({mark.feed: mark.number} if mark else {}),
        }
        version = TableVersion(
            self.layer,
            self.name,
            self._columns,
            folders,
            list(self.partition_by),
            self.appendable,
        )
        return replace(version, marks=marks, read_by_path=self.read_by_path)

    def extended_by(
        self, folders: Sequence[str], mark: LoadMarker | None = None
    ) -> TableVersion:
        """Build a version from the current folders plus ``folders``; see :meth:`made_of`."""
        current = self.current()
        if not self.appendable or (
            current and current.partition_by != list(self.partition_by)
        ):
            raise ValueError(
                f"Folders cannot be added to {self.name} as it is laid out; merge or overwrite it."
            )
        return self.made_of([*self.folders(), *folders], mark)

    def overwrite(self, df: DataFrame, mark: LoadMarker | None = None) -> None:
        """Create the table or replace all its rows. ``df`` may be derived from the table itself."""
        self.store.publish(self.stage(df, mark))

    def append(self, df: DataFrame, mark: LoadMarker | None = None) -> None:
        """Append rows without modifying existing files. This is a no-op if ``mark`` is already committed."""
        if not self.has(mark):
            self.store.publish(self.extended_by(self.write(df), mark))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        mark: LoadMarker | None = None,
        affected: Column | None = None,
        is_grouped: bool = False,
    ) -> None:
        """Replace the rows of an existing table with ``transform(target_df)``, which may also insert rows.

        ``affected`` is a predicate that must match every row ``transform`` could update or delete. An appendable
        table then reads and rewrites only the folders with matching rows. Data registered with :meth:`adopt` is
        rewritten in full. Set ``is_grouped`` if ``transform`` does not shuffle existing rows; see :meth:`write`.
        """
        folders = self.folders()
        can_rewrite_partially = self._is_in_parts()
        affected_folders = (
            self._folders_with(affected)
            if affected is not None and can_rewrite_partially
            else folders
        )
        updated_df = transform(
            self.read(replace(self.current(), folders=affected_folders))
        )
        with small_tasks(updated_df):
            new_folders = self.write(updated_df, is_grouped and can_rewrite_partially)
        self.store.publish(
            self.made_of(
                [*sorted(set(folders) - set(affected_folders)), *new_folders], mark
            )
        )

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        mark: LoadMarker | None = None,
        affected: Callable[[DataFrame], Column] | None = None,
        by_lookup: bool = False,
    ) -> None:
        """Merge rows by calling :meth:`rewrite` with ``merge_fn(target_df, source_df)`` and ``affected(source_df)``.

        ``source_df`` is evaluated once, and is written as is if the table does not exist. This is a no-op if
        ``mark`` is already committed. Set ``by_lookup`` if ``merge_fn`` only looks up target rows in
        ``source_df``; if the source is small enough to broadcast, target rows are then copied without a shuffle.
        """
        if self.has(mark):
            return
        if not self.exists():
            self.overwrite(source_df, mark)
            return
        with scratch_scope(self.store.spark):
            source_df = materialise(source_df)
            condition = (
                affected(source_df) if affected and self._is_in_parts() else None
            )
            is_grouped = by_lookup and fits_broadcast(source_df)
            self.rewrite(
                lambda target_df: merge_fn(target_df, source_df),
                mark,
                condition,
                is_grouped,
            )

    def write(self, df: DataFrame, is_grouped: bool = False) -> list[str]:
        """Write ``df`` to a new, unpublished folder and return its path, or its partition paths if partitioned.

        Rows are shuffled by the partition columns to avoid small files, unless ``is_grouped`` indicates
        that they are already clustered that way.
        """
        df = df.to(self.schema)
        if self.read_by_path:
            return [self.store.folder(self.layer, self.name).write(df)]
        folder = new_write_folder(self.path)
        if not self.partition_by:
            df.write.parquet(folder)
            return [folder]
        # Unlike repartition, rebalance splits a partition that is too large for one task.
        clustered_df = df if is_grouped else df.hint("rebalance", *self.partition_by)
        sorted_df = clustered_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        sorted_df.write.partitionBy(*self.partition_by).parquet(folder)
        return files.glob_paths(
            self.store.spark, folder + "/*=*" * len(self.partition_by)
        )

    @property
    def path(self) -> str:
        """The table's root path. Unless ``read_by_path`` is set, it also contains superseded rows."""
        return self.store.folder(self.layer, self.name).path

    @property
    def _columns(self) -> str:
        return ", ".join(
            f"{catalog.quote_identifier(col.name)} {col.dataType.simpleString()}"
            for col in self.schema
        )

    def _is_in_parts(self) -> bool:
        """Return whether folders can be rewritten individually, which needs an appendable layout and matching schema."""
        current = self.current()
        return (
            current is not None
            and current.appendable
            and current.columns == self._columns
        )

    def _folders_with(self, condition: Column) -> list[str]:
        """Return the folders with rows matching ``condition``, collecting only one file name per folder."""
        parent_dir = regexp_replace("file", "/[^/]*$", "")
        file_names_df = (
            self.read().filter(condition).select(input_file_name().alias("file"))
        )
        # Spark would optimize away a plain distinct(), and the next aggregation would then sort one file name per row.
        files_df = file_names_df.groupBy("file").count().filter("count > 0")
        paths = [
            files.strip_scheme(unquote(uri))
            for _, uri in files_df.groupBy(parent_dir).agg(F.min("file")).collect()
        ]
        matched_paths = {
            ancestor for path in paths for ancestor in (path, *path.parents)
        }
        folder_locations = zip(self.folders(), self.store.locate(self.current()))
        return [
            folder
            for folder, location in folder_locations
            if files.strip_scheme(location) in matched_paths
        ]
