"""Versioned output tables with atomic commits.

Each write goes to a new folder and becomes visible only once a small commit file references it. A failed
write therefore leaves the previous version readable, a job can read the table it is replacing, and nothing
is ever overwritten or deleted. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, rank, regexp_extract, struct
from pyspark.sql.types import StructType

from caregrid.operators.quality import QUARANTINE_COLUMNS, REASONS
from caregrid.schemas import TableSchema
from caregrid.sources.folder import Folder
from caregrid.sources.json_files import JSON_OPTIONS
from caregrid.sources.report import create_report_df
from caregrid.sources.scratch import observe_metrics

# Appends are compacted into one folder at this interval, so that a long-running stream's table stays fast to open.
APPENDS_PER_FOLDER = 100

# All versions are retained, so use stronger Parquet compression than the default unless the session sets a codec.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"

_COMMIT_FILE = "{:08d}.json"
_TABLE_FILE_PATTERN = r".*/(data/\d{8}-[0-9a-f]{12}/.*)"


class NotPublishedError(FileNotFoundError):
    """Raised when a table is read before any data of the requested kind has been committed."""


@dataclass(frozen=True)
class Version:
    """Metadata for one commit. ``label`` is an idempotency key that lets a restarted job skip completed work.

    ``folders`` may also list individual files. Paths owned by the table are relative to its root, so it can be
    moved or copied. ``made_from`` identifies the input, to distinguish a rerun from new work.
    """

    number: int
    label: str
    folders: list[str]
    quarantine: str | None
    file_format: str
    schema: dict
    metrics: dict[str, int]
    made_from: str = ""

    @property
    def identity(self) -> str:
        """The output folder of this write, which uniquely identifies it."""
        return self.folders[-1]


class VersionedTable:
    """A versioned table stored under ``root``. With a ``table_schema``, reads return exactly the declared columns.

    Rows with non-null ``reasons`` (see :mod:`caregrid.operators.quality`) are written to the version's
    quarantine instead of the table, in the same pass and the same commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_schema: TableSchema | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.layout = table_schema
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self._commits = Folder(spark, f"{root}/commits")
        self._known_commits = 0

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest version, optionally filtered by ``label``, without listing the commit history."""
        latest_number = self._newest_number()
        if label is None:
            return self._version(latest_number) if latest_number else None
        attempted_numbers = sorted(
            map(int, self._attempts(label).names("[0-9]*")), reverse=True
        )
        versions = (
            self._version(number)
            for number in attempted_numbers
            if number <= latest_number
        )
        return next((version for version in versions if version.label == label), None)

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self._version(number + 1) for number in range(self._newest_number())]

    def read(
        self, version: Version | None = None, also: Sequence[str] = ()
    ) -> DataFrame:
        """Read a version, by default the latest. ``also`` selects stored columns outside the declared schema."""
        version = version or self.latest()
        if version is None:
            if self.layout is None:
                raise NotPublishedError(f"nothing has been published at {self.root}")
            return self._no_rows()
        df = self._scan(version.folders, version)
        return (
            df.select(*self.layout.columns, *also)
            if self.layout
            else df.drop(*QUARANTINE_COLUMNS)
        )

    def read_with_parts(self) -> DataFrame:
        """Read the latest version, adding the ``part`` that :meth:`revise` must rewrite to update each row."""
        if (version := self.latest()) is None:
            return self.read().withColumn("part", lit(""))
        part = regexp_extract("_metadata.file_path", _TABLE_FILE_PATTERN, 1)
        return self._scan(version.folders, version).select(
            *self.layout.columns, part.alias("part")
        )

    def paths(self) -> list[str]:
        """Return the data paths of the latest version."""
        return [self._path(folder) for folder in self.latest().folders]

    def rejects(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the quarantined rows of the given versions, by default the latest."""
        validated_versions = [
            version
            for version in versions or [self.latest()]
            if version and version.quarantine
        ]
        if not validated_versions:
            raise NotPublishedError(f"no checked rows have been written to {self.root}")
        return self._scan(
            [version.quarantine for version in validated_versions],
            validated_versions[-1],
        )

    def publish(
        self,
        df: DataFrame,
        label: str = "",
        metrics: Mapping[str, str] | None = None,
        input_id: str = "",
    ) -> Version:
        """Replace the table's rows. ``metrics`` are SQL count expressions whose results are stored in the commit."""
        return self._write(df, self.latest(), [], label, metrics or {}, input_id)

    def revise(
        self,
        parts: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        label: str,
        metrics: Mapping[str, int | str],
        input_id: str = "",
    ) -> Version:
        """Rewrite the given parts with ``transform`` and reuse the previous version's other parts (copy-on-write).

        A part is either one file owned by the table or all the external files it was initialized from. The table
        must have a declared schema and be unpartitioned. ``metrics`` (literal numbers or SQL counts over the
        written rows) are stored in the commit.
        """
        previous = self.latest()
        folders = previous.folders if previous else []
        external = [folder for folder in folders if not folder.startswith("data/")]
        managed = [folder for folder in folders if folder.startswith("data/")]
        files = (
            {
                re.match(_TABLE_FILE_PATTERN, path)[1]
                for path in self._scan(managed, previous).inputFiles()
            }
            if managed
            else set()
        )
        to_rewrite = files & set(parts) | set(external if set(parts) - files else ())
        if previous and (previous.number + 1) % APPENDS_PER_FOLDER == 0:
            to_rewrite |= {
                file
                for file in files
                if file >= f"data/{previous.number + 2 - APPENDS_PER_FOLDER:08d}"
            }
        df = (
            self._scan(sorted(to_rewrite), previous).select(self.layout.columns)
            if to_rewrite
            else self._no_rows()
        )
        retained_paths = [
            part for part in (*external, *sorted(files)) if part not in to_rewrite
        ]
        metric_exprs = {name: f"bigint({metric})" for name, metric in metrics.items()}
        return self._write(
            transform(df), previous, retained_paths, label, metric_exprs, input_id
        )

    def append(self, df: DataFrame, label: str) -> Version:
        """Append rows idempotently, skipping the write if ``label`` is already committed."""
        if existing := self.latest(label):
            return existing
        previous = self.latest()
        paths = previous.folders if previous else []
        if previous and (previous.number + 1) % APPENDS_PER_FOLDER == 0:
            paths, to_compact = (
                paths[: 1 - APPENDS_PER_FOLDER],
                paths[1 - APPENDS_PER_FOLDER :],
            )
            df = df.unionByName(self._scan(to_compact, previous))
        return self._write(df, previous, paths, label, {})

    def start_from(self, path: str) -> Version:
        """Initialize a new table as a shallow clone of existing files, which are referenced but never modified."""
        if existing := self.latest():
            return existing
        schema = self.spark.read.load(
            path, self.file_format, self.layout and self.layout.ddl
        ).schema
        external_paths = [Folder(self.spark, path).absolute_path()]
        return self._commit(
            Version(
                1,
                "start",
                external_paths,
                None,
                self.file_format,
                schema.jsonValue(),
                {},
            )
        )

    def _write(
        self,
        df: DataFrame,
        previous: Version | None,
        retained_paths: list[str],
        label: str,
        metrics: Mapping[str, str],
        input_id: str = "",
    ) -> Version:
        number = previous.number + 1 if previous else 1
        folder = f"data/{number:08d}-{uuid4().hex[:12]}"
        schema = df.schema
        partition_by = self.partition_by
        data_path = folder
        quarantine_path = None
        count_exprs = {"rows": "count(*)"}
        if REASONS in schema.names:
            df = df.withColumn(
                "checked", expr(f"if({REASONS} IS NULL, 'accepted', 'rejected')")
            )
            partition_by = ["checked", *partition_by]
            data_path = f"{folder}/checked=accepted"
            quarantine_path = f"{folder}/checked=rejected"
            count_exprs = {
                "rows": f"count_if({REASONS} IS NULL)",
                "rejected": f"count({REASONS})",
            }
        df, observation = observe_metrics(df, {**count_exprs, **metrics})
        writer = df.write.options(**JSON_OPTIONS)
        if self.file_format == "parquet":
            writer = writer.option(
                "compression", self.spark.conf.get(_CODEC_SETTING, _CODEC)
            )
        writer.save(
            f"{self.root}/{folder}", self.file_format, partitionBy=partition_by or None
        )
        if quarantine_path:
            for partition_path in (data_path, quarantine_path):
                Folder(self.spark, f"{self.root}/{partition_path}").create()
        folders = [*retained_paths, data_path]
        schema = schema.jsonValue()
        version = Version(
            number,
            label,
            folders,
            quarantine_path,
            self.file_format,
            schema,
            observation.get,
            input_id,
        )
        return self._commit(version)

    def _commit(self, version: Version) -> Version:
        if self._newest_number() != version.number - 1:
            raise RuntimeError(f"another writer changed {self.root} in the meantime")
        if version.label:
            self._attempts(version.label).touch(str(version.number))
        self._commits.write_text(
            _COMMIT_FILE.format(version.number), json.dumps(asdict(version))
        )
        return version

    def _attempts(self, label: str) -> Folder:
        """Return the folder of version numbers attempted with this label. Only the commit log shows which succeeded."""
        return Folder(self.spark, f"{self.root}/attempts/label={label}")

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search from the last known commit.

        Relies on commits being numbered without gaps.
        """
        number, step = self._known_commits, 1
        while step:
            found = self._commits.has(_COMMIT_FILE.format(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        if not number and self._commits.names("*.json"):
            raise RuntimeError(f"the first commit of {self.root} is missing")
        self._known_commits = number
        return number

    def _version(self, number: int) -> Version:
        return Version(
            **json.loads(self._commits.read_text(_COMMIT_FILE.format(number)))
        )

    def _no_rows(self) -> DataFrame:
        return create_report_df(self.spark, [], self.layout.ddl)

    def _path(self, folder: str) -> str:
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder

    def _scan(self, folders: list[str], version: Version) -> DataFrame:
        paths = [self._path(folder) for folder in folders]
        return self.spark.read.load(
            paths,
            version.file_format,
            StructType.fromJson(version.schema),
            **JSON_OPTIONS,
        )


class UpsertTable:
    """A merge-on-read table whose writes replace rows by key, at a cost proportional to the rows written.

    Reads return the latest rows for each key. After ``max_folders`` writes, the table is compacted into one folder.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: Sequence[str], max_folders: int = 16
    ):
        self.key = list(key)
        self.max_folders = max_folders
        self.writes = VersionedTable(spark, root)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in ``keys_df``."""
        version = self.writes.latest()
        df = self.writes.read(version)
        if keys_df is not None:
            # Compare keys as structs to make the join null-safe.
            distinct_keys_df = keys_df.select(struct(self.key).alias("_key")).distinct()
            df = df.join(distinct_keys_df, struct(self.key) == col("_key"), "left_semi")
        return (self._newest(df) if len(version.folders) > 1 else df).drop("written_in")

    def with_current(self, df: DataFrame) -> DataFrame:
        """Union incoming rows with the current rows for the same keys, so that the caller can merge them."""
        return df.unionByName(self.read(df)) if self.writes.latest() else df

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert rows by key, skipping the write if ``label`` is already committed."""
        if self.writes.latest(label):
            return
        previous = self.writes.latest()
        df = df.withColumn("written_in", lit(previous.number + 1 if previous else 1))
        if previous and len(previous.folders) >= self.max_folders:
            self.writes.publish(
                self._newest(df.unionByName(self.writes.read(previous))), label
            )
        else:
            self.writes.append(df, label)

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(self.key).orderBy(desc("written_in"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
