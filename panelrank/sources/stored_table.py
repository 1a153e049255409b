"""Versioned output tables with atomic commits and upsert support."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, when
from pyspark.sql.types import StructType

from panelrank.functions.names import column
from panelrank.operators.versions import newest
from panelrank.sources.hadoop import HadoopFolder

# Use standard CSV quoting and preserve whitespace. By default, Spark escapes with backslashes and trims values.
CSV_WRITING = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is always null. A null marker that never occurs keeps quoted empty strings from becoming null.
CSV_READING = CSV_WRITING | {"nullValue": "\0"}

# Write options per CSV format. CSV is several times larger than Parquet; the fastest gzip level closes most of the gap.
CSV_FORMATS = {
    "csv": {},
    "csv.gz": {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
}

# Maximum fields per CSV file, since a single task reads the whole file. About 100 MB if all fields are long numbers.
CSV_FILE_FIELDS = 5_000_000

# Upserts are merged into one once this many accumulate, to keep reads cheap.
UPSERTS_PER_MERGE = 16

# The base is rewritten only once the upserts reach this fraction of its size.
REWRITE_SHARE = 0.25

# Series keys are hashed into this many buckets, so the earliest changed date per bucket can always be broadcast.
SERIES_BUCKETS = 2**20

# Pruning retains this many recent versions for readers that may still be using them.
RETAINED_VERSIONS = 8

DATA_FOLDER = re.compile(r"v\d{8}-[0-9a-f]{12}")

KeyFilter = Callable[[DataFrame], DataFrame]


def _identity_filter(rows: DataFrame) -> DataFrame:
    return rows


def _anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``keys``.

    For keys made up of a series and a date, rows before the earliest key date in their series' bucket are not shuffled.
    """
    date_col = next((name for name, dtype in keys.dtypes if dtype == "date"), None)
    series_cols = [name for name in keys.columns if name != date_col]
    if not (date_col and series_cols):
        return rows.join(keys, keys.columns, "left_anti")
    bucket = pmod(F.hash(*series_cols), lit(SERIES_BUCKETS))
    min_dates_df = keys.groupBy(bucket.alias("_bucket")).agg(
        F.min(date_col).alias("_start")
    )
    joined_df = rows.withColumn("_bucket", bucket).join(
        broadcast(min_dates_df), "_bucket", "left"
    )
    is_candidate = coalesce(col(date_col) >= col("_start"), lit(False))
    unmatched_df = (
        joined_df.filter(is_candidate)
        .drop(*min_dates_df.columns)
        .join(keys, keys.columns, "left_anti")
    )
    return (
        joined_df.filter(~is_candidate)
        .drop(*min_dates_df.columns)
        .unionByName(unmatched_df)
    )


def _manifest_name(version: int) -> str:
    return f"_versions/{version:08d}.json"


@dataclass(frozen=True)
class _Manifest:
    schema: dict
    file_format: str
    base: str
    keys: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A versioned, single-writer table stored in a folder.

    Each write goes to a new subfolder and is then committed with a small numbered manifest, so an interrupted job
    leaves the previous version intact. An upsert writes only the changed rows, which are merged with the base on read.
    Old versions remain until their writer prunes them; ``unused_folders`` lists those left over from earlier runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._files = HadoopFolder(spark, folder)
        self._known_version = 0
        self._written: set[str] = set()

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none. Probes for manifests instead of listing them."""

        def is_missing(version: int) -> bool:
            return not self._files.holds(_manifest_name(version))

        known, step = self._known_version, 1
        while not is_missing(known + step):
            known, step = known + step, 2 * step
        self._known_version = known + bisect_left(
            range(known + 1, known + step), True, key=is_missing
        )
        return self._known_version

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> dict:
        """Return the metadata that the writer stored with the latest version."""
        return self._manifest().notes

    def data_folders(self) -> list[str]:
        """Return the latest version's data folders. After ``replace`` there is only one, which any tool can read."""
        manifest = self._manifest()
        return [f"{self.folder}/{name}" for name in (manifest.base, *manifest.upserts)]

    def read(
        self, version: int | None = None, only: KeyFilter = _identity_filter
    ) -> DataFrame:
        """Read the given version (the latest by default) with the schema it was written with.

        ``only`` filters rows by key before the upserts are merged with the base, so excluded rows are never shuffled.
        """
        manifest = self._manifest(version)
        if not manifest.upserts:
            return only(self._base(manifest))
        upserted_df, unchanged_df = self._layers(manifest, only)
        return upserted_df.unionByName(unchanged_df)

    def read_with_earlier(
        self, version: int, keys: Sequence[str], value: str, alias: str
    ) -> DataFrame:
        """Read the latest rows, adding each unique key's ``value`` from an earlier version as ``alias`` (null if new).

        Rows that both versions read from the same base are unchanged, so only the remaining rows are joined.
        """
        manifest = self._manifest()
        if version == 0:
            return self.read().withColumn(alias, when(lit(False), column(value)))
        earlier_df = self.read(version).select(*keys, column(value).alias(alias))
        if self._manifest(version).base != manifest.base:
            return self.read().join(earlier_df, list(keys), "left")
        if not manifest.upserts:
            return self._base(manifest).withColumn(alias, column(value))
        upserted_df, unchanged_df = self._layers(manifest)
        return unchanged_df.withColumn(alias, column(value)).unionByName(
            upserted_df.join(earlier_df, list(keys), "left")
        )

    def replace(
        self,
        rows: DataFrame,
        notes: dict | None = None,
        file_format: str = "parquet",
        unless_empty: bool = False,
    ) -> bool:
        """Overwrite the table with ``rows`` and return whether a new version was committed."""
        version = self.version() + 1
        base = self._write(rows, version, file_format)
        if unless_empty and self._load([base], rows.schema, file_format).isEmpty():
            self._files.discard(base)
            return False
        self._publish(
            version,
            _Manifest(rows.schema.jsonValue(), file_format, base, notes=notes or {}),
        )
        return True

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        withdraw: Column | None = None,
        notes: dict | None = None,
    ) -> None:
        """Upsert ``rows`` by their unique, non-null keys, deleting the keys for which ``withdraw`` is true.

        Once the table exists, columns that are not in its schema are dropped.
        """
        withdraw = lit(False) if withdraw is None else coalesce(withdraw, lit(False))
        version = self.version() + 1
        if version == 1:
            self.replace(rows.filter(~withdraw), notes)
            return

        previous = self._manifest(version - 1)
        columns = map(column, StructType.fromJson(previous.schema).names)
        changes_df = rows.select(
            *columns,
            withdraw.alias("_withdrawn"),
            lit(version).cast("long").alias("_version"),
        )
        upserts = [*previous.upserts, self._write(changes_df, version, "parquet")]
        notes = previous.notes | (notes or {})
        manifest = replace(previous, keys=list(keys), upserts=upserts, notes=notes)
        self._publish(version, manifest)
        if len(upserts) >= UPSERTS_PER_MERGE:
            self._merge_upserts(manifest, version + 1)

    def compact(self) -> None:
        """Compact all upserts into a new base. If a key is a date, range-partition by it so scans can skip files."""
        manifest, rows = self._manifest(), self.read()
        if date_keys := [key for key in manifest.keys if (key, "date") in rows.dtypes]:
            sort_keys = list(dict.fromkeys([*date_keys, *manifest.keys]))
            rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        self.replace(rows, manifest.notes, manifest.file_format)

    def unused_folders(self, versions: int = RETAINED_VERSIONS) -> list[str]:
        """List data folders not referenced by the latest ``versions``. They can be deleted while no job is writing."""
        unused = (
            set(self._files.subfolders()) - self._in_use(versions)
            if self.exists()
            else ()
        )
        return [
            f"{self.folder}/{name}"
            for name in sorted(unused)
            if DATA_FOLDER.fullmatch(name)
        ]

    def prune(self, versions: int = RETAINED_VERSIONS) -> None:
        """Delete the ``unused_folders`` that were written by this instance."""
        if len(self._written) > versions:
            for name in self._written - self._in_use(versions):
                self._files.discard(name)
                self._written.remove(name)

    def _in_use(self, versions: int) -> set[str]:
        if versions < 1:
            raise ValueError("At least the latest version must be retained")
        manifests = map(self._manifest, range(self.version(), 0, -1)[:versions])
        return {
            name
            for manifest in manifests
            for name in (manifest.base, *manifest.upserts)
        }

    def _merge_upserts(self, manifest: _Manifest, version: int) -> None:
        if sum(
            map(self._files.size_of, manifest.upserts)
        ) >= REWRITE_SHARE * self._files.size_of(manifest.base):
            self.compact()
        else:
            merged_folder = self._write(self._upserted(manifest), version, "parquet")
            self._publish(version, replace(manifest, upserts=[merged_folder]))

    def _base(self, manifest: _Manifest) -> DataFrame:
        return self._load(
            [manifest.base], StructType.fromJson(manifest.schema), manifest.file_format
        )

    def _layers(
        self, manifest: _Manifest, only: KeyFilter = _identity_filter
    ) -> tuple[DataFrame, DataFrame]:
        """Return the upserted rows, excluding tombstones, and the unchanged base rows."""
        base_df = only(self._base(manifest))
        upserted_df = self._upserted(manifest, only)
        keys = upserted_df.select(*manifest.keys)
        unchanged_df = (
            _anti_join_keys(base_df, keys)
            if only is _identity_filter
            else base_df.join(keys, manifest.keys, "left_anti")
        )
        columns = list(map(column, base_df.columns))
        return upserted_df.filter(~col("_withdrawn")).select(
            columns
        ), unchanged_df.select(columns)

    def _upserted(
        self, manifest: _Manifest, only: KeyFilter = _identity_filter
    ) -> DataFrame:
        """Return the latest upsert for each key, including tombstones."""
        schema = (
            StructType.fromJson(manifest.schema)
            .add("_withdrawn", "boolean")
            .add("_version", "long")
        )
        rows = only(self._load(manifest.upserts, schema, "parquet"))
        return (
            newest(rows, manifest.keys, ["_version"])
            if len(manifest.upserts) > 1
            else rows
        )

    def _load(
        self, subfolders: Sequence[str], schema: StructType, file_format: str
    ) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in subfolders]
        if file_format not in CSV_FORMATS:
            return self.spark.read.load(paths, file_format, schema)
        # multiLine supports embedded newlines but makes files unsplittable, which is safe since their size is bounded.
        return self.spark.read.load(
            paths, "csv", schema, multiLine=True, lineSep="\n", **CSV_READING
        )

    def _write(self, rows: DataFrame, version: int, file_format: str) -> str:
        name = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        if file_format in CSV_FORMATS:
            options = CSV_WRITING | CSV_FORMATS[file_format]
            max_records = max(1, CSV_FILE_FIELDS // len(rows.columns))
            rows.write.save(
                f"{self.folder}/{name}", "csv", maxRecordsPerFile=max_records, **options
            )
        else:
            rows.write.save(f"{self.folder}/{name}", file_format)
        self._written.add(name)
        return name

    def _publish(self, version: int, manifest: _Manifest) -> None:
        self._files.publish_text(_manifest_name(version), json.dumps(asdict(manifest)))

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version() if version is None else version
        if version < 1:
            raise FileNotFoundError(f"No table has been published in {self.folder}")
        return _Manifest(**json.loads(self._files.read_text(_manifest_name(version))))
