"""Versioned dataset snapshots with a manifest written last.

A snapshot store is a folder holding

* ``data/<version>-<run id>/<table>`` - Parquet tables written by one run;
* ``_manifest/version=<n>/`` - one small JSON manifest per published version
  with a row per table: its path, the folders of rows added since, row count,
  next-id counter and the number of tables the manifest must hold.

Publishing writes the changed tables into a fresh folder, then the manifest;
unchanged tables keep pointing at their earlier files, so nothing is copied, and a
table that only gains rows keeps its files beside those of the new rows. A job that changes
few rows many times can first set these apart and then write only them. A store can
keep a table in parts (see :data:`PART_COLUMNS`); a change to some of its rows then
writes only the parts that hold them.
A version counts only once its manifest is complete, so a run stopped before
that leaves the previous version current and a rerun writes a new folder of
its own: nothing is ever overwritten or removed. Several tables changed by
one operation therefore appear together or not at all.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.schema import SPECS, Dataset, reference_levels

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("added", T.ArrayType(T.StringType())),
    T.StructField("row_count", T.LongType()),
    T.StructField("next_id", T.LongType()),
    T.StructField("table_count", T.IntegerType()),
])


# Tables that can be kept in parts, with the column whose hash tells a row's part. Updates
# leave this column as it is, so a row never changes its part.
PART_COLUMNS = {"fixture": "league_id"}

# Folder of a part: its name, such as 3-of-64.
PART_FOLDER = re.compile(r"/_part=(\d+-of-(\d+))$")


@dataclass(frozen=True)
class TableEntry:
    table: str
    path: str
    row_count: int | None
    next_id: int | None
    added: tuple[str, ...] = ()

    @property
    def folders(self) -> tuple[str, ...]:
        """All folders that hold the table's rows."""
        return (self.path, *self.added)

    @property
    def part_count(self) -> int | None:
        """In how many parts the table is kept, or ``None`` if it is not."""
        found = PART_FOLDER.search(self.path)
        return int(found[2]) if found else None

    def part_folders(self, parts: Collection[str], inside: bool = True) -> tuple[str, ...]:
        """Folders of the named parts, or of all others."""
        return tuple(f for f in self.folders if (PART_FOLDER.search(f)[1] in parts) == inside)


@dataclass(frozen=True)
class Manifest:
    version: int
    entries: Mapping[str, TableEntry]

    def paths(self) -> dict[str, str]:
        """Each table's first folder."""
        return {t: e.path for t, e in self.entries.items()}


class SnapshotStore:
    """Publish and restore versions of a dataset under ``root``.

    ``new=True`` declares a store folder that this run has just named and that
    holds nothing yet, so the first publish need not look for earlier versions.
    ``parts`` names tables of :data:`PART_COLUMNS` to be kept in that many parts whenever
    they are written whole.
    """

    def __init__(self, spark: SparkSession, root: str, new: bool = False,
                 parts: Mapping[str, int] | None = None):
        self.spark = spark
        self.parts = dict(parts or {})
        self.root = root.rstrip("/")
        self._empty = new

    @property
    def manifest_root(self) -> str:
        """Folder of the manifests, one subfolder per version."""
        return f"{self.root}/_manifest"

    def latest(self, at_most: int | None = None) -> Manifest | None:
        """The newest complete manifest, or ``None`` for an empty store.

        With ``at_most``, versions after that one are passed over.
        """
        if self._empty:
            return None
        try:
            rows = self.spark.read.schema(
                T.StructType(MANIFEST_SCHEMA.fields
                             + [T.StructField("version", T.IntegerType())])
            ).json(self.manifest_root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if at_most is not None:
            rows = rows.where(F.col("version") <= at_most)
        complete = (rows.groupBy("version")
                    .agg(F.count(F.lit(1)).alias("n"), F.max("table_count").alias("want"))
                    .where(F.col("n") == F.col("want"))
                    .agg(F.max("version").alias("version")))
        found = complete.collect()
        if not found or found[0]["version"] is None:
            return None
        version = found[0]["version"]
        # A manifest holds one row per table: a fixed, small number of rows.
        entries = {r["table"]: TableEntry(r["table"], r["path"], r["row_count"], r["next_id"],
                                           tuple(r["added"] or ()))
                   for r in rows.where(F.col("version") == version).collect()}
        return Manifest(version, entries)

    def restore(self, manifest: Manifest | None = None, without: Collection[str] = ()) -> Dataset:
        """The tables of a manifest (the latest by default) as lazy DataFrames.

        Entries whose name begins with ``_`` are records of jobs, not tables. Rows in the
        folders ``without`` are left out.
        """
        manifest = manifest or self.latest()
        if manifest is None:
            raise FileNotFoundError(f"no complete snapshot under {self.root}")
        return Dataset({t: self.read_folders(e, [f for f in e.folders if f not in without])
                        for t, e in manifest.entries.items() if not t.startswith("_")})

    def read_folders(self, entry: TableEntry, folders: Collection[str]) -> DataFrame:
        """The rows in some of a table's folders; none if no folder is named."""
        return self.spark.read.parquet(*folders) if folders else self.spark.read.parquet(entry.path).where("false")

    def parts_of(self, table: str, rows: DataFrame) -> list[str] | None:
        """Parts of the latest version's table that such rows belong to, or ``None`` if it has no parts."""
        manifest = self.latest()
        total = manifest.entries[table].part_count if manifest and table in manifest.entries else None
        if total is None:
            return None
        # At most as many rows as the table has parts.
        return [r["part"] for r in rows.select(_part(table, total).alias("part")).distinct().collect()]

    def read_parts(self, table: str, parts: Collection[str]) -> DataFrame:
        """The rows of some parts of the latest version's table; other files are not read."""
        entry = self.latest().entries[table]
        return self.read_folders(entry, entry.part_folders(parts))

    def publish(self, changed: Mapping[str, DataFrame],
                unchanged_paths: Mapping[str, str] | None = None,
                counters: Mapping[str, int] | None = None, describe: bool = True,
                added: Mapping[str, DataFrame] | None = None,
                updated_parts: Mapping[str, Collection[str]] | None = None,
                kept: Mapping[str, str] | None = None) -> Manifest:
        """Write ``changed`` tables, then a manifest naming them and the unchanged ones.

        Tables of the previous version that are neither changed nor named in
        ``unchanged_paths`` are carried over. Row counts and highest ids of
        written tables are observed while they are written; tables named in
        ``unchanged_paths`` are described together in one job, or not read at all
        with ``describe=False``. ``added`` are new rows of tables that are otherwise
        unchanged; only these rows are written. For tables in ``updated_parts``, ``changed``
        has all rows of these parts, updated, and the other parts keep their files. ``kept`` names a
        folder of rows that a table has besides those in ``changed``; its files stay as they are. No table is
        begun before all tables that it refers to are written. ``counters``
        raise next-id values (for example after inserts that were later
        deleted); a counter never goes down from one version to the next.
        """
        previous = self.latest()
        version = (previous.version + 1) if previous else 1
        folder = f"{self.root}/data/v{version:06d}-{uuid.uuid4().hex}"
        entries: dict[str, TableEntry] = dict(previous.entries) if previous else {}
        fresh = {t: p for t, p in (unchanged_paths or {}).items() if t not in changed}
        known = self._describe_paths(fresh) if describe else {t: (None, None) for t in fresh}
        for table, (rows, hi) in known.items():
            entries[table] = self._entry(table, fresh[table], rows, hi, previous)
        rows_of = {**changed, **(added or {})}
        within = updated_parts or {}
        beside = self._describe_paths(kept or {})

        def write(table: str, df: DataFrame) -> tuple[str, tuple[str, ...], dict]:
            path = f"{folder}/{table}"
            id_col = _id_column(table)
            observed = Observation()
            metrics = [F.count(F.lit(1)).alias("rows")]
            metrics.append((F.max(id_col) if id_col else F.lit(None)).cast("bigint").alias("hi"))
            keeps = table not in changed or table in within
            total = entries[table].part_count if keeps else self.parts.get(table)
            if total is None:
                df.observe(observed, *metrics).write.mode("errorifexists").parquet(path)
                return table, (path,), observed.get
            # Rebalancing splits the part of a league with very many fixtures over several tasks.
            (df.withColumn("_part", _part(table, total)).hint("rebalance", "_part")
             .observe(observed, *metrics, F.collect_set("_part").alias("parts")).write.mode("errorifexists").partitionBy("_part").parquet(path))
            got = observed.get
            parts = sorted(got["parts"])
            if not parts and not keeps:  # an empty table still needs a file with its columns
                parts = [f"0-of-{total}"]
                df.where("false").write.parquet(f"{path}/_part={parts[0]}")
            return table, tuple(f"{path}/_part={part}" for part in parts), got

        # Tables of a level are written as concurrent jobs, so small tables fill the
        # task slots that a large one leaves free.
        with ThreadPoolExecutor(max_workers=max(1, min(len(rows_of), 8))) as pool:
            for level in reference_levels(rows_of):
                for table, folders, got in pool.map(lambda t: write(t, rows_of[t]), level):
                    if table in within:
                        base = entries[table]
                        folders = (*base.part_folders(within[table], inside=False), *folders)
                        entries[table] = replace(base, path=folders[0], added=folders[1:])
                        continue
                    if table not in changed:
                        base = entries[table]
                        total = None if base.row_count is None else base.row_count + got["rows"]
                        entry = self._entry(table, base.path, total, got["hi"], previous)
                        ids = [n for n in (base.next_id, entry.next_id) if n is not None]
                        entries[table] = replace(entry, next_id=max(ids, default=None), added=(*base.added, *folders))
                        continue
                    rows, hi = beside.get(table, (0, None))
                    folders = (kept[table], *folders) if table in beside else folders
                    ids = [n for n in (hi, got["hi"]) if n is not None]
                    entry = self._entry(table, folders[0], rows + got["rows"], max(ids, default=None), previous)
                    entries[table] = replace(entry, added=folders[1:])
        for table, value in (counters or {}).items():
            e = entries[table]
            entries[table] = replace(e, next_id=max(v for v in (e.next_id, value) if v is not None))
        rows = [(e.table, e.path, list(e.added), e.row_count, e.next_id, len(entries))
                for e in entries.values()]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.manifest_root}/version={version}"))
        self._empty = False
        return Manifest(version, entries)

    def _describe_paths(self, paths: Mapping[str, str]) -> dict[str, tuple[int, int | None]]:
        """Row count and highest id of each table, all tables in one job."""
        if not paths:
            return {}
        parts = []
        for table, path in paths.items():
            id_col = _id_column(table)
            hi = F.max(id_col) if id_col else F.lit(None)
            parts.append(self.spark.read.parquet(path)
                         .agg(F.count(F.lit(1)).alias("rows"), hi.cast("bigint").alias("hi"))
                         .select(F.lit(table).alias("table"), "rows", "hi"))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        # One row per table: a fixed, small result.
        return {r["table"]: (r["rows"], r["hi"]) for r in union.collect()}

    @staticmethod
    def _entry(table: str, path: str, rows: int | None, hi: int | None,
               previous: Manifest | None) -> TableEntry:
        next_id = None if hi is None else hi + 1
        earlier = previous.entries[table].next_id if previous and table in previous.entries \
            else None
        if next_id is None:
            next_id = earlier
        elif earlier is not None:
            next_id = max(next_id, earlier)
        return TableEntry(table, path, rows, next_id)


def _part(table: str, total: int) -> Column:
    """Name of the part that a row belongs to."""
    number = F.pmod(F.xxhash64(PART_COLUMNS[table]), F.lit(total))
    return F.concat(number.cast("string"), F.lit(f"-of-{total}"))


def _id_column(table: str) -> str | None:
    """The single-column integer id that new rows are numbered in, if any."""
    spec = SPECS.get(table)
    if spec is None or table == "playing_position":
        return None
    return spec.id_column


def snapshot_summary(spark: SparkSession, manifest: Manifest, restored: Dataset) -> DataFrame:
    """``table, row_count, next_id`` with row counts taken from the restored tables."""
    parts = [restored[t].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table"), "row_count",
                     F.lit(manifest.entries[t].next_id).cast("bigint").alias("next_id"))
             for t in manifest.entries]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
