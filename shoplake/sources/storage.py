"""Versioned Parquet tables with atomic publication.

A table lives under ``<root>/<env>/<layer>/<table>``. Every write puts its rows
in a fresh data folder and only then publishes a small version entry in
``_versions/``; readers take the newest published version. So:

- a reader never sees a partly written table: an interrupted write leaves an
  unpublished folder that no version names;
- an upsert may read the current version while it writes the next one;
- an append publishes the old folders plus the new one, without rewriting rows;
- an upsert does the same, and readers take each key from the newest folder.

Row counts and load-time high-water marks (epoch microseconds) are gathered while the rows are
written (``DataFrame.observe``) and kept in the version entry, so the next
incremental run reads its mark without scanning the table. One writer per table
is assumed. File-system calls go through the Hadoop API so that the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

from collections.abc import Callable
import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from shoplake.operators.incremental import schema_sync, upsert

VERSIONS = "_versions"
PERIOD = "_period"
#: Keys are hexadecimal text, which entropy coding halves and Spark's default, Snappy, leaves as it is.
COMPRESSION = "zstd"
#: Upserted parts are folded into one when they hold more than this share of the first part's rows, or number more than FOLD_PARTS.
FOLD_SHARE = 0.25
FOLD_PARTS = 8
#: Replaced keys that are sent to every executor; about 100 MB there.
REPLACED_KEYS = 1_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work root for one run's tables."""
    return f"{work_root(spark)}/shoplake/{label}-{uuid.uuid4().hex[:12]}"


class _Fs:
    """The few Hadoop FileSystem calls the store needs."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(p))]

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def publish_text(self, p: str, text: str) -> None:
        """Write ``text`` to a hidden temporary name, then rename it into place."""
        parent = p.rsplit("/", 1)[0]
        tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
        out = self._fs.create(self.path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(self.path(tmp), self.path(p)):
            raise RuntimeError(f"could not publish {p}")


def _iso(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    return str(value)


def _part_rows(part: dict) -> int:
    return sum(part["periods"].values()) if "periods" in part else part["rows"]


def _part_marks(part: dict) -> list[int]:
    if "periods" in part:
        return [m for m in part["period_marks"].values() if m is not None]
    return [] if part.get("max_load") is None else [part["max_load"]]


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


class TableStore:
    """Tables of one environment: ``<root>/<env>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str, env: str = "dev"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.env = env
        self._fs = _Fs(spark, self.root)

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{self.env}/{layer}/{table}"

    # -- reading -----------------------------------------------------------
    def version(self, layer: str, table: str, number: int | None = None) -> dict | None:
        """A published version entry (the newest by default), or None if there is none."""
        loc = self.location(layer, table)
        if number is not None:
            path = f"{loc}/{VERSIONS}/{number:010d}.json"
            return json.loads(self._fs.read_text(path)) if self._fs.exists(path) else None
        names = sorted(n for n in self._fs.list_names(f"{loc}/{VERSIONS}") if n.endswith(".json"))
        if not names:
            return None
        return json.loads(self._fs.read_text(f"{loc}/{VERSIONS}/{names[-1]}"))

    def exists(self, layer: str, table: str) -> bool:
        return self.version(layer, table) is not None

    def read(self, layer: str, table: str, number: int | None = None) -> DataFrame | None:
        """A published version (the newest by default), or None if there is none."""
        entry = self.version(layer, table, number)
        if entry is None:
            return None
        if entry.get("keys"):
            return self._read_upserted(layer, table, entry, entry["parts"])
        return self._read_paths(entry, self._paths(layer, table, entry))

    def _read_upserted(self, layer: str, table: str, entry: dict, parts: list[dict]) -> DataFrame:
        """Rows of ``parts``, oldest first, without those whose key a later part holds again."""
        keys, loc = entry["keys"], self.location(layer, table)
        frames = [self._read_paths(entry, [f"{loc}/{part['path']}"]) for part in parts]
        if not frames:
            return self._read_paths(entry, [])
        rows, newer = frames[-1], frames[-1].select(*keys)
        for frame in reversed(frames[:-1]):
            rows = rows.unionByName(frame.join(newer, keys, "left_anti").select(*frame.columns))
            newer = newer.unionByName(frame.select(*keys))
        return rows

    def _paths(self, layer: str, table: str, entry: dict, periods: set[str] | None = None) -> list[str]:
        loc = self.location(layer, table)
        paths = []
        for part in entry["parts"]:
            if "periods" not in part:
                paths.append(f"{loc}/{part['path']}")
                continue
            paths += [f"{loc}/{part['path']}/{PERIOD}={d}" for d, n in part["periods"].items()
                      if n > 0 and (periods is None or d in periods)]
        return paths

    def _read_paths(self, entry: dict, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(entry["schema"]))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_since(self, layer: str, table: str, mark: int | None, load_col: str = "date_load") -> DataFrame | None:
        """Rows loaded strictly after ``mark`` (epoch microseconds); every row when ``mark`` is None.

        Parts and folders whose recorded greatest load time is not above the
        mark are skipped without being opened.
        """
        entry = self.version(layer, table)
        if entry is None:
            return None
        if mark is None:
            return self.read(layer, table)
        newer = F.col(load_col) > F.timestamp_micros(F.lit(mark))
        if entry.get("keys"):
            parts = [p for p in entry["parts"] if p["max_load"] is not None and p["max_load"] > mark]
            return self._read_upserted(layer, table, entry, parts).where(newer)
        loc = self.location(layer, table)
        paths = []
        for part in entry["parts"]:
            if "periods" in part:
                paths += [f"{loc}/{part['path']}/{PERIOD}={d}" for d, m in part["period_marks"].items()
                          if m is not None and m > mark and part["periods"].get(d, 0) > 0]
            elif part.get("max_load") is not None and part["max_load"] > mark:
                paths.append(f"{loc}/{part['path']}")
        return self._read_paths(entry, paths).where(newer)

    def rows(self, layer: str, table: str) -> int | None:
        """Rows of the newest version: from its entry, or counted by key while upserted parts are not folded in."""
        entry = self.version(layer, table)
        if entry is None:
            return None
        if entry.get("keys") and len(entry["parts"]) > 1:
            return self.read(layer, table).count()
        return sum(_part_rows(p) for p in entry["parts"])

    def high_water_mark(self, layer: str, table: str) -> int | None:
        """Greatest load time stored in the table, in epoch microseconds; None when missing or empty."""
        entry = self.version(layer, table)
        if entry is None:
            return None
        marks = [m for p in entry["parts"] for m in _part_marks(p)]
        return max(marks) if marks else None

    # -- writing -----------------------------------------------------------
    def _write_part(self, layer: str, table: str, df: DataFrame, load_col: str | None) -> dict:
        loc = self.location(layer, table)
        folder = f"data-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"write_{uuid.uuid4().hex}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if load_col and load_col in df.columns:
            metrics.append(F.max(F.unix_micros(F.col(load_col))).alias("max_load"))
        df.observe(obs, *metrics).write.mode("errorifexists").option("compression", COMPRESSION).parquet(f"{loc}/{folder}")
        got = obs.get
        max_load = got.get("max_load")
        return {"path": folder, "rows": int(got.get("rows", 0) or 0), "max_load": None if max_load is None else int(max_load)}

    def _publish(self, layer: str, table: str, parts: list[dict], schema: StructType, meta: dict | None,
                 before_publish: Callable[[str], None] | None, keys: list[str] | None = None) -> dict:
        previous = self.version(layer, table)
        number = 1 if previous is None else previous["version"] + 1
        entry = {
            "version": number,
            "written_at": _iso(dt.datetime.now(dt.timezone.utc)),
            "schema": schema.json(),
            "parts": parts,
            "meta": meta or {},
            "keys": keys or [],
        }
        if before_publish is not None:
            before_publish(table)
        self._fs.publish_text(f"{self.location(layer, table)}/{VERSIONS}/{number:010d}.json", json.dumps(entry))
        return entry

    def overwrite(self, layer: str, table: str, df: DataFrame, meta: dict | None = None, load_col: str | None = "date_load",
                  before_publish: Callable[[str], None] | None = None) -> dict:
        """Replace the table's content with ``df`` as a new version."""
        part = self._write_part(layer, table, df, load_col)
        return self._publish(layer, table, [part], df.schema, meta, before_publish)

    def append(self, layer: str, table: str, df: DataFrame, meta: dict | None = None, load_col: str | None = "date_load",
               before_publish: Callable[[str], None] | None = None, skip_empty: bool = False) -> dict | None:
        """Add ``df``'s rows as a new part; stored rows are not rewritten.

        With ``skip_empty`` a batch without rows publishes no new version.
        """
        previous = self.version(layer, table)
        if previous is not None and _shape(StructType.fromJson(json.loads(previous["schema"]))) != _shape(df.schema):
            raise ValueError(f"appending to {table} needs its stored columns and types")
        part = self._write_part(layer, table, df, load_col)
        if skip_empty and part["rows"] == 0:
            return previous
        parts = ([] if previous is None else previous["parts"]) + [part]
        return self._publish(layer, table, parts, df.schema, meta, before_publish)

    # -- keyed upserts ---------------------------------------------------------
    def upsert(self, layer: str, table: str, batch: DataFrame, keys: list[str], sync_schema: bool = True,
               load_col: str | None = "date_load", before_publish: Callable[[str], None] | None = None) -> dict:
        """Replace the stored rows of the batch's keys and add the rest, at the cost of the batch.

        The batch is written as a further part; no stored file is opened. Readers
        take each key from the newest part that holds it. Once the added parts
        outgrow ``FOLD_SHARE`` of the first one, or number ``FOLD_PARTS``, they are
        folded into one part, so over many batches each row is rewritten a few times
        only. A batch whose columns differ from the stored ones rewrites the table:
        with ``sync_schema`` it adopts the batch's columns, otherwise it keeps its own.
        """
        previous = self.version(layer, table)
        if previous is not None and not sync_schema:
            batch = schema_sync(batch, StructType.fromJson(json.loads(previous["schema"])))
        if previous is not None and _shape(StructType.fromJson(json.loads(previous["schema"]))) != _shape(batch.schema):
            part = self._write_part(layer, table, upsert(self.read(layer, table), batch, keys), load_col)
            return self._publish(layer, table, [part], batch.schema, None, before_publish, keys)
        if previous is not None and not previous.get("keys") and len(previous["parts"]) != 1:
            raise ValueError(f"{table} was not stored by upserts or in one piece")
        part = self._write_part(layer, table, batch, load_col)
        parts = ([] if previous is None else previous["parts"]) + [part]
        entry = self._publish(layer, table, parts, batch.schema, None, before_publish, keys)
        added = sum(p["rows"] for p in parts[1:])
        return self.fold(layer, table, load_col) if len(parts) > FOLD_PARTS or added > FOLD_SHARE * parts[0]["rows"] else entry

    def fold(self, layer: str, table: str, load_col: str | None = "date_load") -> dict:
        """Rewrite an upserted table as one part; its rows stay the same."""
        entry = self.version(layer, table)
        if len(entry["parts"]) < 2:
            return entry
        keys, loc = entry["keys"], self.location(layer, table)
        *older, newest = [self._read_paths(entry, [f"{loc}/{part['path']}"]) for part in entry["parts"]]
        rows, newer, found = newest, newest.select(*keys), []
        for frame in reversed(older):
            # Where few stored keys are replaced, they are sent to the stored rows, which then need no shuffle.
            replaced = frame.select(*keys).join(newer, keys, "left_semi").persist()
            found.append(replaced)
            gone = F.broadcast(replaced) if replaced.count() <= REPLACED_KEYS else newer
            rows = rows.unionByName(frame.join(gone, keys, "left_anti").select(*frame.columns))
            newer = newer.unionByName(frame.select(*keys))
        part = self._write_part(layer, table, rows, load_col)
        for replaced in found:
            replaced.unpersist()
        return self._publish(layer, table, [part], StructType.fromJson(json.loads(entry["schema"])), entry["meta"], None, entry["keys"])

    # -- type-2 histories --------------------------------------------------------
    def extend_history(self, layer: str, table: str, extend: Callable[[DataFrame | None], DataFrame], load_col: str | None,
                       meta: dict | None = None, before_publish: Callable[[str], None] | None = None) -> dict:
        """Apply new source states to a history whose open and closed versions are stored apart.

        ``extend`` gets the open versions (None on a first run) and returns them, closed
        or not, with the new ones. The open versions are rewritten; closed ones are only
        ever added, and the files of earlier ones are neither read nor changed.
        """
        previous, opened, kept = self.version(layer, table), None, []
        if previous is not None:
            opened = self._read_paths(previous, self._paths(layer, table, previous, {"open"}))
            for part in previous["parts"]:
                if part["periods"].get("closed"):
                    kept.append({**part, "periods": {"closed": part["periods"]["closed"]}, "period_marks": {"closed": part["period_marks"]["closed"]}})
        state = lambda: F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        return self._write_periods(layer, table, extend(opened), kept, load_col, meta, before_publish, state)

    # -- counts kept by change -----------------------------------------------------
    def add_counts(self, layer: str, table: str, changes: DataFrame, count: str, meta: dict | None = None) -> dict:
        """Add ``changes`` to a table of counts: rows whose other columns agree belong together, and their ``count`` adds up.

        The changes become a further part. It takes in the parts before it as long as
        those are not much larger, so there are few parts and each row is rewritten a
        few times only, however many batches come.
        """
        def summed(rows: DataFrame) -> DataFrame:
            columns = [c for c in changes.columns if c != count]
            return rows.groupBy(*columns).agg(F.sum(count).alias(count)).where(F.col(count) != 0).select(*changes.columns)

        previous = self.version(layer, table)
        parts = [] if previous is None else previous["parts"]
        part = self._write_part(layer, table, summed(changes), None)
        first, rows = len(parts), part["rows"]
        while first and parts[first - 1]["rows"] <= 2 * rows:
            first -= 1
            rows += parts[first]["rows"]
        if first < len(parts):
            paths = [f"{self.location(layer, table)}/{p['path']}" for p in [*parts[first:], part]]
            part = self._write_part(layer, table, summed(self.spark.read.schema(changes.schema).parquet(*paths)), None)
        return self._publish(layer, table, [*parts[:first], part], changes.schema, meta, None)

    # -- parts in folders ------------------------------------------------------------
    def _write_periods(self, layer: str, table: str, df: DataFrame, kept: list[dict], load_col: str | None,
                       meta: dict | None, before_publish: Callable[[str], None] | None,
                       layout: Callable[[], Column]) -> dict:
        loc = self.location(layer, table)
        folder = f"data-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        laid_out = df.withColumn(PERIOD, layout()).hint("rebalance", PERIOD)
        laid_out.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(PERIOD).parquet(f"{loc}/{folder}")
        if load_col:
            fields = [StructField(load_col, TimestampType()), StructField(PERIOD, StringType())]
            mark = F.max(F.unix_micros(F.col(load_col)))
        else:
            fields, mark = [StructField(PERIOD, StringType())], F.lit(None).cast("long")
        written = self.spark.read.schema(StructType(fields)).parquet(f"{loc}/{folder}").groupBy(PERIOD).agg(
            F.count(F.lit(1)).alias("rows"), mark.alias("mark")).collect()
        part = {"path": folder, "periods": {str(r[PERIOD]): int(r["rows"]) for r in written},
                "period_marks": {str(r[PERIOD]): r["mark"] for r in written}}
        parts = kept + ([part] if part["periods"] else [])
        if not parts:
            parts = [{"path": folder, "periods": {}, "period_marks": {}}]
        return self._publish(layer, table, parts, df.schema, meta, before_publish)
