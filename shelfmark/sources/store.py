"""A folder of versioned Parquet tables whose writes of one load become visible together.

Parquet has no multi-table transactions, and a path cannot safely be overwritten while it is being
read. Each load therefore writes every changed table to a new folder ``<root>/<table>/<run>/``
and then records the run in the commit log ``<root>/_commits/<run>/`` (a one-row JSON dataset,
itself written atomically by Spark's committer). Readers only see committed runs:

* snapshot tables (catalogue, dead letters): the newest committed run that wrote the table in
  full, plus rows later runs appended to it;
* append tables (audit log): every committed run's rows, after the base table.

A load that fails before its commit leaves an orphan folder that no reader sees; running it again
writes a new run and gives the same tables. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.schemas import AUDIT_LOG, CATALOGUE, DEAD_LETTERS

SNAPSHOT_TABLES = {"book_catalogue": CATALOGUE, "load_errors": DEAD_LETTERS}
APPEND_TABLES = {"load_audit": AUDIT_LOG}

_COMMIT_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("tables", T.StringType()),
    T.StructField("meta", T.StringType()),
])


class TableStore:
    """Versioned catalogue, dead-letter and audit tables under ``root``.

    ``base`` holds the tables as they stood before the first run (for example the current
    production snapshot); they are read only.
    """

    def __init__(self, spark: SparkSession, root: str, base: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._commits: list[dict] | None = None

    # -- commit log -------------------------------------------------------------------------------

    def commits(self) -> list[dict]:
        """Committed runs in commit order (the log holds one small row per run). The list is
        read once per store object and kept up to date by ``commit``; one writer per store."""
        if self._commits is None:
            self._commits = self._read_commits()
        return list(self._commits)

    def _read_commits(self) -> list[dict]:
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/*").collect()
        except Exception as exc:  # no commit yet: the folder does not exist
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        out = [{"run": r.run, "number": r.number, "tables": json.loads(r.tables),
                "meta": json.loads(r.meta or "{}"),
                "appends": json.loads(r.meta or "{}").get("_appends", [])} for r in rows]
        return sorted(out, key=lambda c: c["number"])

    def _path(self, table: str, run: str) -> str:
        return f"{self.root}/{table}/{run}"

    # -- reads ------------------------------------------------------------------------------------

    def committed_meta(self, key: str) -> list:
        """Values of ``key`` recorded in the metadata of committed runs (such as stream epochs)."""
        return [c["meta"][key] for c in self.commits() if key in c["meta"]]

    def read_run(self, table: str, run: str) -> DataFrame:
        """The rows one committed run wrote to ``table`` (for an append table: its new rows)."""
        schema = SNAPSHOT_TABLES.get(table) or APPEND_TABLES.get(table)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self._path(table, run))

    def highest_error_id(self) -> int | None:
        """The highest dead-letter id any committed run used, even if the rows were cleared."""
        seen = [int(v) for key in ("max_error_id", "last_error_id")
                for v in self.committed_meta(key) if v is not None]
        return max(seen) if seen else None

    def catalogue_rows(self, current: DataFrame) -> int:
        """Rows of the current catalogue: recorded by the last load that wrote it, else counted
        from ``current``."""
        for c in reversed(self.commits()):
            if "book_catalogue" in c["tables"]:
                if "catalogue_rows" in c["meta"]:
                    return int(c["meta"]["catalogue_rows"])
                break
        return current.count()

    def read(self, table: str, schema: T.StructType | str | None = None, after: int | None = None) -> DataFrame:
        """A table as committed, or as it stood after the first ``after`` commits. Tables other than the catalogue and dead letters are append
        tables: every committed run's rows, after the base rows. ``schema`` types an append
        table that has no declared schema."""
        schema = SNAPSHOT_TABLES.get(table) or APPEND_TABLES.get(table) or schema
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        commits = [c for c in self.commits()[:after] if table in c["tables"]]
        if table not in SNAPSHOT_TABLES:
            if schema is None:
                raise ValueError(f"table {table!r} needs a schema")
            # All committed runs as one multi-path relation, after the base rows.
            parts = [self._typed(self.base[table], schema)] if table in self.base else []
            if commits:
                paths = [self._path(table, c["run"]) for c in commits]
                parts.append(self.spark.read.schema(schema).parquet(*paths))
            if not parts:
                return self.spark.createDataFrame([], schema)
            return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        # Snapshot tables: the last full write, then the rows appended by later runs.
        full = [i for i, c in enumerate(commits) if table not in c["appends"]]
        start = full[-1] if full else -1
        if start >= 0:
            snapshot = self.spark.read.schema(schema).parquet(self._path(table, commits[start]["run"]))
        elif table in self.base:
            snapshot = self._typed(self.base[table], schema)
        else:
            snapshot = self.spark.createDataFrame([], schema)
        later = [self._path(table, c["run"]) for c in commits[start + 1:]]
        if not later:
            return snapshot
        return snapshot.unionByName(self.spark.read.schema(schema).parquet(*later))

    @staticmethod
    def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    # -- writes -----------------------------------------------------------------------------------

    def commit(self, tables: Mapping[str, DataFrame], meta: Mapping | None = None,
               appends: tuple[str, ...] = ()) -> str:
        """Write ``tables`` as one run and commit.

        Snapshot tables are written in full, except those named in ``appends``, which receive
        only new rows; append tables always receive new rows. Returns the run id. The tables
        become visible only when the commit record is written.
        """
        meta = {**dict(meta or {}), "_appends": sorted(appends)}
        number = len(self.commits()) + 1
        run = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            schema = SNAPSHOT_TABLES.get(name) or APPEND_TABLES.get(name) or df.schema
            self._typed(df, schema).write.mode("errorifexists").parquet(self._path(name, run))
        record = [(run, number, json.dumps(sorted(tables)), json.dumps(dict(meta or {}), default=str))]
        (self.spark.createDataFrame(record, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_commits/{run}"))
        self._commits = self.commits() + [{"run": run, "number": number,
                                           "tables": sorted(tables), "meta": meta,
                                           "appends": sorted(appends)}]
        return run
