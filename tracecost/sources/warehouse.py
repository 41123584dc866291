"""Published tables, kept by Spark's catalog.

Overwriting Parquet in place is not atomic: a failed overwrite loses the old
rows. Each write here makes a table of its own with `saveAsTable`. It starts
under a name that marks it as staged; once its rows are found right it is
renamed, and the view that readers use is pointed to it. A failed or rejected
write never gets that far. Appended rows are one more table under the same view,
and tables that were replaced are kept.

The tables lie in one folder that every executor can reach: the session setting
`spark.tracecost.warehouse`, else a folder under the session's checkpoint
directory (`spark.checkpoint.dir`). A catalog that forgets its tables when the
session ends, as Spark's own does, learns them again from that folder.

A table can carry named constraints, SQL predicates that every row must meet.
They are stored in its schema, checked on each write, replacing or appending, and
pass on to later tables unless those state their own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecost.operators.checks import CheckFailed
from tracecost.schemas import ATTEMPT_COLUMNS, AUDIT_COLUMNS

WAREHOUSE_SETTING = "spark.tracecost.warehouse"
STAGED = "staged_"
CONSTRAINTS = "constraints"
#: A published table: what it holds, when it was written and, for appended rows, when those were.
PUBLISHED = re.compile(r"(?P<name>.+?)_v(?P<version>\d{20}_[0-9a-f]{8})(_plus\d{20}_[0-9a-f]{8})?")

SCORED_ATTEMPTS = "scored_attempts"
#: Views of a part of a published table: that table, the rows and the columns. Parts of one table change together.
PARTS = {
    "attempts": (SCORED_ATTEMPTS, "true", ATTEMPT_COLUMNS),
    "calibration_audit": (SCORED_ATTEMPTS, "not is_synthetic_retry", AUDIT_COLUMNS),
}


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    Only a local session (one machine) without one gets a fresh folder of its
    own, set as its checkpoint directory; on a cluster a machine-local folder
    is not reachable by every executor, so the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set spark.checkpoint.dir or {WAREHOUSE_SETTING} to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracecost-"))
        folder = sc.getCheckpointDir()
    return folder


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder on any Hadoop file system."""
    fs, p = _file_system(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder for one run's outputs."""
    return f"{shared_folder(spark)}/{kind}/{_stamp()}"


def _stamp() -> str:
    return f"{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


class Warehouse:
    """The published tables of one folder, as a database of Spark's catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        fs, p = _file_system(spark, self.root)
        location = fs.makeQualified(p).toString()  # the catalog would look for a relative path elsewhere
        self.database = f"tracecost_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location", {"location": location})
        known, learned = set(self._tables()), set()
        for folder in list_folders(spark, self.root):
            if folder not in known and (table := PUBLISHED.fullmatch(folder)) and not folder.startswith(STAGED):
                spark.catalog.createTable(f"{self.database}.{folder}", f"{location}/{folder}", "parquet")
                learned.add(table["name"])
        for name in learned:
            self._point_view(name)

    @classmethod
    def for_session(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """The configured warehouse, or a fresh one under the shared folder."""
        root = spark.conf.get(WAREHOUSE_SETTING, None)
        if not root:
            root = f"{shared_folder(spark)}/tracecost-warehouse/{name or _stamp()}"
        return cls(spark, root)

    @property
    def configured(self) -> bool:
        """Whether this is the warehouse that the session's setting names."""
        return self.root == (self.spark.conf.get(WAREHOUSE_SETTING, None) or "").rstrip("/")

    def _tables(self) -> list[str]:
        return [r["tableName"] for r in self.spark.sql(f"SHOW TABLES IN {self.database}").collect()]

    def current_tables(self, name: str) -> list[str]:
        """The tables that hold the current rows: the last one published, then those appended to it."""
        stored = PARTS[name][0] if name in PARTS else name
        found = [m for m in map(PUBLISHED.fullmatch, self._tables()) if m and m["name"] == stored]
        newest = max((m["version"] for m in found), default=None)
        return sorted(m[0] for m in found if m["version"] == newest)

    def _point_view(self, name: str) -> None:
        """Let readers of a table, and of its parts, see its current rows."""
        rows = " UNION ALL ".join(f"SELECT * FROM {self.database}.{t}" for t in self.current_tables(name))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {rows}")
        for part, (whole, condition, columns) in PARTS.items():
            if whole == name:
                self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.database}.{part} AS SELECT {', '.join(columns)} FROM {self.database}.{name} WHERE {condition}")

    def write(self, name: str, rows: DataFrame, constraints: Mapping[str, str] | None = None, append: bool = False) -> str:
        """Write rows to a staged table, which no reader sees yet, and return its name.

        Raises CheckFailed, naming them, if rows break constraints."""
        if constraints is None:
            constraints = self.constraints(name)
        version = f"{self.current_tables(name)[0]}_plus{_stamp()}" if append else f"{name}_v{_stamp()}"
        staged = f"{STAGED}{version}"
        rows.withMetadata(rows.columns[0], {CONSTRAINTS: dict(constraints)}).write.format("parquet").saveAsTable(f"{self.database}.{staged}")
        if constraints:
            broken = [F.count_if(~F.coalesce(F.expr(p), F.lit(False))).alias(n) for n, p in constraints.items()]
            violations = {n: v for n, v in self.read(staged).agg(*broken).first().asDict().items() if v}
            if violations:
                raise CheckFailed(f"table {name!r}: rows break constraints {violations}")
        return staged

    def commit(self, staged: str) -> None:
        """Make the rows of a staged table visible."""
        table = staged.removeprefix(STAGED)
        self.spark.sql(f"ALTER TABLE {self.database}.{staged} RENAME TO {self.database}.{table}")
        self._point_view(PUBLISHED.fullmatch(table)["name"])

    def publish(
        self,
        name: str,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        constraints: Mapping[str, str] | None = None,
    ) -> None:
        """Replace a table's rows and schema; `validate` may raise to reject
        the written rows, which then never become visible."""
        staged = self.write(name, rows, constraints)
        if validate is not None:
            validate(self.read(staged))
        self.commit(staged)

    def append(self, name: str, rows: DataFrame) -> None:
        """Insert rows, which need all columns of the table, into a published table."""
        if not self.exists(name):
            raise ValueError(f"table {name!r} has no published rows to append to")
        self.commit(self.write(name, rows.select(*self.read(name).columns), append=True))

    def constraints(self, name: str) -> dict[str, str]:
        """Named predicates that every row of a published table meets."""
        tables = self.current_tables(name)
        return self.read(tables[0]).schema[0].metadata.get(CONSTRAINTS, {}) if tables else {}

    def paths(self, name: str) -> list[str]:
        """Folders of the current rows of a table."""
        return [f"{self.root}/{table}" for table in self.current_tables(name)]

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def exists(self, name: str) -> bool:
        return bool(self.current_tables(name))
