"""The trip warehouse as Parquet tables under one root folder.

Each table is a folder of batches, ``<root>/<table>/batch=<name>/``; a batch is
written by one overwrite job and counts once Spark's committer has left
``_SUCCESS`` in it.  Appends therefore never expose half a batch, and a batch
rewritten under the same name replaces, not duplicates, its rows.  Keys and
references are not enforced by Parquet, so every insert runs the checks of
``operators.constraints`` first and rejects the whole batch on a violation.

Trips belong to the month of the file they came from, which is part of the batch's name.
When a file is corrected or withdrawn, a new batch takes the place of the old ones: it is
called ``<name>~<generation>~<delivery>`` and counts, instead of them, from its own commit
on.  Replaced batches stay in the storage, unread: jobs that still read them go on, and
their ids are never given again.

Rows that ``INSERT`` statements write to the catalog tables form batches, too.

An optional stored fact (rows loaded before this warehouse existed) is read in
place as part of the trips table instead of being copied.

Checking and then writing is not a transaction: one job writes to a warehouse
at a time (a scheduler runs the monthly refresh serially); readers may run
at any time and only ever see committed batches.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.conform import assign_serial_ids
from tripyard.operators.constraints import check_column_domains, check_primary_key
from tripyard.schema import WAREHOUSE, TableSpec
from tripyard.sources import fs
from tripyard.sources.lake import SUCCESS, overwrite_parquet

BATCH = "batch"
WITHDRAWN = "withdrawn"
_DATABASES = "_DATABASES"
_MONTH = re.compile(r"(?<!\d)\d{4}-\d{2}(?!\d)")
#: Table, columns if any are named, and the query or VALUES, which Spark runs by itself.
_INSERT = re.compile(r"\s*INSERT\s+INTO\s+(?:TABLE\s+)?([\w.`]+)\s*(?:\(([\w\s,`]+)\)\s*(?=\w))?(.+)", re.I | re.S)


def _partitions(spark: SparkSession, table: str) -> set[str]:
    """Batches that the catalog knows for a table."""
    return {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


@dataclass(frozen=True)
class Batch:
    """A batch by its folder's name: ``<name>[~<generation>[~<delivery>]]``."""

    folder: str

    @property
    def name(self) -> str:
        return self.folder.split("~")[0]

    @property
    def generation(self) -> int:
        return int((self.folder.split("~") + ["0"])[1])

    @property
    def delivery(self) -> str | None:
        """Which delivery this batch brought in place of earlier batches, if it did."""
        return (self.folder.split("~") + [None, None])[2]

    @property
    def month(self) -> str | None:
        found = _MONTH.search(self.name)
        return found[0] if found else None

    def replaces(self, other: Batch) -> bool:
        """A replacement named like a month takes the place of all its earlier batches, any
        other one that of earlier batches with its own name."""
        same = self.name in (other.name, other.month)
        return bool(self.delivery) and same and self.generation > other.generation


def create_catalog_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Declare the six warehouse tables in the session catalog, over the folders of the
    ``Warehouse`` at ``location``; returns the qualified table names.

    Every complete batch is a partition, so ``spark.sql`` reads the rows that were
    loaded; call this again after a load to add its batches.  Column types come from
    the table specs, ``VARCHAR(n)`` included.  ``Warehouse.run_insert`` runs an SQL insert
    with all key and reference checks.  Rows that a plain ``INSERT`` writes are not checked
    themselves, but every later check counts them as stored.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    warehouse = Warehouse(spark, location)
    known = fs.read_text(spark, f"{warehouse.root}/{_DATABASES}") or ""
    if database not in known.split():
        fs.write_text(spark, f"{warehouse.root}/{_DATABASES}", f"{known} {database}".strip())
    names = []
    for name, spec in WAREHOUSE.items():
        qualified = f"{database}.{name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({spec.ddl()}, {BATCH} string) USING parquet "
            f"PARTITIONED BY ({BATCH}) LOCATION '{warehouse.table_path(name)}'"
        )
        current = warehouse.batches(name)
        gone = _partitions(spark, qualified) - set(current)
        if gone:  # the table is external, so only its entries go
            spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS " + ", ".join(f"PARTITION ({BATCH}='{b}')" for b in sorted(gone)))
        if current:
            spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({BATCH}='{b}')" for b in current))
        # Without its size, a lookup counts as too large to broadcast, and joins would deal the
        # trips out by their few vendors or boroughs.  Only file sizes are read.
        spark.sql(f"ANALYZE TABLE {qualified} COMPUTE STATISTICS NOSCAN")
        spark.catalog.refreshTable(qualified)
        names.append(qualified)
    return names


@dataclass
class InsertResult:
    """Outcome of one checked insert: rows offered, rows stored after it, status and reasons."""

    table: str
    offered: int
    stored: int
    status: str  # 'loaded' or 'rejected'
    reasons: list[str]


class Warehouse:
    """The six warehouse tables under one root, with checked inserts and a load ledger."""

    def __init__(self, spark: SparkSession, root: str, stored_trips: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stored_trips = stored_trips

    # -- layout -------------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch: str) -> str:
        return f"{self.table_path(table)}/{BATCH}={batch}"

    def exists(self) -> bool:
        """Whether create() has run for this root."""
        return fs.exists(self.spark, f"{self.root}/_CREATED")

    def create(self) -> None:
        """Create the six empty tables (idempotent)."""
        for name in WAREHOUSE:
            fs.write_text(self.spark, f"{self.table_path(name)}/_TABLE", WAREHOUSE[name].ddl())
        fs.write_text(self.spark, f"{self.root}/_CREATED", "")

    def _written(self, table: str) -> list[Batch]:
        """Every completely written batch, replaced ones included."""
        folders = [n.split("=", 1)[1] for n in fs.list_children(self.spark, self.table_path(table)) if n.startswith(BATCH + "=")]
        complete = {f for f in folders if fs.exists(self.spark, f"{self.batch_path(table, f)}/{SUCCESS}")}
        for database in (fs.read_text(self.spark, f"{self.root}/{_DATABASES}") or "").split():
            if len(complete) < len(folders) and self.spark.catalog.tableExists(f"{database}.{table}"):
                # Spark registers what INSERT has written once it is complete, without a marker.
                for folder in _partitions(self.spark, f"{database}.{table}") & set(folders) - complete:
                    fs.write_text(self.spark, f"{self.batch_path(table, folder)}/{SUCCESS}", "")
                    complete.add(folder)
        return [Batch(f) for f in sorted(complete)]

    def current(self, table: str) -> list[Batch]:
        """The complete batches that no later one has replaced."""
        written = self._written(table)
        replacing = [b for b in written if b.delivery]
        return [b for b in written if not any(r.replaces(b) for r in replacing)]

    def batches(self, table: str) -> list[str]:
        """Folder names of the batches that count, in name order."""
        return [b.folder for b in self.current(table)]

    def has_month(self, month: str) -> bool:
        """Whether the month's file is loaded, as delivered first or later."""
        return any(b.name == month and b.delivery != WITHDRAWN for b in self.current("trips"))

    def folder_of(self, batch: str, delivery: str | None = None) -> str:
        """Name of the folder for a new batch of trips.  With a ``delivery``, the batch takes
        the place of earlier ones; else it joins those that count."""
        new = Batch(batch)
        last = max((b.generation for b in self._written("trips") if b.month == new.month), default=0)
        if delivery:
            return f"{batch}~{last + 1}~{delivery}"
        return f"{batch}~{last}" if last else batch

    def has_batch(self, table: str, batch: str) -> bool:
        return batch in self.batches(table)

    # -- reads --------------------------------------------------------------
    def read(self, table: str, include_stored: bool = True) -> DataFrame:
        """All complete batches of a table (plus the stored fact for trips unless excluded)."""
        spec = WAREHOUSE[table]
        paths = [self.batch_path(table, b) for b in self.batches(table)]
        if paths:
            df = self.spark.read.schema(spec.spark_schema).parquet(*paths)
        else:
            df = self.spark.createDataFrame([], spec.spark_schema)
        if table == "trips" and include_stored and self.stored_trips is not None:
            df = self.stored_trips.select(*spec.names).unionByName(df)
        return df

    def read_batch(self, table: str, batch: str) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE[table].spark_schema).parquet(self.batch_path(table, batch))

    # -- load ledger and ids --------------------------------------------------
    def load_status(self, batch: str) -> str | None:
        """'loaded' or 'rejected' as recorded for a fact batch, None if never finished."""
        return fs.read_text(self.spark, f"{self.root}/_loads/{batch}")

    def record_load(self, batch: str, status: str) -> None:
        fs.write_text(self.spark, f"{self.root}/_loads/{batch}", status)

    def next_trip_id(self) -> int:
        """Largest stored or loaded trip_id plus one (1 for an empty fact).

        Ids of replaced and withdrawn trips count, so no id is given twice.  Each loaded
        batch records its largest id next to its data, so only the stored fact (once per
        warehouse object) and unmarked batches are scanned.
        """
        if not hasattr(self, "_stored_max"):
            m = None
            if self.stored_trips is not None:
                m = self.stored_trips.agg(F.max("trip_id")).first()[0]
            self._stored_max = m
        best = self._stored_max
        for b in (b.folder for b in self._written("trips")):
            text = fs.read_text(self.spark, f"{self.batch_path('trips', b)}/_MAXID")
            if text is None or text.strip() == "":
                m = self.read_batch("trips", b).agg(F.max("trip_id")).first()[0]
            else:
                m = None if text.strip() == "none" else int(text)
            if m is not None and (best is None or m > best):
                best = m
        return 1 if best is None else int(best) + 1

    def mark_max_id(self, folder: str, max_id: int | None) -> None:
        """Record the largest id of a committed fact batch (None if it is empty)."""
        fs.write_text(self.spark, f"{self.batch_path('trips', folder)}/_MAXID", "none" if max_id is None else str(int(max_id)))

    # -- writes -------------------------------------------------------------
    def write_batch(self, table: str, df: DataFrame, batch: str, delivery: str | None = None) -> str:
        """Write (or rewrite) one batch of a table; no checks.  With a ``delivery``, it takes the
        place of the month's earlier batches once it is complete.  Returns its folder's name."""
        spec = WAREHOUSE[table]
        folder = self.folder_of(batch, delivery) if table == "trips" else batch
        overwrite_parquet(df.select(*[F.col(c.name).cast(c.type) for c in spec.columns]), self.batch_path(table, folder))
        return folder

    def run_insert(self, statement: str, batch: str | None = None) -> InsertResult:
        """Run ``INSERT INTO <table> [(columns)] <query>`` with all checks of ``insert_rows``.

        Columns go by position, as in a database; columns that are not named stay NULL, but
        trips without a trip_id are numbered after the largest id.  The query may read any
        table or view of the session.
        """
        found = _INSERT.fullmatch(statement)
        table = found[1].split(".")[-1].strip("`").lower() if found else None
        if table not in WAREHOUSE:
            raise ValueError(f"not an insert into a warehouse table: {statement[:100]}")
        spec = WAREHOUSE[table]
        named = [c.strip(" `\n\t").lower() for c in found[2].split(",")] if found[2] else spec.names
        rows = self.spark.sql(found[3])
        if len(rows.columns) != len(named) or not set(named) <= set(spec.names):
            raise ValueError(f"{table} takes {spec.names}, the statement has {named} for {len(rows.columns)} values")
        rows = rows.toDF(*named)
        rows = rows.withColumns({c.name: F.lit(None).cast(c.type) for c in spec.columns if c.name not in named and c.name != "trip_id"})
        if table == "trips" and "trip_id" not in named:
            rows = assign_serial_ids(rows, self.next_trip_id())
        return self.insert_rows(table, rows, batch or f"sql-{uuid.uuid4().hex[:12]}")

    def insert_rows(self, table: str, df: DataFrame, batch: str) -> InsertResult:
        """Append a batch after checking keys, lengths and references; reject it whole on a violation."""
        spec = WAREHOUSE[table]
        batch_df = df.select(*spec.names).cache()
        try:
            offered = batch_df.count()
            reasons = self.violations(spec, batch_df)
            if not reasons:
                self.write_batch(table, batch_df, batch)
            stored = self.read(table).count()
            return InsertResult(table, offered, stored, "rejected" if reasons else "loaded", reasons)
        finally:
            batch_df.unpersist()

    def violations(self, spec: TableSpec, batch_df: DataFrame) -> list[str]:
        """Reasons the batch breaks a key, length or reference rule (empty when it loads).

        The three checks are one union, so a single Spark job answers them all.
        """
        checks = [
            check_primary_key(batch_df, spec.key, self.read(spec.name)).select(
                F.lit(f"{spec.name}: NULL or repeated {spec.key}").alias("reason")
            ),
            check_column_domains(batch_df, spec).select(
                F.lit(f"{spec.name}: values outside their column types").alias("reason")
            ),
        ]
        for fk in spec.foreign_keys:
            parent = self.read(fk.parent).select(F.col(fk.parent_column).alias("__k"))
            missing = batch_df.where(F.col(fk.column).isNotNull()).join(
                parent, F.col(fk.column) == F.col("__k"), "left_anti"
            )
            checks.append(missing.select(F.lit(f"{spec.name}: {fk.column} without a {fk.parent} row").alias("reason")))
        found = checks[0]
        for c in checks[1:]:
            found = found.unionByName(c)
        return sorted({r.reason for r in found.distinct().collect()})
