"""Target tables the storage jobs append to.

:class:`AppendTable` is a Parquet table made of one folder per committed batch,
``<path>/batch=<id>``, plus optional read-only base tables that hold rows stored
before (for example an existing target exported from the database). A batch
is written to a staging folder and then renamed into place, so readers see all
of a batch or none of it, and replaying a batch replaces its folder instead of
adding rows a second time.

:class:`JdbcTable` gives the same operations on a database table: a partitioned
parallel read by row id and batches that are committed in one transaction with their
mark and ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path itself, for file operations."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def commit_folder(spark: SparkSession, staging: str, final: str) -> None:
    """Rename a fully written staging folder to its final name.

    A folder already at ``final`` (an earlier run of the same batch) is moved to
    ``<parent>/_replaced/`` first, so the batch's rows are replaced, never doubled.
    """
    fs, dst = hadoop_fs(spark, final)
    _, src = hadoop_fs(spark, staging)
    if fs.exists(dst):
        parent = dst.getParent().toString()
        aside = f"{parent}/_replaced/{dst.getName()}-{uuid.uuid4().hex[:8]}"
        _, aside_p = hadoop_fs(spark, aside)
        fs.mkdirs(aside_p.getParent())
        if not fs.rename(dst, aside_p):
            raise RuntimeError(f"could not move aside {final}")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not commit {staging} to {final}")


class AppendTable:
    """A folder of committed batches, optionally on top of read-only base tables.

    Jobs that store into one table, one after the other, each need a ``job`` name of
    their own: it sets their batches of equal id apart. A sole writer needs none.
    """

    def __init__(self, path: str, base_paths: Sequence[str] = (), job: str = ""):
        self.path = path.rstrip("/")
        self.base_paths = list(base_paths)
        self.job = job

    def _batch(self, batch_id: int) -> str:
        return f"{self.job}@{batch_id}" if self.job else str(batch_id)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={self._batch(batch_id)}"

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Base rows and every committed batch (with its ``batch`` column)."""
        parts = [spark.read.parquet(p) for p in self.base_paths]
        if path_exists(spark, self.path):
            fs, p = hadoop_fs(spark, self.path)
            committed = [s for s in fs.listStatus(p) if s.getPath().getName().startswith("batch=")]
            if committed:
                parts.append(spark.read.parquet(self.path))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(self.batch_path(batch_id))

    def _reserved(self, spark: SparkSession) -> dict[str, tuple[int, int]]:
        """The ids set aside for each batch of every job: the one before its first, and its last."""
        fs, p = hadoop_fs(spark, f"{self.path}/_ids/*")
        ranges = {}
        for status in fs.globStatus(p) or []:
            batch, base, last = status.getPath().getName().rsplit("-", 2)
            ranges[batch] = int(base), int(last)
        return ranges

    def id_base(self, spark: SparkSession, batch_id: int, id_column: str = "mbr_no") -> int:
        """The id before the first one of batch ``batch_id``, like a database sequence's position.

        A batch that is run again gets the ids set aside for it; a new one starts after
        the last id of all batches of all jobs. The table itself is only scanned for
        its largest id while no batch has numbered rows.
        """
        reserved = self._reserved(spark)
        if self._batch(batch_id) in reserved:
            return reserved[self._batch(batch_id)][0]
        if reserved:
            return max(last for _, last in reserved.values())
        current = self.read(spark)
        if current is None or id_column not in current.columns:
            return 0
        return int(current.agg(F.max(id_column)).first()[0] or 0)

    def write_batch(
        self, spark: SparkSession, rows: DataFrame, batch_id: int, ids: Callable[[], tuple[int, int]] | None = None
    ) -> str:
        """Write ``rows`` as batch ``batch_id`` in one commit.

        ``ids`` is asked for the batch's ids (the one before the first, and the last) once
        the rows are written. They are set aside before the commit, so no other batch
        gets them even if this one stops in between.
        """
        staging = f"{self.path}/_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(staging)
        if ids is not None:
            base, last = ids()
            fs, p = hadoop_fs(spark, f"{self.path}/_ids/{self._batch(batch_id)}-{base}-{last}")
            fs.create(p, True).close()
        commit_folder(spark, staging, self.batch_path(batch_id))
        return self.batch_path(batch_id)


class JdbcTable:
    """A database target table reached over JDBC.

    It takes the place of an :class:`AppendTable` as a storage job's target. ``columns``
    are those that the job fills. ``properties`` carries the driver class, user and
    password; they are job arguments and are never logged.
    """

    def __init__(
        self,
        url: str,
        table: str,
        properties: dict[str, str],
        columns: Sequence[str] = ("mbr_no", "mac", "value", "receivedtime"),
        id_column: str = "mbr_no",
        job: str = "",
        writers: int = 8,
    ):
        self.url = url
        self.table = table
        self.properties = dict(properties)
        self.columns = list(columns)
        self.id_column = id_column
        self.job = job
        self.writers = writers

    def read(self, spark: SparkSession, num_partitions: int = 8) -> DataFrame:
        """Read in ``num_partitions`` parallel ranges of the row id."""
        bounds = (
            spark.read.jdbc(
                self.url,
                f"(SELECT MIN({self.id_column}) AS lo, MAX({self.id_column}) AS hi FROM {self.table}) b",
                properties=self.properties,
            )
            .collect()[0]
        )
        lo, hi = bounds[0], bounds[1]
        if lo is None:
            return spark.read.jdbc(self.url, self.table, properties=self.properties)
        return spark.read.jdbc(
            self.url,
            self.table,
            column=self.id_column,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=num_partitions,
            properties=self.properties,
        )

    def _connection(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    @property
    def batches_table(self) -> str:
        return f"{self.table}_batches"

    def create_batches_sql(self) -> str:
        """The table that notes each stored batch and its ids; create it once beside the target."""
        return (
            f"CREATE TABLE {self.batches_table} "
            "(batch VARCHAR(200) PRIMARY KEY, base_id BIGINT NOT NULL, last_id BIGINT NOT NULL)"
        )

    def _batch(self, batch_id: int) -> str:
        return f"{self.job}@{batch_id}"

    def _number(self, conn, sql: str, *values: str) -> int | None:
        """The one number that a query returns, NULL and no row alike as None."""
        statement = conn.prepareStatement(sql)
        for i, value in enumerate(values):
            statement.setString(i + 1, value)
        found = statement.executeQuery()
        number = found.getLong(1) if found.next() else None
        return None if number is None or found.wasNull() else int(number)

    def id_base(self, spark: SparkSession, batch_id: int) -> int:
        """The id before the first one of batch ``batch_id``: that of its first run, or the largest so far."""
        conn = self._connection(spark)
        try:
            own = self._number(conn, f"SELECT base_id FROM {self.batches_table} WHERE batch = ?", self._batch(batch_id))
            if own is not None:
                return own
            last = self._number(conn, f"SELECT MAX(last_id) FROM {self.batches_table}")
            largest = self._number(conn, f"SELECT MAX({self.id_column}) FROM {self.table}")
            return max(last or 0, largest or 0)
        finally:
            conn.close()

    def write_batch(
        self, spark: SparkSession, rows: DataFrame, batch_id: int, ids: Callable[[], tuple[int, int]] | None = None
    ) -> str:
        """Store ``rows`` as batch ``batch_id``: rows, last id and the batch's mark in one transaction.

        Rows go to a staging table in parallel first, with at most ``writers``
        connections. A batch that has its mark already is stored; its rows aren't
        inserted again.
        """
        staging = f"{self.table}_stage_{uuid.uuid4().hex[:12]}"
        (
            rows.select(*self.columns).repartition(self.writers)
            .write.option("batchsize", "10000")
            .jdbc(self.url, staging, properties=self.properties)
        )
        base, last = ids() if ids is not None else (0, 0)
        conn = self._connection(spark)
        try:
            conn.setAutoCommit(False)
            marked = f"SELECT COUNT(*) FROM {self.batches_table} WHERE batch = ?"
            if not self._number(conn, marked, self._batch(batch_id)):
                # The primary key keeps a second writer of the same batch out.
                mark = conn.prepareStatement(f"INSERT INTO {self.batches_table} VALUES (?, {base}, {last})")
                mark.setString(1, self._batch(batch_id))
                mark.executeUpdate()
                # Quoted, as Spark quotes the names in the staging table.
                columns = ", ".join(f'"{c}"' for c in self.columns)
                conn.createStatement().executeUpdate(f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging}")
            conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
        return self.table


class BucketedTable:
    """A keyed Parquet table stored in ``<path>/bucket=<n>`` folders by key hash.

    :meth:`upsert` merges new rows into only the buckets they touch: those
    buckets are read, merged, written to staging and renamed into place one by
    one. A micro-batch that changes a few keys rewrites a few buckets, not the
    whole table. Each bucket switches atomically and keeps the id of the last batch
    merged into it, so a replayed batch only reaches the buckets that it missed and
    sums stay right. Batch ids must grow: one stream writes the table.
    """

    def __init__(self, path: str, key_columns: Sequence[str], buckets: int = 16):
        self.path = path.rstrip("/")
        self.key_columns = list(key_columns)
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.key_columns), F.lit(self.buckets)).cast("int")

    def read(self, spark: SparkSession, buckets: Sequence[int] | None = None) -> DataFrame | None:
        if not path_exists(spark, self.path):
            return None
        fs, p = hadoop_fs(spark, self.path)
        if not any(s.getPath().getName().startswith("bucket=") for s in fs.listStatus(p)):
            return None
        df = spark.read.parquet(self.path)
        if buckets is not None:
            df = df.where(F.col("bucket").isin(list(buckets)))
        return df

    def upsert(self, spark: SparkSession, rows: DataFrame, combine, batch_id: int) -> None:
        """Merge a batch's ``rows`` into the table; ``combine`` folds rows of equal key into one."""
        rows = rows.withColumn("bucket", self._bucket())
        changed = [r[0] for r in rows.select("bucket").distinct().collect()]
        if not changed:
            return
        merged, current = rows, self.read(spark, changed)
        if current is not None:
            last = current.groupBy("bucket").agg(F.max("applied").alias("batch"))
            done = [r["bucket"] for r in last.where(F.col("batch") >= batch_id).collect()]
            changed = [b for b in changed if b not in done]
            if not changed:
                return
            both = rows.unionByName(current.drop("applied"))
            merged = combine(both.where(F.col("bucket").isin(changed)))
        merged = merged.withColumn("applied", F.lit(batch_id).cast("bigint"))
        staging = f"{self.path}/_staging/{uuid.uuid4().hex[:12]}"
        # One task and one file per bucket: a bucket holds one row per key.
        merged.repartition("bucket").write.partitionBy("bucket").parquet(staging)
        for b in changed:
            commit_folder(spark, f"{staging}/bucket={b}", f"{self.path}/bucket={b}")
