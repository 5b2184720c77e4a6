"""Relational database tables accessed over JDBC.

Spark tasks commit independently and may be retried, so they write to staging tables, in parallel
and in batches. An append then copies the staging tables concurrently, each in its own transaction
and without a table lock, and commits only once all copies succeed. Appends skip existing keys, so
they are idempotent.

The SQL targets PostgreSQL and Derby. Timestamps are transferred as strings, because JDBC converts
them through the JVM's time zone.
"""

import os
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.errors import SettingsError
from faultlake.session import run_concurrently
from faultlake.storage.definition import Definition
from faultlake.storage.dialects import (
    DERBY,
    POSTGRESQL,
    TIMESTAMP_TYPE,
    Dialect,
    get_jdbc_partition_column,
)
from faultlake.storage.folders import unique_path
from faultlake.storage.scratch import snapshot

# JDBC batch and fetch size, and the maximum number of connections per read or write.
BATCH_ROWS = 1000
READ_PARTITIONS = 10

# Bin width of the ID histogram used to compute balanced partition bounds.
_ID_RUN = 16
# SQL to convert a binned date or ID to a number, and to convert a quantile back to that type.
_NUMERIC_CONVERSIONS = {
    "date": ("unix_date(to_date(rounded))", "date_from_unix_date(int(cut))"),
    "bigint": ("rounded", "bigint(greatest(least(cut, 9e18), -9e18))"),
}
# Cast date and time separately, because Derby would shift a timestamp that falls in a DST gap.
_TIME_TO_TEXT = (
    "CAST(CAST({0} AS DATE) AS CHAR(10)) || ' ' || CAST(CAST({0} AS TIME) AS CHAR(8))"
    " || SUBSTR(CAST({0} AS VARCHAR(32)), 20)"
)
# Environment variables for each Spark JDBC option, in order of precedence.
_OPTION_ENV_VARS = {
    "user": ("FAULTLAKE_JDBC_USER", "POSTGRES_USER"),
    "password": ("FAULTLAKE_JDBC_PASSWORD", "POSTGRES_PASSWORD"),
    "driver": ("FAULTLAKE_JDBC_CLASS",),
    "stringtype": ("POSTGRES_STRINGTYPE",),
}
# PostgreSQL only coerces a string to an enum if it is sent untyped.
_POSTGRES_OPTIONS = {"driver": "org.postgresql.Driver", "stringtype": "unspecified"}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Both fields may contain a password, so ``repr`` omits them."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_environment(
        cls, environ: Mapping[str, str] = os.environ
    ) -> "Database | None":
        """Return the database configured by ``FAULTLAKE_JDBC_URL`` or ``POSTGRES_HOST``, if any."""
        url = environ.get("FAULTLAKE_JDBC_URL")
        if not url and environ.get("POSTGRES_HOST"):
            address = (
                f"{environ['POSTGRES_HOST']}:{environ.get('POSTGRES_PORT', '5432')}"
            )
            url = f"jdbc:postgresql://{address}/{environ.get('POSTGRES_DB', '')}"
        if not url:
            return None
        options = dict(_POSTGRES_OPTIONS) if url.startswith("jdbc:postgresql:") else {}
        for option, env_vars in _OPTION_ENV_VARS.items():
            values = [environ[env_var] for env_var in env_vars if env_var in environ]
            if values:
                options[option] = values[0]
        return cls(url, options)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-memory Derby database for a local session, private to its process."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise SettingsError(
                "Executors cannot see an embedded database: set FAULTLAKE_JDBC_URL"
            )
        system = spark._jvm.java.lang.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:memory:{unique_path('faultlake', 'database')};create=true"
        )

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect of this database."""
        return DERBY if self.url.startswith("jdbc:derby:") else POSTGRESQL

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a ``java.sql.Statement`` in a transaction, for SQL that Spark has no API for."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        if "driver" in self.options:
            jdbc.DriverRegistry.register(self.options["driver"])
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                yield conn.createStatement()
            except BaseException:
                conn.rollback()
                raise
            conn.commit()


class DatabaseTable:
    """A table with a primary key. The database also enforces the constraints in ``definition``."""

    def __init__(self, spark: SparkSession, database: Database, definition: Definition):
        self.spark = spark
        self.database = database
        self.definition = definition
        self._times = [
            name for name, dtype in definition.types.items() if dtype == TIMESTAMP_TYPE
        ]
        self._options = {
            **database.options,
            "batchsize": str(BATCH_ROWS),
            "fetchsize": str(BATCH_ROWS),
            "numPartitions": str(READ_PARTITIONS),
        }

    def create(self) -> None:
        """Create the table and its schema if they do not exist."""
        with self.database.transaction(self.spark) as stmt:
            metadata = stmt.getConnection().getMetaData()
            name = self.definition.name
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            schema, table = stored_name.split(".")
            if not metadata.getSchemas(None, schema).next():
                stmt.execute(f"CREATE SCHEMA {schema}")
            if not metadata.getTables(None, schema, table, None).next():
                for ddl in self.database.dialect.create_statements(self.definition):
                    stmt.execute(ddl)

    def has_data(self) -> bool:
        """Return whether the table contains any rows."""
        query = (
            f"SELECT 1 AS present FROM {self.definition.name} FETCH FIRST 1 ROWS ONLY"
        )
        return not self._query(query).isEmpty()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table in parallel, with predicate pushdown and column pruning.

        Filtering by layout ``partitions`` is best effort and may return rows outside them.
        """
        columns = self._columns(_TIME_TO_TEXT + " AS {0}_text, {0}")
        rows = self._query(
            f"SELECT {columns} FROM {self.definition.name}", self._slices()
        )
        # Cast only the timestamps: even a VARCHAR-to-string cast would block predicate pushdown.
        timestamps = {
            name: F.col(f"{name}_text").cast(TIMESTAMP_TYPE) for name in self._times
        }
        names = self.definition.columns
        rows = rows.withColumns(timestamps).select(*names).toDF(*names)
        return (
            rows
            if partitions is None
            else rows.filter(self.definition.could_lie_in(partitions))
        )

    def read_near(
        self, rows: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Read existing rows that could share a key with ``rows``, given their ``partitions``."""
        if not self.definition.layout:
            return self.read()
        if partitions is None:
            partitions = rows.agg(self.definition.partitions()).first()[0]
        return self.read(partitions)

    def append(self, rows: DataFrame) -> int:
        """Insert the ``rows`` whose keys do not exist yet and return the number inserted."""
        num_writers = self.database.dialect.writers
        with self._staged(rows, num_writers) as staged, ExitStack() as transactions:
            stmts = [transactions.enter_context(self._transaction()) for _ in staged]
            insert_tasks = (
                partial(
                    stmt.executeLargeUpdate,
                    f"{insert_sql} WHERE NOT {self._is_stored()}",
                )
                for stmt, insert_sql in zip(stmts, staged.values(), strict=True)
            )
            return sum(run_concurrently(self.spark, *insert_tasks))

    def replace(self, rows: DataFrame) -> int:
        """Truncate and reload the table in one transaction, preserving its types and key."""
        with self._staged(rows) as staged, self._transaction() as stmt:
            stmt.execute(f"TRUNCATE TABLE {self.definition.name}")
            return sum(map(stmt.executeLargeUpdate, staged.values()))

    def upsert(self, rows: DataFrame, retired: DataFrame | None = None) -> None:
        """Upsert ``rows`` and delete ``retired`` rows by key, in one transaction."""
        rows = snapshot(self.definition.conform(rows))
        target = self.definition.name
        to_delete = (
            rows if retired is None else rows.union(self.definition.conform(retired))
        )
        with self._staged(to_delete) as deletes, self._staged(
            rows
        ) as inserts, self._transaction() as stmt:
            for staging_table in deletes:
                subquery = (
                    f"SELECT 1 FROM {staging_table} AS staged WHERE {self._same_key()}"
                )
                stmt.execute(f"DELETE FROM {target} WHERE EXISTS ({subquery})")
            for insert_sql in inserts.values():
                stmt.execute(insert_sql)

    def amend(self, rows: DataFrame, retired: DataFrame | None = None) -> None:
        """Delegate to :meth:`upsert`, since databases already support row-level updates."""
        self.upsert(rows, retired)

    def count(self) -> DataFrame:
        """Return a single row with ``row_count``, computed by the database."""
        result = self._query(f"SELECT COUNT(*) AS held FROM {self.definition.name}")
        return result.select(F.col("held").cast("bigint").alias("row_count"))

    def _transaction(self):
        return self.database.transaction(self.spark)

    def _same_key(self) -> str:
        target = self.definition.name
        return " AND ".join(
            f"staged.{name} = {target}.{name}" for name in self.definition.key
        )

    def _is_stored(self) -> str:
        return f"EXISTS (SELECT 1 FROM {self.definition.name} WHERE {self._same_key()})"

    @contextmanager
    def _staged(self, rows: DataFrame, num_shards: int = 1) -> Iterator[dict[str, str]]:
        """Shard ``rows`` by key into new staging tables and yield the INSERT statement for each."""
        target = self.definition.name
        staging_columns = self._columns("CAST({0} AS VARCHAR(32)) AS {0}")
        staging_tables = [f"{target}_{uuid4().hex[:12]}" for _ in range(num_shards)]
        with self._transaction() as stmt:
            for table in staging_tables:
                stmt.execute(
                    f"CREATE TABLE {table} AS SELECT {staging_columns} FROM {target} WITH NO DATA"
                )
        try:
            shard = F.pmod(F.xxhash64(*self.definition.key), F.lit(num_shards))
            write_tasks = (
                partial(
                    self._fill,
                    table,
                    rows.filter(shard == i),
                    max(READ_PARTITIONS // num_shards, 1),
                )
                for i, table in enumerate(staging_tables)
            )
            yield dict(
                zip(
                    staging_tables,
                    run_concurrently(self.spark, *write_tasks),
                    strict=True,
                )
            )
        finally:
            with self._transaction() as stmt:
                for table in staging_tables:
                    stmt.execute(f"DROP TABLE {table}")

    def _fill(self, staging_table: str, rows: DataFrame, max_connections: int) -> str:
        timestamp_strings = {name: F.col(name).cast("string") for name in self._times}
        rows = self.definition.conform(rows).withColumns(timestamp_strings)
        # Sorting by key makes inserts into the primary key index much faster.
        rows = rows.sortWithinPartitions(*self.definition.key)
        options = self._options | {"numPartitions": str(max_connections)}
        rows.write.jdbc(self.database.url, staging_table, "append", options)
        # A task that is lost just after committing is retried and writes duplicate rows.
        staged_count = self._query(
            f"SELECT COUNT(*) AS staged FROM {staging_table}"
        ).first()[0]
        select = "SELECT" if staged_count == rows.count() else "SELECT DISTINCT"
        select_list = self._columns(self.database.dialect.text_to_time)
        target = f"{self.definition.name} ({self._columns()})"
        return f"INSERT INTO {target} {select} {select_list} FROM {staging_table} AS staged"

    def _columns(self, timestamp_template: str = "{0}") -> str:
        """Return the SQL column list, applying the template to each timestamp column."""
        return ", ".join(
            timestamp_template.format(name) if name in self._times else name
            for name in self.definition.columns
        )

    def _query(self, sql: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url,
            f"({sql}) AS selected",
            predicates=predicates,
            properties=self._options,
        )

    def _slices(self) -> list[str] | None:
        """Return balanced range predicates on an indexed column that cover every row once.

        Equal-width ranges would be skewed by a single clock reset or outlier ID.
        """
        column = get_jdbc_partition_column(self.definition)
        if self._times:
            days = self._dividers(f"CAST(CAST({column} AS DATE) AS CHAR(10))", "date")
            bounds = [f"'{day} 00:00:00'" for day in days]
        else:
            bounds = self._dividers(f"{column} / {_ID_RUN} * {_ID_RUN}", "bigint")
        if not bounds:
            return None
        inner_ranges = (
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        )
        return [f"{column} < {bounds[0]}", *inner_ranges, f"{column} >= {bounds[-1]}"]

    def _dividers(self, bin_expr: str, dtype: str) -> list:
        """Compute the quantiles of ``bin_expr`` to use as partition bounds."""
        histogram = self._query(
            f"SELECT rounded, COUNT(*) AS held FROM"
            f" (SELECT {bin_expr} AS rounded FROM {self.definition.name}) AS listed GROUP BY rounded"
        )
        to_number, from_number = _NUMERIC_CONVERSIONS[dtype]
        fractions = [i / READ_PARTITIONS for i in range(1, READ_PARTITIONS)]
        quantiles = histogram.agg(
            F.percentile(F.expr(to_number), fractions, F.col("held")).alias("cuts")
        )
        return (
            quantiles.selectExpr(f"transform(cuts, cut -> {from_number})").first()[0]
            or []
        )
