"""Table definitions: schema, constraints and partition layout."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.errors import DataError

# Above this many ranges, planning and pushing down the filter costs more time than it saves.
_MAX_RANGES = 64


class ConstraintError(DataError):
    """Raised when rows violate a constraint of the target table."""


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column and its SQL expression. A key must always map to the same partition.

    ``buckets`` is the bucket count for a hash layout's template. ``prefix_of`` names a string
    column that always starts with the partition value. Large writes also distribute rows by the
    ``split_by`` columns, so their values mostly land in separate files, enabling data skipping.
    """

    column: str
    data_type: str
    template: str
    buckets: int | None = None
    prefix_of: str | None = None
    split_by: tuple[str, ...] = ()

    @property
    def expression(self) -> str:
        """The SQL expression for a row's partition value."""
        return self.template.format(buckets=self.buckets)


def by_month(column: str) -> PartitionSpec:
    """Partition by calendar month, e.g. ``month=202403``."""
    return PartitionSpec("month", "int", f"year({column}) * 100 + month({column})")


def by_day(column: str) -> PartitionSpec:
    """Partition by days since the Unix epoch, e.g. ``day=19791``."""
    return PartitionSpec("day", "int", f"unix_date({column})")


def by_id_month(split_by: tuple[str, ...] = ()) -> PartitionSpec:
    """Partition by the month prefix of the message ID, e.g. ``month=2024-03``."""
    month = "substring_index(id, '-', 2)"
    return PartitionSpec("month", "string", month, prefix_of="id", split_by=split_by)


def by_hash(column: str) -> PartitionSpec:
    """Hash-partition a mutable table that has no time column. The table sets the bucket count."""
    return PartitionSpec(
        "bucket", "bigint", f"pmod(xxhash64({column}), {{buckets}})", buckets=1
    )


@dataclass(frozen=True)
class Definition:
    """A table's qualified name (``layer.name``), DDL schema and constraints.

    Columns not in ``optional`` must be non-null, columns in ``domains`` must hold an allowed
    value, and ``key`` must be unique.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    layout: PartitionSpec | None = None

    @classmethod
    def like(cls, name: str, rows: DataFrame) -> "Definition":
        """Create a definition with the schema of ``rows`` and no key."""
        return cls(
            name, ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes)
        )

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column, in table order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names in table order."""
        return list(self.types)

    @property
    def required(self) -> list[str]:
        """The non-nullable columns."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def rules(self) -> dict[str, str]:
        """Row-level constraint names, each mapped to a SQL predicate that matches violations."""
        null_checks = {f"null_{name}": f"{name} IS NULL" for name in self.required}
        return null_checks | {
            f"unknown_{name}": f"NOT {self.in_domain(name)}" for name in self.domains
        }

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``rows`` to match the table schema."""
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return rows.selectExpr(*casts)

    def partitions(self) -> Column:
        """Return an aggregate that collects distinct partition values, or null if unpartitioned."""
        return (
            F.expr(f"collect_set({self.layout.expression})")
            if self.layout
            else F.lit(None)
        )

    def could_lie_in(self, partitions: Collection) -> Column:
        """Return a data-skipping predicate that matches at least all rows in ``partitions``."""
        if not (self.layout and self.layout.prefix_of) or len(partitions) > _MAX_RANGES:
            return F.lit(True)
        return reduce(
            or_, map(F.col(self.layout.prefix_of).startswith, partitions), F.lit(False)
        )

    def broken_rule(self) -> Column:
        """Return the first constraint a row violates, e.g. ``null_name``, or null if valid."""
        cases = (
            f"WHEN {predicate} THEN '{rule}'" for rule, predicate in self.rules.items()
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    def in_domain(self, column: str) -> str:
        """Return a SQL predicate checking that ``column`` holds one of its allowed values."""
        return f"{column} IN ({', '.join(map(repr, self.domains[column]))})"

    def check(self, rows: DataFrame) -> int:
        """Count ``rows``, raising :class:`ConstraintError` on invalid rows or duplicate keys."""
        flagged = rows.withColumn("_rule", self.broken_rule())
        key_counts = flagged.groupBy(*self.key).agg(
            F.count("*").alias("_copies"), F.count("_rule").alias("_broken")
        )
        row_count, invalid_count, duplicate_count = key_counts.agg(
            F.sum("_copies"), F.sum("_broken"), F.count_if(F.col("_copies") > 1)
        ).first()
        self.refuse_broken(rows, invalid_count)
        if duplicate_count:
            raise ConstraintError(
                f"{self.name}: {duplicate_count} repeated key(s) in {self.key}"
            )
        return row_count or 0

    def refuse_broken(self, rows: DataFrame, invalid_count: int | None) -> None:
        """Raise :class:`ConstraintError` listing the violations if ``invalid_count`` is nonzero."""
        if invalid_count:
            violations = rows.agg(
                F.sort_array(F.collect_set(self.broken_rule()))
            ).first()[0]
            raise ConstraintError(
                f"{self.name}: {invalid_count} row(s) refused for {', '.join(violations)}"
            )
