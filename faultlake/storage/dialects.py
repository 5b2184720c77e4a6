"""SQL dialects and table DDL generation for the supported databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from faultlake.storage.definition import Definition

TIMESTAMP_TYPE = "timestamp_ntz"

_SQL_TYPES = {
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    TIMESTAMP_TYPE: "TIMESTAMP",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL types, syntax and write concurrency.

    Attributes:
        text_type: The SQL type used for the longest strings.
        text_to_time: SQL template that parses a timestamp string without time zone conversion.
        writers: How many transactions can insert into one table without blocking each other.
        enums: Enum type by column name; other domain columns get a ``CHECK`` constraint.
    """

    text_type: str
    text_to_time: str
    writers: int
    enums: Mapping[str, str] = field(default_factory=dict)

    def column_types(self, definition: Definition) -> dict[str, str]:
        """Return the SQL type of each column."""
        return {
            name: self.enums.get(name) or _SQL_TYPES.get(dtype, self.text_type)
            for name, dtype in definition.types.items()
        }

    def create_statements(self, definition: Definition) -> list[str]:
        """Return the DDL to create a table in its schema, with any enum types and index."""
        enum_ddl, checks = [], []
        for name, values in definition.domains.items():
            if name in self.enums:
                enum_ddl.append(
                    f"DO $$ BEGIN CREATE TYPE {self.enums[name]} AS ENUM"
                    f" ({', '.join(map(repr, values))});"
                    " EXCEPTION WHEN duplicate_object THEN NULL; END $$"
                )
            else:
                checks.append(f"CHECK ({definition.in_domain(name)})")
        columns = [
            f"{name} {sql_type}{' NOT NULL' if name in definition.required else ''}"
            for name, sql_type in self.column_types(definition).items()
        ]
        table_elements = ", ".join(
            [*columns, *checks, f"PRIMARY KEY ({', '.join(definition.key)})"]
        )
        statements = [*enum_ddl, f"CREATE TABLE {definition.name} ({table_elements})"]
        if (column := get_jdbc_partition_column(definition)) != definition.key[0]:
            index_name = f"{definition.name.partition('.')[2]}_by_{column}"
            statements.append(
                f"CREATE INDEX {index_name} ON {definition.name} ({column})"
            )
        return statements


POSTGRESQL = Dialect(
    "VARCHAR", "CAST({0} AS TIMESTAMP)", writers=10, enums={"type_msg": "log_level"}
)
# This is Derby's longest comparable string type. Row-to-table lock escalation allows one writer.
DERBY = Dialect("VARCHAR(32672)", "TIMESTAMP({0})", writers=1)


def get_jdbc_partition_column(definition: Definition) -> str:
    """Return the column to partition reads on: the first timestamp, or else the last key column."""
    timestamp_columns = [
        name for name, dtype in definition.types.items() if dtype == TIMESTAMP_TYPE
    ]
    return timestamp_columns[0] if timestamp_columns else definition.key[-1]
