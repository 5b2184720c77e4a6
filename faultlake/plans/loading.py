"""Insert-only loading steps shared by all bronze and silver loads.

New rows are materialised in a snapshot before anything is written, so validation, the write, the
count and the preview all see the same rows. A lazy anti-join on the target would not ensure this.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from faultlake.errors import DataError
from faultlake.operators.joins import prune_stored_keys
from faultlake.operators.ranking import first_per_key
from faultlake.storage.definition import Definition
from faultlake.storage.scratch import snapshot
from faultlake.warehouse import Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 50

# Change types that a merge assigns to rows.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


class RejectedInputError(DataError):
    """Raised when a strict load finds input that a non-strict load would only quarantine."""


@dataclass(frozen=True)
class LoadResult:
    """The ``rows`` that a load writes to ``table``, with counts of quarantined and skipped input."""

    table: Table
    rows: DataFrame
    row_count: int
    quarantined: int = 0
    skipped_folders: int = 0

    def preview(self) -> DataFrame:
        """Return the first ``PREVIEW_ROWS`` rows in key order."""
        return self.rows.orderBy(*self.table.definition.key).limit(PREVIEW_ROWS)

    def __str__(self) -> str:
        return (
            f"{self.table.definition.name}: {self.row_count} row(s) written,"
            f" {self.quarantined} quarantined, {self.skipped_folders} folder(s) skipped"
        )


def prepare_insert(
    table: Table, candidates: DataFrame, prefer: Sequence[Column | str] = ()
) -> LoadResult:
    """Select and validate the candidates whose key is not in ``table``, without inserting them.

    Candidates are deduplicated by key, keeping the first in ``prefer`` order. Without ``prefer``,
    a duplicate key is an error.
    """
    definition = table.definition
    if prefer:
        return prepare_validated_load(
            table, new_rows(definition, table.read(), candidates, prefer)
        )
    rows = snapshot(new_rows(definition, table.read_near(candidates), candidates))
    return LoadResult(table, rows, definition.check(rows))


def new_rows(
    definition: Definition,
    stored: DataFrame,
    candidates: DataFrame,
    prefer: Sequence[Column | str] = (),
) -> DataFrame:
    """Return candidates whose key is not in ``stored``, deduplicated in ``prefer`` order if given."""
    stored = prune_stored_keys(stored, candidates, definition.key)
    # Spark sorts strings by prefix first, and ids from the same month share a prefix. Leading with
    # the key hash sorts much faster, and the deduplication and anti-join share one shuffle and sort.
    join_key = ["_hash", *definition.key]
    key_hash = F.xxhash64(*definition.key)
    candidates, stored = (
        df.withColumn("_hash", key_hash) for df in (candidates, stored)
    )
    deduplicated = first_per_key(candidates, join_key, prefer) if prefer else candidates
    return definition.conform(deduplicated.join(stored, join_key, "left_anti"))


def prepare_validated_load(
    table: Table,
    deduplicated: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = snapshot,
) -> LoadResult:
    """Prepare a load from rows whose keys are already known to be unique.

    Other constraints are validated while ``materialize`` takes the snapshot, adding no shuffle.
    """
    definition = table.definition
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.count(definition.broken_rule()).alias(
        "broken"
    )
    rows = materialize(deduplicated.observe(observation, *metrics))
    definition.refuse_broken(rows, observation.get["broken"])
    return LoadResult(table, rows, observation.get["rows"])


def commit_insert(load: LoadResult) -> LoadResult:
    """Append a prepared load and log the result. The write is skipped if there are no new rows."""
    if load.row_count:
        load = replace(load, row_count=load.table.append(load.rows))
    log.info("%s", load)
    if load.row_count and log.isEnabledFor(logging.INFO):
        log.info(
            "first inserted rows:\n%s", "\n".join(map(str, load.preview().collect()))
        )
    return load
