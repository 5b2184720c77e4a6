"""The full pipeline: five stages from delivered files to the gold summary, in one Spark session.

Every stage is idempotent: it inserts only missing rows or rebuilds its table. To recover from a
failure, rerun the stages on the same warehouse.
"""

import logging
from collections.abc import Callable, Collection

from faultlake.errors import DataError, SettingsError
from faultlake.plans.bronze_loads import load_equipment, load_logs, load_sensor_maps
from faultlake.plans.gold import rebuild_gold
from faultlake.plans.loading import LoadResult
from faultlake.plans.silver import load_silver
from faultlake.sources.deliveries import Deliveries
from faultlake.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES: dict[str, Callable[[Deliveries, Warehouse, bool], LoadResult]] = {
    "equipment": load_equipment,
    "sensor_maps": load_sensor_maps,
    "logs": load_logs,
    "silver": lambda deliveries, warehouse, strict: load_silver(warehouse, strict),
    "gold": lambda deliveries, warehouse, strict: rebuild_gold(warehouse),
}


class StageError(DataError):
    """Raised when ``stage`` fails; ``completed`` holds the results of the preceding stages."""

    def __init__(self, stage: str, completed: dict[str, LoadResult]):
        super().__init__(
            f"stage {stage} failed; completed before it: {list(completed)}"
        )
        self.stage = stage
        self.completed = completed


def run_stages(
    deliveries: Deliveries,
    warehouse: Warehouse,
    stages: Collection[str] = tuple(STAGES),
    strict: bool = False,
) -> dict[str, LoadResult]:
    """Run the named stages in pipeline order and return each stage's load result.

    Missing tables are created first. The run stops at the first stage that fails.
    """
    unknown = sorted(set(stages) - set(STAGES))
    if unknown:
        raise SettingsError(f"unknown stages {unknown}; the stages are {list(STAGES)}")
    warehouse.create_layers()
    completed: dict[str, LoadResult] = {}
    for name in (name for name in STAGES if name in stages):
        try:
            completed[name] = STAGES[name](deliveries, warehouse, strict)
        except Exception as error:
            log.error("stage %s failed", name)
            raise StageError(name, completed) from error
        log.info("stage %s succeeded with %d row(s)", name, completed[name].row_count)
    return completed
