"""Data quality queries, each run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from faultlake.plans.gold import rebuild_gold
from faultlake.plans.silver import load_silver
from faultlake.quality import layers, logs, names, rules, sensors
from faultlake.sources.bronze import Bronze
from faultlake.sources.dataset import REPORT_DATE, read_table
from faultlake.sources.deliveries import Deliveries
from faultlake.storage.catalog import REJECTED_LINES
from faultlake.warehouse import Warehouse


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable log lines and return them with their reject reasons."""
    warehouse = Warehouse.temporary(spark)
    logs.quarantine_unreadable(read_table(spark, data_dir, "log_lines"), warehouse)
    return warehouse.table(REJECTED_LINES).read()


def rejected_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable log lines by reject reason and template."""
    return logs.reject_templates(read_table(spark, data_dir, "log_lines"))


def log_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message ids shared by multiple log lines."""
    return logs.find_duplicate_ids(read_table(spark, data_dir, "log_lines"))


def stored_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored readings that conflict with log lines, and flag those that hide a failure."""
    stored_readings = read_table(spark, data_dir, "bronze_readings")
    return logs.find_conflicting_readings(
        read_table(spark, data_dir, "log_lines"), stored_readings
    )


def log_level_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log levels other than ERROR and WARNING."""
    return logs.find_unknown_levels(read_table(spark, data_dir, "log_lines"))


def vibration_dropout_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report vibration as ``err``, and count the failures lost as a result."""
    return logs.vibration_dropouts(read_table(spark, data_dir, "log_lines"))


def log_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival lag of log lines by day."""
    return logs.arrival_lags(read_table(spark, data_dir, "log_lines"))


def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors with a reset or fast clock, and count their misdated errors."""
    return logs.find_clock_faults(read_table(spark, data_dir, "log_lines"))


def load_insert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate, already stored and new lines in each log."""
    stored_readings = read_table(spark, data_dir, "bronze_readings")
    return logs.count_line_outcomes(Deliveries.open(spark, data_dir), stored_readings)


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered sensors that never logged or have been inactive for 90 days."""
    return sensors.find_silent_sensors(Bronze.open(spark, data_dir), REPORT_DATE)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical readings for each sensor."""
    return sensors.find_stuck_runs(read_table(spark, data_dir, "bronze_readings"))


def bronze_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, level, unique-key and foreign-key constraint in bronze."""
    return rules.audit_bronze(Bronze.open(spark, data_dir))


def group_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of group names, which split one group's aggregates."""
    return names.find_group_name_variants(
        read_table(spark, data_dir, "bronze_equipment")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, reconcile them with bronze, and return the daily row counts."""
    warehouse = Warehouse.temporary(spark, data_dir)
    load_silver(warehouse)
    rebuild_gold(warehouse)
    return layers.reconcile(warehouse)
