"""Parse delivered equipment lists (JSON) and sensor maps (CSV) into records.

Both scanners take one row per file, with its ``file_text``, and return one row per record with a
``status``. Other input columns are passed through. An invalid record never affects other
records, and a malformed file produces a single row with null fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.text import try_parse_bigint

OK = "ok"
INCOMPLETE = "incomplete"
BAD_FILE = "bad_file"

EQUIPMENT_RECORD = "struct<equipment_id: string, name: string, group_name: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the delivered document"
# The JSON parser would round numbers, reject long ones, and not distinguish 7 from "7". Each number
# is therefore quoted and wrapped in Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARKER = "\ufdd0\ufdef"
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)

SENSOR_FIELDS = ("equipment_id", "sensor_id")
_SWAPPED_HEADER = "sensor_id,equipment_id"
# Matches a raw CSV field, including any quotes and padding. Quoted fields may contain commas.
_CSV_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+)'


def is_ok() -> Column:
    """Return a predicate matching rows whose ``status`` is ``OK``."""
    return F.col("status") == OK


def scan_equipment_lists(files: DataFrame) -> DataFrame:
    """Parse each file as one JSON document: an array of objects or a single object."""
    text = F.regexp_replace(
        "file_text", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    is_single_object = F.col("file_text").rlike(r"\A\s*+\{")
    json_array = F.when(
        is_single_object, F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)
    # from_json stops after the first value and only reports partial parses for structs. The
    # envelope detects trailing content, which displaces the sentinel from the second position.
    envelope = F.from_json(
        F.concat(
            F.lit('{"parts":['),
            json_array,
            F.lit(f',[{{"name":"{_END_SENTINEL}"}}]]}}'),
        ),
        f"parts array<array<{EQUIPMENT_RECORD}>>, _corrupt_record string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    records = F.get("parts", 0)
    is_well_formed = (
        F.isnull("_corrupt_record")
        & F.array_contains(F.get("parts", 1)["name"], _END_SENTINEL)
        & ~F.exists(records, F.isnull)
        & (~is_single_object | (F.size(records) == 1))
    )
    documents = files.select("*", F.inline(F.array(envelope)))
    exploded = _explode_records(
        documents, files.columns, F.when(is_well_formed, records)
    )
    raw_id = F.regexp_extract(
        "_record.equipment_id", rf"\A{_NUMBER_MARKER}(.*){_NUMBER_MARKER}", 1
    )
    fields = {
        "equipment_id": try_parse_bigint(raw_id),
        "name": _strip_number_markers("_record.name"),
        "group_name": _strip_number_markers("_record.group_name"),
    }
    return _with_status(exploded, fields)


def scan_sensor_maps(files: DataFrame) -> DataFrame:
    """Parse each file as CSV with a header. Fields are positional, so reject swapped headers."""
    lines = F.col("_lines")
    non_blank_lines = F.filter(
        F.split("file_text", r"\r?\n"), lambda line: F.trim(line) != ""
    )
    has_swapped_header = F.get(lines, 0).eqNullSafe(_SWAPPED_HEADER)
    data_lines = F.when(~has_swapped_header, F.slice(lines, 2, F.array_size(lines)))
    exploded = _explode_records(
        files.withColumn("_lines", non_blank_lines), files.columns, data_lines
    )
    fields = {
        name: _extract_csv_number(position)
        for position, name in enumerate(SENSOR_FIELDS, 1)
    }
    return _with_status(exploded, fields)


def count_faults_per_file(records: DataFrame, key: str) -> DataFrame:
    """Count invalid records plus duplicated keys per ``file_id``, as ``faults``."""
    key_counts = records.groupBy(
        "file_id", F.when(is_ok(), F.col(key)).alias("key")
    ).count()
    faults = F.when(F.isnull("key"), F.col("count")).when(F.col("count") > 1, 1)
    return key_counts.groupBy("file_id").agg(F.sum(faults).alias("faults"))


def _strip_number_markers(column: str) -> Column:
    """Restore the original text of the numbers in a parsed value, including nested ones."""
    return F.regexp_replace(
        column, f'"?{_NUMBER_MARKER}([-+.0-9eE]++){_NUMBER_MARKER}"?', "$1"
    )


def _extract_csv_number(position: int) -> Column:
    """Parse the first or second CSV field as an optionally quoted bigint, or null if invalid."""
    field = F.regexp_extract(
        "_record", rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?", position
    )
    return try_parse_bigint(F.regexp_replace(field, r'\A"([^"]*+)"\z', "$1"))


def _explode_records(
    files: DataFrame, columns: list[str], records: Column
) -> DataFrame:
    """Explode ``records``. A null array (malformed file) produces one null ``_record``."""
    passthrough_columns = [name for name in columns if name != "file_text"]
    record = F.explode(F.coalesce(records, F.array(F.lit(None))))
    return files.select(*passthrough_columns, record.alias("_record"))


def _with_status(rows: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    has_null_field = F.array_contains(
        F.array(*(F.isnull(name) for name in fields)), True
    )
    status = (
        F.when(F.isnull("_record"), BAD_FILE)
        .when(has_null_field, INCOMPLETE)
        .otherwise(OK)
    )
    return rows.withColumns(dict(fields)).withColumn("status", status).drop("_record")
