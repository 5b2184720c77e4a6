"""Edge-case and fuzz tests for parsing log lines, equipment lists and sensor maps."""

import json
from random import Random

import pytest

from faultlake.sources.dataset import read_table
from faultlake.sources.logs import (
    parse_lines,
    readable_lines,
    rejected_lines,
    screen_lines,
)
from faultlake.sources.records import scan_equipment_lists, scan_sensor_maps
from faultlake.statements import statement
from faultlake.storage.catalog import READINGS
from tests.odd_input import (
    BAD_EQUIPMENT_LIST_ROWS,
    EQUIPMENT_LIST_CASES,
    EXACT_NUMBER_CASES,
    VALID_LINE_CASES,
    SENSOR_MAP_CASES,
    INVALID_LINE_CASES,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    make_df,
    make_log_line,
    make_data_dir,
)

ALL_EQUIPMENT_LIST_CASES = EQUIPMENT_LIST_CASES | EXACT_NUMBER_CASES


def parametrize_texts(cases):
    return pytest.mark.parametrize("text", cases, ids=lambda text: ascii(text)[:90])


def parse_records_by_text(spark, parser, texts):
    files_df = make_df(
        spark, list(enumerate(texts)), "file_id bigint, file_text string"
    )
    records = [[] for _ in texts]
    for file_id, *record in parser(files_df).collect():
        records[file_id].append(tuple(record))
    return dict(zip(texts, records, strict=True))


@pytest.fixture(scope="module")
def parsed(spark):
    lines_df = make_df(
        spark, list(zip(VALID_LINE_CASES | INVALID_LINE_CASES)), "raw_line string"
    )
    rows = (
        parse_lines(lines_df).select("raw_line", "reason", *READINGS.columns).collect()
    )
    return {row.raw_line: row for row in rows}


@pytest.fixture(scope="module")
def equipment_records(spark):
    return parse_records_by_text(spark, scan_equipment_lists, ALL_EQUIPMENT_LIST_CASES)


@pytest.fixture(scope="module")
def sensor_records(spark):
    return parse_records_by_text(spark, scan_sensor_maps, SENSOR_MAP_CASES)


@parametrize_texts(VALID_LINE_CASES)
def test_valid_line_parses_to_expected_reading(parsed, text):
    assert_same_rows([parsed[text][1:]], [(None, *VALID_LINE_CASES[text])])


@parametrize_texts(INVALID_LINE_CASES)
def test_invalid_line_reports_first_matching_rejection_reason(parsed, text):
    assert parsed[text].reason == INVALID_LINE_CASES[text]


@parametrize_texts(ALL_EQUIPMENT_LIST_CASES)
def test_parses_equipment_list(equipment_records, text):
    assert_same_rows(equipment_records[text], ALL_EQUIPMENT_LIST_CASES[text])


@parametrize_texts(SENSOR_MAP_CASES)
def test_parses_sensor_map(sensor_records, text):
    assert_same_rows(sensor_records[text], SENSOR_MAP_CASES[text])


def test_screen_lines_rejects_unknown_levels_and_keeps_raw_line_only_for_rejects(spark):
    valid_line, invalid_line = (
        make_log_line(1, make_timestamp("2025-01-01"), level)
        for level in ("WARNING", "warning")
    )
    screened_df = screen_lines(
        make_df(spark, [(valid_line,), (invalid_line,)], "raw_line string")
    )
    expected = [(None, None), (invalid_line, "unknown_level")]
    assert_same_rows(screened_df.select("raw_line", "reason").collect(), expected)


def corrupt_text(rng, text, tokens):
    """Return ``text`` with synthetic corruption: a few random deletions and insertions."""
    for _ in range(rng.randint(0, 3)):
        start = rng.randint(0, len(text))
        text = (
            text[:start] + rng.choice(tokens) + text[start + rng.choice([0, 1, 1, 4]) :]
        )
    return text


def test_line_parser_matches_reference_sql_on_fuzzed_input(spark, tmp_path):
    rng = Random(5)
    tokens = [*"\t\t ,.()[]:/-+eT0129\xa0\u2003\n", "", "", "err", "nan", "inf"]
    valid_line = make_log_line(
        12, make_timestamp("2024-02-29 23:59:50"), "ERROR", "-88.14", "1630.72"
    )
    lines = [(1, None, corrupt_text(rng, valid_line, tokens)) for _ in range(20_000)]
    data_dir = make_data_dir(tmp_path, log_lines=lines)
    lines = read_table(spark, data_dir, "log_lines").drop("received_at")
    valid_df = readable_lines(lines).select("file_id", *READINGS.columns)
    valid_count = assert_matches_sql(valid_df, statement("log_parse"), data_dir)
    rejected_count = assert_matches_sql(
        rejected_lines(lines), statement("log_rejects"), data_dir
    )
    assert valid_count + rejected_count == 20_000
    assert min(valid_count, rejected_count) > 5000


def parse_ids_with_stdlib(text):
    try:
        document = json.loads(text)
    except ValueError:
        return None
    records = document if isinstance(document, list) else [document]
    if not all(isinstance(record, dict) for record in records):
        return None
    ids = (record.get("equipment_id") for record in records)
    return [value if type(value) is int else None for value in ids]


def test_equipment_list_parser_matches_stdlib_json_on_fuzzed_input(spark):
    rng = Random(6)
    tokens = [*' \n,:[]{}"\\-.e01', "", "", "null", '"x":', "},{", '],"x":[', "]}"]
    valid_json = '[{"equipment_id": 7, "name": "a", "x": [1]}, {"group_name": "b", "equipment_id": 80}]'
    texts = {
        corrupt_text(rng, text, tokens)
        for text in [valid_json, valid_json[1:43]] * 10_000
    }
    ids_by_text = {
        text: (
            None
            if records == BAD_EQUIPMENT_LIST_ROWS
            else [record[0] for record in records]
        )
        for text, records in parse_records_by_text(
            spark, scan_equipment_lists, texts
        ).items()
    }
    assert (
        sorted(
            text for text in texts if ids_by_text[text] != parse_ids_with_stdlib(text)
        )
        == []
    )
