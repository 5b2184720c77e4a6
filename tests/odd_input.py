"""Edge-case log lines and landing files, mapped to their expected parse results.

All data is synthetic, and much of it is intentionally malformed.
"""

from datetime import datetime
from math import inf, nan

_DEFAULT_TIMESTAMP = datetime(2021, 5, 18, 0, 20, 48)


def _make_log_line(
    timestamp="[2021-05-18 0:20:48]",
    level="ERROR",
    sensor="sensor[5]:",
    metrics=None,
    **overrides,
):
    template = "(temperature\t{temperature}, vibration\t{vibration})"
    formatted_metrics = template.format_map(
        {"temperature": "1.5", "vibration": "2.25"} | overrides
    )
    return "\t".join(
        [timestamp, level, sensor, formatted_metrics if metrics is None else metrics]
    )


def _make_parsed_row(
    level="ERROR", sensor=5, temperature=1.5, vibration=2.25, time=_DEFAULT_TIMESTAMP
):
    return (f"{time.isoformat()}_{sensor}", level, sensor, temperature, vibration, time)


VALID_LINE_CASES = {
    _make_log_line(): _make_parsed_row(),
    f" \t\xa0{_make_log_line()}\u2003\r": _make_parsed_row(),
    _make_log_line("[2021/5-18T00:20:48]"): _make_parsed_row(),
    _make_log_line("[2021-05-18 0:20:48] and more"): _make_parsed_row(),
    _make_log_line("[2021-05-18]"): _make_parsed_row(time=datetime(2021, 5, 18)),
    _make_log_line("[2024-2-29 1:2:3]"): _make_parsed_row(
        time=datetime(2024, 2, 29, 1, 2, 3)
    ),
    _make_log_line("[2024-03-10 2:30:00]"): _make_parsed_row(
        time=datetime(2024, 3, 10, 2, 30)
    ),
    _make_log_line("[0001-01-01]"): _make_parsed_row(time=datetime(1, 1, 1)),
    _make_log_line("[1582-10-10]"): _make_parsed_row(time=datetime(1582, 10, 10)),
    _make_log_line("[9999-12-31 23:59:59]"): _make_parsed_row(
        time=datetime(9999, 12, 31, 23, 59, 59)
    ),
    _make_log_line(level="INFO"): _make_parsed_row("INFO"),
    _make_log_line(level="error "): _make_parsed_row("error "),
    _make_log_line(level=""): _make_parsed_row(""),
    _make_log_line(sensor="sensor[0005]:"): _make_parsed_row(),
    _make_log_line(sensor="probe[x] [5] [6]"): _make_parsed_row(),
    _make_log_line(sensor=f"sensor[{2**63 - 1}]:"): _make_parsed_row(sensor=2**63 - 1),
    _make_log_line(metrics="temperature 1.5, vibration 2.25"): _make_parsed_row(),
    _make_log_line(metrics="(temperature 1.5, vibration 2.25"): _make_parsed_row(),
    _make_log_line(metrics="(vibration\t1.5, temperature\t2.25)"): _make_parsed_row(),
    _make_log_line(metrics=" (1.5,2.25)"): _make_parsed_row(),
    _make_log_line(metrics="(a\u20031.5\xa0, b\xa02.25 )"): _make_parsed_row(),
    _make_log_line(metrics=f"({'dump 1 ' * 5000}1.5, 2.25)"): _make_parsed_row(),
    _make_log_line(temperature="-1e2", vibration="+.5"): _make_parsed_row(
        temperature=-100.0, vibration=0.5
    ),
    _make_log_line(temperature="7.", vibration="1E-60"): _make_parsed_row(
        temperature=7.0, vibration=0.0
    ),
    _make_log_line(temperature="-INF", vibration="Infinity"): _make_parsed_row(
        temperature=-inf, vibration=inf
    ),
    _make_log_line(temperature="nAn", vibration="-nan"): _make_parsed_row(
        temperature=nan, vibration=nan
    ),
    _make_log_line(temperature="4e38", vibration="-1e999"): _make_parsed_row(
        temperature=inf, vibration=-inf
    ),
    _make_log_line(vibration="16777217.0"): _make_parsed_row(vibration=16777216.0),
}

INVALID_LINE_CASES = {
    None: "blank",
    "": "blank",
    " \t\u2003": "blank",
    "link lost on bus 12": "bad_timestamp",
    f"\ufeff{_make_log_line()}": "bad_timestamp",
    _make_log_line("2021-05-18 0:20:48"): "bad_timestamp",
    _make_log_line("[21-05-18 0:20:48]"): "bad_timestamp",
    _make_log_line("[2021-05-18 0:20]"): "bad_timestamp",
    _make_log_line("[2021-05-18 0:20:48-03:00]"): "bad_timestamp",
    _make_log_line("[\uff12021-05-18]"): "bad_timestamp",
    _make_log_line("[0000-05-18]"): "bad_calendar",
    _make_log_line("[2021-13-18]"): "bad_calendar",
    _make_log_line("[2021-02-29]"): "bad_calendar",
    _make_log_line("[2021-05-18 24:00:00]"): "bad_calendar",
    _make_log_line("[2021-05-18 23:59:60]"): "bad_calendar",
    "[2021-13-18]\tERROR": "bad_calendar",
    _make_log_line(metrics=""): "too_few_fields",
    _make_log_line().replace("\t", " "): "too_few_fields",
    _make_log_line(sensor="sensor5:"): "unparsable",
    _make_log_line(sensor="sensor[-5]:"): "unparsable",
    _make_log_line(sensor=f"sensor[{2**63}]:"): "unparsable",
    _make_log_line(metrics="(1.5)"): "unparsable",
    _make_log_line(metrics="(1, 2, 3)"): "unparsable",
    _make_log_line(metrics="(, 2)"): "unparsable",
    _make_log_line(metrics="(1,)"): "unparsable",
    _make_log_line(metrics="1, 2)"): "unparsable",
    _make_log_line(temperature="1.5d"): "unparsable",
    _make_log_line(temperature="1_0"): "unparsable",
    _make_log_line(temperature="0x1p3"): "unparsable",
    _make_log_line(temperature="err", vibration="err"): "unparsable",
    _make_log_line(vibration="."): "unparsable",
    _make_log_line(vibration="xerr"): "unparsable",
    _make_log_line(vibration="9" * 30_000 + "x"): "unparsable",
    _make_log_line(vibration="err"): "vibration_err",
    _make_log_line(level="INFO", vibration="ERR "): "vibration_err",
}

BAD_EQUIPMENT_LIST_ROWS = [(None, None, None, "bad_file")]
_PUMP_JSON = '{"equipment_id": 7, "name": "Pump", "group_name": "GAS"}'
_PUMP_ROW = (7, "Pump", "GAS", "ok")
_MISSING_ID_ROW = (None, "Pump", "GAS", "incomplete")

EQUIPMENT_LIST_CASES = {
    f"[\n  {_PUMP_JSON},\r\n  {_PUMP_JSON}\n]\n": [_PUMP_ROW, _PUMP_ROW],
    f" {_PUMP_JSON}": [_PUMP_ROW],
    "[]": [],
    '[{"note": {"name": [1]}, "group_name": "", "name": " \\u00e9 ", "equipment_id": -8}]': [
        (-8, " \u00e9 ", "", "ok")
    ],
    '[{"equipment_id": 9, "name": 12, "group_name": [true]}]': [
        (9, "12", "[true]", "ok")
    ],
    _PUMP_JSON.replace("7", str(2**63 - 1)): [(2**63 - 1, "Pump", "GAS", "ok")],
    _PUMP_JSON.replace("7", str(2**63)): [_MISSING_ID_ROW],
    _PUMP_JSON.replace("7", '"7"'): [_MISSING_ID_ROW],
    _PUMP_JSON.replace("7", "7e0"): [_MISSING_ID_ROW],
    _PUMP_JSON.replace("7", "[7]"): [_MISSING_ID_ROW],
    _PUMP_JSON.replace("equipment_id", "Equipment_ID"): [_MISSING_ID_ROW],
    f"[{_PUMP_JSON.replace('7', '7.0')}, {_PUMP_JSON}]": [_MISSING_ID_ROW, _PUMP_ROW],
    '[{"equipment_id": 7, "name": null}, {}]': [
        (7, None, None, "incomplete"),
        (None, None, None, "incomplete"),
    ],
    None: BAD_EQUIPMENT_LIST_ROWS,
    " \n": BAD_EQUIPMENT_LIST_ROWS,
    "null": BAD_EQUIPMENT_LIST_ROWS,
    "7": BAD_EQUIPMENT_LIST_ROWS,
    '""': BAD_EQUIPMENT_LIST_ROWS,
    f"[{_PUMP_JSON}, {_PUMP_JSON[:20]}": BAD_EQUIPMENT_LIST_ROWS,
    f"[{_PUMP_JSON}": BAD_EQUIPMENT_LIST_ROWS,
    f"[{_PUMP_JSON}] trailing": BAD_EQUIPMENT_LIST_ROWS,
    f'[{_PUMP_JSON}], "more": []': BAD_EQUIPMENT_LIST_ROWS,
    f"{_PUMP_JSON}, {_PUMP_JSON}": BAD_EQUIPMENT_LIST_ROWS,
    f"{_PUMP_JSON}\n{_PUMP_JSON}": BAD_EQUIPMENT_LIST_ROWS,
    f"[{_PUMP_JSON}, 7]": BAD_EQUIPMENT_LIST_ROWS,
    f"[{_PUMP_JSON}, null]": BAD_EQUIPMENT_LIST_ROWS,
    f"[[{_PUMP_JSON}]]": BAD_EQUIPMENT_LIST_ROWS,
    _PUMP_JSON.replace('"', "'"): BAD_EQUIPMENT_LIST_ROWS,
}

# DuckDB rounds these numbers, so these cases are not compared against the reference SQL.
EXACT_NUMBER_CASES = {
    '{"equipment_id": 7, "name": 1.50, "group_name": 1e2}': [(7, "1.50", "1e2", "ok")],
    _PUMP_JSON.replace('"Pump"', "12345678901234567890.123"): [
        (7, "12345678901234567890.123", "GAS", "ok")
    ],
    _PUMP_JSON.replace('"GAS"', '{"a":[-0.10,"2"]}'): [
        (7, "Pump", '{"a":[-0.10,"2"]}', "ok")
    ],
    _PUMP_JSON.replace("Pump", r"P\"1.50\\"): [(7, 'P"1.50\\', "GAS", "ok")],
    "["
    + _PUMP_JSON.replace("7", '{"a":1,"a":2}')
    + f", {_PUMP_JSON}]": [_MISSING_ID_ROW, _PUMP_ROW],
    f"[{_PUMP_JSON.replace('7', '7' * 1200)}, {_PUMP_JSON}]": [
        _MISSING_ID_ROW,
        _PUMP_ROW,
    ],
    '{7: "Pump"}': BAD_EQUIPMENT_LIST_ROWS,
}

BAD_SENSOR_MAP_ROWS = [(None, None, "bad_file")]
_HEADER = "equipment_id,sensor_id"

SENSOR_MAP_CASES = {
    f"{_HEADER}\n1,2\n1,2": [(1, 2, "ok"), (1, 2, "ok")],
    f"\n  \r\n{_HEADER}\r\n\r\n1,2\r\n": [(1, 2, "ok")],
    'asset,probe\n"+1","-02",spare': [(1, -2, "ok")],
    f"{_HEADER}\n1,2{',spare' * 30_000}": [(1, 2, "ok")],
    "1,2\n3,4": [(3, 4, "ok")],
    f"{_HEADER}\n1, 2\n12.0,2": [(1, None, "incomplete"), (None, 2, "incomplete")],
    f"{_HEADER}\n1\n,2": [(1, None, "incomplete"), (None, 2, "incomplete")],
    f"{_HEADER}\n1;2\n#1,2": [(None, None, "incomplete"), (None, 2, "incomplete")],
    f'{_HEADER}\n"1,5",2\n1,{2**63}': [
        (None, 2, "incomplete"),
        (1, None, "incomplete"),
    ],
    f'{_HEADER}\n"1" ,2\n1,"2" ': [(None, 2, "incomplete"), (1, None, "incomplete")],
    f'{_HEADER}\n1,"2\n"1""",2': [(1, None, "incomplete"), (None, 2, "incomplete")],
    f'{_HEADER}\n"{"," * 30_000}",2': [(None, 2, "incomplete")],
    _HEADER: [],
    "": [],
    None: BAD_SENSOR_MAP_ROWS,
    "sensor_id,equipment_id\r\n2,1": BAD_SENSOR_MAP_ROWS,
}
