from plumbline.functions.json import parse_object
from tests.support.results import column

# Synthetic, deliberately malformed JSON strings.
INVALID_JSON_OBJECTS = [
    '{"k":1',
    '{"k":1} x',
    '{"k":1}{}',
    '{"k":1},{}',
    '{"k":1},"x":{}',
    '{"k":1}]',
]
INVALID_JSON_OBJECTS += [
    f'{{"k":5}},{{"_end":{sentinel}}}{suffix}'
    for sentinel in ("true", 0)
    for suffix in ("", "]")
]


def test_parse_object_requires_single_well_formed_object(frame):
    invalid_inputs = [
        *INVALID_JSON_OBJECTS,
        None,
        "",
        "null",
        "1",
        '[{"k":1}]',
        "{'k':1}",
        '{"k":1,"z":NaN}',
    ]
    assert set(
        column(frame("text string", invalid_inputs), parse_object("text", "k bigint"))
    ) == {None}


def test_parse_object_nulls_only_fields_with_mismatched_types(frame):
    values = ["-7", '"7"', "7.0", "7e0", str(2**63), "true", "null", '{"k":7}', "[7]"]
    df = frame(
        "text string", [f' {{"k": {value}, "K": 1, "n": 2}} ' for value in values]
    )
    parsed = parse_object("text", "k bigint, n int")
    assert column(df, parsed["k"]) == [-7] + [None] * 8
    assert set(column(df, parsed["n"])) == {2}
