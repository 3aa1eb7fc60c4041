"""Value rules of the string record, one case per rule (no Spark needed)."""

from __future__ import annotations

import pytest

from flatload.functions import pyvalues as pv


def record(line: str, prefix: str = "") -> dict:
    status, obj = pv.parse_line(line)
    assert status in (pv.OBJECT, pv.NULL), status
    return dict(pv.string_record(obj, prefix))


CASES = [
    ('{"a":1}', {"a": "1"}),
    ('{"A":{"b-c":1}}', {"A_b-c": "1"}),
    ('{"":{"a":1},"b":{"":2}}', {"a": "1", "b_": "2"}),
    ('{"a":{"b":{"c":{"d":1}}}}', {"a_b_c_d": "1"}),
    ('{"a":{},"b":"{}","c":1}', {"c": "1"}),
    ('{"a":null}', {"a": "None"}),
    ('{"a":[1,"x",null,{"b":true}]}', {"a": "[1, 'x', None, {'b': True}]"}),
    ('{"a_b":1,"a":{"b":2}}', {"a_b": "2"}),
    ('{"a":{"b":2},"a_b":1}', {"a_b": "1"}),
    ('{"a_b":1,"a":"{\'b\': 2}"}', {"a_b": "2"}),
    ('{"a_b":"{\'c\': 1}","a":{"b":2}}', {"a_b_c": "1", "a_b": "2"}),
    ('{"a":{"x":1},"a":2}', {"a": "2"}),
    ('{"a_b":1,"a":{"b":2},"a_b":3}', {"a_b": "2"}),
    ('{"a":"{u\'x\': True, \'y\': None,}"}', {"a_x": "True", "a_y": "None"}),
    ('{"a":"{\\"k\\": 69}"}', {"a_k": "69"}),
    ('{"a":"{\\"x\\": true}"}', {"a": '{"x": true}'}),
    ('{"a":" {\'x\': 1}","b":"{1, 2}","c":"{oops","d":""}',
     {"a": " {'x': 1}", "b": "{1, 2}", "c": "{oops", "d": ""}),
    ('{"text":"{\'x\': 1}"}', {"text_x": "1"}),
    ('{"a":"{\'b\': \\"{\'c\': 1}\\"}"}', {"a_b_c": "1"}),
    ('{"a":"u\'free\'","b":"None","c":"true","d":"1.10"}',
     {"a": "u'free'", "b": "None", "c": "true", "d": "1.10"}),
    ('{"a":"{1: \'x\', None: (1, 2)}"}', {"a_1": "x", "a_None": "(1, 2)"}),
    ('{"a":5,"b":5.0,"c":1.10,"d":1e5,"e":true}',
     {"a": "5", "b": "5.0", "c": "1.1", "d": "100000.0", "e": "True"}),
    ('{"a":12345678.5,"b":0.0001,"c":0.00001,"d":1e16}',
     {"a": "12345678.5", "b": "0.0001", "c": "1e-05", "d": "1e+16"}),
    ('{"a":NaN,"b":-Infinity}', {"a": "nan", "b": "-inf"}),
    ('{"a":"{{}}"}', {"a": "{{}}"}),
    ("null", {}),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_string_record(line, expected):
    assert record(line) == expected


def test_document_order_and_later_wins_in_place():
    status, obj = pv.parse_line('{"z":1,"a":{"b":2},"a_b":3,"y":4}')
    assert pv.string_record(obj) == [("z", "1"), ("a_b", "3"), ("y", "4")]


def test_prefix():
    status, obj = pv.parse_line('{"a":{"b":1}}')
    assert dict(pv.string_record(obj, "p")) == {"p_a_b": "1"}


@pytest.mark.parametrize("line,status", [
    ("", pv.BLANK), ("   ", pv.BLANK), ("\r", pv.BLANK),
    ("{bad", pv.MALFORMED), ("{'a':1}", pv.MALFORMED), ('{"a":1} junk', pv.MALFORMED),
    ('{"a":1', pv.MALFORMED),
    ("[1]", pv.NOT_OBJECT), ("5", pv.NOT_OBJECT), ('"x"', pv.NOT_OBJECT),
    ("null", pv.NULL), ('{"a":1}\r', pv.OBJECT), (' {"a":1} ', pv.OBJECT),
])
def test_line_status(line, status):
    assert pv.parse_line(line)[0] == status


@pytest.mark.parametrize("text,is_dict", [
    ("{'garage': False, 'lot': None}", True), ("{u'x': 1,}", True), ("{}", True),
    ('{"garage": false}', False), ("{1, 2}", False), (" {'a': 1}", False), ("", False),
    ("{'a': 1} tail", False), ("{{}}", False), ("{[1]: 2}", False), ("None", False),
])
def test_dict_literal(text, is_dict):
    assert (pv.dict_literal(text) is not None) == is_dict


def test_depth():
    _, obj = pv.parse_line('{"attributes":{"BusinessParking":"{\'lot\': True}"},"x":1}')
    assert pv.record_depth(obj) == 3
    _, obj = pv.parse_line('{"a":{},"b":"{}"}')
    assert pv.record_depth(obj) == 0
    assert pv.record_depth({}) == 0


def test_entries_kinds():
    _, obj = pv.parse_line('{"a":1,"b":1.0,"c":true,"d":null,"e":"{\'x\': 1}","f":[1],"g":{}}')
    kinds = {k: (kind, text, lit, size) for k, kind, text, lit, size in pv.entries(obj)}
    assert kinds == {
        "a": ("integer", "1", False, None), "b": ("float", "1.0", False, None),
        "c": ("boolean", "True", False, None), "d": ("null", "None", False, None),
        "e": ("string", "{'x': 1}", True, None), "f": ("array", None, False, None),
        "g": ("object", None, False, 0),
    }


def test_lone_surrogate_is_repaired():
    line = '{"a":"x\\ud800y"}'
    _, obj = pv.parse_line(line)
    assert pv.repair_text(obj["a"]) == "x\ufffdy"
