"""Tests for strict JSON and CSV field parsing against the Python standard library."""

import csv
import io
import json
import re

from gradewatch.functions.csv_text import split_csv_line
from gradewatch.session import create_small_df


def _parse_strict_json_object(text: str) -> dict | None:
    def reject_constant(token: str):
        raise ValueError(token)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _to_float_or_none(value) -> float | None:
    if type(value) is str and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
    ):
        return float(value)
    return float(value) if type(value) in (int, float) else None


def _make_corrupted_json(rng) -> list[str]:
    """Generate synthetic JSON strings with up to three random mutations each, plus edge cases."""
    templates = [
        r'{"s":"a\"b:\\","n":-1.5e2,"b":true,"m":{"x":1,"y":0.25}}',
        r' { "m" : {"x":"1", "x":2}, "b":"Yes", "n":" 3 ", "s":":é\u00e9", "s":null } ',
        '{"m":{"x":1,"x":2},"n":1,"n":null,"b":false}',
        '{"n":[1,{"s":"x"}],"other":{},"b":0}',
    ]
    tokens = [
        *"{}[]\",:\\ \t\n01.e-xsnb'",
        "null",
        "NaN",
        "true",
        '"s":',
        '],"items":[',
        "{}",
    ]
    texts = []
    for _ in range(6000):
        text = rng.choice(templates)
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *tokens])
                + text[offset + rng.randrange(3) :]
            )
        texts.append(text)
    return texts + [
        '{}],"items":[{}',
        "{},{}]}",
        '{"n":1e999}',
        '{"s":"' + '\\"' * 50_000,
    ]


def test_csv_round_trip_preserves_fields(spark, rng):
    def make_random_field() -> str:
        return "".join(rng.choices('a," é\\', k=rng.randrange(5)))

    rows = []
    for _ in range(1000):
        fields = [make_random_field() for _ in range(rng.randrange(1, 6))]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        rows.append({"line": buffer.getvalue(), "cells": fields})
    lines_df = create_small_df(spark, rows, "line string, cells array<string>")
    for expected, actual in lines_df.select("cells", split_csv_line("line")).collect():
        assert actual == expected
