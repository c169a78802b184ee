"""Compare the document parser with character-by-character reference parsers. Malformed inputs are synthetic."""

import json
from random import Random

from acreline.functions.formats import is_json_object
from tests.compare import to_tuples
from tests.tables import make_dataframe


def read_csv(text: str) -> list[dict] | None:
    rows, fields, field, state = [], [], "", "start"
    characters = text.removeprefix("\N{BYTE ORDER MARK}")
    for i, character in enumerate([*characters, "\n"]):
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, state)
            )
        elif character == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif character in ",\n":
            if character == "," or fields or state != "start":
                fields = [*fields, field]
                field = ""
                state = "start"
            if character == "\n" and fields:
                rows, fields = [*rows, fields], []
        elif characters[i : i + 2] != "\r\n":
            if character in '"\r' or state == "closed":
                return None
            field, state = field + character, "plain"
    if state == "quoted" or not rows:
        return None
    header = [name.strip(" \t\r\n").lower() for name in rows[0]]
    if (
        "" in header
        or len(set(header)) < len(header)
        or any(len(row) != len(header) for row in rows)
    ):
        return None
    return [dict(zip(header, row)) for row in rows[1:]]


def read_json_lines(text: str) -> list[dict] | None:
    try:
        records = [
            json.loads(line, object_pairs_hook=tuple)
            for line in text.replace("\r\n", "\n").split("\n")
            if line
        ]
    except ValueError:
        return None
    for pairs in records:
        if not isinstance(pairs, tuple) or len(dict(pairs)) < len(pairs):
            return None
        if not all(value is None or isinstance(value, str) for _, value in pairs):
            return None
    return [dict(pairs) for pairs in records]


def damaged(rng: Random, text: str, noise_tokens: list[str]) -> str:
    offset = rng.randrange(2 * len(text) + 1)
    return (
        text
        if offset > len(text)
        else text[:offset]
        + rng.choice(noise_tokens)
        + text[offset + rng.randrange(2) :]
    )


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n']
    invalid = [
        None,
        "",
        "[]",
        '"{}"',
        "{",
        "{} {}",
        "{},{}",
        '{},"x"]',
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    df = make_dataframe(spark, "text string", [(text,) for text in valid + invalid])
    assert {
        text
        for text, is_object in to_tuples(df.select("text", is_json_object(df.text)))
        if is_object
    } == set(valid)
