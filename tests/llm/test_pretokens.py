from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from acreline.llm.pretokens import SPLIT_PATTERN, pre_tokens

PIECES = [
    *"' \n\t\xa0 \x1c\x85stmdSé日7²!-́😀",
    "  ",
    "'s",
    "'re",
    "'ve",
    "'ll",
    "'l",
    "'r",
    "e",
    "l",
]
TEXTS = (
    st.none()
    | st.text(max_size=12)
    | st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
)


def split_texts(pattern: str, texts: pa.Array) -> list[list[str]]:
    tokens, offsets = pre_tokens(pattern, texts)
    return [
        [token.decode() for token in tokens[start:end].to_pylist()]
        for start, end in pairwise(offsets)
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(TEXTS, max_size=6))
def test_batch_pretokenization_matches_per_text_regex(texts):
    expected = [regex.findall(SPLIT_PATTERN, text or "") for text in texts]
    assert (
        split_texts(SPLIT_PATTERN, pa.array(["skipped", *texts], pa.string()).slice(1))
        == expected
    )


def test_invalid_utf8_bytes_become_replacement_characters():
    # Corrupted on purpose for this test.
    texts = pa.array([b"caf\xe9 au", b"\x80lait"]).view(pa.string())
    assert split_texts(SPLIT_PATTERN, texts) == [["caf", "�", " au"], ["�", "lait"]]


def test_custom_pattern_with_capture_groups_returns_full_matches():
    assert split_texts(r"(a|b)+|\d{1,3}", pa.array(["abba12345", None])) == [
        ["abba", "123", "45"],
        [],
    ]
