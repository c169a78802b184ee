import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from acreline.llm.words import Words, extract_terms
from tests.llm.corpus import words_of


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c \x00"), min_size=1),
    st.integers(1, 3),
)
def test_batch_ngrams_match_per_text_ngrams(texts, length):
    words = Words(pa.array([None, *texts], pa.string()).slice(1))
    words_by_doc = list(map(words_of, texts))
    expected = [
        " ".join(doc_words[i : i + length]).encode()
        for doc_words in words_by_doc
        for i in range(len(doc_words) - length + 1)
    ]
    assert words.sizes.tolist() == list(map(len, words_by_doc))
    assert list(words.runs(words.run_starts(length), length)) == expected


def test_extract_terms_ignores_case_punctuation_and_invalid_utf8():
    # The second text is deliberately not UTF-8.
    texts = pa.array(["“École”—N°5, ok_go!".encode(), b"cut\xffoff"]).view(pa.string())
    words = extract_terms(texts)
    assert (
        b" ".join(words.runs(words.run_starts(1), 1)).decode()
        == "école n 5 ok go cut off"
    )
