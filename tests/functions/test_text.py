import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.functions.text import element, first_token, split
from tests.support.compare import collect_rows

TEXTS = st.lists(st.text(" .|\\\t\n\u00a0a🧊", max_size=8), min_size=30, max_size=60)


@given(TEXTS, st.sampled_from([" ", ".", "|", "\\", " ."]))
def test_tokens_match_python_split(table, texts, separator):
    tokens = split("x", separator)
    token_columns = [
        first_token("x", separator),
        element(tokens, 2),
        element(tokens, -1),
    ]
    actual = collect_rows(table(x=[*texts, None]).select(tokens, *token_columns))
    expected = [text.split(separator) for text in texts]
    assert actual[:-1] == [
        (t, t[0], t[2] if len(t) > 2 else None, t[-1]) for t in expected
    ]
    assert actual[-1] == (None,) * 4


def test_rejects_empty_separator(spark):
    with pytest.raises(ValueError, match="separator"):
        split("x", "")
