"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

from tablewright.cluster import create_local_df

# Names the operators use for internal columns, plus some that need quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "digest",
    "copy",
    "count",
    "size",
    "content",
    "node",
    "start",
    "length",
    "bucket",
    "class",
    "label",
    "spans",
    "a.b",
    "x y",
)


def random_text(seed: int, n_words: int, vocab_size: int = 3_000) -> str:
    """Generate a text of random words from a synthetic vocabulary."""
    syllables = [
        "ba",
        "do",
        "fe",
        "gu",
        "ha",
        "jo",
        "ke",
        "mu",
        "na",
        "po",
        "re",
        "su",
        "vé",
        "wa",
    ]
    rng = random.Random(seed)

    def build_word(word_id: int) -> str:
        quotient, index = divmod(word_id, len(syllables))
        return syllables[index] + (build_word(quotient) if quotient else "")

    return " ".join(build_word(rng.randrange(vocab_size)) for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with out-of-vocabulary words."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame from texts (with sequential ids) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return create_local_df(spark, pa.Table.from_pylist(records, schema))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate ids and rows."""
    return [
        (1, random_text(1, 60), "a"),
        (1, random_text(1, 60), "a"),
        (2, random_text(2, 80), "b"),
        (2, random_text(3, 40), "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\n", "b"),
        (-6, "one", None),
        (7, random_text(4, 30_000), "a"),
        (2**62, random_text(2, 80), "c"),
        (8, "ÄÖ 😀 漢字 text\r\nend\x00", "c"),
        (None, random_text(5, 50), "b"),
        (None, random_text(1, 60), "c"),
        (None, None, None),
    ]


def with_clashing_columns(docs):
    """Add a map column for each name in ``CLASHING_NAMES``."""
    return docs.selectExpr(
        "*", *(f"map('kept', doc_id) AS `{name}`" for name in CLASHING_NAMES)
    )


def assert_rows_preserved(docs, result) -> None:
    """Assert that ``result`` has exactly the rows of ``docs``, ignoring appended columns."""
    quoted_columns = [f"`{name}`" for name in docs.columns]
    assert result.columns[: len(quoted_columns)] == docs.columns
    assert sorted(map(repr, result.select(quoted_columns).collect())) == sorted(
        map(repr, docs.collect())
    )
