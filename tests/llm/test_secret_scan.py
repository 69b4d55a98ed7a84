"""Secret scanning and redaction tests. All credentials are synthetic."""

import hashlib
import random
import re

from tablewright.llm.secret_scan import document_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support.compare import collect_rows, collect_values

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef" * 2
BARE_KEY = "MadeUp/Key" * 4

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def high_confidence_spans(text: str) -> list[str]:
    matches_by_kind = {
        "assign": [
            match
            for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return [
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    ]


def detected_secrets(spark, texts, **options):
    scanned_rows = (
        scan_secrets(documents(spark, texts), **options).orderBy("doc_id").collect()
    )
    return [
        [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in scanned_rows
    ]


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n\n",
        "😀",
    ]
    parts += ["é", "abc", "x.y-z_12", HEX, HEX[:20], ACCESS_KEY_ID, "AKIA"]
    parts += ["user=", "http://h", "token="]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    documents(spark, [*texts, None]).write.parquet(str(tmp_path / "documents.parquet"))

    actual = sorted(collect_rows(document_secrets(spark, str(tmp_path))))
    for text, (_, *counts, digest, spans) in zip([*texts, ""], actual, strict=True):
        expected = high_confidence_spans(text)
        kinds = [span.partition(":")[0] for span in expected]
        assert counts == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
    assert all(sum(row[column] for row in actual) > 50 for column in (1, 2, 3))


def test_low_confidence_spans_require_nearby_complementary_span_in_same_paragraph(
    spark,
):
    cases = {
        "user=kim": [],
        "pwd=1234": [],
        BARE_KEY: [],
        "user=kim at https://db.example": [],
        "user=kim\n\npwd=1234": [],
        "user=kim" + " " * 201 + "pwd=1234": [],
        "user=kim"
        + " " * 200
        + "pwd=1234": [("login", "user=kim"), ("passcode", "pwd=1234")],
        f"😀 {ACCESS_KEY_ID}\n{BARE_KEY}": [
            ("access", ACCESS_KEY_ID),
            ("key", BARE_KEY),
        ],
        "host: db password=short": [
            ("host", "host: db"),
            ("passcode", "password=short"),
        ],
        "pg://kim:pw@db:5432/x": [
            ("url", "pg://kim:pw@db:5432"),
            ("userinfo", "kim:pw"),
        ],
    }
    assert detected_secrets(spark, cases) == list(cases.values())


def test_proximity_matching_is_exact_across_bucket_boundaries(spark):
    cases = [(offset, gap) for offset in range(0, 24, 5) for gap in range(7, 15)]
    texts = [
        " " * offset + "user=a_rather_long_name" + " " * gap + "pin=1234"
        for offset, gap in cases
    ]
    assert list(map(len, detected_secrets(spark, texts, reach=10))) == [
        2 * (gap <= 10) for _, gap in cases
    ]


def test_spans_report_roles_of_linked_spans(spark):
    text = f"{ACCESS_KEY_ID} {HEX} https://store.example\n\n{HEX}"
    (row,) = scan_secrets(documents(spark, [text])).collect()
    linked_roles = [span.partners for span in row.secrets]
    assert linked_roles == [["secret"], ["endpoint", "identifier"], ["secret"], []]


def test_redaction_masks_values_once_and_rescan_finds_no_secrets(spark):
    texts = [
        f'é token = "{HEX}" 😀 {ACCESS_KEY_ID}.',
        "user=kim pwd=1234",
        "user=kim",
        None,
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    assert collect_values(redacted_df.orderBy("doc_id"), "text") == [
        'é token = "[REDACTED]" 😀 [REDACTED].',
        "user=[REDACTED] pwd=[REDACTED]",
        "user=kim",
        None,
    ]
    assert collect_values(scan_secrets(redacted_df), "secrets") == [[]] * 4


def test_edge_case_rows(spark):
    clean_docs = with_clashing_columns(documents(spark, edge_case_rows()))
    assert_rows_preserved(clean_docs, redact_secrets(clean_docs))
    rows = [(1, HEX), (1, HEX), (1, f"{HEX} {HEX}"), (None, HEX), (3, None)]
    rows += [(2, f"{HEX} " * 50_000)]
    docs = with_clashing_columns(documents(spark, rows))
    scanned_df = scan_secrets(docs)
    assert_rows_preserved(docs, scanned_df)
    assert sorted(map(len, collect_values(scanned_df, "secrets"))) == [
        0,
        1,
        1,
        1,
        2,
        50_000,
    ]


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
