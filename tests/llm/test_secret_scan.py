"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from railtally.llm import jobs
from railtally.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    to_multiset,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "\n",
    "AKIA",
    "X1" * 8,
    "0a" * 6,
    "é😀",
    "+",
    "${",
    "}",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def added(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in scan_text(text)
        if span.kind in ("literal", "constant")
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_lexer_does_not_affect_regex_matches(text):
    assert [
        span[:3] for span in scan_text(text) if span.kind not in ("literal", "constant")
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "template",
    [
        'db_pwd = "%s"',
        "const clientSecretValue = `%s`;",
        '{"user": "ann", "passphrase": "%s"}',
        "credentials: %s  # production",
        "export AWS_SECRET_ACCESS_KEY=%s",
        "$settings['smtp_pass'] = '%s';",
        "'privateKey' => '%s',",
        'signingKey := "%s"',
        'password: str = "%s"',
        'let token: &str = "%s";',
        "<password>%s</password>",
        '#define WIFI_PASSWORD "%s"',
        "mysql --password %s",
        'source.setPassword("%s");',
        'connect(host="db", pwd="%s")',
        "- name: DB_PASSWORD\n  value: %s",
        '<add key="ApiKey" value="%s"/>',
        'private_key = """%s"""',
        "It's set so: pwd = '%s', isn't it?",
        'line = "Server=db;Pwd=%s;Port=1"',
        "note: pwd=%s",
        'note: pwd="%s"',
        "note: pwd = %s",
        "a=b=c=d=e=f=pwd=%s",
        """a = '''b = "c = 'd = `e=pwd=%s`'" '''""",
        'char pwd[] = "%s";',
        'static char pwd[32] = {"%s"};',
        'var pwd string = "%s"',
        'Dim pwd As String = "%s"',
        'pwd: Optional[str] = "%s"',
        'pwd: str | None = "%s"',
        'pwd = (\n    "%s"\n)',
        '{"pwd": ["%s"], "user": "Ann-1234"}',
        '{"pwd":\n    "%s",\n "user": "Ann-1234"}',
        "private_key: |\n  %s\nuser: Ann-1234",
        "a: |\n b: 1\n c: >-\n  private_key: |\n   %s\n  user: Ann-1234",
        pytest.param("pwd" + " " * 5000 + '= "%s"', id="far from its name"),
        pytest.param("pwd" + "_long" * 1000 + ' = "%s"', id="long name"),
        pytest.param("--pwd" + "-long" * 1000 + " %s", id="long option"),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(template):
    assert added(template % "t0p!Kq#77z") == [("literal", "t0p!Kq#77z")]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "k9!x2Lq0"\nb = a\npwd = b', [("constant", "k9!x2Lq0")]),
        (
            'head = "k9!x"\ntail = "2Lq0"\npwd = head + tail + "#"',
            [("constant", "k9!x"), ("constant", "2Lq0"), ("literal", "#")],
        ),
        ("BASE=k9x2Lq0\nDB_PWD=${BASE}", [("constant", "k9x2Lq0")]),
        (
            'v = "k9!x2Lq0"\nauth = f"Basic {v}"',
            [("constant", "k9!x2Lq0"), ("literal", "Basic ")],
        ),
        ('a = "old!Value1"\na = "new!Value2"\npwd = a', [("constant", "new!Value2")]),
        ('a = "old!Value1"\na = load()\npwd = a', []),
        ('a = "k9!x2Lq0"\ntitle = a', []),
        ('a = "k9!x2Lq0"\npwd = (a)', [("constant", "k9!x2Lq0")]),
        ('pwd = "k9!x" "2Lq0"', [("literal", "k9!x"), ("literal", "2Lq0")]),
        ('pwd = ("k9!x"\n       "2Lq0")', [("literal", "k9!x"), ("literal", "2Lq0")]),
        ("DB_PWD=correct_horse_battery", [("literal", "correct_horse_battery")]),
        ("private_key: |\n  Ab1/\n\n  Cd2+\nnext: 1", [("literal", "Ab1/\n\n  Cd2+")]),
    ],
)
def test_resolves_constants_to_literals(text, expected):
    assert added(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'pwd = os.environ["DB_PWD"]',
        "pwd = read_password()",
        "pwd = settings.database_pwd",
        'pwd = "${DB_PWD}"',
        'pwd = "<your password>"',
        'pwd = "********"',
        'password_file = "/run/Secrets/db1"',
        'token_type = "Bearer-2"',
        'if pwd == "k9!x2Lq0": pass',
        '"credentials": {"userName1": 5}',
        "credentials:\n  Region-2: eu",
        'compass = "N0rth!West"',
        "The key: patience, and the credentials: impeccable.",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert added(text) == []


@pytest.mark.parametrize(
    "text",
    [
        "a=" * 100_000,
        'a="' + "b" * 500_000,
        'a="x"\n' + "a=a+a\npwd=a\n" * 20_000,
        "a=" * 50_000 + "(",
        "a=${" * 50_000,
        "pwd=" * 100_000,
        "pwd=" * 100_000 + "example",
        "a" + "[0]" * 100_000 + "-" * 200_000 + ".setA" * 50_000,
        "a: " * 100_000,
        "a=(" * 100_000,
        "".join(f"{' ' * depth}a: |\n" for depth in range(1500)),
    ],
    ids=lambda text: f"{text[:8]!r} to {text[-8:]!r}",
)
def test_scans_adversarial_input_in_linear_time(text):
    assert len(scan_text(text)) <= 1


def test_span_covers_entire_regex_match():
    assert [span[:4] for span in scan_text("token=abcdef")] == [("assign", 0, 12, 6)]


@pytest.mark.parametrize("filler", [10, 256, 100_000])
def test_classifies_values_without_truncation(filler):
    value = "A" * filler + "k9!x2Lq0"
    assert added(f'pwd = "{value}"') == [("literal", value)]
    assert (
        added(f'pwd = "{value} example"')
        == added(f'a = "{"A" * filler}"\npwd = a + "A"')
        == []
    )


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, None),
        (2, ""),
        *[(None, f"😀 token={'0a' * 15} end")] * 2,
        (3, f"{long_text} pwd='k9!x2Lq0'"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "secrets")
    scanned = find_secrets(docs).collect()
    spans = {
        row["doc_id"]: list(to_multiset(row["secrets"], "kind", "start", "end"))
        for row in scanned
    }
    assert spans == {
        1: [],
        2: [],
        None: [("assign", 2, 38), ("hex", 8, 38)],
        3: [("literal", len(long_text) + 6, len(long_text) + 14)],
    }
    redacted = redact_secrets(docs, "#").collect()
    assert to_multiset(redacted, "doc_id", "text") == {
        (1, None): 1,
        (2, ""): 1,
        (None, "😀 token=# end"): 2,
        (3, f"{long_text} pwd='#'"): 1,
    }
    assert_conflicting_columns_preserved(scanned + redacted)
    assert (
        find_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )


def test_job_reports_match_counts_and_digests(spark, sample_dir):
    texts = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    actual = jobs.secret_spans(spark, sample_dir).collect()
    assert len(actual) == len(texts) and any(row["spans"] for row in actual)
    for row in actual:
        expected_spans = [
            ":".join(map(str, span))
            for span in find_reference_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(","))
