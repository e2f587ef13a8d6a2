"""Secrets in invented texts; every credential here is made up for the test."""

import re

import pytest

from slicewise.llm.secrets import find_secrets, secret_spans


def found(text):
    return [(kind, text[start:end]) for start, kind, end in secret_spans(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('db_pw = "hunter2-Zx9q!"\nDB_PASSWORD = db_pw', ["hunter2-Zx9q!"]),
        ('part = "Zx9qLm2"\nauth_key = part + "77aaQp"', ["Zx9qLm2", "77aaQp"]),
        ("password: str = 'Tr0ub4dor&3xy'", ["Tr0ub4dor&3xy"]),
        ("aws:\n  secret_access_key: wJalrXUt/K7MDENG\n", ["wJalrXUt/K7MDENG"]),
        ("The key: it is simple. A token: of love", []),
        ('token_url = "https://host.test/a1B2"', []),
        ('password = os.environ["PASSWORD_VALUE1"]', []),
        ('password = "${DB_PASSWORD_1}"', []),
        ('title = "Zx9qLm277aaQp"', []),
    ],
)
def test_literals_behind_sensitive_names(text, expected):
    assert found(text) == [("literal", value) for value in expected]


def test_known_forms_match_plain_scans():
    text = (
        'é😀 Token = "abcdefghijkl" API-key secret:short password=token: abcdefghijklmnop '
        "AKIA12345678901234 AKIA1234 0123456789abcdef0 0123456789ABCDEF apikey=aaaaaaaaaaaa"
    )
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    plain = [("assign", m[0]) for m in re.finditer(pattern, text, re.I | re.A) if len(m[2]) >= 12]
    plain += [("access", m[0]) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    plain += [("hex", m[0]) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    assert sorted(f for f in found(text) if f[0] != "literal") == sorted(plain)
    assert len(plain) == 4


def test_odd_rows(spark):
    grown = 'a = "Zx9!Lm2qq"\n' + "a = a + a\n" * 20_000 + "pwd = a"
    rows = [(1, None, "x"), (1, None, "x"), (2, "", None), (3, grown, "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, secrets string")
    got = {(r.row.doc_id, r.row.secrets): [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got[1, "x"] == got[2, None] == []
    assert got[3, "z"] == [(5, "literal", 14)]
    assert find_secrets(docs.limit(0)).count() == 0
