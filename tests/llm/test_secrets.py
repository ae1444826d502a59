"""Test secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from quotelake.llm.queries import find_secrets
from quotelake.llm.secrets import (
    NOVEL,
    SecretScanner,
    learn_identifiers,
    redact_secrets,
    scan_secrets,
)
from tests.compare import collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

SCANNER = SecretScanner()
CODE = "import os\n\ndef connect(settings):\n    client = Client(settings.host)\n    "
SECRET_TEMPLATES = [
    'signing_key = "{}"',
    "Authorization: Bearer {}",
    '{{"clientCredential": "{}"}}',
    "the passphrase is {} until Friday",
    "postgres://loader:{}@database.invalid/market",
    "-----BEGIN PRIVATE KEY-----\n{}\n-----END",
]
NON_SECRET_TEXTS = [
    "auth = getDefaultAccessTokenProvider()",
    'signing_key = "your_signing_key_here"',
    "session_cookie: xxxxxxxxxxxxxxxxxxxxxxxx",
    "credential = DATABASE_ADMIN_PASSWORD",
    "The key misunderstanding was the author Wolfeschlegelstein.",
]


def random_string(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_novel_secrets(text, scanner=SCANNER):
    return [
        text[span.start : span.end]
        for span in scanner.spans(text)
        if span.kind == NOVEL
    ]


def test_fixed_formats_match_reference_regexes():
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    parts = ["Token", "API_KEY", "toKen", "passwd", "=", ": ", '"', " ", "\n", "😀é"]
    parts += ["AKIA", "0123456789", "abcdef", "Z9"]
    rng, seen_kinds = random.Random(0), set()
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=30))
        matches = [
            (kind, min_length, match)
            for kind, pattern, min_length in patterns
            for match in re.finditer(pattern, text)
        ]
        spans = [
            (kind, *match.span(1))
            for kind, min_length, match in matches
            if len(match[1]) >= min_length
        ]
        assert [
            span[:3] for span in SCANNER.spans(text) if span.kind != NOVEL
        ] == sorted(spans, key=lambda s: s[1])
        seen_kinds |= {kind for kind, _, _ in spans}
    assert len(seen_kinds) == 3


@pytest.mark.parametrize(
    "context", ["", CODE, generate_text(1, 300) + " é\n"], ids=["bare", "code", "prose"]
)
def test_only_high_entropy_strings_in_sensitive_contexts_are_novel(context):
    for seed, template in enumerate(SECRET_TEMPLATES):
        secret = random_string(seed)
        assert find_novel_secrets(context + template.format(secret)) == [secret]
        assert find_novel_secrets(f"{context}build = {secret}") == []
    assert [
        text for text in NON_SECRET_TEXTS if find_novel_secrets(context + text)
    ] == []


@pytest.mark.parametrize(
    "context", ["", CODE, generate_text(1, 300) + " é\n"], ids=["bare", "code", "prose"]
)
def test_detects_short_secrets_without_flagging_common_words(context):
    for secret in ("X7k9Qm2Lp4", "aB3$xK9!mQ", "Zq7#Xv9!", "Q7$zK9"):
        for template in (
            "pwd={}",
            "password={}",
            "postgres://loader:{}@database.invalid",
        ):
            assert find_novel_secrets(context + template.format(secret)) == [secret]
    non_secrets = (
        "auth = default",
        "key: username",
        "pwd=changeme",
        "session = request",
        "the key moment!",
    )
    assert [text for text in non_secrets if find_novel_secrets(context + text)] == []


def test_detects_secret_after_consecutive_keywords():
    assert find_novel_secrets(f"the auth password is {random_string(2)}") == [
        random_string(2)
    ]


def test_context_suppresses_identifiers_but_not_repeated_secrets():
    line = "key = zyxQuvWokJib_fuzXaqPyv"
    assert find_novel_secrets(line) and not find_novel_secrets(
        f"zyxQuvWokJib = 1\nfuzXaqPyv = 2\n{line}"
    )
    assert len(find_novel_secrets(f"key = {random_string(1)}\n" * 2)) == 2


def test_learned_identifiers_include_shared_words_but_not_repeated_secrets(spark):
    identifiers = "zyxquv_wokjib loadZyxquv ZYXQUV_FUZXAQ wokjibFuzxaq fuzxaq_of_wokjib"
    vocabulary = learn_identifiers(
        documents(
            spark, [(n, f"{identifiers} key=Qwrtzpl9Xcvbnm_1", "a") for n in range(5)]
        )
    )
    line = "key = fuzxaq_zyxquv_wokjib"
    assert sorted(vocabulary) == ["fuzxaq", "wokjib", "zyxquv"]
    assert find_novel_secrets(line) and not find_novel_secrets(
        line, SecretScanner(vocabulary)
    )


def test_long_texts_are_fully_scanned_and_redacted(spark):
    prefix = generate_text(3, 40_000) + " 😀 token = '"
    hex_secret = random.Random(0).randbytes(20).hex()
    corpus = documents(
        spark, [*make_edge_case_rows(), (1, f"{prefix}{hex_secret}' end", "a")]
    )
    spans = [
        (row.doc_id, *span[:3])
        for row in scan_secrets(corpus).collect()
        for span in row.spans
    ]
    assert spans == [
        (1, kind, len(prefix), len(prefix) + 40) for kind in ("assign", "hex", NOVEL)
    ]
    expected = documents(
        spark, [*make_edge_case_rows(), (1, f"{prefix}[SECRET]' end", "a")]
    )
    assert collect_rows(redact_secrets(corpus)) == collect_rows(expected)


def test_report_lists_full_matches_ordered_by_start_offset(spark, tmp_path):
    cases = [
        ("😀 Token = 'aaaaaa' secret=short", (1, 0, 0), "assign:2:17"),
        ("api_key: " + "a" * 24, (1, 0, 1), "assign:0:33,hex:9:33"),
        ("passwd=AKIA" + "A" * 16, (1, 1, 0), "assign:0:27,access:7:27"),
        ("a" * 24 + "pikey=aaaaaa", (1, 0, 1), "hex:0:24,assign:23:36"),
        ("password=X7k9Qm2Lp4", (1, 0, 0), "assign:0:19"),
        (None, (0, 0, 0), ""),
    ]
    corpus = documents(spark, [(n, text, "a") for n, (text, _, _) in enumerate(cases)])
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    report = sorted(find_secrets(spark, str(tmp_path)).collect())
    for row, (_, counts, expected_spans) in zip(report, cases, strict=True):
        assert row[1:5] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith(NOVEL)
            )
            == expected_spans
        )
    assert report[4].spans == "assign:0:19,novel:9:19"
