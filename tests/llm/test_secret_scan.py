import random
import re
from dataclasses import replace

from pyspark.sql.functions import explode

from farspan.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    read_ledger,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import make_df, nulls_last_key, collect_sorted_rows
from tests.llm.by_hand import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, documents

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIAMADEUP000000"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_base_spans(text):
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    matches = [
        ("assign", 8, (m.span() for m in assignments if len(m[2]) >= 8)),
        ("access", 16, (m.span() for m in re.finditer("AKIA[A-Z0-9]+", text))),
        ("hex", 32, (m.span() for m in re.finditer("[0-9a-f]+", text))),
    ]
    spans = [
        (kind, a, b)
        for kind, min_length, offsets in matches
        for a, b in offsets
        if b - a >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_rules_match_brute_force(spark, either_join, tmp_path):
    rng = random.Random(6)
    parts = [
        "token",
        "API_Key",
        "apikey",
        "PassWd",
        "to\u212aen",
        "ſecret",
        "AKIA",
        FAKE_ACCESS_KEY,
        HEX,
    ]
    parts += [HEX[1:], "abc", "😀", "=", "=", ": ", " ", '"', "'", "\n"]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(parts, k=30)), None) for i in range(300)
    ]
    rows += [(1000 + i, f"é token = '{HEX}'", None) for i in range(150)]
    findings_df = scan_secrets(documents(spark, rows), str(tmp_path), BASE_RULES)
    expected = [(i, find_base_spans(text or "")) for i, text, _ in rows]
    assert collect_sorted_rows(findings_df) == sorted(expected, key=nulls_last_key)


def test_assignment_reports_full_span_but_checks_and_redacts_only_value(
    spark, tmp_path
):
    texts = [
        "😀 API_Key' : 'madeup00' end",
        "password=madeup0",
        "token=token: madeup00",
    ]
    docs = documents(spark, [(i, text, None) for i, text in enumerate(texts)])
    findings = collect_sorted_rows(scan_secrets(docs, str(tmp_path)))
    assert findings == [(0, [("assign", 2, 22)]), (1, []), (2, [])]
    redacted = collect_sorted_rows(
        redact_secrets(docs, str(tmp_path)), "doc_id", "text"
    )
    assert redacted == list(enumerate(["😀 API_Key' : '[REDACTED]' end", *texts[1:]]))


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    pin_rule = SecretRule("pin", "[0-9]{4}")
    key_rule = SecretRule("key", "key-[a-z]+")
    history = [("a", 1, "pin 1234"), ("b", 1, "pin 1234"), ("a", 2, "clean")]

    def scan(rules):
        versions_df = make_df(spark, history, "path string, commit int, text string")
        spans = collect_sorted_rows(
            scan_secrets(versions_df, ledger_path, rules, keys=["path", "commit"])
        )
        n_scanned = (
            read_ledger(spark, ledger_path).select(explode("rule_versions")).count()
        )
        return [row[2] for row in spans], n_scanned

    pin_spans = [("pin", 4, 8)]
    assert scan([pin_rule]) == scan([pin_rule]) == ([pin_spans, [], pin_spans], 2)
    history += [("c", 3, "pin 1234"), ("d", 3, "key-abc")]
    assert scan([pin_rule]) == ([pin_spans, [], pin_spans, pin_spans, []], 3)
    assert scan([pin_rule, key_rule]) == (
        [pin_spans, [], pin_spans, pin_spans, [("key", 0, 7)]],
        6,
    )
    assert scan([replace(pin_rule, min_length=5), key_rule]) == (
        [[], [], [], [], [("key", 0, 7)]],
        9,
    )

    read_ledger(spark, ledger_path).write.parquet(ledger_path, mode="append")
    assert scan([pin_rule]) == ([pin_spans, [], pin_spans, pin_spans, []], 18)


def test_redaction_masks_only_secrets(spark, either_join, tmp_path):
    cases = {
        f'😀 token = "{HEX}" and {FAKE_ACCESS_KEY}.': '😀 token = "[REDACTED]" and [REDACTED].',
        f"secret={HEX}.{HEX} end": "secret=[REDACTED] end",
        "see ftp://me:madeup@host/": "see ftp://me:[REDACTED]@host/",
        "Authorization: Bearer madeup-madeup-madeup": "Authorization: Bearer [REDACTED]",
        "(eyJmadeup000.eyJmadeup000.madeup000)": "([REDACTED])",
        "-----BEGIN PRIVATE KEY-----\nmadeup\n-----END PRIVATE KEY-----\n": "[REDACTED]\n",
        "token: short": "token: short",
    }
    input_df, expected_df = (
        documents(
            spark, EDGE_CASE_ROWS + [(i, text, None) for i, text in enumerate(texts)]
        )
        for texts in (cases, cases.values())
    )
    redacted_df = redact_secrets(input_df, str(tmp_path))
    assert redacted_df.dtypes == input_df.dtypes and collect_sorted_rows(
        redacted_df
    ) == collect_sorted_rows(expected_df)
    assert scan_secrets(expected_df, str(tmp_path)).filter("size(spans) > 0").isEmpty()


def test_supports_ledger_without_secret_offsets(spark, tmp_path):
    text = f"token={HEX}.x {HEX}"
    ledger_path = str(tmp_path / "ledger")
    assign_rule, _, hex_rule = (replace(rule, whole_match=False) for rule in BASE_RULES)
    findings = [
        (rule.version, *span)
        for rule in (assign_rule, hex_rule)
        for span in rule.spans(text)
    ]
    ledger_row = (
        bytes.fromhex(sha256(text)),
        [assign_rule.version, hex_rule.version],
        findings,
    )
    findings_ddl = (
        "findings array<struct<rule_version: bigint, start: bigint, end: bigint>>"
    )
    make_df(
        spark, [ledger_row], f"blob binary, rule_versions array<bigint>, {findings_ddl}"
    ).write.save(ledger_path)

    docs = documents(spark, [(0, text, None)])
    spans = [("assign", 0, 40), ("hex", 6, 38), ("hex", 41, 73)]
    assert collect_sorted_rows(scan_secrets(docs, ledger_path)) == [(0, spans)]
    assert collect_sorted_rows(redact_secrets(docs, ledger_path), "text") == [
        ("token=[REDACTED] [REDACTED]",)
    ]


def test_no_documents(spark, tmp_path):
    assert scan_secrets(documents(spark, []), str(tmp_path)).isEmpty()
