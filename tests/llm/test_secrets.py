"""Secret scanning on made-up credentials; none of them ever worked anywhere."""

from __future__ import annotations

import base64
import random
import re

import pytest

from keyed_export.llm import secrets

CODE = 'def connect(host, port):\n    client = Client(host=host, port=port)\n    %s\n    return client.session()\n'


def plain_spans(text):
    """The three patterns as they are stated, with short matches dropped afterwards."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(((assign, 2, 12), ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16)))
             for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return [(secrets.KINDS[k], start, end) for start, k, end in sorted(found)]


@pytest.fixture(scope="module")
def texts():
    hexed, key = "0f" * 12, "AKIA" + "X7" * 8
    texts = [f'token = "{hexed}"', f"é {key} API_KEY:'{key}' apikey={hexed}", "secret: token: abcdefghijkl", "ſecret=abcdefghijklmn", "PassWord  =  short"]
    texts += ["", None, "token" * 30_000, f"{hexed} " * 500, "a" * 200_000, f"token={'Ab1' * 50_000}", "AKIA" * 5 + " secret = = x", "password=\nabcdefghijklmnop"]
    return texts


def test_known_patterns_and_positions(spark, texts):
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, texts[0], 1, "x"), (0, texts[1], 1, "x")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans long, strings string").repartition(3)).collect()
    got = sorted((str(r["doc_id"]), [tuple(s) for s in r["spans"] if s["kind"] != "novel"]) for r in found)
    assert got == sorted((str(doc_id), plain_spans(text or "")) for doc_id, text, *_ in rows)


def test_random_strings_near_sensitive_words_are_found_and_words_are_not():
    rng = random.Random(4)
    meter = secrets.NoveltyMeter([])

    def found(text):
        return [s["value"] for s in secrets.sensitive_strings(text, secrets.known_spans(text)) if meter.is_novel(s["value"], s["around"])]

    made_up = [base64.b64encode(rng.randbytes(rng.choice([12, 15, 18, 30]))).decode() for _ in range(400)]
    forms = [CODE % 'client.auth("{}")', "Send it with Authorization: Bearer {} in the header.", "The password is {} until Monday, and {} was the last one."]
    caught = sum(found(forms[k % 3].replace("{}", value)) == [value] for k, value in enumerate(made_up))
    assert caught >= 0.95 * len(made_up)
    plain = ["authentication", "documentation", "https://example.com/login", "internationalisation", "xxxxxxxxxxxxxxxx", "client.session", "your-secret-here"]
    assert not any(found(form.replace("{}", word)) for form in forms for word in plain)
    assert not found(f"A {made_up[0]} far from any such word.")


def test_a_table_of_secrets_and_an_empty_one(spark):
    value = base64.b64encode(random.Random(1).randbytes(18)).decode()
    text = f"The password is {value} until Monday."
    found = secrets.find_secrets(spark.createDataFrame([(1, text)] * 3, "doc_id long, text string")).collect()
    assert [[tuple(s) for s in r["spans"]] for r in found] == [[("novel", 16, 16 + len(value))]] * 3
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
