"""Secrets against the plain patterns.  All credentials here are made up for the test."""

import os
import random
import re

import pytest

from quayside.llm import secret_scan

RANDOM_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def made_up_key(seed: int, size: int = 32) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(RANDOM_CHARS) for _ in range(size))


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(ranks_file):
    with open(ranks_file, "rb") as file:
        return secret_scan._vocabulary(file.read())


def plain_spans(text):
    """Every match of the unrestricted patterns, the short ones dropped afterwards."""
    found = [("assign", *m.span()) for m in secret_scan.ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda span: (span[1], secret_scan.KINDS.index(span[0])))


def test_known_formats(vocabulary):
    parts = ["password", "Token", "API_key", "apikey", "secret", "=", " : ", "  =", '"', "'", "AKIA", "AKIAAKIA", "Q2" * 6, "ab12" * 4,
             "0f" * 16, "é", "ſecret", " ", "\n", "short", "x" * 9, "日本"]
    draw = random.Random(3)
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 14)))
        assert [s for s in secret_scan.spans(text, vocabulary) if s[0] != "random"] == plain_spans(text), text


def test_random_strings_and_what_only_looks_like_them(vocabulary):
    found = [secret_scan.looks_random(made_up_key(seed, size), vocabulary) for size in (20, 24, 40) for seed in range(300)]
    assert sum(found) / len(found) > 0.99
    for plain in ("customer_recommendations_2024", "getElementsByClassName2", "src/main/java/org/example/FooBar2",
                  "2024-01-03T10-22-33Z-report", "550e8400-e29b-41d4-a716-446655440000", "9E107D9D372BB6826BD81D3542A419D6",
                  "12345678901234567890123", "ISO-8859-1-windows-1252", "a" * 5000, "1" * 5000 + "-", "7a" * 20):
        assert not secret_scan.looks_random(plain, vocabulary), plain


def test_find_secrets(spark, ranks_file):
    key = made_up_key(1)
    texts = [f"é {key} end", f'token = "{key}"', None, "", "nothing here", "x" * 300_000 + f" {key}"]
    schema = "doc_id long, text string, secrets int, spans string, lang string"
    rows = [(i, text, 1, "s", None) for i, text in enumerate(texts)] + [(1, texts[1], 1, "s", None), (None, texts[0], None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    found = secret_scan.summarize_secrets(secret_scan.find_secrets(docs, ranks_file))
    listed = sorted(((r.doc_id, r.spans, r.n_assign) for r in found.collect()), key=repr)
    assert listed == sorted([(0, "random:2:34", 0), (1, "assign:0:41", 1), (1, "assign:0:41", 1), (2, "", 0), (3, "", 0), (4, "", 0),
                             (5, "random:300001:300033", 0), (None, "random:2:34", 0)], key=repr)
    assert secret_scan.find_secrets(docs.limit(0), ranks_file).count() == 0
