"""Passwords, keys and other secrets in texts, by known formats and by token efficiency.

Known formats are found by their patterns.  Random strings of unknown format show
in how a tokenizer copes with them: its vocabulary holds what people write often,
so prose, names and paths take few tokens, while a random string falls apart into
tokens of one or two characters.  Long strings with few characters per token are
reported, unless they are digests or identifiers, which look random but are public.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

# A name, = or :, and the value (group 2).
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 8
# Runs are matched as a whole, so a least length in the pattern drops the short ones.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = "assign", "access", "hex", "random"

# Base64, URL-safe base64 and the like.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
#: Random strings have about 1.3 characters a token, names and paths 3 or more.
RANDOM_CHARS_PER_TOKEN = 2.0
# Digests by their usual lengths (MD5, SHA-1, SHA-2), and UUIDs.
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", re.IGNORECASE)
# Numbers, words, dates and versions joined by punctuation: order_items-v2, 2024-01-03T10-22-33Z.
IDENTIFIER = re.compile(r"(?:[0-9]*+(?:[A-Z]*+|[A-Z]?[a-z]*+)[0-9]*+[A-Za-z]?(?:[/_+=-]++|$))++")
TOKEN_SPLIT = r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+"


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("secret-scan", pat_str=TOKEN_SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a string without blanks is neither digest nor identifier, and takes many tokens."""
    kinds = sum(any(map(test, string)) for test in (str.isupper, str.islower, str.isdigit))
    if kinds < 2 or DIGEST.fullmatch(string) or IDENTIFIER.fullmatch(string):
        return False
    return len(string) < RANDOM_CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(string))


def spans(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """kind, start and end (exclusive, in characters) of each secret, by start and kind."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_KEY.finditer(text)]
    known = sorted((start, end) for _, start, end in found)
    at = reach = 0  # known spans before the candidate's end, and how far they go
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][1])
            at += 1
        if reach <= m.start() and looks_random(m[0], vocabulary):
            found.append(("random", *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and secrets, an array of (kind, start, end), of every row's whole text.

    Positions count characters (code points) and ends are exclusive.  Kinds are
    ``assign`` (a value given to a password, token or key), ``access`` (access
    key ids), ``hex`` (32 or more hexadecimal digits) and ``random`` (by token
    efficiency under the vocabulary in ``ranks_file``, where no other kind is).

    A null or empty text has no secrets.  Each row is read on its own: repeated
    rows and null identifiers stay as they are, other columns are dropped, and
    an empty table gives an empty result.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(lines)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in spans(text or "", vocabulary)]
                     for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": found})

    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {id_type}, secrets array<struct<kind string, start long, end long>>")


def summarize_secrets(found: DataFrame) -> DataFrame:
    """Counts and comparable texts of find_secrets: n_assign, n_access, n_hex, base_sha256 and spans.

    ``spans`` lists kind:start:end of all secrets; base_sha256 is the digest of
    that list without the kind ``random``.
    """
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def secrets_job(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Secrets in all documents; the vocabulary defaults to the one in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return summarize_secrets(find_secrets(spark.read.parquet(f"{folder}/documents.parquet"), ranks_file))
