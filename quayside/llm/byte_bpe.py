"""Byte-level BPE encoding and decoding.

A text is cut by the tokenizer's split pattern, and every piece is encoded on
its own.  Instead of replaying merges one by one, the encoder walks the piece
from left to right: an Aho-Corasick automaton over the vocabulary (bytes mapped
to Latin-1 characters) finds the longest token at a position, and the walk
falls back to shorter ones until the new token can stand next to the previous
one.  Two tokens can stand next to each other exactly if merging their joined
bytes from scratch would keep the cut between them; that answer is remembered
per pair.  Every position is entered at most once, so the work is linear in
the length of the piece, and the result equals that of the merge procedure.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from quayside.llm.id_lists import KnownStrings, gather, join_lists, replace_lists, text_slices
from quayside.llm.word_hashes import free_text_memory

# How the vocabulary's authors split a text before merging.  White space is
# Unicode's own property; the regex module's \s would add four control characters.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Pieces of text remembered per Python worker (about 30 bytes each), and pairs of tokens.
REMEMBERED_PIECES = 1_500_000
REMEMBERED_PAIRS = 400_000
# A blank before white space or the end: a cut there could divide one match of the pattern.
_LONG_GAP = " (?:[\x00-\x20\x7f-\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|$)"


class ByteBPE:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        self.text_ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        for token, rank in self.text_ranks.items():
            self.automaton.add_word(token, rank)
        self.widest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.beside: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.pieces = KnownStrings(lambda pieces: join_lists([self.encode_piece(piece.encode("utf-8").decode("latin-1")) for piece in pieces]),
                                   REMEMBERED_PIECES)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self.halves:
            whole, found = self.tokens[token], None
            for cut in range(1, len(whole)):
                left, right = self.ranks.get(whole[:cut]), self.ranks.get(whole[cut:])
                if left is not None and right is not None and max(left, right) < token \
                        and self._adjacent(left, right, token):
                    found = left, right
                    break
            self.halves[token] = found
        return self.halves[token]

    def _adjacent(self, left: int, right: int, before: int) -> bool:
        """Whether merges of a rank below ``before`` leave the cut between two tokens."""
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < before:
                return False
            # Undo the merge that came last: of equal ranks, the right one.
            undo_left = left > right
            parts = self._halves(left if undo_left else right)
            if parts is None:
                undo_left = not undo_left
                parts = self._halves(left if undo_left else right)
                if parts is None:
                    return True
            if undo_left:
                before, left = min(before, left), parts[1]
            else:
                before, right = min(before, right + 1), parts[0]

    def can_follow(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self.beside:
            if len(self.beside) > REMEMBERED_PAIRS:
                self.beside.clear()
            self.beside[pair] = self._adjacent(left, right, len(self.ranks) + 1)
        return self.beside[pair]

    def _shorter(self, token: int) -> int:
        """The next shorter token that this one starts with; -1 after a single byte."""
        found = self.shorter.get(token)
        if found is None:
            whole = self.tokens[token]
            starts = (self.ranks.get(whole[:end], -1) for end in range(len(whole) - 1, 0, -1))
            found = self.shorter[token] = next((start for start in starts if start >= 0), -1)
        return found

    def _longest(self, piece: str, at: int) -> int:
        """The longest token that starts at a position; every single byte is one."""
        size = self.automaton.longest_prefix(piece[at:at + self.widest])
        ranks = self.text_ranks
        while (token := ranks.get(piece[at:at + size], -1)) < 0:
            size -= 1  # the automaton also knows starts of tokens that are none themselves
        return token

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one match of the split pattern, given as Latin-1 characters."""
        whole = self.text_ranks.get(piece)
        if whole is not None:
            return [whole]
        sizes, beside, length = self.sizes, self.beside, len(piece)
        dead: set[int] = set()  # positions from which no valid rest exists
        path: list[int] = []
        at, previous = 0, -1
        token = self._longest(piece, 0)
        while True:
            while token >= 0:
                if at + sizes[token] not in dead:
                    fits = previous < 0 or beside.get((previous, token))
                    if fits or fits is None and self.can_follow(previous, token):
                        break
                token = self._shorter(token)
            if token >= 0:
                path.append(token)
                at += sizes[token]
                if at == length:
                    return path
                previous, token = token, self._longest(piece, at)
            else:
                dead.add(at)
                token = path.pop()
                at -= sizes[token]
                previous = path[-1] if path else -1

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        return [token for piece in self.pattern.findall(text) for token in self.encode_piece(piece.encode("utf-8").decode("latin-1"))]

    def encode_all(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of many texts (no nulls), each distinct piece of text encoded once.

        No match of the pattern spans the start of a run of white space, so texts are
        cut before blanks; the few in which that doesn't hold are encoded by themselves.
        """
        gaps = pc.match_substring_regex(texts, _LONG_GAP).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(gaps, "", texts), " ")
        offsets = split.offsets.to_numpy()
        blank = np.full(offsets[-1] - offsets[0], " ", object)
        blank[offsets[:-1] - offsets[0]] = ""  # only a text's first word has no blank before it
        words = pc.binary_join_element_wise(pa.array(blank, pa.string()), split.flatten(), "").dictionary_encode()
        cut = list(map(self.pattern.findall, words.dictionary.to_pylist()))
        pieces = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
        places = self.pieces.places(pieces.dictionary)
        of_words = gather(self.pieces.ids, places[pieces.indices.to_numpy()], np.append(0, np.cumsum([len(own) for own in cut], dtype="int64")))
        found = gather(of_words, words.indices.to_numpy(), offsets - offsets[0])
        return replace_lists(found, gaps, join_lists([self.encode(text) for text in texts.filter(pa.array(gaps)).to_pylist()])) if gaps.any() else found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@lru_cache(maxsize=1)
def _kept(lines: bytes) -> ByteBPE:
    return ByteBPE(parse_ranks(lines))


def with_tokens(docs: DataFrame, ranks_file: str, columns: dict[str, pa.DataType],
                compute: Callable[[ByteBPE, pa.ListArray], list], keep_encoder: bool = False) -> DataFrame:
    """doc_id and ``columns``, computed by ``compute(bpe, tokens)`` for some texts at a time.

    The rank file (under 1 MB) is read where the job is submitted and sent along.  A
    task never holds the tokens of a whole batch.  With ``keep_encoder``, workers keep
    what they remember (about 150 MB) for their next tasks, which is faster, but leaves
    less memory for other steps of the same application.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _kept(lines) if keep_encoder else ByteBPE(parse_ranks(lines))
        for batch in batches:
            for part in text_slices(batch):
                found = compute(bpe, bpe.encode_all(pc.fill_null(part.column("text"), "")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found, columns.values())], ["doc_id", *columns])
                del found
                free_text_memory()
        del bpe  # the worker goes on to other work, which needs the memory
        gc.collect()

    kinds = ", ".join(f"{name} {from_arrow_type(kind).simpleString()}" for name, kind in columns.items())
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, {kinds}")


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and tokens (array<int>) of every row's whole text.

    A null text counts as empty and has no tokens.  Each row is encoded on its
    own: repeated rows and null identifiers are kept as they are, other columns
    are dropped, and an empty table gives an empty result.
    """
    return with_tokens(docs, ranks_file, {"tokens": pa.list_(pa.int32())}, lambda _, tokens: [tokens])


def decode_documents(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and text of encoded rows; bytes that aren't UTF-8 become U+FFFD."""
    with open(ranks_file, "rb") as file:
        lines = file.read()
    id_type = tokens.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBPE(parse_ranks(lines))
        for batch in batches:
            texts = [bpe.decode([] if ids is None else list(ids)).decode("utf-8", "replace") for ids in batch["tokens"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    return tokens.select("doc_id", "tokens").mapInPandas(decode, f"doc_id {id_type}, text string")


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every document.

    The digests cover the decimal ids joined by blanks and the bytes that those
    ids decode to, so two tokenizer builds can be compared without their output.
    """
    def digests(bpe: ByteBPE, tokens: pa.ListArray) -> list:
        ids, ends = tokens.flatten().to_pylist(), np.append(0, np.cumsum(tokens.value_lengths().to_numpy())).tolist()
        own = [ids[first:last] for first, last in zip(ends[:-1], ends[1:])]
        return [list(map(len, own)), [hashlib.sha256(" ".join(map(str, part)).encode()).hexdigest() for part in own],
                [hashlib.sha256(bpe.decode(part)).hexdigest() for part in own]]

    return with_tokens(docs, ranks_file, {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}, digests, keep_encoder=True)


def token_digests_job(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token digests of all documents; the vocabulary defaults to the one in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks_file)
