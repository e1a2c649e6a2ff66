"""Training-token files: whole documents as token ids in ORC, in document order.

ORC stores the ids with integer run-length encoding, cut into stripes that
separate tasks read in parallel.  Every stripe has row indexes and a Bloom
filter on ``doc_id``, so a reader that wants some documents skips the rest of
the file by its metadata.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from quayside.llm.id_lists import KnownStrings, gather, join_lists, lists, replace_lists, text_slices
from quayside.llm.word_hashes import free_text_memory
from quayside.session import fresh_folder

STRIPE_BYTES = 16 << 20
#: Rows per entry of a stripe's index.
INDEX_ROWS = 1000

#: Parts of words remembered per Python worker, about 30 bytes each, before starting afresh.
REMEMBERED_PARTS = 1_000_000

_LETTERS = "a-z\u00df-\u00f6\u00f8-\u00ff"
# How the tokenizer cuts a word before merging: contractions, letters, single digits, the rest.
_PARTS = rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+"
# Other characters may be normalised or cut in ways that only the tokenizer knows.
_UNUSUAL = "[^\\x00-\\x7f\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]"


class WordEncoder:
    """A lower-casing BPE tokenizer with word ends, applied once per distinct part of a word.

    No token spans white space, nor two parts of a word.  Words with characters
    beyond ASCII and western European letters go through the tokenizer as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # a text can't smuggle in control tokens
        model = json.loads(definition)["model"]
        self.is_end = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.is_end[[number for token, number in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
        self.parts = KnownStrings(self._encode_parts, REMEMBERED_PARTS)

    def _encode_parts(self, parts: list[str]) -> pa.ListArray:
        parts = [part or " " for part in parts]
        known = [part for part in parts if part != " "]
        joined = [" ".join(known[at:at + 200]) for at in range(0, len(known), 200)]
        ids = np.concatenate([np.zeros(0, "int32"), *(np.array(one.ids, "int32") for one in self._encode(joined))])
        sizes = np.zeros(len(parts), "int64")
        ends = np.flatnonzero(self.is_end[ids])
        if len(ends) != len(known):
            raise ValueError("the tokenizer cuts words in another way than expected")
        sizes[[part != " " for part in parts]] = np.diff(ends, prepend=-1)
        return lists(ids, sizes)

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _words(self, words: pa.StringArray) -> pa.ListArray:
        unusual = pc.match_substring_regex(words, _UNUSUAL).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(pc.if_else(unusual, "", words)), _PARTS, r"\0 "), " ")
        parts = cut.flatten().dictionary_encode()
        places = self.parts.places(parts.dictionary)
        usual = gather(self.parts.ids, places[parts.indices.to_numpy()], cut.offsets.to_numpy())
        if not unusual.any():
            return usual
        return replace_lists(usual, unusual, join_lists([one.ids for one in self._encode(words.filter(pa.array(unusual)).to_pylist())]))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of every text; there must be no nulls."""
        split = pc.split_pattern(pc.replace_substring_regex(texts, r"[\t\n\x0b\f\r]", " "), " ")
        words = split.flatten().dictionary_encode()
        return gather(self._words(words.dictionary), words.indices.to_numpy(), split.offsets.to_numpy())


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, target: str, tokenizer_file: str, end_id: int) -> None:
    """Write doc_id, n_tokens, file_start and tokens of every document below ``target``.

    Files hold ascending ranges of doc_id, and rows ascend within a file.
    ``end_id`` closes every document; file_start counts the ids before it in its
    file.  A null or empty text is the end id alone.  Null identifiers come
    first; rows that repeat an identifier all stay, side by side.  Other columns
    are dropped, and an empty table writes no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        encoder, start = _encoder(definition), 0
        for batch in batches:
            for rows in text_slices(batch):
                found = encoder.encode(rows.column("text"))
                sizes = found.value_lengths().to_numpy() + 1
                tokens = np.insert(found.flatten().to_numpy(), found.offsets.to_numpy()[1:] - found.offsets[0].as_py(), end_id)
                starts = start + np.cumsum(sizes, dtype="int64") - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(starts), lists(tokens, sizes)],
                                                 ["doc_id", "n_tokens", "file_start", "tokens"])
                del found, tokens
                free_text_memory()

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"doc_id {id_type}, n_tokens long, file_start long, tokens array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.row.index.stride", INDEX_ROWS).option("compression", "zstd").orc(target))


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens.

    Only the totals of the files, one row each, are ordered in one place.
    """
    rows = spark.read.orc(target).select("*", F.col("_metadata.file_path").alias("path"))
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("path").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total"))
             .select("path", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_before")))
    return rows.join(files, "path").select(
        "doc_id", (F.col("file_before") + F.col("file_start")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""
    id_type = tokens.schema["doc_id"].dataType.simpleString()

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids, offsets = tokens.values.to_numpy().astype("<u4", copy=False), tokens.offsets.to_pylist()
            crc = [zlib.crc32(ids[first:last]) for first, last in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksum, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                    end_id: int = 2) -> DataFrame:
    """Write the token files of all documents, read them back and return their checksums."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = fresh_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, tokenizer_file, end_id)
    return token_checksums(read_token_files(spark, target))
