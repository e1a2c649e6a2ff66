"""Ranked full-text search with a block-max inverted index.

``build_index`` deals the documents into shards of bounded size and stores one
compressed posting list per shard and term, in blocks.  Each block keeps its
highest term count and its shortest document, which bound the score of any posting
in it, whatever the corpus grows to.

``search`` runs MaxScore in every shard.  Terms whose highest possible scores
together can't lift a document into the best k are not essential: only documents
that hold an essential term are candidates.  For those, the bounds of the blocks
they would be in are added up first, and blocks are only decompressed for
candidates that can still make it.  Each task keeps one heap per query for all its
shards, so later shards start with a high bar; the heaps are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.scratch import Scratch
from quayside.llm.word_hashes import free_text_memory, slices

SHARD_CHARS = 8 << 20
SHARD_DOCS = 4096
BLOCK_POSTINGS = 128
#: Queries are sent to the tasks in groups of about so many characters.
QUERY_CHARS = 1 << 20

# ASCII letters in lower case, digits and all bytes of other characters; anything else separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Stands for the shard itself: its documents and their lengths.
_DOCUMENTS = b""


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; null has none."""
    return (text or "").encode("utf-8").translate(_TERM_BYTES).split()


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers as bytes of seven bits each, and where each one's bytes end."""
    sizes = 1 + sum((values >> np.int64(7 * k)) > 0 for k in range(1, 9)).astype("int64")
    ends = np.cumsum(sizes)
    data = np.zeros(int(ends[-1]) if len(ends) else 0, "uint8")
    for k in range(int(sizes.max(initial=0))):
        has = sizes > k
        data[(ends - sizes)[has] + k] = (values[has] >> np.int64(7 * k)) & 127 | np.where(sizes[has] > k + 1, 128, 0)
    return data, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The integers that ``pack`` made into these bytes."""
    if not len(data):
        return np.zeros(0, "int64")
    starts = np.append(0, np.flatnonzero(data < 128)[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype("int64") << (7 * place), starts)


def index_shard(texts: list[str | None]) -> tuple[np.ndarray, list[bytes], np.ndarray, list[bytes], list[bytes]]:
    """Lengths of the texts, then per term: the term, its number of texts, its blocks and its postings.

    A posting is the distance to the list's previous text and the count of the
    term.  A block is four integers: its last text, highest count, shortest
    length, and the end of its postings.
    """
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    coded = [np.fromiter(map(numbers.__getitem__, terms(text)), "int64") for text in texts]
    lengths = np.array([len(part) for part in coded], "int64")
    pairs, counts = np.unique(np.concatenate(coded) * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    if not len(pairs):
        return lengths, [], np.zeros(0, "int64"), [], []
    term, doc = np.divmod(pairs, len(texts))
    sizes = np.bincount(term)
    firsts = np.cumsum(sizes) - sizes
    gaps = np.diff(doc, prepend=0)
    gaps[firsts] = doc[firsts]
    data, ends = pack(np.column_stack([gaps, counts]).ravel())
    ends = ends[1::2]
    place = np.arange(len(pairs)) - firsts[term]
    starts = np.flatnonzero(place % BLOCK_POSTINGS == 0)
    lasts = np.append(starts[1:], len(pairs)) - 1
    list_starts = np.append(0, ends[firsts[1:] - 1])
    blocks = np.column_stack([doc[lasts], np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[doc], starts),
                              ends[lasts] - list_starts[term[starts]]]).astype("<i8")
    cut = lambda whole, bounds: [whole[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    block_bounds = np.append(0, np.cumsum(-(-sizes // BLOCK_POSTINGS))) * blocks.itemsize * 4
    return lengths, list(numbers), sizes, cut(blocks.tobytes(), block_bounds), cut(data.tobytes(), np.append(list_starts, len(data)))


def build_index(docs: DataFrame, target: str) -> None:
    """Write the index of ``docs`` (doc_id, text) below ``target``.

    Rows: shard, term, n (texts that hold it), total, blocks, postings and doc_ids.
    The row without term stands for the shard: n texts with terms, ``total`` terms in
    them, their lengths as postings.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("doc_id")
            order = pa.compute.sort_indices(ids, null_placement="at_end")  # equal scores go by doc_id
            ids, texts = ids.take(order), batch.column("text").take(order).to_pylist()
            for first, last in slices(texts, SHARD_CHARS):
                for at in range(first, last, SHARD_DOCS):
                    held = min(last, at + SHARD_DOCS) - at
                    lengths, words, sizes, blocks, postings = index_shard(texts[at:at + held])
                    rows = 1 + len(words)
                    doc_ids = pa.concat_arrays([pa.ListArray.from_arrays([0, held], ids.slice(at, held)),
                                                pa.nulls(rows - 1, pa.list_(ids.type))])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(rows, shard)), pa.array([_DOCUMENTS, *words], pa.binary()),
                        pa.array(np.append(np.count_nonzero(lengths), sizes)), pa.array(np.append(lengths.sum(), np.zeros(rows - 1, "int64"))),
                        pa.array([b"", *blocks], pa.binary()), pa.array([lengths.astype("<i8").tobytes(), *postings], pa.binary()), doc_ids,
                    ], ["shard", "term", "n", "total", "blocks", "postings", "doc_ids"])
                    shard += 1
            del texts, batch
            free_text_memory()

    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        build, f"shard long, term binary, n long, total long, blocks binary, postings binary, doc_ids array<{id_type}>").write.parquet(target)


def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences add to a score, in whole numbers, before the term's weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


class PostingList:
    """The impacts of one term in a shard, decompressed block by block when asked for."""

    def __init__(self, blocks: bytes, postings: bytes, norms: np.ndarray, norm):
        self.lasts, counts, lengths, self.ends = np.frombuffer(blocks, "<i8").reshape(-1, 4).T
        self.bounds = np.append(impact(counts, norm(lengths)), 0)  # 0 for texts after the last block
        self.most = int(self.bounds.max())
        self.postings, self.norms = np.frombuffer(postings, "uint8"), norms
        self.impacts: np.ndarray | None = None
        self.closed = np.ones(len(self.lasts), bool)

    def _open(self, first: int, last: int) -> None:
        values = unpack(self.postings[self.ends[first - 1] if first else 0:self.ends[last - 1]])
        docs = np.cumsum(values[::2]) + (self.lasts[first - 1] if first else 0)
        if self.impacts is None:
            self.impacts = np.zeros(len(self.norms), "int64")
        self.impacts[docs] = impact(values[1::2], self.norms[docs])
        self.closed[first:last] = False

    def all(self) -> np.ndarray:
        """The impact on every text of the shard."""
        if self.closed.any():
            self._open(0, len(self.closed))
        return self.impacts

    def block_of(self, docs: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lasts, docs)

    def on(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The impact on some texts, given the blocks they would be in."""
        wanted = np.zeros(len(self.closed) + 1, bool)
        wanted[blocks] = True
        for block in np.flatnonzero(wanted[:-1] & self.closed).tolist():
            self._open(block, block + 1)
        return np.zeros(len(docs), "int64") if self.impacts is None else self.impacts[docs]


def best_in_shard(lists: list[tuple[int, PostingList]], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best texts that score ``least`` or more (above 0), and their scores; of equal ones, the first.

    ``lists`` has the weight and the postings of each term of the query.
    """
    lists = sorted(lists, key=lambda one: one[0] * one[1].most)
    reach = np.cumsum([weight * found.most for weight, found in lists])
    rest = int(np.searchsorted(reach, least))  # so many lists aren't essential
    if rest == len(lists):
        return np.zeros(0, "int64"), np.zeros(0, "int64")
    scores = sum(weight * found.all() for weight, found in lists[rest:])
    docs = np.flatnonzero((scores > 0) & (scores + (reach[rest - 1] if rest else 0) >= least))
    scores = scores[docs]
    if rest and len(docs):
        blocks = np.stack([found.block_of(docs) for _, found in lists[:rest]])
        bounds = np.stack([weight * found.bounds[own] for (weight, found), own in zip(lists, blocks)])
        scores = scores + bounds.sum(axis=0)
        for at in range(rest - 1, -1, -1):
            able = scores >= least
            docs, scores, blocks, bounds = docs[able], scores[able], blocks[:, able], bounds[:, able]
            weight, found = lists[at]
            scores = scores + weight * found.on(docs, blocks[at]) - bounds[at]
    able = scores >= least
    docs, scores = docs[able], scores[able]
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


@dataclass
class Query:
    """One query with the weights of its terms, and the best documents of a task so far."""

    number: int
    weights: dict[bytes, int]
    best: list[tuple] = field(default_factory=list)  # sorted: -score, no identifier, identifier

    def least(self, k: int) -> int:
        return -self.best[k - 1][0] if len(self.best) >= k else 1


def _search_block(index: DataFrame, queries: list[Query], documents: int, length: int, k: int) -> DataFrame:
    """query (its number), doc_id and score: the merged heaps hold the k best of every task."""
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    norm = lambda lengths: 75 + 25 * lengths * documents // length

    def search_shard(rows: dict[bytes, tuple], doc_ids: list) -> None:
        norms = norm(np.frombuffer(rows.pop(_DOCUMENTS)[1], "<i8"))
        lists = {term: PostingList(*found, norms, norm) for term, found in rows.items()}
        for query in queries:
            own = [(weight, lists[term]) for term, weight in query.weights.items() if term in lists]
            if own:
                docs, scores = best_in_shard(own, query.least(k), k)
                found = [(-score, doc_ids[doc] is None, doc_ids[doc]) for doc, score in zip(docs.tolist(), scores.tolist())]
                query.best = sorted(query.best + found)[:k] if found else query.best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query in queries:
            query.best = []
        shard, rows, doc_ids = None, {}, []
        for batch in batches:
            columns = [batch.column(name) for name in ("shard", "term", "blocks", "postings", "doc_ids")]
            for own, term, blocks, postings, ids in zip(*map(pa.Array.to_pylist, columns)):
                if own != shard:
                    if rows:
                        search_shard(rows, doc_ids)
                    shard, rows = own, {}
                rows[term] = blocks, postings
                doc_ids = doc_ids if ids is None else ids
        if rows:
            search_shard(rows, doc_ids)
        found = [(query.number, doc_id, -score) for query in queries for score, _, doc_id in query.best]
        numbers, ids, scores = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(ids, id_arrow), pa.array(scores, pa.int64())],
                                         ["query", "doc_id", "score"])

    id_arrow = to_arrow_type(index.schema["doc_ids"].dataType.elementType)
    return (index.select("shard", "term", "blocks", "postings", "doc_ids").repartition("shard").sortWithinPartitions("shard", "term")
            .mapInArrow(search, f"query long, doc_id {id_type}, score long"))


def search(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for every text in ``items``.

    A term's weight falls with the number of documents that hold it; a document's
    score rises with the term's count, less so in long documents.  Only scores
    above 0 are listed, equal ones by ascending doc_id (null last).

    Items and documents without terms (null, empty or only punctuation) find
    nothing and are never found.  Repeated documents are ranked one by one,
    repeated items once; an item_id with two texts gets a list for each.  Other columns
    are ignored.  Items are searched in groups of about QUERY_CHARS characters, so
    any number of them can be given.
    """
    spark, scratch = index.sparkSession, Scratch(index.sparkSession, "search")
    documents, length = index.where(F.col("term") == F.lit(_DOCUMENTS)).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text") + 20), F.lit(0))).first()[0]  # short texts have a cost, too
    groups = 1 + chars // QUERY_CHARS
    items = items.withColumn("group", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)))
    results = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, query long, "
                                        f"doc_id {index.schema['doc_ids'].dataType.elementType.simpleString()}, score long")
    for group in range(groups):
        held = items.where(F.col("group") == group).collect()
        counted = [Counter(terms(row.text)) for row in held]
        wanted = scratch.store(spark.createDataFrame([(term,) for term in sorted({_DOCUMENTS}.union(*counted))], "term binary"), f"terms-{group}")
        rows = index.join(wanted, "term")
        holders = {bytes(row.term): row.n for row in rows.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for term, n in holders.items() if term}
        queries = [Query(at, {term: times * weights[term] for term, times in own.items() if weights.get(term)})
                   for at, own in enumerate(counted)]
        names = spark.createDataFrame([(at, row.item_id) for at, row in enumerate(held)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = scratch.store(_search_block(rows, queries, documents, max(1, length), k), f"found-{group}")
        results = results.unionByName(found.join(F.broadcast(names), "query").withColumn("query", F.col("query") + (group << 32)))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item, which may hold its text in other words."""
    scratch = Scratch(spark, "search-index")
    build_index(spark.read.parquet(f"{folder}/documents.parquet"), f"{scratch.folder}/index")
    return search(spark.read.parquet(f"{scratch.folder}/index"), spark.read.parquet(f"{folder}/benchmark.parquet"))
