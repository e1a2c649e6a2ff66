"""Each operator against a plain Python version, on small and odd rows made up for the tests."""

import base64
import hashlib
import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import (byte_bpe, decontamination, exact_dedup, language_mix, line_templates, neural_lm, quality,
                          scratch, shingle_join, token_files, web_archive)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Extra columns share their names with columns that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, key string, n int, path string, line string, root int, own int"


def prose(seed: int, words: int, alphabet: str = "abdeilnorst") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(alphabet) for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 200)
    words = base.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in (20, 90, 150)]
    far = " ".join(words[:100]) + " " + prose(2, 100)
    return [base, *near, far, base, None, "", "   \n ", "one two", "One TWO", "x", prose(3, 3000), "É à b 日本 ok 👍", base.upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", "a", "k", 1, "p", "l", 2, 3) for i, text in enumerate(texts)]
    rows += [(5, texts[5], "en", "a", "k", 1, "p", "l", 2, 3), (None, "no identifier here", None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(frame, *columns):
    return sorted((tuple(row) for row in frame.select(*columns or frame.columns).collect()), key=repr)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(spark, docs, empty, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    held = [(r.doc_id, r.text or "") for r in docs.collect()]
    expected = []
    for doc_id, text in held:
        same = [i for i, other in held if other == text]
        keep = max((i for i in same if i is not None), default=None)
        expected.append((doc_id, keep, len(same), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert rows(exact_dedup.exact_copies(spark, f"{tmp_path}/docs"), *columns) == sorted(expected, key=repr)
    # A digest under which different texts meet must not make them copies.
    weak = exact_dedup.exact_copies(spark, f"{tmp_path}/docs", digest=lambda text: (F.length(text) % 2).cast("string"))
    assert rows(weak, *columns) == sorted(expected, key=repr)
    empty.write.parquet(f"{tmp_path}/empty")
    assert rows(exact_dedup.exact_copies(spark, f"{tmp_path}/empty")) == []


def test_state_goes_on_with_new_files(spark, tmp_path):
    folder, state = f"{tmp_path}/docs", f"{tmp_path}/state"
    for part in ([(1, "a"), (2, "b")], [(3, "a")]):
        spark.createDataFrame(part, "doc_id long, text string").write.mode("append").parquet(folder)
        found = exact_dedup.update_state(spark, folder, state)
    assert rows(found, "doc_id", "n") == [(2, 1), (3, 2)]


def test_near_copies(docs, empty):
    held = [(r.doc_id, (r.text or "").translate(LOWER)) for r in docs.collect()]
    sets = []
    for _, text in held:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(held)))
    for a, b in itertools.combinations(range(len(held)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            root = [root[a] if r == root[b] else r for r in root]
    expected = []
    for at, (doc_id, _) in enumerate(held):
        ids = [held[i][0] for i in range(len(held)) if root[i] == root[at] and held[i][0] is not None]
        expected.append((doc_id, len(sets[at]), min(ids, default=None)))
    assert rows(shingle_join.near_copies(docs)) == sorted(expected, key=repr)
    assert rows(shingle_join.near_copies(empty)) == []
    left = shingle_join.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _, least in expected if i == least}


def test_benchmark_passages(spark, docs, empty, texts):
    words = texts[0].split()
    items = spark.createDataFrame([("q1", " ".join(words[30:60])), ("q2", "One, two"), (None, "日本 OK"), ("q4", None), ("q5", prose(9, 20)),
                                   ("q1", " ".join(words[30:60]))], "item_id string, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    expected = []
    for row in docs.collect():
        own, hit, found = split(row.text), set(), set()
        for item_id, text in items.collect():
            item = split(text)
            size = min(13, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i:i + size]) in windows] if size else []
            hit |= {i + j for i in at for j in range(size)}
            found |= {item_id} if at and item_id else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((row.doc_id, len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)))
    assert rows(decontamination.contamination(docs, items).drop("n_near")) == sorted(expected, key=repr)
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == sum(not row[-1] for row in expected)
    assert rows(decontamination.contamination(empty, items)) == []
    assert not any(r.contaminated for r in decontamination.contamination(docs, items.limit(0)).collect())


def test_changed_passages_are_near(spark):
    passage = prose(70, 30).split()
    changed = passage[:15] + ["other"] + passage[15:]
    table = [(1, " ".join(passage)), (2, " ".join(changed)), (3, " ".join(changed)), (4, " ".join(sorted(passage))), (5, None)]
    found = decontamination.contamination(spark.createDataFrame(table, "doc_id long, text string"),
                                          spark.createDataFrame([("q", " ".join(passage))], "item_id string, text string"))
    assert rows(found, "doc_id", "n_near") == [(1, 1), (2, 1), (3, 1), (4, 0), (5, 0)]


def test_copies_are_no_agreement(spark):
    docs = spark.createDataFrame([(i, "red a b") for i in range(3)] + [(4, "red green")], "doc_id long, text string")
    rare = spark.createDataFrame([(7, "red", 0, False), (7, "green", 1, False)], "item long, term string, offset int, alone boolean")
    found = decontamination.starts(decontamination.postings(docs, rare.select("term").distinct()), rare)
    assert rows(found, "item", "start") == [(7, 0)]


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "red extra green blue"), (2, "red a b c d e green blue"), (3, "green")], "doc_id long, text string")
    rare = spark.createDataFrame([(7, "red", 0), (7, "green", 1)], "item long, term string, offset int")
    index = decontamination.postings(docs, rare.select("term").distinct())
    found = decontamination.proximity_matches(index, rare, slack=2).join(
        docs.select("doc_id", decontamination.text_key(F.col("text")).alias("key")), "key")
    assert rows(found, "doc_id", "item") == [(1, 7)]


def test_byte_bpe_equals_the_merge_procedure(docs, empty):
    import tiktoken
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as file:
        bpe = byte_bpe.ByteBPE(byte_bpe.parse_ranks(file.read()))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    draw = random.Random(4)
    letters = "ab thein  \n\t'sreé日👍\x1c\x85 ٣1²!\r."
    texts = ["".join(draw.choice(letters) for _ in range(draw.choice((3, 9, 60)))) for _ in range(3000)] + ["a" * 2000, " " * 300, "", " ", "a b  c ", "\u2003x \u2003"]
    for text, ids in zip(texts, bpe.encode_all(pa.array(texts)).to_pylist()):
        assert bpe.encode(text) == ids == other.encode_ordinary(text), ascii(text)
    encoded = byte_bpe.encode_documents(docs, tokenizer("byte_bpe_50k.tiktoken"))
    back = byte_bpe.decode_documents(encoded, tokenizer("byte_bpe_50k.tiktoken"))
    assert rows(back) == rows(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    assert rows(byte_bpe.encode_documents(empty, tokenizer("byte_bpe_50k.tiktoken"))) == []


def test_token_files(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(docs, f"{tmp_path}/tokens", tokenizer("word_bpe_49k.json"), 2)
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    by_id, at = {r.doc_id: r.text or "" for r in docs.collect()}, 0
    for row in found:
        assert row.tokens == plain.encode(by_id[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (at, len(row.tokens))
        at += len(row.tokens)
    token_files.write_token_files(empty, f"{tmp_path}/none", tokenizer("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_word_encoder_equals_the_tokenizer(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_PARTS", 40)
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    parts = ["it's", "'s", "'sale", "''s", "?'re", "Don'T", "a", "É", "ß", "ñé", "İ", "ﬁ", "e\u0301", "\u0301", "Σας", "12", "3²", "½", "日本", "—", "’s", "👍",
             "<|endoftext|>", "...", ".", "_", "\t", "\n", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", " ", "  ", "×", "ÿ", "\0", "\r\n"]
    draw = random.Random(2)
    for size in (0, 1, 3000, 3000):
        texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(size)]
        for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string())).to_pylist()):
            assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_lookup_by_identifier_reads_few_rows(spark, tmp_path, monkeypatch):
    from pyarrow import orc
    monkeypatch.setattr(token_files, "STRIPE_BYTES", 1 << 16)
    docs = spark.createDataFrame([(i * 2, prose(i, 40)) for i in range(6000)], "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/tokens", tokenizer("word_bpe_49k.json"), 2)
    files = [f"{tmp_path}/tokens/{name}" for name in os.listdir(f"{tmp_path}/tokens") if name.endswith(".orc")]
    assert sum(orc.ORCFile(name).nstripes for name in files) > len(files)
    # 5001 lies within the range of an index entry, so only the Bloom filter can exclude it.
    for doc_id, found, most in ((5000, 1, token_files.INDEX_ROWS), (5001, 0, 0)):
        rows = spark.read.orc(f"{tmp_path}/tokens").where(F.col("doc_id") == doc_id).select("doc_id", "tokens")
        assert len(rows.collect()) == found
        scan = rows._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        assert scan.metrics().apply("numOutputRows").value() <= most


def test_web_archive(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", "<p>ü</p>\r\n\r\n", None, ""]
    urls = ["http://www.example.com/a?b#c", "https://example.com/a", "http://www.example.com:80/a?b", None, "no url\nat [all"]
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, key string")
    web_archive.write_archives(pages, f"{tmp_path}/web")
    expected = []
    for i, text in enumerate(html):
        data, last = (text or "").encode(), max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, "response" if i == last else "revisit", None if i == last else last, len(data), digest, data if i == last else None))
    columns = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    found = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in web_archive.find_captures(pages, f"{tmp_path}/web").select(columns).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    one = web_archive.find_captures(spark.createDataFrame([("https://www.example.com/a?b",), ("http://example.com/none",)], "url string"), f"{tmp_path}/web")
    assert rows(one, "page_id") == [(0,), (2,)]


def test_archive_of_odd_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "READ_BYTES", 2000)
    big = (1 << 60) + 1  # no float holds it
    table = [(None, "u", "same"), (None, None, "own"), (big, "u", "same"), (big - 2, "u", "same"), (5, "u", "twice"), (5, "u", "twice")]
    table += [(100 + i, "http://hot.example/", f"page {i}") for i in range(3000)]
    pages = spark.createDataFrame(table, "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{tmp_path}/web")
    found = web_archive.find_captures(pages, f"{tmp_path}/web")
    assert found.rdd.getNumPartitions() > 50  # one URL's captures are read by many tasks
    odd = rows(found.where("page_id is null or page_id < 100 or page_id > 10000"), "page_id", "record_type", "refers_to")
    assert odd == sorted([(None, "revisit", big), (None, "response", None), (big, "response", None), (big - 2, "revisit", big)] + [(5, "response", None)] * 2, key=repr)
    assert found.where("page_id between 100 and 10000").select("page_id").distinct().count() == 3000
    web_archive.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert web_archive.find_captures(pages, f"{tmp_path}/none").count() == 0


def test_languages(spark, empty):
    kinds = {"aa": "abcde", "bb": "vwxyz"}
    learn = spark.createDataFrame([(i, prose(i, 60, kinds[lang]), lang) for i in range(40) for lang in kinds], "doc_id long, text string, lang string")
    model = language_mix.train(learn)
    tried = [(1, prose(100, 50, "abcde")), (2, prose(101, 50, "vwxyz")), (3, None), (4, "12 !"), (5, "👍 👍👍👍!"), (None, prose(102, 60, "abcde") + " " + prose(103, 30, "vwxyz"))]
    found = {r.doc_id: r for r in language_mix.predict_languages(spark.createDataFrame(tried, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["aa", "bb", "und", "und", "und"]
    assert found[1].score > 0.95 and found[3].score == 0
    assert found[None].languages == ["aa", "bb"] and abs(found[None].score - 2 / 3) < 0.1
    assert language_mix.train(empty)[0] == []
    assert rows(language_mix.predict_languages(empty, model)) == []


def test_repeated_lines(spark, empty):
    notice = "Printed on page {} of the yearly report by the office"
    long_line = prose(5, 60)
    table = [(i, f"{prose(50 + i, 12)}\n{notice.format(i)}\n\nyes", "x") for i in range(8)]
    table += [(20, f"first {prose(90, 9)}\n{long_line}", "x"), (21, f"{long_line}\nlast {prose(91, 9)}", "x"), (22, None, "x"), (23, "", "x")]
    docs = spark.createDataFrame(table, "doc_id long, text string, line string")
    left = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert left[0] == table[0][1] and left[20] == table[8][1]  # the first document keeps the line
    assert all(left[i] == f"{prose(50 + i, 12)}\n\nyes" for i in range(1, 8))
    assert left[21] == f"last {prose(91, 9)}" and left[22] is None and left[23] == ""
    assert rows(line_templates.drop_recurring_lines(empty)) == []


def test_time_grows_with_the_lines(spark):
    def seconds(lines):
        text = "\n".join(f"{prose(i % 50, 6)} {i}" for i in range(lines))
        docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
        begin = time.monotonic()
        assert [r.text for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()] == [text, ""]
        return time.monotonic() - begin
    seconds(100)
    assert seconds(80_000) < 8 * seconds(20_000)


def test_repeated_passages_of_short_lines(spark):
    lines = [prose(300 + i, 1 + i % 7) for i in range(30)]
    copy = "\n".join(lines[:9]) + "\n\n" + "\n".join(lines[9:]) + "\n"
    middle = "\n".join(lines[4:16])
    table = [(1, copy), (2, copy), (3, f"own start\n{middle}\n\nown end"), (4, f"other\n{lines[6]}\n{lines[7]}\nwords"), (5, f"{middle}\n{middle}")]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert left == {1: copy, 2: "", 3: "own start\n\nown end", 4: table[3][1], 5: ""}


def test_names_that_return_are_fields(spark):
    names = [prose(400 + i, 1) + "o" for i in range(20)]  # made up, each in three lines
    table = [(i, f"Posted on page {i} of our public forum by {names[i % 20]}") for i in range(60)]
    left = line_templates.drop_recurring_lines(spark.createDataFrame(table, "doc_id long, text string"))
    assert rows(left.where("text != ''")) == table[:1]


def test_short_lines_with_several_fields(spark):
    # Made-up lines: a notice with three fields, and sentences that only begin alike.
    notices = [(i, f"Page {i} of {i + 17}, printed by {prose(500 + i, 1)}{i % 7 * 'a'}") for i in range(80)]
    sentences = [(100 + i, f"On the other hand {prose(600 + i, 4)}") for i in range(80)]
    left = line_templates.drop_recurring_lines(spark.createDataFrame(notices + sentences, "doc_id long, text string"))
    assert rows(left.where("text != ''")) == sorted(notices[:1] + sentences, key=repr)


def test_quality(spark, empty):
    vocabulary = prose(1, 80).split()
    draw = random.Random(2)
    good = [(i, " ".join(draw.choice(vocabulary) for _ in range(60)), "en", 1) for i in range(60)]
    bad = [(100 + i, prose(200 + i, 60, "qxzj"), "en" if i else None, 1) for i in range(5)] + [(200, None, "en", 1), (201, " ", "en", 1)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, perplexity int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)] + [(100, 0, 0)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(docs, labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and len(ids) >= 55 and max(ids) < 60
    assert rows(quality.keep_good(docs, labels.limit(0)), "doc_id") == sorted(((r[0],) for r in good + bad[:5]), key=repr)


def test_few_trusted_documents_set_no_tight_threshold(spark):
    # Made-up perplexities: the languages differ in their mean, and some have very few trusted documents.
    draw = random.Random(8)
    sizes = {"a": (4000, 5), "b": (1, 6), "c": (2, 4.5), "d": (3, 7), "e": (30, 5.5)}
    known = [(lang, math.exp(draw.gauss(mean, 0.3))) for lang, (n, mean) in sizes.items() for _ in range(n)]
    limits = {r.lang: r.own for r in quality._thresholds(spark.createDataFrame(known, "lang string, perplexity double")).where("every = 0").collect()}
    for lang, (_, mean) in sizes.items():
        passed = sum(math.exp(draw.gauss(mean, 0.3)) <= limits[lang] for _ in range(4000)) / 4000
        assert passed > 0.97 and limits[lang] < math.exp(mean + 2), (lang, passed)


def test_neural_scores(spark, docs):
    marked = docs.withColumn("learn", F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True)))
    held = [(r.doc_id, not r.learn, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(LOWER)) + [None]) for r in marked.collect()]
    seen = Counter(word for _, out, words in held if not out for word in words)
    total = sum(seen.values())
    found = neural_lm.score_texts(marked)
    assert rows(found, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens") == sorted(
        ((i, out, len(words), sum(word in seen for word in words), total) for i, out, words in held), key=repr)
    base = sorted(sum(math.log10((seen[word] + 1) / (total + len(seen) + 1)) for word in words) for _, _, words in held)
    assert [r.base_score for r in found.orderBy("base_score").collect()] == pytest.approx(base)


def test_neural_model_learns_what_follows():
    import numpy as np
    text = np.tile([1, 2, 3, 4], 3000)
    model = neural_lm.LogBilinear(np.array([1, 3000, 3000, 3000, 3000.0]))
    context = neural_lm.contexts(text, np.array([len(text)]), 0)
    before = model.log_probabilities(context, text).mean()
    for turn in range(3):
        model.learn(context, text, turn)
    assert model.log_probabilities(context, text).mean() > before / 2
    every = [model.log_probabilities(context[50:51], np.array([i]))[0] for i in range(5)]
    assert sum(10 ** x for x in every) == pytest.approx(1, abs=1e-4)


def test_neural_model_learns_from_every_training_text(spark):
    # Made-up texts of three million words: each repeats two words of its own, so either foretells the other.
    pairs = spark.range(0, 8, 1, 1).select(
        F.col("id").alias("doc_id"), F.expr("repeat(concat('a', id, ' b', id, ' '), 190000)").alias("text"), F.lit(True).alias("learn"))
    found = neural_lm.score_texts(pairs).select("doc_id", (F.col("score") / F.col("n_tokens")).alias("mean"),
                                                (F.col("base_score") / F.col("n_tokens")).alias("base")).collect()
    assert len(found) == 8
    assert all(r.mean > r.base / 4 for r in found), found


def test_held_out_follows_the_checksum(spark):
    ids = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", language_mix.held_out(7, 2).alias("out"))
    assert rows(ids) == sorted(((i, zlib.crc32(str(i).encode()) % 7 == 2) for i in range(50)), key=repr)


def test_only_stored_tables_are_removed(spark):
    held = scratch.Scratch(spark, "test")
    assert held.store(spark.range(3), "a").count() == 3
    held.store(spark.range(4), "b")
    held.remove("a")
    assert spark.read.parquet(f"{held.folder}/b").count() == 4
    with pytest.raises(KeyError):
        held.remove("a")
    with pytest.raises(KeyError):
        held.remove("../other")
