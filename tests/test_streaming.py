import datetime as dt

import pytest
import decimal
import os


from quayside.streaming import channel_revenue, commits, csv_folder, order_feed

ORDER_SCHEMA = "id bigint, channel string, total decimal(14,2), placed_at timestamp_ntz, created_at timestamp_ntz"


def _drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.parquet(folder)


def test_commit_writer_skips_replays(spark, tmp_path):
    root = str(tmp_path / "out")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert commits.write_batch(df, 0, root) is True
    assert commits.write_batch(df, 0, root) is False
    assert commits.write_batch(df, 1, root) is True
    got = commits.read_committed(spark, root)
    assert sorted((r.x, r.batch_id) for r in got.collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]


def test_daily_revenue_stream_with_restart(spark, tmp_path):
    d = dt.datetime
    inbox, out, ck = (str(tmp_path / n) for n in ("inbox", "out", "ck"))
    # Made-up orders: the second is created eight days after it was placed.
    wave1 = [(1, "pos", 10.0, d(2025, 1, 1, 9), d(2025, 1, 1, 9)),
             (2, "pos", 99.0, d(2025, 1, 1, 10), d(2025, 1, 9, 11)),
             (3, None, 5.0, d(2025, 1, 2, 8), d(2025, 1, 2, 8))]
    wave2 = [(4, "pos", 1.5, d(2025, 1, 1, 23), d(2025, 1, 3, 1)),
             (5, "online", None, d(2025, 1, 2, 1), d(2025, 1, 2, 1))]

    def rows(wave):
        return [(i, c, None if t is None else decimal.Decimal(str(t)), p, k) for i, c, t, p, k in wave]

    _drop(spark, rows(wave1), ORDER_SCHEMA, f"{inbox}/w1")
    for q in channel_revenue.start(spark, f"{inbox}/*", ORDER_SCHEMA, out, ck, available_now=True):
        q.awaitTermination()
    _drop(spark, rows(wave2), ORDER_SCHEMA, f"{inbox}/w2")
    for q in channel_revenue.start(spark, f"{inbox}/*", ORDER_SCHEMA, out, ck, available_now=True):
        q.awaitTermination()
    got = {(r.day.isoformat(), r.channel): (r.orders, None if r.revenue is None else float(r.revenue))
           for r in channel_revenue.results(spark, out).collect()}
    assert got == {("2025-01-01", "pos"): (2, 11.5), ("2025-01-02", None): (1, 5.0),
                   ("2025-01-02", "online"): (1, None)}
    late = [r.id for r in channel_revenue.late_orders(spark, out, ORDER_SCHEMA).collect()]
    assert late == [2]


def test_order_feed_stream_newest_wins(spark, tmp_path):
    d = dt.datetime
    schema = "id bigint, status string, updated_at timestamp_ntz"
    base = spark.createDataFrame([(1, "placed", d(2025, 1, 1)), (2, "placed", d(2025, 1, 1))], schema)
    inbox, log, ck = (str(tmp_path / n) for n in ("inbox", "log", "ck"))
    _drop(spark, [(1, "paid", d(2025, 1, 3)), (3, "new", d(2025, 1, 2))], schema, f"{inbox}/a")
    order_feed.start(spark, f"{inbox}/*", schema, log, ck, available_now=True).awaitTermination()
    # An older version and an exact repeat arriving later change nothing.
    _drop(spark, [(1, "stale", d(2025, 1, 2)), (3, "new", d(2025, 1, 2))], schema, f"{inbox}/b")
    order_feed.start(spark, f"{inbox}/*", schema, log, ck, available_now=True).awaitTermination()
    got = sorted((r.id, r.status) for r in order_feed.current(spark, base, log).collect())
    assert got == [(1, "paid"), (2, "placed"), (3, "new")]
    run = order_feed.compact(spark, base, log, str(tmp_path / "compact"))
    assert spark.read.parquet(f"{run}/tables/orders").count() == 3


def test_csv_append_stream(spark, tmp_path):
    inbox, target, ck = (str(tmp_path / n) for n in ("inbox", "tables", "ck"))
    schema = csv_folder.LINES_SCHEMA
    _drop(spark, [("a.csv", 1, "id, when"), ("a.csv", 2, "1,2024-01-02"), ("notes.txt", 1, "skip me")],
          schema, f"{inbox}/1")
    csv_folder.start(spark, f"{inbox}/*", target, ck, available_now=True).awaitTermination()
    _drop(spark, [("a.csv", 1, "when,id"), ("a.csv", 2, "2024-02-03 04:05:06,007")], schema, f"{inbox}/2")
    csv_folder.start(spark, f"{inbox}/*", target, ck, available_now=True).awaitTermination()
    t = csv_folder.table(spark, target, "a")
    assert t.schema.simpleString() == "struct<id:int,when:timestamp_ntz>"
    assert sorted((r.id, r.when.month) for r in t.collect()) == [(1, 1), (7, 2)]
    assert not os.path.exists(os.path.join(target, "notes"))


def test_csv_file_stream(spark, tmp_path):
    inbox, target, ck = (str(tmp_path / n) for n in ("inbox", "tables", "ck"))
    os.makedirs(inbox)
    with open(os.path.join(inbox, "Brands.csv"), "w", encoding="utf-8") as fh:
        fh.write('id, name ,since\n1,"Maré, Alta",2024-01-02\n2,Boreal,\n')
    with open(os.path.join(inbox, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("skip me\n")
    csv_folder.start_files(spark, inbox, target, ck, available_now=True).awaitTermination()
    with open(os.path.join(inbox, "more.csv"), "w", encoding="utf-8") as fh:
        fh.write("x\n7\n")
    csv_folder.start_files(spark, inbox, target, ck, available_now=True).awaitTermination()
    brands = csv_folder.table(spark, target, "brands")
    assert brands.schema.simpleString() == "struct<id:int,name:string,since:timestamp_ntz>"
    assert sorted((r.id, r.name) for r in brands.collect()) == [(1, "Maré, Alta"), (2, "Boreal")]
    assert [r.x for r in csv_folder.table(spark, target, "more").collect()] == [7]


def test_interrupted_attempt_is_never_read(spark, tmp_path):
    root = str(tmp_path / "out")
    df = spark.createDataFrame([(1,)], "x int")
    # An attempt that wrote its data but died before its marker.
    df.write.parquet(f"{root}/batches/{0:020d}-0-deadbeef")
    assert commits.read_committed(spark, root) is None
    assert commits.write_batch(spark.createDataFrame([(2,)], "x int"), 0, root) is True
    assert commits.write_batch(spark.createDataFrame([(3,)], "x int"), 0, root) is False
    assert [(r.x, r.batch_id) for r in commits.read_committed(spark, root).collect()] == [(2, 0)]


def test_order_feed_upsert_stream(spark, tmp_path):
    from quayside.sinks import versioned
    d = dt.datetime
    schema = "id bigint, status string, updated_at timestamp_ntz"
    base = spark.createDataFrame([(1, "placed", d(2025, 1, 1)), (2, "placed", d(2025, 1, 1)),
                                  (250, "placed", d(2025, 1, 1))], schema)
    inbox, root, ck = (str(tmp_path / n) for n in ("inbox", "orders", "ck"))
    order_feed.create_table(spark, base, root, bucket_width=100)
    _drop(spark, [(1, "paid", d(2025, 1, 3)), (3, "new", d(2025, 1, 2))], schema, f"{inbox}/a")
    order_feed.start_upsert(spark, f"{inbox}/*", schema, root, ck, available_now=True).awaitTermination()
    # An older version and an exact repeat arriving later change nothing.
    _drop(spark, [(1, "stale", d(2025, 1, 2)), (3, "new", d(2025, 1, 2))], schema, f"{inbox}/b")
    order_feed.start_upsert(spark, f"{inbox}/*", schema, root, ck, available_now=True).awaitTermination()
    got = sorted((r.id, r.status) for r in order_feed.table(spark, root).collect())
    assert got == [(1, "paid"), (2, "placed"), (3, "new"), (250, "placed")]
    assert versioned.latest_version(spark, root) == 2
    # Version 0 is still readable, and the untouched bucket of id 250 is shared.
    assert versioned.read(spark, root, 0).count() == 3
    m2 = {r.bucket: r.written for r in spark.read.json(f"{root}/_versions/{2:020d}").collect()}
    m0 = {r.bucket: r.written for r in spark.read.json(f"{root}/_versions/{0:020d}").collect()}
    assert m2[2] == m0[2] and m2[0] != m0[0]
    # A new checkpoint numbers its batches from 0 again; newer orders still arrive.
    _drop(spark, [(1, "shipped", d(2025, 2, 1)), (4, "new", d(2025, 2, 1))], schema, f"{inbox}/c")
    order_feed.start_upsert(spark, f"{inbox}/*", schema, root, f"{ck}-new", available_now=True).awaitTermination()
    got = sorted((r.id, r.status) for r in order_feed.table(spark, root).collect())
    assert got == [(1, "shipped"), (2, "placed"), (3, "new"), (4, "new"), (250, "placed")]


def test_a_table_takes_batches_of_one_query_only(spark, tmp_path):
    root = str(tmp_path / "out")
    df = spark.createDataFrame([(1,)], "x int")
    assert commits.write_batch(df, 0, root, query="first") is True
    assert commits.write_batch(df, 0, root, query="first") is False
    with pytest.raises(ValueError, match="another streaming query"):
        commits.write_batch(df, 0, root, query="second")


def test_order_table_can_start_empty(spark, tmp_path):
    from quayside.operators.changes import latest_versions
    from quayside.sinks import versioned
    schema = "id bigint, status string, updated_at timestamp_ntz"
    first = spark.createDataFrame([(1, "a", dt.datetime(2025, 1, 1)), (900_000, "b", dt.datetime(2025, 1, 1))], schema)
    root = f"{tmp_path}/orders"
    versioned.create(spark, first.limit(0), root)
    assert versioned.read(spark, root).count() == 0
    versioned.upsert(first, root, latest_versions)
    versioned.upsert(spark.createDataFrame([(1, "c", dt.datetime(2025, 2, 1))], schema), root, latest_versions)
    assert sorted((r.id, r.status) for r in versioned.read(spark, root).collect()) == [(1, "c"), (900_000, "b")]
