import os
from collections import Counter

import pytest

from quayside.plans import ingest as I
from quayside.sinks import staged
from tests import csv_model as M
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def _folder(scale):
    return os.path.join(data_root(), scale)


@pytest.mark.parametrize("scale", SCALES)
def test_folder_scan(spark, scale):
    got = {r.file_name: (r.table_name, r.column_count, r.data_rows)
           for r in I.csv_folder_scan_job(spark, _folder(scale)).collect()}
    want = {f: (M.file_table(f), len(M.parse(ls[0][1])), len(ls) - 1) for f, ls in M.files(_folder(scale)).items()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_raw_and_normalized_scan(spark, scale):
    fs = M.files(_folder(scale))
    header, rows = M.header_and_rows(fs[I.RAW_SCAN_FILE])
    got = I.csv_scan_raw_job(spark, _folder(scale))
    assert got.columns == ["line_no"] + header
    assert sorted(tuple(r) for r in got.collect()) == sorted((no, *cells) for no, cells in rows)
    header, rows = M.header_and_rows(fs[I.NORMALIZE_FILE])
    got = I.normalize_cells_job(spark, _folder(scale))
    want = sorted((no, *[c.strip() or None for c in cells]) for no, cells in rows)
    assert sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("scale", SCALES)
def test_profile_and_types(spark, scale):
    fs = M.files(_folder(scale))
    want_profile = Counter()
    want_types = {}
    for f, ls in fs.items():
        header, rows = M.header_and_rows(ls)
        for _, cells in rows:
            for h, c in zip(header, cells):
                want_profile[(M.file_table(f), h, M.cell_type(c) or "NULL")] += 1
        _, types = M.column_types(ls)
        for h, (t, _) in types.items():
            want_types[(M.file_table(f), h)] = t
    got_profile = {(r.table_name, r.column_name, r.cell_type): r.cells
                   for r in I.cell_type_profile_job(spark, _folder(scale)).collect()}
    assert got_profile == dict(want_profile)
    got_types = {(r.table_name, r.column_name): r.sql_type
                 for r in I.column_type_promotion_job(spark, _folder(scale)).collect()}
    assert got_types == want_types


@pytest.mark.parametrize("scale", SCALES)
def test_infer_schema_and_ddl(spark, scale):
    fs = M.files(_folder(scale))
    header, types = M.column_types(fs[I.SCHEMA_FILE])
    got = sorted(tuple(r) for r in I.infer_csv_schema_job(spark, _folder(scale)).collect())
    assert got == [(i + 1, h, *types[h]) for i, h in enumerate(header)]
    ddl = {r.table_name: r.ddl for r in I.schema_ddl_generation_job(spark, _folder(scale)).collect()}
    for f, ls in fs.items():
        header, types = M.column_types(ls)
        t = M.file_table(f)
        body = ",\n".join(f'    "{h}" {types[h][0]}' for h in header)
        assert ddl[t] == f'DROP TABLE IF EXISTS "{t}" CASCADE;\nCREATE TABLE "{t}" (\n{body}\n);\n'


def test_ddl_file_text(spark, tmp_path, sf0001):
    lines = I.RetailTables(spark, sf0001).csv_lines
    ddl = I.schema_ddl(lines)
    text = I.write_ddl_file(spark, ddl, str(tmp_path / "ddl"))
    import glob
    parts = glob.glob(str(tmp_path / "ddl" / "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.read() == text
    order = [r.file_name for r in ddl.select("file_name").collect()]
    assert text.count("DROP TABLE") == len(order)
    assert text.index('"suppliers"') < text.index('"attributes"')


@pytest.mark.parametrize("scale", SCALES)
def test_cast_and_dates(spark, scale):
    fs = M.files(_folder(scale))
    header, rows = M.header_and_rows(fs[I.CAST_FILE])
    got = I.cast_to_schema_job(spark, _folder(scale))
    _, types = M.column_types(fs[I.CAST_FILE])
    assert [f.dataType.simpleString() for f in got.schema.fields] == [types[h][1] for h in header]
    assert got.count() == len(rows)
    dates = I.date_parse_cast_job(spark, _folder(scale)).collect()
    assert len(dates) == len(fs[I.DATE_FILE]) - 1
    assert all(r.occurred_ts is None or r.occurred_day == r.occurred_ts.date() for r in dates)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_edge_cells(spark):
    rows = [("t.csv", 1, " a ,b,\tc"),
            ("t.csv", 2, '1,"x ""q"", y",2024-01-02'),
            ("t.csv", 3, '007,  ,2024-01-02 03:04:05'),
            ("t.csv", 4, '2147483648,N/A,2024-01-02\t03:04:05'),
            ("notes.txt", 1, "not a csv")]
    lines = _lines(spark, rows)
    raw = I.raw_file(lines, "t.csv").orderBy("line_no").collect()
    assert raw[0]["b"] == 'x "q", y'
    assert raw[1]["b"] == "  "
    norm = I.normalized_file(lines, "t.csv").orderBy("line_no").collect()
    assert norm[1]["b"] is None and norm[2]["b"] == "N/A"
    types = {r.column_name: r.sql_type for r in I.column_types(lines).collect()}
    assert types == {"a": "BIGINT", "b": "TEXT", "c": "TIMESTAMP"}
    cast = I.cast_file(lines, "t.csv").orderBy("a").collect()
    assert [r.a for r in cast] == [1, 7, 2147483648]
    assert [r.c.hour for r in cast] == [0, 3, 3]
    assert [r.file_name for r in I.folder_scan(lines).collect()] == ["t.csv"]


def test_type_rules_table(spark):
    cases = [(["1", "", "007", "2147483647"], "INTEGER"), (["1", "2147483648"], "BIGINT"),
             (["-2147483648"], "BIGINT"), (["9223372036854775807", "1.5"], "NUMERIC"),
             (["2024-01-02", "2024-01-02 03:04:05"], "TIMESTAMP"), (["2024-13-45"], "TIMESTAMP"),
             (["2024-01-02", "1"], "TEXT"), (["-9223372036854775808"], "TEXT"), (["+1"], "TEXT"),
             ([".5"], "TEXT"), (["5."], "TEXT"), (["1e3"], "TEXT"), (["TRUE"], "TEXT"),
             (["2024-01-02T03:04:05"], "TEXT"), ([""], "TEXT"), ([], "TEXT"),
             (["1" * 44], "TEXT")]
    rows = []
    for i, (cells, _) in enumerate(cases):
        rows.append((f"f{i:02d}.csv", 1, "v"))
        rows += [(f"f{i:02d}.csv", j + 2, c) for j, c in enumerate(cells)]
    got = {r.table_name: r.sql_type for r in I.column_types(_lines(spark, rows)).collect()}
    assert got == {f"f{i:02d}": t for i, (_, t) in enumerate(cases)}


def test_bad_files_fail_and_keep_previous_load(spark, tmp_path):
    good = [("a.csv", 1, "id,when"), ("a.csv", 2, "1,2024-01-02"), ("b.csv", 1, "x"), ("b.csv", 2, "hello")]
    target = str(tmp_path / "load")
    report = I.load_folder(spark, _lines(spark, good), target)
    assert sorted(tuple(r) for r in report.collect()) == [("a", 2, 1, 1), ("b", 1, 1, 1)]
    first = staged.latest_run(spark, target)
    ragged = good + [("b.csv", 3, "hello,again")]
    with pytest.raises(Exception):
        I.load_folder(spark, _lines(spark, ragged), target)
    assert staged.latest_run(spark, target) == first
    bad_date = [("a.csv", 1, "id,when"), ("a.csv", 2, "1,2024-02-30")]
    with pytest.raises(Exception):
        I.load_folder(spark, _lines(spark, bad_date), target)
    assert staged.latest_run(spark, target) == first
    checks = {r.file_name: tuple(r)[1:] for r in I.validate(_lines(spark, ragged + bad_date[1:])).collect()}
    assert checks["b.csv"] == (2, 1, 0, False)
    fails = {(r.file_name, r.line_no, r.problem) for r in I.failing_lines(_lines(spark, ragged)).collect()}
    assert fails == {("b.csv", 3, "ragged")}
    again = I.load_folder(spark, _lines(spark, good), target)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in report.collect())
    tables = I.loaded_tables(spark, target)
    assert sorted(tables) == ["a", "b"]
    assert tables["a"].schema.simpleString() == "struct<id:int,when:timestamp_ntz>"


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_load_reconcile_and_null_counts(spark, scale):
    fs = M.files(_folder(scale))
    rec = {r.table_name: tuple(r)[1:] for r in I.load_row_reconciliation_job(spark, _folder(scale)).collect()}
    assert rec == {M.file_table(f): (len(ls) - 1, len(ls) - 1, True) for f, ls in fs.items()}
    nulls = {(r.table_name, r.column_name): r.nulls for r in I.folder_null_counts_job(spark, _folder(scale)).collect()}
    for f, ls in fs.items():
        header, rows = M.header_and_rows(ls)
        for i, h in enumerate(header):
            assert nulls[(M.file_table(f), h)] == sum(1 for _, c in rows if c[i].strip() == "")


def test_typed_scan_guesses_and_missing_tokens(spark):
    rows = [("s.csv", 1, "n,x,flag,word,when"),
            ("s.csv", 2, "1,1.5,TRUE,N/A,2024-01-02"),
            ("s.csv", 3, "NA,2,false,abc,"),
            ("s.csv", 4, "3,null,True,NaN,2024-01-03")]
    got = I.typed_scan(_lines(spark, rows), "s.csv")
    assert got.schema.simpleString() == \
        "struct<line_no:bigint,n:bigint,x:double,flag:boolean,word:string,when:string>"
    out = {r.line_no: r for r in got.collect()}
    assert out[3].n is None and out[4].x is None and out[2].word is None and out[3].when is None
    assert [out[i].flag for i in (2, 3, 4)] == [True, False, True]
