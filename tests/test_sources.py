import os

from quayside.plans import ingest as I
from quayside.sources import csv_files


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_folder_on_disk(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "Brands.csv", ' id , name\n1,"Maré, Alta"\n2,"a ""q"" b"\n')
    _write(folder, "notes.txt", "not a csv\n")
    listed = sorted((r.file_name, r.table_name) for r in csv_files.list_csv(spark, folder).collect())
    assert listed == [("Brands.csv", "brands")]
    raw = csv_files.read_raw(spark, os.path.join(folder, "Brands.csv"))
    assert raw.columns == ["id", "name"]
    assert sorted(r.name for r in raw.collect()) == ['Maré, Alta', 'a "q" b']
    lines = csv_files.to_lines(spark, folder)
    assert sorted((r.file_name, r.line_no) for r in lines.collect()) == [("Brands.csv", i) for i in (1, 2, 3)]
    types = {r.column_name: r.sql_type for r in I.column_types(lines).collect()}
    assert types == {"id": "INTEGER", "name": "TEXT"}


def test_line_numbers_survive_file_splits(spark, tmp_path):
    folder = str(tmp_path)
    body = "".join(f"{i},row {i}\n" for i in range(1, 5001))
    _write(folder, "big.csv", "id,label\n" + body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = csv_files.to_lines(spark, folder)
        blocks = spark.read.text(folder).rdd.getNumPartitions()
        got = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert blocks > 5
    assert got == [(1, "id,label")] + [(i + 1, f"{i},row {i}") for i in range(1, 5001)]
