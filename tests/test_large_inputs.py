"""Cells, baskets and dates at the edge of what the reports accept."""

import itertools

import pytest
from pyspark.sql import functions as F

from quayside.functions.text import csv_cells
from quayside.operators import similarity
from quayside.plans import ingest


def test_long_quoted_cells(spark):
    cell = 'a""b,c' * 50_000
    lines = spark.createDataFrame([("notes.csv", 1, "id,note"), ("notes.csv", 2, f'1,"{cell}"')],
                                  "file_name string, line_no bigint, line string")
    assert lines.where("line_no = 2").select(csv_cells(F.col("line")).alias("c")).first().c == ["1", cell.replace('""', '"')]
    assert ingest.raw_file(lines, "notes.csv").first().note == cell.replace('""', '"')
    assert [r.sql_type for r in ingest.infer_schema(lines, "notes.csv").orderBy("position").collect()] == ["INTEGER", "TEXT"]


@pytest.mark.parametrize("text", ["2024", "2024-03", "2024-01-02T10", "2024-02-31"])
def test_text_that_is_no_date_fails(spark, text):
    lines = spark.createDataFrame([("d.csv", 1, "at"), ("d.csv", 2, "2024-01-02 03:04:05"), ("d.csv", 3, text)],
                                  "file_name string, line_no bigint, line string")
    good = ingest.parse_dates(lines.where("line_no < 3"), "d.csv", "at").first()
    assert str(good.occurred_ts) == "2024-01-02 03:04:05" and str(good.occurred_day) == "2024-01-02"
    with pytest.raises(Exception):
        ingest.parse_dates(lines, "d.csv", "at").collect()


def test_large_baskets_in_bounded_slices():
    import numpy as np
    import pandas as pd
    baskets = [list(range(60)), [3, 5], [7], list(range(10, 40))]
    frame = pd.DataFrame({"ids": baskets, "ws": [[1.0 + i % 3 for i in b] for b in baskets]})
    expected = {}
    for basket in baskets:
        for a, b in itertools.combinations(basket, 2):
            expected[a, b] = expected.get((a, b), 0) + (1.0 + a % 3) * (1.0 + b % 3)
    found = {}
    for part in similarity._partial_gram(60, limit=100)(iter([frame])):
        assert len(part) < 400
        for a, b, dot in part.itertuples(index=False):
            found[a, b] = found.get((a, b), 0) + dot
    assert found == expected and np.isfinite(sum(found.values()))
