import os

import pytest

from quayside.plans import integrity, integrity_sql
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(integrity.referential_integrity_job(spark, folder), integrity_sql.REFERENTIAL_INTEGRITY_SQL, folder)


def test_hand_made_references(spark):
    child = spark.createDataFrame([(1, 5), (1, 5), (2, 9), (3, 9), (4, None), (5, 7)], "id int, owner bigint")
    owner = spark.createDataFrame([(5,), (5,), (None,)], "id int")
    tables = {"child": child, "owner": owner, "empty": child.limit(0)}
    references = (integrity.Reference("child", "owner", "owner"), integrity.Reference("empty", "owner", "owner"), integrity.Reference("child", "id", "empty"))
    orphans = integrity.orphan_values(tables, references)
    assert sorted((r.value, r.rows) for r in orphans.where("child_column = 'owner'").collect()) == [("7", 1), ("9", 2)]
    assert sorted(map(tuple, integrity.reference_report(tables, orphans, references).collect())) == [
        ("child", "id", "empty", 6, 0, 6, 5), ("child", "owner", "owner", 6, 1, 3, 2), ("empty", "owner", "owner", 0, 0, 0, 0)]
