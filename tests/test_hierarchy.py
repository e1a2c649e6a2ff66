import pytest

from quayside.operators.hierarchy import closure, rollup


def test_a_chain_of_200_levels_reaches_its_root(spark):
    nodes = spark.createDataFrame([(i, i - 1 if i > 1 else None) for i in range(1, 201)], "id int, parent_id int")
    values = spark.createDataFrame([(200, 5), (1, 2)], "id int, value int")
    rows = {r.id: r for r in rollup(nodes, values).collect()}
    assert (rows[200].root_id, rows[200].depth, rows[200].tree) == (1, 199, 5)
    assert (rows[1].own, rows[1].tree) == (2, 7) and len(rows) == 200


def test_a_cycle_is_an_error(spark):
    nodes = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, None)], "id int, parent_id int")
    with pytest.raises(ValueError, match="among its own ancestors"):
        closure(nodes)


def test_an_unknown_parent_ends_the_chain(spark):
    nodes = spark.createDataFrame([(1, 99), (2, 1)], "id int, parent_id int")
    assert {(r.id, r.ancestor, r.distance) for r in closure(nodes).collect()} == {(1, 1, 0), (2, 2, 0), (2, 1, 1)}
