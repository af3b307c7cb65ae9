"""Each query with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import os

import pytest

import artvet.queries as Q
from artvet.reference_sql import oracle_queries

from compare import duck, rows_of_duck, rows_of_spark

ORACLES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    got = getattr(Q, name)(spark, base)
    cols = got.columns
    expected = rows_of_duck(duck(base), ORACLES[name], cols)
    actual = rows_of_spark(got, cols)
    assert actual == expected
