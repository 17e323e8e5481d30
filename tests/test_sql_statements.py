"""Every query with a result statement returns the same rows as DuckDB running that statement."""

import pytest
from support import data_dir, diff, duck_rows, same_rows, spark_rows

from lossguard.plans import monitor, monitor_sql, reports, reports_sql, streams

PLAN_MODULES = [streams, reports, monitor]  # first module defining a name wins


def _pairs():
    for sql_module in (monitor_sql, reports_sql):
        for const in dir(sql_module):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                for plans in PLAN_MODULES:
                    fn = getattr(plans, name, None)
                    if fn is not None and fn.__module__ == plans.__name__:
                        yield name, getattr(plans, name), getattr(sql_module, const)
                        break


PAIRS = sorted(_pairs())


def test_every_statement_has_a_query():
    names = {n for n, _, _ in PAIRS}
    assert len(names) >= 45


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_its_statement(spark, scale, name, query, sql):
    base = data_dir(scale)
    got = spark_rows(query(spark, base))
    expected = duck_rows(sql, base)
    assert same_rows(got, expected), diff(got, expected)
