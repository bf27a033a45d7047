"""Every query with a SQL statement of its answer agrees with DuckDB on the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys, the cases the staging
filters, zero-fills and multiplicities exist for.
"""

from __future__ import annotations

import duckdb
import pytest

from martlet.plans import expected, jobs
from tests.compare import assert_same_rows

TABLES = ("car_models", "cars", "car_orders", "shop_customers", "shop_orders", "order_payments")
# Jobs that replay many daily runs; checked on the smallest folder to keep the suite quick.
MULTI_RUN = {"customer_segments_backfill", "car_model_orders_daily_upserts"}


def _duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("name", expected.available())
def test_query_matches_its_sql(spark, odd_folder, small_folder, name):
    folder = small_folder if name in MULTI_RUN else odd_folder
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    res = _duckdb(folder).execute(expected.statement(name, **jobs.sql_parameters(name)))
    assert df.columns == [d[0] for d in res.description]
    assert_same_rows([tuple(r) for r in got], res.fetchall())
