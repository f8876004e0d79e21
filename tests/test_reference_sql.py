"""Each query with reference SQL returns what DuckDB returns for that SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from knightline.operators import archives
from knightline.plans import catalog
from knightline.sources import tables as named
from knightline.sql.reference import REFERENCE_SQL
from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    df = getattr(catalog, name)(spark, folder)
    expected = duck(folder, REFERENCE_SQL[name])
    assert_same(rows_of(df), expected, df.columns)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "operator, sql",
    [(archives.ingest_new_archives, archives.INGEST_NEW_ARCHIVES_SQL), (archives.refresh_source, archives.REFRESH_SOURCE_SQL)],
)
def test_landing_decisions_match_reference_sql(spark, tables, operator, sql):
    folder = os.path.join(data_root(), tables)
    df = operator(named.listings(spark, folder), named.landing_log(spark, folder))
    assert_same(rows_of(df), duck(folder, sql), df.columns)
