"""Every query with reference SQL matches DuckDB on the small and odd tables."""

import pytest

import compare
from touchline import jobs, reference_sql

NAMES = sorted(reference_sql.all_statements())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, path)
    cols, expected = compare.rows_of_duck(compare.duck(path), reference_sql.statement(name))
    assert df.columns == cols
    extra, missing = compare.diff(compare.rows_of_spark(df), expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
