"""Every job with reference SQL returns the same rows as that SQL, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

from petreach.plans import jobs, oracle_sql
from tests.helpers import assert_same, duck_rows

NAMES = sorted(
    n for n in dir(jobs)
    if callable(getattr(jobs, n)) and not n.startswith("_") and hasattr(oracle_sql, n.upper() + "_SQL")
)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    sql = getattr(oracle_sql, name.upper() + "_SQL")
    try:
        df = getattr(jobs, name)(spark, folder)
        assert_same(df, folder, sql)
    except Exception as e:
        # Jobs that collapse segments must abort when a row with an email has an unknown segment.
        if "unknown segment with an email" not in str(e):
            raise
        _, bad = duck_rows(folder, oracle_sql.CHECK_SEGMENT_DOMAIN_SQL)
        assert any(with_email > 0 for _, with_email, _ in bad)


def test_every_sql_constant_has_a_job():
    consts = {n[: -len("_SQL")].lower() for n in dir(oracle_sql) if n.endswith("_SQL") and n.isupper()}
    assert consts <= set(dir(jobs))
