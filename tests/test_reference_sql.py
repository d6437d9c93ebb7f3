"""Each job with checking SQL (``<JOB>_SQL`` beside it) equals that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.frames import bag, duck, spark_rows
from threadlens.plans import discover, ingest, label


def checked_jobs():
    for module in (discover, ingest, label):
        for name in dir(module):
            job = getattr(module, name[:-4].lower(), None) if name.endswith("_SQL") else None
            if callable(job) and job.__module__ == module.__name__:
                yield job.__name__, job, getattr(module, name)


JOBS = {name: (job, sql) for name, job, sql in checked_jobs()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_checking_sql(spark, name, scale):
    from tests.conftest import data_dir
    root = f"{data_dir()}/{scale}"
    job, sql = JOBS[name]
    cols, expected = duck(root, sql)
    df = job(spark, root)
    assert df.columns == cols
    assert bag(spark_rows(df, cols)) == bag(expected)
