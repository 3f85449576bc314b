"""Jobs with an exact result, compared with their expected-result SQL run in DuckDB."""

import os

import pytest

from marquee.plans import forecast, prepare, recommend, segment, sentiment
from marquee.plans.sql import available, load

from helpers import bag, duck

JOBS = {}
for module in (prepare, segment, forecast, recommend, sentiment):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root), scale)
    df = JOBS[name](spark, folder)
    cols, expected = duck(folder, load(name))
    assert df.columns == cols
    assert bag(r for r in df.collect()) == bag(expected)
