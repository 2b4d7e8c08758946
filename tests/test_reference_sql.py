"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data
from visitstar.plans import jobs, load_jobs
from visitstar.plans.reference_sql import reference_names, reference_sql
from visitstar.streaming import jobs as stream_jobs


def _job(name):
    for module in (jobs, load_jobs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# Loads, streams and their replays write tables and take longest; they are
# compared on the smallest scale, every other query also on the copy of the
# tables with extra NULLs, repeated rows and repeated keys.
SLOW = {name for name in reference_names()
        if name.startswith(("load_", "stream_", "replay_", "register_", "maintain_"))}
CASES = [(n, "sf0.001") for n in reference_names()] + \
        [(n, "odd") for n in reference_names() if n not in SLOW]


@pytest.mark.parametrize("name,scale", CASES)
def test_matches_reference(spark, name, scale):
    folder = data(scale)
    result = _job(name)(spark, folder)
    con = duck(folder)
    expected = con.execute(reference_sql(name)).fetchall()
    assert result.columns == [d[0] for d in con.description]
    assert_same_rows([tuple(r) for r in result.collect()], expected)
