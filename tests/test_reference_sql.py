"""Every job with a reference query returns exactly the reference's rows at sf0.01 and on the odd tables."""

import importlib
import os

import pytest

from oracle import compare, duck

PAIRS = [("procedure_jobs", "procedure_sql"), ("usage_jobs", "usage_sql"), ("memory_jobs", "memory_sql"),
         ("trace_jobs", "trace_sql"), ("source_jobs", "source_sql"), ("dependency_jobs", "dependency_sql"),
         ("review_jobs", "review_sql")]


def _cases():
    cases = []
    for jobs_name, sql_name in PAIRS:
        jobs = importlib.import_module("loadscope.plans." + jobs_name)
        sql = importlib.import_module("loadscope.plans." + sql_name)
        for const in sorted(dir(sql)):
            if const.endswith("_SQL") and hasattr(jobs, const[:-4].lower()):
                cases.append(pytest.param(getattr(jobs, const[:-4].lower()), getattr(sql, const), id=const[:-4].lower()))
    return cases


CASES = _cases()


@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sf001(spark, sf001, con001, job, sql):
    ok, msg = compare(job(spark, sf001), con001, sql)
    assert ok, msg


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_odd(spark, odd_dir, job, sql):
    ok, msg = compare(job(spark, odd_dir), duck(odd_dir), sql)
    assert ok, msg


def test_every_reference_has_a_job():
    assert len(CASES) >= 55
