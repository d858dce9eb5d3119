from tests.conftest import assert_same, duck
from wardscope import jobs
from wardscope.operators import fairness


def test_fairness_scores_match_sql(spark, sf_dir):
    assert_same(jobs.fairness_scores(spark, sf_dir), duck(sf_dir, fairness.FAIRNESS_SCORES_SQL))


def test_fairness_scores_odd(spark, odd_dir):
    assert_same(jobs.fairness_scores(spark, odd_dir), duck(odd_dir, fairness.FAIRNESS_SCORES_SQL))
