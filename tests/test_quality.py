"""Export hygiene reports against DuckDB statements of the same results."""

import datetime as dt

import pytest

from tests.conftest import assert_same, duck
from wardscope import jobs
from wardscope.operators import quality
from wardscope.sources.tables import read_table

CASES = [
    ("complaint_latest", quality.COMPLAINT_LATEST_SQL),
    ("duplicate_complaints", quality.DUPLICATE_COMPLAINTS_SQL),
    ("neighborhood_band_conflicts", quality.NEIGHBORHOOD_BAND_CONFLICTS_SQL),
    ("neighborhood_name_variants", quality.NEIGHBORHOOD_NAME_VARIANTS_SQL),
    ("late_arrivals", quality.LATE_ARRIVALS_SQL),
    ("resolution_days_consistency", quality.RESOLUTION_DAYS_CONSISTENCY_SQL),
    ("complaint_update_orphans", quality.COMPLAINT_UPDATE_ORPHANS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_sql(spark, sf_dir, odd_dir, name, sql):
    for data_dir in (sf_dir, odd_dir):
        assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir, sql))


def test_upsert_matches_sql_and_is_idempotent(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        complaints = read_table(spark, data_dir, "complaints")
        updates = read_table(spark, data_dir, "complaint_updates")
        merged = quality.upsert_complaints(complaints, updates)
        assert_same(merged, duck(data_dir, quality.COMPLAINT_UPSERT_SQL))
        again = quality.upsert_complaints(merged, updates)
        assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
