import pytest

from starmart.plans import history
from tests.oracle import assert_matches

CASES = [
    (history.user_dim_scd2_history, history.USER_DIM_SCD2_HISTORY_SQL),
    (history.user_dim_scd2_merge, history.USER_DIM_SCD2_MERGE_SQL),
    (history.fact_user_version_as_of, history.FACT_USER_VERSION_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versioned_dimension_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_matches(job(spark, base), base, sql)


def test_compacting_the_dimension_keeps_its_rows(spark, data_root, tmp_path):
    from starmart.sources.snapshots import SnapshotStore

    root = str(tmp_path / "dim")
    before = sorted(map(repr, history.user_dim_scd2_merge(spark, f"{data_root}/sf0.01", store_root=root).collect()))
    after = sorted(map(repr, history.compact_dimension(SnapshotStore(spark, root)).collect()))
    assert after == before
