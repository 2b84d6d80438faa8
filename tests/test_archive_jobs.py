"""Archive merges against their result SQL."""

import pytest
from pyspark.sql import functions as F

from loggerlake.plans import archive_jobs as J
from tests.support import assert_same

CASES = [
    (J.merge_observations, J.MERGED_ARCHIVE_SQL),
    (J.rebuild_archive_from_log, J.REBUILT_ARCHIVE_SQL),
    (J.upsert_archive_partitions, J.UPSERTED_ARCHIVE_SQL),
    (J.store_merged_archive, J.MERGED_ARCHIVE_SQL),
    (J.store_upserted_archive, J.UPSERTED_ARCHIVE_SQL),
    (J.archive_as_of_batch, J.ARCHIVE_AS_OF_MEDIAN_BATCH_SQL),
    (J.archive_changes, J.ARCHIVE_CHANGES_SQL),
    (J.count_duplicates, J.COUNT_DUPLICATES_SQL),
    (J.conflicting_duplicates, J.CONFLICTING_DUPLICATES_SQL),
    (J.latest_reading, J.LATEST_READING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert assert_same(job(spark, root), sql, root) > 0


@pytest.mark.parametrize("job,sql", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_job_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), sql, odd_root)


def test_merge_key_is_unique(spark, root):
    df = J.merge_observations(spark, root)
    assert df.count() == df.select("source", "station", "parameter", "ts").distinct().count()


def test_one_pass_equals_sequential_merges(spark, small_root):
    """Merging trips one by one in trip order equals merging them all at once."""
    from loggerlake.operators.merge import resolve_duplicates
    from loggerlake.sources import tables as T

    obs = T.observations_as_arrivals(T.observations(spark, small_root))
    state = T.archive_as_arrivals(T.archive(spark, small_root))
    batches = [r[0] for r in obs.select("batch_seq").distinct().orderBy("batch_seq").collect()]
    for b in batches:
        state = resolve_duplicates(state.unionByName(obs.where(F.col("batch_seq") == b)), keep_null_winners=True)
        state = state.checkpoint()
    from loggerlake.operators.merge import drop_null_winners

    sequential = drop_null_winners(state).select("source", "station", "parameter", "ts", "value", "warning")
    one_pass = J.merge_observations(spark, small_root)
    assert sorted(sequential.collect()) == sorted(one_pass.collect())


def test_replaying_latest_batch_changes_nothing(spark, small_root):
    from loggerlake.operators.merge import drop_null_winners, resolve_duplicates
    from loggerlake.sources import tables as T

    stored = J.merge_observations_stored(spark, small_root)
    newest = J.latest_batch(T.observations_as_arrivals(T.observations(spark, small_root)))
    again = drop_null_winners(resolve_duplicates(stored.unionByName(newest), keep_null_winners=True))
    cols = ["source", "station", "parameter", "ts", "value", "warning"]
    assert sorted(again.select(*cols).collect()) == sorted(J.merge_observations(spark, small_root).collect())
