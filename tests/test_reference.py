"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from reelhouse import tasks
from reelhouse.plans.reference import reference_names, reference_sql
from tests.compare import compare_with_reference, diff, duckdb_for

# Jobs that apply the drops one by one and write after each drop take longer; they run on the smallest tables.
BY_DROP = {"actors_snapshot", "directors_snapshot", "genres_snapshot", "companies_snapshot", "countries_snapshot",
           "languages_snapshot", "movies_snapshot", "raw_replay_all_loads", "warehouse_restart_after_stop",
           "streaming_feed_ingest", "load_audit", "cast_links_delete_insert", "movies_snapshot_hard_delete", "movie_change_log",
           "movie_performance_history"}
NAMES = reference_names()


def _check(spark, source_dir, name):
    con = duckdb_for(source_dir)
    got, want = compare_with_reference(getattr(tasks, name)(spark, source_dir), con, reference_sql(name))
    assert got == want, f"{name} at {source_dir}\n{diff(got, want)}"


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, sf_small, name):
    _check(spark, sf_small, name)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in BY_DROP])
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)
