"""The SQL versions of jobs return the same rows as the DataFrame versions."""

from __future__ import annotations

import pytest

from amity.plans import graph_jobs, review_jobs, sql_jobs
from tests.helpers import data_dir, rows_of


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,job", [(graph_jobs, "mutual_friend_counts"),
                                        (graph_jobs, "top_pairs_with_profiles"),
                                        (review_jobs, "top_rated_businesses"),
                                        (review_jobs, "ratings_in_place")])
def test_sql_equals_dataframe_job(spark, folder, module, job):
    path = data_dir(folder)
    assert rows_of(getattr(sql_jobs, job)(spark, path)) == rows_of(getattr(module, job)(spark, path))
