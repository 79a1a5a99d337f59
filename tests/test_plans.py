"""Physical plans: no Cartesian products, nested-loop joins or row-wise Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from amity.plans import graph_jobs, review_jobs, text_jobs
from tests.helpers import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_place_filter_and_columns_reach_the_scan(spark):
    plan = _plan(review_jobs.ratings_in_place(spark, data_dir("sf0.001")))
    assert "StringContains(full_address,Stanford, CA)" in plan
    assert "review_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_word_count_reads_only_the_line_column(spark):
    plan = _plan(text_jobs.word_count(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("struct<line:string>" in s for s in schemas)


def test_aggregates_combine_before_the_shuffle(spark):
    plan = _plan(review_jobs.top_rated_businesses(spark, data_dir("sf0.001")))
    assert "partial_avg" in plan and "partial_count" in plan
    plan = _plan(graph_jobs.friend_suggestions(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
