"""Values that travel between blocks of a made-up graph."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from amity import session
from amity.operators import graph_blocks, networks
from tests import test_networks

graph = test_networks.graph


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(graph_blocks, "LINKS_PER_BLOCK", 20)


def test_core_numbers_over_many_blocks(graph, small_blocks):
    test_networks.test_core_numbers_equal_peeling(graph)


def test_influence_over_many_blocks(graph, small_blocks):
    test_networks.test_influence_equals_the_solved_equations(graph)


def test_core_numbers_of_a_long_chain_take_few_passes(spark, monkeypatch):
    tables, scratch_path = [], session.scratch_path
    monkeypatch.setattr(session, "scratch_path", lambda *parts: tables.append(parts) or scratch_path(*parts))
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)], "user_a long, user_b long")
    users = spark.range(101).withColumnRenamed("id", "user_id")
    assert {r.core for r in networks.core_numbers(edges, users).collect()} == {1}
    assert len(tables) < 10


def test_a_value_is_sent_to_a_block_once(spark, monkeypatch):
    monkeypatch.setattr(graph_blocks, "LINKS_PER_BLOCK", 500)
    edges = spark.createDataFrame([(a, b) for a in range(50) for b in range(a + 1, 50)], "user_a long, user_b long")
    blocks = graph_blocks.GraphBlocks(edges)
    try:
        mail = blocks.begin(lambda block: (np.zeros(1), np.ones(len(block.users))))
        sent = mail.where("sender is not null").agg(F.sum(F.octet_length("content"))).first()[0]
    finally:
        blocks.close()
    assert blocks.n_blocks == 5 and sent == 50 * 5 * 8  # there are 2,450 links
