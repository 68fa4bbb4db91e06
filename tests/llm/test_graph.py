"""Test that connected components do not depend on when distributed contraction stops."""

import random
from itertools import pairwise

import pytest

from medroster.llm import graph
from medroster.llm.rows import store
from tests.llm import corpus


@pytest.mark.parametrize("last_step_edges", [40, 10_000])
def test_component_id_is_min_id_for_chain_star_and_random_graphs(
    cluster, monkeypatch, last_step_edges
):
    monkeypatch.setattr(graph, "LAST_STEP_EDGES", last_step_edges)
    rng = random.Random(19)
    edges = [
        *pairwise(range(200)),
        *[(299, leaf) for leaf in range(200, 290)],
        (295, 295),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    ids = [None if rng.random() < 0.1 else rng.randrange(1_000) for _ in range(500)]
    edges_df = store(corpus.documents(cluster, edges, "a bigint, b bigint"))
    nodes_df = store(
        corpus.documents(cluster, enumerate(ids), "node bigint, own_id bigint")
    )
    result = graph.with_component_id(
        nodes_df, graph.link_components(edges_df, len(edges))
    )
    actual = [row.component_id for row in result.orderBy("node").collect()]
    assert actual == corpus.compute_component_ids(ids, edges)
