"""Tests for connected components on graphs that span multiple partitions."""

import itertools
import random
from collections import defaultdict

from seriescast.llm.components import connected_components
from tests.llm.corpora import find_connected_components


def test_handles_long_path_large_star_duplicate_edges_and_self_loop(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.seriescast.saltRows", 20)
    path = random.Random(0).sample(range(-100, 200), 120)
    star = [(5_000, leaf) for leaf in range(1_000, 1_300)]
    edges = [
        *itertools.pairwise(path),
        *star,
        *star[:9],
        (2**62, -(2**62)),
        (7_000, 7_000),
    ]
    neighbours = defaultdict(set)
    for src, dst in edges[:-1]:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    actual = connected_components(
        spark.createDataFrame(edges, "id bigint, other bigint")
    ).collect()
    assert sorted(actual) == sorted(find_connected_components(neighbours).items())


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(
            spark.createDataFrame([], "id bigint, other bigint")
        ).count()
        == 0
    )
