"""Connected components of made-up graphs, dealt to tasks that see only parts of them."""

from __future__ import annotations

import random

import pytest

from logsift.llm.components import connected_components


def walked(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


@pytest.fixture
def many_tasks(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_components(spark, many_tasks):
    draw = random.Random(5)
    names = draw.sample(range(10_000), 700)
    path = list(zip(names[:200], names[1:201], strict=True))
    star = [(names[210], x) for x in names[211:500]]
    pairs = [tuple(draw.sample(names[500:], 2)) for _ in range(120)]
    links = [*path, *star, *pairs, *pairs[:9], (names[205], names[205]), (names[499], names[498])]
    draw.shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long")).collect()
    assert len(found) == len(dict(found)) and dict(found) == walked(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
