"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from martspark.llm import ranked_search
from martspark.llm.ranked_search import ImpactTree, rank_documents

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERMS.findall(text or "")]


def directly(documents: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    held = [Counter(terms(text)) for _, text in documents]
    worded, words = sum(bool(own) for own in held), sum(own.total() for own in held)
    frequency = Counter(term for own in held for term in own)
    found = []
    for item, text in items:
        scores = []
        for (doc_id, _), own in zip(documents, held):
            length = 10 + (90 * own.total() * worded) // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * worded + 2) / (2 * frequency[term] + 1)))
                * ((10**9 * own[term]) // (1000 * own[term] + 8 * length))
                for term in set(terms(text)) & own.keys()
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        ranked = sorted(scores, key=lambda found: (found[0], found[1], found[2] or 0))[:top]
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(ranked, 1)]
    return found


@pytest.fixture
def corpus() -> list[tuple]:
    chance = random.Random(5)
    words = [f"w{number}" for number in range(60)] + ["Ñandú", "ÉTÉ", "x9", "B"]
    texts = [" ".join(chance.choices(words, weights=range(1, 65), k=chance.randint(1, 40))) for _ in range(120)]
    texts += [texts[0]] * 20 + [None, "", "?! --", "w1 " * 3000]  # ties, and texts without a term
    ids = [7 * number % 1000 for number in range(len(texts))]
    return list(zip(ids, texts)) + [(None, texts[0]), (None, None)]


ITEMS = [(1, "W1, w2. ñandú w63"), (2, "ÉTÉ b x9 x9 unknown"), (3, None), (None, "w5 w6"), (4, "unknown"), (5, "w0 w0 w0")]


@pytest.mark.parametrize("grid", [1 << 14, 8])
def test_ranks_like_a_direct_search(spark, corpus, monkeypatch, grid):
    monkeypatch.setattr(ranked_search, "GRID_DOCUMENTS", grid)
    documents = spark.createDataFrame(
        [(*row, 1, "a") for row in corpus], "doc_id long, text string, rank int, item_id string"
    ).repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = [tuple(row) for row in rank_documents(documents, items, top=10).collect()]
    wanted = directly(corpus, ITEMS, 10)
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert {item for item, *_ in found} == {1, 2, None, 5}


def test_ranks_the_same_in_blocks_of_items(spark, corpus):
    documents = spark.createDataFrame(corpus, "doc_id long, text string")
    items = spark.createDataFrame([(str(item), text) for item, text in ITEMS], "item_id string, text string")
    whole, blocks = (rank_documents(documents, items, 3, chars).collect() for chars in (1000, 20))
    assert sorted(map(tuple, whole)) == sorted(map(tuple, blocks)) != []


def test_empty_tables_have_no_ranks(spark, corpus):
    documents, items = (spark.createDataFrame(corpus[:3], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert rank_documents(documents.limit(0), items).collect() == []
    assert rank_documents(documents, items.limit(0)).collect() == []


def test_tree_holds_every_impact_and_the_largest_of_each_quarter():
    chance = np.random.default_rng(3)
    grid = np.where(chance.random((37, 70)) < 0.1, chance.integers(1, 100, (37, 70)), 0)
    rows, columns = np.nonzero(grid)
    tree = ImpactTree(rows, columns, grid[rows, columns])
    assert tree.levels == 7 and tree.largest[0] == grid.max()
    row, column = map(np.ravel, np.indices(grid.shape))
    cells = np.zeros(len(row), np.int64)
    for level in range(tree.levels - 1, -1, -1):
        cells = tree.quarter(cells, 2 * ((row >> level) & 1) + ((column >> level) & 1))
        if level == 5:
            assert tree.largest[cells[0]] == grid[:32, :32].max()
    assert (tree.largest[cells] == grid.ravel()).all()
