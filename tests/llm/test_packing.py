"""Packing: every token back in its place, and the cheapest cuts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from martspark.llm.packing import SENTENCE_CUT, cheapest_cuts, pack_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word_bpe_49k.json")

TEXTS = [
    None, "", "One. Two! It's 12,5% | of <|endoftext|> them?", "Ça va?  Être ou ne\tpas. Ångström 。 ぁ。",
    "x" * 9000, "word " * 700 + "end.", "A. B. C. " * 200, "| | |", "e.g.:a'll,can't.stop;now", "One. Two!", "One. Two!",
]


def put_together(rows) -> dict[int, list[int]]:
    """Each document's tokens from its pieces, which must fit."""
    pieces = defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length > 0
        pieces[row.doc_id].append(row)
    texts = {}
    for doc_id, own in pieces.items():
        ids: list[int] = []
        for row in sorted(own, key=lambda row: row.start):
            assert row.start == len(ids)
            ids += np.frombuffer(row.ids, "<u4").tolist()
        assert {row.doc_tokens for row in own} == {len(ids)}
        texts[doc_id] = ids
    return texts


@needs_tokenizer
@pytest.mark.parametrize(("size", "block"), [(64, 200), (4096, 1 << 20)])
def test_gives_every_token_back(spark, size, block):
    rows = [(number, text, 5, b"x") for number, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int, ids binary").repartition(2)
    packed = pack_documents(documents, TOKENIZER, sequence_tokens=size, block_tokens=block).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert put_together(packed) == {
        number: tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for number, text in enumerate(TEXTS)
    }
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for own in sequences.values():
        reach = 0
        for offset, length in sorted(own):
            assert offset == reach
            reach += length
        assert reach <= size


@needs_tokenizer
def test_packs_repeated_rows_and_none(spark):
    documents = spark.createDataFrame([(None, "a b")] * 3 + [(1, "a b")] * 2, "doc_id long, text string")
    packed = pack_documents(documents, TOKENIZER)
    assert sorted((str(row.doc_id), row.length, row.doc_tokens) for row in packed.collect()) == (
        [("1", 3, 3)] * 2 + [("None", 3, 3)] * 3
    )
    assert pack_documents(documents.limit(0), TOKENIZER).collect() == []


@pytest.mark.parametrize("closed", [True, False])
def test_cuts_are_the_cheapest(closed):
    """Against a search through all ways to cut."""
    chance = random.Random(1)
    for _ in range(60):
        steps = [chance.randint(1, 12) for _ in range(chance.randint(1, 14))]
        places = np.cumsum([0, *steps])
        costs = np.array([chance.choice([0, SENTENCE_CUT]) + 3 for _ in places])

        def price(begin: int, end: int) -> float:
            length = places[end] - places[begin]
            return costs[end] + (0 if length & (length - 1) == 0 else 16 - length) if length <= 16 else float("inf")

        least = [0.0]
        for end in range(1, len(places)):
            least.append(min(least[begin] + price(begin, end) for begin in range(end)))
        cuts = cheapest_cuts(places, costs, 16, closed)
        assert cuts[0] == 0 and cuts == sorted(set(cuts))
        total = sum(price(begin, end) for begin, end in zip(cuts, cuts[1:]))
        wanted = least[-1] if closed else min(cost for cost, at in zip(least, places) if places[-1] - at <= 16)
        assert total == wanted
