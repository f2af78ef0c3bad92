"""Vector codes against distances to every codebook entry."""

from __future__ import annotations

import numpy as np
import pytest

from martspark.llm.vector_codes import PartSearch, encode_vectors, fit_codebooks


@pytest.mark.parametrize(("count", "width", "spread"), [(64, 4, 40), (64, 2, 3), (5, 8, 1000), (1, 1, 2)])
def test_finds_the_first_nearest_entry(count, width, spread):
    chance = np.random.default_rng(count + width)
    entries = chance.integers(-spread, spread, (count, width))
    vectors = np.concatenate([chance.integers(-3 * spread, 3 * spread, (500, width)), entries])
    distances = ((vectors[:, None] - entries) ** 2).sum(axis=-1)
    entry, distance = PartSearch(entries).nearest(vectors)
    assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_codebooks_and_codes(spark):
    chance = np.random.default_rng(2)
    vectors = [(number, [float(x) for x in row], "l") for number, row in enumerate(chance.normal(0, 1, (300, 8)))]
    odd = [[None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, None, [], [1.0] * 4, [1e300] * 8]
    rows = vectors + [(1000 + number, vector, None) for number, vector in enumerate(odd)] + [(None, [0.0] * 8, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(3)
    books = fit_codebooks(frame, parts=2, entries=16, rounds=2)

    kept = [row for row in rows if row[1] and len(row[1]) == 8 and None not in row[1] and np.isfinite(row[1]).all()]
    parts = np.clip(np.floor(np.array([row[1] for row in kept]) * 256), -(1 << 27), 1 << 27).astype(int).reshape(-1, 2, 4)
    wanted = parts[:16].transpose(1, 0, 2).copy()

    def nearest(part: int) -> tuple[np.ndarray, np.ndarray]:
        distances = ((parts[:, part, None] - wanted[part]) ** 2).sum(axis=-1)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(2):
        codes = [nearest(part)[0] for part in (0, 1)]
        for part in (0, 1):
            for entry in set(codes[part].tolist()):
                own = parts[codes[part] == entry, part]
                wanted[part, entry] = own.sum(axis=0) // len(own)
    assert (books == wanted).all()

    coded = {row.vec_id: (list(row.code), row.error) for row in encode_vectors(frame, books).collect()}
    (first, near), (second, far) = nearest(0), nearest(1)
    assert coded == {
        row[0]: ([first[at], second[at]], near[at] + far[at]) for at, row in enumerate(kept)
    }


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, -0.5], 7), (1, [0.5, -0.5], 7)], "vec_id long, embedding array<float>, label int")
    books = fit_codebooks(frame, parts=2)
    assert books.tolist() == [[[128], [128]], [[-128], [-128]]]
    assert [tuple(row.code) for row in encode_vectors(frame, books).collect()] == [(0, 0), (0, 0)]
    none = frame.limit(0)
    assert encode_vectors(none, fit_codebooks(none)).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        fit_codebooks(frame, parts=3)
