"""Vector codes against a plain search of every entry."""

import numpy as np
import pytest

from casemart.llm import vector_codes


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks of whole-number vectors in order of their ids, by comparing with all entries."""
    cut = vectors.reshape(len(vectors), parts, -1).astype(object)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def assign():
        away = ((cut[:, :, None] - books[None]) ** 2).sum(axis=-1)
        return away.argmin(axis=2), away.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                chosen = cut[codes[:, p] == e, p]
                if len(chosen):
                    books[p, e] = [sum(column) // len(chosen) for column in chosen.T]
    return *assign(), books


@pytest.mark.parametrize("length", [1, 3, 8, 12])
def test_nearest_entries_and_scaled_distances(length):
    rng = np.random.default_rng(length)
    parts, entries = rng.integers(-9, 9, (500, length)), rng.integers(-9, 9, (16, length))
    entry, scaled = vector_codes.nearest(vector_codes.walsh(parts), vector_codes.walsh(entries))
    away = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (entry == away.argmin(axis=1)).all()
    assert (scaled == away.min(axis=1) * vector_codes.padded_length(length)).all()


def test_transform_is_ordered_by_sign_changes():
    rows = vector_codes.walsh(np.eye(16, dtype=np.int64)).T
    assert np.count_nonzero(np.diff(np.sign(rows), axis=1), axis=1).tolist() == list(range(16))
    assert (rows @ rows.T == 16 * np.eye(16)).all()


@pytest.mark.parametrize("count", [5, 700])
def test_codes_equal_the_plain_search(spark, count):
    values = np.random.default_rng(count).normal(0, 0.2, (count, 24)).astype(np.float32)
    values[count // 2] = values[0]
    rows = [(i, v, "r") for i, v in enumerate(values.tolist())]
    # Made up for the test: vectors that can't be coded.
    odd = [None, [], [1.0] * 23 + [None], [float("nan")] * 24, [float("inf")] * 24, [1.0] * 5, [1e9] * 24]
    rows += [(count + i, v, "r") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(5)
    found = vector_codes.encode(vectors)
    got = {r["row"]["vec_id"]: r for r in found.rows.collect()}
    codes, errors, books = plain_codes(np.floor(values.astype(np.float64) * 4096).astype(np.int64))
    assert len(got) == len(rows) and (found.codebooks == books).all()
    assert [got[i]["code"] for i in range(count)] == codes.tolist()
    assert [got[i]["error"] for i in range(count)] == errors.tolist()
    assert all(got[count + i]["code"] is None and got[count + i]["error"] is None for i in range(len(odd)))


def test_nothing_to_code(spark):
    for rows in ([], [(1, None), (None, [])]):
        found = vector_codes.encode(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert [r["code"] for r in found.rows.collect()] == [None] * len(rows) and not found.codebooks.size
