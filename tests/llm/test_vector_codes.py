"""Vector codes against a plain restatement with whole distance computations."""

import hashlib
from collections import defaultdict

import numpy as np

from tempest.llm.vector_codes import compress_vectors


def restated(rows, entries, parts=4, rounds=4):
    kept = [(k, v, label) for k, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    units = np.floor(np.array([v for _, v, _ in kept]) * 1024).astype(np.int64)
    order = np.argsort([k for k, _, _ in kept], kind="stable")
    pieces = np.split(units, parts, axis=1)
    books = [piece[order[:entries]].copy() for piece in pieces]

    def nearest(piece, book):
        return ((piece[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for piece, book in zip(pieces, books):
            best = nearest(piece, book).argmin(axis=1)
            for entry in set(best.tolist()):
                own = piece[best == entry]
                book[entry] = own.sum(axis=0) // len(own)
    distances = [nearest(piece, book) for piece, book in zip(pieces, books)]
    errors = sum(d.min(axis=1) for d in distances)
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors.tolist()):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    codes = ["".join(f"{d[k].argmin():02x}" for d in distances) for k in range(len(kept))]
    return sorted((k, c, e, by_label[label], digest) for (k, _, label), c, e in zip(kept, codes, errors.tolist()))


def test_codes_equal_plain_distances(spark):
    draw = np.random.default_rng(8)
    rows = [(k, (draw.normal(size=16) * 0.3).tolist(), [1, 2, None][k % 3]) for k in range(700)]
    rows += [(1000, rows[3][1], 1), (1001, None, 1), (1002, [float("nan")] * 16, 2), (1003, [None] * 16, 2)]
    kind = "vec_id long, embedding array<double>, label int"
    found = compress_vectors(spark.createDataFrame(rows, kind).repartition(5)).collect()
    assert sorted(map(tuple, found)) == restated(rows, 256)
    few = rows[:9] + [(5000 + k, rows[2][1], None) for k in range(40)]
    assert sorted(map(tuple, compress_vectors(spark.createDataFrame(few, kind)).collect())) == restated(few, 256)


def test_odd_vectors_keep_a_row(spark):
    kind = "vec_id long, embedding array<double>, label int, code string, id long"
    rows = [(1, [0.5] * 8, 1, "x", 1), (2, [0.25] * 4, 1, None, 1), (3, [1e300] * 8, 1, None, 1), (4, [], 1, None, 1)]
    found = {r["vec_id"]: r for r in compress_vectors(spark.createDataFrame(rows, kind)).collect()}
    assert {k: r["code"] for k, r in found.items()} == {1: "00000000", 2: None, 3: None, 4: None}
    assert found[2]["label_error"] == 0
    assert compress_vectors(spark.createDataFrame([], kind)).count() == 0
    assert compress_vectors(spark.createDataFrame([(1, None, 1, "", 1)], kind)).count() == 0
