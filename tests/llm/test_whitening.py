import math
from fractions import Fraction

import numpy as np

from loggerlake.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def made_up_vectors():
    rng = np.random.default_rng(8)
    mixed = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + [3, -200, 0, 1, 0.5]
    vectors = [[float(np.float32(c)) for c in row] for row in mixed]
    return vectors + vectors[:7] * 3


def test_components_equal_direct_computation(spark):
    vectors = made_up_vectors()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], SCHEMA).repartition(3)
    found = whiten(rows).collect()
    whole = [[math.floor(256 * c) for c in v] for v in vectors]
    fitted = sorted(set(map(tuple, whole)))
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    centred = [[n * x - s for x, s in zip(v, sums)] for v in fitted]
    covariance = np.array([[float(Fraction(sum(v[i] * v[j] for v in centred), n**3)) for j in range(5)] for i in range(5)])
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:4], directions.T[::-1][:4]
    assert len(found) == 4 * len(vectors)
    signs = {}
    for row in found:
        k, x = row["component"] - 1, whole[row["vec_id"]]
        assert row["n"] == n == 60
        assert row["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        want = float((np.array(x) - np.array(sums) / n) @ directions[k] / math.sqrt(values[k]))
        sign = signs.setdefault(k, math.copysign(1, want * row["whitened"]))
        assert math.isclose(row["whitened"], sign * want, rel_tol=1e-8, abs_tol=1e-8)
        assert math.isclose(row["explained"], values[k] / np.trace(covariance), rel_tol=1e-9)
        assert row["identity_error"] < 1e-9


def test_far_values_stay_exact(spark):
    rows = spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 1.0]), (3, [3e9, 5.0]), (4, [1e17, 7.0])], "vec_id bigint, embedding array<double>")
    found = {(r["vec_id"], r["component"]): r for r in whiten(rows.where("vec_id < 4")).collect()}
    whole = [(256 * 10**9, 0), (-256 * 10**9, 256), (3 * 256 * 10**9, 5 * 256)]
    sums = [sum(column) for column in zip(*whole)]
    for k, x in enumerate(whole, 1):
        exact = sum((3 * a - s) ** 2 for a, s in zip(x, sums))
        assert found[k, 1]["deviation"] == (exact if exact < 2**63 else None)
    assert abs(sum(found[k, 1]["whitened"] ** 2 for k in (1, 2, 3)) / 3 - 1) < 1e-9
    assert whiten(rows).count() == 4  # beside such a far vector the second direction is no more than rounding


def test_tables_without_variance_give_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "b")], SCHEMA)
    assert whiten(rows).collect() == []
    assert whiten(rows.limit(0)).collect() == []
    line = spark.createDataFrame([(1, [1.0, 2.0], "a"), (None, [3.0, 4.0], "b")], SCHEMA)
    assert sorted((r["vec_id"] or 0, r["component"], round(abs(r["whitened"]), 9)) for r in whiten(line).collect()) == [(0, 1, 1.0), (1, 1, 1.0)]
