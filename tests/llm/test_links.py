"""Near copies and nearest codes against comparing everything with everything."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerlink.llm import code_search, near_vectors


def components(keys, links):
    group = {k: k for k in keys}
    for _ in keys:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.06 * rng.standard_normal(16)).tolist(), int(i % 12 == 0)) for i in range(240)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [], 1), (906, [float("inf")] * 16, 1)]
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    close = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    group = components(range(240), [(int(a), int(b)) for a, b in zip(*np.nonzero(close))])
    table = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.link_vectors(table).collect()}
    assert found == {**{i: (int(close[i].sum()), group[i], group[i] == i) for i in range(240)}, **{r[0]: (0, r[0], True) for r in odd}}


def test_equal_vectors_count_each_other(spark):
    a, b, c = [1.0, 0.0], [0.999, 0.01], [0.0, 1.0]
    rows = [(i, a, 1) for i in range(10, 60)] + [(5, b, 1), (6, b, 1), (7, c, 1), (8, a, 2), (9, a, 2)]
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {i: (51, 5, i == 5) for i in (5, 6, *range(10, 60))} | {7: (0, 7, True), 8: (1, 8, True), 9: (1, 8, False)}


def test_a_tight_label_beside_a_larger_loose_one_loses_no_links(spark):
    rng = np.random.default_rng(6)
    loose, x = rng.standard_normal((9000, 48)), rng.standard_normal((6000, 48))
    x = np.sqrt(0.1) * x / np.linalg.norm(x, axis=1)[:, None]
    x[:, 0] += np.sqrt(0.9)
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.standard_normal((300, 48))
    aside -= (aside * x[:300]).sum(axis=1)[:, None] * x[:300]
    partners = 0.981 * x[:300] + np.sqrt(1 - 0.981 ** 2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(15300), "embedding": [*x, *partners, *loose], "label": np.repeat([1, 2], [6300, 9000])}))
    group = {r.vec_id: r.component_id for r in near_vectors.link_vectors(table).collect()}
    assert sum(group[6000 + i] == group[i] for i in range(300)) >= 297


def test_near_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((8000, 64))
    x = np.sqrt(0.1) * x / np.linalg.norm(x, axis=1)[:, None]
    x[:, 0] += np.sqrt(0.9)
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.standard_normal((400, 64))
    aside -= (aside * x[:400]).sum(axis=1)[:, None] * x[:400]
    partners = 0.981 * x[:400] + np.sqrt(1 - 0.981 ** 2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(8400), "embedding": [*x, *partners], "label": np.ones(8400, np.int64)}))
    group = {r.vec_id: r.component_id for r in near_vectors.link_vectors(table).collect()}
    assert sum(group[8000 + i] == group[i] for i in range(400)) >= 398


@pytest.mark.parametrize("nearest, cell_codes", [(1, code_search.CELL_CODES), (7, 20)])
def test_code_search_equals_brute_force(spark, nearest, cell_codes):
    rng = np.random.default_rng(4)
    codes = [int(c) for c in rng.integers(-(1 << 63), 1 << 63, 150)] + [12345] * 30
    table = spark.createDataFrame([*enumerate(codes), (1000, None)], "key long, code long")
    found = {}
    for r in code_search.nearest_codes(table, table.where("key % 50 = 0"), nearest, cell_codes).collect():
        found.setdefault(r["query"], []).append((r["rank"], r["distance"], r["key"]))
    for query in range(0, 180, 50):
        near = sorted((((codes[query] ^ c) & ((1 << 64) - 1)).bit_count(), k) for k, c in enumerate(codes))[:nearest]
        assert sorted(found[query]) == [(i + 1, d, k) for i, (d, k) in enumerate(near)]
