"""Links and groups of vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from proofsheet.llm.vector_duplicates import link_tile, link_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string"
NAN, INF = float("nan"), float("inf")


def expected(rows, least):
    """{row number: (links, smallest id of the group)}."""
    def unit(v):
        bad = not v or any(x is None or not np.isfinite(x) for x in v) or not any(v)
        v = None if bad else np.array(v) / max(map(abs, v))
        return None if bad else v / np.linalg.norm(v)

    units, group, links = [unit(r[1]) for r in rows], list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            if a[2] is None or a[2] != b[2] or units[i] is None or units[j] is None or len(a[1]) != len(b[1]):
                continue
            if units[i] @ units[j] >= least:
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    return {i: (links[i], min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None), default=None))
            for i in range(len(rows))}


@pytest.mark.parametrize("block_values", [120, 1 << 20])
def test_matches_all_pairs(spark, block_values):
    draw = np.random.default_rng(8)
    rows = []
    for label in (0, 0, 0, 1, None):
        base = draw.normal(size=6)
        rows += [[base + draw.normal(size=6) * noise, label] for noise in (0, 0, .05, .1, .15, .2, .3) for _ in range(8)]
    rows += [[draw.normal(size=6) * 10.0 ** draw.integers(-300, 300), 0] for _ in range(40)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * 6, [None] * 6, [NAN] * 6, [INF] + [0.0] * 5, [1.0] * 6, [1.0] * 5, [1.0] * 5, [-0.0, 1.0], [0.0, 1.0]]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(None, [0.5, 0.0], 2), (None, [1.0, 0.0], 2), (None, [0.0, 1.0], 2), (700, [0.1, 1.0], 2)]
    table = spark.createDataFrame([(i, v, label, str(at)) for at, (i, v, label) in enumerate(rows)], SCHEMA)
    table = table.withColumnRenamed("n_links", "row").withColumn("component_id", table.label)
    found = link_vectors(table, 0.98, block_values).collect()
    assert {int(r.row): (r.n_links, r.component_id) for r in found} == expected(rows, 0.98)
    assert len(found) == len(rows)


def test_tile_finds_every_link():
    draw = np.random.default_rng(2)
    vectors = np.repeat(draw.normal(size=(300, 64)), 8, axis=0) + draw.normal(size=(2400, 64)) * .17
    vectors[5] = np.eye(64)[3] * 1e9
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.98
    np.fill_diagonal(linked, False)
    copies = draw.integers(1, 4, 2400)
    links, group = link_tile(vectors, copies, 2400, 0.98)
    assert links.sum() > 1000 and (links == linked @ copies).all()
    assert (group[np.nonzero(linked)[0]] == group[np.nonzero(linked)[1]]).all()
    links, _ = link_tile(vectors, copies, 1500, 0.98)
    assert (links[:1500] == linked[:1500, 1500:] @ copies[1500:]).all()


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
