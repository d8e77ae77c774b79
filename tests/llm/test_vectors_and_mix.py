"""Vector clusters, vector codes and the mix of sources, against plain calculations on made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from ledgerprint.llm import centroids, source_mix, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, code string, packed int"


@pytest.fixture(scope="module")
def rows():
    """Vectors with repeated rows and keys, ties, exact zeros, one huge component and unusable ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.2, (6, 64))
    made = [(i, (centres[i % 6] + rng.normal(0, 0.1, 64)).astype("f4").tolist(), i % 3 or None) for i in range(150)]
    made += [made[0], made[1], (2, made[3][1], 1), (200, [0.0] * 64, None), (201, [0.0] * 64, 1), (202, [0.25] * 63 + [3e4], 1),
             (None, made[5][1], 2)]
    bad = [(300, None, 1), (301, [], 1), (302, [0.1] * 63, 1), (303, [0.1] * 63 + [None], 1), (304, [0.1] * 63 + [float("nan")], 1),
           (305, [0.1] * 63 + [float("-inf")], None)]
    return made, bad


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 0) for r in rows[0] + rows[1]], VECTORS).repartition(5)


def _whole(rows: list[tuple], scale: int, largest: int) -> np.ndarray:
    return np.clip(np.floor(scale * np.array([np.float32(r[1]) for r in rows], float)), -largest, largest).astype(np.int64)


def _rounds(vectors: np.ndarray, centres: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centres and distances after the given rounds, comparing everything with everything."""
    for left in range(rounds, -1, -1):
        apart = np.square(vectors[:, None] - centres).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if left:
            centres = np.array([vectors[nearest == k].sum(axis=0) // max(1, (nearest == k).sum()) if (nearest == k).any() else c
                                for k, c in enumerate(centres)])
    return nearest, apart.min(axis=1), centres


@pytest.mark.parametrize("count", [7, 1000])
def test_clusters_equal_a_plain_search(rows, vectors, count):
    made = rows[0]
    whole = _whole(made, centroids.SCALE, centroids.LARGEST)
    packed = [centroids.coefficients(v[None]).astype("<i4").tobytes() for v in whole]
    order = sorted(range(len(made)), key=lambda i: (
        made[i][0] is None, hashlib.sha256(f"2:{made[i][0]}".encode()).hexdigest(), packed[i]))
    nearest, apart, centres = _rounds(whole, whole[order[:count]], 5)
    found = centroids.cluster(vectors, count)
    assert np.array_equal(found.centroids, centres)
    assert Counter(map(tuple, found.members.collect())) == Counter(
        (r[0], k, d) for r, k, d in zip(made, nearest.tolist(), apart.tolist()))


def test_transform_is_undone_exactly():
    v = np.random.default_rng(1).integers(-centroids.LARGEST, centroids.LARGEST, (50, 64))
    assert np.array_equal(centroids.components(centroids.coefficients(v)), v)
    assert np.array_equal(np.square(centroids.coefficients(v // 9)).sum(axis=1), 64 * np.square(v // 9).sum(axis=1))


def test_codes_equal_a_plain_search(rows, vectors):
    made = rows[0]
    whole = _whole(made, vector_codes.SCALE, vector_codes.LARGEST)
    order = sorted(range(len(made)), key=lambda i: (made[i][0] is None, made[i][0], whole[i].astype("<i4").tobytes()))[:16]
    parts = [_rounds(whole[:, p:p + 8], whole[order, p:p + 8], 6) for p in range(0, 64, 8)]
    found = vector_codes.compress(vectors, keep=("label",))
    assert np.array_equal(found.codebooks, np.array([centres for _, _, centres in parts]))
    codes, errors = np.array([n for n, _, _ in parts]).T, sum(d for _, d, _ in parts)
    assert Counter((r.vec_id, r.label, bytes(r.code), r.error) for r in found.rows.collect()) == Counter(
        (r[0], r[2], bytes(c), e) for r, c, e in zip(made, codes.tolist(), errors.tolist()))


def test_grid_cells_never_lose_the_nearest_entry(monkeypatch):
    monkeypatch.setattr(vector_codes, "MEMO_CELLS", 500)
    rng = np.random.default_rng(9)
    cells = vector_codes.Cells(rng.integers(-2000, 2000, (8, 16, 8)))
    for _ in range(4):
        v = rng.integers(-2500, 2500, (200, 64))
        parts, entry, distance = cells.nearest(v)
        apart = np.square(parts[:, None] - np.tile(cells.codebooks, (200, 1, 1))).sum(axis=2)
        assert np.array_equal(entry, apart.argmin(axis=1)) and np.array_equal(distance, apart.min(axis=1))


def test_no_usable_vectors_give_no_rows(spark, rows):
    for made in ([], rows[1]):
        none = spark.createDataFrame([(*r, "x", "y", 0) for r in made], VECTORS)
        assert centroids.cluster(none).members.count() == 0
        assert vector_codes.compress(none, keep=("label",)).rows.count() == 0


def test_targets_stop_at_twice_a_source():
    sizes = {"b": 1000, None: 10, "a": 100, "Z": 400, "\U0001f600": 0, "é": 0}
    found = source_mix.targets(sizes)
    # Resharing in turns, as long as a source is over its limit.
    weight = dict(zip(["Z", "a", "b", "é", "\U0001f600", None], [5, 2, 1, 5, 2, 1]))
    fixed: dict = {}
    while True:
        left, of = Fraction(3, 2) * 1510 - sum(fixed.values()), sum(w for s, w in weight.items() if s not in fixed)
        share = {s: left * w / of for s, w in weight.items() if s not in fixed}
        over = {s: 2 * sizes[s] for s, n in share.items() if n > 2 * sizes[s]}
        if not over:
            break
        fixed |= over
    assert found == fixed | share
    assert sum(found.values()) == Fraction(3, 2) * 1510


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents of uneven sources, with a long one, blanks, repeated rows and null keys."""
    made = [(i, "w " * (1 + i * 7 % 40), "hot" if i % 3 else f"s{i % 4}") for i in range(900)]
    made += [(900, None, "s1"), (901, "", None), (902, " \n", "blank"), (903, "x " * 3000, "hot"), (904, "one", None)]
    made += [made[4], made[4], (None, "w w", "hot"), (None, "w w w", "s1")]
    return spark.createDataFrame([(*r, 1, "x") for r in made], "doc_id long, text string, source string, size int, FINISH string")


def test_mix_meets_its_targets_at_every_point(documents):
    found = source_mix.mix(documents).collect()
    of_source = defaultdict(list)
    for r in found:
        of_source[r.source].append(r)
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted(
        (r.doc_id or -1, len((r.text or "").split())) for r in documents.collect())
    total = sum(r.size for r in found)
    assert 1.5 * total - 3000 <= sum(r.taken for r in found) <= 1.5 * total
    wanted = source_mix.targets({s: sum(r.size for r in rows) for s, rows in of_source.items()})
    for name, rows in of_source.items():
        longest = max(r.size for r in rows)
        assert {r.target for r in rows} == {float(wanted[name])}
        assert abs(sum(r.taken for r in rows) - wanted[name]) <= longest + 0.01 * wanted[name]
        # The words that are through at half time are half of the target.
        assert abs(sum(r.size for r in rows for time in r.finish if time <= 0.5) - wanted[name] / 2) <= longest
        assert all(r.taken == r.size * len(r.finish) <= 2 * r.size for r in rows)
    again = source_mix.mix(documents.repartition(7)).collect()
    assert Counter(map(str, again)) == Counter(map(str, found))


def test_copies_come_in_the_order_of_their_times(documents):
    unique = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    mixed = source_mix.mix(unique)
    times = {r.doc_id: r.finish for r in mixed.collect()}
    ordered = source_mix.in_order(unique, mixed)
    keys = [r.doc_id for r in ordered.collect()]
    assert ordered.columns == unique.columns and Counter(keys) == Counter({k: len(t) for k, t in times.items() if t})
    seen, at = Counter(), []
    for k in keys:
        at.append(times[k][seen[k]])
        seen[k] += 1
    assert at == sorted(at)
    assert source_mix.mix(documents.limit(0)).count() == 0
