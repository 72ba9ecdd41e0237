import random

import numpy as np
import pytest

from lodgewise.operators import quantiles
from lodgewise.operators.quantiles import exact_quantiles

PROBS = [0.25, 0.5, 0.75, 0.9]


def _expected(values):
    return [float(np.percentile(values, q * 100)) for q in PROBS]


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_grouped_quantiles_match_numpy(spark, accuracy):
    rng = random.Random(11)
    rows = []
    for g in range(5):
        size = [1, 2, 40, 3000, 500][g]
        for _ in range(size):
            # Heavy repeats in group 3, a few NaN and NULL rows that must be skipped.
            v = rng.choice([1.0, 2.0, 2.0, 5.5]) if g == 3 else rng.gauss(100, 30)
            rows.append((g, v))
    rows += [(2, None), (2, float("nan"))]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.n, [r[f"q{i}"] for i in range(len(PROBS))])
           for r in exact_quantiles(df, "x", PROBS, ["g"], accuracy=accuracy).collect()}
    for g in range(5):
        values = [v for gg, v in rows if gg == g and v is not None and v == v]
        n, qs = got[g]
        assert n == len(values)
        assert qs == pytest.approx(_expected(values), abs=1e-12)


def test_missed_brackets_are_widened(spark, monkeypatch):
    # With no margin the sketch's brackets often miss their ranks; the answer stays exact.
    monkeypatch.setattr(quantiles, "_MARGIN", 0.0)
    rng = random.Random(2)
    values = [float(rng.randint(0, 50)) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = exact_quantiles(df, "x", PROBS, accuracy=50).first()
    assert row.n == 2000
    assert [row[f"q{i}"] for i in range(len(PROBS))] == pytest.approx(_expected(values), abs=1e-12)


def test_large_parts_are_split_again(spark, monkeypatch):
    # Parts of more than five rows count as large, so ranks are found over several rounds.
    monkeypatch.setattr(quantiles, "FEW_ROWS", 5)
    rng = random.Random(3)
    rows = [("a", rng.gauss(0, 1)) for _ in range(3000)] + [("b", float(rng.randint(0, 9))) for _ in range(900)]
    df = spark.createDataFrame([*rows, ("c", None)], "g string, x double")
    found = {r.g: [r.n, *(r[f"q{i}"] for i in range(len(PROBS)))]
             for r in exact_quantiles(df, "x", PROBS, ["g"], accuracy=30).collect()}
    values = {g: [v for group, v in rows if group == g] for g in "ab"}
    assert found == {g: [len(v), *(pytest.approx(q, abs=1e-12) for q in _expected(v))] for g, v in values.items()}
    assert exact_quantiles(df.where("g = 'c'"), "x", PROBS).count() == 0
