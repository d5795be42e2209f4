import numpy as np
import pytest

from lumen.ml import products


@pytest.mark.parametrize("columns", [3, 40, 300])
def test_largest_products_equal_a_full_sort(monkeypatch, columns):
    monkeypatch.setattr(products, "STRIP_ROWS", 7)
    monkeypatch.setattr(products, "STRIP_COLUMNS", 16)
    monkeypatch.setattr(products, "PAIRS", 50)
    rng = np.random.default_rng(2)
    x, y = rng.integers(-2, 3, (20, 3)).astype(float), rng.integers(-2, 3, (columns, 3)).astype(float)
    barred = np.nonzero(rng.random((20, columns)) < 0.3)
    row, column, score = products.largest_products(x, y, 5, np.full(20, 1e-9), lambda i, j: (x[i] * y[j]).sum(1), barred)
    every = x @ y.T
    every[barred] = -np.inf
    for i in range(20):
        want = [j for j in np.lexsort((np.arange(columns), -every[i]))[:5] if every[i, j] > -np.inf]
        assert column[row == i].tolist() == want and score[row == i].tolist() == every[i, want].tolist()


@pytest.mark.parametrize("scale", [1.0, 1e-20, 1e20])
def test_largest_products_of_vectors_that_single_precision_cannot_tell_apart(scale):
    rng = np.random.default_rng(4)
    x, y = (scale * (1 + 1e-9 * rng.normal(size=(n, 8))) for n in (300, 3000))
    size = 1e-14 * (x * x).sum(1)
    row, column, _ = products.largest_products(x, y, 3, size, lambda i, j: (x[i] * y[j]).sum(1))
    for i in range(0, 300, 50):
        assert column[row == i].tolist() == np.lexsort((np.arange(3000), -(x[i] * y).sum(1)))[:3].tolist()
