"""The largest inner products of two sets of vectors, without a table of all products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

STRIP_ROWS = 256
STRIP_COLUMNS = 1024
#: Pairs that are scored at a time.
PAIRS = 10_000
#: Single precision serves as long as it leaves at most so many candidates for each wanted one.
CANDIDATES = 16


def _single(x: np.ndarray, y: np.ndarray, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``x`` and ``y`` in single precision, with the slack of their products; unchanged if their numbers are too large for it."""
    largest = max(np.abs(x).max(), np.abs(y).max())
    if not largest < 1e15:
        return x, y, slack
    single = np.finfo(np.float32)
    off = single.eps * (np.abs(x) @ np.abs(y).max(0)) + single.tiny * (1 + largest)
    return x.astype(np.float32), y.astype(np.float32), slack + (x.shape[1] + 4) * off


def _best(row: np.ndarray, column: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` pairs of each row with the highest score, best first."""
    order = np.lexsort((column, -score, row))
    rows = row[order]
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return row[order], column[order], score[order]


def largest_products(x: np.ndarray, y: np.ndarray, k: int, slack: np.ndarray, score: Callable[[np.ndarray, np.ndarray], np.ndarray],
                     barred: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``x``, the ``k`` rows of ``y`` with the highest score: rows, columns and scores, best first.

    ``score`` gives the exact scores of pairs, which have the order of the products apart from rounding. Products
    of row i are off by less than ``slack[i]``. Equal scores go to the lower column. ``barred`` lists pairs
    to leave out, in the order of their rows.

    The products only find the candidates, so single precision does at first. Where it cannot tell the best
    from many others, double precision takes over.
    """
    groups = max(64, 4 * k)
    width = -(-min(STRIP_COLUMNS, len(y)) // groups) * groups

    def strip_best(start: int, x: np.ndarray, y: np.ndarray, slack: np.ndarray, most: float) -> tuple[np.ndarray, ...] | None:
        """The best of the rows from ``start``, or nothing if some columns bring more than ``most`` candidates."""
        strip, margin = x[start:start + STRIP_ROWS], 2 * slack[start:start + STRIP_ROWS]
        products = np.full((len(strip), width), -np.inf, x.dtype)
        # column j belongs to group j % groups; k groups reach the k-th largest of their maxima, so k columns do
        by_group, top = products.reshape(len(strip), -1, groups), np.full((len(strip), groups), -np.inf, x.dtype)
        limit = np.full(len(strip), np.finfo(x.dtype).min)
        best, waiting = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), []

        def settle() -> None:
            nonlocal best
            row, column, product = (np.concatenate(parts) for parts in zip(*waiting))
            waiting.clear()
            near = np.flatnonzero(product >= limit[row])
            for at in range(0, len(near), PAIRS):
                i, j = row[near[at:at + PAIRS]], column[near[at:at + PAIRS]]
                best = _best(*(np.concatenate(pair) for pair in zip(best, (i, j, score(i + start, j)))), k)

        if barred:
            a, b = np.searchsorted(barred[0], [start, start + len(strip)])
            barred_rows, barred_columns = barred[0][a:b] - start, barred[1][a:b]
        for first in range(0, len(y), STRIP_COLUMNS):
            part = y[first:first + STRIP_COLUMNS]
            np.matmul(strip, part.T, out=products[:, :len(part)])
            products[:, len(part):] = -np.inf
            if barred:
                here = (barred_columns >= first) & (barred_columns < first + len(part))
                products[barred_rows[here], barred_columns[here] - first] = -np.inf
            # a product that is not a number hides no other one
            maxima = np.fmax.reduce(by_group, axis=1)
            np.fmax(top, maxima, out=top)
            rows = np.flatnonzero(np.fmax.reduce(maxima, axis=1) >= limit)
            reached = np.partition(top[rows], -k, axis=1)[:, -k] - margin[rows]
            limit[rows] = np.maximum(limit[rows], reached.astype(x.dtype))
            i, group = np.nonzero(maxima[rows] >= limit[rows, None])
            row = rows[i]
            i, step = np.nonzero(by_group[row, :, group] >= limit[row, None])
            if len(i) > most:
                return None
            waiting.append((row[i], first + step * groups + group[i], products[row[i], step * groups + group[i]]))
            if sum(len(w[0]) for w in waiting) > PAIRS:
                settle()
        if waiting:
            settle()
        return best[0] + start, best[1], best[2]

    exact, found = (x, y, slack), []
    used, most = _single(*exact), CANDIDATES * k * STRIP_ROWS
    for start in range(0, len(x), STRIP_ROWS):
        best = strip_best(start, *used, most)
        if best is None:
            used, most = exact, np.inf
            best = strip_best(start, *used, most)
        found.append(best)
    return tuple(np.concatenate(parts) for parts in zip(*found))
