"""Splits, classifiers, clustering and factorisation."""

from __future__ import annotations

import math
import random
import tempfile

import numpy as np
import pytest


def _brute_bayes(rows, smoothing=1.0):
    train = [r for r in rows if r["in_train"]]
    classes = sorted({r["y"] for r in train})
    n = len(train)
    params = {}
    for c in classes:
        xs = np.array([r["x"] for r in train if r["y"] == c])
        s = xs.sum(axis=0)
        params[c] = (math.log(len(xs) / n), np.log((s + smoothing) / (s.sum() + len(s) * smoothing)))
    out = {}
    for r in rows:
        if r["in_train"]:
            out[r["id"]] = None
            continue
        scores = [(params[c][0] + float(np.dot(r["x"], params[c][1])), -c) for c in classes]
        out[r["id"]] = -max(scores)[1]
    return out


def test_least_costs_keep_ties_in_order_and_leave_out_what_is_barred():
    import numpy as np
    from amity.operators.nearest import _least
    costs = np.array([3.0, 1.0, np.inf, 1.0, 2.0, 2.0, 2.0])
    assert _least(costs, 4).tolist() == [1, 3, 4, 5]
    assert _least(costs, 7).tolist() == _least(costs, 9).tolist() == [1, 3, 4, 5, 6, 0]
