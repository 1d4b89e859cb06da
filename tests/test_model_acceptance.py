"""Acceptance criteria of the remaining model jobs on the sf0.01 tables."""

import math

import numpy as np
import pytest
from freightlens.plans.common import clean, table


def _rmse(y, p):
    y, p = np.asarray(y, float), np.asarray(p, float)
    return float(np.sqrt(((y - p) ** 2).mean()))


def _auc(labels, scores):
    """Area under the ROC curve from ranks (ties get average ranks)."""
    labels, scores = np.asarray(labels), np.asarray(scores, float)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = scores[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_auc_helper_on_known_case():
    assert _auc([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]) == pytest.approx(0.75)
