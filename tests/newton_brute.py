"""A plain NumPy version of Newton boosting, used to check the Spark fit."""

import math

import numpy as np


def fit(X, y, n_estimators, learning_rate, max_depth):
    n, nf = X.shape
    share = y.mean()
    F = np.full(n, math.log(share / (1 - share)))
    nodes = [(0, 1, None, None, F[0], n)]
    for m in range(1, n_estimators + 1):
        p = 1 / (1 + np.exp(-F))
        r = y - p
        h = p * (1 - p)
        update = np.zeros(n)
        frontier = [(1, np.arange(n), 0)]
        while frontier:
            k, idx, d = frontier.pop(0)
            rk = r[idx]
            best = None
            if d < max_depth and rk.min() != rk.max():
                for f in range(nf):
                    xs = X[idx, f]
                    order = np.argsort(xs, kind="stable")
                    xs_s, r_s = xs[order], rk[order]
                    vals, starts = np.unique(xs_s, return_index=True)
                    if len(vals) < 2:
                        continue
                    cum_r = np.cumsum(r_s)
                    ends = np.r_[starts[1:], len(xs_s)] - 1
                    tot_n, tot_r = len(xs_s), cum_r[-1]
                    for j in range(len(vals) - 1):
                        nl = ends[j] + 1
                        rl = cum_r[ends[j]]
                        nr, rr = tot_n - nl, tot_r - rl
                        g = nl * nr / (nl + nr) * (rl / nl - rr / nr) ** 2
                        thr = (vals[j] + vals[j + 1]) / 2
                        cand = (round(g, 6), -f, -thr)
                        if best is None or cand > best[0]:
                            best = (cand, f, thr, g)
            if best is None:
                hs = h[idx].sum()
                v = r[idx].sum() / hs if hs >= 1e-12 else 0.0
                nodes.append((m, k, None, None, v, len(idx)))
                update[idx] = v
                continue
            _, f, thr, g = best
            nodes.append((m, k, f, thr, None, len(idx)))
            left = idx[X[idx, f] <= thr]
            right = idx[X[idx, f] > thr]
            frontier.append((2 * k, left, d + 1))
            frontier.append((2 * k + 1, right, d + 1))
        F = F + learning_rate * update
    return nodes, F
