"""Trust over links between hosts against the closed form of personalised PageRank."""

from __future__ import annotations

import random

import numpy as np

from emberline.llm import host_trust


def test_spread_trust(spark):
    """Made-up links with chains, circles, hubs and hosts without any."""
    rng = random.Random(8)
    size = 40
    links = {(k, (k + 1) % 12): 1 for k in range(12)} | {(k, k + 1): 2 for k in range(12, 25)}
    links |= {(rng.randrange(size), rng.randrange(size)): rng.randint(1, 5) for _ in range(60)} | {(k, 3): 1 for k in range(30)}
    links = {pair: n for pair, n in links.items() if pair[0] != pair[1]}
    seeds = [(f"h{k}", float(k % 7 == 0), rng.random() * (k % 5 == 0)) for k in range(size - 3)]
    found = {row.host: row for row in host_trust.spread_trust(
        spark.createDataFrame(seeds, "host string, trust double, distrust double"),
        spark.createDataFrame([(f"h{a}", f"h{b}", n) for (a, b), n in links.items()],
                              "host string, target string, count bigint")).collect()}
    weights = np.zeros((size, size))
    for (a, b), n in links.items():
        weights[a, b] = n
    for kind, ways in ((1, weights), (2, weights.T)):
        shares = ways / np.maximum(ways.sum(axis=1, keepdims=True), 1)
        start = np.array([seed[kind] for seed in seeds] + [0.0] * 3)
        want = np.linalg.solve(np.eye(size) - host_trust.DAMPING * shares.T, start)
        got = [found[f"h{k}"][kind] if f"h{k}" in found else 0.0 for k in range(size)]
        assert np.abs(got - want).sum() <= 1.01 * host_trust.TOLERANCE * sum(seed[1] + seed[2] for seed in seeds)
