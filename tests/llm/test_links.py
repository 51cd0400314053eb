"""The search for linked sets against a comparison of all pairs, on random sets."""

from __future__ import annotations

import numpy as np

from barforge.llm.components import smallest_reachable
from barforge.llm.shingle_join import links


def _groups(pairs):
    if not pairs:
        return {}
    nodes, smallest = smallest_reachable(*np.array(pairs).T)
    return dict(zip(nodes.tolist(), smallest.tolist()))


def test_smallest_reachable_follows_chains():
    assert _groups([(5, 4), (3, 4), (2, 3), (9, 8), (7, 7)]) == {2: 2, 3: 2, 4: 2, 5: 2, 7: 7, 8: 8, 9: 8}


def test_links_join_what_all_pairs_join():
    draw = np.random.default_rng(5)
    bases = draw.integers(0, 2**63, (4, 40)).astype(np.uint64)
    sets = []
    for k in range(80):
        members = bases[k % 4].copy()
        changed = int(draw.integers(0, 8))
        members[draw.integers(0, 40, changed)] = draw.integers(0, 2**63, changed).astype(np.uint64)
        sets.append(np.unique(members))
    for left, right in ((sets, None), (sets[:40], sets[40:])):
        shift, others = (0, left) if right is None else (len(left), right)
        linked = []
        for a, one in enumerate(left):
            for b, other in enumerate(others):
                both = len(np.intersect1d(one, other))
                if (right is not None or b < a) and 100 * both >= 75 * (len(one) + len(other) - both):
                    linked.append((a, b + shift))
        assert _groups([(a, b + shift) for a, b in links(left, right, 75)]) == _groups(linked)
