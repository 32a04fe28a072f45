"""DartMinHash signatures of weighted sets.

Every element owns a fixed, endless shower of darts. A dart has a height (which weight it
needs), an arrival time and a target coordinate, all fixed by hashes of the element. A set
catches the darts that fall below its elements' weights; each coordinate of its signature
is the earliest dart caught there. Two sets agree in a coordinate with a probability equal
to their weighted Jaccard similarity. Large sets catch enough darts early, so an element
costs about one hash however long the signature is.
"""

from __future__ import annotations

import numpy as np

from contrail.llm.text import mix


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int,
               size: int) -> np.ndarray:
    """A ``n_docs`` x ``size`` matrix of 64-bit dart hashes; sets without weight keep zeros.

    ``doc`` (ascending), ``element`` and ``weight`` are parallel; an element occurs once per set.
    """
    earliest = np.full(n_docs * size, np.inf)
    caught = np.zeros(n_docs * size, np.uint64)
    total = np.bincount(doc, weight, n_docs)
    # Beyond this time a coordinate is still empty once in about a thousand sets.
    until = np.where(total > 0, size * (np.log(size) + 7) / np.maximum(total, 1e-9), 0)
    # The area under a weight is cut into slabs of height 1, each with its own darts.
    slabs = np.ceil(weight).astype(np.int64)
    owner = np.repeat(np.arange(len(doc)), slabs)
    floor = np.arange(len(owner)) - np.repeat(np.cumsum(slabs) - slabs, slabs)
    seed, room, of = mix(element[owner] + mix(floor)), weight[owner] - floor, doc[owner]
    time, throw = np.zeros(len(owner)), 0
    while len(seed):
        throw += 1
        dart = mix(seed, throw)
        time = time - np.log(_uniform(dart))
        flying = time < until[of]
        seed, room, of, time, dart = (x[flying] for x in (seed, room, of, time, dart))
        landed = mix(dart, 1)
        hit = _uniform(landed) < room
        at = of[hit] * size + (mix(landed[hit], 2) % np.uint64(size)).astype(np.int64)
        when, what = time[hit], landed[hit]
        order = np.argsort(-when, kind="stable")
        at, when, what = at[order], when[order], what[order]
        better = when < earliest[at]
        at, when, what = at[better], when[better], what[better]
        earliest[at], caught[at] = when, what  # of several darts the last written is earliest
    return caught.reshape(n_docs, size)
