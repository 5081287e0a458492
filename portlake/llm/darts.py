"""Weighted min-hash signatures by throwing darts.

Every element of a weighted set has an area: its weight by all ranks from 0 up. Hashed
darts fall on that area evenly, the same for every set that holds the element. A dart hits a
coordinate of the signature by its hash, and each coordinate keeps the dart of the lowest rank. Two sets keep the
same dart in a coordinate with a probability of their weighted Jaccard similarity. Darts are thrown
only up to the rank where all coordinates are likely hit, so a signature costs about as
many steps as the set has elements, not elements times coordinates.
"""

from __future__ import annotations

import numpy as np

from portlake.llm.arrays import mix


def weight_regions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the weights [0, count) at powers of two: the element's index and the region's number.

    Region 0 is [0, 1); region r is [2**(r - 1), 2**r). An element has each region that its weight reaches.
    """
    regions = np.ceil(np.log2(counts)).astype(np.int64) + 1
    elements = np.repeat(np.arange(len(counts)), regions)
    starts = np.concatenate([[0], np.cumsum(regions)[:-1]])
    return elements, np.arange(len(elements)) - starts[elements] if len(counts) else elements


def signatures(sets: np.ndarray, elements: np.ndarray, counts: np.ndarray, size: int, coordinates: int) -> np.ndarray:
    """The signature of each of `size` weighted sets; rows of sets without elements are 0.

    `sets`, `elements` and `counts` list the elements: the set's index, the element's hash, its whole-number weight.
    """
    best = np.full(size * coordinates, np.inf)
    darts = np.zeros(size * coordinates, np.uint64)
    weight = np.bincount(sets, counts, minlength=size)
    at, region = weight_regions(counts)
    owner, most, low = sets[at], counts[at].astype(float), np.where(region > 0, 2.0 ** (region - 1), 0.0)
    width = np.where(region > 0, low, 1.0)
    seed = mix(elements[at] + region.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    rank = np.zeros(len(at))
    thrown = np.zeros(len(at), np.uint64)
    reach = coordinates * (np.log(coordinates) + 3) / np.maximum(weight, 1)
    pending, waiting = np.arange(len(at)), []
    while len(pending):
        thrown[pending] += np.uint64(1)
        dart = mix(seed[pending] + thrown[pending] * np.uint64(0xE7037ED1A0B428DB))
        rank[pending] -= np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / width[pending]
        place = mix(dart)
        inside = low[pending] + (place >> np.uint64(32)).astype(float) / 2.0**32 * width[pending] < most[pending]
        cell = owner[pending] * coordinates + ((place & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        hit, ranks = cell[inside], rank[pending][inside]
        np.minimum.at(best, hit, ranks)
        won = best[hit] == ranks
        darts[hit[won]] = dart[inside][won]
        near = rank[pending] < reach[owner[pending]]
        waiting.append(pending[~near])
        pending = pending[near]
        if not len(pending):  # throw farther for sets with a coordinate that no dart has hit
            missed = np.isinf(best.reshape(size, coordinates)).any(axis=1)
            rest = np.concatenate(waiting)
            again = missed[owner[rest]]
            reach[missed] *= 2
            pending, waiting = rest[again], []
    return darts.reshape(size, coordinates)
