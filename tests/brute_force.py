"""Brute-force reference implementations of the operators, in plain Python with exact fractions."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations


def jaccard(left, right):
    return len(left & right) / len(left | right)


def similar_pairs(sets, threshold):
    return [
        (a, b, len(sets[a] & sets[b]), jaccard(sets[a], sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if jaccard(sets[a], sets[b]) >= threshold
    ]


def cosine_pairs(vectors, threshold):
    def dot(a, b):
        return sum(
            value * vectors[b].get(member, 0) for member, value in vectors[a].items()
        )

    nonzero_ids = sorted(
        vector_id for vector_id in vectors if dot(vector_id, vector_id)
    )
    pairs = combinations(nonzero_ids, 2)
    cosines = [
        (a, b, round(dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)), 9)) for a, b in pairs
    ]
    return [pair for pair in cosines if pair[2] >= threshold]


def most_similar(sets, catalogue, k):
    rows = []
    for set_id, members in sets.items():
        candidates = [
            other
            for other in catalogue
            if other != set_id and members & catalogue[other]
        ]
        candidates.sort(key=lambda other: (-jaccard(members, catalogue[other]), other))
        for rank, other in enumerate(candidates[:k], 1):
            other_members = catalogue[other]
            rows.append(
                (
                    set_id,
                    other,
                    len(members & other_members),
                    jaccard(members, other_members),
                    rank,
                )
            )
    return rows


def pearson_weights(ratings):
    """Return (business, other, n_common, weight) for business pairs sharing a rater, in both orders."""
    all_stars = defaultdict(list)
    latest = defaultdict(dict)
    for user, business, stars in ratings:
        all_stars[business].append(Fraction(str(stars)))
        latest[business][user] = Fraction(str(stars))
    means = {business: sum(stars) / len(stars) for business, stars in all_stars.items()}
    rows = []
    for a, b in combinations(sorted(all_stars), 2):
        deviations = [
            (latest[a][u] - means[a], latest[b][u] - means[b])
            for u in latest[a]
            if u in latest[b]
        ]
        dot_product = sum(x * y for x, y in deviations)
        squared_norm_product = sum(x * x for x, _ in deviations) * sum(
            y * y for _, y in deviations
        )
        weight = (
            dot_product / math.sqrt(squared_norm_product) if dot_product > 0 else 0.0
        )
        if deviations:
            rows += [(a, b, len(deviations), weight), (b, a, len(deviations), weight)]
    return rows


def top_neighbours(ratings, k=20):
    """Return (business, rank, other, n_common, weight) for each business's top ``k`` neighbours."""
    neighbours = defaultdict(list)
    for business, other, n_common, weight in pearson_weights(ratings):
        if weight > 0 and n_common >= 2:
            neighbours[business].append((other, n_common, weight))
    return [
        (business, rank, *entry)
        for business, entries in neighbours.items()
        for rank, entry in enumerate(sorted(entries, key=_neighbour_sort_key)[:k], 1)
    ]


def _neighbour_sort_key(entry):
    other, n_common, weight = entry
    return -round(weight, 9), -n_common, other


def rmse(pairs):
    squared_errors = [(prediction - label) ** 2 for prediction, label in pairs]
    return math.sqrt(sum(squared_errors) / len(squared_errors))


def blend(cf_score, model_score):
    return (
        0.15 * cf_score + 0.85 * model_score
        if cf_score != 0 and abs(model_score - cf_score) < 0.6
        else model_score
    )
