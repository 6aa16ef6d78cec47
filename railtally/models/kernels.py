"""The few numerical routines that run inside tasks, each on a piece of bounded size."""

import sys
from fractions import Fraction

import numpy as np
from pyspark import cloudpickle

# Tasks carry this code with them, so executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTANCE_BATCH_SIZE = 2**22

# A hub's trip factor may lead the others' by this much. More would change no digit, and could overflow.
MAX_HUB_FACTOR_RATIO = 1e100


def find_segment_starts(
    totals: np.ndarray, sizes: np.ndarray, min_days: int, min_percent: int
) -> np.ndarray:
    """Binary segmentation of many series at once, which lie one after another. Returns where stretches start.

    All cuts of all open stretches are scored together in floating point. Only those that may be the best
    are compared again in whole numbers, so ties are true ties.
    """
    dtype = (
        np.int64 if totals.sum(dtype=float) * sizes.max() < 2.0**62 / 100 else object
    )
    sums = np.concatenate([[0], totals.astype(dtype).cumsum()])
    stops = sizes.cumsum()
    starts = stops - sizes
    found = [starts]
    while (divisible := stops - starts >= 2 * min_days).any():
        starts = starts[divisible]
        stops = stops[divisible]
        cuts = _find_best_splits(sums, starts, stops, min_days)
        earlier, later = _cross_multiply_means(sums, starts, cuts, stops)
        shifted = 100 * abs(later - earlier) >= min_percent * earlier
        starts = np.append(starts[shifted], cuts[shifted])
        stops = np.append(cuts[shifted], stops[shifted])
        found.append(cuts[shifted])
    return np.sort(np.concatenate(found))


def _cross_multiply_means(
    sums: np.ndarray, starts: np.ndarray, cuts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The means before and after each cut, both multiplied by both numbers of days."""
    return (sums[cuts] - sums[starts]) * (stops - cuts), (sums[stops] - sums[cuts]) * (
        cuts - starts
    )


def _find_best_splits(
    sums: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_days: int
) -> np.ndarray:
    """For each stretch, the earliest of the cuts that save the most squared error."""
    choices = stops - starts - 2 * min_days + 1
    firsts = choices.cumsum() - choices
    stretch = np.arange(len(starts)).repeat(choices)
    cuts = np.arange(choices.sum()) + (starts + min_days - firsts)[stretch]
    imbalance = np.subtract(
        *_cross_multiply_means(sums, starts[stretch], cuts, stops[stretch])
    )
    days = (cuts - starts[stretch]) * (stops[stretch] - cuts)
    saved = imbalance.astype(float) ** 2 / days

    close = np.flatnonzero(
        saved >= np.maximum.reduceat(saved, firsts)[stretch] * (1 - 1e-12)
    )
    _, places, rivals = np.unique(stretch[close], return_index=True, return_counts=True)
    best = close[places]
    for tied in np.flatnonzero(rivals > 1):
        contenders = close[places[tied] :][: rivals[tied]]
        best[tied] = max(
            contenders,
            key=lambda choice: Fraction(int(imbalance[choice]) ** 2, int(days[choice])),
        )
    return cuts[best]


def fit_trip_factors(
    month: np.ndarray,
    rides: np.ndarray,
    alights: np.ndarray,
    is_hub: np.ndarray,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The origin and destination factor of each station, whose month is numbered by `month`."""
    origin = destination = np.ones(len(month))

    def sums(factors: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(month, np.where(side, factors, 0))[month]
            for side in (is_hub, ~is_hub)
        ]

    for _ in range(passes):
        destination, origin = _rescale_factors(
            destination, alights, origin, is_hub, *sums(origin)
        )
        origin, destination = _rescale_factors(
            origin, rides, destination, is_hub, *sums(destination)
        )
    return origin, destination


def replayed_factors(
    rides: np.ndarray, alights: np.ndarray, is_hub: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """`trip_factors` for some of a month's stations, after the steps whose hub and rest alternate in `sums`."""
    origin = destination = np.ones(len(rides))
    for step, (hub, rest) in enumerate(sums.reshape(-1, 2)):
        if step % 2:
            origin, destination = _rescale_factors(
                origin, rides, destination, is_hub, hub, rest
            )
        else:
            destination, origin = _rescale_factors(
                destination, alights, origin, is_hub, hub, rest
            )
    return origin, destination


def _rescale_factors(
    factor: np.ndarray,
    target: np.ndarray,
    partner: np.ndarray,
    is_hub: np.ndarray,
    hub: np.ndarray,
    rest: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Make each station's trips with all others add up to its target. Zero stays zero.

    `hub` is the partner factor of the month's hub and `rest` the sum of all others. They are kept apart
    because subtracting the hub's from a common total would leave only rounding error.
    """
    hub = np.where(rest > 0, np.minimum(hub, rest * MAX_HUB_FACTOR_RATIO), hub)
    others = np.where(is_hub, rest, hub + (rest - partner))
    scaled = np.divide(
        target, others, out=np.zeros(len(target)), where=(factor > 0) & (others > 0)
    )
    return scaled, np.where(is_hub, hub, partner)


def nearest(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the indices of its `count` nearest points, or of all if fewer, and their true distances."""
    count = min(count, len(points))
    centre = points.mean(axis=0)
    centred = points - centre
    half_norms = (centred**2).sum(axis=1) / 2
    found, distances = [], []
    for batch in np.array_split(
        queries, len(queries) * len(points) // DISTANCE_BATCH_SIZE + 1
    ):
        indices = np.argpartition(half_norms - (batch - centre) @ centred.T, count - 1)[
            :, :count
        ].copy()
        found.append(indices)
        distances.append(np.linalg.norm(batch[:, None] - points[indices], axis=2))
    return np.concatenate(found), np.concatenate(distances)
