"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two weighted sets draw the same sample with a probability equal to their weighted Jaccard similarity:
the sum of the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

from functools import lru_cache

import numpy as np

from railtally.llm.blocks import mixed, paired

# An element's random variates come from three lookup tables, each indexed by a different bit range of its hash.
TABLE_BITS = 14
ELEMENT_BATCH_SIZE = 512


def draw_weighted_samples(
    elements: np.ndarray, weights: np.ndarray, samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the selected element and its quantized weight for each sample."""
    widths, log_scales, shifts = _build_variate_tables(samples)
    sample_ids = np.arange(samples)
    min_log_rank = np.full(samples, np.inf, np.float32)
    indices = np.zeros(samples, int)
    levels = np.zeros(samples, int)
    for start in range(0, len(elements), ELEMENT_BATCH_SIZE):
        batch = slice(start, start + ELEMENT_BATCH_SIZE)
        rows = [
            (elements[batch] >> TABLE_BITS * table).astype(np.uint32)
            % (1 << TABLE_BITS)
            for table in range(3)
        ]
        width, shift = widths[rows[0]], shifts[rows[1]]
        level = np.floor(np.log(weights[batch])[:, None] / width + shift)
        log_rank = log_scales[rows[2]] - width * (level - shift + 1)
        argmin = log_rank.argmin(axis=0)
        is_new_min = log_rank[argmin, sample_ids] < min_log_rank
        min_log_rank[is_new_min] = log_rank[argmin, sample_ids][is_new_min]
        indices[is_new_min], levels[is_new_min] = (
            start + argmin[is_new_min],
            level[argmin, sample_ids][is_new_min],
        )
    return indices, levels


def compute_band_keys(
    elements: np.ndarray, levels: np.ndarray, num_bands: int
) -> np.ndarray:
    """Return one hash per LSH band of consecutive samples, given the samples' selected elements and levels."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for sample_hashes in (
        paired(elements, levels.astype(np.uint64)).reshape(num_bands, -1).T
    ):
        keys = paired(keys, sample_hashes)
    return keys.view(np.int64)


@lru_cache(maxsize=1)
def _build_variate_tables(samples: int) -> np.ndarray:
    """Build tables of r ~ Gamma(2), ln c with c ~ Gamma(2), and beta ~ Uniform(0, 1), identical on every machine."""
    tables = np.empty((3, samples << TABLE_BITS), np.float32)
    for start in range(0, samples << TABLE_BITS, 1 << TABLE_BITS):
        stop = start + (1 << TABLE_BITS)
        tables[:, start:stop] = _generate_variates(
            mixed(np.arange(start, stop, dtype=np.uint64))
        )
    return tables.reshape(3, -1, samples)


def _generate_variates(seeds: np.ndarray) -> tuple[np.ndarray, ...]:
    def uniform(stream: int) -> np.ndarray:
        return ((paired(seeds, np.uint64(stream)) >> 12) + 0.5) / 2.0**52

    def gamma(stream: int) -> np.ndarray:
        return -np.log(uniform(stream) * uniform(stream + 1)).astype(np.float32)

    return gamma(1), np.log(gamma(3)), uniform(5).astype(np.float32)
