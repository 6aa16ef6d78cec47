"""Document fingerprints using one-permutation MinHash, computed with built-in Spark functions and no shuffle.

Each shingle is hashed once. The high bits of the hash select a bin, which keeps its minimum hash (Li,
Owen and Zhang, 2012). Each empty bin is filled from the first non-empty bin in its own random probe order
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only the lowest bits
of each bin are stored, and similarity estimates correct for chance collisions (Li and König, 2010).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    bit_count,
    coalesce,
    concat,
    conv,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from railtally.functions.columns import ColumnOrName, column, evaluate_once

DEFAULT_SHINGLE_WORDS = 5
NUM_BINS = 256
BITS_PER_BIN = 4

HASH_BITS = 63
WORD_BITS = 32
HEX_DIGITS_PER_WORD = WORD_BITS // 4
NUM_PROBES = 12


def with_fingerprints(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    bins: int = NUM_BINS,
    bits: int = BITS_PER_BIN,
) -> DataFrame:
    """Add a `fingerprint` column computed from the full `text`.

    Duplicate rows get the same fingerprint. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "fingerprint", fingerprint("text", shingle_words, bins, bits)
    )


def fingerprint(
    text: ColumnOrName,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    bins: int = NUM_BINS,
    bits: int = BITS_PER_BIN,
) -> Column:
    """Return the MinHash fingerprint of `text`: `bins` * `bits` packed bits, as lowercase hex.

    Words are split on ASCII whitespace. A text with fewer than `shingle_words` words forms a single
    shingle, so null, empty and blank texts all have the same fingerprint.
    """
    if bits not in (1, 2, 4, 8, 16) or bins.bit_count() != 1 or bins * bits < WORD_BITS:
        raise ValueError(
            "Bins and bits must be powers of two, with at most 16 bits a bin and at least 32 in all"
        )
    hashes = _hash_shingles(coalesce(column(text), lit("")), shingle_words)
    densified = evaluate_once(
        _min_hash_per_bin(hashes, bins), lambda min_hashes: _densify(min_hashes, bins)
    )
    return evaluate_once(densified, lambda values: _packed(values, bins, bits))


def estimate_jaccard_similarity(
    left: ColumnOrName, right: ColumnOrName, bits: int = BITS_PER_BIN
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their fingerprints. Null if either is null."""
    left, right = column(left), column(right)
    low_bit_mask = sum(1 << offset for offset in range(0, WORD_BITS, bits))

    def count_differing_bins(start: Column) -> Column:
        left_word, right_word = (
            conv(substring(side, start, HEX_DIGITS_PER_WORD), 16, 10).cast("long")
            for side in (left, right)
        )

        def count_nonzero_bins(diff: Column) -> Column:
            folded = diff
            for shift in range(1, bits):
                folded = folded.bitwiseOR(shiftright(diff, shift))
            return bit_count(folded.bitwiseAND(low_bit_mask))

        return evaluate_once(left_word.bitwiseXOR(right_word), count_nonzero_bins)

    starts = sequence(lit(1), length(left), lit(HEX_DIGITS_PER_WORD))
    num_differing = aggregate(
        starts, lit(0), lambda acc, start: acc + count_differing_bins(start)
    )
    # Bins with different minimum hashes differ in their stored bits with probability 1 - 2^-bits.
    corrected = 1 - num_differing / (length(left) * 4 / bits) / (1 - 0.5**bits)
    return evaluate_once(
        corrected, lambda estimate: when(estimate < 0, 0.0).otherwise(estimate)
    )


def _hash_shingles(text: Column, shingle_words: int) -> Column:
    def hash_word_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        return transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(words, start, shingle_words)), 64 - HASH_BITS
            ),
        )

    return evaluate_once(regexp_extract_all(text, lit(r"\S+"), 0), hash_word_ngrams)


def _min_hash_per_bin(hashes: Column, bins: int) -> Column:
    """Return the minimum hash of each bin, or null for an empty bin.

    Each bin's largest possible hash is added as a sentinel before sorting, so that every bin is represented.
    """
    shift = _value_bits(bins)
    max_value = (1 << shift) - 1
    sentinels = sequence(lit(max_value), lit((1 << HASH_BITS) - 1), lit(1 << shift))

    def take_first_per_bin(sorted_hashes: Column) -> Column:
        def is_first_in_bin(value: Column, index: Column) -> Column:
            return ~shiftright(value, shift).eqNullSafe(
                shiftright(get(sorted_hashes, index - 1), shift)
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    min_hashes = evaluate_once(
        sort_array(concat(hashes, sentinels)), take_first_per_bin
    )
    return transform(
        min_hashes, lambda value: when(value.bitwiseAND(max_value) != max_value, value)
    )


def _densify(min_hashes: Column, bins: int) -> Column:
    """Fill each empty bin from the first non-empty bin in a probe order that depends only on the bin index.

    A few hashed probes are tried first, with a fallback to ranking all non-empty bins by hash. Probes
    mostly miss when few bins are non-empty, in which case ranking is cheap. A copied value is rehashed with
    its new bin index; otherwise a single chance collision could make all bins of two short texts match.
    """

    def fill_empty_bins(non_empty: Column) -> Column:
        def fill_bin(value: Column, index: Column) -> Column:
            probes = (
                F.hash(index, lit(attempt)).bitwiseAND(bins - 1)
                for attempt in range(NUM_PROBES)
            )
            ranks = transform(
                non_empty,
                lambda min_hash: xxhash64(
                    index, shiftright(min_hash, _value_bits(bins))
                ),
            )
            fallback_pos = evaluate_once(
                ranks,
                lambda values: array_position(values, array_min(values)).cast("int"),
            )
            fill_value = coalesce(
                *(get(min_hashes, probe) for probe in probes),
                get(non_empty, fallback_pos - 1)
            )
            return coalesce(value, xxhash64(index, fill_value))

        return transform(min_hashes, fill_bin)

    return evaluate_once(
        F.filter(min_hashes, lambda value: value.isNotNull()), fill_empty_bins
    )


def _packed(values: Column, bins: int, bits: int) -> Column:
    bins_per_word = WORD_BITS // bits

    def pack_hex_word(start: Column) -> Column:
        low_bits = (
            get(values, start + offset).bitwiseAND((1 << bits) - 1)
            for offset in range(bins_per_word)
        )
        word = sum(
            shiftleft(value, WORD_BITS - bits * (offset + 1))
            for offset, value in enumerate(low_bits)
        )
        return lpad(F.hex(word), HEX_DIGITS_PER_WORD, "0")

    return lower(
        array_join(
            transform(
                sequence(lit(0), lit(bins - 1), lit(bins_per_word)), pack_hex_word
            ),
            "",
        )
    )


def _value_bits(bins: int) -> int:
    return HASH_BITS - (bins - 1).bit_length()
