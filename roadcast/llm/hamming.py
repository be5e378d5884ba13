"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints at most 2h bits apart have a common variant that is at most h bits from each. So
every fingerprint emits all its variants within half the radius, and equal variants are shuffled to
the same bucket. For an odd radius 2h + 1, one side must flip one extra bit. Of 2h + 1 differing
bits, at least h + 1 are set on one side, so it is enough to add the variants that clear h + 1 set
bits. At radius 3 this gives about 570 variants instead of 2,081, without missing any pair.

No variant can be a hot key: only the 2,081 distinct fingerprints around it can emit it.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame

from roadcast.workspace import materialize, get_parallelism, repartition_distinct

MAX_RADIUS = 6
VARIANTS_PER_BUCKET = 1_000_000

# Variants are multiplied by an odd constant before the shuffle. This is invertible modulo 2**64 and
# distributes them evenly across bucket ranges.
_SCRAMBLE = 0x9E3779B97F4A7C15
_UNSCRAMBLE = pow(_SCRAMBLE, -1, 2**64)
_CANDIDATES_PER_STEP = 2_000_000
# Each row packs one chunk's variants for one bucket, along with the index of each variant's flip
# mask. This takes ten bytes per variant, a third of the cost of one row per variant.
_PARCELS = "bucket INT, variants BINARY, flips BINARY"


def find_spanning_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return distinct edges `(src, dst)` between `fingerprint`s that differ in 1 to `radius` bits.

    The edges give the same connected components as the full set of such pairs. Fingerprints that
    share a variant are not linked pairwise. Each is linked to the one nearest to that variant,
    which is within the radius of all the others.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS}")
    distinct_df = materialize(repartition_distinct(fingerprints, "fingerprint"))
    masks, required = _build_flip_masks(radius)
    n_variants = distinct_df.count() * sum(
        0.5 ** bits.bit_count() for bits in required.tolist()
    )
    n_tasks = get_parallelism(fingerprints.sparkSession)
    n_buckets = n_tasks * max(1, math.ceil(n_variants / VARIANTS_PER_BUCKET / n_tasks))
    emit_variants = partial(
        _emit_variants, masks=masks, required=required, n_buckets=n_buckets
    )
    return (
        distinct_df.mapInArrow(emit_variants, _PARCELS)
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket_table: _find_collision_pairs(bucket_table, masks),
            "src BIGINT, dst BIGINT",
        )
        .where(f"bit_count(src ^ dst) <= {radius}")
        .distinct()
    )


def _build_flip_masks(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XOR masks by ascending Hamming weight, and the bits each requires to be set."""
    masks = [
        sum(1 << bit for bit in bits)
        for weight in range(math.ceil(radius / 2) + 1)
        for bits in combinations(range(64), weight)
    ]
    required = [mask if mask.bit_count() > radius // 2 else 0 for mask in masks]
    return np.array(masks, np.uint64), np.array(required, np.uint64)


def _emit_variants(
    batches: Iterator[pa.RecordBatch],
    masks: np.ndarray,
    required: np.ndarray,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    chunk_size = _CANDIDATES_PER_STEP // len(masks)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            fingerprints = (
                batch["fingerprint"][start : start + chunk_size]
                .to_numpy()
                .view(np.uint64)
            )
            row_indices, mask_indices = np.nonzero(
                (fingerprints[:, None] & required) == required
            )
            variants = (fingerprints[row_indices] ^ masks[mask_indices]) * np.uint64(
                _SCRAMBLE
            )
            order = variants.argsort()
            variants = variants[order]
            mask_indices = mask_indices[order].astype(np.uint16)
            buckets = ((variants >> 32) * n_buckets >> 32).astype(np.int32)
            bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": buckets[bucket_starts],
                    "variants": _split_to_binary_array(variants, bucket_starts),
                    "flips": _split_to_binary_array(mask_indices, bucket_starts),
                }
            )


def _find_collision_pairs(bucket_table: pa.Table, masks: np.ndarray) -> pa.Table:
    """Pair each fingerprint that shares a variant with the fingerprint nearest to that variant."""
    variants = _concat_to_numpy(bucket_table["variants"], np.uint64)
    mask_indices = _concat_to_numpy(bucket_table["flips"], np.uint16)
    order = variants.argsort()
    equals_next = np.flatnonzero(np.diff(variants[order]) == 0)
    collisions = order[np.union1d(equals_next, equals_next + 1)]
    collisions = collisions[
        np.lexsort((mask_indices[collisions], variants[collisions]))
    ]

    fingerprints = (
        (variants[collisions] * np.uint64(_UNSCRAMBLE))
        ^ masks[mask_indices[collisions]]
    ).view(np.int64)
    nearest = fingerprints[np.searchsorted(variants[collisions], variants[collisions])]
    pairs = np.sort(
        np.column_stack([nearest, fingerprints])[nearest != fingerprints], axis=1
    )
    src, dst = np.unique(pairs, axis=0).T
    return pa.table({"src": src, "dst": dst})


def _split_to_binary_array(values: np.ndarray, start_indices: np.ndarray) -> pa.Array:
    """Split `values` at `start_indices` into an Arrow binary array, without copying the data."""
    offsets = (np.append(start_indices, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(start_indices), buffers)


def _concat_to_numpy(parts: pa.ChunkedArray, dtype: type) -> np.ndarray:
    list_array = pa.ListArray.from_arrays([0, len(parts)], parts.combine_chunks())
    [concatenated] = compute.binary_join(list_array, pa.scalar(b"", parts.type))
    return np.frombuffer(concatenated.as_buffer(), dtype)
