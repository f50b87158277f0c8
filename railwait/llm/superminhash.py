"""Shingle sets, SuperMinHash signatures and exact Jaccard comparison within a single task.

The signatures follow Ertl, "SuperMinHash: a new minwise hashing algorithm for Jaccard similarity
estimation", 2017.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railwait.llm.arrays import (
    Ragged,
    hash_ngrams,
    hash_strings,
    splitmix64,
    lengths_to_offsets,
    split_words,
    slice_by_text_bytes,
)
from railwait.llm.tiles import union_groups

_UNSET = np.iinfo(np.int64).max


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return 64-bit hashes of each text's distinct ``width``-word shingles, ASCII-lowercased.

    Shorter texts are padded to one shingle, and texts with no words have no shingles.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    lengths = words.lengths()
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = hash_strings(vocabulary).take(words.values)
    padded = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    return hash_ngrams(
        Ragged(padded, lengths_to_offsets(lengths + padding)), width
    ).distinct()


def compute_signatures(sets: Ragged, num_slots: int) -> np.ndarray:
    """Compute one SuperMinHash signature of ``num_slots`` slots per set.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element
    generates its own permutation of the slots and a candidate value between ``j`` and ``j + 1``
    for the slot at rank ``j``. It can therefore be very small in only one slot, which gives lower
    variance than independent hashes. A set stops early once all its slots have a value, since
    later ranks cannot produce a smaller one.
    """
    signatures = np.full((len(sets.offsets) - 1, num_slots), _UNSET)
    states, set_ids = sets.values, sets.owners()
    for rank in range(num_slots):
        states = splitmix64(states)
        swap_indices = rank + ((states >> 32) * np.uint64(num_slots - rank) >> 32).view(
            np.int64
        )
        if rank:
            slots = permutations.take(permutation_offsets + swap_indices)
            permutations[permutation_offsets + swap_indices] = permutations.take(
                permutation_offsets + rank
            )
        else:
            slots = swap_indices
        hash_values = (states & np.uint64(0xFFFFFFFF)).view(np.int64) + (rank << 32)
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slots, hash_values)

        active_sets = set_ids[np.flatnonzero(np.diff(set_ids, prepend=-1))]
        has_unset_slot = np.zeros(len(signatures), bool)
        has_unset_slot[active_sets] = signatures[active_sets].max(axis=1) == _UNSET
        remaining = np.flatnonzero(has_unset_slot.take(set_ids))
        if not len(remaining):
            break
        states = states.take(remaining)
        set_ids = set_ids.take(remaining)
        if rank:
            permutation_offsets = permutation_offsets.take(remaining)
        else:
            # Large sets finish after the first rank, so store permutations only for the rest.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
                len(remaining),
            )
            permutation_offsets = num_slots * np.arange(len(remaining))
            permutations[permutation_offsets + swap_indices.take(remaining)] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of adjacent slots, using a different seed per band."""
    slots = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = splitmix64(np.arange(bands, dtype=np.uint64))
    for row in range(slots.shape[2]):
        keys = splitmix64(keys + slots[:, :, row])
    return keys.view(np.int64)


def link_similar(tile: pa.Table, width: int, threshold_percent: int) -> pa.Table:
    """Merge the components of left and right texts that meet the Jaccard threshold.

    Returns one ``source`` to ``target`` edge per merged component. Comparisons are skipped for
    texts that are already in the same component or share too few shingles with the rest of the tile.
    """
    texts = tile["text"].combine_chunks()
    chunks = [
        build_shingle_sets(texts[text_slice], width).to_lists()
        for text_slice in slice_by_text_bytes(texts)
    ]
    sets = Ragged.from_lists(pa.concat_arrays(chunks))
    sizes = sets.lengths()
    shingle_ids = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    shared = Ragged(shingle_ids, sets.offsets).where(is_shared.take(shingle_ids))
    is_candidate = 100 * shared.lengths() >= threshold_percent * sizes

    right = np.flatnonzero(is_candidate & tile["is_right"].to_numpy())
    right_sets = Ragged.from_lists(shared.to_lists().take(right))
    original_groups = tile["component"].to_numpy()
    groups = original_groups.copy()
    shared_rows = shared.rows()
    in_left_set = np.zeros(len(is_shared), np.uint8)
    for left in np.flatnonzero(is_candidate & tile["is_left"].to_numpy()):
        if (groups[right] != groups[left]).any():
            in_left_set[shared_rows[left]] = 1
            intersection = Ragged(
                in_left_set.take(right_sets.values), right_sets.offsets
            ).sums(np.int64)
            in_left_set[shared_rows[left]] = 0
            union = sizes[left] + sizes[right] - intersection
            union_groups(
                groups, left, right[100 * intersection >= threshold_percent * union]
            )
    sources, first_indices = np.unique(
        original_groups[groups != original_groups], return_index=True
    )
    return pa.table(
        {"source": sources, "target": groups[groups != original_groups][first_indices]}
    )
