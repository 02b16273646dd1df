"""Canonical length-limited Huffman codes for token ids, on NumPy arrays."""

from __future__ import annotations

import numpy as np

MAX_BITS = 20


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The optimal code length of every id under ``max_bits``; 0 for ids that do not occur.

    Package-merge: per level the items are the ids' counts and the pairs of the level before; an
    id's length is the number of levels at which it is among the items chosen.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    order = used[np.argsort(counts[used], kind="stable")]
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    leaves = counts[order].astype(np.float64)
    items, levels = leaves, [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        rank = np.argsort(merged, kind="stable")
        items = merged[rank]
        levels.append(rank < len(leaves))
    chosen = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:chosen].sum())
        lengths[order[:taken]] += 1
        chosen = 2 * (chosen - taken)
    return lengths


class Code:
    """Encodes and decodes with the canonical code that the lengths define."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.ids = np.lexsort((np.arange(len(lengths)), lengths))
        self.ids = self.ids[lengths[self.ids] > 0]
        sizes = lengths[self.ids].astype(np.int64)
        self.bits = int(sizes.max()) if len(sizes) else 1
        # In canonical order, codes padded to the longest length follow each other without gaps.
        widths = np.int64(1) << (self.bits - sizes)
        padded = np.cumsum(widths) - widths
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[self.ids] = padded >> (self.bits - sizes)
        self._widths = widths
        self._table: tuple[np.ndarray, np.ndarray] | None = None

    def encode(self, ids: np.ndarray, counts: np.ndarray, every: int) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The bits of consecutive documents of ``counts`` ids each, every document starting on a
        byte; their sizes in bytes; and the bit offset, from its document's start, of every
        ``every``-th id after the first."""
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        first = np.cumsum(counts) - counts
        before = np.concatenate([[0], ends])
        nbytes = (before[first + counts] - before[first] + 7) // 8
        document = np.repeat(np.arange(len(counts)), counts)
        within = starts - before[first][document]
        at = within + ((np.cumsum(nbytes) - nbytes) * 8)[document]
        # A code spans at most two 32-bit words; codes never overlap, so sums set the bits.
        placed = self.codes[ids] << (64 - sizes - (at & 31)).astype(np.int64)
        placed = placed.view(np.uint64)
        word, n = at >> 5, int(nbytes.sum() // 4 + 2)
        high = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), n)
        low = np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        packed = (high[:n] + low[:n]).astype(np.uint64).astype(">u4").tobytes()[: int(nbytes.sum())]
        number = np.arange(len(ids)) - first[document]
        return packed, nbytes, within[(number % every == 0) & (number > 0)].astype(np.uint32)

    def _lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and length for every possible next ``bits`` bits."""
        if self._table is None:
            ids = np.repeat(self.ids, self._widths).astype(np.uint32)
            missing = (1 << self.bits) - len(ids)
            ids = np.concatenate([ids, np.zeros(missing, np.uint32)])
            self._table = ids, np.maximum(self.lengths[ids], 1).astype(np.int64)
        return self._table

    def decode(self, packed: bytes, counts: np.ndarray, nbytes: np.ndarray, checkpoints: np.ndarray,
               every: int) -> np.ndarray:
        """The ids of all documents in a row. Every checkpoint starts a lane of its own, and all
        lanes advance together, one table look-up per id."""
        if not len(counts):
            return np.zeros(0, np.uint32)
        ids_of, length_of = self._lookup()
        lanes = -(-counts // every)
        document = np.repeat(np.arange(len(counts)), lanes)
        number = np.arange(len(document)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = ((np.cumsum(nbytes) - nbytes) * 8)[document]
        at[number > 0] += checkpoints
        left = np.minimum(counts[document] - number * every, every)
        target = np.cumsum(left) - left
        b = np.frombuffer(packed + b"\0\0\0\0", np.uint8).astype(np.uint32)
        window = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
        out = np.empty(int(counts.sum()), np.uint32)
        order = np.argsort(-left, kind="stable")  # lanes that end drop off the tail
        at, target = at[order], target[order]
        running = len(left) - np.searchsorted(np.sort(left), np.arange(int(left.max())), side="right")
        mask = (1 << self.bits) - 1
        for step, n in enumerate(running.tolist()):
            at, target = at[:n], target[:n]
            seen = (window[at >> 3] >> (32 - self.bits - (at & 7)).astype(np.uint32)) & mask
            out[target + step] = ids_of[seen]
            at = at + length_of[seen]
        return out
