"""A context-mixing range coder for token ids, coding many blocks side by side.

A stream of ids is cut into blocks. Each block starts from a fresh model and carries a CRC-32, so blocks are
independent; numpy codes the first id of every block, then the second, and so on, with one array element per block.

Three predictions are mixed into one distribution over all ids. Order 2 and order 1 each name the id that last
followed the same two ids or the same id in the block, and are weighted by how often predictions confirmed as many
times before came true there. Order 0 gives every id a part of what they leave: the ids are cut into bands whose
shares adapt within the block, and inside a band the stream's own id frequencies, kept in the header, decide. The
mixture drives a range coder with 32-bit digits.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
IDS = 1 << 16
_TOTAL_BITS = 27
_BANDS = 16
_BAND_BITS = 14  # ids inside a band share 2**14
_ADAPTIVE_BITS = 15  # bands share 2**15
_LEAST_BAND = 1 << 7
_SHIFT = _BAND_BITS + _ADAPTIVE_BITS
_SLOTS = 1 << 10
_LEAST, _MOST = 1 << 6, 3 << 14  # a named id gets at most about three quarters
_U = np.uint64
_HEADER = "<4sIQ"
_MAGIC = b"IDC1"


class CorruptBlockError(ValueError):
    """A block whose ids do not match their checksum."""


def _band_shares(counts: np.ndarray) -> np.ndarray:
    """For each band of 4,096 neighbouring ids, the running share of its ids; every id has one part at least."""
    width = IDS // _BANDS
    counts = counts.reshape(_BANDS, width).astype(np.int64)
    spare = (1 << _BAND_BITS) - width
    running = np.cumsum(counts, axis=1)
    shares = np.zeros((_BANDS, width + 1), np.int64)
    shares[:, 1:] = running * spare // np.maximum(running[:, -1:], 1) + np.arange(1, width + 1)
    shares[:, -1] = 1 << _BAND_BITS
    return shares


class _Model:
    """The mixed distribution of the next id in each block: first order 2's share, then order 1's, then order 0's.

    Arrays with two rows hold order 1, then order 2.
    """

    def __init__(self, shares: np.ndarray, blocks: int) -> None:
        block = np.arange(blocks)
        self.blocks, self.block = blocks, block
        self.rows = np.stack([block, block + blocks]) * _SLOTS
        self.standings = np.stack([block, block + blocks]) * 4
        self.shares = shares.reshape(-1)
        self.found = np.concatenate([np.repeat(np.arange(row.size - 1, dtype=np.int32), np.diff(row)) for row in shares])
        self.bands = np.repeat(np.linspace(0, 1 << _ADAPTIVE_BITS, _BANDS + 1).astype(np.int32)[:, None], blocks, axis=1)
        self.band = self.bands.reshape(-1)
        steps = np.arange(_BANDS + 1, dtype=np.int32)[:, None]
        low, high = steps * _LEAST_BAND, (1 << _ADAPTIVE_BITS) - (_BANDS - steps) * _LEAST_BAND
        self.band_goal = np.where(steps > np.arange(_BANDS), high, low)
        # By order: id << 2 | times confirmed (up to 3), and the share of 2**16 for each number of times.
        self.followers = np.zeros(2 * blocks * _SLOTS, np.int32)
        self.trust = np.tile([1 << 12, 1 << 13, 1 << 14, 1 << 15], 2 * blocks)
        self.slots = np.zeros((2, blocks), np.int64)
        self.last = self.before = np.zeros(blocks, np.int64)
        self.steps = 0

    def predict(self) -> None:
        mixed = self.last * 40503
        np.right_shift(mixed, 5, out=self.slots[0])
        np.right_shift(mixed ^ self.before * 30011, 4, out=self.slots[1])
        self.slots &= _SLOTS - 1
        self.slots += self.rows
        seen = self.followers.take(self.slots)
        self.named = seen >> 2
        self.kept = seen & 3
        self.standing = self.standings + self.kept
        self.trusted = self.trust.take(self.standing)
        self.second = self.trusted[1] << _TOTAL_BITS - 16
        self.first = ((1 << _TOTAL_BITS) - self.second) * self.trusted[0] >> 16
        self.known = self.first + self.second
        self.rest = (1 << _TOTAL_BITS) - self.known

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids: in the share of the highest order that names them."""
        self.right = self.named == ids
        band = ids >> 12
        cell = band * self.blocks + self.block
        start = self.band.take(cell).astype(np.int64)
        across = self.band.take(cell + self.blocks) - start
        start <<= _BAND_BITS
        inside = ids + band  # each band's shares have one entry more than it has ids
        low = self.rest * (start + across * self.shares.take(inside)) >> _SHIFT
        width = (self.rest * (start + across * self.shares.take(inside + 1)) >> _SHIFT) - low
        low += self.known
        by_first, by_second = self.right
        np.copyto(low, self.second, where=by_first)
        np.copyto(width, self.first, where=by_first)
        np.copyto(low, 0, where=by_second)
        np.copyto(width, self.second, where=by_second)
        return low, width

    def find(self, place: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the places."""
        goal = ((np.maximum(place - self.known, 0) + 1 << _SHIFT) - 1) // self.rest
        below = self.bands[1:_BANDS] <= (goal >> _BAND_BITS).astype(np.int32)
        band = np.add.reduce(below.view(np.int8), axis=0, dtype=np.int8).astype(np.int64)
        cell = band * self.blocks + self.block
        start = self.band.take(cell).astype(np.int64)
        inside = (goal - (start << _BAND_BITS)) // (self.band.take(cell + self.blocks) - start)
        ids = (band << 12) + self.found.take((band << _BAND_BITS) + inside, mode="clip")
        np.copyto(ids, self.named[0], where=place < self.known)
        np.copyto(ids, self.named[1], where=place < self.second)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that :meth:`interval` was last asked for."""
        self.trust[self.standing] = self.trusted + (self.right * _MOST + _LEAST - self.trusted >> 4)
        self.followers[self.slots] = (ids << 2) + np.minimum(self.kept + 1, 3) * self.right
        self.steps += 1
        if self.steps % 4 == 0:  # bands change slowly, every fourth id tells enough
            self.bands += (self.band_goal.take(ids >> 12, axis=1) - self.bands) >> 3
        self.before, self.last = self.last, ids


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Code ids below 65,536."""
    ids = np.ascontiguousarray(ids, "<u2")
    counts = np.bincount(ids, minlength=IDS)
    scaled = np.ceil(counts * (255 / max(1, counts.max()))).astype(np.uint8)
    frequencies = zlib.compress(scaled.tobytes(), 6)
    blocks = -(-ids.size // block_ids)
    lengths = np.full(blocks, block_ids)
    if blocks:
        lengths[-1] = ids.size - block_ids * (blocks - 1)
    sums = np.array([zlib.crc32(ids[i * block_ids : (i + 1) * block_ids]) for i in range(blocks)], "<u4")
    rows = np.zeros((blocks, block_ids), np.uint16)
    rows.reshape(-1)[: ids.size] = ids
    rows = np.ascontiguousarray(rows.T)
    model = _Model(_band_shares(scaled), blocks)
    digits = np.zeros((block_ids + 3, blocks), np.uint64)
    used = np.zeros(blocks, np.int64)
    low, width = np.zeros(blocks, _U), np.full(blocks, 1 << 63, _U)
    for step in range(int(lengths.max(initial=0))):
        now = rows[step].astype(np.int64)
        model.predict()
        start, share = model.interval(now)
        part = width >> _U(_TOTAL_BITS)
        low += part * start.view(_U)
        width = part * share.view(_U)
        short = np.flatnonzero(width < _U(1 << 31))
        digits[used[short], short] = low[short] >> _U(31)
        low[short] = (low[short] & _U((1 << 31) - 1)) << _U(32)
        width[short] <<= _U(32)
        used[short] += 1
        model.learn(now)
    every = np.arange(blocks)
    digits[used, every] = low >> _U(31)
    digits[used + 1, every] = (low & _U((1 << 31) - 1)) << _U(1)
    for place in range(len(digits) - 1, 0, -1):  # carries
        digits[place - 1] += digits[place] >> _U(32)
    coded = digits.astype("<u4")
    sizes = (used + 2).astype("<u4")
    body = b"".join(coded[: sizes[i], i].tobytes() for i in range(blocks))
    return b"".join([struct.pack(_HEADER, _MAGIC, block_ids, ids.size), struct.pack("<I", len(frequencies)), frequencies,
                     sums.tobytes(), sizes.tobytes(), body])


def decode(coded: bytes) -> np.ndarray:
    """The ids of :func:`encode`; raises :class:`CorruptBlockError` where a block's checksum fails."""
    magic, block_ids, count = struct.unpack_from(_HEADER, coded)
    if magic != _MAGIC:
        raise CorruptBlockError("not a stream of coded ids")
    at = struct.calcsize(_HEADER) + 4
    (packed,) = struct.unpack_from("<I", coded, at - 4)
    scaled = np.frombuffer(zlib.decompress(coded[at : at + packed]), np.uint8)
    at += packed
    blocks = -(-count // block_ids)
    sums = np.frombuffer(coded, "<u4", blocks, at)
    sizes = np.frombuffer(coded, "<u4", blocks, at + 4 * blocks).astype(np.int64)
    body = np.frombuffer(coded, "<u4", offset=at + 8 * blocks)
    digits = np.zeros((block_ids + 5, blocks), np.uint32)
    owner = np.repeat(np.arange(blocks), sizes)
    digits[np.arange(owner.size) - np.repeat(np.cumsum(sizes) - sizes, sizes), owner] = body
    model = _Model(_band_shares(scaled), blocks)
    rows = np.zeros((block_ids, blocks), np.uint16)
    # The value read so far less the interval's start: 63 bits, so digits arrive shifted by one bit.
    ahead = (digits[0].astype(_U) << _U(31)) | (digits[1] >> 1)
    at, final, digits = np.arange(blocks) + blocks, digits.size - blocks, digits.reshape(-1)
    width = np.full(blocks, 1 << 63, _U)
    for step in range(min(block_ids, count)):
        model.predict()
        part = width >> _U(_TOTAL_BITS)
        place = np.minimum(ahead // part, _U((1 << _TOTAL_BITS) - 1)).astype(np.int64)
        now = model.find(place)
        start, share = model.interval(now)
        ahead -= part * start.view(_U)
        width = part * share.view(_U)
        short = np.flatnonzero(width < _U(1 << 31))
        here = at.take(short)
        beyond = np.minimum(here + blocks, final + short)
        ahead[short] = ahead.take(short) << _U(32) | (digits.take(here) << 31 | digits.take(beyond) >> 1)
        width[short] <<= _U(32)
        at[short] = beyond
        rows[step] = now
        model.learn(now)
    ids = rows.T.astype("<u2").reshape(-1)[:count]
    for i in range(blocks):
        if zlib.crc32(ids[i * block_ids : (i + 1) * block_ids]) != sums[i]:
            raise CorruptBlockError(f"block {i} does not match its checksum")
    return ids
