"""Adaptive range coding of token ids, many blocks at a time.

A stream of ids is cut into blocks that know nothing of each other. All blocks
advance in step, one id per step, so each numpy call works on one id of every
block. Within a block, the id that last followed the same two ids, or else the
same one id, is predicted. How likely the prediction is right is mixed from
two adaptive estimates (how often the pair's prediction held lately, and
whether both orders agree), with a weight that follows the better one. Ids not
predicted are coded by their frequency in the stream.

Everything is integer arithmetic, so files decode alike on every machine.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
HASH_BITS = 12
CHANCE_BITS = 12
TOTAL_BITS = 20
DIGIT_BITS = 16
LOW_RANGE, FULL_RANGE = 1 << 32, 1 << 48
LEAST, MOST = 8, (1 << CHANCE_BITS) - 128
HEADER = struct.Struct("<4sQIII")  # magic, ids, blocks, bytes of the table, bytes of the digits
MAGIC = b"TRC1"


class _Predictor:
    """The state of all blocks: last ids, predictions by context, estimates.

    Results are written into arrays that every step uses again: at a thousand
    blocks, making new ones takes longer than the arithmetic.
    """

    def __init__(self, lanes: int):
        self.base = np.arange(lanes, dtype=np.int64) << HASH_BITS
        self.four = np.arange(lanes, dtype=np.int64) << 2
        self.after_two = np.zeros(lanes << HASH_BITS, np.int32)  # (id + 1) * 4 + times it held
        self.after_one = np.zeros(lanes << HASH_BITS, np.int32)  # id + 1
        self.held = np.full(lanes * 4, 1 << (CHANCE_BITS - 2), np.int32)
        self.agreed = np.full(lanes * 4, 1 << (CHANCE_BITS - 2), np.int32)
        self.weight = np.full(lanes, 2048, np.int32)
        self.last = np.zeros(lanes, np.int32)
        self.mixed = np.zeros(lanes, np.int32)  # hash part of the id before the last
        self.at_two, self.at_one, self.by_held, self.by_agreed = np.empty((4, lanes), np.int64)
        (self.pair, self.times, self.single, self.a, self.b, self.chance,
         self.some, self.more) = np.empty((8, lanes), np.int32)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The predicted id (-1: none) and its chance in 4096ths, per block."""
        mask, some, more = (1 << HASH_BITS) - 1, self.some, self.more
        np.multiply(self.last, 40503, out=some)  # may wrap: only low bits count
        np.bitwise_xor(some, self.mixed, out=more)
        more >>= 3
        more &= mask
        np.add(self.base, more, out=self.at_two)
        some >>= 5
        some &= mask
        np.add(self.base, some, out=self.at_one)
        entry = self.after_two.take(self.at_two, out=self.pair, mode="clip")
        single = self.after_one.take(self.at_one, out=self.single, mode="clip")
        np.bitwise_and(entry, 3, out=self.times)
        self.pair >>= 2
        np.add(self.four, self.times, out=self.by_held)
        known = self.pair > 0
        np.add(self.four, (known.view(np.uint8) << 1) | (self.pair == single), out=self.by_agreed)
        a = self.held.take(self.by_held, out=self.a, mode="clip")
        b = self.agreed.take(self.by_agreed, out=self.b, mode="clip")
        chance = np.subtract(a, b, out=self.chance)
        chance *= self.weight
        chance >>= 12
        chance += b
        np.maximum(chance, LEAST, out=chance)
        np.minimum(chance, MOST, out=chance)
        np.copyto(single, self.pair, where=known)
        single -= 1
        return single, chance

    def update(self, ids: np.ndarray, hit: np.ndarray) -> None:
        some, more = self.some, self.more
        np.multiply(hit, (1 << CHANCE_BITS) - 1, out=more)
        for table, at, value in ((self.held, self.by_held, self.a), (self.agreed, self.by_agreed, self.b)):
            np.subtract(more, value, out=some)
            some >>= 4
            some += value
            table[at] = some
        np.multiply((self.a > self.b) == hit, 4095, out=some)
        some -= self.weight
        some >>= 5
        self.weight += some
        np.add(ids, 1, out=some)
        self.after_one[self.at_one] = some
        self.times += 1
        np.minimum(self.times, 3, out=self.times)
        self.times *= self.pair == some
        some <<= 2
        some += self.times
        self.after_two[self.at_two] = some
        np.multiply(self.last, 2654435, out=self.mixed)
        self.last[:] = ids


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The occurring ids and their frequencies, each at least 1, summing to the total."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    room = (1 << TOTAL_BITS) - len(present)
    if room < 0:
        raise ValueError(f"more than {1 << TOTAL_BITS} different ids in one stream")
    share = 1 + counts[present] * room // len(ids)
    share[np.argmax(share)] += (1 << TOTAL_BITS) - share.sum()
    return present, share


def encode(ids: np.ndarray) -> bytes:
    """``ids`` (non-negative integers below 2**28) as one coded stream."""
    ids = np.asarray(ids).astype(np.int32, copy=False)
    if not len(ids):
        return HEADER.pack(MAGIC, 0, 0, 0, 0)
    present, share = _frequencies(ids)
    first, width = np.zeros((2, present[-1] + 1), np.int64)
    first[present], width[present] = np.cumsum(share) - share, share

    lanes = -(-len(ids) // BLOCK)
    padded = np.full(lanes * BLOCK, present[0], np.int32)
    padded[:len(ids)] = ids
    checks = [zlib.crc32(b) for b in padded.astype("<u4", copy=False).reshape(lanes, BLOCK)]
    steps = np.ascontiguousarray(padded.reshape(lanes, BLOCK).T)[:min(BLOCK, len(ids))]
    del padded

    model = _Predictor(lanes)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, FULL_RANGE)
    split, unit, some = np.empty((3, lanes), np.int64)
    digits = np.zeros((lanes, 2 * len(steps) + 4), np.uint32)  # room for a carry in each
    row = np.arange(lanes) * digits.shape[1]
    flat, at = digits.reshape(-1), row.copy()
    for now in steps:
        guess, chance = model.predict()
        hit = guess == now
        np.right_shift(span, CHANCE_BITS, out=split)
        split *= chance
        np.subtract(span, split, out=unit)
        unit >>= TOTAL_BITS
        np.multiply(unit, first.take(now), out=some)
        some += split
        some *= ~hit
        low += some
        np.multiply(unit, width.take(now), out=span)
        np.copyto(span, split, where=hit)
        short = span < LOW_RANGE
        flat[at] = low >> 32  # where no digit is due yet, the next one replaces it
        at += short
        np.bitwise_and(low, 0xFFFFFFFF, out=some)
        some <<= DIGIT_BITS
        np.copyto(low, some, where=short)
        np.left_shift(span, DIGIT_BITS, out=some)
        np.copyto(span, some, where=short)
        while len(short := np.flatnonzero(span < LOW_RANGE)):  # few need another digit
            flat[at[short]] = low[short] >> 32
            at[short] += 1
            low[short] = (low[short] & 0xFFFFFFFF) << DIGIT_BITS
            span[short] <<= DIGIT_BITS
        model.update(now, hit)
    for _ in range(3):
        flat[at] = low >> 32
        at += 1
        low = (low & 0xFFFFFFFF) << DIGIT_BITS
    at -= row
    for i in range(digits.shape[1] - 1, 0, -1):  # carries
        digits[:, i - 1] += digits[:, i] >> DIGIT_BITS
    kept = np.arange(digits.shape[1]) < at[:, None]
    body = digits.astype("<u2")[kept].tobytes()
    table = zlib.compress(np.diff(present, prepend=0).astype("<u4").tobytes()
                          + share.astype("<u4").tobytes(), 1)
    return b"".join([HEADER.pack(MAGIC, len(ids), lanes, len(table), len(body)), table,
                     at.astype("<u4").tobytes(), np.array(checks, "<u4").tobytes(), body])


def decode(data: bytes) -> np.ndarray:
    """The ids of a coded stream; raises ValueError where a block is damaged."""
    magic, n, lanes, table_size, size = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a coded id stream")
    if not n:
        return np.zeros(0, np.uint32)
    at = HEADER.size + table_size
    present, share = np.frombuffer(zlib.decompress(data[HEADER.size:at]), "<u4") \
        .reshape(2, -1).astype(np.int64)
    present = np.cumsum(present)
    ends = np.cumsum(share)
    first, present = ends - share, present.astype(np.int32)
    by_slot = np.repeat(np.arange(len(present), dtype=np.int32), share)
    sizes, checks = np.frombuffer(data, "<u4", 2 * lanes, at).reshape(2, lanes).astype(np.int64)
    body = np.frombuffer(data, "<u2", size // 2, at + 8 * lanes)
    body = np.concatenate([body, np.zeros(4, body.dtype)])
    read = np.cumsum(sizes) - sizes

    code = np.zeros(lanes, np.int64)
    for _ in range(3):
        code = (code << DIGIT_BITS) | body[read]
        read += 1
    model, span = _Predictor(lanes), np.full(lanes, FULL_RANGE)
    steps = np.empty((min(BLOCK, n), lanes), np.int32)
    split, unit, past, place, some = np.empty((5, lanes), np.int64)
    slot = np.empty(lanes)
    for now in steps:
        guess, chance = model.predict()
        np.right_shift(span, CHANCE_BITS, out=split)
        split *= chance
        np.subtract(span, split, out=unit)
        unit >>= TOTAL_BITS
        hit = code < split
        np.subtract(code, split, out=past)
        np.divide(past, unit, out=slot)  # rounds down rightly: unit is below 2**29, slots below 2**21
        np.copyto(place, slot, casting="unsafe")
        np.copyto(place, by_slot.take(place, mode="clip"))
        present.take(place, out=now, mode="clip")
        np.copyto(now, guess, where=hit)
        np.multiply(unit, first.take(place), out=some)
        past -= some
        np.copyto(code, past, where=~hit)
        np.multiply(unit, share.take(place), out=span)
        np.copyto(span, split, where=hit)
        short = span < LOW_RANGE
        np.left_shift(code, DIGIT_BITS, out=some)
        some |= body.take(read, mode="clip")
        np.copyto(code, some, where=short)
        read += short
        np.left_shift(span, DIGIT_BITS, out=some)
        np.copyto(span, some, where=short)
        while len(short := np.flatnonzero(span < LOW_RANGE)):  # few need another digit
            code[short] = (code[short] << DIGIT_BITS) | body.take(read[short], mode="clip")
            read[short] += 1
            span[short] <<= DIGIT_BITS
        model.update(now, hit)
    blocks = np.full((lanes, BLOCK), present[0], "<u4")
    blocks[:, :len(steps)] = steps.T
    for i, block in enumerate(blocks):
        if zlib.crc32(block) != checks[i]:
            raise ValueError(f"block {i} of {lanes} is damaged")
    return blocks.reshape(-1)[:n]
