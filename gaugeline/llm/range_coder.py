"""Range coding for blocks of token ids, using an adaptive mixture of order-0, order-1 and order-2 models.

A block is split into equal-length lanes. Each lane has its own range coder and all lanes share one model, so each
step codes one id per lane in a few vectorized operations. The model is reset for every block and uses only integer
arithmetic, so blocks can be decoded independently on any platform.

Block layout (little-endian): CRC-32 of the remaining bytes; ``GLRC``; format version, id count, vocabulary size,
lane count and CRC-32 of the ids (32 bits each); digit count per lane (16 bits each); the digits of each lane
(32 bits each).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC, VERSION = b"GLRC", 1
HEADER = struct.Struct("<4s5I")
IDS_PER_LANE = 512

# An id's probability is a mixer weight times an order-0 frequency, both in binary fixed point.
WEIGHT_BITS, FREQUENCY_BITS = 9, 20
TOTAL_BITS = WEIGHT_BITS + FREQUENCY_BITS
MAX_VOCABULARY = 1 << (FREQUENCY_BITS - 1)

# Each coder has 62 bits of state and renormalizes by emitting the upper 32 once its range fits in the lower 30.
DIGIT_BITS, TAIL_BITS = 32, 30

MAX_TRUST = 7
ORDER_2_SLOTS = 1 << 18
MIXER_CONTEXTS = 2 * (MAX_TRUST + 1) ** 2


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, corrupted or in an unsupported format."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode token ids in the range 0 to ``vocabulary - 1`` as one block."""
    if (
        not 0 < vocabulary <= MAX_VOCABULARY
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocabulary
    ):
        raise ValueError(
            f"Ids must lie within the vocabulary, which may hold up to {MAX_VOCABULARY}."
        )
    n_lanes = max(-(-len(ids) // IDS_PER_LANE), 1)
    n_steps = -(-len(ids) // n_lanes)
    id_matrix = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.astype(np.int32, order="C")
    )
    model = _ContextMixingModel(vocabulary, n_lanes)
    digits = np.zeros((n_lanes, n_steps + 1), np.int64)
    lane_offsets = np.arange(n_lanes) * (n_steps + 1)
    cursors = lane_offsets.copy()
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, 1 << (DIGIT_BITS + TAIL_BITS))
    for step_ids in id_matrix:
        start, size = model.interval(step_ids)
        range_size >>= TOTAL_BITS
        low += range_size * start
        range_size *= size
        renorm_lanes = np.flatnonzero(range_size < 1 << TAIL_BITS)
        renorm_low = low[renorm_lanes]
        write_pos = cursors[renorm_lanes]
        digits.put(write_pos, renorm_low >> TAIL_BITS)
        cursors[renorm_lanes], low[renorm_lanes] = (
            write_pos + 1,
            (renorm_low & (1 << TAIL_BITS) - 1) << DIGIT_BITS,
        )
        range_size[renorm_lanes] <<= DIGIT_BITS
        model.learn(step_ids, size)
    digits.put(cursors, (low + (1 << TAIL_BITS) - 1) >> TAIL_BITS)
    digit_counts = cursors + 1 - lane_offsets
    stream = _carried(digits[np.arange(n_steps + 1) < digit_counts[:, None]])
    header = HEADER.pack(MAGIC, VERSION, len(ids), vocabulary, n_lanes, checksum(ids))
    body = (
        header + digit_counts.astype("<u2").tobytes() + stream.astype("<u4").tobytes()
    )
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raise ``CorruptBlockError`` if the bytes or the ids fail their checksum."""
    body = memoryview(block)[4:]
    if len(body) < HEADER.size or zlib.crc32(body) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("The block's bytes don't match their checksum.")
    magic, version, n_ids, vocabulary, n_lanes, expected_checksum = HEADER.unpack_from(
        body
    )
    if (magic, version) != (MAGIC, VERSION):
        raise CorruptBlockError(f"Unknown block format {magic!r}, version {version}.")
    n_steps = -(-n_ids // n_lanes)
    code, refills = _unpack_lane_inputs(body[HEADER.size :], n_lanes)
    model = _ContextMixingModel(vocabulary, n_lanes)
    id_matrix = np.empty((n_steps, n_lanes), np.int32)
    cursors = np.arange(n_lanes) * refills.shape[1]
    range_size = np.full(n_lanes, 1 << (DIGIT_BITS + TAIL_BITS))
    for step_ids in id_matrix:
        range_size >>= TOTAL_BITS
        step_ids[:] = model.id_at((code // range_size).astype(np.int32))
        start, size = model.interval(step_ids)
        code -= range_size * start
        range_size *= size
        renorm_lanes = np.flatnonzero(range_size < 1 << TAIL_BITS)
        read_pos = cursors[renorm_lanes]
        cursors[renorm_lanes], code[renorm_lanes] = read_pos + 1, code[
            renorm_lanes
        ] << DIGIT_BITS | refills.take(read_pos)
        range_size[renorm_lanes] <<= DIGIT_BITS
        model.learn(step_ids, size)
    ids = id_matrix.T.ravel()[:n_ids]
    if checksum(ids) != expected_checksum:
        raise CorruptBlockError("The decoded ids don't match their checksum.")
    return ids


def _carried(digits: np.ndarray) -> np.ndarray:
    """Propagate each digit's carry to the preceding digit. A lane's first digit never overflows."""
    while (carries := digits >> DIGIT_BITS).any():
        digits -= carries << DIGIT_BITS
        digits[:-1] += carries[1:]
    return digits


def _unpack_lane_inputs(
    payload: memoryview, n_lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's first 62 bits, and its remaining bits as 32-bit words."""
    digit_counts = np.frombuffer(payload, "<u2", n_lanes)
    digits = np.zeros((n_lanes, int(digit_counts.max()) + 2), np.int64)
    digits[np.arange(digits.shape[1]) < digit_counts[:, None]] = np.frombuffer(
        payload, "<u4", offset=digit_counts.nbytes
    )
    extra_bits = DIGIT_BITS - TAIL_BITS
    refills = (digits[:, 1:-1] & (1 << extra_bits) - 1) << TAIL_BITS | digits[
        :, 2:
    ] >> extra_bits
    return digits[:, 0] << TAIL_BITS | digits[:, 1] >> extra_bits, refills


class _ContextPredictor:
    """Lookup table mapping each context to a predicted id and a confidence counter, packed into one integer."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def consult(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        entries = self._table.take(contexts)
        self.guess, self.trust = entries >> 3, entries & MAX_TRUST

    def learn(self, ids: np.ndarray) -> None:
        """Update confidence by +2 on a hit and -1 on a miss. A miss at zero replaces the prediction with the observed id."""
        confidence = self.trust + (self.guess == ids) * np.int32(3) - 1
        prediction = self.guess + (ids - self.guess) * (confidence < 0)
        self._table.put(
            self._contexts,
            prediction << 3 | np.minimum(np.maximum(confidence, 0), MAX_TRUST),
        )


class _ContextMixingModel:
    """Mix order-0 frequencies with order-1 and order-2 predictions (from the previous one and two ids).

    The three mixer weights are selected by the confidence of both predictions and whether they agree. They are
    learned from each order's contribution to the probability of the observed ids.
    """

    def __init__(self, vocabulary: int, n_lanes: int):
        self._orders = _ContextPredictor(vocabulary), _ContextPredictor(ORDER_2_SLOTS)
        self._counts = np.zeros(vocabulary, np.int64)
        self._uncounted = []
        self._credits = np.full((3, MIXER_CONTEXTS), 1 << WEIGHT_BITS)
        self._step = 0
        self._last = np.zeros(n_lanes, np.intp)
        self._set_frequencies(self._counts + 1)
        self._set_weights()
        self._predict(self._last)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval in its lane's cumulative distribution."""
        indices = ids.astype(np.intp)
        start = self._scale * self._starts.take(indices)
        size = self._scale * self._frequencies.take(indices)
        for predictor, mass in zip(self._orders, self._masses):
            start += mass * (predictor.guess < ids)
            size += mass * (predictor.guess == ids)
        return start, size

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point: subtract the predictions' mass, then look up order 0."""
        (order1, order2), (order1_mass, order2_mass) = self._orders, self._masses
        order1_start = self._scale * self._starts.take(order1.guess) + order2_mass * (
            order2.guess < order1.guess
        )
        order2_start = self._scale * self._starts.take(order2.guess) + order1_mass * (
            order1.guess <= order2.guess
        )
        preceding_mass = np.minimum(np.maximum(points - order1_start, 0), order1_mass)
        preceding_mass += np.minimum(np.maximum(points - order2_start, 0), order2_mass)
        if self._owners is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._owners = np.repeat(ids, self._frequencies)
        return self._owners.take((points - preceding_mass) // self._scale)

    def learn(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Update the model with one step's ids and predict the next. Expensive tables are rebuilt at growing intervals."""
        self._step += 1
        self._uncounted.append(ids)
        if self._step <= 16 or self._step % 16 == 0:
            self._credit_orders(ids, sizes)
            self._set_weights()
        if self._step.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._set_frequencies(32 * self._counts + 1)
        for predictor in self._orders:
            predictor.learn(ids)
        self._predict(ids.astype(np.intp))

    def _predict(self, last_ids: np.ndarray) -> None:
        order1, order2 = self._orders
        order1.consult(last_ids)
        order2.consult((self._last * 40503 + last_ids) & ORDER_2_SLOTS - 1)
        self._last = last_ids
        self._context = (
            order1.trust << 4 | order2.trust << 1 | (order1.guess == order2.guess)
        ).astype(np.intp)
        self._scale, *self._masses = (
            weights.take(self._context) for weights in self._weights
        )

    def _credit_orders(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        hit_masses = (
            mass * (predictor.guess == ids)
            for predictor, mass in zip(self._orders, self._masses)
        )
        contributions = [
            (mass.astype(np.int64) << WEIGHT_BITS) // sizes for mass in hit_masses
        ]
        self._credits -= self._credits >> 3
        for credits, contribution in zip(
            self._credits, [(1 << WEIGHT_BITS) - sum(contributions), *contributions]
        ):
            np.add.at(credits, self._context, contribution)

    def _set_weights(self) -> None:
        self._weights = (
            1 + self._credits * ((1 << WEIGHT_BITS) - 3) // self._credits.sum(axis=0)
        ).astype(np.int32)
        self._weights[1:] <<= FREQUENCY_BITS

    def _set_frequencies(self, counts: np.ndarray) -> None:
        self._frequencies = (
            1 + counts * ((1 << FREQUENCY_BITS) - len(counts)) // counts.sum()
        ).astype(np.int32)
        self._starts, self._owners = (
            np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies,
            None,
        )
