"""Random walks over characters that embed edit distance into Hamming distance.

The embedding is from Chakraborty, Goldenberg and Koucky (2016). At each step a walk emits its current character, and a
coin flip that depends only on the step and that character decides whether it advances. All texts share the coin flips,
so walks over similar texts quickly resynchronize after an edit and produce the same output again.

Full walks traverse a text from start to end. Each fingerprint bit hashes the output of one walk at one step. That step
is chosen by reservoir sampling, also with shared randomness: it is uniform over the walk regardless of text length,
and walks of similar length usually sample the same step.

Full walks drift further apart as edits accumulate, so they miss long near-duplicates even at low edit rates. Anchored
walks are short and start aligned, at content-defined positions. They agree as often for long near-duplicates as for
short ones, and their positions distinguish a near-duplicate from the same passages in a different order.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from hashlib import shake_128
from io import BytesIO

import numpy as np

from ratingsnap.llm.batches import to_code_points

WALKS = 8
SKETCH_BITS = 64 * WALKS
ANCHORS = 64
# An anchor's relative position in its text is quantized into this many bins.
POSITIONS = 256

# Characters are mapped to symbols 1 to 255. Symbol 0 terminates a text, and walks never advance past it.
_ALPHABET_SIZE = 256
_COIN_PERIOD = 4093
# Up to this many walks (e.g. over one very long text), a plain loop computes the same steps faster than NumPy.
_FEW_WALKS_THRESHOLD = 32
_ANCHOR_CHARS = 12
# Up to this many shingles, sorting them all is faster than prefiltering.
_FEW_SHINGLES_THRESHOLD = 16 * ANCHORS
_MAX_BUCKET_BITS = 16
_STEPS_PER_BIT = 5
_ANCHORED_STEPS = 8 * _STEPS_PER_BIT


def encode_symbols(text: str) -> np.ndarray:
    """Encode a text as symbols, followed by the terminator."""
    return np.append(
        (to_code_points(text) % (_ALPHABET_SIZE - 1) + 1).astype(np.uint8), np.uint8(0)
    )


def generate_coin_flips(seed: int) -> np.ndarray:
    """Return one byte per step (modulo the period) and symbol. Each bit decides whether one walk advances."""
    digest = shake_128(f"walk {seed}".encode()).digest(_COIN_PERIOD * _ALPHABET_SIZE)
    return np.frombuffer(digest, np.uint8).reshape(_COIN_PERIOD, _ALPHABET_SIZE) * (
        np.arange(_ALPHABET_SIZE) > 0
    )


def sampling_schedule(seed: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (step, bit to resample, bit value per symbol) tuples indefinitely, in step order."""
    heap = [(0, bit) for bit in range(SKETCH_BITS)]
    while True:
        step, bit = heap[0]
        digest = shake_128(f"sample {seed} {bit} {step}".encode()).digest(
            _ALPHABET_SIZE + 8
        )
        yield step, bit, np.frombuffer(digest, np.uint8, _ALPHABET_SIZE) & 1
        heapq.heapreplace(
            heap,
            (
                ((step + 1) << 64)
                // (int.from_bytes(digest[_ALPHABET_SIZE:], "big") + 1),
                bit,
            ),
        )


def fingerprints(texts: Iterable[str], seed: int = 0) -> np.ndarray:
    """Compute each text's fingerprint as a row of integers.

    All walks advance together, ordered by descending text length so that finished walks can be trimmed from the end.
    """
    data, sizes = _concat_symbols(texts)
    order = np.argsort(-sizes)
    positions = np.repeat((np.cumsum(sizes) - sizes)[order], WALKS)
    masks = np.tile(1 << np.arange(WALKS, dtype=np.uint8), len(order))
    flips = [row.tobytes() for row in generate_coin_flips(seed)]
    bits = np.zeros((SKETCH_BITS, len(order)), np.uint8)
    step = 0
    for next_step, bit, values in sampling_schedule(seed):
        if next_step > step:
            positions = _advance_walks(
                data, positions, flips, masks[: len(positions)], range(step, next_step)
            )
            step = next_step
        if not len(positions):
            break
        emitted = data.take(positions[bit // 64 :: WALKS])
        np.copyto(bits[bit, : len(emitted)], values.take(emitted), where=emitted != 0)
    return np.packbits(bits.T[np.argsort(order)], axis=1).view(">i8").astype(np.int64)


def anchored_walks(
    texts: Sequence[str], seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text and anchor, eight bits sampled from the walk starting there and the anchor's position.

    Walks wrap around at the end of the text, so even the shortest text fills all its bits.
    """
    digest = shake_128(f"anchors {seed}".encode()).digest(
        ANCHORS * (8 + _ALPHABET_SIZE)
    )
    probes = np.frombuffer(digest, "<u8", ANCHORS) | 1
    values = np.frombuffer(digest, np.uint8, offset=8 * ANCHORS).reshape(
        ANCHORS, _ALPHABET_SIZE
    )
    windows = np.zeros((len(texts), ANCHORS, _ANCHORED_STEPS), np.uint8)
    bits, positions = np.zeros((2, len(texts), ANCHORS), np.uint8)
    for row, text in enumerate(texts):
        if text:
            symbols = encode_symbols(text)[:-1]
            starts = _select_anchors(symbols, probes)
            windows[row] = symbols.take(
                starts[:, None] + np.arange(_ANCHORED_STEPS), mode="wrap"
            )
            positions[row] = POSITIONS * starts // len(text)

    flips = generate_coin_flips(seed)
    anchors = np.arange(ANCHORS)
    cursors = np.arange(bits.size).reshape(bits.shape) * _ANCHORED_STEPS
    for step in range(_ANCHORED_STEPS):
        emitted = windows.take(cursors)
        if step % _STEPS_PER_BIT == 0:
            bits |= values[anchors, emitted] & 1 << step // _STEPS_PER_BIT
        cursors += flips[anchors * _ANCHORED_STEPS + step, emitted] & 1
    return bits, positions


def _concat_symbols(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts into one buffer without keeping other copies. Return it with each text's symbol count."""
    buffer = BytesIO()
    sizes = np.fromiter(
        (buffer.write(encode_symbols(text)) for text in texts), np.int64
    )
    return np.frombuffer(buffer.getbuffer(), np.uint8), sizes


def _select_anchors(symbols: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return, for each probe, the offset of the first shingle whose hash is the probe's successor on the hash ring.

    A shingle starts at every character. Two texts select the same shingle with probability close to the Jaccard
    similarity of their shingle sets.
    """
    hashes = _shingle_hashes(symbols, probes)
    starts = _contenders(hashes, probes)
    ring = np.sort(hashes[starts] >> 32 << 32 | starts.view(np.uint64))
    return (
        ring.take(ring.searchsorted(probes >> 32 << 32), mode="wrap") & 0xFFFFFFFF
    ).astype(np.int64)


def _shingle_hashes(symbols: np.ndarray, probes: np.ndarray) -> np.ndarray:
    padded = symbols.tobytes() + bytes(_ANCHOR_CHARS - 1)
    window_hashes = np.ndarray(len(padded) - 7, "<u8", padded, strides=1) * probes[0]
    window_hashes ^= window_hashes >> 32
    return (
        window_hashes[: len(symbols)] * probes[1]
        + window_hashes[_ANCHOR_CHARS - 8 :] * probes[2]
    )


def _contenders(hashes: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that could be a probe's successor, so that only these need sorting.

    Hashes are bucketed by their leading bits. The successor is in the first non-empty bucket at or after the probe's
    bucket, unless all hashes there are below the probe, in which case it is in the second.
    """
    if len(hashes) <= _FEW_SHINGLES_THRESHOLD:
        return np.arange(len(hashes))
    bucket_bits = min(len(hashes).bit_length(), _MAX_BUCKET_BITS)
    buckets = (hashes >> 64 - bucket_bits).view(np.int64)
    is_occupied, is_candidate = np.zeros((2, 1 << bucket_bits), bool)
    is_occupied[buckets] = True
    (occupied,) = is_occupied.nonzero()
    first = occupied.searchsorted((probes >> 64 - bucket_bits).view(np.int64))
    is_candidate[occupied.take([first, first + 1], mode="wrap")] = True
    return is_candidate.take(buckets).nonzero()[0]


def _advance_walks(
    data: np.ndarray,
    positions: np.ndarray,
    flips: Sequence[bytes],
    masks: np.ndarray,
    steps: range,
) -> np.ndarray:
    """Advance all walks through ``steps`` and return their positions, dropping trailing walks that have finished."""
    flip_tables = [flips[step % _COIN_PERIOD] for step in steps]
    if len(positions) > _FEW_WALKS_THRESHOLD:
        for table in flip_tables:
            # Unlike NumPy's take, translate looks bytes up without first widening each to a 64-bit index.
            outcomes = np.frombuffer(
                bytearray(data.take(positions)).translate(table), np.uint8
            )
            positions += (outcomes & masks).astype(bool)
    else:
        symbols = data.data
        for walk, (position, mask) in enumerate(
            zip(positions.tolist(), masks.tolist())
        ):
            for table in flip_tables:
                if table[symbols[position]] & mask:
                    position += 1
            positions[walk] = position
    num_active = len(positions)
    while num_active and not data[positions[num_active - 1]]:
        num_active -= 1
    return positions[:num_active]
