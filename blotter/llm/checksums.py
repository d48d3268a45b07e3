"""CRC-32C of many byte strings at once, masked as record files want it."""

from __future__ import annotations

import numpy as np

BLOCK = 256  # bytes that one round of array steps covers
POLYNOMIAL = 0x82F63B78
MASK = 0xA282EAD8


def _tables() -> np.ndarray:
    """For each of four byte positions, what a byte there becomes once all four have passed."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, (first >> 1) ^ np.uint32(POLYNOMIAL), first >> 1).astype(np.uint32)
    tables = [first]
    for _ in range(3):
        tables.insert(0, first[tables[0] & 0xFF] ^ (tables[0] >> 8))
    return np.stack(tables)


def _through(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    out = tables[0][state & 0xFF]
    for k in range(1, 4):
        out = out ^ tables[k][(state >> np.uint32(8 * k)) & 0xFF]
    return out


def _over_a_block(words: np.ndarray) -> np.ndarray:
    """The checksum of zero-padded blocks without a start value: each column a block."""
    state = np.zeros(words.shape[1], dtype=np.uint32)
    for row in words:
        state = _through(WORD, state ^ row)
    return state


def _past_a_block() -> np.ndarray:
    """Like ``WORD``, for a state that a whole block of zeros follows."""
    words = np.zeros((BLOCK // 4, 4 * 256), dtype=np.uint32)
    words[0] = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).ravel()
    return _over_a_block(words).reshape(4, 256)


def _opening() -> bytes:
    """Four bytes that take an empty state to all ones, the value a checksum starts from."""
    byte = WORD[3]
    by_top = {int(v) >> 24: i for i, v in enumerate(byte)}
    state, picked = 0xFFFFFFFF, []
    for _ in range(4):
        picked.append(by_top[state >> 24])
        state = ((state ^ int(byte[picked[-1]])) << 8) & 0xFFFFFFFF
    state, found = 0, []
    for i in reversed(picked):
        found.append((i ^ state) & 0xFF)
        state = int(byte[i]) ^ (state >> 8)
    return bytes(found)


WORD = _tables()
PAST_BLOCK = _past_a_block()
OPENING = _opening()


def crc32c(strings: list[bytes]) -> np.ndarray:
    """CRC-32C of each string.

    Zeros before a string change nothing in a state of zero, so each one is
    filled up from the left to whole blocks. All blocks are summed side by
    side, and then each string's blocks from first to last.
    """
    if not strings:
        return np.zeros(0, dtype=np.uint32)
    blocks = np.array([len(s) + 4 + BLOCK - 1 for s in strings]) // BLOCK
    fill = bytes(BLOCK)
    laid = b"".join(
        x for s, n in zip(strings, blocks.tolist(), strict=True) for x in (fill[: n * BLOCK - len(s) - 4], OPENING, s)
    )
    words = np.frombuffer(laid, dtype="<u4").reshape(-1, BLOCK // 4)
    sums = _over_a_block(np.ascontiguousarray(words.T))
    ends, state = np.cumsum(blocks), np.zeros(len(strings), dtype=np.uint32)
    longest_first = np.argsort(-blocks, kind="stable")
    having = np.searchsorted(-blocks[longest_first], -np.arange(1, blocks.max() + 1), side="right")
    for left in range(blocks.max(), 0, -1):
        at = longest_first[: having[left - 1]]
        state[at] = _through(PAST_BLOCK, state[at]) ^ sums[ends[at] - left]
    return ~state


def masked(sums: np.ndarray) -> np.ndarray:
    """Turned and shifted, so that a checksum over data that holds checksums stays telling."""
    turned = (sums >> np.uint32(15)) | (sums << np.uint32(17))
    return turned + np.uint32(MASK)
