"""CRC-32C of many byte strings at once.

A checksum is linear in the bits of its message, so blocks of all messages are
reduced side by side, and each block's value is then carried over the blocks
that follow it.
"""

from __future__ import annotations

import numpy as np

#: The Castagnoli polynomial, bits reversed.
POLYNOMIAL = 0x82F63B78
BLOCK = 64
#: Carries reach over 2**24 blocks, a message of 1 GiB.
LEVELS = 24


def _byte_table() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(POLYNOMIAL), values >> 1)
    return values.astype(np.uint32)


_TABLE = _byte_table()


def _carry(tables: np.ndarray, states: np.ndarray) -> np.ndarray:
    return (tables[0][states & 255] ^ tables[1][states >> 8 & 255]
            ^ tables[2][states >> 16 & 255] ^ tables[3][states >> 24])


def _carry_tables() -> list[np.ndarray]:
    """For 1, 2, 4 ... blocks of zeros, what they make of each byte of a state."""
    states = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(BLOCK):
        states = _TABLE[states & 255] ^ (states >> 8)
    found = [states]
    while len(found) < LEVELS:
        found.append(_carry(found[-1], found[-1]))
    return found


def _opening() -> bytes:
    """Four bytes that take a state of zeros to the state of ones in which checksums begin."""
    state = 0xFFFFFFFF
    for _ in range(4):
        index = int(np.flatnonzero(_TABLE >> 24 == state >> 24)[0])
        state = ((state ^ int(_TABLE[index])) << 8 | index) & 0xFFFFFFFF
    return state.to_bytes(4, "little")


_CARRIES = _carry_tables()
_OPENING = _opening()


def crc32c(messages: list[bytes]) -> np.ndarray:
    """The checksum of each message, as unsigned 32-bit integers."""
    if not messages:
        return np.zeros(0, np.uint32)
    blocks = np.array([(len(m) + 4 + BLOCK - 1) // BLOCK for m in messages])
    padded = b"".join(
        part for m, n in zip(messages, blocks) for part in (bytes(int(n) * BLOCK - len(m) - 4), _OPENING, m))
    columns = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK).T.astype(np.uint32, order="C")
    states = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        states = _TABLE[(states ^ column) & 255] ^ (states >> 8)
    starts = np.cumsum(blocks) - blocks
    following = np.repeat(starts + blocks, blocks) - 1 - np.arange(len(states))
    for level, tables in enumerate(_CARRIES[:int(following.max()).bit_length()]):
        due = np.flatnonzero(following >> level & 1)
        states[due] = _carry(tables, states[due])
    return np.bitwise_xor.reduceat(states, starts) ^ np.uint32(0xFFFFFFFF)
