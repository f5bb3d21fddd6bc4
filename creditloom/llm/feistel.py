"""A keyed permutation of the integers in [0, size), using a Feistel network (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math

_ROUNDS = 10


class FeistelCycle:
    """A keyed permutation of the integers in [0, ``size``) that forms a single cycle.

    The Feistel network assigns each value a rank, and the cycle visits values in rank order. Unlike the network
    itself, the cycle has no fixed points unless ``size`` is 1. Each ``tweak`` gives an independent cycle.
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._width = self._side.bit_length() // 8 + 1
        seed = (
            hashlib.sha256(key).digest()
            + hashlib.sha256(f"{tweak}:{size:x}".encode()).digest()
        )
        self._keyed = hashlib.shake_256(seed)

    def step(self, value: int, offset: int = 1) -> int:
        """Advance ``value`` by ``offset`` positions along the cycle. An offset of -1 is the inverse of 1."""
        return self._walk(
            self._backward, (self._walk(self._forward, value) + offset) % self._size
        )

    def _walk(self, permute, value: int) -> int:
        """Cycle-walk until the result is in range, as the network's domain is rounded up to a perfect square."""
        while (value := permute(value)) >= self._size:
            pass
        return value

    def _forward(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in range(_ROUNDS):
            left, right = right, (left + self._mask(round_index, right)) % self._side
        return left * self._side + right

    def _backward(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in reversed(range(_ROUNDS)):
            left, right = (right - self._mask(round_index, left)) % self._side, left
        return left * self._side + right

    def _mask(self, round_index: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_index]) + half.to_bytes(self._width, "big"))
        return int.from_bytes(hasher.digest(self._width + 8), "big")
