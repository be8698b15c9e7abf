"""Keyed permutations of any range of integers: a Feistel network with cycle walking (Black and Rogaway 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Permutations derived from a secret `key`. A cipher with `step` -1 inverts one with `step` 1.

    The network defines a secret cyclic ordering of the range, and each value maps to its neighbour in that ordering.
    This avoids the fixed points that a plain block cipher can have.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute `value` within ``range(size)``. Each `tweak` gives an independent permutation."""
        derived_key = (
            hashlib.sha256(self.key).digest()
            + hashlib.sha256(f"{tweak}:{size:x}".encode()).digest()
        )
        position = _walk(value, size, derived_key, range(_ROUNDS), 1)
        return _walk(
            (position + self.step) % size, size, derived_key, range(_ROUNDS)[::-1], -1
        )

    def permute_each(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, so that every symbol stays within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]


def _walk(value: int, size: int, derived_key: bytes, rounds: range, sign: int) -> int:
    """Cycle-walk the network over the smallest square domain covering the range, until the result is in range."""
    modulus = math.isqrt(size - 1) + 1
    n_bytes = modulus.bit_length() // 8 + 1
    while True:
        halves = list(divmod(value, modulus))
        for i in rounds:
            round_hash = hashlib.shake_256(
                derived_key + bytes([i]) + halves[1 - i % 2].to_bytes(n_bytes, "big")
            )
            halves[i % 2] = (
                halves[i % 2]
                + sign * int.from_bytes(round_hash.digest(n_bytes + 16), "big")
            ) % modulus
        value = halves[0] * modulus + halves[1]
        if value < size:
            return value
