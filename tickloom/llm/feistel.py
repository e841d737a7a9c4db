"""Keyed permutations of finite sets (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002)."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

ROUNDS = 10


class FeistelCipher:
    """Permutes an integer domain of any size under a secret key. Each `tweak` selects independent permutations."""

    def __init__(self, key: bytes):
        if not key:
            raise ValueError("the key is empty")
        self._key = hashlib.sha256(key).digest()

    def substitute(self, value: int, size: int, tweak: str) -> int:
        """Map `value` to its successor in a keyed cyclic order of `range(size)`.

        The mapping is a bijection and has no fixed points when `size > 1`.
        """
        context = self._key + f"{tweak}:{size:x}:".encode()
        position = self._walk(value, size, context, range(ROUNDS))
        return self._walk((position + 1) % size, size, context, range(ROUNDS)[::-1])

    def substitute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Apply `substitute` to a symbol sequence, encoded as a mixed-radix integer with one alphabet per position."""
        value, size = 0, 1
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
            size = size * len(alphabet)
        value = self.substitute(value, size, tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            result.append(alphabet[digit])
        return result[::-1]

    @staticmethod
    def _walk(value: int, size: int, context: bytes, rounds: range) -> int:
        """Cycle-walk the Feistel network until the value is below `size`. Reversing `rounds` gives the inverse."""
        half_bits = ((size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        num_bytes = half_bits // 8 + 1
        while True:
            left, right = value >> half_bits, value & mask
            for round_idx in rounds:
                digest = hashlib.shake_256(
                    context + bytes([round_idx]) + right.to_bytes(num_bytes)
                ).digest(num_bytes)
                left, right = right, left ^ (int.from_bytes(digest) & mask)
            value = right << half_bits | left
            if value < size:
                return value
