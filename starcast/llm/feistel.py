"""Keyed permutations over integer ranges of arbitrary size."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

N_ROUNDS = 10


class FeistelCipher:
    """A Feistel network with cycle walking (Black and Rogaway, CT-RSA 2002).

    Each ``tweak`` and domain size selects an independent permutation. Set ``inverse`` to decrypt.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty")
        self.key = hashlib.sha256(key).digest()
        self.inverse = inverse

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Apply the permutation to ``value`` within the range 0 to ``size - 1``."""
        modulus = math.isqrt(size - 1) + 1
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_no: int, half: int) -> int:
            message = self.key + f"{tweak}|{size:x}|{round_no}|{half:x}".encode()
            return int.from_bytes(hashlib.shake_256(message).digest(digest_size))

        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_no in reversed(range(N_ROUNDS)):
                    left, right = (
                        right - round_function(round_no, left)
                    ) % modulus, left
            else:
                for round_no in range(N_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_no, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Apply the permutation to ``symbols``, keeping each position within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
