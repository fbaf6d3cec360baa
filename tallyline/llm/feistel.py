"""Keyed permutations of finite domains (Black and Rogaway, CT-RSA 2002).

A Feistel network permutes the smallest perfect-square range that covers the domain. A value that falls outside
the domain is permuted again until it is back in range (cycle walking).
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

_ROUNDS = 10
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = {
    character: alphabet
    for alphabet in (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        _ACCENTED,
    )
    for character in alphabet
}


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation determined by the key, ``tweak`` and domain. Set ``inverse`` to reverse it."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def of_number(self, number: int, size: int, tweak: str) -> int:
        """Permute a number within ``range(size)``."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hasher = hashlib.blake2b(
            f"{tweak}/{size}/".encode(), key=hashlib.blake2b(self.key).digest()
        )

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(f"{round_index}/{half}".encode())
            return int.from_bytes(hasher.digest())

        while True:
            left, right = divmod(number, modulus)
            for round_index in range(_ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            number = left * modulus + right
            if number < size:
                return number

    def of_choices(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Jointly permute one value from each domain. Every output value depends on all input values."""
        number = 0
        for value, domain in zip(values, domains, strict=True):
            number = number * len(domain) + domain.index(value)
        number = self.of_number(number, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def of_text(
        self, text: str, tweak: str, is_valid: Callable[[str], object] = bool
    ) -> str:
        """Map a valid text to a valid text of the same format, preserving the alphabet at each position."""
        alphabets = [_ALPHABETS.get(character, character) for character in text]
        while True:
            text = "".join(self.of_choices(text, alphabets, tweak))
            if is_valid(text):
                return text
