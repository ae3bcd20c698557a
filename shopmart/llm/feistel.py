"""A keyed permutation of the integers in `[0, size)`, for any domain size.

Implements the alternating Feistel network over two moduli, with cycle walking, from Black and
Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). This is not a certified cipher, and no
permutation can protect a small domain against a chosen-plaintext attack.
"""

import hmac
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import isqrt, prod

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher with an independent permutation per `tweak`. Set `backward` to decrypt."""

    key: bytes = field(repr=False)
    backward: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        radix = isqrt(size - 1) + 1
        moduli = (-(-size // radix), radix)
        rounds, sign = (
            (range(ROUNDS)[::-1], -1) if self.backward else (range(ROUNDS), 1)
        )
        while True:
            halves = list(divmod(value, radix))
            for round_index in rounds:
                target = round_index % 2
                message = f"{tweak}|{size}|{round_index}|{halves[1 - target]}".encode()
                round_output = int.from_bytes(hmac.digest(self.key, message, "sha256"))
                halves[target] = (halves[target] + sign * round_output) % moduli[target]
            value = halves[0] * radix + halves[1]
            if value < size:
                return value

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute `values` as one mixed-radix integer, so each stays within its own domain."""
        encoded = 0
        for value, domain in zip(values, domains, strict=True):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.permute(encoded, prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
