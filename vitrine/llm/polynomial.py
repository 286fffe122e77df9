"""Exact characteristic polynomials of integer matrices, and their real roots.

The polynomial is found modulo many primes, where numbers stay small: each matrix
is reduced to Hessenberg form, whose polynomial follows by a recurrence. The
remainders determine the integer coefficients. A symmetric matrix has only real
roots, so the sign changes of a shifted polynomial count the roots above a point
exactly, however close together they lie.
"""

from __future__ import annotations

from math import comb

import numpy as np


def _is_prime(n: int) -> bool:
    """Exact for all odd numbers from 9 to 2**31."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2**31, the largest first, whose product exceeds ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def coefficient_bound(trace: int, size: int) -> int:
    """No coefficient of the polynomial of a matrix without negative roots is larger."""
    return max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))


def remainders(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, constant first."""
    size, count = len(matrix), len(primes)
    p = np.array(primes, np.int64)
    p1, p2 = p[:, None], p[:, None, None]
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    every = np.arange(count)
    for m in range(1, size - 1):
        # Bring an entry that has an inverse to the place below the diagonal.
        pivot = m + (h[:, m:, m - 1] != 0).argmax(1)
        h[every, m], h[every, pivot] = h[every, pivot], h[every, m].copy()
        h[every, :, m], h[every, :, pivot] = h[every, :, pivot], h[every, :, m].copy()
        inverse = np.array([pow(int(x), -1, q) if x else 0 for x, q in zip(h[:, m, m - 1], primes, strict=True)])
        factor = h[:, m + 1 :, m - 1] * inverse[:, None] % p1
        h[:, m + 1 :] = (h[:, m + 1 :] - factor[:, :, None] * h[:, m, None, :] % p2) % p2
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * factor[:, None, :] % p2).sum(2)) % p1
    polynomials = np.zeros((size + 1, count, size + 1), np.int64)
    polynomials[0, :, 0] = 1
    for k in range(1, size + 1):
        new = np.zeros((count, size + 1), np.int64)
        new[:, 1:] = polynomials[k - 1, :, :-1]
        new -= h[:, k - 1, k - 1, None] * polynomials[k - 1] % p1
        below = np.ones(count, np.int64)
        for i in range(k - 1, 0, -1):
            below = below * h[:, i, i - 1] % p
            new -= (h[:, i - 1, k - 1] * below % p)[:, None] * polynomials[i - 1] % p1
        polynomials[k] = new % p1
    return polynomials[size]


def combine(found: list[list[int]], primes: list[int]) -> list[int]:
    """The integers between minus and plus half the primes' product that leave these remainders."""
    product = 1
    for q in primes:
        product *= q
    values = [0] * len(found[0])
    for rest, q in zip(found, primes, strict=True):
        unit = product // q * pow(product // q, -1, q)
        values = [(v + r * unit) % product for v, r in zip(values, rest, strict=True)]
    return [v - product if v > product // 2 else v for v in values]


def _roots_above(polynomial: list[int], a: int) -> int:
    """How many roots exceed ``a``, if all are real: the sign changes of p(x + a)."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += a * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(s != t for s, t in zip(signs, signs[1:]))


def _value(polynomial: list[int], a: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * a + c
    return total


def largest_roots(polynomial: list[int], most: int, bits: int) -> list[tuple[int, int]]:
    """The largest positive roots, times 2**bits and rounded up, each with how often it counts.

    All roots must be real and none negative. Roots that agree in all these bits are one.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    top = max(-scaled[degree - 1], 0) + 1  # the sum of the roots
    found: list[tuple[int, int]] = []
    # Intervals (low, high] with the numbers of roots above their ends, the highest last.
    open_ends = [(0, top, _roots_above(scaled, 0), 0)]
    while open_ends and sum(n for _, n in found) < most:
        low, high, above_low, above_high = open_ends.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if inside == 1:
            sign = _value(scaled, high) > 0 if _value(scaled, high) else None
            while sign is not None and high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                if value == 0:
                    low, high = middle - 1, middle
                elif (value > 0) == sign:
                    high = middle
                else:
                    low = middle
            found.append((high, 1))
        elif high - low == 1:
            found.append((high, inside))
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            open_ends += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found
