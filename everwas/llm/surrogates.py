"""Keyed, format-preserving surrogate values, generated using only built-in Spark functions.

A value is an array of symbols: the letters and digits of an identifier, the octets of an IPv4 address, or a single
name. Identifiers go through a Feistel network. Because it is a permutation, distinct values of the same kind never
collide on their first candidate anywhere in the corpus.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from everwas.llm.frames import bind_once
from everwas.llm.pii_patterns import ALPHABETS, HEX_ALPHABETS, NAME_POOLS, OCTET_RANGES

NAME_KINDS = sorted({pool.kind for pool in NAME_POOLS})

_FEISTEL_ROUNDS = 6
# Number of attempts before a name gains another hyphenated part, so that a pool is never exhausted.
_ATTEMPTS_PER_PART = 6
# A letter outside the known alphabets is replaced from its aligned block of this many code points.
_ROW = 16


def candidate(key: str, kind: Column, symbols: Column, attempt: Column) -> Column:
    """Generate the symbols of a candidate surrogate for a value. Each attempt yields an independent candidate."""
    tweak = F.concat_ws(":", F.lit(key), kind, attempt)
    is_card = kind == "card"
    permuted = _permute_symbols(
        tweak, kind, F.slice(symbols, 1, F.size(symbols) - is_card.cast("int"))
    )
    identifier = bind_once(
        permuted,
        lambda payload: F.when(is_card, _with_check_digit(payload, symbols)).otherwise(
            payload
        ),
    )
    return F.when(
        kind.isin(NAME_KINDS),
        F.array(_generate_surrogate_name(tweak, kind, symbols[0], attempt)),
    ).otherwise(identifier)


def _keyed_hash(*parts: Column) -> Column:
    """Return a 60-bit hash that is unpredictable without the secret key included in `parts`."""
    return F.conv(
        F.substring(F.sha2(F.concat_ws(":", *parts), 384), 1, 15), 16, 10
    ).cast("long")


def _generate_surrogate_name(
    tweak: Column, kind: Column, name: Column, attempt: Column
) -> Column:
    pools = (
        F.when((kind == pool.kind) & name.rlike(pool.shape), pool.names)
        for pool in NAME_POOLS
    )
    parts = F.sequence(F.lit(0), (attempt / _ATTEMPTS_PER_PART).cast("int"))

    def sample_from_pool(pool: Column) -> Column:
        return F.transform(
            parts,
            lambda part: F.get(
                pool, (_keyed_hash(tweak, name, part) % F.size(pool)).cast("int")
            ),
        )

    return F.array_join(
        bind_once(F.split(F.coalesce(*pools), " "), sample_from_pool), "-"
    )


def _permute_symbols(tweak: Column, kind: Column, symbols: Column) -> Column:
    """Apply the Feistel network. Each round shifts alternate symbols within their ranges by a hash of the others."""
    is_ipv4 = kind == "ipv4"
    codes = F.transform(
        symbols,
        lambda symbol: F.when(is_ipv4, symbol.cast("int")).otherwise(F.ascii(symbol)),
    )

    def apply_round(codes: Column, round_num: Column) -> Column:
        fixed_half = F.filter(codes, lambda _, i: (i + round_num) % 2 == 1).cast(
            "array<string>"
        )

        def shift_symbol(seed: Column, code: Column, i: Column) -> Column:
            shifted = bind_once(
                _get_symbol_range(kind, code),
                lambda domain: domain[0]
                + (code - domain[0] + _keyed_hash(seed, i)) % domain[1],
            )
            return F.when((i + round_num) % 2 == 1, code).otherwise(shifted.cast("int"))

        seed = F.sha2(F.concat_ws(":", tweak, round_num, fixed_half), 384)
        return bind_once(
            seed,
            lambda seed: F.transform(
                codes, lambda code, i: shift_symbol(seed, code, i)
            ),
        )

    def decode_symbol(code: Column) -> Column:
        character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when(is_ipv4, code.cast("string")).otherwise(character)

    return F.transform(
        F.aggregate(F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), codes, apply_round),
        decode_symbol,
    )


def _get_symbol_range(kind: Column, code: Column) -> Column:
    """Return `[start, size]` of the range that a symbol is shifted within."""

    def find_range(ranges: Iterable[Iterable[int]]) -> Column:
        return F.coalesce(
            *(
                F.when(code.between(low, high), F.lit([low, high - low + 1]))
                for low, high in ranges
            )
        )

    return F.coalesce(
        F.when(kind == "ipv4", find_range(OCTET_RANGES)),
        F.when(
            kind.startswith("hex_"),
            find_range(map(ord, bounds) for bounds in HEX_ALPHABETS),
        ),
        find_range(map(ord, bounds) for bounds in ALPHABETS),
        F.array(code - code % _ROW, F.lit(_ROW)),
    )


def _with_check_digit(digits: Column, original: Column) -> Column:
    """Append a check digit so that the card number passes the Luhn check if and only if the original does."""
    checksum_diff = _luhn_sum(original) - _luhn_sum(F.array_append(digits, "0"))
    return F.array_append(digits, F.pmod(checksum_diff, F.lit(10)).cast("string"))


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        F.reverse(digits), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
    )
