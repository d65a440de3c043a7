"""Geohash expressions: cell keys, area prefixes and decoding to centre coordinates.

A geohash is a base-32 fraction with interleaved longitude and latitude bits. Twelve characters fit in a 64-bit
integer, so each 12-character block is decoded with a few integer operations, avoiding a per-bit loop or a join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    lit,
    regexp_extract_all,
    reverse,
    rpad,
    shiftright,
    substr,
    substring,
    translate,
    when,
)

# The standard geohash alphabet, and the digits that Spark uses for base 32.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE_32_DIGITS = "0123456789abcdefghijklmnopqrstuv"

# All characters whose lowercase form is in the alphabet (including the Kelvin sign), and their base-32 digits.
_ACCEPTED_CHARS = ALPHABET + ALPHABET[10:].upper() + "\N{KELVIN SIGN}"
_TRANSLATED_DIGITS = "".join(
    _BASE_32_DIGITS[ALPHABET.index(char.lower())] for char in _ACCEPTED_CHARS
)

MISSING_CELL = "nan"
AREA_LENGTHS = (3, 4, 5)

_BLOCK_LENGTH = 12
_AXIS_STEPS = 2.0**30
_LONGITUDE_SHIFT, _LATITUDE_SHIFT = 1, 0

# Binary 11000 selects the upper half of both axes, so that sub-cell's lower corner is the centre of its parent.
_CENTRE_DIGIT = "o"

# Masks that keep runs of 1, 2, 4, 8, 16 and 32 bits, each followed by a gap of the same width.
_DEINTERLEAVE_MASKS = (
    0x5555555555555555,
    0x3333333333333333,
    0x0F0F0F0F0F0F0F0F,
    0x00FF00FF00FF00FF,
    0x0000FFFF0000FFFF,
    0x00000000FFFFFFFF,
)


def cell_key(geohash: Column) -> Column:
    """Return the geohash as a grouping key, replacing null with ``nan`` and leaving other values unchanged."""
    return coalesce(geohash, lit(MISSING_CELL))


def area_key(geohash: Column, length: int) -> Column:
    """Return the key of the enclosing area: the first ``length`` characters of the cell key."""
    return substring(cell_key(geohash), 1, length)


def cell_centre(geohash: Column) -> tuple[Column, Column]:
    """Decode a geohash of any length or case to its centre latitude and longitude; null if a character is invalid."""
    digits = when(
        geohash.rlike(rf"\A[{_ACCEPTED_CHARS}]*+\z"),
        concat(
            translate(geohash, _ACCEPTED_CHARS, _TRANSLATED_DIGITS), lit(_CENTRE_DIGIT)
        ),
    )
    return (
        _axis_position(digits, _LATITUDE_SHIFT) * 180,
        _axis_position(digits, _LONGITUDE_SHIFT) * 360,
    )


def _axis_position(digits: Column, shift: int) -> Column:
    """Return the position on one axis, from -0.5 to 0.5. Only unusually long geohashes aggregate trailing blocks."""
    trailing_blocks = regexp_extract_all(
        substr(digits, lit(_BLOCK_LENGTH + 1)), lit(f".{{1,{_BLOCK_LENGTH}}}"), 0
    )
    step_fraction = aggregate(
        reverse(trailing_blocks),
        lit(0.0),
        lambda acc, block: (_deinterleave_axis(block, shift) + acc) / _AXIS_STEPS,
    )
    refinement = when(F.length(digits) > _BLOCK_LENGTH, step_fraction).otherwise(0.0)
    return (
        _deinterleave_axis(digits, shift) - _AXIS_STEPS / 2 + refinement
    ) / _AXIS_STEPS


def _deinterleave_axis(digits: Column, shift: int) -> Column:
    """Compact every other bit of the first block into a 30-bit integer (Morton decoding)."""
    block = conv(rpad(digits, _BLOCK_LENGTH, "0"), 32, 10).cast("long")
    bits = shiftright(block, shift).bitwiseAND(_DEINTERLEAVE_MASKS[0])
    for step, mask in enumerate(_DEINTERLEAVE_MASKS[1:]):
        gap = 2**step
        bits = shiftright(bits * (2**gap + 1), gap).bitwiseAND(mask)
    return bits
