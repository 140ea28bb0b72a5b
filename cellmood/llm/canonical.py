"""Normalize texts to lowercase templates with typed placeholders for numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmood.llm.hashing import (
    GOLDEN_GAMMA,
    HASH_DTYPE,
    HashIndex,
    mix64,
    positions_within_groups,
)
from cellmood.llm.words import (
    NOT_PUNCTUATION,
    Words,
    replace_unicode_symbols,
    hash_words,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words, units that may follow a number, and stop words never treated as names.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
UNITS = """
    mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer
    kilometers kilometre kilometres mg g kg gram grams kilogram kilograms ounce ounces pound pounds
    lb lbs ton tons ml l liter liters litre litres gallon gallons cup cups ms s sec second seconds
    min minute minutes h hour hours day days week weeks month months year years mph kph cent cents
    dollar dollars euro euros yen usd eur gbp percent degree degrees kb mb gb tb""".split()
FUNCTION_WORDS = """
    a after all an and are as at before but by calculate can compute did do does each every find
    for from given he her his how if in is it its let of on or she since so suppose that the their
    then there these they this to was we what when where which while who why with you""".split()

_PLACEHOLDER_HASHES = hash_words(["", "<number>", "<name>", "<unit>"])
_NUMBER_WORDS, _UNITS, _FUNCTION_WORDS = (
    HashIndex(hash_words(words)) for words in (NUMBER_WORDS, UNITS, FUNCTION_WORDS)
)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts; text ``t`` spans ``bounds[t]`` to ``bounds[t + 1]``.

    ``symbols`` holds the hash of each word or placeholder, ``kinds`` its token type, and ``values``
    the hash of its source words.
    """

    symbols: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.bounds, token_indices, "right") - 1


def canonicalize(texts: pa.StringArray) -> tuple[Tokens, Tokens]:
    """Return the literal and template tokenizations of a batch of texts.

    Both normalize case, punctuation and whitespace. Templates treat capitalized words as names and
    digits or number words as numbers, and recognize units only after a number. Adjacent words of
    the same type, as in "Mary Ann" or "1,250.5", merge into one placeholder. The literal tokens
    catch duplicates whose templates differ because of capitalization.
    """
    cleaned = pc.replace_substring_regex(
        replace_unicode_symbols(texts), "([0-9])([A-Za-z])", r"\1 \2"
    )
    words = Words.split(pc.utf8_lower(cleaned), NOT_PUNCTUATION)
    hashes = words.hashes
    kinds = _classify_tokens(words, Words.split(cleaned, NOT_PUNCTUATION))

    is_token_start = kinds == LITERAL
    is_token_start[1:] |= kinds[1:] != kinds[:-1]
    is_token_start[words.bounds[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(is_token_start)
    values = hashes[starts]
    sizes = np.diff(starts, append=len(kinds))
    multiword = np.flatnonzero(sizes > 1)
    offsets = positions_within_groups(sizes[multiword])
    mixed = mix64(
        hashes[np.repeat(starts[multiword], sizes[multiword]) + offsets]
        + offsets.astype(HASH_DTYPE) * GOLDEN_GAMMA
    )
    values[multiword] = np.add.reduceat(mixed, np.flatnonzero(offsets == 0))

    kinds = kinds[starts]
    symbols = np.where(kinds == LITERAL, values, _PLACEHOLDER_HASHES[kinds])
    literal_tokens = Tokens(
        hashes, np.zeros(len(hashes), np.uint8), hashes, words.bounds
    )
    return literal_tokens, Tokens(
        symbols, kinds, values, np.searchsorted(starts, words.bounds)
    )


def _classify_tokens(words: Words, cased_words: Words) -> np.ndarray:
    offsets = np.append(cased_words.starts, len(cased_words.data)).astype(np.int32)
    cased_array = pa.StringArray.from_buffers(
        len(cased_words.starts), pa.py_buffer(offsets), pa.py_buffer(cased_words.data)
    )
    kinds = pc.utf8_is_title(cased_array).to_numpy(zero_copy_only=False) * np.uint8(
        NAME
    )
    name_indices = np.flatnonzero(kinds)
    kinds[name_indices[_FUNCTION_WORDS.join(words.hashes[name_indices])[0]]] = LITERAL

    first_bytes = np.frombuffer(words.data, np.uint8)[words.starts]
    kinds[(first_bytes >= ord("0")) & (first_bytes <= ord("9"))] = NUMBER
    kinds[_NUMBER_WORDS.join(words.hashes)[0]] = NUMBER
    unit_candidates = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, words.bounds)
    kinds[unit_candidates[_UNITS.join(words.hashes[unit_candidates])[0]]] = UNIT
    return kinds
