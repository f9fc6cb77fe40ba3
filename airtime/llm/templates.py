"""Tokenize texts into templates in which numbers, names, units and pronouns are typed slots.

"Ann Lee buys 3.5 kg" and "Bob buys twelve pounds" both become ``NAME buys NUMBER UNIT``. Tokens are
classified independently of context, so a passage has the same template wherever it appears.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtime.llm.tasks import TextBatch
from airtime.llm.words import BLANK, WordSpans, normalize_texts


class TokenKind(IntEnum):
    """The category of a token. Every kind except ``WORD`` is a template slot."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4


# Vocabulary of English number words, units and personal pronouns, plus common sentence starters
# that should not be classified as names when capitalised.
_WORDS_BY_KIND = {
    TokenKind.NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
        eighty ninety hundred thousand million billion dozen half""",
    TokenKind.UNIT: """mm cm km meter meters metre metres kilometer kilometers inch inches foot feet yard
        yards mile miles mg kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml
        liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours
        day days week weeks month months year years cent cents dollar dollars euro euros rupees
        percent degrees mph""",
    TokenKind.PRONOUN: "he she they him her them his hers their",
    TokenKind.WORD: """a after all an and at before but calculate each every find for from given how i if
        in it on so suppose that the then there these this to we what when where which who why with
        you""",
}


@cache
def _hash_listed_words() -> tuple[pa.Array, np.ndarray]:
    """Return the hash and token kind of each vocabulary word."""
    word_lists = TextBatch.from_arrow(pa.array(_WORDS_BY_KIND.values()))
    words = WordSpans.find(word_lists, word_lists.data > BLANK)
    return (
        pa.array(words.hashes()),
        np.array(list(_WORDS_BY_KIND), np.int8)[words.owners()],
    )


@dataclass(frozen=True)
class TokenSequence:
    """Parallel arrays of each token's text index, kind and lower-case value hash."""

    owners: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the token hashes, replacing each slot's hash with a placeholder for its kind."""
        return np.where(
            self.kinds == TokenKind.WORD, self.values, self.kinds.astype(np.uint64)
        )


def tokenize_literal_and_template(
    texts: TextBatch,
) -> tuple[TokenSequence, TokenSequence]:
    """Return the literal tokens, ignoring case and punctuation, and the template tokens.

    A number starts with a digit or is a number word. A name is any other capitalised word outside
    the vocabulary. Adjacent slots of the same kind, such as a first and last name, are merged.
    """
    normalized = normalize_texts(texts)
    is_digit = (normalized.data >= ord("0")) & (normalized.data <= ord("9"))
    in_token = normalized.data != BLANK
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    same_text = texts.owners(between_digits - 1) == texts.owners(between_digits + 1)
    in_token[
        between_digits[same_text & np.isin(texts.data[between_digits], list(b".,/:"))]
    ] = True
    words = WordSpans.find(normalized, in_token)
    text_ids, hashes = words.owners(), words.hashes()

    first_byte = words.starts
    case_byte = first_byte + (texts.data[first_byte] >= 0x80)
    changed = texts.data != normalized.data
    kinds = (changed[first_byte] | changed[case_byte]) * np.int8(TokenKind.NAME)
    kinds[is_digit[first_byte]] = TokenKind.NUMBER
    vocab_hashes, vocab_kinds = _hash_listed_words()
    vocab_indices = pc.index_in(hashes, vocab_hashes)
    kinds[np.asarray(vocab_indices.is_valid())] = vocab_kinds[
        vocab_indices.drop_null().to_numpy()
    ]

    is_continuation = np.zeros(len(kinds), bool)
    same_kind = np.flatnonzero(
        (kinds[1:] == kinds[:-1]) & (kinds[1:] != TokenKind.WORD)
    )
    adjacent = words.starts[same_kind + 1] == words.ends[same_kind] + 1
    is_continuation[
        same_kind[adjacent & (text_ids[same_kind + 1] == text_ids[same_kind])] + 1
    ] = True
    starts = np.flatnonzero(~is_continuation)
    template = TokenSequence(
        text_ids[starts], kinds[starts], np.add.reduceat(hashes, starts)
    )
    return TokenSequence(text_ids, np.zeros_like(kinds), hashes), template
