"""Splitting batches of texts into words, as arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What separates words: white space only, or every ASCII character that is
# neither a letter nor a digit.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Words(NamedTuple):
    codes: np.ndarray       # for every word of every text, its place in vocabulary
    counts: np.ndarray      # words of each text
    vocabulary: pa.Array    # the distinct words


def split_words(texts: pa.Array, separators: str) -> Words:
    """Words of ``texts`` with A-Z in lower case.  A null text has none."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), separators)
    lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    flat = parts.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    # A separator at either end of a text leaves an empty string there.
    empty = pc.index(flat.dictionary, pa.scalar("", flat.dictionary.type)).as_py()
    filled = codes != empty
    owner = np.repeat(np.arange(len(texts)), lengths)
    return Words(codes[filled], np.bincount(owner[filled], minlength=len(texts)), flat.dictionary)
