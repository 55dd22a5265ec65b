"""Fast encoding of whole texts with a word-level BPE vocabulary."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_OF_TEXT = 1
# ASCII punctuation but the apostrophe, which the tokenizer may join with letters.
LETTER_THEN_PUNCTUATION = r"([a-z])([!-&(-/:-@\[-`{-~])"
# Distinct words whose ids a worker remembers before it begins to forget those
# that it hasn't seen since.
REMEMBERED_WORDS = 100_000

# Byte-level vocabularies write each byte as a character: printable ones of
# Latin-1 as themselves, the others as those from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = dict(zip(sorted(set(range(256)) - PRINTABLE), range(0x100, 0x200)))


def as_bytes(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)


class TextEncoder:
    """Ids of texts under a byte-level tokenizer file that puts text in lower case, drops
    white space and never joins a letter with punctuation after it.

    Under these rules a text's ids are those of its words in a row, and it may
    be cut between a letter and punctuation as well.  So each distinct piece is
    encoded once, and texts are put together from arrays.  Strings that stand for
    special tokens get their ids, unless ``plain`` says that they are text.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, words: Sequence[str]) -> list[bytes]:
        """Each word's ids, as unsigned 32-bit integers side by side."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        ids = list(map(self.known.get, words))
        other = []
        for i in [i for i, found in enumerate(ids) if found is None]:
            word = words[i]
            found = self.older.get(word)
            # Letters in lower case pass the tokenizer's other steps unchanged.
            if found is None and word.isalpha() and (word.isascii() or is_normalized("NFC", word)) and word == word.lower():
                found = array("I", [t.id for t in self.model.tokenize(as_bytes(word))]).tobytes()
            if found is None:
                other.append(i)
            else:
                self.known[word] = ids[i] = found
        for i, e in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)):
            self.known[words[i]] = ids[i] = array("I", e.ids).tobytes()
        return ids

    def _whole(self, texts: pa.Array) -> dict[int, list[int]]:
        """Ids of the texts that hold special tokens, by place."""
        found = np.zeros(len(texts), bool)
        for token in self.special:
            found |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        return {int(i): self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(found)}

    def encode(self, texts: pa.Array, end_id: int = END_OF_TEXT) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, each text's followed by ``end_id``, and how
        many each text has.  A null text has the end id only."""
        whole = self._whole(texts)
        if whole:
            texts = pc.if_else(pa.array([i in whole for i in range(len(texts))]), "", texts)
        lower = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), LETTER_THEN_PUNCTUATION, r"\1 \2")
        marked = pc.binary_join_element_wise(lower, "\x00", " ")
        words = pc.ascii_split_whitespace(marked)
        coded = words.flatten().dictionary_encode()
        vocabulary = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # The mark at each text's end stands for the end id; NUL within a text
        # is an ordinary character, so only the last word of a text is a mark.
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
        codes = coded.indices.to_numpy(zero_copy_only=False).copy()
        codes[ends - 1] = len(vocabulary)
        ids = pa.array([*self._ids(vocabulary), array("I", [end_id]).tobytes()], pa.large_binary()).take(pa.array(codes))
        _, offsets, data = ids.buffers()
        # Where each text's ids end among those of all texts.
        until = np.frombuffer(offsets, np.int64)[np.append(0, ends)] // 4
        found, sizes = np.frombuffer(data, np.uint32, int(until[-1])), np.diff(until)
        if whole:
            # Their places hold the end id only, and their other ids go before it.
            begins = np.cumsum(sizes) - sizes
            found = np.insert(found, np.repeat(begins[list(whole)], list(map(len, whole.values()))),
                              [i for ids in whole.values() for i in ids])
            sizes[list(whole)] += list(map(len, whole.values()))
        return found, sizes


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, plain: bool = False) -> TextEncoder:
    """The worker's encoder for a file, kept between tasks."""
    return TextEncoder(tokenizer_file, plain)
