"""Token ids of whole texts, at bounded memory for texts of any length."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Once the remembered parts have this many bytes together, those not used since are forgotten.
KNOWN_CHARS = 1 << 23
LINE_FEED, SPACE = b"\n "


def _among(values: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it is one of values."""
    return np.isin(np.arange(256), list(values))


VISIBLE = _among(bytes(range(0x21, 0x7F)))
LETTER = _among(ascii_letters.encode())
CLAUSE_END = _among(b".,;:!?")
#: Bytes that begin a visible character; those that also begin some white space (U+0085, U+2003) are left out.
OPENS = VISIBLE | _among(bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]))

#: The letters most words are made of: those of ASCII and Latin-1.
LETTERS = ascii_letters + "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
WORD = re.compile(f" ?[{LETTERS}]+")


class Encoder:
    """Encodes whole texts with the byte-level tokenizer of a JSON file.

    Texts are encoded in parts of about a word. Of many texts, each different part is looked at once,
    and most were seen before. The path may hold environment variables, read where the task runs. All
    work stays in the calling thread: Spark's tasks already use all cores.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.opens = OPENS.copy()
        self.opens[[token.encode()[0] for token in added]] = False  # White space before these is encoded as if the text ended.
        # Words that the tokenizer neither changes nor splits go straight to its model, in the spelling the model knows.
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): spelled(c)[0][0] for c in " " + LETTERS}
        self.whole_words = self.tokenizer.normalizer is None and len(spelled(" " + LETTERS)) == 1 and not any(map(WORD.fullmatch, added))
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.known_chars = 0

    def _part_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Where the parts of texts start: places where a byte-level tokenizer never joins characters.

        These are before a space or line feed that follows or precedes a visible character, between a
        line feed and a visible character, and between a letter and the sign that ends a clause.
        """
        before, after = data[:-1], data[1:]
        gap = (data == SPACE) | (data == LINE_FEED)
        opened = self.opens[after]
        starts = np.zeros(len(data), bool)
        starts[:-1] = gap[:-1] & opened
        starts[text_offsets[1:] - 1] = False  # What follows there is another text.
        starts[1:] |= (gap[1:] & VISIBLE[before]) | ((before == LINE_FEED) & opened) | (LETTER[before] & CLAUSE_END[after])
        starts[text_offsets[text_offsets < len(data)]] = True
        return np.flatnonzero(starts)

    def _encoded(self, parts: list[str]) -> Iterator[list[int]]:
        """The ids of each part."""
        tokenize = self.tokenizer.model.tokenize
        words = [self.whole_words and WORD.fullmatch(part) is not None for part in parts]
        others = iter(self.tokenizer.encode_batch_fast([part for part, word in zip(parts, words) if not word], add_special_tokens=False))
        for part, word in zip(parts, words):
            yield [token.id for token in tokenize(part.translate(self.spelling))] if word else next(others).ids

    def _ids_of_parts(self, parts: list[bytes]) -> list[bytes]:
        """The ids of different parts, as unsigned 32-bit numbers."""
        if self.known_chars > KNOWN_CHARS:
            self.known, self.older, self.known_chars = {}, self.known, 0
        missing = [part for part in parts if part not in self.known]
        self.known_chars += sum(map(len, missing))
        self.known.update((part, self.older[part]) for part in missing if part in self.older)
        new = [part for part in missing if part not in self.older]
        encoded = self._encoded([part.decode() for part in new])
        self.known.update((part, array("I", ids).tobytes()) for part, ids in zip(new, encoded))
        return [self.known[part] for part in parts]

    def ids_of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, without special tokens around them, and where each text's ids end.

        A null text has no ids.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or offsets[-1] == offsets[0]:
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        data, offsets = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
        starts = self._part_starts(data, offsets)
        parts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        ids = pa.array(self._ids_of_parts(parts.dictionary.to_pylist()), pa.large_binary()).take(parts.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, offsets[1:])] // 4
        return np.frombuffer(ids.buffers()[2], np.uint32)[:ends[-1]], ends

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of one text."""
        return self.ids_of_texts(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a file; tasks that follow one another in a Python worker share it and the parts it knows."""
    return Encoder(path)
