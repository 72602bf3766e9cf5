"""Token ids of whole texts, each distinct stretch between spaces tokenized once.

The tokenizers meant here never join text across a space that stands alone between
visible characters. A text's ids are then those of its stretches, one after the
other, and a stretch met before is looked up. Ids come as the bytes of little-endian
unsigned 32-bit numbers, which join without being unpacked.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable

import sentencepiece
import tokenizers

REMEMBERED = 1_000_000  # stretches a worker keeps; only speed depends on it
LONGEST_REMEMBERED = 100  # characters
LONE_SPACE = re.compile(r" (?<=\S )(?=\S)")
SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to str.split, but not to tokenizers
WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]+)")
PROBE = "A lone space: it's 12  34, <b>\n no\t more é ü. \n\n End "


def _byte_chars() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in visible else next(hidden)) for byte in range(256)]


BYTE_CHARS = _byte_chars()


def byte_level(text: str) -> str:
    """A text as a byte-level vocabulary writes it."""
    return "".join([BYTE_CHARS[byte] for byte in text.encode()])


def pack(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def _is_word(stretch: str) -> bool:
    """Whether a stretch holds only letters of the Latin-1 range, which no normalization changes."""
    try:
        return stretch.isalpha() and bool(stretch.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class _Stretches(dict):
    """The ids of each stretch as they are behind a lone space."""

    def __init__(self, encode: Callable, encode_word: Callable | None, drops_spaces: bool):
        self.encode, self.encode_word, self.drops_spaces = encode, encode_word, drops_spaces
        self.lead = len(encode("a"))

    def __missing__(self, stretch: str) -> bytes:
        marked = WORD_AND_MARKS.fullmatch(stretch) if self.drops_spaces else None
        if marked:
            ids = self[marked[1]] + self[marked[2]]
        elif self.encode_word and _is_word(stretch):
            ids = pack(self.encode_word(stretch))
        else:
            ids = pack(self.encode("a " + stretch)[self.lead :])
        if len(stretch) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = ids
        return ids


class TextEncoder:
    """Gives each text the ids that ``encode``, a function of one string, gives it.

    ``encode_word`` may be a faster way for words of Latin-1 letters behind a space.
    ``drops_spaces``: no token holds white space, so texts may be cut at any, and
    punctuation behind a word is as it is behind a space.
    """

    def __init__(
        self,
        encode: Callable[[str], list[int]],
        encode_word: Callable[[str], list[int]] | None = None,
        drops_spaces: bool = False,
    ):
        self.encode, self.drops_spaces = encode, drops_spaces
        self.stretches = _Stretches(encode, encode_word, drops_spaces)
        if self(PROBE) != pack(encode(PROBE)):
            raise ValueError("this tokenizer does not treat the words of a text one by one")

    def __call__(self, text: str) -> bytes:
        if self.drops_spaces and not SEPARATORS.search(text):
            return b"".join(map(self.stretches.__getitem__, text.split()))
        first, *others = LONE_SPACE.split(text)
        return pack(self.encode(first)) + b"".join(map(self.stretches.__getitem__, others))


def json_encoder(
    content: str, word_form: Callable[[str], str], special_as_text: bool = False, drops_spaces: bool = False
) -> TextEncoder:
    """An encoder from a tokenizer's JSON, without added special tokens.

    ``word_form`` writes a word of Latin-1 letters as the vocabulary holds it behind a space.
    ``special_as_text``: special tokens' strings in a text are ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
    tokenizer = tokenizers.Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = special_as_text
    model = tokenizer.model
    return TextEncoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        lambda word: [token.id for token in model.tokenize(word_form(word))],
        drops_spaces,
    )


def piece_encoder(model: bytes) -> TextEncoder:
    """An encoder from a SentencePiece model, without added tokens.

    It may cut texts that hold the library's own mark for a space in other places.
    """
    return TextEncoder(sentencepiece.SentencePieceProcessor(model_proto=model).encode)
