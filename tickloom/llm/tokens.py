"""Encoding whole texts with a tokenizer file, fast enough for a corpus.

Sub-word tokenizers split a text before they merge.  They never merge across
the border between a visible character and the white space after it, nor
between a letter and a comma or full stop.  So a text's ids are the ids of the
pieces between those borders, and a piece met before costs one lookup.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

from tickloom.llm.text import utf8_blocks

#: Unicode's White_Space property and Latin letters, as insides of character classes.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f"
_PIECES = re.compile(f"[{WHITE_SPACE}]*+[{LATIN}]++(?=[.,;:!?])"
                     f"|[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++|[{WHITE_SPACE}]++")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    The string of a special token inside a text becomes that token, or ordinary
    text with ``special_as_text``.  ``keep_pieces`` bounds the memory of pieces
    (about 200 bytes each); when full, it starts anew.
    """

    def __init__(self, path: str, special_as_text: bool = False, keep_pieces: int = 900_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        self._keep_pieces = keep_pieces
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a NULL or empty text has none."""
        if len(self._known) > self._keep_pieces:
            self._known = {}
        known = self._known
        split = [_PIECES.findall(text) if text else [] for text in texts]
        new = list(set().union(*split).difference(known))
        for piece, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[piece] = array("I", encoded.ids).tobytes()
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]


_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def encoder(path: str, special_as_text: bool = False) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, loaded once."""
    key = path, special_as_text
    if key not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[key] = TextEncoder(*key)
    return _ENCODERS[key]


def encoded_blocks(texts: pa.Array, path: str, special_as_text: bool = False
                   ) -> Iterator[tuple[int, int, list[bytes]]]:
    """Yield (first row, end row, ids of each text) over blocks of texts."""
    for first, end, _, _ in utf8_blocks(texts):
        yield first, end, encoder(path, special_as_text).encode(texts[first:end].to_pylist())
