"""Token ids of many texts, encoding each distinct piece of text only once per worker and query.

A tokenizer that splits text into words before merging never merges across the
start of a white-space run, so a text can be cut there and its ids are those of
its pieces in order. Words repeat, so most pieces are looked up, not encoded.
"""

from __future__ import annotations

import re
import struct
import unicodedata

import numpy as np
from pyspark import TaskContext

# A piece ends where a visible character is followed by a blank, tab or line
# break. Rarer white space stays inside a piece: libraries differ on what counts.
PIECE = re.compile(r"\s*\S+(?:[^\S \t\n\r]\s*\S*)*|\s+")
ID_TYPE = np.dtype("<u4")
LATIN_END = 0x250  # letters before it are letters to every version of Unicode
MEMO_PIECES = 2_500_000
TEXTS_AT_ONCE = 500

_encoders: dict[tuple[str, int, str | None], PieceEncoder] = {}


class _Spaced(Exception):
    """White space that spans several blanks: the text must be cut with more care."""


class _Memo(dict):
    """Remembers what ``learn`` says of each key."""

    def __init__(self, learn):
        super().__init__()
        self.learn = learn

    def __missing__(self, key):
        value = self[key] = self.learn(key)
        return value


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    Beyond ``most`` remembered pieces it starts afresh with the next text; ids do not depend on it.
    """

    def __init__(self, tokenizer_file: str, most: int = MEMO_PIECES):
        from tokenizers import Tokenizer

        self.most = most
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.memo, self.words = _Memo(self._piece), _Memo(self._word)
        letters = [chr(c) for c in range(LATIN_END) if unicodedata.category(chr(c))[0] == "L"]
        forms = {c: self._parts(c) for c in letters}
        # Letters that the tokenizer's own preparation turns into one part each.
        self.letters = str.maketrans({c: f[0] for c, f in forms.items() if len(f) == 1})
        self.lead = self._parts(" a")[0].removesuffix(self._parts("a")[0])
        self.plain = re.compile(f"([ \n]?)([{''.join(map(chr, self.letters))}]+)([.,]?)")
        self.marks = {m: self._whole(m) for m in ("", "\n", ".", ",")} | {" ": b""}

    def _parts(self, text: str) -> list[str]:
        """What the tokenizer's model is given for ``text``."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a missing text has none."""
        return [self._text(text) if text else b"" for text in texts]

    def _text(self, text: str) -> bytes:
        if len(self.memo) > self.most:
            self.memo.clear()
            self.words.clear()
        # A string follows a blank that it leaves out, unless it starts with a line break; a tuple holds a piece as it is.
        first, *rest = text.replace("\n", " \n").replace("\n \n", "\n\n").split(" ")
        ids_of = self.memo.__getitem__
        try:
            return b"".join([ids_of((first,)) if first else b"", *map(ids_of, rest)])
        except _Spaced:
            return b"".join([ids_of((piece,)) for piece in PIECE.findall(text)])

    def _piece(self, key: str | tuple[str]) -> bytes:
        if isinstance(key, tuple):
            piece = key[0]
        elif not key or key[-1].isspace():
            raise _Spaced
        else:
            piece = key if key[0] == "\n" else " " + key
        found = self.plain.fullmatch(piece)
        if not found:
            return self._whole(piece)
        blank, word, stop = found.groups()
        word = word.translate(self.letters)
        return self.marks[blank] + self.words[self.lead + word if blank == " " else word] + self.marks[stop]

    def _word(self, word: str) -> bytes:
        """A run of letters is one word to the model, which can be asked directly."""
        ids = [token.id for token in self.tokenizer.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, piece: str) -> bytes:
        """Ids of a piece by way of the whole tokenizer."""
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, ID_TYPE).tobytes()


def encoder(tokenizer_file: str, most: int = MEMO_PIECES) -> PieceEncoder:
    """The worker's encoder for this file. Tasks of one query share its memo; the next query starts afresh."""
    task = TaskContext.get()
    key = tokenizer_file, most, task and task.getLocalProperty("spark.sql.execution.id")
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_file, most)
    return _encoders[key]
