"""Fast exact use of public tokenizer files: pieces between spaces are encoded once and remembered."""

from __future__ import annotations

import base64
import json
import os
import re
import struct

_TWO_BLANKS = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: Pieces longer than this are encoded each time, so that memory stays bounded.
LONGEST = 64
MOST = 400_000

_open: dict = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def opened(path: str, kind: type):
    """``kind(path)``, once in each Python process."""
    if (kind, path) not in _open:
        _open[kind, path] = kind(path)
    return _open[kind, path]


def load(path: str):
    """The tokenizer in the file ``path``, without truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ByteEncoder(dict):
    """Token ids of a byte-level BPE vocabulary, packed as little-endian unsigned 32-bit numbers.

    ``path`` is the vocabulary's rank file, whose reader is several times faster than that of the
    equal tokenizer file. Such tokenizers join a single space to the word after it and never
    merge across that point, so a text is the concatenation of its pieces, each with its space,
    and a piece met before costs one look-up. Spaces beside other blanks follow other rules;
    texts that have them are cut only at lone spaces.
    """

    #: How the vocabulary's texts are split before merging, as its description states.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    CLOSE = "<|endoftext|>"

    def __init__(self, path: str):
        super().__init__()
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={self.CLOSE: len(ranks)})

    def __missing__(self, piece: str) -> bytes:
        ids = self.raw(" " + piece)
        if len(piece) <= LONGEST:
            if len(self) >= MOST:
                self.clear()
            self[piece] = ids
        return ids

    def raw(self, text: str) -> bytes:
        if self.CLOSE in text:
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of the whole ``text``; a written-out end token counts as that token."""
        first, *rest = (_LONE_SPACE.split(text) if _TWO_BLANKS.search(text) else text.split(" "))
        return (self.raw(first) if first else b"") + b"".join([self[piece] for piece in rest])


def byte_letters() -> dict[str, int]:
    """The letter under which byte-level vocabularies list each byte: itself if printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Ids and decoded text of a BPE tokenizer that drops white space, piece by piece.

    Each value is (ids in decimal, decoded tokens), every item followed by a space. A space always
    ends a word for such tokenizers, so a text's result is that of its pieces in a row. Letters
    and the mark after them are separate words too, and case is dropped; using both keeps the
    memory to bare words.

    New words of Latin letters are merged by a faster library from the same vocabulary: a word's
    end, which this kind of tokenizer marks on its last byte, is written as the byte ``END`` that
    no word holds, and joins the last byte before all other merges. The tokenizer itself encodes
    everything else.
    """

    END = "\x01"
    _MARK = "</w>"

    def __init__(self, path: str):
        super().__init__()
        import tiktoken

        self.tokenizer = load(path)
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters, added = byte_letters(), {t["id"] for t in data["added_tokens"]}
        tokens = []
        for token, number in data["model"]["vocab"].items():
            if number not in added:
                raw = bytes(letters[c] for c in token.removesuffix(self._MARK))
                ends = token.endswith(self._MARK)
                first = 0 if ends and len(raw) == 1 else 1
                tokens.append((first, number, raw + self.END.encode() * ends, token))
        tokens.sort()
        self.names = [(b"%d " % number, token.encode() + b" ") for _, number, _, token in tokens]
        self.words = tiktoken.Encoding(os.path.basename(path), pat_str="(?s).+", special_tokens={},
                                       mergeable_ranks={raw: i for i, (_, _, raw, _) in enumerate(tokens)})

    def __missing__(self, piece: str) -> tuple[bytes, bytes]:
        if len(piece) > 1 and piece[-1] in ".,;:!?" and piece[:-1].isalpha():
            (ids, text), (mark_ids, mark) = self[piece[:-1]], self[piece[-1]]
            return ids + mark_ids, text + mark
        latin = piece.isalpha() and max(piece) < "\u0250"
        if latin and piece.isascii() and not piece.islower():
            return self[piece.lower()]
        if latin and piece.lower() == piece:
            names = [self.names[i] for i in self.words.encode_ordinary(piece + self.END)]
            out = b"".join([n[0] for n in names]), b"".join([n[1] for n in names])
        else:
            out = b"", b""
            if ids := self.tokenizer.encode(piece, add_special_tokens=False).ids:
                text = self.tokenizer.decode(ids, skip_special_tokens=False)
                out = " ".join(map(str, ids)).encode() + b" ", text.encode() + b" "
        if len(piece) <= LONGEST:
            if len(self) >= MOST:
                self.clear()
            self[piece] = out
        return out
