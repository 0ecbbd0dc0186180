"""Token ids of whole texts with the tokenizers library.

Byte-level BPE merges bytes only within pre-tokens (a word with its leading
space, a number, a run of marks or of white space), so the ids of a text are
those of its pre-tokens in a row. Words repeat, so each worker keeps the ids of
pre-tokens it has seen and asks the library for new ones only. That holds for
text in Latin script, where the split is plain; other texts, texts with a
special token in them, and tokenizers of another kind are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

_LETTER, _DIGIT, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\\t-\\r \\x85\\xa0"
#: Pre-tokens of Latin text, as byte-level BPE splits it.
PRE_TOKEN = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^{_SPACE}{_LETTER}{_DIGIT}]+"
                       f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Anything beyond Latin script.
FOREIGN = re.compile("[^\\x00-ɏ]")
#: Pre-tokens that a worker gathers before it forgets those not seen lately (at most about 200 MB in all).
REMEMBERED = 500_000


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer's definition; workers get the text, so only the driver needs the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next one past 255."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in plain else next(others)) for byte in range(256)}


class Encoder(dict):
    """Maps a pre-token to its ids; ``encode`` does so for whole texts. Ids are little-endian 32-bit bytes."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        known = json.loads(definition)
        split = known.get("pre_tokenizer") or {}
        self.by_parts = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
                         and not known.get("normalizer") and known["model"]["type"] == "BPE" and not known["model"].get("dropout"))
        self.special = [x["content"] for x in known.get("added_tokens") or []]
        self.letters = _byte_letters()
        self.older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.letters))
            ids = struct.pack(f"<{len(tokens)}I", *[x.id for x in tokens])
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.by_parts and not FOREIGN.search(text) and not any(x in text for x in self.special):
            return b"".join(map(self.__getitem__, PRE_TOKEN.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]
