"""Byte-level BPE vocabularies: reading one, and encoding and decoding with it inside a task."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from ludomart.llm.batches import sizes_to_offsets, to_list_array

DEFAULT_FILE = "byte_bpe_50k.json"
WORD_CACHE_SIZE = 400_000

# The characters that Unicode calls white space.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token spans the point before the last white space character ahead of a word. Cutting there first does the
# work of the look-ahead in the byte-level split pattern, on which long runs of white space overflow the stack.
_WORD = re.compile(
    f"[{_SPACES}]?[^{_SPACES}]+[{_SPACES}]*(?![^{_SPACES}])|[{_SPACES}]+(?![^{_SPACES}])"
)
_PATTERN_WITHIN_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
# A space and the first byte of a character that can be neither white space nor the start of a special token.
_WORD_OPENING = re.compile(rb" [0-9A-Za-z\xc3-\xe0\xe4-\xf4]")


@cache
def read_vocabulary(path: str | None = None) -> SimpleNamespace:
    """The tables of a ``tokenizers`` JSON file, by default :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``.

    Only the submitting process reads the file; tasks get the tables, a few megabytes, by broadcast.
    Raises ``ValueError`` for a tokenizer whose ids :class:`Codec` could not reproduce exactly.
    """
    source = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    spec = json.loads(source)
    if not _is_plain_byte_level(spec) or not _merges_follow_ids(
        spec, Tokenizer.from_str(source)
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer without a normalizer, whose ids follow its merges"
        )
    specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_bytes = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))
    ranks = {
        token.translate(to_bytes).encode("latin-1"): number
        for token, number in spec["model"]["vocab"].items()
        if token not in specials
    }
    spelled = {number: piece for piece, number in ranks.items()} | {
        n: text.encode() for text, n in specials.items()
    }
    pieces = [spelled.get(number, b"") for number in range(max(spelled) + 1)]
    return SimpleNamespace(
        merger=tiktoken.Encoding(
            "words",
            pat_str=_PATTERN_WITHIN_WORDS,
            mergeable_ranks=ranks,
            special_tokens={},
        ),
        specials=specials,
        pieces=pieces,
        piece_column=pa.array(pieces, pa.binary()),
        opens_word=np.array(
            [_WORD_OPENING.match(piece) is not None for piece in pieces]
        ),
        opens_character=np.array(
            [not b"\x80" <= piece[:1] < b"\xc0" for piece in pieces]
        ),
    )


def _is_plain_byte_level(spec: dict) -> bool:
    splitter = spec["pre_tokenizer"] or {}
    model = spec["model"]
    return (
        spec["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        and all(
            re.fullmatch(r"[<\[]\S+", token["content"])
            for token in spec["added_tokens"]
        )
    )


def _merges_follow_ids(spec: dict, tokenizer: Tokenizer) -> bool:
    """Whether merging by id equals merging by the list: ids rise along it, and each token encodes as itself."""
    ids = spec["model"]["vocab"]
    made = [
        ids["".join(pair.split(" ") if isinstance(pair, str) else pair)]
        for pair in spec["model"]["merges"]
    ]
    ordinary = ids.keys() - {token["content"] for token in spec["added_tokens"]}
    tokenize = tokenizer.model.tokenize
    return made == sorted(set(made)) and all(
        len(tokenize(token)) == 1 for token in ordinary
    )


class _WordEncodingCache(dict):
    """The packed ids of words, computed on first use and forgotten when there are too many."""

    def __init__(self, merger: tiktoken.Encoding, id_type: str) -> None:
        super().__init__()
        self._encode = merger.encode_ordinary
        self._id_type = id_type

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        packed = array(self._id_type, self._encode(word)).tobytes()
        if len(word) <= 32:
            self[word] = packed
        return packed


class Codec:
    """Encodes and decodes as the ``tokenizers`` library does; special tokens in a text get their own ids."""

    def __init__(self, vocabulary: SimpleNamespace) -> None:
        self.vocabulary = vocabulary
        self.id_type = "H" if len(vocabulary.pieces) <= 1 << 16 else "I"
        self._words = _WordEncodingCache(vocabulary.merger, self.id_type)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        packed = []
        for number, part in enumerate(self._special.split(text)):
            if number % 2:
                packed.append(array(self.id_type, [self.vocabulary.specials[part]]))
            else:
                packed += map(self._words.__getitem__, _WORD.findall(part))
        return np.frombuffer(b"".join(packed), self.id_type)

    def spell(self, ids: np.ndarray) -> bytes:
        """The bytes that known ids stand for."""
        return b"".join(map(self.vocabulary.pieces.__getitem__, ids.tolist()))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """The text of each list. Unknown and null ids are skipped, and broken UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten()
        pieces = self.vocabulary.piece_column
        known = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(pieces))), ids, None
        )
        bounds = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        spelled = pc.binary_join(
            to_list_array(bounds, pieces.take(known).fill_null(b"")), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in spelled.to_pylist()], pa.string()
        )
