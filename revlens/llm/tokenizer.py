"""Byte-level BPE encoding and decoding with sentencepiece.

A byte-level BPE vocabulary is a file of ranks: `base64(token bytes) rank` per
line. It is turned into a sentencepiece BPE model without any training: each
token becomes a piece in which every byte is one character, scored by its
negative rank, with normalisation switched off. Merging the best-scored pair
first is then merging the lowest rank first.

A text is cut into pre-tokens by the vocabulary's split pattern, each pre-token
is encoded on its own, and ids are decoded through the inverse byte mapping.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the vocabulary's pre-tokens are split off.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for texts in Latin-1, where the standard library's matcher is faster. Its \s also has \x1c-\x1f.
LATIN_LETTER, LATIN_NUMBER = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"
LATIN_PATTERN = (
    SPLIT_PATTERN.replace(r"\s\p{L}\p{N}", rf"\s{LATIN_LETTER}{LATIN_NUMBER}")
    .replace(r"\p{L}", f"[{LATIN_LETTER}]").replace(r"\p{N}", f"[{LATIN_NUMBER}]")
)
_split, _split_latin = regex.compile(SPLIT_PATTERN).findall, re.compile(LATIN_PATTERN).findall
_not_latin = re.compile("[^\x00-\x1b\x20-\xff]").search

BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
KNOWN_PRETOKENS = 300_000
CHARS_AT_ONCE = 1_000_000
# Numbers of the model file's fields and values, as its public schema names them.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE, SCORE, TYPE = 1, 2, 3
NORMAL, UNKNOWN = 1, 2
MODEL_TYPE, BPE = 3, 2
NAME, ADD_PREFIX, REMOVE_SPACES, ESCAPE_SPACES = 1, 3, 4, 5


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file as token bytes to rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def pretokens(text: str) -> list[str]:
    """The text cut by the split pattern."""
    return _split(text) if _not_latin(text) else _split_latin(text)


def _slices(texts: list[str | None], chars: int) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive slices with about that many characters each."""
    start, size = 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= chars or end == len(texts):
            yield start, end
            start, size = end, 0


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes([*out, number])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def as_characters(token: bytes) -> str:
    """One character per byte."""
    return token.decode("latin-1").translate(BYTE_TO_CHAR)


def model_file(ranks: dict[bytes, int]) -> bytes:
    """The serialised sentencepiece model: piece i is the i-th token by rank, then one for unknown characters."""

    def piece(text: str, score: float, kind: int) -> bytes:
        score_field = _varint(SCORE << 3 | 5) + struct.pack("<f", score)
        return _block(PIECES, _block(PIECE, text.encode()) + score_field + _number(TYPE, kind))

    pieces = [piece(as_characters(t), -float(ranks[t]), NORMAL) for t in sorted(ranks, key=ranks.get)]
    switched_off = b"".join(_number(field, 0) for field in (ADD_PREFIX, REMOVE_SPACES, ESCAPE_SPACES))
    return b"".join([
        *pieces,
        piece("<unk>", 0.0, UNKNOWN),
        _block(TRAINER, _number(MODEL_TYPE, BPE)),
        _block(NORMALIZER, _block(NAME, b"identity") + switched_off),
    ])


class Tokenizer:
    """Encodes texts to ids (the vocabulary's ranks) and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.ids = sorted(ranks.values())
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_file(ranks))
        self.known: dict[str, tuple[int, ...]] = {}

    def _learn(self, pretokens: set[str]) -> None:
        """Remember the ids of pretokens; one that is a token itself is never cut."""
        rest = []
        for pretoken in pretokens:
            rank = self.ranks.get(pretoken.encode())
            if rank is None:
                rest.append(pretoken)
            else:
                self.known[pretoken] = (rank,)
        for pretoken, found in zip(rest, self.model.encode([as_characters(p.encode()) for p in rest], num_threads=1)):
            if len(self.ids) in found:
                raise ValueError("the vocabulary lacks a single byte")
            self.known[pretoken] = tuple([self.ids[i] for i in found])

    def encode(self, texts: list[str | None]) -> Iterator[list[int]]:
        """The ids of each text, without special tokens; none for null."""
        for start, end in _slices(texts, CHARS_AT_ONCE):
            cut = [pretokens(text) for text in texts[start:end] if text]
            new = set().union(*cut).difference(self.known)
            if len(self.known) + len(new) > KNOWN_PRETOKENS:
                self.known = {}
                new = set().union(*cut)
            self._learn(new)
            parts = iter(cut)
            for text in texts[start:end]:
                yield list(chain.from_iterable(map(self.known.__getitem__, next(parts)))) if text else []

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _tokenizer(lines: bytes) -> Tokenizer:
    """One tokenizer per Python worker, built from the vocabulary file's content."""
    pairs = (line.split() for line in lines.splitlines() if line)
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in pairs})


def tokens_of(text: Column, vocabulary: str, with_ids: bool = True) -> Column:
    """struct(n_tokens, ids_sha256, decoded_sha256[, ids]) of a text column.

    vocabulary is the path of a rank file; the driver reads it and sends its
    content along. ids_sha256 is over the decimal ids joined by commas,
    decoded_sha256 over the bytes that the ids decode to.
    """
    with open(vocabulary, "rb") as file:
        lines = file.read()
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    @F.pandas_udf(fields)
    def tokenize(texts: pd.Series) -> pd.DataFrame:
        tokenizer = _tokenizer(lines)
        rows = []
        for ids in tokenizer.encode(texts.tolist()):
            joined = ",".join(map(str, ids)).encode()
            row = (len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(tokenizer.decode(ids)).hexdigest())
            rows.append((*row, ids) if with_ids else row)
        return pd.DataFrame(rows, columns=[part.split()[0] for part in fields.split(", ")])

    return tokenize(text)


def tokenize_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """Per document: id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, the ids themselves.

    A null or empty text has no tokens. Repeated rows and rows without an id
    are encoded like any other; other columns are ignored.
    """
    found = docs.select(F.col(id_col), tokens_of(F.col(text_col), vocabulary, with_ids).alias("found"))
    return found.select(id_col, "found.*")
