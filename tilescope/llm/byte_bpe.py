"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists every token's bytes with its rank (one ``base64 rank`` pair
per line). ``sentencepiece_model`` serialises a sentencepiece BPE model straight
from it: every byte is mapped to a printable character, so a token's bytes
become a piece, and a piece scores its negative rank, so merges happen in rank
order. Normalisation is the identity. Nothing is trained.

A text is first cut into pre-tokens by a split pattern; each distinct pre-token
of a batch is encoded once. Decoding maps ids back to bytes.

A null text counts as empty and gives no ids. Texts of any length are encoded
whole. Repeated rows get equal answers. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files' texts are cut before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct pre-tokens that a task remembers before it starts afresh.
MEMORY = 400_000
#: Characters of text that are cut and encoded together.
CHARACTERS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file at ``path``, read where the query is planned."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _byte_characters() -> str:
    """One printable character for each byte value."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


BYTE_CHARACTERS = _byte_characters()


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a byte string."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + pa.array([value], pa.float32()).buffers()[1].to_pybytes()[:4]
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised model. Piece ids are positions in rank order; the unknown
    piece that the format asks for comes last and is never produced."""
    pieces = []
    for position, token in enumerate(sorted(ranks, key=ranks.__getitem__)):
        piece = token.decode("latin-1").translate(BYTE_CHARACTERS)
        pieces.append(_field(1, _field(1, piece.encode()) + _field(2, -float(position))))
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(2, _field(3, 2) + _field(4, len(ranks) + 1) + _field(24, 0))
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + trainer + normalizer


class Codec:
    """Encodes and decodes texts by one serialised model."""

    def __init__(self, model: bytes, ids: tuple[int, ...], pattern: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = ids
        self.split = regex.compile(pattern).findall
        byte_of = str.maketrans({c: b for b, c in enumerate(BYTE_CHARACTERS)})
        self.token_bytes: list[bytes] = [b""] * (max(ids, default=-1) + 1)
        self.decimals = [str(i) for i in range(len(self.token_bytes))]
        self.known: dict[str, bytes] = {}
        #: A pre-token that is itself a token stays whole, whatever its merges would give.
        self.whole: dict[bytes, bytes] = {}
        for position, i in enumerate(ids):
            token = self.processor.id_to_piece(position).translate(byte_of).encode("latin-1")
            self.token_bytes[i] = token
            self.whole[token] = array("i", (i,)).tobytes()

    def _learn(self, words: set[str]) -> None:
        todo, mapped = [], []
        for word in words:
            data = word.encode("utf-8", "replace")
            if data in self.whole:
                self.known[word] = self.whole[data]
            else:
                todo.append(word)
                mapped.append(data.decode("latin-1").translate(BYTE_CHARACTERS))
        ids = self.ids.__getitem__
        for word, found in zip(todo, self.processor.encode(mapped, num_threads=1), strict=True):
            self.known[word] = array("i", map(ids, found)).tobytes()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; pre-tokens not seen before are encoded in one call."""
        if len(self.known) > MEMORY:
            self.known.clear()
        cut = [self.split(text) for text in texts]
        self._learn(set().union(*cut).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in cut]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def decimal(self, ids: list[int]) -> str:
        """The ids in decimal, joined by one space."""
        return " ".join(map(self.decimals.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(model: bytes, ids: tuple[int, ...], pattern: str) -> Codec:
    """One codec for all tasks of a Python worker."""
    return Codec(model, ids, pattern)


def make_codec(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Codec:
    return _codec(sentencepiece_model(ranks), tuple(sorted(ranks.values())), pattern)


def _encoded(codec: Codec, column: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text of a column, encoded some ``CHARACTERS`` at a time."""
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= CHARACTERS:
            yield from codec.encode_all(texts)
            texts, size = [], 0
    if texts:
        yield from codec.encode_all(texts)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` (doc_id, text) encoded, and decoded again where the ids are made:
    (doc_id, n_tokens, ids_sha256 of the ids in decimal joined by spaces,
    decoded_sha256 of the decoded bytes, ids)."""
    shared = docs.sparkSession.sparkContext.broadcast((sentencepiece_model(ranks), tuple(sorted(ranks.values()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(*shared.value, pattern)
        for batch in batches:
            found = list(_encoded(codec, batch.column(1)))
            sizes = [len(ids) for ids in found]
            encoded, decoded = [], []
            for ids in map(np.ndarray.tolist, found):
                encoded.append(hashlib.sha256(codec.decimal(ids).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            every = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                             pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string()), every],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")
