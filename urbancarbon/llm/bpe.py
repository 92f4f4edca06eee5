"""Byte-level BPE with the sentencepiece library, from a vocabulary of byte strings and ranks.

The vocabulary is written out as a sentencepiece model: every byte becomes a printable character, and a piece scores
the higher the lower its rank, so the library merges in the order of the ranks.  Texts are split into pre-tokens
first, and no merge crosses them.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

#: How the vocabulary's texts were split before merges were learned.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
CACHED_TOKENS = 200_000

#: One character per byte: U+0100 onwards, so none is white space or has a special role in the library.
BYTE_CHARACTERS = {byte: chr(0x100 + byte) for byte in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file of base64 text and number per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the id after the last is the unknown piece."""
    pieces = sorted(ranks, key=ranks.get)
    if [ranks[p] for p in pieces] != list(range(len(pieces))) or not all(bytes([b]) in ranks for b in range(256)):
        raise ValueError("ranks must run from 0 without gaps and cover every single byte")
    normal, unknown, bpe = 1, 2, 2
    out = b"".join(
        _field(1, _field(1, "".join(map(BYTE_CHARACTERS.get, piece)).encode()) + _field(2, -float(rank)) + _field(3, normal))
        for rank, piece in enumerate(pieces)
    )
    out += _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    as_it_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return out + _field(2, trainer) + _field(3, as_it_is)


class ByteBpe:
    """Encodes and decodes whole texts; ids are returned as little-endian unsigned 32-bit numbers in a row."""

    def __init__(self, model: bytes, pattern: str = PRE_TOKENS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        back = {character: byte for byte, character in BYTE_CHARACTERS.items()}
        n = self.model.get_piece_size() - 1
        self.pieces = [bytes(map(back.get, self.model.id_to_piece(i))) for i in range(n)]
        self.whole = {piece: i for i, piece in enumerate(self.pieces)}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        tokens = self.split(text)
        if new := [t for t in dict.fromkeys(tokens) if t not in self.known]:
            if len(self.known) + len(new) > CACHED_TOKENS:
                self.known, new = {}, list(dict.fromkeys(tokens))
            raw = [t.encode() for t in new]
            ids = self.model.encode([r.decode("latin-1").translate(BYTE_CHARACTERS) for r in raw], num_threads=1)
            for token, r, found in zip(new, raw, ids, strict=True):
                # A pre-token that is itself in the vocabulary is one id, whatever the merges would give.
                self.known[token] = struct.pack(f"<{len(found)}I", *found) if r not in self.whole else struct.pack("<I", self.whole[r])
        return b"".join(map(self.known.__getitem__, tokens))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _model(vocabulary: str | None) -> bytes:
    return serialise_model(read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


def token_digests(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document, its number of tokens and the SHA-256 of its ids and of the bytes decoded from them.

    ``vocabulary`` is the path of a rank file, by default the 50k one in the folder that TOKENIZER_DIR names.  It is read
    once and sent to the tasks as a model of about a megabyte.  A null text counts as empty and has no tokens.
    """
    model = _model(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(model)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for text in batch.column("text"):
                found = bpe.encode(text.as_py() or "")
                counts.append(len(found) // 4)
                ids.append(hashlib.sha256(found).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(found)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Replace ``text`` by ``ids``; ``decodes`` says whether the ids give back the exact text.

    Columns that already have one of these names are replaced.
    """
    model = _model(vocabulary)
    names = [c for c in documents.columns if c not in ("text", "ids", "decodes")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                texts = [t.as_py() or "" for t in some.column(some.num_columns - 1)]
                found = [bpe.encode(t) for t in texts]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
                same = pa.array([bpe.decode(f) == t.encode() for f, t in zip(found, texts, strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], ids, same], [*names, "ids", "decodes"])

    schema = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in names) + "ids array<int>, decodes boolean"
    return documents.select(*[f"`{c}`" for c in names], "text").mapInArrow(run, schema)
