"""Encode texts with a byte-level BPE vocabulary, reusing the ids of chunks seen before.

A rolling hash cuts texts where their content says so, hence a passage that returns in
another document gives the same chunks there. Each distinct chunk is encoded once per
worker. A cut may fall inside a word, so the words around a join are encoded again: the
seam grows on both sides until it ends where plain encoding always starts a new piece (a
printable ASCII character before a blank). From there on the ids agree exactly.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import RollingHash, documents, map_texts

TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level BPE splits texts before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# One position in so many is a cut; the hash sees CUT_BYTES bytes behind it.
CHUNK_BYTES = 512
CUT_BYTES = 16
# Text whose ids a worker remembers, in bytes.
REMEMBERED_BYTES = 8 << 20

BYTE_HASHES = np.random.default_rng(6).integers(1, 1 << 63, 256, dtype=np.uint64)
_AGREES = re.compile(rb"(?<=[!-~]) ")


def _byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in a vocabulary file: itself, or the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ChunkEncoder:
    """Encodes texts and decodes ids with the vocabulary of a tokenizer file (JSON)."""

    def __init__(self, tokenizer_json: str):
        spec, letters = json.loads(tokenizer_json), _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.bpe = tiktoken.Encoding("chunks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)
        self.split_special = re.compile(b"(" + b"|".join(re.escape(t.encode()) for t in self.special) + b")") if self.special else None
        self.known: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self.size = 0

    def _ids(self, text: bytes) -> bytes:
        return np.array(self.bpe.encode_ordinary(text.decode("utf-8", "replace")), "<u4").tobytes() if text else b""

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """Text before the first and after the last sure boundary, with the ids between; None without two of them."""
        if chunk not in self.known:
            if self.size > REMEMBERED_BYTES:
                self.known.clear()
                self.size = 0
            self.size += len(chunk)
            first = _AGREES.search(chunk)
            last = chunk.rfind(b" ")
            while first and last > first.start() and not 33 <= chunk[last - 1] <= 126:
                last = chunk.rfind(b" ", 0, last)
            self.known[chunk] = (chunk[:first.start()], self._ids(chunk[first.start():last]), chunk[last:]) \
                if first and last > first.start() else None
        return self.known[chunk]

    def _plain(self, text: bytes, cuts: list[int]) -> list[bytes]:
        out, seam, start = [], b"", 0
        for end in [*cuts, len(text)]:
            chunk, start = text[start:end], end
            parts = self._chunk(chunk)
            if parts is None:
                seam += chunk
            else:
                out += [self._ids(seam + parts[0]), parts[1]]
                seam = parts[2]
        return [*out, self._ids(seam)]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for text in texts:
            text = text or b""
            parts = self.split_special.split(text) if self.split_special and any(s.encode() in text for s in self.special) else [text]
            ids = []
            for part in parts:
                if len(parts) > 1 and part.decode("utf-8", "replace") in self.special:
                    ids.append(np.array([self.special[part.decode()]], "<u4").tobytes())
                else:
                    ids += self._plain(part, content_cuts(part))
            out.append(b"".join(ids))
        return out

    def decode(self, ids: list[bytes | None]) -> list[str]:
        return [self.bpe.decode_bytes(np.frombuffer(i or b"", "<u4").tolist()).decode("utf-8", "replace") for i in ids]


def content_cuts(text: bytes) -> list[int]:
    """Where to cut ``text``: behind byte strings whose hash is 0 in its low bits, between characters."""
    if len(text) < 2 * CHUNK_BYTES:
        return []
    data = np.frombuffer(text, np.uint8)
    cuts = np.flatnonzero(RollingHash(BYTE_HASHES[data]).windows(CUT_BYTES) % np.uint64(CHUNK_BYTES) == 0) + CUT_BYTES
    cuts = cuts[cuts < len(data)]
    return cuts[(data[cuts] & 0xC0) != 0x80].tolist()


@lru_cache(2)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``TOKENIZER_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: token ids as packed little-endian unsigned 32-bit integers.

    Equal to plain encoding of the whole text; special tokens written in a text become
    their own ids. Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(given, lambda texts: {"ids": _encoder(shared.value).encode(texts)}, "ids binary")


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """The columns of ``encode_texts`` with ``decoded``, the text that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    return map_texts(encoded, lambda ids: {"decoded": _encoder(shared.value).decode(ids)}, "decoded string",
                     keep=("doc_id", "ids"), text="ids")


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """What ``decode_ids(encode_texts(docs))`` returns, in one pass, so that each task needs one worker and one vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def both(texts: list[bytes | None]) -> dict:
        encoder = _encoder(shared.value)
        ids = encoder.encode(texts)
        return {"ids": ids, "decoded": encoder.decode(ids)}

    return map_texts(docs, both, "ids binary, decoded string")


def run_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    return encode_and_decode(documents(spark, source_dir), read_tokenizer()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
