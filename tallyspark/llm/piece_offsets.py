"""SentencePiece encoding that keeps, for each piece, the bytes of the original text it stands for.

A SentencePiece model first rewrites a text: the longest prefix found in its
compiled character map is replaced, again and again, and spaces become a visible
mark. The same rewriting is done here with a record of where each byte came from,
which carries the borders of every piece back to the text as it was.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tallyspark.llm.subword import Remembered, piece_library, tokenizer_file

MODEL = "piece_bpe_32k.model"
MARK = "▁".encode()
BATCH_BYTES = 2_000_000
BYTE_PIECE = re.compile(r"<0x[0-9A-F]{2}>\Z")
ENCODED = "doc long, ids array<int>, begins array<int>, ends array<int>, decoded string"


class CharacterMap:
    """A compiled map: a double-array trie of byte strings, whose values are offsets into a block of replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4 if compiled else 0).tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """(length, replacement) of the longest prefix of ``data[at:]`` in the map."""
        if not self.units:
            return None
        found, unit, node = None, self.units[0], 0
        for i in range(at, len(data)):
            node ^= (unit >> 10) << ((unit & 512) >> 6) ^ data[i]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            if unit >> 8 & 1:
                value = self.units[node ^ (unit >> 10) << ((unit & 512) >> 6)] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)]
        return found


class OffsetEncoder:
    """Ids of the library for whole texts, with the original byte span of each piece."""

    WORDS = re.compile(" +[^ ]*")

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.library = piece_library(model)
        own = any(p.type == sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED for p in proto.pieces)
        self.plain = not self.map.units and not self.rules.remove_extra_whitespaces and self.rules.escape_whitespaces
        inner = any("▁" in p.piece.lstrip("▁") for p in proto.pieces)
        bpe = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.by_word = self.plain and self.rules.add_dummy_prefix and bpe and not inner and not own
        space = np.array([[self.library.piece_to_id("▁"), len(MARK)]], dtype=np.int32).tobytes()
        self.words = Remembered(lambda word: space if word == " " else self._pieces(word[1:]).tobytes())

    def _pieces(self, text: str) -> np.ndarray:
        """(id, bytes in the rewritten text) of each piece."""
        names = self.library.encode(text, out_type=str)
        lengths = [1 if BYTE_PIECE.match(p) else len(p.encode()) for p in names]
        return np.array([self.library.encode(text), lengths], dtype=np.int32).T

    def rewritten(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and for each of its bytes, and its end, the byte of the original it came from."""
        data = text.encode()
        if self.plain:
            raw = np.frombuffer(data, dtype=np.uint8)
            source = np.repeat(np.arange(len(raw)), np.where(raw == 32, len(MARK), 1))
            out, sources = data.replace(b" ", MARK), source
        else:
            parts, places, at = [], [], 0
            squeeze = self.rules.remove_extra_whitespaces
            after_space = squeeze
            while at < len(data):
                length, new = self.map.longest(data, at) or (0, b"")
                if not length:
                    length = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
                    new = data[at : at + length]
                while after_space and new.startswith(b" "):
                    new = new[1:]
                if new:
                    shown = new.replace(b" ", MARK) if self.rules.escape_whitespaces else new
                    parts.append(shown)
                    places += [at] * len(shown)
                    after_space = squeeze and new.endswith(b" ")
                at += length
            out, sources = b"".join(parts), np.array(places, dtype=np.int64)
            space = MARK if self.rules.escape_whitespaces else b" "
            while squeeze and out.endswith(space):
                out, sources = out[: -len(space)], sources[: -len(space)]
        if out and self.rules.add_dummy_prefix:
            out = (MARK if self.rules.escape_whitespaces else b" ") + out
            sources = np.concatenate([np.full(len(out) - len(sources), sources[0]), sources])
        return out, np.append(sources, len(data))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, first byte, byte after the last) of each piece of a text."""
        if self.by_word and text:
            pieces = np.frombuffer(b"".join(map(self.words.__getitem__, self.WORDS.findall(" " + text))), dtype=np.int32).reshape(-1, 2)
        else:
            pieces = self._pieces(text).reshape(-1, 2)
        source = self.rewritten(text)[1]
        borders = np.concatenate([[0], np.cumsum(pieces[:, 1])])
        begins, ends = source[borders[:-1]], source[borders[1:]]
        return pieces[:, 0], begins, ends


@lru_cache(maxsize=4)
def offset_encoder(model: bytes) -> OffsetEncoder:
    return OffsetEncoder(model)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts).astype(np.int32)))


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: bytes | None = None) -> DataFrame:
    """Per document: the id, the ``ids`` of its pieces, the ``begins`` and ``ends`` of their bytes in the text, and the text ``decoded`` from the ids.

    ``model`` is a SentencePiece model's file. No begin or end ids are added. A null
    text counts as empty and has no pieces; every input row gives one row.
    """
    model = model or tokenizer_file(MODEL)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = offset_encoder(model)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            at = 0
            while at < len(batch):
                found, size, begin = [], 0, at
                while at < len(batch) and size < BATCH_BYTES:
                    text = texts[at].as_py() or ""
                    found.append(encoder.encode(text))
                    size += len(text)
                    at += 1
                decoded = [encoder.library.decode(x[0].tolist()) for x in found]
                columns = [ids.slice(begin, at - begin), *(_lists([x[i] for x in found]) for i in range(3)), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "ids", "begins", "ends", "decoded"])

    texts = docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].alias("text"))
    return texts.mapInArrow(encoded, ENCODED).withColumnRenamed("doc", id_col)
