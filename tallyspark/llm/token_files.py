"""Token ids in seekable Zstandard files, from which single documents can be read.

A file holds one independent frame per document, in ascending order of ids, then
a skippable frame with the documents' ids and the width of a token, then the seek
table of the Zstandard seekable format: the sizes and a checksum of each frame.
Any Zstandard tool can read the file whole, and a reader that wants a few
documents decompresses only their frames.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.subword import byte_encoder, tokenizer_file
from tallyspark.session import run_dir, stored

MODEL = "byte_bpe_50k.json"
END_ID = 0
# Numbers of the Zstandard formats: two kinds of skippable frames and the end of a seek table.
IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def store_address(path: str) -> str:
    """A folder or file as Arrow names it: Spark's ``s3a`` and ``s3n`` addresses are ``s3`` there."""
    scheme, colon, rest = path.partition("://")
    return f"s3://{rest}" if colon and scheme.lower() in ("s3a", "s3n") else path


def _opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(store_address(path))


class TokenWriter:
    """Writes one token file; ``close`` adds the ids and the seek table."""

    def __init__(self, path: str, width: int):
        system, name = _opened(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.file, self.width = system.open_output_stream(name, compression=None), width
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int, tokens: np.ndarray) -> None:
        data = tokens.astype(f"<u{self.width}").tobytes()
        packed = self.packer.compress(data)
        self.file.write(packed)
        self.ids.append(doc_id)
        self.entries.append((len(packed), len(data), _checksum(data)))
        self.tokens += len(tokens)

    def close(self) -> None:
        ids = struct.pack("<I", self.width) + np.array(self.ids, dtype="<i8").tobytes()
        table = np.array(self.entries, dtype=ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids + struct.pack("<II", TABLE_MAGIC, len(table)) + table)
        self.file.close()


def read_tokens(path: str, doc_ids: Sequence[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(id, tokens) of the documents of a token file, or of those asked for; a damaged frame raises ValueError."""
    system, name = _opened(path)
    with system.open_input_file(name) as file:
        end = file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        size = count * (ENTRY.itemsize + 8) + 4 + 16 + 9
        tail = file.read_at(size, end - size)
        width = struct.unpack_from("<I", tail, 8)[0]
        ids = np.frombuffer(tail, "<i8", count, 12)
        entries = np.frombuffer(tail, ENTRY, count, 12 + 8 * count + 8)
        starts = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
        unpacker = zstandard.ZstdDecompressor()
        for i in range(count) if doc_ids is None else np.flatnonzero(np.isin(ids, doc_ids)):
            data = unpacker.decompress(file.read_at(int(entries["packed"][i]), int(starts[i])), max_output_size=max(1, int(entries["size"][i])))
            if _checksum(data) != entries["checksum"][i]:
                raise ValueError(f"{path} is damaged at document {ids[i]}")
            yield int(ids[i]), np.frombuffer(data, f"<u{width}")


def write_token_files(spark: SparkSession, docs: DataFrame, out: str | None = None, id_col: str = "doc_id", text_col: str = "text", model: bytes | None = None) -> DataFrame:
    """Encodes every document, with ``END_ID`` after each, and returns (part, path, n_docs, n_tokens) of the files written.

    Files follow each other in ascending order of ids, and so do the documents in
    them. ``out`` must be a folder that all executors share; without it a new one is
    made under the session's shared folder. A null text counts as empty. Repeated
    rows are written again; rows without an id are left out. A task that is
    repeated writes under a new name, and only complete files are listed.
    """
    model, out = model or tokenizer_file(MODEL), out or run_dir(spark, "tokens")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, first, path = None, None, f"{out}/{uuid.uuid4().hex}.zst"
        encoder = byte_encoder(model)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    writer, first = TokenWriter(path, 2 if encoder.size <= 1 << 16 else 4), doc
                writer.add(doc, np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": first, "path": path, "n_docs": len(writer.ids), "n_tokens": writer.tokens}])

    texts = docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].alias("text")).where("doc is not null")
    ordered = texts.repartitionByRange("doc").sortWithinPartitions("doc")
    return stored(spark, ordered.mapInArrow(written, "part long, path string, n_docs long, n_tokens long"), "token-files")


def token_digests(files: DataFrame) -> DataFrame:
    """Reads token files back: (doc_id, start, n_tokens, ids_crc32) of each document, where ``start`` counts the tokens before it in all files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = [(doc, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc, ids in read_tokens(path)]
                docs, sizes, sums = (np.array(x, dtype=np.int64) for x in zip(*rows, strict=True))
                starts = base + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (docs, starts, sizes, sums)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part", "path").rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("base"))
    # A list of files is tiny, so adaptive execution would read them all in one task unless the number of tasks is given.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return based.repartition(tasks, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
