"""Removal of long repeated passages with enhanced suffix arrays.

A byte is removed when a string of ``min_bytes`` bytes that covers it also
starts earlier in the corpus: in a document with a smaller id, or earlier in the
same one. The result is exact, over all documents.

A suffix array of every position of a large corpus would be many times its
size. Here each string of ``min_bytes`` bytes is filed under the substring in it
with the smallest hash (its minimizer), so equal strings are filed under equal
minimizers, wherever they stand. Neighbouring strings mostly share one, and
together form a region of the text. Then:

1. Regions are hashed, and each task keeps the first of its equal regions, so a
   passage found in millions of documents sends one row per task.
2. Rows meet by minimizer. Of equal regions all but the first are removed whole.
3. Where different regions share a minimizer, as at the ends of a passage or
   around an edit, their bytes go into a suffix array. A stack scan of its common
   prefixes gives the tree of repeats; each repeat whose occurrences have
   different bytes before them is maximal, and all its occurrences but the first
   are removed.

Minimizers with very many different surroundings are found on a sample and filed
string by string instead, which spreads them over many tasks. The sample only
plans the work: it has no effect on the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.byte_arrays import PIECE, Hasher, flat, mix

MIN_BYTES = 100
GRAM = 24
BLOCK_ROWS = 2_000_000
SAMPLE = 64
BUSY = 64
BUSY_LISTED = 10_000
REGIONS = "key long, region long, doc long, start long, length int, gone boolean"
PIECES = "key long, doc long, start long, length int, content binary"
SPANS = "doc long, start long, length int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _regions(data: np.ndarray, ends: np.ndarray, min_bytes: int, gram: int, hasher: Hasher, busy: np.ndarray):
    """(key, region hash, start, length) of the regions of joined texts that end at ``ends``."""
    sums = hasher.prefix(data)
    grams = hasher.windows(sums, gram)
    low = np.uint64(0xFFFFFFFF)
    least = _smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), min_bytes - gram + 1)
    place = (least & low).astype(np.int64)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(change, np.maximum(ends - min_bytes + 1, 0), 1)
    np.add.at(change, ends, -1)
    crossing = np.cumsum(change)[: len(place)] > 0
    place[crossing] = -1
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    last = np.concatenate([first[1:], [len(place)]])
    inside = place[first] >= 0
    first, last = first[inside], last[inside]
    key, length = grams[place[first]], last - first + min_bytes - 1
    if len(busy) and (many := np.isin(key, busy)).any():
        counts = (last - first)[many]
        alone = np.repeat(first[many] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        own = hasher.spans(sums, alone, np.full(len(alone), min_bytes))
        first, length = np.concatenate([first[~many], alone]), np.concatenate([length[~many], np.full(len(alone), min_bytes)])
        key = np.concatenate([key[~many], own])
    return key, hasher.spans(sums, first, length), first, length


def _repeated(key, region, doc, start) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of rows by key, region and place; which of them come after an equal region; which stand at the same place as it."""
    order = np.lexsort((start, doc, region, key))
    same = (np.diff(key[order]) == 0) & (np.diff(region[order]) == 0)
    later, place = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    later[1:] = same
    place[1:] = same & (np.diff(doc[order]) == 0) & (np.diff(start[order]) == 0)
    return order, later, place


def _shared(key: np.ndarray) -> np.ndarray:
    """Which of the sorted values occur more than once."""
    out = np.zeros(len(key), dtype=bool)
    out[1:] = np.diff(key) == 0
    out[:-1] |= out[1:]
    return out


def _joined(doc, start, length) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of spans."""
    if not len(doc):
        return doc, start, length
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + length)[order]
    base = np.concatenate([[0], np.cumsum(np.diff(doc) != 0)]) * (np.int64(end.max()) + 1)
    reach = np.maximum.accumulate(end + base) - base
    new = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (start[1:] > reach[:-1])]))
    close = np.concatenate([new[1:], [len(doc)]]) - 1
    return doc[new], start[new], reach[close] - start[new]


def _region_rows(min_bytes: int, gram: int, busy: list[int]):
    busy = np.array(busy, dtype=np.int64).view(np.uint64)

    def block(parts: list) -> pa.RecordBatch:
        key, region, doc, start, length = (np.concatenate(x) for x in zip(*parts, strict=True))
        order, later, place = _repeated(key, region, doc, start)
        gone, kept = order[later & ~place], order[~later]
        lost = _joined(doc[gone], start[gone], length[gone])
        away = mix(lost[0].view(np.uint64)).view(np.int64)
        columns = [
            np.concatenate([key[kept].view(np.int64), away]),
            np.concatenate([region[kept].view(np.int64), away]),
            *(np.concatenate([x[kept], y]) for x, y in zip((doc, start, length), lost, strict=True)),
            np.repeat([False, True], [len(kept), len(away)]),
        ]
        columns[4] = columns[4].astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "region", "doc", "start", "length", "gone"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, held = Hasher(PIECE + min_bytes), [], 0
        for batch in batches:
            docs = np.asarray(batch.column(0))
            data, offsets = flat(batch.column(1))
            for at in range(0, len(data), PIECE):
                piece = data[at : at + PIECE + min_bytes - 1]
                if len(piece) < min_bytes:
                    break
                ends = offsets[1:][(offsets[1:] > at) & (offsets[1:] < at + len(piece))] - at
                key, region, start, length = _regions(piece, ends, min_bytes, gram, hasher, busy)
                row = np.searchsorted(offsets, start + at, side="right") - 1
                parts.append((key, region, docs[row], start + at - offsets[row], length))
                held += len(key)
                if held >= BLOCK_ROWS:
                    yield block(parts)
                    parts, held = [], 0
        if parts:
            yield block(parts)

    return rows


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, cut only where its value changes."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.asarray(batch.column(0))
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if rest and (cut or rest[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
            batch = batch.slice(cut)
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
            batch = batch.slice(cut)
        rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows by key: spans to remove have the key null, the first of each of several regions under one key keeps it."""
    for table in _whole_groups(batches):
        key, region, doc, start, length, gone = (table.column(i).to_numpy() for i in range(6))
        at = np.flatnonzero(_shared(key) & ~gone)
        order, later, place = _repeated(key[at], region[at], doc[at], start[at])
        lost, kept = at[order[later & ~place]], at[order[~later]]
        kept = kept[_shared(key[kept])]
        spans = _joined(*(np.concatenate([x[gone], x[lost]]) for x in (doc, start, length)))
        none = np.repeat([True, False], [len(spans[0]), len(kept)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([np.zeros(len(spans[0]), np.int64), key[kept]]), mask=none),
                *(pa.array(np.concatenate([x, y[kept]]).astype(kind)) for x, y, kind in zip(spans, (doc, start, length), (np.int64, np.int64, np.int32), strict=True)),
            ],
            names=["key", "doc", "start", "length"],
        )


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the listed regions out of each document's text; spans to remove pass through."""
    for batch in batches:
        out: dict[str, list] = {"key": [], "doc": [], "start": [], "length": [], "content": []}
        for doc, text, items in zip(batch.column("doc").to_pylist(), batch.column("body"), batch.column("items"), strict=True):
            if items.is_valid:
                data = text.as_py() or b""
                for x in items.as_py():
                    known = x["key"] is not None
                    out["key"].append(x["key"] if known else doc)
                    out["doc"].append(doc)
                    out["start"].append(x["start"])
                    out["length"].append(x["length"])
                    out["content"].append(data[x["start"] : x["start"] + x["length"]] if known else None)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], names=list(out))


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differs = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differs.bit_length() + 7) // 8


def prefix_intervals(common: list[int], min_length: int) -> Iterator[tuple[int, int, int]]:
    """(length, first rank, last rank) of each interval of the tree of common prefixes that is ``min_length`` long or longer.

    ``common[i]`` is the length of the prefix that the suffixes ranked ``i - 1`` and ``i`` share.
    """
    stack = [(0, 0)]
    for i in range(1, len(common) + 1):
        height = common[i] if i < len(common) and common[i] >= min_length else 0
        left = i - 1
        while stack[-1][0] > height:
            length, left = stack.pop()
            yield length, left, i - 1
        if stack[-1][0] < height:
            stack.append((height, left))


def maximal_repeats(texts: list[bytes], min_length: int, hasher: Hasher) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(length, all occurrences as (text, offset)) of each maximal repeat of ``min_length`` bytes or more in ``texts``.

    A repeat is maximal when its occurrences differ in the byte after it and in
    the byte before it; the ends of a text differ from everything. Only suffixes
    that share ``min_length`` bytes with another, and not the byte before as
    well, can begin one, so only those are sorted.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(x) for x in texts])
    if len(data) < min_length:
        return
    row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    begins = ends - [len(x) for x in texts]
    places = np.arange(len(data) - min_length + 1)
    places = places[places + min_length <= ends[row[places]]]
    hashes = hasher.windows(hasher.prefix(data), min_length)[places]
    before = np.where(places == begins[row[places]], -1, data[places - 1].astype(np.int64))
    order = np.argsort(hashes, kind="stable")
    groups = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    sizes = np.diff(np.concatenate([groups, [len(order)]]))
    least, most = np.minimum.reduceat(before[order], groups), np.maximum.reduceat(before[order], groups)
    places = places[order[np.repeat((sizes > 1) & ((least < 0) | (least != most)), sizes)]]
    if not len(places):
        return
    rows = row[places].tolist()
    offsets = (places - begins[rows]).tolist()
    tails = [texts[r][o:] for r, o in zip(rows, offsets, strict=True)]
    ranked = sorted(range(len(tails)), key=tails.__getitem__)
    common = [0, *(common_prefix(tails[a], tails[b]) for a, b in zip(ranked, ranked[1:], strict=False))]
    for length, low, high in prefix_intervals(common, min_length):
        found = [(rows[i], offsets[i]) for i in ranked[low : high + 1]]
        lefts = {texts[r][o - 1] if o else -1 for r, o in found}
        if len(lefts) > 1 or -1 in lefts:
            yield length, found


def _removed(min_bytes: int):
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(PIECE * 4)

        def settle(tables: list[pa.Table]) -> pa.RecordBatch:
            table = pa.concat_tables(tables)
            doc, start, length = (table.column(i).to_numpy() for i in (1, 2, 3))
            texts = table.column(4).to_pylist()
            filed = [i for i, x in enumerate(texts) if x is not None]
            whole = np.array([x is None for x in texts], dtype=bool)
            found = [(doc[whole], start[whole], length[whole].astype(np.int64))]
            at = [(int(doc[i]), int(start[i])) for i in filed]
            lost = []
            for n, places in maximal_repeats([texts[i] for i in filed], min_bytes, hasher):
                spots = [(at[r][0], at[r][1] + o) for r, o in places]
                first = min(spots)
                lost += [(d, s, n) for d, s in spots if (d, s) != first]
            if lost:
                found.append(tuple(np.array(x, dtype=np.int64) for x in zip(*lost, strict=True)))
            d, s, n = _joined(*(np.concatenate(x) for x in zip(*found, strict=True)))
            return pa.RecordBatch.from_arrays([pa.array(d), pa.array(s), pa.array(n.astype(np.int32))], names=["doc", "start", "length"])

        held, size = [], 0
        for table in _whole_groups(batches):
            held.append(table)
            size += table.column(4).nbytes
            if size >= PIECE:
                yield settle(held)
                held, size = [], 0
        if held:
            yield settle(held)

    return spans


def busy_minimizers(texts: DataFrame, min_bytes: int, gram: int) -> list[int]:
    """Minimizers with very many different surroundings, estimated on every ``SAMPLE``-th document; at most ``BUSY_LISTED``."""
    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLE)) == 0)
    regions = sample.mapInArrow(_region_rows(min_bytes, gram, []), REGIONS).where(~F.col("gone"))
    counts = regions.select("key", "region").distinct().groupBy("key").count().where(F.col("count") >= BUSY)
    return [r.key for r in counts.orderBy(F.desc("count"), "key").limit(BUSY_LISTED).collect()]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES, gram: int = GRAM) -> DataFrame:
    """(doc, start, length) in bytes of what is repeated, per document; spans of one document can overlap."""
    return _spans(_texts(docs, id_col, text_col), min_bytes, gram)


def _spans(texts: DataFrame, min_bytes: int, gram: int = GRAM) -> DataFrame:
    """The repeated spans of (doc, body) rows.

    Other columns are carried through the join, so that a caller who joins the same
    rows by ``doc`` again shares its shuffle: the texts are written to disk once.
    """
    bodies = texts.select("doc", "body")
    regions = bodies.where(F.col("doc").isNotNull()).mapInArrow(_region_rows(min_bytes, gram, busy_minimizers(bodies, min_bytes, gram)), REGIONS)
    settled = regions.repartition("key").sortWithinPartitions("key").mapInArrow(_settled, "key long, doc long, start long, length int")
    items = settled.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "length")).alias("items"))
    has = F.col("items").isNotNull()
    carried = [F.when(has, F.col(c)).alias(c) for c in texts.columns if c != "doc"]
    listed = texts.join(items.hint("shuffle_hash"), "doc", "left").select("doc", "items", *carried)
    pieces = listed.mapInArrow(_contents, PIECES)
    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(_removed(min_bytes), SPANS)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].cast("binary").alias("body"))


def cut_spans(data: bytes, spans: Iterable[tuple[int, int]]) -> tuple[bytes, int, int]:
    """(bytes outside the spans, bytes inside, runs of bytes inside); spans are (start, length) and can overlap."""
    kept, end, lost, runs = [], 0, 0, 0
    for start, length in sorted(spans):
        stop = min(start + length, len(data))
        if stop > end and start < stop:
            if start > end or not lost:
                runs += 1
                kept.append(data[end:start])
            lost += stop - max(start, end)
            end = stop
    return b"".join([*kept, data[end:]]), lost, runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data = text.as_py() or b""
            rest, lost, runs = cut_spans(data, ((x["start"], x["length"]) for x in spans.as_py() or ()))
            rows.append((rest, len(data), lost, runs))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(v, k) for v, k in zip(list(zip(*rows, strict=True)) or [()] * 4, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "remaining", "n_bytes", "n_removed", "n_spans"])


def _with_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """The (doc, body) rows, with their other columns, and the list ``spans`` of what is repeated in each."""
    lists = _spans(texts, min_bytes).groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return texts.join(lists.hint("shuffle_hash"), "doc", "left")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Each document without its repeated passages: the id, ``remaining`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``remaining`` joins the bytes that stay; ``n_spans`` counts the runs of removed
    bytes. A null text counts as empty and a text shorter than ``min_bytes``
    stays whole. Repeated rows count as one document. Rows without an id are
    neither compared nor cut. Ids name one text each. Other columns of ``docs``
    are not read; an empty table gives no rows.
    """
    cut = _with_spans(_texts(docs, id_col, text_col), min_bytes).mapInArrow(_cut, "doc long, remaining binary, n_bytes long, n_removed long, n_spans long")
    return cut.withColumnRenamed("doc", id_col)


def cut_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with all columns and rows, its texts without repeated passages. A character of which some bytes are repeated goes whole.

    Null texts stay null; otherwise the cases are those of ``without_repeats``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("body").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                texts.append(cut_spans(text, ((x["start"], x["length"]) for x in spans))[0].decode(errors="ignore").encode() if spans and text else text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), batch.column("others")], names=["body", "others"])

    others = F.struct(*(docs[c] for c in docs.columns if c != text_col)).alias("others")
    texts = docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].cast("binary").alias("body"), others)
    rest = _with_spans(texts, min_bytes).mapInArrow(cut, texts.select("body", "others").schema)
    return rest.select(*((F.col("body").cast("string") if c == text_col else F.col("others").getField(c)).alias(c) for c in docs.columns))
