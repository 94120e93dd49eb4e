"""Byte-level BPE encoding through a global shuffle of distinct pieces, and decoding.

Texts are cut into pieces (the matches of the tokenizer's split pattern).  A block of
documents names its distinct pieces once; those of all blocks meet by hash, where each
different piece is encoded once; the ids return to the blocks and are put together by
position.  What is shuffled is therefore a vocabulary and packed piece numbers, not texts.
Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.llm.arrays import run_starts
from ecopanel.session import ship_package

# The split pattern of the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
OTHER, LETTER, NUMBER, SPACE = range(4)
CHUNK_CHARS = 1_000_000
BLOCK_BYTES = 8_000_000
# Encoded pieces that a task remembers; beyond them it starts afresh.
MOST_KNOWN = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    points = "".join(map(chr, range(0x110000)))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, name in ((LETTER, "L"), (NUMBER, "N"), (SPACE, "White_Space")):
        for run in regex.finditer(rf"\p{{{name}}}+", points):
            table[run.start() : run.end()] = kind
    return table


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the matches of PATTERN start in texts laid end to end.

    ``points`` holds their code points, ``first`` is true at the first one of each text.
    Runs of one class are pieces, with three refinements: the last white space before
    other text stands alone, it joins the run behind it if it is a plain blank, and the
    contractions are pieces of their own.
    """
    n = len(points)
    kind = _classes()[points]
    run = first.copy()
    run[1:] |= kind[1:] != kind[:-1]
    start = run.copy()
    # The last white space of a run that more text follows.
    before = np.flatnonzero(run[1:] & ~first[1:] & (kind[:-1] == SPACE))
    start[before] = True
    joined = before[points[before] == 0x20] + 1
    start[joined] = False
    # Contractions: an apostrophe that opens a piece, with its letters directly behind.
    at = np.flatnonzero(start & (points == 0x27))
    padded = np.append(points, [0, 0, 0])
    inside = np.append(~first, [False] * 3)
    one, two = padded[at + 1], padded[at + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & inside[at + 1]
    pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
    pairs |= (one == ord("l")) & (two == ord("l"))
    pairs &= inside[at + 1] & inside[at + 2]
    start[at[short | pairs] + 1] = False
    for mask, length in ((short, 2), (pairs, 3)):
        behind = at[mask] + length
        behind = behind[behind < n]
        # A blank behind a contraction starts there anyway; letters start anew.
        start[behind[kind[behind] == LETTER]] = True
    return np.flatnonzero(start)


def cut_pieces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All pieces of ``texts`` in order as UTF-8, and how many each text has."""
    joined = "".join(texts)
    if not joined:
        return pa.array([], pa.large_binary()), np.zeros(len(texts), np.int64)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    first = np.zeros(len(points) + 1, bool)
    first[begins] = True
    starts = piece_starts(points, first[:-1])
    width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000).astype(np.int64)
    at_byte = np.concatenate([[0], np.cumsum(width)])
    data = joined.encode()
    offsets = np.append(at_byte[starts], len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pieces, np.searchsorted(starts, ends) - np.searchsorted(starts, begins)


def _pack(values: np.ndarray | pa.Array) -> bytes:
    """Numbers or byte strings in a compact form for the shuffle."""
    if isinstance(values, pa.Array):
        lengths = np.array([len(v) for v in values.to_pylist()], np.uint32)
        head = _pack(lengths)
        return len(head).to_bytes(4, "little") + head + _squeeze(b"".join(values.to_pylist()))
    return _squeeze(np.ascontiguousarray(values, np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes())


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(_expand(data), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _strings(data: bytes) -> list[bytes]:
    cut = 4 + int.from_bytes(data[:4], "little")
    ends = np.cumsum(_numbers(data[4:cut]).astype(np.int64)).tolist()
    joined = _expand(data[cut:])
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


PIECES = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("data", pa.binary())])
TEXTS = pa.schema(
    [
        ("block", pa.int64()),
        ("data", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_pieces", pa.list_(pa.int32())),
    ]
)
PIECES_SQL = "block long, bucket int, data binary"
TEXTS_SQL = "block long, data binary, doc_ids array<long>, n_pieces array<int>"
IDS_SQL = "doc_id long, ids array<int>"


def _blocks(buckets: int, vocabulary: bool):
    """Documents to blocks: either a row per block and hash bucket with the block's distinct
    pieces, or a row per block with the piece numbers of all its texts in order.

    A block is named by a digest of its content, so both sides agree on it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_string())
            groups = pc.cumulative_sum(pc.fill_null(pc.binary_length(texts), 0)).to_numpy()
            starts = [*run_starts(groups // BLOCK_BYTES).tolist(), batch.num_rows]
            for a, b in zip(starts, starts[1:]):
                yield one(batch.slice(a, b - a))

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = ["" if t is None else t for t in batch["text"].to_pylist()]
        chunk = np.cumsum([len(t) for t in texts]) // CHUNK_CHARS
        cuts = [*run_starts(chunk).tolist(), len(texts)]
        numbers, counts, words = [], [], pa.array([], pa.large_binary())
        for a, b in zip(cuts, cuts[1:]):
            pieces, n = cut_pieces(texts[a:b])
            coded = pieces.dictionary_encode()
            numbers.append(coded.indices.to_numpy() + np.int32(len(words)))
            words = pa.concat_arrays([words, coded.dictionary])
            counts.append(n)
        # The chunks' own lists of distinct pieces become one, dealt out by hash.
        merged = words.dictionary_encode()
        distinct = merged.dictionary
        bucket = np.array([zlib.crc32(w) % buckets for w in distinct.to_pylist()], np.int64)
        order = np.argsort(bucket, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        sequence = _pack(rank[merged.indices.to_numpy()][np.concatenate(numbers)])
        doc_ids = batch["doc_id"].to_pylist()
        content = sequence + repr((doc_ids, distinct.to_pylist())).encode()
        digest = hashlib.blake2b(content, digest_size=8).digest()
        block = int.from_bytes(digest, "little", signed=True)
        if not vocabulary:
            row = [[block], [sequence], [doc_ids], [np.concatenate(counts).tolist()]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(row, TEXTS)], schema=TEXTS
            )
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(edges))
        data = [_pack(distinct.take(pa.array(order[edges[k] : edges[k + 1]]))) for k in used]
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(used), pa.int64()), pa.array(used, pa.int32()), pa.array(data, pa.binary())],
            schema=PIECES,
        )

    return cut


def _encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every document of ``docs`` (columns doc_id and text).

    ``ranks_path`` is a local file of the driver; Spark copies it to the executors.  Returns
    doc_id and ids, one row per input row, equal to what encoding the whole text at once
    gives.  A null or empty text has no ids; repeated rows and ids stay apart, and other
    columns of ``docs`` are ignored.  ``docs`` is read twice and must give its rows in the
    same order both times, as stored tables do; otherwise the job fails.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rsplit("/", 1)[-1]
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(read_ranks(SparkFiles.get(name)))
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                ids = []
                for piece in _strings(batch["data"][row].as_py()):
                    if piece not in known:
                        known[piece] = encoder.encode_ordinary(piece.decode())
                    ids.append(known[piece])
                if len(known) > MOST_KNOWN:
                    known.clear()
                lengths = _pack(np.array([len(i) for i in ids], np.uint32))
                data = len(lengths).to_bytes(4, "little") + lengths
                data += _pack(np.array([i for one in ids for i in one], np.uint32))
                here = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays(
                    [here["block"], here["bucket"], pa.array([data], pa.binary())], schema=PIECES
                )

    def assemble(texts: pa.Table, pieces: pa.Table) -> pa.Table:
        # Blocks of equal content share a name; one set of their equal pieces is enough.
        lengths, flat = {}, {}
        for bucket, data in zip(pieces["bucket"].to_pylist(), pieces["data"].to_pylist()):
            cut = 4 + int.from_bytes(data[:4], "little")
            lengths[bucket], flat[bucket] = _numbers(data[4:cut]), _numbers(data[cut:])
        none = [np.empty(0, np.uint32)]
        length = np.concatenate(none + [lengths[k] for k in sorted(lengths)]).astype(np.int32)
        ids = np.concatenate(none + [flat[k] for k in sorted(flat)]).view(np.int32)
        begin = np.cumsum(length, dtype=np.int32) - length
        out = []
        for row in range(len(texts)):
            sequence = _numbers(texts["data"][row].as_py())
            if len(sequence) and sequence.max() >= len(length):
                raise ValueError("the documents came in another order when read again")
            n = length[sequence]
            ends = np.cumsum(n, dtype=np.int32)
            at = np.repeat(begin[sequence] - (ends - n), n)
            at += np.arange(len(at), dtype=np.int32)
            pieces_before = np.cumsum([0, *texts["n_pieces"][row].as_py()])
            edges = np.concatenate([np.zeros(1, np.int32), ends])[pieces_before]
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(ids[at]))
            doc_ids = pa.array(texts["doc_ids"][row].as_py(), pa.int64())
            out.append(pa.table([doc_ids, lists], ["doc_id", "ids"]))
        if not out:
            raise ValueError("the documents came in another order when read again")
        return pa.concat_tables(out)

    coded = (
        rows.mapInArrow(_blocks(buckets, vocabulary=True), PIECES_SQL)
        .repartition("bucket")
        .mapInArrow(encode_pieces, PIECES_SQL)
    )
    texts = rows.mapInArrow(_blocks(buckets, vocabulary=False), TEXTS_SQL)
    return texts.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(assemble, IDS_SQL)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (with a column ids) plus ``decoded``: the bytes that the ids stand for.

    Ids are looked up in the table of token bytes, which has one row per vocabulary entry;
    an id that is not in it fails the job.  Null ids decode to null.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rsplit("/", 1)[-1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(SparkFiles.get(name))
        table = [b""] * (max(ranks.values()) + 1)
        for token, at in ranks.items():
            table[at] = token
        tokens = pa.array(table, pa.large_binary())
        for batch in batches:
            out = [
                None if ids.values is None else b"".join(tokens.take(ids.values).to_pylist())
                for ids in batch["ids"]
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(out, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    encoded = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(look_up, f"{fields}, decoded binary")
