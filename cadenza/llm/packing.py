"""Packing of tokenised documents into fixed-length training sequences by the sum-of-squares rule."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.words import row_slices, text_bytes
from cadenza.session import ensure_checkpoint_dir

#: File of the vocabulary that the packed corpus uses.
RANKS = "byte_bpe_50k.tiktoken"
WINDOW = 2048
END_ID = 1
#: Pieces that share one level array; the number of arrays grows with the input.
SHARD_PIECES = 8192
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Runs of white space (what ``\s`` matches in SPLIT) too long for the search to step back over.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")
_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoder of a rank file; its one special token, the end of a text, has the next free id."""
    if ranks_file not in _encodings:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        _encodings[ranks_file] = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                                   special_tokens={"<|endoftext|>": len(ranks)})
    return _encodings[ranks_file]


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text of any kind.

    Before a word, the last blank of a run goes with what follows and the others are one
    piece. A text is cut there at long runs, which leaves its ids as they are.
    """
    cuts = [run.end() - 1 for run in LONG_BLANKS.finditer(text) if run.end() < len(text)]
    parts = [encoding.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip([0, *cuts], [*cuts, len(text)])]
    return np.concatenate(parts)


def token_pieces(docs: DataFrame, ranks_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Token ids of every whole text, cut into full windows and a rest.

    One row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 over the little-endian 32-bit ids, doc_tokens, and the ids
    themselves, little-endian in 16 bits each if all of the piece fit, else in 32.
    ``end_id`` closes each document, so a null or empty text has one token.
    """
    schema = PIECES + ", ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file)
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            for a, b in row_slices(text_bytes(texts)[1]):
                rows = []
                for name, text in zip(names.slice(a, b - a).to_pylist(), texts.slice(a, b - a).to_pylist()):
                    ids = np.append(token_ids(encoding, text or ""), end_id).astype("<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        short = piece.astype("<u2") if piece.max() < 1 << 16 else piece
                        rows.append((name, start, len(piece), zlib.crc32(piece), len(ids), short.tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def place(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece, placed one after the other.

    ``levels[h]`` counts the open windows filled up to ``h``. A piece goes where
    the sum of squared counts grows least, which keeps fill levels spread out and
    so leaves a partner for most later lengths; of equal choices the fullest
    window wins. A full window is closed and no longer counted.
    """
    levels = np.zeros(window + 1, np.int64)
    open_windows: list[list[int]] = [[] for _ in range(window)]
    number, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        if size < window:
            filled = np.flatnonzero(levels[1 : window - size + 1]) + 1
            growth = 2 * (levels[filled + size] - levels[filled]) + 2
            growth[filled + size == window] -= 1
            best = len(growth) - 1 - int(np.argmin(growth[::-1])) if len(growth) else -1
            if best >= 0 and growth[best] <= 2 * levels[size] + 1:
                at = int(filled[best])
                levels[at] -= 1
                number[i], offset[i] = open_windows[at].pop(), at
            else:
                at, number[i], made = 0, made, made + 1
            if at + size < window:
                levels[at + size] += 1
                open_windows[at + size].append(int(number[i]))
        else:
            number[i], made = made, made + 1
    return number, offset


def pack(docs: DataFrame, ranks_file: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Moves every piece of every document into a sequence: the columns of ``token_pieces``, offset and sequence_id.

    Pieces are dealt by a hash to groups of about ``SHARD_PIECES``, which also splits
    very long documents and rows without an id; each group fills its own windows in
    order of doc_id. The pieces of a sequence follow each other by offset.
    ids_crc32 is taken from the filled sequence; the ids themselves are returned if asked for.
    Repeated rows are packed as often as they occur. Columns besides doc_id and
    text are not looked at.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, ranks_file, window).checkpoint()
    shards = max(1, -(-pieces.count() // SHARD_PIECES))

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "doc_tokens", "ids_crc32", "start")])
        number, offset = place(group["length"].to_numpy(), window)
        order = np.lexsort((offset, number))
        group, number, offset = group.take(order), number[order], offset[order]
        sequences = np.zeros((number[-1] + 1, window), "<i4")
        parts = []
        for k, at, size, ids in zip(number.tolist(), offset.tolist(), group["length"].to_pylist(), group["ids"]):
            parts.append(sequences[k, at : at + size])
            parts[-1][:] = np.frombuffer(ids.as_buffer(), f"<u{len(ids.as_buffer()) // size}")
        columns = {c: group[c] for c in ("doc_id", "start", "length")}
        columns |= {"ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()), "doc_tokens": group["doc_tokens"]}
        if with_ids:
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate(parts))
        return pa.table(columns | {"offset": offset, "sequence_id": (group["shard"][0].as_py() << 32) + number})

    schema = PIECES + (", ids array<int>" if with_ids else "") + ", offset long, sequence_id long"
    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards)))
            .groupBy("shard").applyInArrow(fill, schema))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table packed into sequences of 2048 tokens, with a digest of each piece's ids."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
