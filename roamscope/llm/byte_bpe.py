"""Byte-level BPE encoding and decoding.

A piece starts as single bytes.  A segment tree over its byte positions holds
the rank of the pair that starts at each one, so that its root names the
lowest rank and, among equals, the leftmost position.  A merge changes the
pairs at three positions, each in logarithmic time; a piece of n bytes takes
O(n log n), whatever it repeats.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.llm.byte_level import read_ranks, split, tokenizer_file
from roamscope.llm.frames import over_batches, process_cache, texts_of
from roamscope.sources.tables import read_table

NO_PAIR = 1 << 62


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # Parts are known by their first position: where each ends, and which
    # position the one before it starts at.
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    leaves = 1 << (size - 1).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(size - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank << 32 | i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(i: int, value: int) -> None:
        node = leaves + i
        tree[node] = value
        while node > 1:
            beside = tree[node ^ 1]
            if beside < value:
                value = beside
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    def pair_at(i: int) -> int:
        middle = end[i]
        rank = ranks.get(piece[i : end[middle]]) if middle < size else None
        return NO_PAIR if rank is None else rank << 32 | i

    while tree[1] != NO_PAIR:
        at = tree[1] & 0xFFFFFFFF
        gone = end[at]
        end[at] = end[gone]
        if end[at] < size:
            before[end[at]] = at
        update(gone, NO_PAIR)
        update(at, pair_at(at))
        if before[at] >= 0:
            update(before[at], pair_at(before[at]))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


# Texts encoded at a time, so that few are held in both forms.
BATCH_TEXTS = 500


class PieceIds(dict):
    """The ids of pieces as little-endian unsigned 32-bit integers; pieces met
    before are remembered, up to ``most`` of them at a time."""

    def __init__(self, ranks: dict[bytes, int], most: int = 200_000):
        super().__init__()
        self.ranks, self.most = ranks, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[piece] = np.array(encode_piece(piece.encode(), self.ranks), "<u4").tobytes()
        return ids


@process_cache
def _piece_ids(content: bytes) -> PieceIds:
    return PieceIds(read_ranks(content))


@process_cache
def _tokens(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(content).items()}


def encode_texts(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text by a .tiktoken rank file's content.

    Returns ``doc_id`` and ``token_ids``, the ids packed as little-endian
    unsigned 32-bit integers, the form in which training shards store them.
    One row for each input row; null and empty texts have no ids.  Special
    strings are ordinary text.  Other columns are not read.
    """

    def encode(batch: pa.RecordBatch) -> list:
        ids = _piece_ids(ranks).__getitem__
        return [batch.column(0), [b"".join(map(ids, split(text))) for text in texts_of(batch.column(1))]]

    chosen = documents.select(documents[id_column].cast("bigint"), documents[text_column])
    return over_batches(chosen, "doc_id BIGINT, token_ids BINARY", encode, BATCH_TEXTS)


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for.

    It is binary because ids cut at will need not end between characters;
    for whole texts, casting it to a string gives the text back.
    """

    def decode(batch: pa.RecordBatch) -> list:
        token = _tokens(ranks).__getitem__
        texts = [b"".join(map(token, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in batch.column(1)]
        return [*batch.columns, texts]

    return over_batches(encoded.select("doc_id", "token_ids"), "doc_id BIGINT, token_ids BINARY, decoded BINARY", decode, BATCH_TEXTS)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the
    decoded bytes let two runs, or two tokenizers, be compared cheaply."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return decode_texts(encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks).select(
        "doc_id",
        F.expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
