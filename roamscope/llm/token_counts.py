"""Exact token counts without building the tokens.

The vocabulary is compiled, as texts need it, into a deterministic
transducer over bytes whose transitions carry the change in the number of
tokens.  It rests on a property of byte-pair encoding: the last token of the
encoding of a prefix follows from the last tokens of shorter prefixes, because
a sequence of tokens is the encoding if and only if every two neighbours
encode to themselves.  A state therefore holds only the stretch that may
still grow into a token.

A long text is cut into chunks anywhere.  What a chunk does to the count is a
map from the state it is entered in to the one it is left in; the map is
constant from the chunk's first certain piece boundary on, so it is kept as
(text before that boundary, tokens between, text after the last one).  Maps
compose, and a parallel prefix scan combines them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from roamscope.llm.byte_level import SPACE, read_merges, split, tokenizer_file
from roamscope.llm.frames import over_batches, texts_of
from roamscope.sources.tables import read_table

# No piece runs on from a visible character into white space, whatever
# stands around the two: these are the certain boundaries.
FIRST_BOUNDARY = re.compile(f"[^{SPACE}](?=[{SPACE}])")
LAST_BOUNDARY = re.compile(f".*[^{SPACE}](?=[{SPACE}])", re.DOTALL)
START = b""


class PieceCounts(dict):
    """Tokens of a piece, by running the transducer over its bytes.

    Pieces met before are remembered.  Both tables are emptied when they
    reach ``most`` entries, which bounds the memory and changes no result.
    """

    def __init__(self, content: bytes, most: int = 200_000):
        super().__init__()
        self.tokens, self.merges, self.special = read_merges(content)
        self.growing = {token[:i] for token in self.tokens for i in range(len(token))}
        self.most = most
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        # A state: the stretch that may grow, and for each cut in it the last
        # token before the cut and the tokens up to it, less those up to the end.
        first = (b"", (START,), (0,))
        self.states, self.numbers, self.moves = [first], {first: 0}, {}

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
        if len(self.moves) >= self.most:
            self._restart()
        moves, state, count = self.moves, 0, 0
        for byte in piece.encode():
            move = moves.get(state | byte)
            if move is None:
                move = moves[state | byte] = self._compile(state >> 8, byte)
            count += (move & 255) - 128
            state = move & ~255
        self[piece] = count
        return count

    def _compile(self, number: int, byte: int) -> int:
        """The transition for a byte: next state and, in the low eight bits,
        the change in tokens plus 128."""
        stretch, last, counts = self.states[number]
        stretch += bytes([byte])
        cut = next(i for i, t in enumerate(last) if stretch[i:] in self.tokens and self._stays(t, stretch[i:]))
        change = counts[cut] + 1
        last, counts = (*last, stretch[cut:]), (*(n - change for n in counts), 0)
        keep = next(i for i in range(len(last)) if stretch[i:] in self.growing)
        state = (stretch[keep:], last[keep:], counts[keep:])
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state] << 8 | change + 128

    def _stays(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens side by side encode to themselves."""
        if left is START:
            return True
        known = self.neighbours.get((left, right))
        if known is None:
            parts = [bytes([b]) for b in left + right]
            while ranked := [(self.merges[p], i) for i, p in enumerate(pairwise(parts)) if p in self.merges]:
                at = min(ranked)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(self.neighbours) >= self.most:
                self.neighbours.clear()
            known = self.neighbours[left, right] = parts == [left, right]
        return known


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does: ``count`` is None if it holds no certain boundary,
    and ``head`` is then the whole chunk."""

    head: str
    count: int | None = None
    tail: str = ""

    def then(self, after: ChunkMap, counts: PieceCounts) -> ChunkMap:
        """The map of this chunk followed by another."""
        if self.count is None:
            return ChunkMap(self.head + after.head, after.count, after.tail)
        if after.count is None:
            return ChunkMap(self.head, self.count, self.tail + after.head)
        return ChunkMap(self.head, self.count + tokens_in(self.tail + after.head, counts) + after.count, after.tail)


def tokens_in(text: str, counts: PieceCounts) -> int:
    return sum(map(counts.__getitem__, split(text)))


def chunk_map(chunk: str, counts: PieceCounts) -> ChunkMap:
    first = FIRST_BOUNDARY.search(chunk)
    if first is None:
        return ChunkMap(chunk)
    start, end = first.end(), LAST_BOUNDARY.match(chunk).end()
    # A boundary where two chunks meet needs the next chunk's first character.
    return ChunkMap(chunk[:start], tokens_in(chunk[start:end], counts), chunk[end:])


def prefix_scan(maps: list[ChunkMap], counts: PieceCounts) -> list[ChunkMap]:
    """The maps of the text up to each chunk, in a logarithmic number of
    steps that each combine all chunks with the one ``step`` before."""
    step = 1
    while step < len(maps):
        maps = maps[:step] + [a.then(b, counts) for a, b in zip(maps, maps[step:])]
        step *= 2
    return maps


def count_text(text: str, counts: PieceCounts, chunk_chars: int = 65_536) -> int:
    """Tokens of one text; a special string counts as one token and parts
    what stands around it, as the tokenizer library has it."""
    parts = re.split("|".join(map(re.escape, counts.special)), text) if counts.special else [text]
    total = len(parts) - 1
    for part in parts:
        if len(part) <= chunk_chars:
            total += tokens_in(part, counts)
            continue
        chunks = [part[i : i + chunk_chars] for i in range(0, len(part), chunk_chars)]
        whole = prefix_scan([chunk_map(c, counts) for c in chunks], counts)[-1]
        total += tokens_in(whole.head, counts) + (whole.count or 0) + tokens_in(whole.tail, counts)
    return total


@lru_cache(maxsize=1)
def _compiled(content: bytes) -> PieceCounts:
    return PieceCounts(content)


def token_counts(
    documents: DataFrame, tokenizer: bytes, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token count of every text under a byte-level BPE ``tokenizer`` (.json).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row for each input row, repeated and
    null ids included.  A null text counts as empty: no bytes, no tokens.
    Other columns are not read.
    """

    def count(batch: pa.RecordBatch) -> list:
        counts = _compiled(tokenizer)
        tokens = [count_text(text, counts) for text in texts_of(batch.column(1))]
        return [batch.column(0), pc.fill_null(pc.binary_length(batch.column(1)), 0), tokens, [n > limit for n in tokens]]

    return over_batches(
        documents.select(documents[id_column].cast("bigint"), documents[text_column]),
        "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT, over_limit BOOLEAN",
        count,
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which ones exceed a window of 1,024."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
