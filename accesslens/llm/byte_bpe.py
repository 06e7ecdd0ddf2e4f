"""Byte-level BPE encoding and decoding with numpy matrices.

Texts are cut into pieces by the split pattern. Pieces not seen before are
encoded together: they are put into buckets by length, each bucket a padded
matrix with a piece a row. In each round every row merges its leftmost pair of
lowest rank, found by a hashed lookup of all neighbouring pairs at once; the
row then closes the gap, and finished rows leave the matrix.

Closing gaps takes time in proportion to a piece's length for every merge. The
rare pieces of thousands of bytes are merged one pair at a time from a queue
instead, in the same order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(2**62)
#: Known pieces are forgotten beyond this many, and texts are encoded in groups of about this many characters, which bounds a worker's memory.
KNOWN_PIECES, GROUP_CHARS = 400_000, 1_000_000
#: Pieces of more bytes than this are merged from a queue.
LONG_PIECE = 4096


def read_ranks(path: str) -> list[tuple[bytes, int]]:
    """The token bytes and ranks of a rank file (base64 token, space, rank)."""
    with open(path, "rb") as f:
        return [(base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, f)]


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class ByteBpe:
    """A vocabulary of byte sequences with merge ranks."""

    def __init__(self, ranks: list[tuple[bytes, int]], pattern: str = PATTERN):
        self.ids = dict(ranks)
        self.split = regex.compile(pattern).findall
        size = max(self.ids.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks:
            tokens[rank] = token
        self.token_length = np.array([len(t) for t in tokens], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self._hash_pairs()
        self.known: dict[str, int] = {}
        self._forget()

    def _hash_pairs(self) -> None:
        """An open-addressing table from pairs of ids to the id of their joined bytes."""
        pairs = [
            (self.ids[token[:cut]] << 32 | self.ids[token[cut:]], rank)
            for token, rank in self.ids.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ids and token[cut:] in self.ids
        ]
        keys, merged = np.array(pairs or [(0, 0)], np.int64)[: len(pairs)].reshape(-1, 2).T
        self.bits = max(4, int(2 * len(pairs) + 1).bit_length())
        self.pair_keys = np.full(1 << self.bits, -1, np.int64)
        self.pair_ids = np.full(1 << self.bits, NONE)
        left, slot = np.arange(len(keys)), self._slot(keys)
        self.probes = 0
        while len(left):
            self.probes += 1
            free = self.pair_keys[slot] < 0
            self.pair_keys[slot[free]] = keys[left[free]]  # of those that want one slot, the last gets it
            won = self.pair_keys[slot] == keys[left]
            self.pair_ids[slot[won]] = merged[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The merged id of each pair, which is also its rank, or NONE."""
        slot = self._slot(keys)
        out = np.where(self.pair_keys[slot] == keys, self.pair_ids[slot], NONE)
        open_ = np.flatnonzero((out == NONE) & (self.pair_keys[slot] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slot[open_] + step) & ((1 << self.bits) - 1)
            same = self.pair_keys[at] == keys[open_]
            out[open_[same]] = self.pair_ids[at[same]]
            open_ = open_[~same & (self.pair_keys[at] >= 0)]
        return out

    def merge(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge a padded matrix of ids until no pair is left; the matrix and its row lengths."""
        out, out_lengths = rows.copy(), lengths.copy()
        at = np.arange(len(rows))
        keys = rows[:, :-1] << 32 | rows[:, 1:]
        ranks = self.lookup(keys.ravel()).reshape(keys.shape)
        ranks[np.arange(ranks.shape[1]) >= lengths[:, None] - 1] = NONE
        while len(at):
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(at), np.int64)
            value = ranks[np.arange(len(at)), best] if ranks.shape[1] else np.full(len(at), NONE)
            if (done := value == NONE).any():
                out[at[done], : rows.shape[1]] = rows[done]
                out_lengths[at[done]] = lengths[done]
                at, rows, lengths, ranks, best, value = (x[~done] for x in (at, rows, lengths, ranks, best, value))
                if not len(at):
                    break
            # Close the gap: the merged id takes the place of its left part, the rest moves up by one.
            width, line = rows.shape[1] - 1, np.arange(len(at))
            source = np.arange(width) + (np.arange(width) > best[:, None])
            rows = np.take_along_axis(rows, source, 1)
            rows[line, best] = value
            lengths = lengths - 1
            ranks = np.take_along_axis(ranks, source[:, : width - 1] + (source[:, : width - 1] == best[:, None]), 1)
            for side in (best - 1, best):  # only the pairs beside the merged id are new
                ok = (side >= 0) & (side + 1 < lengths)
                ranks[line[ok], side[ok]] = self.lookup(rows[line[ok], side[ok]] << 32 | rows[line[ok], side[ok] + 1])
                last = ~ok & (side >= 0) & (side < width - 1)
                ranks[line[last], side[last]] = NONE
        return out, out_lengths

    def merge_queued(self, piece: bytes) -> list[int]:
        """The ids of one long piece: pairs wait in a queue by rank, then place."""
        ids, parts = self.ids, [bytes([b]) for b in piece]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(rank, at) for at, pair in enumerate(zip(parts, parts[1:])) if (rank := ids.get(b"".join(pair))) is not None]
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            right = after[at]
            if not parts[at] or right == len(parts) or ids.get(parts[at] + parts[right]) != rank:
                continue  # a part of this pair has been merged since
            parts[at] += parts[right]
            parts[right] = b""
            after[at] = after[right]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(parts) and (rank := ids.get(parts[left] + parts[after[left]])) is not None:
                    heappush(queue, (rank, left))
        return [ids[p] for p in parts if p]

    def _forget(self) -> None:
        self.known.clear()
        self.flat = np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in length buckets and append their ids."""
        raw = [p.encode() for p in pieces]
        size = np.array([len(b) for b in raw], np.int64)
        begin = np.cumsum(size) - size
        data = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        ids: list[np.ndarray] = [np.zeros(0, np.int32)] * len(raw)
        whole = np.array([self.ids.get(b, -1) for b in raw], np.int64)
        for i in np.flatnonzero(whole >= 0):
            ids[i] = whole[i : i + 1].astype(np.int32)
        for i in np.flatnonzero((whole < 0) & (size > LONG_PIECE)):
            ids[i] = np.array(self.merge_queued(raw[i]), np.int32)
        order = np.flatnonzero((whole < 0) & (size <= LONG_PIECE))
        order = order[np.argsort(size[order], kind="stable")]
        while len(order):
            # A bucket holds lengths up to a quarter above its shortest, and a bounded number of cells.
            widest = size[order[0]] * 5 // 4 + 1
            n = max(1, min(int(np.searchsorted(size[order], widest, "right")), 2_000_000 // int(widest)))
            bucket, order = order[:n], order[n:]
            length = size[bucket]
            rows = np.zeros((n, int(length.max())), np.int64)
            rows[np.repeat(np.arange(n), length), expand(np.zeros(n, np.int64), length)] = data[expand(begin[bucket], length)]
            merged, length = self.merge(rows, length)
            for i, row, k in zip(bucket, merged.astype(np.int32), length):
                ids[i] = row[:k].copy()
        lengths = np.array([len(x) for x in ids], np.int64)
        starts = np.cumsum(lengths) - lengths + len(self.flat)
        self.flat = np.concatenate([self.flat, *ids])
        self.starts, self.lengths = np.append(self.starts, starts), np.append(self.lengths, lengths)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the number of ids of each text."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        pieces = [self.split(t) for t in texts]
        known = self.known
        new = list(dict.fromkeys(p for text in pieces for p in text if p not in known))
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self._learn(new)
        codes = np.fromiter((known[p] for text in pieces for p in text), np.int64)
        counts = self.lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, pieces)])]
        return self.flat[expand(self.starts[codes], counts)], np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids."""
        lengths = self.token_length[ids]
        data = self.token_bytes[expand(self.token_start[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *counts])]
        return [data[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _from_shared(shared) -> ByteBpe:
    """The worker's vocabulary, built once from the broadcast rank list."""
    return ByteBpe(shared.value)


def groups(lengths: list[int], most: int = GROUP_CHARS) -> Iterator[slice]:
    """Consecutive slices holding about ``most`` units each; one long item stands alone."""
    begin = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield slice(begin, i)
            begin, total = i, 0
        total += n
    if begin < len(lengths):
        yield slice(begin, len(lengths))


def text_groups(column: pa.Array, most: int = GROUP_CHARS) -> Iterator[tuple[slice, list[str]]]:
    """The texts of a column in groups of about ``most`` characters, each with its rows; null becomes empty.

    Only one group at a time stands in Python's memory.
    """
    for part in groups(pc.fill_null(pc.utf8_length(column), 0).to_pylist(), most):
        yield part, [t or "" for t in column[part].to_pylist()]


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``ids`` (token ids of the whole text) of every row.

    A null or empty text has no ids. Repeated rows are encoded each; other
    columns are ignored. The rank file (about 1 MB) is read on the driver and
    broadcast, so executors need no copy of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches):
        bpe = _from_shared(shared)
        for batch in batches:
            keys = batch.column(0)
            for part, texts in text_groups(batch.column(1)):
                ids, counts = bpe.encode(texts)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [keys[part.start : part.stop], pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))], [id_col, "ids"]
                )

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {source.dtypes[0][1]}, ids array<int>")


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of each row's ids (empty for null or no ids); it replaces a column of that name."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches):
        bpe = _from_shared(shared)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids_col)).fill_null([])
            counts = column.value_lengths().to_pylist()
            for part in groups(counts):
                own = column[part.start : part.stop]
                out = bpe.decode(own.flatten().to_numpy(zero_copy_only=False), counts[part])
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
