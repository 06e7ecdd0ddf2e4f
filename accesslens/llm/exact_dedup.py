"""Exact de-duplication against a minimal perfect hash of known digests.

Documents are equal when their SHA-256 digests without white space are. The
digests of documents already in the corpus (the history) are kept in an index:
they are dealt into buckets by their first bits, and each bucket numbers its n
digests 0 to n - 1 by a minimal perfect hash of a few bits a digest. The slot
of that number holds the full digest, and who won its group so far.

New documents are reduced to one row for each digest and looked up bucket by
bucket. The hash gives any digest some slot, so the bytes in the slot decide:
equal ones join the known group, which may get a better winner; the others
are not in the history and form groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.key_filter import split_by_keys
from accesslens.session import stored

#: Digests of a bucket on average, on the larger side. Digests are uniform, so no bucket is much larger.
BUCKET_DIGESTS = 1_000
BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256, as hex text, of a text without white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "").cast("binary"), 256)


def text_digests(docs: DataFrame, fresh: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``chars`` (code points of the text), ``digest`` (32 bytes) and the flag ``fresh`` of every row."""
    return docs.select(
        F.col(id_col).alias("doc"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("chars"),
        F.unhex(text_digest(F.col(text_col))).alias("digest"),
        fresh,
    )


class PerfectHash:
    """Numbers n distinct 32-byte digests 0 to n - 1.

    Level by level, digests are hashed to twice as many places as are left; a
    place that exactly one digest takes is marked, the others go on to the next
    level. A digest's number is the count of marks before its own.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        left = digests
        while len(left):
            size = 2 * len(left)
            at = self._place(left, len(self.levels), size)
            taken = np.bincount(at, minlength=size) == 1
            self.levels.append(taken)
            left = left[~taken[at]]
        marks = [int(x.sum()) for x in self.levels]
        self.before = [np.cumsum(x) - x + b for x, b in zip(self.levels, np.cumsum([0, *marks]))]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        """Another of the digest's four words on each level, mixed with the level."""
        word = digests[:, level % 4] ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        word = (word ^ word >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((word ^ word >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 where it is surely unknown."""
        out, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (taken, before) in enumerate(zip(self.levels, self.before)):
            at = self._place(digests[left], level, len(taken))
            out[left[taken[at]]] = before[at[taken[at]]]
            left = left[~taken[at]]
        return out


def _as_words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 4)


def look_up(history: pa.Table, new: pa.Table) -> pa.Table:
    """Of one bucket: the groups of both tables, each digest once, with its better winner."""
    known, wanted = _as_words(history["digest"]), _as_words(new["digest"])
    hashing = PerfectHash(known)
    slot_row = np.zeros(len(known), np.int64)  # the slots hold full digests and winners
    slot_row[hashing.slots(known)] = np.arange(len(known))
    at = hashing.slots(wanted)
    member = at >= 0
    member[member] = (known[slot_row[at[member]]] == wanted[member]).all(1)
    if member.any():
        of, joins = slot_row[at[member]], new.filter(pa.array(member))
        own = {k: history[k].to_pylist() for k in ("doc", "chars", "copies")}
        for i, doc, chars, copies in zip(of, *(joins[k].to_pylist() for k in ("doc", "chars", "copies"))):
            own["copies"][i] += copies
            if (chars, doc is not None, -(doc or 0)) > (own["chars"][i], own["doc"][i] is not None, -(own["doc"][i] or 0)):
                own["doc"][i], own["chars"][i] = doc, chars
        history = pa.table({"digest": history["digest"], **{k: pa.array(v, pa.int64()) for k, v in own.items()}})
    columns = ["digest", "doc", "chars", "copies"]
    return pa.concat_tables([history.select(columns), new.filter(pa.array(~member)).select(columns)])


def bucket_count(history: DataFrame, new: DataFrame) -> int:
    """As many buckets as the larger side needs, so that neither is dealt to a few tasks."""
    return max(1, -(-max(history.count(), new.count()) // BUCKET_DIGESTS))


def merge_groups(history: DataFrame, new: DataFrame) -> DataFrame:
    """Groups of the history and of new documents, merged through the index of the history."""
    buckets = bucket_count(history, new)
    bucket = F.pmod(F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long"), F.lit(buckets)).alias("bucket")

    def run(key: tuple, known: pa.Table, wanted: pa.Table) -> pa.Table:
        return look_up(known, wanted)

    deal = lambda df: df.select(bucket, "digest", F.col("doc").cast("long"), "chars", "copies").groupBy("bucket")
    return deal(history).cogroup(deal(new)).applyInArrow(run, "digest binary, doc long, chars long, copies long")


def digest_groups(rows: DataFrame) -> DataFrame:
    """One row for each digest: its winner (most code points, then smallest id, a null id last) and its number of copies."""
    best = F.max(F.struct("chars", F.col("doc").isNotNull().alias("named"), (-F.col("doc")).alias("first"), "doc"))
    return rows.groupBy("digest").agg(best.alias("best"), F.sum("times").alias("copies")).select("digest", "best.doc", "best.chars", "copies")


def find_exact_duplicates(docs: DataFrame, known: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the document that stays for its text.

    ``known`` is a condition on ``docs``: rows it holds for are the history
    that the index is built on, the others are looked up in it. It decides how
    the work is done, not the result; either part may be empty.

    Columns: the id (a whole number), ``keep_id``, ``group_size`` (rows of equal
    text), ``kept`` and ``text_sha256`` (hex digest of the text without white
    space). Of equal texts the one with most code points stays, then the
    smallest id. A null text counts as empty. A row that stands there twice is
    kept once; a null id stays only if no equal and as long text has an id.
    Other columns are ignored, whatever their names.
    """
    # Equal rows become one with a count: from here on no text moves, and no row is hot.
    fresh = (~F.coalesce(known, F.lit(False))).alias("fresh")
    rows = stored(
        text_digests(docs, fresh, id_col, text_col)
        .groupBy("digest", "doc", "chars")
        .agg(F.min("fresh").alias("fresh"), F.count("*").alias("times")),
        "digests",
    )
    history = stored(digest_groups(rows.where("NOT fresh")), "digest-history")
    merged = merge_groups(history, stored(digest_groups(rows.where("fresh")), "digest-new"))
    winners = merged.select("digest", F.col("doc").alias("keep_id"), F.col("chars").alias("keep_chars"), "copies")
    stays = F.col("doc").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars")) & (F.col("nth") == 1)
    return (
        rows.join(winners.hint("merge"), "digest")
        .withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
        .select(
            F.col("doc").alias(id_col),
            "keep_id",
            F.col("copies").alias("group_size"),
            stays.alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, known: Column) -> DataFrame:
    """``docs`` with one row for each text; columns as they were.

    Rows equal in ``doc_id`` and text are one document: one of them stays. Rows
    that share an id but not the text are judged each.
    """
    found = find_exact_duplicates(docs, known)
    documents = found.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("stays"), F.count("*").alias("times"))
    return keep_documents(docs, documents, text_digest)


def keep_documents(docs: DataFrame, documents: DataFrame, digest_of: Callable[[Column], Column]) -> DataFrame:
    """``docs`` without the ``documents`` that do not stay, and with one row of each that does.

    ``documents`` has a row for each ``doc_id`` and ``text_sha256`` (what
    ``digest_of`` makes of a text), whether it ``stays``, and how many ``times``
    it stands in ``docs``.
    """
    special = stored(documents.where("NOT stays OR times > 1"), "copies")

    def same(of: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(of["doc_id"]) & (digest_of(docs["text"]) == of["text_sha256"])

    # Most documents have an id that is not listed: their texts stay where they are. The list grows with the
    # documents, so it is merged with the others and never collected for a broadcast.
    listed, others = split_by_keys(docs, docs["doc_id"], special, special["doc_id"])
    alone = others.union(listed.join(special.hint("merge"), same(special), "left_anti"))
    repeated = special.where("stays")
    if repeated.isEmpty():
        return alone
    digest = "digest of " + " ".join(docs.columns)  # a name that no column has
    once = listed.join(repeated.hint("merge"), same(repeated), "left_semi").withColumn(digest, digest_of(F.col("text")))
    return alone.union(once.dropDuplicates(["doc_id", digest]).drop(digest))
