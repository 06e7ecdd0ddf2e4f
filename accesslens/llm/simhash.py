"""Near-duplicate documents by SimHash fingerprints and deletion variants.

Fingerprints that differ in at most three of 64 bits link. Cut into two halves,
one half then differs in at most one bit. So every fingerprint is indexed under
its halves, and under each half with one bit left out (a wildcard); an equality
join on these keys finds every link, and the distance is checked on each pair
found. For a wildcard only fingerprints with the bit set meet those without, so
no pair comes up at every wildcard of a half that it shares.

Very many fingerprints can share a half. So each key also holds a segment of the
other half, cut into one more segment than bits may differ there.

The search runs over distinct fingerprints: a large group of copies is one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.exact_dedup import keep_documents
from accesslens.session import stored

TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Words of a text are hashed in groups of this many, which bounds memory for very long texts.
GROUP_WORDS = 500_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().translate(TO_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n, hashed = len(words) - size + 1, xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, GROUP_WORDS):
        part = words[at : at + GROUP_WORDS + size - 1]
        values = [hashed(b" ".join(s), 42) for s in zip(*(part[i:] for i in range(size)))]
        ones += np.unpackbits(np.array(values, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (the id) and ``fp`` (the fingerprint as a signed long) of every row."""

    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc", "fp"])

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"doc {source.dtypes[0][1]}, fp long")


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` (3 or fewer) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find links of at most 3 differing bits")
    # Variants 0 to 63 leave that bit out of its half; 64 and 65 are the whole halves. An equal half leaves three
    # bits to the other one, so one of its four segments is equal; a half that differs in one bit leaves two, so one
    # of three is. The key holds 32 bits of the half, up to 11 of the segment, and the numbers of variant and segment.
    variants = distinct.select("fp", F.explode(F.expr("sequence(0, 65)")).alias("variant")).selectExpr(
        "fp", "variant", "IF(variant < 64, variant div 32, variant - 64) AS h", "IF(variant < 64, 11, 8) AS width",
        "IF(variant < 64, CAST(shiftrightunsigned(fp, variant) & 1 AS INT), -1) AS bit",
    ).selectExpr(
        "fp", "variant", "width", "bit", "shiftrightunsigned(fp, 32 * (1 - h)) & 4294967295L AS other",
        "shiftrightunsigned(fp, 32 * h) & 4294967295L & IF(bit < 0, -1L, ~shiftleft(1L, variant % 32)) AS rest",
        "explode(sequence(0, IF(bit < 0, 3, 2))) AS segment",
    )
    shared = "rest | shiftleft(shiftrightunsigned(other, width * segment) & (shiftleft(1L, width) - 1), 32)"
    index = variants.selectExpr("fp", "bit", f"{shared} | shiftleft(CAST(4 * variant + segment AS BIGINT), 43) AS key")
    left = index.where("bit < 1").select(F.col("fp").alias("a"), "key", "bit")
    right = index.where("bit <> 0").select(F.col("fp").alias("b"), "key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (
        left.join(right.hint("merge"), "key")
        .where(near & ((F.col("bit") == 0) | (F.col("a") < F.col("b"))))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over links, its own included.
    Null, empty and blank texts have fingerprint zero and link like others.
    Texts of fewer words than a shingle are hashed whole. Repeated rows share a
    component. A null id gets a component id like any other, and names none
    unless all ids of the component are null. Other columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc").alias("least"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    # Every side of these joins grows with the documents, so none is broadcast.
    linked = distinct.join(roots.hint("merge"), distinct["fp"] == roots["node"])
    components = linked.groupBy("root").agg(F.min("least").alias("component"))
    named = linked.join(components.hint("merge"), "root").select("fp", "component")
    # Fingerprints without a link keep the smallest id of their own copies.
    classes = distinct.join(named.hint("merge"), "fp", "left").select("fp", F.coalesce("component", "least").alias("component_id"))
    return rows.join(classes.hint("merge"), "fp").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def whole_digest(text: Column) -> Column:
    """SHA-256, as hex text, of a text as it is; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one of smallest ``doc_id``.

    A document is an id and a text, so rows that share an id are judged each. Of
    equal ids the smallest digest of the text stays, and a row without an id
    only where no row of the group has one.
    """
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", whole_digest(F.col("text")).alias("text_sha256"))
    groups = near_duplicates(docs.select(document.alias("document"), "text"), shingle, max_bits, "document")
    documents = groups.groupBy("document").agg(F.max(F.expr("document = component_id")).alias("stays"), F.count("*").alias("times"))
    return keep_documents(docs, documents.select("document.*", "stays", "times"), whole_digest)
