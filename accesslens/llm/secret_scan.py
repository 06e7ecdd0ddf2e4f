"""Find secrets in documents, and tell copied examples from live credentials.

Patterns find candidates. Whether one is worth keeping is a question about the
whole corpus: a key that many repositories of many owners hold was copied from
a manual, one that a single owner holds may open something, unless it stands in
a great many of the owner's repositories. So the hashes of all candidates are
counted by distinct repositories and owners. The values
themselves never leave the task that read them.

Base patterns always report their spans. The wider patterns (private key
blocks, signed web tokens, credentials in addresses, bearer headers) also match
examples in manuals; their spans stay unless the value is widely copied.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.key_filter import split_by_keys
from accesslens.session import stored

#: Kind, pattern, group that holds the value, least length of the value. The order of kinds breaks ties of spans.
BASE = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
WIDER = (
    ("private_key", re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----"), 0, 80),
    ("web_token", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"), 0, 30),
    ("address", re.compile(r"://[^\s/:@]{1,64}:([^\s/:@]{6,128})@"), 1, 6),
    ("bearer", re.compile(r"[Bb]earer ([A-Za-z0-9+/_.=-]{16,})"), 1, 16),
)
KINDS = (*BASE, *WIDER)
#: Held by at least this many distinct owners, a value counts as a widely copied example.
COPIED_OWNERS = 4
#: With fewer owners, it does so if each holds it in at least this many distinct repositories on average.
COPIED_REPOSITORIES = 100
SPANS = "array<struct<at:long,end:long,kind:int,value:binary>>"


def find_spans(text: str) -> list[tuple[int, int, int, bytes]]:
    """Start, end (exclusive, code points), kind number and hash of the value of each candidate, in order."""
    return sorted(
        (m.start(), m.end(), kind, hashlib.sha256(m[group].encode()).digest()[:16])
        for kind, (_, pattern, group, least) in enumerate(KINDS)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    )


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """Every row's id, owner, repository and candidate spans."""

    def run(batches):
        for batch in batches:
            spans = [[dict(zip(("at", "end", "kind", "value"), s)) for s in find_spans(t.as_py() or "")] for t in batch.column(3)]
            kind = pa.list_(pa.struct([("at", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("value", pa.binary())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, kind)], ["doc", "owner", "repository", "spans"])

    source = docs.select(
        F.col(id_col).alias("doc"), F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"), F.col(text_col).cast("string"),
    )
    return source.mapInArrow(run, f"doc {source.dtypes[0][1]}, owner string, repository string, spans {SPANS}")


def ownership(spans: DataFrame) -> DataFrame:
    """For each ``value``: its distinct ``owners`` and ``repositories``, and whether it is ``copied``; a null owner counts as one."""
    pairs = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = pairs.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    counts = owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    return counts.withColumn("copied", (F.col("owners") >= COPIED_OWNERS) | (F.col("repositories") >= COPIED_REPOSITORIES * F.col("owners")))


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id"
) -> DataFrame:
    """The id, ``found``, ``held`` and ``n_live`` of every row.

    ``found`` is an array of spans ``at``, ``end``, ``kind`` (a name) and
    ``base`` in order of start and kind; ``held`` has, for each of them, how many
    distinct ``owners`` and ``repositories`` hold its value; ``n_live`` counts
    those whose value is not widely copied. Null and empty texts have none; a value that starts
    nowhere else is live. Repeated rows are judged each; a repository that is
    listed twice counts once. Other columns are ignored.
    """
    rows = candidates(docs, id_col, text_col, owner_col, repository_col)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = rows.select("row", "owner", "repository", F.explode("spans").alias("s")).select("row", "owner", "repository", "s.*")
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    judged = spans.drop("owner", "repository").join(ownership(spans), "value")
    base = F.col("kind") < len(BASE)
    kept = judged.where(base | ~F.col("copied")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("at", "kind", "end", "owners", "repositories"))).alias("kept"),
        F.sum((~F.col("copied")).cast("long")).alias("n_live"),
    )
    span = lambda s: F.struct(s["at"].alias("at"), s["end"].alias("end"), names[s["kind"]].alias("kind"), (s["kind"] < len(BASE)).alias("base"))
    held = lambda s: F.struct(s["owners"].alias("owners"), s["repositories"].alias("repositories"))
    return rows.select("row", "doc").join(kept, "row", "left").select(
        F.col("doc").alias(id_col),
        F.coalesce(F.transform("kept", span), F.array().cast("array<struct<at:long,end:long,kind:string,base:boolean>>")).alias("found"),
        F.coalesce(F.transform("kept", held), F.array().cast("array<struct<owners:long,repositories:long>>")).alias("held"),
        F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"),
    )


def mask_spans(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    """The text with every span replaced; spans come in order, and those that overlap are masked as one."""
    parts, done = [], 0
    for at, end in spans:
        if at >= done or not parts:
            parts += text[done:at], mask
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and other columns stay, whatever their names.

    Each row is masked by the spans of its own text, also where ids repeat or are missing.
    """
    row = F.concat_ws(" ", F.sha2(docs["text"].cast("binary"), 256), docs["doc_id"])
    found = scan_secrets(docs.select(row.alias("found_in"), "doc_id", "text", "source"), "found_in", repository_col="doc_id")
    found = found.where(F.size("found") > 0).select("found_in", F.explode("found").alias("s"))
    spans = stored(found.groupBy("found_in").agg(F.array_sort(F.collect_set(F.struct("s.at", "s.end"))).alias("found_spans")), "secret-spans")
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            *columns, own = batch.columns
            some = own.is_valid()
            if pc.any(some).as_py():
                texts = zip(columns[at].filter(some), own.filter(some))
                masked = [mask_spans(t.as_py(), [(s["at"], s["end"]) for s in found.as_py()], mask) for t, found in texts]
                columns[at] = pc.replace_with_mask(columns[at], some, pa.array(masked, columns[at].type))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    # The id follows the digest's 64 characters and a space. Texts of other ids stay where they are.
    doc_id = F.coalesce(docs["doc_id"].cast("string"), F.lit(""))
    listed, others = split_by_keys(docs, doc_id, spans, F.expr("substring(found_in, 66)"))
    joined = listed.join(spans, row == spans["found_in"], "left").select(*[docs[c] for c in docs.columns], spans["found_spans"])
    return others.union(joined.mapInArrow(run, docs.schema))
