"""Best-fit packing of tokenized documents into training sequences.

The plan is made from the histogram of piece lengths, not from the pieces:
longest first, the pieces of a length go into the sequences with the least room
that still fits them, a whole group of equally full sequences at a time. The
histogram has at most one row a length, so planning takes the same memory for
any corpus.

The planned slots are then listed by length and rank, every piece gets a rank
among those of its length, and the two meet in an equality join.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from codecs import charmap_decode
from functools import lru_cache
from pathlib import Path
from string import punctuation
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from accesslens.llm.byte_bpe import text_groups
from accesslens.session import stored

END_OF_DOCUMENT = 1
#: Texts are tokenized in groups of about this many characters.
GROUP_CHARS = 500_000
#: Each time this many words have been met, those not among them are forgotten and tokenized again when met.
KNOWN_WORDS = 180_000
#: Parts of words beyond this many are forgotten.
KNOWN_PARTS = 50_000
#: Longer words are tokenized each time.
KNOWN_CHARS = 100
#: Slots that are listed together.
SLOT_CHUNK = 10_000
#: Control characters that Python splits words at and the tokenizer does not.
ODD_BLANKS = "\x1c\x1d\x1e\x1f"


#: Byte-level vocabularies write printable bytes as themselves and the others as the characters from U+0100 on, in order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
BYTE_CHARACTERS = "".join(_OTHERS.get(b, chr(b)) for b in range(256))


class Parts(dict):
    """Ids of what the tokenizer must normalize and split itself, tokenized when first met."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(part) <= KNOWN_CHARS:
            self[part] = ids
        return ids


class Words(dict):
    """Ids of words as they stand between white space, put together from their parts when first met."""

    def __init__(self, parts: Parts):
        self.parts, self.split_letters, self.older = parts, parts.tokenizer.model.tokenize, {}

    def age(self) -> None:
        """Forget the words not met since the last call; the others are still known."""
        self.older.clear()
        self.older.update(self)
        self.clear()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.encode(word)
        if len(word) <= KNOWN_CHARS:
            self[word] = ids
        return ids

    def encode(self, word: str) -> bytes:
        core = word.strip(punctuation)
        letters = core.lower()
        # The tokenizer never joins letters and punctuation, but for an apostrophe before letters. A few
        # letters are more than letters once lower-cased and composed, and would join what follows.
        if not (core.isalpha() and (core.isascii() or "\u03a3" not in core and normalize("NFC", letters).isalpha())):
            return self.parts[word]
        if letters == word:
            return self.encode_letters(letters)
        at = word.index(core)
        if at and word[at - 1] == "'":
            return self.parts[word]
        ids = self.get(letters) or self.older.get(letters) or self.encode_letters(letters)
        if at:
            ids = self.parts[word[:at]] + ids
        if len(word) > at + len(core):
            ids += self.parts[word[at + len(core) :]]
        return ids

    def encode_letters(self, letters: str) -> bytes:
        # Composed lower-case letters of the common alphabets need no normalizing or splitting first.
        if not letters.isascii():
            if max(letters) >= "\u0530" or not is_normalized("NFC", letters):
                return self.parts[letters]
            letters = charmap_decode(letters.encode(), "strict", BYTE_CHARACTERS)[0]
        return array("I", [t.id for t in self.split_letters(letters)]).tobytes()


class WordTokenizer:
    """Token ids of texts, by a tokenizer that never joins words across white space."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.parts = Parts(tokenizer)
        self.words = Words(self.parts)

    def forget(self) -> None:
        """Give the memory of known words back."""
        self.words.clear()
        self.words.older.clear()
        self.parts.clear()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian unsigned 32-bit numbers."""
        if any(c in text for c in ODD_BLANKS):
            return self.parts.encode(text)
        if len(self.words) > KNOWN_WORDS:
            self.words.age()
        if len(self.parts) > KNOWN_PARTS:
            self.parts.clear()
        if text.isascii():
            text = text.lower()  # fewer words to know
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _from_shared(shared) -> WordTokenizer:
    """The worker's tokenizer, built once from the broadcast definition."""
    return WordTokenizer(shared.value)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, most: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents as pieces of at most ``most`` tokens, each document ending in token 1.

    Columns: the id, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). A null
    or empty text is one piece with just the end token. Only documents of more
    than ``most`` tokens are cut. The tokenizer file (about 2 MB) is read on the
    driver and broadcast. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end, width = np.array([END_OF_DOCUMENT], "<u4").tobytes(), 4 * most

    def run(batches):
        tokenizer = _from_shared(shared)
        for batch in batches:
            for part, texts in text_groups(batch.column(1), GROUP_CHARS):
                rows, ids = [], []
                for i, text in enumerate(texts, part.start):
                    data = tokenizer.encode(text) + end
                    for n, at in enumerate(range(0, len(data), width)):
                        ids.append(data[at : at + width])
                        rows.append((i, n, at // 4, len(ids[-1]) // 4))
                of, piece, start, length = map(pa.array, np.array(rows, np.int64).T.copy())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), piece.cast(pa.int32()), start, length, pa.array(ids, pa.binary())],
                    [id_col, "piece", "start", "length", "ids"],
                )
        tokenizer.forget()  # the worker goes on to other tasks

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {source.dtypes[0][1]}, piece int, start long, length long, ids binary")


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Returns runs of slots (length, first rank, how many, first sequence,
    offset): the pieces of that length with these ranks take one place each in
    consecutive sequences, all at the same offset.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
    rooms: list[int] = []  # the same amounts, sorted
    plan, opened = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                free = rooms[at]
                first, many = room[free].pop()
                take = min(many, left)
                if take < many:
                    room[free].append((first + take, many - take))
                elif not room[free]:
                    del room[free], rooms[at]
            else:
                free, first = capacity, opened
                # Sequences are opened for all that is left, as many to one as fit.
                take = -(-left // (capacity // length))
                opened += take
            plan.append((length, rank, take, first, capacity - free))
            rank, left = rank + take, left - take
            if rest := free - length:
                if rest not in room:
                    room[rest] = []
                    insort(rooms, rest)
                room[rest].append((first, take))
    return plan


def pack(pieces: DataFrame, order_by: list[str], capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each in a sequence of at most ``capacity`` tokens.

    Sequences are filled from offset 0 without gaps. ``pieces`` needs a column
    ``length`` (1 to ``capacity``) and should be a stored table, as it is read
    twice; ``order_by`` names columns that tell its rows apart. Rows equal in
    them get a place each. An empty table stays empty.
    """
    spark = pieces.sparkSession
    # Ranks are counted in shares of a length, so that no length is sorted in one task.
    shares = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(*order_by), F.lit(shares)).cast("int"))
    sizes = dealt.groupBy("length", "share").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    sizes = stored(sizes.withColumn("before", before), "length-histogram")
    histogram = {r["length"]: r["many"] for r in sizes.groupBy("length").agg(F.sum("count").alias("many")).collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")

    runs = spark.createDataFrame(plan_packing(histogram, capacity), "length long, rank long, many long, sequence_id long, offset long")
    # A long run is listed in chunks that can go to different tasks.
    chunks = runs.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("many") - 1, F.lit(SLOT_CHUNK)))).repartition(shares)
    i = F.explode(F.sequence("chunk", F.least(F.col("chunk") + SLOT_CHUNK, "many") - 1))
    slots = chunks.withColumn("i", i).select(
        "length", (F.col("rank") + F.col("i")).alias("rank"), (F.col("sequence_id") + F.col("i")).alias("sequence_id"), "offset"
    )

    nth = F.row_number().over(Window.partitionBy("length", "share").orderBy(*order_by))
    ranked = dealt.withColumn("nth", nth).join(sizes.select("length", "share", "before"), ["length", "share"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("nth") - 1)
    # There are as many slots as pieces, though the runs they are listed from look small to the planner.
    return ranked.join(slots.hint("merge"), ["length", "rank"]).select(*pieces.columns, "sequence_id", "offset")
