"""Fill-in-the-middle: documents rearranged so that a model learns to write what stands between two parts.

A text is cut into prefix, middle and suffix at random places between words.
The middle moves to the end, and markers say which part is which. All rows of
a batch are worked on together as Arrow arrays: texts become lists of units,
the units are flattened, numbered within their text and dealt to the three
parts by number, and each part is joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.byte_bpe import groups

#: A word with the white space before it, or white space at the end of a text.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Stands between units while they are split; no UTF-8 text has this byte.
CUT = b"\xff"
#: Texts are rearranged in groups of about this many characters, which bounds a worker's memory.
GROUP_CHARS = 2_000_000


def split_parts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix (binary).

    The cuts are the remainders of ``first`` and ``second`` by the number of places there are.
    """
    lists = pc.split_pattern(pc.replace_substring_regex(texts.cast(pa.binary()), UNIT, b"\\0" + CUT), CUT)
    units, text = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    counts = lists.value_lengths().to_numpy()  # what follows the last cut is an empty unit more
    ordinal = np.arange(len(units)) - (np.cumsum(counts) - counts)[text]
    cuts = np.sort(np.stack([first % counts, second % counts]), 0)
    role = (ordinal >= cuts[0][text]).astype(np.int8) + (ordinal >= cuts[1][text])
    parts = []
    for r, many in enumerate((cuts[0], cuts[1] - cuts[0], counts - cuts[1])):
        offsets = pa.array(np.concatenate([[0], np.cumsum(many)]), pa.int32())
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(pa.array(role == r))), b""))
    return counts - 1, parts


def rearrange(texts: pa.Array, draws: list[np.ndarray], share: int, suffix_first: int) -> list[pa.Array]:
    """Units, form, characters of prefix and of middle, and the rearranged text of each text (none null)."""
    n, (prefix, middle, suffix) = split_parts(texts, draws[0], draws[1])
    marked = pc.match_substring_regex(texts, b"|".join([PREFIX, SUFFIX, MIDDLE]).decode())
    plain = pc.or_(pa.array((n == 0) | (draws[2] % 100 >= share)), marked)
    swapped = pa.array(draws[3] % 100 < suffix_first)
    form = pc.if_else(plain, "plain", pc.if_else(swapped, "spm", "psm"))
    ordered = pc.if_else(
        swapped,
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b""),
    )
    chars = [pc.if_else(plain, None, pc.utf8_length(part.cast(pa.string())).cast(pa.int64())) for part in (prefix, middle)]
    return [pa.array(n.astype(np.int64)), form, *chars, pc.if_else(plain, texts.cast(pa.binary()), ordered).cast(pa.string())]


def fill_in_middle(
    docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's id and ``output``, rearranged for ``share`` percent of the documents.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle; ``suffix_first`` percent of those rearranged) or ``plain``: the text
    as it was. Plain are also empty texts (null counts as empty) and those that
    hold a marker themselves. ``units`` is the number of units, ``prefix_chars``
    and ``middle_chars`` are null for plain ones.

    All is drawn from a hash of seed and id, so a repeated run gives the same
    result, and rows of one id are cut alike if their texts are alike. A null
    id is drawn for like an empty one. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw {i}") for i in range(4)]

    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("")
            drawn = [c.to_numpy() for c in batch.columns[2:]]
            for part in groups(pc.utf8_length(texts).to_pylist(), GROUP_CHARS):
                columns = rearrange(texts[part], [d[part] for d in drawn], share, suffix_first)
                yield pa.RecordBatch.from_arrays([ids[part], *columns], [id_col, "units", "form", "prefix_chars", "middle_chars", "output"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"), *draws)
    return source.mapInArrow(
        run, f"`{id_col}` {source.dtypes[0][1]}, units long, form string, prefix_chars long, middle_chars long, output string"
    )


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged. Texts with markers are plain, so the markers found are those put in."""
    parts = F.split(output, "<[PSM]>")  # nothing, then the parts in their order
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
