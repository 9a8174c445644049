"""Rearranges documents so that a model learns to fill in text between a prefix and a suffix.

Where each text is cut, and in which order its parts follow, is drawn from a hash of
its id, by Spark expressions. The cutting itself works on Arrow arrays: texts become
lists of code points, each point's place in its text decides its part, and the parts
are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text whose code points are in memory at a time; each takes about 40 bytes there.
BLOCK = 1 << 21


def rearranged(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    Two cuts, equally likely anywhere among the ``n`` code points of a text, part
    it into prefix, middle and suffix. ``plain`` percent of the texts stay as they
    are, with null lengths, as do empty texts and those that hold a marker. Of the
    others, ``suffix_first`` percent have the form ``spm``, suffix before prefix,
    and the rest ``psm``. A null text counts as empty, a null id as empty text
    in the draw. Rows with the same id and text give the same output. Other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    number = lambda i: F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long")
    cut = docs.select("doc_id", text.alias("text"), drawn.alias("drawn")).withColumn("n", F.length("text").cast("long"))
    cuts = [number(0) % (F.col("n") + 1), number(1) % (F.col("n") + 1)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    stays = (F.col("n") == 0) | marked | (number(2) % 100 >= 100 - plain)
    form = F.when(stays, "plain").when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = cut.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    parted = F.col("form") != "plain"
    return cut.select(
        "doc_id", "n", "form",
        F.when(parted, F.col("first")).alias("prefix_chars"),
        F.when(parted, F.col("second") - F.col("first")).alias("middle_chars"),
        _arranged("text", "form", "first", "second").alias("output"),
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``rearranged`` turned into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda i: F.get(parts, i)
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


@F.arrow_udf(T.StringType())
def _arranged(text: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    return arranged(text, form, first, second)


def arranged(text: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Each text in its ``form``, cut after ``first`` and ``second`` code points. No value may be null."""
    prefix, middle, suffix = parts(text, first, second)
    join = lambda *pieces: pc.binary_join_element_wise(*pieces, "")
    kind = pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm"))
    return pc.case_when(kind, join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), text)


def parts(text: pa.Array, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of every text."""
    spans, owner = _spans(text)
    # Code points of the same text before each span.
    before = np.concatenate([[0], np.cumsum(pc.utf8_length(spans).to_numpy())])[:-1]
    first_span = np.searchsorted(owner, np.arange(len(text) + 1))
    before = before - before[first_span[owner]]
    cuts = [np.asarray(c)[owner] - before for c in (first, second)]
    found = [_span_parts(spans.slice(a, b - a), *(c[a:b] for c in cuts)) for a, b in _blocks(spans)]
    whole = []
    for role in range(3):
        pieces = pa.concat_arrays([f[role] for f in found] or [pa.array([], pa.string())])
        whole.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(first_span, pa.int32()), pieces), ""))
    return whole


def _bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts and ends in the array's bytes, and those bytes."""
    _, offsets, data = text.buffers()
    places = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int32)
    return places, np.frombuffer(data or b"", np.uint8)


def _spans(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts, long ones in several spans of at most ``BLOCK`` bytes, and the text of each span."""
    places, data = _bytes(text)
    starts, owner = [], []
    for i, (start, end) in enumerate(zip(places[:-1].tolist(), places[1:].tolist())):
        while True:
            starts.append(start)
            owner.append(i)
            start += BLOCK
            if start >= end:
                break
            while data[start] & 0xC0 == 0x80:  # inside a code point
                start -= 1
    offsets = np.array([*starts, places[-1]], np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)), np.array(owner, np.int64)


def _blocks(spans: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of spans that hold about ``BLOCK`` bytes each."""
    places, _ = _bytes(spans)
    start = 0
    while start < len(spans):
        end = max(start + 1, int(np.searchsorted(places, places[start] + BLOCK, "right")) - 1)
        yield start, min(end, len(spans))
        start = end


def _units(text: pa.Array) -> pa.ListArray:
    """Every text as the list of its code points, which share its bytes."""
    places, data = _bytes(text)
    starts = np.flatnonzero((data[places[0] : places[-1]] & 0xC0) != 0x80) + places[0]
    points = np.append(starts, places[-1]).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(points), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, places), pa.int32()), units)


def _span_parts(text: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """The code points before ``first``, from there to ``second``, and from there on, joined for each text."""
    lists = _units(text)
    units, parent = lists.flatten(), pc.list_parent_indices(lists)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets, parent).cast(pa.int64()))
    after = [pc.greater_equal(ordinal, pc.take(pa.array(cut), parent)) for cut in (first, second)]
    joined = []
    for role in (pc.invert(after[0]), pc.and_not(after[0], after[1]), after[1]):
        places = np.searchsorted(pc.filter(parent, role).to_numpy(), np.arange(len(text) + 1))
        joined.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(places, pa.int32()), pc.filter(units, role)), ""))
    return joined
