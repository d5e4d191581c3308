"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut twice, at units drawn from its id, and written as prefix, suffix,
middle (``psm``) or suffix, prefix, middle (``spm``), each part after its mark.
Units are characters, words or lines.

A wavelet matrix over the classes of a text's bytes counts the bytes of any
class before any place. Sums of these counts say how many units begin before a
place, and bisection on them finds where a given number of units ends, for all
texts of a slice at once. The step needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofsheet.llm.words import NON_BLANK, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# What begins at a byte, as bits of its class.
UNITS = {"character": 1, "word": 2, "line": 4}
OUTPUT = "struct<text: string, form: string, units: long, prefix_units: long, middle_units: long>"


class ClassCounts:
    """Wavelet matrix over small integers, its bits packed into 64-bit words."""

    def __init__(self, classes: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before))
            classes = np.concatenate([classes[~ones], classes[ones]])
        self.size = len(classes)

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` classes equal ``symbol``."""
        rows = np.append(places, 0)
        for bit, words, before in self.levels:
            word, rest = rows >> 6, (rows & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            rows = self.size - before[-1] + ones if symbol >> bit & 1 else rows - ones
        return rows[:-1] - rows[-1]


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, the sum of the :data:`UNITS` that begin there."""
    first = offsets[:-1][offsets[1:] > offsets[:-1]]
    solid, after_blank, after_line = NON_BLANK[data], np.ones(len(data), bool), np.zeros(len(data), bool)
    after_blank[1:] = ~solid[:-1]
    after_line[1:] = data[:-1] == ord("\n")
    after_blank[first] = after_line[first] = True
    return ((data & 0xC0) != 0x80) + 2 * (solid & after_blank).astype(np.uint8) + 4 * after_line.astype(np.uint8)


class UnitPlaces:
    """Finds units in a slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str):
        classes = byte_classes(data, offsets)
        self.counts = ClassCounts(classes, 3)
        self.symbols = [int(s) for s in np.flatnonzero(np.bincount(classes, minlength=8)) if s & UNITS[unit]]
        self.start, self.end = offsets[:-1], offsets[1:]

    def begun(self, places: np.ndarray) -> np.ndarray:
        """How many units begin before each place of the slice."""
        return sum((self.counts.rank(s, places) for s in self.symbols), np.zeros(len(places), np.int64))

    def after(self, units: np.ndarray) -> np.ndarray:
        """Where each text's first ``units`` units end, which is where the next one begins."""
        wanted = self.begun(self.start) + units
        low, high = self.start.copy(), self.end.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.begun(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def fill_in_middle(docs: DataFrame, unit: str = "character", plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1,
                   text_col: str = "text", id_col: str = "doc_id", out: str = "fim") -> DataFrame:
    """Add the struct ``out``: text (rearranged), form, units, prefix_units and middle_units.

    The draws depend on ``seed`` and the id alone, so rows with equal ids are
    cut alike; a null id counts as an empty one. Empty texts, texts that hold
    one of the marks and ``plain_percent`` of all others stay as they are: form
    ``plain``, without prefix_units and middle_units. A null text stays null,
    with no units. An input column named ``out`` gives way.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    @F.arrow_udf(OUTPUT)
    def rearrange(texts: pa.Array, one: pa.Array, two: pa.Array, plain: pa.Array, suffix_first: pa.Array) -> pa.Array:
        one, two, plain, suffix_first = (x.to_numpy(zero_copy_only=False) for x in (one, two, plain, suffix_first))
        written, forms, counts = [], [], []
        for low, high, data, offsets in slices(texts):
            places = UnitPlaces(data, offsets, unit)
            units = places.begun(offsets[1:]) - places.begun(offsets[:-1])
            cuts = np.sort([one[low:high] % (units + 1), two[low:high] % (units + 1)], axis=0)
            ends = [places.after(cut) for cut in cuts]
            body = data.tobytes()
            for i in range(high - low):
                start, left, right, end = offsets[i], ends[0][i], ends[1][i], offsets[i + 1]
                text = body[start:end]
                if not text or plain[low + i] % 100 >= 100 - plain_percent or any(m in text for m in marks):
                    written.append(text)
                    forms.append("plain")
                    continue
                parts = [marks[0] + body[start:left], marks[1] + body[right:end], marks[2] + body[left:right]]
                swap = suffix_first[low + i] % 100 < suffix_first_percent
                written.append(b"".join([parts[1], parts[0], parts[2]] if swap else parts))
                forms.append("spm" if swap else "psm")
            counts.append(np.stack([units, cuts[0], cuts[1] - cuts[0]]))
        known = texts.is_valid().to_numpy(zero_copy_only=False)
        counts = np.concatenate(counts, axis=1) if counts else np.zeros((3, 0), np.int64)
        as_is = np.array([form == "plain" for form in forms], bool)
        text = pa.array([t if k else None for t, k in zip(written, known, strict=True)], pa.binary()).view(pa.string())
        return pa.StructArray.from_arrays(
            [text, pa.array(forms, pa.string()), pa.array(counts[0]), pa.array(counts[1], mask=as_is), pa.array(counts[2], mask=as_is)],
            names=["text", "form", "units", "prefix_units", "middle_units"])

    return docs.withColumn(out, rearrange(F.col(text_col), *draws))


def restore(text: Column, form: Column) -> Column:
    """The original text, from its rearranged one and its form."""
    def part(source: Column, mark: str, number: int) -> Column:
        return F.split_part(source, F.lit(mark), F.lit(number))

    opening = F.lit(len(PREFIX) + 1)
    rest, middle = part(text, MIDDLE, 1), part(text, MIDDLE, 2)
    prefix_first = F.concat(F.substr(part(rest, SUFFIX, 1), opening), middle, part(rest, SUFFIX, 2))
    suffix_first = F.concat(part(rest, PREFIX, 2), middle, F.substr(part(rest, PREFIX, 1), opening))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(text)
