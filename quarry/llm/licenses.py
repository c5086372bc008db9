"""License notices in documents: which one, how much of it, and where.

The word triples of every template are winnowed, so that a few fingerprints stand for it, and indexed. A
document's triples are looked up in that index; hits that lie on one diagonal, as when the
template was laid over the text there, make a candidate. Template and text are then aligned
word by word in a narrow band around the diagonal, which allows for words added, changed or left out. Where
notices overlap, the one that matches most words of its template and misses fewest is reported.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.notices import TEMPLATES
from quarry.llm.words import LOWER, hash_ranges, ngrams, runs, slices, text_bytes
from quarry.operators.skew import spread_input
from quarry.sources.tables import table_path

GRAM, WINNOW = 3, 4
# Words by which a notice may shift against its template: a quarter of its length, up to this many.
BAND = 12
COVERAGE = 0.8


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, byte range and first number of the runs of letters and digits, without regard to case."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    solid = ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128)
    start, end, first = runs(solid, offsets)
    return hash_ranges(data, start, end), start, end, first


def winnowed(grams: np.ndarray) -> np.ndarray:
    """Positions of the least hash in every WINNOW neighbouring ones."""
    views = np.lib.stride_tricks.sliding_window_view(grams, min(WINNOW, len(grams)))
    return np.unique(np.arange(len(views)) + views.argmin(1))


@dataclass
class Template:
    """One notice as word hashes, with the phrases that must stand in a text word for word."""

    name: str
    words: np.ndarray
    phrases: list[np.ndarray]

    @property
    def band(self) -> int:
        return min(BAND, len(self.words) // 4)

    def may_match(self, text: np.ndarray) -> bool:
        """Whether ``text`` holds all phrases."""
        return all((ngrams(text, len(p)) == ngrams(p, len(p))).any() for p in self.phrases)


def template_index(templates: dict[str, list[str]]) -> tuple[list[Template], np.ndarray, np.ndarray, np.ndarray]:
    """All templates; and the fingerprints in order, each with its template and position."""
    hashed = lambda text: _words(pa.array([text]))[0]
    known = [Template(name, hashed(text), [hashed(p) for p in re.findall(r"\{(.+?)\}", text)]) for name, texts in templates.items() for text in texts]
    entries = []
    for number, template in enumerate(known):
        grams = ngrams(template.words, GRAM)
        entries += [(grams[at], number, at) for at in winnowed(grams)]
    entries.sort()
    prints, of, at = zip(*entries, strict=True)
    return known, np.array(prints, np.uint64), np.array(of), np.array(at)


def align(template: np.ndarray, text: np.ndarray, diagonal: int, band: int = BAND) -> list[int]:
    """Words of ``text`` matched in order by a longest common subsequence near the diagonal."""
    low = max(0, diagonal - band)
    part = text[low : max(0, diagonal + len(template) + band)]
    best = np.zeros((len(template) + 1, len(part) + 1), np.int32)
    column = np.arange(len(part)) + low - diagonal
    for i, word in enumerate(template):
        near = np.abs(column - i) <= band
        step = np.where(near & (part == word), best[i, :-1] + 1, best[i, 1:])
        best[i + 1, 1:] = np.maximum.accumulate(np.maximum(step, best[i, 1:]))
    i, j, matched = len(template), len(part), []
    while i and j and best[i, j]:
        if best[i, j] == best[i, j - 1]:
            j -= 1
        elif best[i, j] == best[i - 1, j]:
            i -= 1
        else:
            i, j = i - 1, j - 1
            matched.append(j + low)
    return matched[::-1]


def _notices(text: np.ndarray, template: Template, diagonals: list[int], coverage: float) -> Iterator[tuple[int, str, float, int, int]]:
    """Matched less missing words, name, coverage, first and last word of each place where ``text`` follows ``template``."""
    last = None
    for diagonal in sorted(diagonals):
        if last is not None and diagonal - last <= template.band:
            continue  # the alignment there has seen this one
        last = diagonal
        around = text[max(0, diagonal - template.band) : diagonal + len(template.words) + template.band]
        matched = align(template.words, text, diagonal, template.band) if template.may_match(around) else []
        if matched and len(matched) >= coverage * len(template.words) and template.may_match(text[matched[0] : matched[-1] + 1]):
            yield 2 * len(matched) - len(template.words), template.name, len(matched) / len(template.words), matched[0], matched[-1]


def best_apart(notices: list[tuple]) -> list[tuple]:
    """The notices that no better one overlaps, in order of place; better is more matched than missing words, then coverage, place and name."""
    kept: list[tuple] = []
    for notice in sorted(notices, key=lambda n: (-n[0], -n[2], n[3], n[1])):
        at = bisect(kept, notice[3], key=lambda n: n[3])
        if (not at or kept[at - 1][4] < notice[3]) and (at == len(kept) or notice[4] < kept[at][3]):
            kept.insert(at, notice)
    return kept


def _found(batches: Iterator[pa.RecordBatch], templates: dict[str, list[str]], coverage: float) -> Iterator[pa.RecordBatch]:
    known, prints, of, at = template_index(templates)
    for batch in slices(batches):
        hashes, start, end, first = _words(batch.column("text"))
        grams = ngrams(hashes, GRAM)
        place = np.flatnonzero(np.isin(grams, prints))
        low, high = np.searchsorted(prints, grams[place]), np.searchsorted(prints, grams[place], "right")
        candidates = defaultdict(lambda: defaultdict(list))
        for p, a, b, doc in zip(place.tolist(), low.tolist(), high.tolist(), (np.searchsorted(first, place, "right") - 1).tolist(), strict=True):
            for entry in range(a, b):
                candidates[doc][int(of[entry])].append(p - int(first[doc]) - int(at[entry]))
        _, offsets = text_bytes(batch.column("text"))
        rows = []
        for doc, hits in candidates.items():
            text = hashes[first[doc] : first[doc + 1]]
            notices = [n for number, diagonals in hits.items() for n in _notices(text, known[number], diagonals, coverage)]
            for _, name, share, a, b in best_apart(notices):
                rows.append((doc, name, share, int(start[first[doc] + a] - offsets[doc]), int(end[first[doc] + b] - offsets[doc])))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64())]
            + [pa.array(c, pa.int64()) for c in columns[3:]],
            ["doc_id", "license", "coverage", "start", "end"],
        )


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, license, coverage, start, end): one row for each notice found in ``docs`` (doc_id, text).

    ``coverage`` is the share of the template's words found in order; ``start`` and ``end`` are bytes of the
    UTF-8 text. Notices of one text do not overlap. Null and empty texts have none; other columns are ignored.
    A template has three words at least; what it puts in braces must stand in the text word for word.
    """
    templates = templates or TEMPLATES
    texts = spread_input(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")))
    return texts.mapInArrow(
        lambda b: _found(b, templates, coverage), "doc_id long, license string, coverage double, start long, end long"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of all documents."""
    return find_licenses(spark.read.parquet(table_path(data_dir, "documents")))
