"""Token ids of whole documents from a tokenizer that is asked once for each distinct unit of text.

Tokenizers whose merges cannot cross certain positions give the same ids for a text and for
its units one after the other. The units repeat far more often than the texts, so a task keeps the
ids of those it has met. Documents for which the rule might not hold are encoded as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quarry.llm.words import LOWER, hash_ranges, ragged, text_bytes

# Distinct units a task remembers before it starts anew, which bounds its memory.
UNITS_KEPT = 500_000


class UnitEncoder:
    """Encodes Arrow text columns through ``encode``, a function from strings to their lists of ids.

    ``cut(data, offsets)`` gives start and end of every unit and each document's first unit;
    documents that hold one of the byte strings ``whole`` are encoded in one piece.
    """

    def __init__(self, encode: Callable, cut: Callable, whole: tuple[bytes, ...], known: dict[str, list[int]] | None = None, lower: bool = False):
        self.encode, self.cut, self.whole, self.given = encode, cut, whole, known or {}
        self.lower = lower  # for tokenizers that do not tell A from a
        self._forget()

    def _forget(self) -> None:
        self.keys, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.size, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        ids = self.encode(units)
        for i, unit in enumerate(units if self.given else ()):
            ids[i] = self.given.get(unit, ids[i])
        size = np.array([len(x) for x in ids], np.int64)
        flat = np.fromiter((t for x in ids for t in x), np.int32, int(size.sum()))
        self.first = np.concatenate((self.first, len(self.pool) + np.cumsum(size) - size))
        self.entry = np.concatenate((self.entry, np.arange(len(self.size), len(self.size) + len(size))))
        self.size, self.pool = np.concatenate((self.size, size)), np.concatenate((self.pool, flat))
        self.keys = np.concatenate((self.keys, keys))
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.entry = self.keys[order], self.entry[order]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offset of each text's first id. A null counts as empty."""
        data, offsets = text_bytes(texts)
        data = LOWER[data] if self.lower else data
        start, end, first = self.cut(data, offsets)
        distinct, where, back = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            if len(self.keys) > UNITS_KEPT:
                self._forget()
                new[:] = True
            self._learn(distinct[new], [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(start[where[new]], end[where[new]], strict=True)])
            at = np.searchsorted(self.keys, distinct)
        entry = self.entry[at][back]
        size = self.size[entry]
        ids = self.pool[ragged(self.first[entry], size)]
        ends = np.concatenate(([0], np.cumsum(size)))[first]
        return self._with_whole(texts, data, offsets, ids, ends)

    def _with_whole(self, texts, data, offsets, ids, ends):
        joined = data.tobytes()
        special = set()
        for mark in self.whole:
            at = joined.find(mark)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, "right")) - 1
                special.add(row)
                at = joined.find(mark, int(offsets[row + 1]))
        if not special:
            return ids, ends
        parts = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for row in special:
            parts[row] = np.array(self.encode([texts[row].as_py() or ""])[0], np.int32)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
