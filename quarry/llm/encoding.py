"""SentencePiece encoding of whole documents, with the byte span that each piece covers, and decoding.

A model normalises text before it cuts it: the longest prefixes found in its compiled character
map are replaced, and an alignment records the source bytes of each replacement. Piece spans
are projected through that alignment. A model whose map is empty keeps text as it is; a piece
then covers the bytes that it spells out.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from quarry.llm.pieces import UnitEncoder
from quarry.llm.words import slices
from quarry.operators.skew import spread_input
from quarry.sources.tables import table_path

BLANK = "▁"  # what a model writes for a blank


def _blank_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A run of blanks with what follows it, up to the next run; its first blank is left to the model."""
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    opens = opens[:-1]
    blank = data == 0x20
    starts = opens.copy()
    starts[1:] |= blank[1:] & ~blank[:-1]
    start = np.flatnonzero(starts)
    return start + ~opens[start], np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, offsets)


class PieceEncoder:
    """Ids and byte spans of texts, as the library encodes them without begin or end ids."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        norm, pieces = spec.normalizer_spec, spec.pieces
        keeps_text = not norm.precompiled_charsmap and norm.add_dummy_prefix and not norm.remove_extra_whitespaces
        # Without pieces that hold a blank after another character, no merge crosses the start of a run of blanks.
        self.by_unit = (
            keeps_text
            and spec.trainer_spec.byte_fallback
            and not any(BLANK in p.piece.lstrip(BLANK) or p.type == p.USER_DEFINED for p in pieces)
        )
        self.width = np.array([1 if p.type == p.BYTE else len(p.piece.replace(BLANK, " ").encode()) for p in pieces])
        # Parts of a character that has no piece of its own; only the library places their spans.
        self.partial = np.array([p.type == p.BYTE and int(p.piece[1:-1], 16) > 127 for p in pieces])
        self.units = UnitEncoder(self._encode, _blank_units, (BLANK.encode(),), {"": [self.model.piece_to_id(BLANK)]})

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the offset of each text's first id."""
        if self.by_unit:
            return self.units(texts)
        found = self._encode([t or "" for t in texts.to_pylist()])
        return np.array([t for x in found for t in x], np.int32), np.cumsum([0, *map(len, found)])

    def ends(self, texts: pa.Array, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The byte of its text at which each piece ends; it starts where the piece before it ends."""
        out = []
        for i, text in enumerate(texts.to_pylist()):
            if not text:
                continue
            own = ids[first[i] : first[i + 1]]
            if self.by_unit and BLANK not in text and not self.partial[own].any():
                out.append(np.cumsum(self.width[own]) - 1)
            else:
                out.append([p.end for p in self.model.encode(text, return_type="proto").pieces])
        return np.concatenate([np.zeros(0, np.int64), *out]).astype(np.int64)


@cache
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    for batch in slices(batches):
        texts = batch.column("text")
        ids, first = encoder.ids(texts)
        offsets = pa.array(first, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (ids, encoder.ends(texts, ids, first))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "ids", "ends"])


def _digests(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    spelled = [str(i) for i in range(encoder.model.vocab_size())]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in _encoded(batches, model):
        lists = batch.column("ids").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(map(len, lists), pa.int64()),
                pa.array([sha(",".join(map(spelled.__getitem__, x))) for x in lists]),
                pa.array([sha(encoder.model.decode(x) if x else "") for x in lists]),
                pa.array([sha(",".join(map(str, x))) for x in batch.column("ends").to_pylist()]),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ends_sha256"],
        )


def _texts(docs: DataFrame) -> DataFrame:
    return spread_input(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, ends) for each row of ``docs`` (doc_id, text; other columns are ignored).

    ``ends[i]`` is the byte of the UTF-8 text at which piece i ends. A null text counts as empty and has no pieces.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    return _texts(docs).mapInArrow(lambda b: _encoded(b, model.value), "doc_id long, ids array<int>, ends array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from rows of (doc_id, ids); null and empty lists give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoder(model.value).model.decode
        for batch in batches:
            texts = [decode(x) if x else "" for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ends_sha256): fingerprints of each text's ids, what they decode to and where pieces end.

    They tell whether another installation encodes a corpus alike without moving the ids.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    kinds = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ends_sha256 string"
    return _texts(docs).mapInArrow(lambda b: _digests(b, model.value), kinds)


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encoding fingerprints of every document under the 32,000-piece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, "piece_bpe_32k.model"))
