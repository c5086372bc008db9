"""Encoding and packing against the tokenizer libraries run on whole texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import encoding, packing

ODD = [
    None, "", " ", "   ", "a", " a", "a ", "  a  b   c ", "x▁y ▁ z▁ w", "▁", "Don't, 'tis rock'n'roll's 12'3 it''s!'s", "a\n\n b\t c\r\n",
    "été, ́x ≠ ≠ ﬁ ½ 　é。x", "<|endoftext|> and <|startoftext|>x", "<s> </s> <0x0A> [UNK]", "日本語 テスト 🙂🙂", "A.B.C... (x)? 3.14 1,000",
    "İI ΑΣ ΣΑΣ. ß", "nul\0byte \x1f \x7f a\x0bb\x0cc     z",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    characters = "aeiou   rstln.,!?'\"()-–’éü0123456789\nABC|$%&*▁" + "the and " * 3
    made = ["".join(draw.choices(characters, k=draw.choice([5, 60, 900, 9000]))) for _ in range(60)]
    return ODD + made + ["word " * 30_000, "x" * 9000, "lonely"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3).cache()


def test_encoding_equals_library(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encoding.encode_documents(docs, path)
    digests = {r.doc_id: r for r in encoding.encoding_digests(docs, path).collect()}
    decoded = dict(encoding.decode_documents(encoded, path).collect())
    rows = encoded.collect()
    assert len(rows) == len(digests) == len(texts)
    for doc_id, ids, ends in rows:
        text = texts[doc_id] or ""
        assert ids == model.encode(text)
        assert ends == [p.end for p in model.encode(text, return_type="proto").pieces]
        assert decoded[doc_id] == (model.decode(ids) if ids else "")
        assert digests[doc_id].n_tokens == len(ids)
        assert digests[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[doc_id].decoded_sha256 == hashlib.sha256(decoded[doc_id].encode()).hexdigest()
        assert digests[doc_id].ends_sha256 == hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()


@pytest.mark.parametrize("size", [64, 4096])
def test_packing_keeps_every_token_once(spark, docs, texts, size):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, path, size).collect():
        assert row.length == len(row.ids) > 0
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        whole = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        found = sorted(pieces[i], key=lambda r: r.start)
        assert [t for r in found for t in r.ids] == whole
        assert [r.start for r in found] == [sum(r.length for r in found[:k]) for k in range(len(found))]
        assert {r.doc_tokens for r in found} == {len(whole)}
    padding = 0
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(r.length for r in rows[:k]) for k in range(len(rows))]
        used = sum(r.length for r in rows)
        assert used <= size
        padding += 0 if used & (used - 1) == 0 else size - used
    assert padding <= 0.06 * sum(r.length for rows in sequences.values() for r in rows)


@pytest.mark.parametrize("partitions", [1, 40])
def test_packing_follows_the_order_column(spark, partitions):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, "some words " * (i % 50), -i) for i in range(400)]
    random.Random(5).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(partitions)
    for order, right in (("doc_id", list(range(400))), ("rank", list(range(399, -1, -1)))):
        pieces = packing.pack_documents(docs, path, 64, order=order).collect()
        pieces.sort(key=lambda r: (r.sequence_id, r.offset))
        assert list(dict.fromkeys(r.doc_id for r in pieces)) == right


def test_cuts_are_the_cheapest():
    draw = random.Random(1)
    for _ in range(200):
        places = np.cumsum([0, *(draw.randint(1, 6) for _ in range(10))])
        harm = np.array([draw.randint(0, 5) for _ in places])
        cost = [0.0] * len(places)
        for j in range(1, len(places)):
            cost[j] = min(cost[i] + harm[j] + 10 - (places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 10)
        cuts = packing.best_cuts(places, harm, 10)
        at = [int(np.searchsorted(places, c)) for c in cuts]
        assert sum(harm[b] + 10 - (places[b] - places[a]) for a, b in zip(at, at[1:], strict=False)) == cost[-1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    assert packing.pack_documents(docs, f"{folder}/word_bpe_49k.json").collect() == []
    assert encoding.encode_documents(docs, f"{folder}/piece_bpe_32k.model").collect() == []
