from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm import packing
from courtline.llm.byte_bpe import share_ranks
from courtline.llm.tables import vocabulary_bytes
from tests.llm.conftest import PROSE

VOCABULARY = vocabulary_bytes("byte_bpe_50k.json")
#: Made-up texts: missing, tiny, of one kind of character, with a special token's name, and long ones.
TEXTS = [None, "", "a", " \n", "<|endoftext|> x", "ÿ日本", " " * 400_000 + "<|endoftext|>", *["b"] * 90, *(PROSE * n for n in range(60))]


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 64), packing.Limits(100, 50, 20), packing.Limits(1, 1, 1)])
def test_pieces_rebuild_every_example_within_all_limits(spark, make_docs, monkeypatch, limits):
    monkeypatch.setattr(packing, "TEXTS", 16)
    monkeypatch.setattr(packing, "WAITING", 20)
    texts = TEXTS if limits.tokens > 1 else TEXTS[:6]
    docs = make_docs(texts).withColumn("prompt", F.when(F.col("doc_id") % 3 == 0, F.lit("the cat sat there")))
    rows = packing.pack(docs.repartition(3, "doc_id"), share_ranks(spark), limits).collect()
    tokenizer, examples, sequences = Tokenizer.from_buffer(VOCABULARY), defaultdict(list), defaultdict(list)
    for r in rows:
        examples[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert len(examples) == len(texts)
    for i, text in enumerate(texts):
        prompt = tokenizer.encode("the cat sat there").ids if i % 3 == 0 else []
        ids, pieces = [*prompt, *tokenizer.encode(text or "").ids, 0], sorted(examples[i], key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == ids
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
        assert sum(r["loss_tokens"] for r in pieces) == len(ids) - len(prompt)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        lengths = [r["length"] for r in pieces]
        assert [r["offset"] for r in pieces] == np.cumsum([0, *lengths])[:-1].tolist()
        total = sum(lengths)
        assert total <= limits.tokens and len(pieces) <= limits.segments
        assert sum(r["loss_tokens"] for r in pieces) <= limits.loss_tokens
        assert total == limits.tokens or total.bit_count() == 1


def test_most_sequences_are_full_and_few_texts_are_cut(spark, make_docs):
    rows = packing.pack(make_docs(TEXTS * 5).coalesce(1).withColumn("prompt", F.lit("")), share_ranks(spark))
    full = rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).groupBy((F.col("n") == 1024).alias("full")).count()
    counts = {r["full"]: r["count"] for r in full.collect()}
    assert counts[True] > 100 and counts.get(False, 0) <= 10
    assert rows.count() < len(TEXTS) * 5 + 3 * counts[True]
    assert packing.pack(make_docs([]).withColumn("prompt", F.lit("")), share_ranks(spark)).count() == 0
