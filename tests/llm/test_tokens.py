import base64
import hashlib
import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtline.llm import byte_bpe, token_counts
from courtline.llm.tables import vocabulary_bytes

ODD = [None, "", " ", "\n\n", "a" * 5000, "it's  12 µm\t<|endoftext|>\x85 中文 😀 ʹ՘ ᲊ", "▁▁ x ▁", "\x00\x1c", "the the the"]
RANKS = vocabulary_bytes("byte_bpe_50k.tiktoken")
CODER = byte_bpe.ByteBpe(RANKS)
OTHER = tiktoken.Encoding("other", pat_str=byte_bpe.PATTERN, special_tokens={}, mergeable_ranks={
    base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())})
COUNTER = token_counts.PieceCounter(vocabulary_bytes("piece_bpe_32k.model"))


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text_has_the_ids_of_another_library_and_decodes_to_itself(text):
    ids = np.frombuffer(CODER.encode(text), "<u4")
    assert ids.tolist() == OTHER.encode_ordinary(text)
    assert CODER.decode(ids) == text.encode()
    assert COUNTER.count(text) == len(COUNTER.encoder.encode(text))


def test_columns_encode_decode_and_locate(spark, make_docs):
    ranks = byte_bpe.share_ranks(spark)
    rows = make_docs(ODD).select("text", byte_bpe.token_ids(F.col("text"), ranks).alias("ids")).select(
        "text", "ids", byte_bpe.token_text(F.col("ids"), ranks).alias("back"),
        byte_bpe.token_starts(F.col("text"), F.col("ids"), ranks).alias("starts")).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = row["text"] or ""
        assert row["ids"] == OTHER.encode_ordinary(text) and row["back"] == text
        assert row["starts"] == OTHER.decode_with_offsets(row["ids"])[1]


def test_digests_need_one_encoder_call(spark, make_docs):
    digests = byte_bpe.round_trip_digests(make_docs(ODD), byte_bpe.share_ranks(spark))
    for i, n_tokens, ids_digest, decoded_digest in digests.collect():
        text = ODD[i] or ""
        ids = np.array(OTHER.encode_ordinary(text), dtype="<u4")
        assert (n_tokens, ids_digest) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert decoded_digest == hashlib.sha256(text.encode()).hexdigest()
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("there_and_back(") == 1
    assert byte_bpe.round_trip_digests(make_docs([]), byte_bpe.share_ranks(spark)).count() == 0


def test_split_characters_decode_to_replacement_characters(spark):
    ranks = byte_bpe.share_ranks(spark)
    ids = OTHER.encode_ordinary("😀")
    assert len(ids) > 1
    frame = spark.createDataFrame([(ids[:1],), (None,)], "ids array<int>")
    assert [r[0] for r in frame.select(byte_bpe.token_text(F.col("ids"), ranks)).collect()] == ["�", ""]


def test_document_counts(spark, make_docs):
    model = token_counts.share_model(spark)
    other = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = token_counts.document_tokens(make_docs(ODD), model, limit=3).collect()
    expected = [(i, len((t or "").encode()), len(other.encode(t or ""))) for i, t in enumerate(ODD)]
    assert sorted(map(tuple, rows)) == [(*e, e[2] > 3) for e in expected]
    assert token_counts.document_tokens(make_docs([]), model).count() == 0
