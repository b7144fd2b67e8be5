"""Token counts of whole texts without keeping any ids.

No piece of the vocabulary holds a space after another character, so merges never cross
the place where a space run begins, and a text's token count is the sum over its pre-tokens
(a space run with the characters after it). The tasks count the tokens of each distinct
pre-token once and join those counts to every document's pre-token frequencies.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtline.llm.tables import read_documents, vocabulary_bytes

CONTEXT_TOKENS = 4096
CACHED_PIECES = 600_000
CACHED_LENGTH = 48
_SPACES = " ▁"


class PieceCounter:
    """One vocabulary in one task, with the token counts of short pre-tokens seen lately."""

    def __init__(self, model: bytes):
        self.encoder = SentencePieceProcessor(model_proto=model)
        names = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("pieces of this vocabulary cross word starts, so counts can't be summed by word")
        # A line feed that is in no piece stands alone, and splits pre-tokens further.
        alone = "" if any("\n" in name for name in names) else "\n"
        rest = f"[^{_SPACES}{alone}]*"
        self.split = re.compile(f"[{_SPACES}]+{rest}" + (f"|\n{rest}" if alone else "")).findall
        self.known = {" ": 1, "▁": 1}

    def _tokens(self, pieces: list[str]) -> list[int]:
        """Token counts of pre-tokens. The encoder puts a space before each text: one of the
        pre-token's own is taken off first, or where it has none, one token is taken off after."""
        spaced = [p[0] in _SPACES for p in pieces]
        found = self.encoder.encode([p[1:] if s else p for p, s in zip(pieces, spaced, strict=True)], num_threads=1)
        return [len(ids) - (not s) for ids, s in zip(found, spaced, strict=True)]

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        frequency = Counter(self.split(" " + text))
        new = [p for p in frequency if p not in self.known]
        total = 0
        if new:
            if len(self.known) > CACHED_PIECES:
                self.known = {" ": 1, "▁": 1}
                new = [p for p in frequency if p not in self.known]
            for piece, tokens in zip(new, self._tokens(new), strict=True):
                if len(piece) <= CACHED_LENGTH:
                    self.known[piece] = tokens
                else:
                    total += tokens * frequency.pop(piece)
        return total + sum([self.known[p] * n for p, n in frequency.items()])


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def share_model(spark: SparkSession, name: str = "piece_bpe_32k.model", folder: str | None = None) -> Broadcast:
    """A piece vocabulary for all tasks; its size is checked before it is sent."""
    return spark.sparkContext.broadcast(vocabulary_bytes(name, folder))


def token_count(text: Column, model: Broadcast) -> Column:
    """Tokens of each whole text, without begin, end or added special tokens."""
    def count(texts: pa.Array) -> pa.Array:
        counter = _loaded(model.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())
    return F.arrow_udf(count, "long")(text)


def document_tokens(docs: DataFrame, model: Broadcast, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it has more tokens than ``limit``."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(text, model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document."""
    return document_tokens(read_documents(spark, root), share_model(spark))
