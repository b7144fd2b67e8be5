"""Byte-level BPE: texts to token ids and offsets, and ids back to bytes.

Every byte stands for one printable character, so a merge table over characters can hold
any byte sequence. A text is split by PATTERN into pieces; the merges of a piece depend on
nothing outside it, so the tokenizer encodes each distinct piece of an Arrow batch once and
the ids are joined in text order. Decoding looks up the bytes of each id. A token may end
inside a character: bytes are exact for any ids, and text is decoded from the joined bytes
of a document, where only ids that were cut apart leave U+FFFD.

Null and empty texts have no ids; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from array import array
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from courtline.llm.tables import read_documents, vocabulary_bytes

#: The split pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _latin_pattern() -> str:
    """PATTERN for texts below U+0100, with its classes written out: much faster to match."""
    def characters(category: str) -> str:
        return "".join(re.escape(chr(c)) for c in range(256) if unicodedata.category(chr(c))[0] == category)
    letter, number, space = characters("L"), characters("N"), "\t-\r \x85\xa0"
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


_SPLIT = regex.compile(PATTERN)
_LATIN_SPLIT = re.compile(_latin_pattern())

CACHED_PIECES = 400_000
CACHED_LENGTH = 48


def byte_characters() -> list[str]:
    """The character of each byte: itself where printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def read_ranks(data: bytes) -> list[bytes]:
    """Token bytes by id, from lines of base64 bytes and rank."""
    pairs = [line.split() for line in data.splitlines() if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def merge_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizer that joins neighbours whose joint bytes have the lowest rank."""
    character = byte_characters()
    names = ["".join(character[b] for b in token) for token in tokens]
    ids = {name: i for i, name in enumerate(names) if name}
    merges = [(name[:cut], name[cut:]) for name in names for cut in range(1, len(name))
              if name[:cut] in ids and name[cut:] in ids]
    tokenizer = Tokenizer(models.BPE(vocab=ids, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class UnfamiliarCharacter(Exception):
    """A piece holds a character newer than the pattern's character classes."""


class PieceIds(dict):
    """Packed ids by piece: little-endian unsigned 32-bit integers, merged when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        self.characters = dict(enumerate(byte_characters()))

    def __missing__(self, piece: str) -> bytes:
        if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece):
            raise UnfamiliarCharacter
        tokens = self.merge(piece.encode().decode("latin-1").translate(self.characters))
        packed = array("I", [t.id for t in tokens]).tobytes()
        if len(piece) <= CACHED_LENGTH:
            self[piece] = packed
        return packed


def pieces(text: str) -> list[str]:
    """The matches of PATTERN."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _SPLIT.findall(text)
    return _LATIN_SPLIT.findall(text)


class ByteBpe:
    """One vocabulary in one task, with the ids of the short pieces seen lately."""

    def __init__(self, ranks: bytes):
        self.tokens = read_ranks(ranks)
        self.lengths = np.array([len(t) for t in self.tokens])

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Built when a text is encoded; tasks that only decode do without its memory."""
        return merge_tokenizer(self.tokens)

    @cached_property
    def known(self) -> PieceIds:
        return PieceIds(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        try:
            return b"".join(map(self.known.__getitem__, pieces(text)))
        except UnfamiliarCharacter:  # let the tokenizer split this text
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join([self.tokens[i] for i in ids.tolist()])

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The character of the text in which each token begins."""
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.lengths[ids]) - self.lengths[ids]]


@lru_cache(maxsize=2)
def loaded(ranks: bytes) -> ByteBpe:
    """The coder of a rank file, built once in a process."""
    return ByteBpe(ranks)


def share_ranks(spark: SparkSession, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> Broadcast:
    """A rank file for all tasks; its size is checked before it is sent."""
    return spark.sparkContext.broadcast(vocabulary_bytes(name, folder))


def _lists(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int64)
    values = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def token_ids(text: Column, ranks: Broadcast) -> Column:
    """Ids of each text, an array of int; an empty array for null and empty texts."""
    def encode(texts: pa.Array) -> pa.Array:
        coder = loaded(ranks.value)
        return _lists([coder.encode(t.as_py() or "") for t in texts])
    return F.arrow_udf(encode, "array<int>")(text)


def token_starts(text: Column, ids: Column, ranks: Broadcast) -> Column:
    """For each id, the character offset in the text where its token begins."""
    def locate(texts: pa.Array, rows: pa.Array) -> pa.Array:
        coder = loaded(ranks.value)
        return _lists([coder.starts(t.as_py() or "", np.array(r.as_py() or [], dtype=np.int64))
                       .astype("<i4").tobytes() for t, r in zip(texts, rows, strict=True)])
    return F.arrow_udf(locate, "array<int>")(text, ids)


def _rows(ids: pa.Array) -> list[np.ndarray]:
    offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def token_bytes(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that each array of ids stands for; no bytes for null."""
    def decode(rows: pa.Array) -> pa.Array:
        coder = loaded(ranks.value)
        return pa.array([coder.decode(r) for r in _rows(rows)], pa.binary())
    return F.arrow_udf(decode, "binary")(ids)


def token_text(ids: Column, ranks: Broadcast) -> Column:
    """The text of each array of ids; characters cut apart give U+FFFD."""
    def decode(rows: pa.Array) -> pa.Array:
        coder = loaded(ranks.value)
        return pa.array([coder.decode(r).decode(errors="replace") for r in _rows(rows)], pa.string())
    return F.arrow_udf(decode, "string")(ids)


def round_trip(text: Column, ranks: Broadcast) -> Column:
    """Struct (ids, packed, decoded) of each text, which is encoded once.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers, and ``decoded`` the
    bytes that the ids stand for.
    """
    def there_and_back(texts: pa.Array) -> pa.Array:
        coder = loaded(ranks.value)
        packed = [coder.encode(t.as_py() or "") for t in texts]
        decoded = [coder.decode(np.frombuffer(p, dtype="<u4")) for p in packed]
        return pa.StructArray.from_arrays([_lists(packed), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())],
                                          ["ids", "packed", "decoded"])
    return F.arrow_udf(there_and_back, "ids array<int>, packed binary, decoded binary")(text)


def round_trip_digests(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Per document: token count, digest of the ids, and digest of the bytes decoded from them."""
    coded = docs.select("doc_id", round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2("coded.packed", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode its ids; one row of digests per document."""
    return round_trip_digests(read_documents(spark, root), share_ranks(spark))
