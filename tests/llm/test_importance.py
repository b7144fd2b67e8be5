import hashlib
import math
import re
import zlib

import pyarrow as pa
import pytest

from courtline.llm import importance
from tests.llm.conftest import PROSE

#: Made-up texts with odd characters, few words, and one longer than a small block.
TEXTS = [None, "", " .,", "One", "one TWO", "ÄÖ ä1é x\x00y", PROSE, PROSE.upper(), PROSE * 30, "日本 語 " * 40,
         *(f"{PROSE} {i} word{i}" for i in range(60))]


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("size", [importance.BLOCK_BYTES, 200, 3])
def test_features_of_joined_texts_are_those_of_each_text(size):
    counts, found = [0] * len(TEXTS), [[] for _ in TEXTS]
    for block in importance.joined(pa.array(TEXTS), size):
        words, rows, buckets = importance.features(block)
        for i, n in enumerate(words.tolist(), block.first):
            counts[i] += n
        for row, bucket in zip(rows.tolist(), buckets.tolist(), strict=True):
            found[block.first + row].append(bucket)
    assert [(n, sorted(f)) for n, f in zip(counts, found, strict=True)] == [(n, sorted(f)) for n, f in map(runs, TEXTS)]


def test_drawn_documents_equal_a_plain_loop(make_docs):
    target = [PROSE, None, "word7 word8 the cat"]
    all_runs, wanted = [runs(t) for t in TEXTS], [runs(t) for t in target]
    s, t = ([sum(f.count(b) for _, f in part) for b in range(10000)] for part in (all_runs, wanted))
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t, strict=True)]
    rows = []
    for i, (n, found) in enumerate(all_runs):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    long_enough = sorted((r for r in rows if r[1] >= 10), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i for i, r in enumerate(long_enough[:len(long_enough) * 30 // 100], 1)}
    got = importance.draw(importance.scored(make_docs(TEXTS), make_docs(target)), percent=30, least_words=10)
    assert sorted(map(tuple, got.collect())) == [(*r, rank.get(r[0])) for r in rows] and len(rank) > 10


def test_empty_tables(make_docs):
    none, some = make_docs([]), make_docs(TEXTS)
    assert importance.draw(importance.scored(none, some)).count() == 0
    assert importance.draw(importance.scored(some, none)).count() == len(TEXTS)
