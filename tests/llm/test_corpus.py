import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtline.llm import lattice_lm, near_duplicates, nearest_neighbours, quality_rules, source_mixing
from courtline.llm.tables import vocabulary_bytes
from tests.llm.conftest import PROSE

MODEL = vocabulary_bytes("piece_bpe_32k.model")


def varied(seed, words=60, changes=0):
    """Invented text: the same seed gives the same words but for some changes."""
    text = random.Random(seed).choices([f"w{i}" for i in range(3000)], k=words)
    for at in random.Random(f"{seed}-{changes}").sample(range(words), min(changes, words)):
        text[at] = f"x{at}"
    return " ".join(text)


@pytest.mark.parametrize(("block", "size"), [(None, 5), (1, 5), (None, 4)])
def test_near_duplicates_equal_all_pairs(make_docs, monkeypatch, block, size):
    """Also where every cluster of four documents or more is dealt into blocks."""
    if block:
        monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", block)
        monkeypatch.setattr(near_duplicates, "LEAST_SETS", 2)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", *(varied(s, changes=c) for s in range(6) for c in range(8)),
             varied(1, words=9000), varied(1, words=9000, changes=40), varied(0),
             # A chain: each text is linked to the next ones only, and its ends are far apart.
             *(" ".join(varied(7, words=300).split()[at:at + 100]) for at in range(0, 200, 8))]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicates(make_docs(texts), words=size).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(sets[i]), g, g == i) for i, g in enumerate(group)]
    assert len(set(group)) < len(texts) - 5
    assert near_duplicates.near_duplicates(make_docs([])).count() == 0


@pytest.mark.parametrize("block", [None, 4])
def test_near_copies_behind_many_excerpts(make_docs, monkeypatch, block):
    """Excerpts with smaller ids lead every band of the near copies and are near none; also where bands are dealt into blocks."""
    if block:
        monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    stock, chosen = [f"w{i}" for i in range(300)], random.Random(5)
    texts = [" ".join(chosen.sample(stock, 75)) for _ in range(2500)]
    first = len(texts)
    texts += [" ".join(stock), " ".join([*stock[30:], *(f"x{i}" for i in range(30))])]
    rows = near_duplicates.near_duplicates(make_docs(texts), words=1).where("component_id <> doc_id").collect()
    assert [(r["doc_id"], r["component_id"]) for r in rows] == [(first + 1, first)]


def test_documents_of_one_template_give_one_tie_each():
    """Made-up sketches that agree in two thirds of their minima: no centre settles any."""
    rng, shared = np.random.default_rng(6), np.random.default_rng(7).integers(0, 16, 128)
    low = np.where(rng.random((600, 128)) < 0.82, shared, rng.integers(0, 16, (600, 128))).astype(np.uint64)
    packed = (low.reshape(600, 8, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64)
    documents, roots = near_duplicates._centre_ties(np.arange(600)[::-1] + 7, packed)
    assert sorted(documents) == list(range(8, 607)) and set(roots) == {7}


def test_spelling_adds_up_all_segmentations():
    lattice = lattice_lm.Lattice(MODEL)
    weights = np.log(np.random.default_rng(1).dirichlet(np.ones(lattice.size)))
    names = {}
    for word in ("the", "añb", "x", ""):
        marked = lattice_lm.MARK + word
        total = 0.0
        for cuts in itertools.product([0, 1], repeat=len(marked) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(marked)]
            parts = [marked[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            for part in parts:
                if part not in names:
                    key = np.concatenate([h for _, _, h in lattice_lm.word_hashes(pa.array([part]), lower=False)])[0]
                    at = np.searchsorted(lattice.keys, key)
                    found = at < len(lattice.keys) and lattice.keys[at] == key
                    names[part] = weights[at] if found else weights[-1] if len(part) == 1 else -math.inf
            total += math.exp(sum(names[p] for p in parts))
        assert lattice_lm.spelling(lattice, weights, pa.array([word]))[0] == pytest.approx(math.log(total))


def test_scores_of_odd_documents(spark, make_docs):
    model = spark.sparkContext.broadcast(MODEL)
    texts = [PROSE, PROSE.upper(), None, "", "qzx" * 400, *([PROSE] * 20)]
    rows = {r["doc_id"]: r for r in lattice_lm.score_documents(make_docs(texts), model).collect()}
    assert len(rows) == len(texts) and all(r["score"] < 0 and r["base_score"] < 0 for r in rows.values())
    assert rows[0]["score"] == pytest.approx(rows[1]["score"]) and rows[2]["score"] == rows[3]["score"]
    assert rows[2]["n_tokens"] == rows[2]["n_known"] == 1


def test_base_scores_equal_a_plain_count(spark, make_docs):
    texts = [PROSE, PROSE.upper(), None, "", " \t ", "▁ ▁a A É é", "x" * 5000, "a\u00a0b A\u00a0B\x0bc", *(f"The w{i % 7} of W{i}" for i in range(40))]
    docs = make_docs(texts)
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")), None] for r in docs.collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(t for i, found in tokens.items() if not held_out[i] for t in found)
    total = sum(counts.values())
    rows = lattice_lm.score_documents(docs, spark.sparkContext.broadcast(MODEL)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in found)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out[r["doc_id"]], len(found), sum(counts[t] > 0 for t in found), total)
        assert r["base_score"] == pytest.approx(base)


def test_rows_that_share_an_id_have_scores_of_their_own(spark, make_docs):
    model = spark.sparkContext.broadcast(MODEL)
    alone = [tuple(r) for r in lattice_lm.score_documents(make_docs([PROSE, "qzx the qzx"]), model).orderBy("doc_id").collect()]
    docs = make_docs([PROSE, "qzx the qzx"])
    shared = docs.withColumn("doc_id", F.lit(0)).union(docs.where("doc_id = 0")).withColumn("doc_id", F.lit(None).cast("long"))
    rows = lattice_lm.score_documents(shared, model).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted([alone[0][2], alone[0][2], alone[1][2]])
    assert len({r["score"] for r in rows}) == 2 and lattice_lm.score_documents(make_docs([]), model).count() == 0


def test_rules_on_odd_documents(make_docs):
    texts = [None, "", f"{PROSE}\n{PROSE}\n \n{PROSE} #", PROSE.upper() * 4, *(varied(i, 80) for i in range(3)),
             "\n".join(f"the {i} of" for i in range(90))]
    statistics = quality_rules.text_statistics(make_docs(texts))
    rows = quality_rules.judge(statistics, quality_rules.language_references(statistics)).orderBy("doc_id").collect()
    words = len(PROSE.split())
    assert tuple(rows[0])[1:8] == tuple(rows[1])[1:8] == (0, 0, 0, 0, 0, True, False)
    assert tuple(rows[2])[1:7] == (3 * words + 1, 3 * len(PROSE.replace(" ", "")) + 1, 1, 0 + 1, 3 * words, True)
    assert [r["n_repeat_words"] for r in rows[4:]] == [0, 0, 0, 0]
    assert quality_rules.judge(statistics.limit(0), {}).count() == 0


def test_windows_with_partly_equal_hashes_are_no_repeats(make_docs):
    """The hashes of "a b w1798703" and "a b w3961601" have the same 40 low bits."""
    docs = make_docs(["a b w1798703 x a b w3961601", "a b w1798703 x a b w1798703"])
    rows = quality_rules.text_statistics(docs).orderBy("doc_id").collect()
    assert [r["n_repeat_words"] for r in rows] == [0, 6]


def test_mixing_draws_every_document_and_flattens_sources(make_docs):
    texts = [PROSE] * 900 + [None, "", *([PROSE] * 98)]
    sources = ["big"] * 900 + [None] * 50 + ["small"] * 50
    docs = make_docs(texts, sources)
    rows = source_mixing.mix_sources(docs, max_repeats=3.0).groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("distinct")).collect()
    found = {r["source"]: (r["n"], r["distinct"]) for r in rows}
    assert found["big"] == (900, 900) and found["small"][1] == found[None][1] == 50
    assert 130 <= found["small"][0] <= 150 and 130 <= found[None][0] <= 150
    half = source_mixing.mix_sources(docs, budget=450 * len(PROSE.split())).count()
    assert 400 <= half <= 500
    assert source_mixing.mix_sources(make_docs([])).count() == 0


def test_a_mix_can_be_mixed_again(make_docs):
    docs = make_docs([PROSE] * 50, ["a", "b"] * 25).withColumn("mix_block", F.lit("own")).withColumn("mix_source", F.lit(1))
    again = source_mixing.mix_sources(source_mixing.mix_sources(docs))
    assert again.columns == [*docs.columns, "mix_pass", "mix_position"] and again.select("doc_id").distinct().count() == 50


def test_bisection_meets_an_entropy(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source_key string, tokens long")
    exponent = source_mixing.find_exponent(sources, None, 0.9)
    weights = np.array([900, 90, 10]) ** exponent
    weights = weights / weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9, abs=1e-4)


def test_neighbours_equal_all_distances(spark):
    rng = np.random.default_rng(4)
    vectors = [*rng.standard_normal((300, 12)).tolist(), *([[1.0] * 12] * 30)]
    odd = [None, [0.0] * 12, [math.nan] * 12, [math.inf] + [1.0] * 11, [None] + [1.0] * 11]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*vectors, *odd])], "id long, vector array<double>")
    found = nearest_neighbours.nearest(rows, rows.where("id % 20 = 0")).orderBy("query_id", "rank").collect()
    points, hits = np.array(vectors), 0
    for query in range(0, 330, 20):
        apart = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(330), apart)) if i != query][:10]
        mine = [(r["vec_id"], r["score"]) for r in found if r["query_id"] == query]
        assert len(mine) == 10 and all(s == pytest.approx(apart[i]) for i, s in mine)
        hits += len({i for i, _ in mine} & set(best))
        if query >= 300:
            assert [i for i, _ in mine] == best
    assert hits >= 0.95 * 170
    assert nearest_neighbours.nearest(rows.limit(0), rows).count() == 0
