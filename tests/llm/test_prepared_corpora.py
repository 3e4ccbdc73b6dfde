"""Periodic runs, whitening and packing on small made-up rows, odd ones included, against plain versions of their rules."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fareflow.llm import packing, runs, tokens, whitening


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by comparing every word with that one period on."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            shorter = any(run[r:] == run[:-r] for r in range(1, q))
            if len(run) >= max(24, 3 * q) and not shorter:
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive_texts() -> list[tuple]:
    rng, rows = random.Random(5), []
    for i in range(250):
        kinds = rng.choice([1, 2, 3, 5, 50])
        words = [str(rng.randrange(kinds)) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(4)):
            unit = [str(rng.randrange(kinds)) for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33]))]
            size = rng.randrange(24, 140)
            words += (unit * (size // len(unit) + 1))[:size] + [str(rng.randrange(kinds)) for _ in range(rng.randrange(9))]
        rows.append((i, " ".join(words), "x", i))
    long = " ".join(str(x) for x in range(7000))
    return [*rows, (900, None, "x", 0), (901, "", None, 0), (902, " \n\t", "x", 0), (903, "a " * 23, "x", 0), (904, "a\n" * 24, "x", 0),
            (None, "b " * 30, "x", 0), (None, "c " * 40, "x", 0), (905, "é b " * 20, "x", 0), (906, f"{long} " * 4, "x", 0)]


def test_runs_and_collapsed_texts_equal_a_word_by_word_search(spark):
    rows = _repetitive_texts()
    # The columns period and start clash with names the operator uses.
    found = runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, period string, start int")).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        plain = [(0, 28_000, 7000)] if len(words) > 20_000 else _plain_runs(words)
        repeated = {i for start, length, period in plain for i in range(start + period, start + length)}
        expected.append((str(doc_id), " ".join(w for i, w in enumerate(words) if i not in repeated), len(words), plain))
    assert sorted((str(r.doc_id), r.text, r.n_words, [tuple(x) for x in r.runs]) for r in found) == sorted(expected)


def test_run_digest_names_the_run_with_most_repeats(spark):
    docs = spark.createDataFrame([(1, "a b " * 12 + "x " + "c " * 30), (2, "plain words"), (3, None)], "doc_id long, text string")
    digest = {r.doc_id: r for r in runs.run_digest(runs.collapse_runs(docs)).collect()}
    assert (digest[1].n_runs, digest[1].start, digest[1].length, digest[1].period, digest[1].exponent_milli) == (2, 25, 30, 1, 30_000)
    assert (digest[2].n_runs, digest[2].start, digest[2].exponent_milli) == (0, None, None)
    assert digest[3].runs_sha256 == digest[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_no_documents_give_no_runs(spark):
    assert runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate(mixed)]
    return rows + [(i + 1000, rows[7][1], 1) for i in range(50)] + [
        (None, rows[3][1], 0), (2000, None, 0), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (2002, [float("nan")] * 6, 0), (2003, [float("inf")] * 6, 0), (2004, [], 0)]


def test_whitening_equals_an_eigendecomposition_of_the_distinct_points(spark):
    rows = _vectors()
    # The column point clashes with the name of the operator's own column.
    points = whitening.grid_points(spark.createDataFrame(rows, "vec_id long, embedding array<float>, point int"))
    model = whitening.learn_whitening(points, components=4)
    on_grid = {i: [int(np.floor(x * 64)) + 1_000_000 for x in v] for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    fit = np.array(sorted(set(map(tuple, on_grid.values()))))
    assert (model.n, model.sums) == (len(fit), fit.sum(axis=0).tolist())
    covariance = np.cov((fit - 1_000_000).T.astype(float), bias=True)
    assert np.allclose(model.covariance, covariance, rtol=1e-12)
    values, vectors = np.linalg.eigh(covariance)
    assert np.allclose(model.eigenvalues, values[::-1][:4], rtol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert model.identity_error < 1e-9
    found = whitening.whiten(points, model).collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(map(str, on_grid))
    for r in found:
        point = on_grid[r.vec_id]
        plain = (np.array(point) - fit.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(r.whitened), np.abs(plain), atol=1e-9)
        assert int(r.deviation) == sum((model.n * x - s) ** 2 for x, s in zip(point, model.sums))


def test_constant_missing_and_uneven_vectors(spark):
    def points(values):
        return whitening.grid_points(spark.createDataFrame(values, "vec_id long, embedding array<double>"))
    same = whitening.learn_whitening(points([(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert (same.n, len(same.eigenvalues), same.identity_error) == (1, 0, 0.0)
    assert [list(r.whitened) for r in whitening.whiten(points([(1, [1.0, 2.0])]), same).collect()] == [[]]
    assert whitening.learn_whitening(points([(1, None)])) is None
    assert whitening.whiten(points([(1, None)]), None).count() == 0
    with pytest.raises(ValueError, match="different length"):
        whitening.learn_whitening(points([(1, [1.0]), (2, [1.0, 2.0])]))


def _tokenizer() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.TOKENIZER


def test_cut_texts_have_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_CHARS", 500)
    encoder, rng = tokens.Encoder(_tokenizer()), random.Random(2)
    signs = ["a", "b1", "'s", ".", ",", "?!", "\n", " ", " ", "  ", "\n", "\t", "\x85", "　", "é", "<|endoftext|>"]
    for _ in range(20_000):
        text = "".join(rng.choices(signs, k=rng.randrange(30)))
        assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_have_their_own_ids_and_share_their_words():
    encoder, rng = tokens.Encoder(_tokenizer()), random.Random(4)
    words = ["one", " two", "größer", " ×", " été", "²", "'s", "DON'T", "7b", ".", "\n", "\n\n", " ", "  ", "日本", " 日", "\u2003", "\xa0", "<|endoftext|>"]
    texts = [None, "", " ", "a  ", "b", *("".join(rng.choices(words, k=rng.randrange(40))) for _ in range(3000)), "", None]
    asked = []
    encoded = encoder._encoded
    encoder._encoded = lambda parts: asked.extend(parts) or encoded(parts)
    ids, ends = encoder.ids_of_texts(pa.array(["left out", *texts])[1:])
    for text, start, end in zip(texts, [0, *ends], ends, strict=False):
        assert ids[start:end].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert len(ends) == len(texts) and ends[-1] == len(ids)
    assert len(asked) == len(set(asked))
    encoder.ids_of_texts(pa.array(texts))
    assert len(asked) == len(set(asked))


def test_pieces_hold_every_token_in_order_and_sequences_have_no_gaps(spark):
    path, rng = _tokenizer(), random.Random(3)
    rows = [(i, " ".join(rng.choices(["one", "two,", "größer", "\n"], k=rng.randrange(150))), 0) for i in range(300)]
    rows += [(400, None, 0), (401, "", 0), (402, "a b " * 5000, 0), (None, "same", 0), (None, "same", 0)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, item int"), path, capacity=64)
    tokenizer = tokens.Encoder(path).tokenizer
    found, used = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        found[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        used[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == 64)
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        if doc_id is not None:
            pieces = sorted(found[doc_id])
            assert [i for _, _, part in pieces for i in part] == ids
            assert [start for _, start, _ in pieces] == [sum(len(p[2]) for p in pieces[:k]) for k in range(len(pieces))]
    assert len(found[None]) == 2
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    lengths = sorted((n for places in used.values() for _, n in places), reverse=True)
    assert len(used) <= len(packing.placed_best([], lengths, 64))
    whole = packing.sequences(packed)
    assert whole.count() == len(used) and sum(len(r.ids) for r in whole.collect()) == 4 * sum(lengths)


def test_crossover_keeps_every_item_and_finds_what_best_fit_misses():
    items = Counter({6: 2, 5: 4, 4: 2, 3: 2, 2: 2})
    best_fit = packing.placed_best([], sorted(items.elements(), reverse=True), 10)
    assert Counter(x for b in best_fit for x in b) == items
    child = packing.crossed([(6, 4), (5, 5)], [(6, 4), (6, 3), (5, 5), (5, 5)], items, 10)
    assert Counter(x for b in child for x in b) == items and child[:2] == [(6, 4), (5, 5)]
    # Best fit needs four bins here; three hold all: 4+3+3, 4+3+3, 4+4+2.
    hard = [(4, 4), (4, 4), (3, 3, 3), (3, 2)]
    assert len(packing.evolved(hard, [], 10, random.Random(1))) == 3


def test_each_island_wastes_less_than_one_sequence_where_short_items_abound(spark, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND_ITEMS", 150)
    rng = random.Random(9)
    lengths = [rng.choice([64, rng.randrange(1, 64)]) for _ in range(1500)] + [1] * 500
    placed = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "item long, length long"), 64).collect()
    assert sorted(r.item for r in placed) == list(range(2000))
    islands = -(-sum(n < 64 for n in lengths) // 150)
    assert len({r.sequence_id for r in placed}) <= -(-sum(lengths) // 64) + islands


def test_nothing_to_pack(spark):
    assert packing.pack(spark.createDataFrame([], "item long, length long")).count() == 0
