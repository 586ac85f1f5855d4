"""Packing, the token store and the language model: exact round trips and plain arithmetic."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from menulake.llm import language_model, packing, token_store
from menulake.llm.tokens import PieceEncoder
from menulake.workspace import run_folder

TEXTS = [None, "", "  ", "a  b\n \n c <|endoftext|>x y\x1cz$\x1c$ \x85　 ", "Ünï😀code, it's 123", "word " * 3000, "same", "same"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(90 - i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    plain, pieces = Tokenizer.from_file(_file(name)), PieceEncoder(_file(name), max_pieces=5)
    for _ in range(2):  # the second time the store starts afresh
        ids, lengths = pieces.encode([t or "" for t in TEXTS])
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
        assert ids.tolist() == [i for w in want for i in w] and lengths.tolist() == [len(w) for w in want]


def test_packed_pieces_cover_documents_and_fill_sequences(spark, docs):
    got = packing.pack_documents(docs, _file("word_bpe_49k.json"), size=64).toPandas()
    plain = Tokenizer.from_file(_file("word_bpe_49k.json"))
    want = []
    for i, t in enumerate(TEXTS):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(90 - i, k // 64, k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64])) for k in range(0, len(ids), 64)]
    assert sorted(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(want)
    for _, g in got.groupby("sequence_id"):
        g = g.sort_values("offset")
        assert g.offset.tolist() == [0, *g.length.cumsum()[:-1]] and g.length.sum() <= 64
    assert got.sequence_id.nunique() == -(-got.length.sum() // 64)
    assert packing.pack_documents(docs.where("false"), _file("word_bpe_49k.json")).count() == 0


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, most_open=2)
    assert [bins.place(n) for n in (9, 6, 7, 1, 3, 4)] == [(0, 0), (1, 0), (2, 0), (2, 7), (1, 6), (3, 0)]


def test_wavelet_matrix_answers_without_decoding():
    ids = np.random.default_rng(4).integers(0, 50, 3000)
    matrix = token_store.WaveletMatrix(len(ids), *token_store.WaveletMatrix.build(ids, 7))
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 17, 49, 60, 4000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 1000) == (places < 1000).sum()
        assert all(matrix.occurrence(token, n) == places[n] for n in range(0, len(places), 13))


def test_token_store_round_trip(spark, docs):
    path = run_folder(spark, "test_store")
    token_store.write_tokens(docs, path, _file("byte_bpe_50k.json"), block_tokens=100)
    plain, want, start = Tokenizer.from_file(_file("byte_bpe_50k.json")), [], 0
    for i, t in reversed(list(enumerate(TEXTS))):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((90 - i, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, token_store.read_tokens(spark, path).collect())) == want
    assert sum(r.n for r in token_store.count_token(spark, path, 2).collect()) == len(TEXTS)
    token_store.write_tokens(docs.where("false"), path + "-empty", _file("byte_bpe_50k.json"))
    assert token_store.read_tokens(spark, path + "-empty").count() == 0


def test_language_model_is_a_distribution_and_learns_order(spark):
    texts = ["a b c a b", "a b d", "c a b b", "d d a", None, "a c", "A B"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    short = ["a", "b", "c", "d", "unseen"]
    total = sum(10 ** model.score([" ".join(t)])[0][3] for n in range(6) for t in product(short, repeat=n))
    assert 0.7 < total < 1  # texts of up to five words; longer ones hold the rest
    scores = model.score(["a b a b a b", "b a b a b a", None, ""])
    assert scores[0][3] > scores[1][3] and scores[2].tolist() == scores[3].tolist()
    assert scores[0][:2].tolist() == [7, 7]


def test_language_model_tells_contexts_of_two_words_apart(spark):
    texts = ["x a b", "y a c"] * 20 + ["a"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    right, wrong = language_model.train(docs).score(["x a b", "x a c"])[:, 3]
    assert right > wrong + 1
    right, wrong = language_model.train(docs, order=2).score(["x a b", "x a c"])[:, 3]
    assert abs(right - wrong) < 1e-9


def test_language_model_keeps_words_apart_whose_hashes_share_a_half(spark, monkeypatch):
    hashes = {b"a": 7 << 32 | 1, b"b": 7 << 32 | 2, b"c": 9 << 32, b"d": 11 << 32}
    monkeypatch.setattr(language_model.xxhash, "xxh3_64_intdigest", hashes.get)
    grams = language_model._grams(*language_model._token_hashes(["a c", "b c", "a d"]), 2)
    assert len(set(language_model._gram_keys(grams).tolist())) == 7  # of nine pairs two are repeated


def test_language_model_of_nothing(spark):
    model = language_model.train(spark.createDataFrame([], "text string"))
    docs = spark.createDataFrame([(1, "a b", 0.5), (2, None, 0.5)], "doc_id long, text string, score double")
    assert [(r.n_tokens, r.n_known) for r in language_model.score_texts(docs, model).orderBy("doc_id").collect()] == [(3, 0), (1, 0)]


def plain_scores(train, text, order):
    """log10 probability of ``text`` by word counts alone and by the interpolated model, from dictionaries."""
    split = lambda t: [*t.lower().split(), "</s>"]
    grams = lambda t: list(zip(*[[*["<s>"] * (order - 1), *split(t)][i:] for i in range(order)]))
    counts = {order: Counter(g for t in train for g in grams(t))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for g, c in counts[n + 1].items():
            if g[-1] != "<s>":
                counts[n][g[1:]] += c if g[1] == "<s>" else 1
    discounts, after = {}, defaultdict(list)
    for n, level in counts.items():
        n1, n2, n3, n4 = (max(1, sum(c == k for c in level.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        raw = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
        discounts[n] = [0, *[min(max(d, 0), most) for d, most in zip(raw, (0.95, 1.9, 2.85))]]
        for g, c in level.items():
            after[g[:-1]].append(c)
    words = Counter(w for t in train for w in split(t))
    base = sum(math.log10((words[w] + 0.1) / (words.total() + 0.1 * (len(words) + 1))) for w in split(text))

    def probability(g):
        if not g:
            return 1 / (len(words) + 1)
        follow, d = after[g[:-1]], discounts[len(g)]
        if not follow:
            return probability(g[1:])
        c = counts[len(g)][g]
        return (max(c - d[min(c, 3)], 0) + sum(d[min(f, 3)] for f in follow) * probability(g[1:])) / sum(follow)

    return base, sum(math.log10(probability(g)) for g in grams(text))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_a_plain_one(spark, order):
    rng = random.Random(order)
    texts = [" ".join(f"w{min(int(rng.paretovariate(0.7)), 60)}" for _ in range(rng.randrange(12))) for _ in range(150)]
    unseen = ["w1 w2 w3 never w1", "W1 w1 w1 w1", "", "never seen", "w2 w1 w5 w1 w2 w9"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5), order, shard_chars=200)
    got = model.score(texts[:30] + unseen)
    want = [plain_scores(texts, t, order) for t in texts[:30] + unseen]
    np.testing.assert_allclose(got[:, 2:], want, rtol=1e-9)
