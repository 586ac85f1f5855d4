"""Similarity join, conversation repair and manifest against plain Python over small made-up rows."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from menulake.llm import conversations, manifest, similarity_join


def _shingles(text, n):
    w = (text or "").lower().split()
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def _all_pairs(texts, words, percent):
    sets = [_shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("family_shingles", [2_000_000, 900])
def test_similarity_join_matches_all_pairs(spark, family_shingles):
    rng = random.Random(5)
    word = lambda: f"w{rng.randint(0, 5000)}"
    texts = [None, "", " \n", "one", "One", "one two", "a b c d"]
    for size, copies in ((5, 5), (13, 12), (24, 30), (70, 60), (400, 12)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 30))):
                copy[rng.randrange(size)] = word()
            texts += [" ".join(copy[:rng.randint(size - size // 20, size)])] * rng.choice([1, 1, 2])
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, page string")
    got = similarity_join.similar_documents(docs, words=3, percent=90, family_shingles=family_shingles)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _all_pairs(texts, 3, 90)


def test_similarity_join_of_no_rows(spark):
    assert similarity_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _cheapest(turns):
    """Faults and cheapest edits of (role, text) turns by trying them in order of cost and initials."""
    seen, faults = set(), ""
    for turn in turns:
        end = turn[1].strip(" \t\n\v\f\r")[-1:]
        faults += "b" if not end else "d" if turn in seen else "-" if end in ".!?" else "t"
        seen.add(turn)
    todo, done = [(0, "", 0, "", "")], set()
    while True:
        cost, audit, at, last, said = heapq.heappop(todo)
        if at == len(turns) and last in ("", "a"):
            return [faults.count(f) for f in "bdt"], cost, audit, said[1:]
        if (at, last) in done:
            continue
        done.add((at, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        made = [(r, {"u": "user", "a": "assistant"}[r]) for r in follows if r != "s"]
        todo += [(cost + 5, audit + "I", at, r, f"{said}\n{name}:") for r, name in made]
        if at < len(turns):
            role, text = turns[at]
            todo.append((cost + 2, audit + "D", at + 1, last, said))
            if faults[at] in "-t":
                stay = cost + 5 * (faults[at] == "t")
                todo += [(stay + 1, audit + "R", at + 1, r, f"{said}\n{name}:{text}") for r, name in made]
                if role[:1] in follows:
                    todo.append((stay, audit + "K", at + 1, role[0], f"{said}\n{role}:{text}"))
        heapq.heapify(todo)


def test_conversation_repair_matches_a_search_over_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK", 3)  # edits of longer conversations come in several chunks
    rng = random.Random(9)
    talks = {i: [(rng.choice(["user", "assistant", "assistant", "user", "system", "tool"]), rng.choice(["Yes.", "No!", "", "cut off", f"Text {i}? ", "é."]))
                 for _ in range(rng.randint(1, 9))] for i in range(150)}
    rows = [(i, n + n // 4, role, text, 0) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in conversations.repair_conversations(df).collect()}
    assert len(got) == len(talks)
    for i, talk in talks.items():
        faults, cost, audit, said = _cheapest(talk)
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        last = len(talk) - 1
        assert tuple(got[i]) == (i, last + last // 4 + 1 - len(talk), *faults, illegal, cost, audit, hashlib.sha256(said.encode()).hexdigest())


def test_conversation_repair_of_missing_values(spark):
    df = spark.createDataFrame([(1, None, None, None), (1, None, "user", "Hi."), (1, 4, "assistant", "Hello.")] * 2, "conv_id long, turn long, role string, text string")
    (r,) = conversations.repair_conversations(df).collect()
    assert (r.gaps, r.blank, r.duplicate, r.cost, sorted(r.audit)) == (0, 2, 2, 8, sorted("DDKDKD"))
    assert conversations.repair_conversations(df.where("false")).count() == 0


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root_and_paths(leaves):
    """Root of the tree, and of each leaf the siblings up to it as (comes before, digest)."""
    paths, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, place in zip(paths, places, strict=True):
            path.append((place % 2 == 1, "".join(leaves[place ^ 1:(place ^ 1) + 1])))
        leaves, places = [_hash(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)], [p // 2 for p in places]
    return leaves[0], paths


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 700, None: 1, "é": 3, "de": 256}])
def test_manifest_matches_trees_in_memory(spark, counts):
    langs = [lang for lang, n in counts.items() for _ in range(n)]
    rows = [(i, None if i % 5 == 0 else f"tëxt {i}", lang, "web" if i % 3 else None, None if i % 11 == 3 else i, None if i % 11 == 3 else i + (i % 7 == 2))
            for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found_n_chars long")
    got = {r.doc_id: tuple(r)[1:] for r in manifest.verify_documents(docs.repartition(5)).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, n: _hash(*map(field, (r[0], r[3], r[2], n, r[1])))
    order = sorted(counts, key=lambda lang: (lang or "").encode())
    trees = [_root_and_paths([leaf(r, r[4]) for r in rows if r[2] == lang]) for lang in order]
    root, above = _root_and_paths([top for top, _ in trees])
    want = {}
    for lang, (top, paths), rest in zip(order, trees, above, strict=True):
        for r, path in zip((r for r in rows if r[2] == lang), paths, strict=True):
            folded = leaf(r, r[5])
            for before, sibling in path + rest:
                folded = _hash(sibling, folded) if before else _hash(folded, sibling)
            want[r[0]] = (leaf(r, r[4]), top, root, _hash(*[s for _, s in path + rest]), folded, folded == root)
    assert got == want and all(v[-1] == (rows[i][4] == rows[i][5]) for i, v in got.items())


def test_manifest_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", "x", 1)] * 3 + [(None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.verified for r in manifest.verify_documents(docs).collect()] == [True] * 4
    none = manifest.verify_documents(docs.where("false"))
    assert none.count() == 0 and none.columns[-1] == "verified"
