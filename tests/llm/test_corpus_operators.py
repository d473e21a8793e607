"""Corpus operators on small tables against brute force in plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkmine.llm import (components, decontamination, language, lines, mixing, near_duplicates, passages, quality,
                           secrets, topk, toxicity)

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ten") for b in ("ra", "su", "vo", "") for c in ("n", "s", "l", "t", "mo")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, repeated rows, nulls and odd texts, with a column whose name clashes."""
    base = prose(1, 120)
    near = base.replace(" ", "  ", 3).rsplit(" ", 2)[0] + " other end"
    texts = [base, base, near, base.upper(), prose(2, 80) + " " + base[100:400] + " " + prose(3, 40), None, "", " \t\n", "one two",
             "One  two", "é" * 70, "x" + "é" * 70, prose(4, 6), "zero\0byte " + prose(5, 30), prose(6, 3000)]
    rows = [(i, text, None if i % 4 == 0 else f"s{i % 3}", "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[5], (None, base, None, "kept"), (None, None, None, None)],
                                 "doc_id long, text string, source string, component string")


def texts_by_id(docs) -> dict:
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_components_of_stars_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = spark.createDataFrame([*chain, *[(7, i) for i in range(8, 60)], (3, 3), (200, 7), (200, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [*range(7, 60), 200]}
    assert components.connected_components(edges.limit(0)).count() == 0


def test_near_duplicates_match_full_comparison(spark, docs):
    sets = {}
    for i, text in texts_by_id(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_near_duplicate_group_is_compared_in_blocks(spark):
    words = prose(9, 200).split()
    texts = [(i, " ".join([*words[: i % 190], f"new{i}", *words[i % 190 + 1:]])) for i in range(300)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_pipeline_keeps_one_of_documents_alike_to_four_fifths(spark):
    words = [f"word{i}" for i in range(200)]
    # Four changed words leave 176 of 216 shingles in common, 81%; six leave 166 of 226, 73%.
    texts = [" ".join("other" if i % 30 == 9 and i < 30 * n else w for i, w in enumerate(words)) for n in (0, 4)] + [
        " ".join(f"new{i}" if i % 30 == 9 and i < 180 else w for i, w in enumerate(words[::-1])), " ".join(words[::-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {0, 2, 3}


def test_sketch_agrees_as_often_as_sets_do():
    common, rest = np.arange(1, 701, dtype=np.uint64), np.arange(10_000, 10_300, dtype=np.uint64)
    a, b = np.concatenate([common, rest[:150]]), np.concatenate([common, rest[150:]])
    sketch = near_duplicates.fast_similarity_sketch(np.concatenate([a, b, a[:1]]), np.array([0, 850, 1700, 1701]), 2000)
    assert abs((sketch[0] == sketch[1]).mean() - 0.7) < 0.05
    assert (sketch != np.uint64(2 ** 64 - 1)).all()


def test_repeated_passages_match_all_strings(spark, docs):
    seen, want = set(), {}
    for i, text in sorted(texts_by_id(docs).items()):
        data = text.encode()
        strings = [data[k: k + 50] for k in range(len(data) - 49)]
        covered = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        want[i] = (len(data), len(covered), bytes(c for k, c in enumerate(data) if k not in covered))
    rows = passages.without_repeated_passages(docs).collect()
    assert len(rows) == docs.count() and "component" in rows[0]
    assert {r.doc_id: (r.passages.n_bytes, r.passages.n_removed, bytes(r.passages.kept)) for r in rows if r.doc_id is not None} == want
    assert passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_benchmark_passages_match_windows_and_point_into_the_text(spark, docs):
    item = prose(2, 80).split()
    benchmark = spark.createDataFrame([(1, " ".join(item[5:30])), (2, "One, TWO!"), (2, "one two"), (3, None), (4, "?!"), (None, prose(6, 12))],
                                      "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark)
    hits = {r.doc_id: r.passages for r in found.collect() if r.doc_id is not None}
    assert {i for i, p in hits.items() if p.hits} == {4, 8, 9, 14}
    [hit] = hits[4].hits
    text = texts_by_id(docs)[4]
    assert (hit.item, hit.first_word, hit.last_word) == ("1", 5, 29) and text[hit.start: hit.end] == " ".join(item[5:30])
    assert hits[14].hits[0].item is None and hits[5].n_words == 0
    parts = decontamination.benchmark_passages(docs, benchmark, part_bytes=50)
    assert {r.doc_id for r in parts.where(F.size("passages.hits") > 0).collect()} == {4, 8, 9, 14}
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).where(F.size("passages.hits") > 0).count() == 0


def test_window_shorter_or_longer_than_a_shared_run(spark):
    words = prose(12, 40).split()
    built = decontamination.build_automaton([("a", " ".join(words))])
    for length in (9, 10, 11, 16):
        for at in (0, 1, 7, 24):
            text = [b"before", *[w.encode() for w in words[at: at + length]], b"after"]
            found = decontamination._matches(*built, text, 10)
            assert [h[1:] for h in found] == ([(1, length)] if length >= 10 else [])


def test_certain_secrets_match_and_weak_parts_need_company(spark):
    # Invented credentials.
    access, key = "AKIA" + "Q7" * 8, "aB3" + "dE5fG7" * 6
    texts = ["", None, f"{access} then {key} and https://example.org/login", f"only {key} and https://example.org here",
             f"{access} " + "far " * 100 + key, "token=secret: abcdefghijklmnop", "pässwörter 😀 PASSWORD = 'abcdefghijkl' " + "0f" * 9,
             "api_key: short; apikey:long-enough-value", "\n".join(f"secret={'v' * 12}{i}" for i in range(300))]
    docs = spark.createDataFrame([*enumerate(texts), (2, texts[2]), (None, texts[2])], "doc_id long, text string")
    patterns = [(k, re.compile(p), g, n) for k, (p, g, n) in secrets.CERTAIN.items()]
    rows = secrets.secret_spans(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = texts[2 if row.doc_id is None else row.doc_id] or ""
        want = sorted((m.start(), secrets.KINDS.index(k), m.end()) for k, p, g, n in patterns for m in p.finditer(text) if len(m[g]) >= n)
        assert [tuple(s) for s in row.certain] == want
        linked = [text[s.start: s.end] for s in row.linked]
        assert linked == ([key, "https://example.org/login"] if text == texts[2] else [])


def test_key_after_an_equals_sign_completes_a_credential(spark):
    # Invented credentials.
    access, key = "AKIA" + "Q7" * 8, "aB3" + "dE5fG7" * 6 + "h"
    texts = [f"AWS_ACCESS_KEY_ID={access}\naws_secret_access_key={key}\n", f"aws_secret_access_key={key}", f"{access} secret={key}"]
    rows = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[texts[r.doc_id][s.start: s.end] for s in r.linked] for r in rows] == [[key], [], []]


def test_mix_meets_targets(spark, docs):
    plan = mixing.with_copies(docs).select("doc_id", "source", "mix.*", "component").collect()
    sizes = {r.source: r.source_size for r in plan}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    open_sources, target, left = set(order), {}, 1.5 * sum(sizes.values())
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level >= 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else {s: weight[s] * level for s in open_sources}
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    assert all(r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 2 for r in plan)
    many = spark.range(6000).selectExpr("id doc_id", "concat('s', id % 3) source", "repeat('a ', 1 + int(id % 7)) text")
    taken = mixing.mixed(many).groupBy("source").agg(F.sum(mixing.word_count()).alias("n")).collect()
    want = {r.source: r.target for r in mixing.with_copies(many).select("source", "mix.target").distinct().collect()}
    assert all(abs(r.n - want[r.source]) < 0.05 * want[r.source] for r in taken)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_repeated_and_nearly_repeated_lines_go_once(spark):
    shared, long_line = prose(20, 12), prose(21, 300)
    texts = [f"{shared}\nfirst", f"second\n{shared.upper()}!", None, "", "yes\nyes", long_line, f"{prose(22, 9)}\n{long_line} 7", f"{shared}\n{shared}"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in lines.without_repeated_lines(docs).collect()}
    assert found == {0: (texts[0], 0), 1: ("second", 1), 2: (None, 0), 3: ("", 0), 4: ("yes", 1), 5: (long_line, 0),
                     6: (prose(22, 9), 1), 7: ("", 2)}
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_one_typing_error_are_one_group(spark):
    line = prose(30, 60)
    changed = [line, *[line.replace(w, w + "q", 1) for w in dict.fromkeys(line.split()[:12])]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*changed, prose(31, 60)])], "doc_id long, text string")
    dropped = {r.doc_id for r in lines.without_repeated_lines(docs).where("dropped_lines > 0").collect()}
    assert dropped == set(range(1, len(changed)))


@pytest.mark.parametrize("length", [5, 8, 10, 14, 19, 20, 24, 60])
def test_lines_with_a_fifth_of_their_words_edited_are_one_group(spark, length):
    texts = []
    for seed in range(20):
        words = [f"{w}{'abcdefghijklmnopqrst'[seed]}" for w in prose(100 + seed, length).split()]
        changed, fewer = list(words), list(words)
        for i in random.Random(seed).sample(range(length), length // 5):
            changed[i], fewer[i] = "other", ""
        texts += [" ".join(words), " ".join(changed)] + [" ".join(fewer)] * (length > 5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in lines.without_repeated_lines(docs).where("dropped_lines = 0").collect()}
    assert kept == set(range(0, len(texts), len(texts) // 20))


def test_word_put_into_or_taken_from_a_long_line_makes_no_other_line(spark):
    words = prose(40, 700).split()
    texts = [" ".join(w) for w in (words, ["new", *words], words[1:], [*words[:350], "new", *words[350:]], prose(41, 700).split())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in lines.without_repeated_lines(docs).where("dropped_lines > 0").collect()} == {1, 2, 3}


def test_short_lines_go_if_they_are_equal(spark):
    chinese = "我们每天早上在公园里散步然后回家吃早饭"
    texts = ["Page 12\n\nyes", "Page 13\n\n yes ", "Yes\n---\n12", "12\n---\nmore", chinese, chinese.replace("早饭", "午饭"), "天气很好", "天气很好\n天气不好"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in lines.without_repeated_lines(docs).orderBy("doc_id").collect()]
    assert found == [texts[0], "Page 13\n", texts[2], "more", chinese, "", texts[6], "天气不好"]


def test_alike_lines_between_others_of_their_block_are_found(spark):
    # Both lines share most runs of words, in an order that makes them unlike each other.
    words = WORDS[:24]
    one, other = words, words[12:] + words[:12]
    variants = [" ".join([*line[:i], line[i + 1], line[i], *line[i + 2:]]) for i in range(0, 22, 2) for line in (one, other)]
    docs = spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string")
    kept = {r.doc_id for r in lines.without_repeated_lines(docs).where("dropped_lines = 0").collect()}
    assert kept == {0, 1}


def test_top_k_matches_full_search(spark):
    random_ = np.random.default_rng(5)
    vectors = [(i, (random_.normal(size=16) + 3 * (i % 4 == 0)).tolist()) for i in range(400)]
    odd = [(400, None), (401, [float("nan")] * 16), (402, [None] * 16), (403, [float("inf")] * 16), (404, []), (None, [1.0] * 16), (405, [2.0]), vectors[3], (406, vectors[8][1])]
    rows = topk.top_k(spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 8 == 0).collect()
    held = {i: np.floor(64 * np.pad(np.array(v), (0, 16 - len(v)))).astype(int) for i, v in [*vectors, odd[4], odd[6], odd[8]]}
    for query in range(0, 400, 8):
        want = sorted((-int(held[query] @ v), i) for i, v in held.items() if i != query)[:20]
        got = sorted((r["rank"], -r.score, r.vec_id) for r in rows if r.query_id == query)
        assert got == [(n + 1, *w) for n, w in enumerate(want)]
    assert topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_index_stops_early_only_when_certain():
    random_ = np.random.default_rng(6)
    vectors = np.where(random_.random((500, 32)) < 0.1, random_.integers(20, 60, (500, 32)), random_.integers(-1, 2, (500, 32)))
    index, queries = topk.ImpactIndex(vectors), vectors[:20]
    own = np.arange(500)[:, None] == np.arange(20)
    for q, (rows, scores) in enumerate(index.search(queries, own, 5)):
        full = vectors @ queries[q]
        assert (scores == full[rows]).all() and q not in rows
        assert set(np.sort(np.delete(full, q))[-5:]) <= set(scores)


def labelled(spark, make, n: int = 400):
    rows = [(i, *make(i)) for i in range(n)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(n, None), (n + 1, ""), (None, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] + [(n + 2, None), (None, 1)], "doc_id long, mark int")
    return docs, labels, {i: label for i, _, label in rows}


def accuracy(scored, labels) -> float:
    rows = scored.collect()
    assert all(0 <= r.score <= 1 for r in rows)
    return np.mean([(r.score >= 0.5) == labels[r.doc_id] for r in rows if r.doc_id in labels and r.doc_id % 4 == 0])


def test_quality_is_learned_from_look_of_words(spark):
    docs, labels, truth = labelled(spark, lambda i: (prose(i, 50), 1) if i % 3 else (prose(i, 50).replace(" ", "%% "), 0))
    weights = quality.fit_quality(docs.where("doc_id % 4 > 0"), labels, label="mark")
    assert accuracy(docs.select("doc_id", quality.quality_score(weights).alias("score")), truth) > 0.95
    assert not quality.fit_quality(docs, labels.limit(0), label="mark").any()


def test_toxicity_is_learned_from_pairs_of_terms(spark):
    # "grub" and "northerner" are harmless apart and toxic together.
    def make(i):
        words = [prose(i, 40), *["grubby"] * (i % 4 in (1, 3)), *["northerner"] * (i % 4 in (2, 3))]
        return " ".join(words), int(i % 4 == 3)
    docs, labels, truth = labelled(spark, lambda i: make(i // 5), 3000)
    model = toxicity.fit_toxicity(docs.where("doc_id % 4 > 0"), labels, label="mark")
    assert accuracy(docs.select("doc_id", toxicity.toxicity_score(model).alias("score")), truth) > 0.95
    unknown = toxicity.fit_toxicity(docs, labels.limit(0), label="mark")
    assert docs.select(toxicity.toxicity_score(unknown).alias("score")).where("score NOT BETWEEN 0.3 AND 0.7").count() == 0


def test_toxicity_is_learned_from_terms_that_mark_nothing_apart(spark):
    # Each of the four invented words is as common in toxic texts as in harmless ones; only two of the pairs are toxic.
    def make(i):
        one, other = i // 4 % 2, i // 8 % 2
        return f"{prose(i, 15)} {('grubby', 'mouldy')[one]} {('northerner', 'islander')[other]}", int(one == other)
    docs, labels, truth = labelled(spark, make, 4000)
    model = toxicity.fit_toxicity(docs.where("doc_id % 4 > 0"), labels, label="mark")
    scored = docs.where("doc_id % 4 = 0").select("doc_id", toxicity.toxicity_score(model).alias("score"))
    assert accuracy(scored, truth) > 0.9


def test_toxicity_is_found_among_many_harmless_words(spark):
    # Invented texts: one word marks the toxic ones, and 200 of 4,000 others mark nothing.
    def make(i):
        pick = random.Random(i)
        return " ".join([*(f"w{pick.randrange(4_000)}x" for _ in range(200)), *["grubby"] * (i % 10 == 3)]), int(i % 10 == 3)
    docs, labels, truth = labelled(spark, make, 2000)
    model = toxicity.fit_toxicity(docs.where("doc_id % 3 > 0"), labels, label="mark")
    score = {r.doc_id: r.score for r in docs.where("doc_id % 3 = 0").select("doc_id", toxicity.toxicity_score(model).alias("score")).collect()}
    assert all((score[i] >= 0.7) == bool(truth[i]) for i in score if i in truth)


def test_profiles_of_many_short_texts_are_those_of_each_alone():
    chosen = random.Random(3)
    texts = ["".join(chr(chosen.randrange(0x4E00, 0x9FA5)) for _ in range(15)) for _ in range(10_000)]
    vectors = np.concatenate([language.profiles(part)[0] for part in language.slices(pa.array(texts), 1 << 20)])
    for i in range(0, 10_000, 997):
        alone = language.profiles(next(language.slices(pa.array(texts[i: i + 1]), 1 << 20)))[0][0]
        assert vectors[i] == pytest.approx(alone, abs=1e-5)


def test_language_is_learned_from_letters(spark):
    kinds = {"aa": "the thing that was", "bb": "çà où être déjà", "cc": "это просто слова"}
    rows = [(i, " ".join(random.Random(i).sample(text.split() * 5, 12)), lang) for i, (lang, text) in enumerate(list(kinds.items()) * 30)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "", None), (None, "x", "cc")], "doc_id long, text string, lang string")
    known = language.fit_languages(docs.where("doc_id % 4 > 0"))
    found = {r.doc_id: r.found for r in docs.select("doc_id", language.language_of(known).alias("found")).collect()}
    assert all(found[i].lang == lang and 0 < found[i].score <= 1 for i, _, lang in rows)
    assert all(found[i].lang == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert docs.select(language.language_of(language.fit_languages(docs.limit(0))).alias("f")).where("f.lang <> 'und'").count() == 0
