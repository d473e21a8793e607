"""Fingerprint groups, spelling variants and ranked search against brute force, on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from sparkmine.llm import fingerprints, lexical_search, spelling

SCHEMA = "doc_id long, text string, component long, word string"


def invented(seed: int, n: int) -> str:
    letters = random.Random(seed)
    return " ".join("".join(letters.choice("aeinorst") for _ in range(letters.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [invented(i, 30 + 7 * i) for i in range(40)]
    texts += [texts[3], texts[3], texts[4] + " end", texts[5].upper(), "  " + texts[6].replace(" ", "\n")]
    texts += [None, "", " \t\n", "one", "one two", "ÉCOLE école 12 a1b2", "x" * 50_000, "same words " * 5_000]
    # Columns named like those the operators work with must not get in the way.
    return [(i * 3 % 101, text, 7, "x") for i, text in enumerate(texts)]


def simhash(text: str | None) -> int:
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark, rows):
    got = {r.doc_id: r for r in fingerprints.fingerprint_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    marks = {key: simhash(text) for key, text, *_ in rows}
    group = {key: key for key in marks}
    for _ in marks:
        group = {a: min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3) for a in marks}
    assert {key: (row.fingerprint, row.component_id) for key, row in got.items()} == {
        key: (f"{marks[key]:016x}", group[key]) for key in marks}


def test_fingerprints_up_to_three_bits_apart_are_linked_wherever_the_bits_are(spark):
    chosen = random.Random(5)
    pairs = []
    for _ in range(300):
        one = chosen.getrandbits(64)
        pairs.append((one, one ^ sum(1 << bit for bit in chosen.sample(range(64), chosen.randint(1, 4)))))
    signed = np.array(pairs, np.uint64).view(np.int64)
    links = fingerprints.fingerprint_links(spark.createDataFrame([(int(f),) for f in signed.ravel()], "fingerprint long").distinct()).collect()
    found = {frozenset((link.a, link.b)) for link in links}
    assert found == {frozenset(map(int, pair)) for pair, (a, b) in zip(signed, pairs) if (a ^ b).bit_count() <= 3}


def test_large_group_of_fingerprints_is_linked_as_one_without_all_pairs():
    group = np.array([1 << i | 1 << j for i in range(64) for j in range(i)], np.uint64)
    links = list(fingerprints.close_links(group, distance=2))
    assert len(links) == len(group) - 1 and len({int(b) for _, b in links}) == len(links)
    assert list(fingerprints.close_links(np.array([0, 15, 255], np.uint64))) == []


def test_rows_without_a_key_join_no_group(spark):
    docs = spark.createDataFrame([(None, "a b c d", 1, ""), (4, "a b c d", 1, ""), (4, "a b c d", 1, ""), (9, "a b c d", 1, "")], SCHEMA)
    got = [(r.doc_id, r.component_id) for r in fingerprints.fingerprint_groups(docs).collect()]
    assert sorted(got, key=str) == [(4, 4), (4, 4), (9, 4), (None, None)]


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:])


def test_spellings_match_comparison_of_all_words(spark):
    # Invented misspellings.
    letters = random.Random(2)
    text = ["banana", "bananaa", "rhododendron " * 400, "rhododendren " * 25, "rhododendrenn " * 2, "Été ÉTÉTÉTÉ été_étéàété", None, ""]
    stems = ["necessary", "separately", "aaaaaaaaaa", "occurrence", "ocurrences"]
    for _ in range(600):
        word = letters.choice(stems)
        for _ in range(letters.choice([0, 0, 0, 1, 1, 2])):
            at = letters.randrange(len(word))
            word = word[:at] + letters.choice(["", "a", "e", word[at] * 2]) + word[at + 1:]
        text.append(f"{word}, {word}")
    docs = spark.createDataFrame([(i, t, 1, "w") for i, t in enumerate(text)], SCHEMA)
    count = Counter()
    for i, t in enumerate(text):
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = spelling.zlib.crc32(f"{i}:{word}".encode())
            count[word[:h % len(word)] + word[h % len(word) + 1:] if h % 31 == 0 else word] += 1
    words = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-words[v], v) for v in words if one_edit(w, v)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * words[w] else None for w in words}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    got = spelling.spelling_forms(spelling.word_counts(docs)).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert len(got) == len(words) and any(root(w) != form[w] for w in words if form[w])


def test_grams_left_alone_by_an_edit_are_the_same_in_both_words():
    common = {"ab", "aba", "ba", "bb"}
    letters = random.Random(8)
    for _ in range(500):
        one = "".join(letters.choice("ab") for _ in range(letters.randint(3, 9)))
        at = letters.randrange(len(one))
        for other in (one[:at] + one[at + 1:], one[:at] + "c" + one[at + 1:]):
            place = next((i for i, (x, y) in enumerate(zip(one, other)) if x != y), len(other))
            taken = {key for p, put_in, key in spelling.edit_keys(one, common) if p == place and not put_in}
            put = {key for p, put_in, key in spelling.edit_keys(other, common) if p == place and put_in == (len(other) < len(one))}
            assert taken and taken == put


def best_by_counting(docs: list[tuple], query: str, best: int) -> list[tuple]:
    def terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    counted = [(key, found) for key, found in ((key, terms(text)) for key, text, *_ in docs) if found]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    scores = []
    for key, c in counted:
        m = 50 + 50 * sum(c.values()) * n // total
        scores.append((sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counted) + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                           for t in terms(query) if t in c), key))
    return [(key, score) for score, key in sorted(scores, key=lambda s: (-s[0], s[1])) if score > 0][:best]


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 20])
def test_search_matches_scoring_of_every_document(spark, rows, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    queries = [(i, rows[i][1][:150]) for i in range(12)] + [(20, "École one"), (21, None), (22, ""), (23, "unheardof"), (24, rows[3][1])]
    got = lexical_search.best_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, "item_id int, text string"), best=5).collect()
    for key, text in queries:
        own = sorted((r for r in got if r.item_id == key), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert [(r.doc_id, r.score) for r in own] == best_by_counting(rows, text or "", 5)


def test_empty_tables_give_empty_results(spark):
    none, queries = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert fingerprints.fingerprint_groups(none).count() == 0
    assert spelling.spelling_forms(spelling.word_counts(none)).count() == 0
    assert lexical_search.best_documents(none, queries).count() == 0
    assert lexical_search.best_documents(none, queries.limit(0)).count() == 0
