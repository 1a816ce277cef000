"""Spelling variants against a comparison of every two words."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations

from tests.llm.rows import LOW, documents, texts
from usagelake.llm.spelling_variants import choose_pivots, group_variants, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = top if top and counts[top] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return out


def test_all_near_words_are_found(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("aabcdé") for _ in range(rng.randint(4, 7))) for _ in range(500)} | {"aaaa", "aaaaa", "aaaaaa", "ababab", "bababa", "abababa"}
    counts = {w: int(2 ** rng.uniform(0, 12)) for w in words}
    got = {r[0]: tuple(r[1:]) for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}
    assert got == _plain(counts)
    assert sum(r[3] for r in got.values()) > 500


def test_words_of_documents_with_slips(spark):
    rows = texts(seed=6, count=120) + [(7001, "Straße STRASSE Façade facade façades ÀÉÎ " * 5, None, None)]
    want = Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOW)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            want[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 7 == 0 else word] += 1
    want = _plain({w: n for w, n in want.items() if len(w) >= 5 and n >= 3})
    got = {r[0]: tuple(r[1:]) for r in spelling_variants(documents(spark, rows), slip=7).collect()}
    assert got == want and any(r[0] for r in want.values())


def test_pivots_are_the_cheapest_disjoint_pairs():
    rng = random.Random(2)
    for _ in range(300):
        weights = [rng.choice([None, *range(9)]) for _ in range(rng.randint(3, 8))]
        choices = [c for c in combinations(range(len(weights)), 2) if c[1] - c[0] > 1 and None not in (weights[c[0]], weights[c[1]])]
        if choices:
            a, b = choose_pivots(weights)
            assert b - a > 1 and weights[a] + weights[b] == min(weights[x] + weights[y] for x, y in choices)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "12 34"), (3, "rare words")], "doc_id bigint, text string")
    assert spelling_variants(docs).count() == 0 == spelling_variants(docs.limit(0)).count()
