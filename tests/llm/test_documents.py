"""Document operators against brute-force versions on small rows."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import LOW, documents, texts
from usagelake.llm.benchmark_leaks import find_leaks
from usagelake.llm.near_documents import near_document_groups
from usagelake.llm.near_lines import remove_repeated_lines, within_edits
from usagelake.llm.repeated_passages import remove_repeated_passages
from usagelake.llm.source_mixing import mix_sources


def _root(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80), (1, 50)])
def test_near_document_groups(spark, words, percent):
    rows = texts()
    sets = {}
    for key, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOW))
        sets[key] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    parent = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = _root(parent, a), _root(parent, b)
                parent[max(x, y)] = min(x, y)
    got = near_document_groups(documents(spark, rows), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(s), _root(parent, k), _root(parent, k) == k) for k, s in sets.items()}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_within_edits():
    words = [b"", b"a", b"ab", b"ba", b"abab", b"babb", b"aabb", b"bbbbb"]
    pairs = [(a, b) for a in words for b in words]
    for edits in range(4):
        assert within_edits([a for a, _ in pairs], [b for _, b in pairs], edits).tolist() == [_distance(a, b) <= edits for a, b in pairs]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_remove_repeated_lines(spark, edits):
    lines = ["abcdefgh", "abcdefgx", " abcdefgh ", "abcdefg", "short", "", "12345678", "12345679", "qwertyui", "qwertzui", "qwXrtzui"]
    rows = [(i, "\n".join(lines[i::3]), None, None) for i in range(3)] + [(3, None, None, None), (4, "", None, None), (5, lines[0] + "\n" + lines[0], None, None)]
    places = [(d, n, line) for d, text, *_ in rows for n, line in enumerate((text or "").split("\n"))]
    long = [p for p in places if len(p[2].strip()) >= 7]
    parent = {p: p for p in long}
    for p in long:
        for q in long:
            if p < q and _distance(p[2].strip(), q[2].strip()) <= edits:
                a, b = _root(parent, p), _root(parent, q)
                parent[max(a, b)] = min(a, b)
    kept = {d: [line for e, n, line in places if e == d and (e, n, line) not in parent or (e, n, line) in parent and e == d and parent[(e, n, line)] == (e, n, line)] for d, *_ in rows}
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, rows), edits, 7).collect()}
    assert got == {d: None if text is None else "\n".join(kept[d]) for d, text, *_ in rows}


def test_short_lines_go_when_equal(spark):
    rows = [(1, "Menu\n\nx\nHome", None, None), (2, " Menu \n\nHomes\nx\n  \nx", None, None)]
    assert {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, rows)).collect()} == {1: rows[0][1], 2: "\nHomes\n  "}


def test_edits_count_characters(spark):
    lines = ["Der Zug nach Koln fahrt heute", "Der Zug nach Köln fahrt heute", "我们今天下午去公园散步", "我们明天下午去公园散步", "我们今天下午去公园散", "他们明天下午去公园跑步"]
    rows = [(i, line, None, None) for i, line in enumerate(lines)]
    assert [r.text for r in remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()] == [lines[0], "", lines[2], "", "", lines[5]]


def test_remove_repeated_passages(spark):
    passage = "One two three four, five six seven. Eight nine ten eleven twelve! Thirteen fourteen."
    rows = [(1, f"Own start here. {passage} Own end.", None, None), (2, f"Other words first. {passage}\nThen others.", None, None), (3, "Thirteen fourteen. Clean  text, kept as it is.\n", None, None), (4, None, None, None), (5, "", None, None)]
    got = {r.doc_id: (r.text, r.n_removed > 0) for r in remove_repeated_passages(documents(spark, rows), min_words=7).collect()}
    assert got == {1: (rows[0][1], False), 2: ("Other words first. Then others.", True), 3: (rows[2][1], False), 4: (None, False), 5: ("", False)}


def test_passages_go_to_their_end(spark):
    def sentence(name, count):
        return " ".join(f"{name}{i}" for i in range(count)) + "."

    passages = [" ".join(sentence(f"{k}{n}", n) for n in sizes) for k, sizes in enumerate([(28, 2, 27), (19, 18, 17), (3, 40, 5), (55,), (12, 12)])]
    rows = [(i, f"Before {i}. {p} After {i}.", None, None) for i, p in enumerate(passages * 2)]
    got = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert got == {i: text if i < len(passages) else f"Before {i}. After {i}." for i, text, *_ in rows}


def test_find_leaks(spark):
    rows = texts(2)
    items = [(1, rows[3][1][:300]), (2, rows[8][1]), (3, "word"), (4, "TWO words"), (4, "word"), (5, None), (6, "..."), (None, rows[5][1])]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOW))

    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    expected = {}
    for key, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in {len(k) for k in windows}:
                if i + n <= len(w) and tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])] - {None}
        expected[key] = (len(w), len(hit), sorted(map(str, found)), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string").withColumn("words", F.lit(0))
    got = find_leaks(documents(spark, rows), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == expected
    assert find_leaks(documents(spark, rows), benchmark.limit(0)).where("contaminated or n_hit > 0").count() == 0


def test_mix_sources(spark):
    rows = texts(3, 200)
    got = mix_sources(documents(spark, rows), [5, 2, 1]).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t, *_ in rows}
    sources = sorted({r[3] for r in rows} - {None}) + [None]
    total = {s: sum(sizes[r[0]] for r in rows if r[3] == s) for s in sources}
    weight = {s: [5, 2, 1][i % 3] for i, s in enumerate(sources)}
    target, free = {}, set(sources)
    while True:
        level = (sum(total.values()) - sum(target.values())) / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > 3 * total[s]}
        if not above:
            break
        target |= {s: 3 * total[s] for s in above}
        free -= above
    target |= {s: weight[s] * level for s in free}
    for s in sources:
        own = [r for r in got if r.source == s]
        assert all(r.size == sizes[r.doc_id] and r.source_size == total[s] and r.taken == r.size * r.copies <= 3 * r.size for r in own)
        assert own[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in own) == pytest.approx(target[s], rel=0.05)


def test_empty_tables(spark):
    empty = documents(spark, texts()).limit(0)
    for result in (near_document_groups(empty), remove_repeated_lines(empty), remove_repeated_passages(empty), mix_sources(empty, [1]), find_leaks(empty, spark.createDataFrame([(1, "a b")], "item_id bigint, text string"))):
        assert result.count() == 0
