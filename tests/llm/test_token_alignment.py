"""Token alignment against a plain version that tokenizes whole texts and counts pairs in dictionaries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import documents, texts
from usagelake.llm import token_alignment
from usagelake.llm.token_alignment import align_tokens


def _plain(rows):
    """The result for every text, from tokens of the whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = token_alignment._byte_letters()

    def ends(parts):
        out, at = [], 0
        for part in parts:
            at += len(part)
            out.append(at)
        return out

    found, holders = [], defaultdict(set)
    for at, text in enumerate(rows):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        left = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        right = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i in b for n in [second.id_to_piece(i)]]
        if not text or not b"".join(left) == b"".join(right) == (" " + text).encode():
            found.append(([], [], []))
            continue
        left, right = ends(left), ends(right)
        groups, links = [], []
        low = 0
        for high in sorted(set(left) & set(right)):
            x = [i for i, e in zip(a, left) if low < e <= high]
            y = [i for i, e in zip(b, right) if low < e <= high]
            groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
            links += [(i, j) for i in x for j in y]
            low = high
        for link in links:
            holders[link].add(at)
        found.append((a, b, groups, links))
    best = defaultdict(int)
    for (i, _), docs in holders.items():
        best[i] = max(best[i], len(docs))
    out = []
    for a, b, groups, *links in found:
        links = links[0] if links else []
        out.append((len(a), len(b), len(groups), len(links), sum(len(holders[p]) == best[p[0]] for p in links), sum(len(holders[p]) for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return out, {p: len(d) for p, d in holders.items()}


#: Made-up texts with characters that tokenizers treat specially.
ODD = ["  two  spaces ", "tab\there\n\n  line", "<|endoftext|> and <s> </s> <unk>", "a▁b", "l'été, 3.14€ it's 漢字 😀!", "\x1cfs!\x1cx", " ", "\n", " nbsp em", "x" * 300, "é ́", "no-break　 wide", "\r\nwin;\r\n\r\n\nend),\r x \r", "\x00nul \x07", "they'll  'S"]


def test_pairs_and_scores_equal_counting_by_hand(spark):
    rng = random.Random(3)
    rows = [t for _, t, *_ in texts(count=20)] + ODD + ODD[:3]
    alphabet = [*" \n\t\r.,'!-", "é", "ß", "漢", "a", "b", "the", "ing", " ", "\x1d", "0", "12", "😀"]
    rows += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 80))) for _ in range(150)]
    want, pairs = _plain(rows)
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(rows)]).repartition(3)
    found, counts = align_tokens(docs)
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert [got[i] for i in range(len(rows))] == want
    assert {(r.a, r.b): r["count"] for r in counts.collect()} == pairs


def test_common_pairs_in_many_small_blocks_and_full_bitmaps(spark):
    # "the" is in every document, often enough for a plain bitmap and several planes.
    rows = [" ".join(["the"] * (i % 9 + 1) + [f"w{i % 7}"]) for i in range(700)]
    want, _ = _plain(rows)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").coalesce(2)
    assert {r[0]: tuple(r[1:]) for r in align_tokens(docs)[0].collect()} == dict(enumerate(want))


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two"), (2, None)], "doc_id bigint, text string")
    rows = align_tokens(docs)[0].collect()
    assert Counter(r.doc_id for r in rows) == {None: 1, 1: 2, 2: 1}
    assert {r.count_sum == 3 * r.n_links for r in rows} == {True}
    assert align_tokens(docs.limit(0))[0].count() == 0


def test_words_learnt_together_equal_words_learnt_alone():
    folder = os.environ["TOKENIZER_DIR"]
    together, alone = (token_alignment.Words(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")) for _ in range(2))
    words = [w for t in [*ODD, *(f"word{i} x{i}y\nthing{i}," for i in range(400))] for w in token_alignment._WORD.findall(" " + t)]
    calls = []
    encode = together.second.encode
    together.second.encode = lambda text: calls.append(text) or encode(text)
    together.learn(words)
    for word in words:
        alone.learn([word])
    assert together.keys() == alone.keys() and 0 < len(together.lost) == len(alone.lost)
    assert len(calls) < len(together) / 10
    for found in (together, alone):
        ends = np.cumsum(found.sizes()[:, 3])
        found.all = {w: (found.shown[i], found.sizes()[i].tolist(), found.pairs()[ends[i] - found.sizes()[i, 3] : ends[i]].tolist()) for w, i in found.items()}
    assert together.all == alone.all
