"""Which tokens of two tokenizers stand for the same text, and how often across a corpus.

Two tokenizers cut the same bytes differently. Wherever both end a token at the
same byte, the text falls into groups, and every token of the one is linked
with every token of the other in its group. A pair of ids that is linked in many
documents is a likely translation between the two vocabularies.

Pair counts come from an inverted index. Documents are dealt into blocks of
``BLOCK``, and a block keeps, for each pair, compressed bitmaps of its
documents: one of those that hold the pair, and planes with the binary digits
of how many more times they hold it. The first bitmaps' sizes add up to the
pair's document count, and a second pass over the bitmaps returns the counts to
the documents. No task holds more than the bitmaps of one block.

Texts repeat their words, so each distinct word with the white space before it
is tokenized once per task, together with other new words. This is exact because neither tokenizer has tokens
that start in a word and end behind it, which is checked when they are loaded.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.llm.grouping import stored

#: Documents of a block, and words that a block or a task's word list holds at most before it is closed.
BLOCK, BLOCK_WORDS, KNOWN_WORDS = 4096, 1_200_000, 300_000
#: New words that are tokenized as one text, and words of documents that wait for that.
JOINED, WAITING = 256, 50_000

_SPACE = "▁"
# A word with the white space before it. The separators 1C to 1F are no white space to the byte-level
# tokenizer, and a carriage return can share a token with its neighbours on either side.
_BLANK, _INK = r"[^\S\r\x1c-\x1f]", r"[\S\r\x1c-\x1f]"
_WORD = re.compile(rf"{_BLANK}*{_INK}+(?:(?<=\r){_BLANK}+{_INK}*)*|{_BLANK}+")
_ACROSS = re.compile(rf"[^\s{_SPACE}](?:{_SPACE}|{_BLANK})|{_SPACE}{_BLANK}")

# What follows an id in written groups: an id of the same side, the other side, a group, or the end of the word.
_ENDS = ",|;\n"

ROWS = "block bigint, slot int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, a int, b int, plane int, documents int, bits binary"


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Words(dict):
    """Numbers of the words met so far, in ``learn``'s order, and how their tokens match."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer

        super().__init__()
        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        letters = _byte_letters()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * self.first.get_vocab_size(with_added_tokens=True)
        for token, i in vocabulary.items():
            if all(c in letters for c in token):
                self.first_bytes[i] = bytes(map(letters.get, token))
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(map(_ACROSS.search, names)):
            raise ValueError(f"{pieces} has pieces that reach across the end of a word")
        self.second_bytes = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, held)), np.int64) for held in (self.first_bytes, self.second_bytes))
        self.written = [f"{i}{end}" for i in range(max(len(self.first_bytes), len(names))) for end in _ENDS]
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.shown: list[str] = []
        #: Words that a tokenizer does not give back byte for byte.
        self.lost: set[int] = set()
        self._sizes, self._pairs = [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)]

    def sizes(self) -> np.ndarray:
        """Each word's numbers of A tokens, B tokens, groups and links."""
        self._sizes = [np.concatenate(self._sizes)]
        return self._sizes[0]

    def pairs(self) -> np.ndarray:
        """The linked pairs of all words, one word after another."""
        self._pairs = [np.concatenate(self._pairs)]
        return self._pairs[0]

    def learn(self, words: Iterable[str]) -> None:
        """Tokenize and align the new ones among ``words``.

        Words that can follow each other in a text are tokenized as one, some hundred at a time.
        """
        new = [w for w in dict.fromkeys(words) if w not in self]
        joined = [w for w in new if w[0] in " \n" and not w[-1].isspace()]
        for first in range(0, len(joined), JOINED):
            self._align(joined[first : first + JOINED])
        for word in new:
            if word not in self:
                self._align([word])

    def _align(self, words: list[str]) -> None:
        text = "".join(words)
        a = self.first.encode(text, add_special_tokens=False).ids
        # The second tokenizer puts a space in front of every text but an empty one by itself.
        b = [self.second.piece_to_id(_SPACE)] if text == " " else self.second.encode(text[1:] if text[0] == " " else text)[text[0] != " " :]
        ends = np.cumsum([len(w.encode()) for w in words])
        same = b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b)) == text.encode()
        if same:
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            left, right = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
            cuts = np.intersect1d(left, right, assume_unique=True)
            same = np.array_equal(cuts[np.searchsorted(cuts, ends)], ends)
        if not same and len(words) > 1:
            self._align(words[: len(words) // 2])
            self._align(words[len(words) // 2 :])
            return
        self.update(zip(words, range(len(self), len(self) + len(words))))
        if not same:
            self.lost.add(len(self) - 1)
            self.shown.append("")
            self._sizes.append(np.zeros((1, 4), np.int64))
            return
        # The group of every token and the word of every group.
        of_a, of_b, word = np.searchsorted(cuts, left), np.searchsorted(cuts, right), np.searchsorted(ends, cuts)
        n_a, n_b = np.bincount(of_a), np.bincount(of_b)
        to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
        self._sizes.append(np.stack([np.bincount(word, n).astype(np.int64) for n in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)], axis=1))
        each = n_b[of_a]
        at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - (to_b - n_b)[of_a], each)
        self._pairs.append(np.repeat(a, each) << 32 | b[at])
        # Every id is written with what follows it: a group's A ids, then its B ids.
        parts = np.zeros(len(a) + len(b), np.int64)
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[to_a - 1] = 1
        ends_b[to_b - 1] = np.where(np.append(word[1:] != word[:-1], True), 3, 2)
        parts[np.arange(len(a)) + (to_b - n_b)[of_a]] = a * len(_ENDS) + ends_a
        parts[np.arange(len(b)) + to_a[of_b]] = b * len(_ENDS) + ends_b
        self.shown += "".join(map(self.written.__getitem__, parts.tolist())).split("\n")[:-1]


def _bitmaps(pair: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Per pair, its number of documents and their bitmap, from rows sorted by pair and slot.

    Few documents are listed as 16-bit numbers; as soon as these would take as
    much room, a plain bitmap takes their place.
    """
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    counts = np.diff(np.append(starts, len(pair)))
    dense = counts * 2 >= BLOCK // 8
    bits = np.zeros((int(dense.sum()), BLOCK), np.uint8)
    within = np.repeat(dense, counts)
    bits[np.repeat(np.arange(len(bits)), counts[dense]), slot[within]] = 1
    full, few = np.packbits(bits, axis=1), slot[~within].astype("<u2")
    lengths = np.where(dense, BLOCK // 8, counts * 2)
    ends = np.append(0, np.cumsum(lengths))
    data = np.zeros(ends[-1], np.uint8)
    filled = np.repeat(dense, lengths)
    data[filled], data[~filled] = full.ravel(), few.view(np.uint8)
    return pair[starts], counts, pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def _batch(rows: int, **columns) -> pa.RecordBatch:
    types = {"slot": pa.int32(), "groups_sha256": pa.string(), "a": pa.int32(), "b": pa.int32(), "plane": pa.int32(), "documents": pa.int32(), "bits": pa.binary()}
    names = [c.split()[0] for c in ROWS.split(", ")]
    return pa.RecordBatch.from_arrays([columns[n] if isinstance(columns.get(n), pa.Array) else pa.array(columns[n], types.get(n, pa.int64())) if n in columns else pa.nulls(rows, types.get(n, pa.int64())) for n in names], names)


def _postings(block: int, words: Words, texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The bitmaps of every pair in a block; ``texts`` holds the word numbers of each document."""
    lengths = [len(t) for t in texts]
    if not sum(lengths):
        return
    keys, times = np.unique(np.repeat(np.arange(len(texts)), lengths) << 32 | np.concatenate(texts), return_counts=True)
    slot, word = keys >> 32, keys & 0xFFFFFFFF
    used, word = np.unique(word, return_inverse=True)
    links = words.sizes()[:, 3]
    counts = links[used]
    begins = np.cumsum(counts) - counts
    held = np.arange(counts.sum()) + np.repeat((np.cumsum(links) - links)[used] - begins, counts)
    names, pair = np.unique(words.pairs()[held], return_inverse=True)
    each = counts[word]
    at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(begins[word], each)
    keys = pair[at] * BLOCK + np.repeat(slot, each)
    del at
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], np.repeat(times.astype(np.int32), each)[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, more = keys[first], np.add.reduceat(times, first) - 1
    pair, slot = keys // BLOCK, keys % BLOCK
    # Plane 0 has every document that holds the pair, plane k + 1 the k-th binary digit of how many more times it does.
    held_more = [np.ones(len(more), bool)] + [more >> k & 1 == 1 for k in range(int(more.max()).bit_length())]
    for plane, member in enumerate(held_more):
        if member.any():
            number, documents, bits = _bitmaps(pair[member], slot[member])
            n = len(number)
            yield _batch(n, block=np.full(n, block), a=names[number] >> 32, b=names[number] & 0xFFFFFFFF, plane=np.full(n, plane), documents=documents, bits=bits)


def _index(byte_level: str, pieces: str):
    """Rows of documents (with a ``slot``) and of bitmaps (with a ``plane``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(byte_level, pieces)
        block = TaskContext.get().partitionId() << 32
        texts: list[np.ndarray] = []
        ids, hashes, waiting, held, count = [], [], [], 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal block, held
            if ids:
                owner = np.repeat(np.arange(len(ids)), list(map(len, texts)))
                sizes = words.sizes()[np.concatenate(texts)]
                columns = {n: np.bincount(owner, sizes[:, i], len(ids)).astype(np.int64) for i, n in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
                yield _batch(len(ids), block=np.full(len(ids), block), slot=np.arange(len(ids)), doc_id=ids, groups_sha256=hashes, **columns)
                yield from _postings(block, words, texts)
                block, held = block + 1, 0
                for rows in (texts, ids, hashes):
                    rows.clear()

        def add() -> Iterator[pa.RecordBatch]:
            """Put the waiting documents into blocks."""
            nonlocal held, count
            words.learn(chain.from_iterable(found for _, found in waiting))
            for doc_id, found in waiting:
                found = list(map(words.__getitem__, found))
                if not words.lost.isdisjoint(found):
                    found = []
                ids.append(doc_id)
                hashes.append(hashlib.sha256(";".join(map(words.shown.__getitem__, found)).encode()).hexdigest() if found else "")
                texts.append(np.array(found, np.int64))
                held += len(found)
                if len(ids) == BLOCK or held > BLOCK_WORDS:
                    yield from close()
            waiting.clear()
            count = 0
            if len(words) > KNOWN_WORDS:
                yield from close()
                words.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                waiting.append((doc_id, _WORD.findall(" " + text) if text else []))
                count += len(waiting[-1][1]) + 1
                if count > WAITING:
                    yield from add()
        yield from add()
        yield from close()

    return run


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's links that are its first id's best, and the sum of its links' counts, from bitmaps sorted by block."""
    block, total = None, np.zeros((2, BLOCK), np.int64)

    def close() -> pa.RecordBatch:
        slots = np.flatnonzero(total[1])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(slots), block)), pa.array(slots.astype(np.int32)), pa.array(total[0][slots]), pa.array(total[1][slots])], ["block", "slot", "n_best", "count_sum"])

    for batch in batches:
        own = batch.column("block").to_numpy()
        plane = batch.column("plane").to_numpy().astype(np.int64)
        times = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0))
        weights = np.stack([times * batch.column("best").to_numpy(zero_copy_only=False), times * batch.column("count").to_numpy()])
        edges = np.append(np.flatnonzero(np.append(True, own[1:] != own[:-1])), len(own)) if len(own) else []
        for low, high in zip(edges[:-1], edges[1:]):
            if own[low] != block:
                if block is not None:
                    yield close()
                block, total = own[low], np.zeros((2, BLOCK), np.int64)
            bits = batch.column("bits").slice(low, high - low)
            sizes = pa.compute.binary_length(bits).to_numpy()
            full, part = sizes == BLOCK // 8, weights[:, low:high]
            if full.any():
                rows = np.frombuffer(b"".join(bits.filter(pa.array(full)).to_pylist()), np.uint8).reshape(-1, BLOCK // 8)
                for i in range(0, len(rows), 512):
                    total += part[:, full][:, i : i + 512] @ np.unpackbits(rows[i : i + 512], axis=1)
            slots = np.frombuffer(b"".join(bits.filter(pa.array(~full)).to_pylist()), "<u2")
            for k in (0, 1):
                np.add.at(total[k], slots, np.repeat(part[k, ~full], sizes[~full] // 2))
    if block is not None:
        yield close()


def align_tokens(docs: DataFrame, folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level tokenizer (A) and a piece tokenizer (B) over all documents.

    ``docs`` needs ``doc_id`` (BIGINT) and ``text``; other columns are ignored.
    ``folder`` holds the two vocabulary files, on every executor; it defaults to
    the environment variable ``TOKENIZER_DIR``. Both tokenizers read the text
    with one space in front; special tokens' names in it are plain text.

    Returns two tables. One row per document: ``doc_id``; ``n_a`` and ``n_b``
    tokens; ``n_groups``; ``n_links``, the links between single tokens;
    ``n_best``, those whose pair of ids is in as many documents as any pair with
    the same A id; ``count_sum``, the pairs' document counts summed over the
    links; ``groups_sha256``, the hash of the groups written as
    ``a1,a2|b1;a3|b2``. One row per pair of ids: ``a``, ``b``, ``count`` (the
    documents that hold it) and ``best``.

    Documents without text, or with text that a tokenizer does not give back
    byte for byte, have zeros and an empty hash. Rows without an id and repeated
    rows are documents like others. An empty table gives empty results.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    source = docs.select(docs["doc_id"], docs["text"])
    rows = stored(source.mapInArrow(_index(os.path.join(folder, byte_level), os.path.join(folder, pieces)), ROWS), "token-bitmaps")
    bitmaps = rows.where("plane is not null").select("block", "a", "b", "plane", "bits")
    counts = rows.where("plane = 0").groupBy("a", "b").agg(F.sum("documents").alias("count"))
    counts = stored(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    pairs = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    dealt = bitmaps.join(pairs, ["a", "b"]).select("block", "plane", "bits", "count", "best").repartition("block").sortWithinPartitions("block")
    scores = dealt.mapInArrow(_scores, "block bigint, slot int, n_best bigint, count_sum bigint")
    found = rows.where("slot is not null").join(scores, ["block", "slot"], "left")
    zero = F.lit(0).cast("long")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"), pairs
