"""Byte-pair encoding, token alignment and phrase mining against plain Python versions."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import byte_pairs, collocations, spans, text, token_alignment
from contrail.llm.phrase_trie import PhraseTrie

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, LEVEL, PIECES = (os.path.join(FOLDER, name) for name in
                        ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: blanks of all kinds, strings of special tokens, a sign that one side reads
    as a blank, repeated and unnamed rows, and columns with names used inside the operators."""
    long_ = " ".join(np.random.default_rng(5).choice(["the", "river's", "Énergie", "x1", "7", "— so", "of the"], 60_000))
    rows = [(1, "The cat's  hat\n\n isn't\t12é <|endoftext|> </s>", "en"), (2, "a▁b", "en"), (3, " ", "en"), (4, None, None),
            (5, "", "fr"), (6, "   ", "fr"), (None, "the cat's hat, the cat's", None), (7, "the cat's hat", "fr"),
            (7, "the cat's hat", "fr"), (8, "日本語 🎉🎉 a　b\x00", "ja"), (9, " " * 40 + "x" + " " * 17, ""), (10, long_, "en")]
    return spark.createDataFrame([(i, t, g, "w", 1, 2) for i, t, g in rows],
                                 "doc_id long, text string, lang string, id string, block int, n int")


def by_text(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_long_texts_hash_alike_in_blocks_and_alone():
    symbols = np.random.default_rng(1).integers(0, 256, 3 * text.HASH_BLOCK).astype(np.uint8)
    first = np.array([0, 10, text.HASH_BLOCK - 3, text.HASH_BLOCK + 50])
    end = np.array([10, 40, text.HASH_BLOCK + 50, len(symbols)])
    together = text.span_hash(symbols, first, end)
    alone = [text.span_hash(symbols[a:b], np.array([0]), np.array([b - a]))[0] for a, b in zip(first, end)]
    assert together.tolist() == alone


def test_byte_pairs_match_the_library_and_decode_to_the_text(docs):
    ranks = byte_pairs.read_ranks(RANKS)
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).collect()
    want = [(r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect()]
    assert by_text((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found) == by_text(want)
    assert byte_pairs.encode(docs.limit(0), RANKS).isEmpty()


def token_bytes(level: Tokenizer, pieces: sentencepiece.SentencePieceProcessor) -> tuple[dict, dict]:
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    names = {i: pieces.id_to_piece(i) for i in range(pieces.get_piece_size())}
    return ({i: bytes(byte[c] for c in t) for t, i in level.get_vocab().items() if all(c in byte for c in t)},
            {i: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for i, p in names.items()})


def test_alignment_matches_comparing_all_tokens(docs):
    level, pieces = Tokenizer.from_file(LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    level.encode_special_tokens = True
    of_a, of_b = token_bytes(level, pieces)
    small = docs.where("doc_id is null or doc_id < 10")
    found, holders = [], Counter()
    for r in small.collect():
        whole = f" {r.text or ''}".encode()
        a = level.encode(f" {r.text}", add_special_tokens=False).ids if r.text else []
        b = pieces.encode(r.text) if r.text else []
        if b"".join(map(of_a.get, a)) != whole or b"".join(map(of_b.get, b)) != whole:
            a = b = []
        ends = [np.cumsum([0, *(len(of[i]) for i in ids)]).tolist() for of, ids in ((of_a, a), (of_b, b))]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
        holders.update(set(links))
        found.append((r.doc_id, len(a), len(b), max(len(set(ends[0]) & set(ends[1])) - 1, 0), links))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    want = [(*row, len(links), sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links))
            for *row, links in found]
    got = token_alignment.align(small, LEVEL, PIECES)
    assert by_text(got.drop("groups_sha256").collect()) == by_text(want)
    assert {r.groups_sha256 for r in got.where("n_a = 0").collect()} == {""}
    assert token_alignment.align(docs.limit(0), LEVEL, PIECES).isEmpty()


def test_group_text(spark):
    """Both sides' ids of one word, written out by hand from the vocabularies."""
    import hashlib
    level, pieces = Tokenizer.from_file(LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a, b = level.encode(" the").ids, pieces.encode("the")
    assert len(a) == len(b) == 1
    got = token_alignment.align(spark.createDataFrame([(1, "the the")], "doc_id long, text string"), LEVEL, PIECES).first()
    assert got.groups_sha256 == hashlib.sha256(f"{a[0]}|{b[0]};{a[0]}|{b[0]}".encode()).hexdigest()


def plain_collocations(rows, min_count: int, top: int) -> list[tuple]:
    counts, n, out = defaultdict(Counter), Counter(), []
    lower = {i: i + 32 for i in range(65, 91)}
    for lang, value in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (value or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or ("und" if lang is None else lang)] += len(words)
            for size in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, of in counts.items():
        phrases = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= phrases[p[i:j]]}
        scored = [(min((1000 * a * n[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p))), a, p)
                  for p, a in phrases.items() if p not in inner]
        scored.sort(key=lambda x: (-x[0][0], -x[1], " ".join(x[2]).encode()))
        out += [(lang, i + 1, " ".join(p), a, of[p[:k]], of[p[k:]], n[lang], score)
                for i, ((score, k), a, p) in enumerate(scored[:top])]
    return out


@pytest.mark.parametrize("min_count, top", [(2, 1000), (300, 3)])
def test_collocations_match_counting_all_phrases(docs, min_count, top):
    want = plain_collocations([(r.lang, r.text) for r in docs.collect()], min_count, top)
    assert by_text(collocations.collocations(docs, min_count, top=top).collect()) == by_text(want)


def test_collocations_of_an_empty_table(docs):
    assert collocations.collocations(docs.limit(0)).isEmpty()


def test_trie_keeps_all_counts_when_containers_burst_and_subtrees_leave():
    draw, trie, runs, want = np.random.default_rng(2), PhraseTrie(burst=50, most=900), [], Counter()
    for _ in range(30):
        key, n = np.unique(text.mix(draw.integers(0, 3000, 400)), return_counts=True)
        want.update(dict(zip(key.tolist(), n.tolist())))
        runs += trie.add(text.mix(key & np.uint64(63)), key, n)
        assert trie.size <= 900
    runs += trie.rest()
    found = Counter()
    for _, key, n, _ in runs:
        assert (np.diff(key.astype(object)) > 0).all()
        found.update(dict(zip(key.tolist(), n.tolist())))
    assert found == want


def test_windows_cut_long_texts_at_words_only():
    data = np.frombuffer(b"some words of a text " * 50, np.uint8)
    cuts = list(spans.windows(data, size=64))
    assert [a for a, _ in cuts[1:]] == [b for _, b in cuts[:-1]] and cuts[-1][1] == len(data)
    assert all(data[a] == 32 and data[a - 1] != 32 for a, _ in cuts[1:])
    whole = spans.distinct_spans(pa.array(["a b a", None, ""]), token_alignment.word_starts)
    assert whole.counts.tolist() == [3, 0, 0] and whole.values.to_pylist()[0] in ("a", " b", " a")
