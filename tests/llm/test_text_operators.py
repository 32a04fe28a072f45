"""Text operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import (
    decontamination, languages, licenses, mixing, near_duplicates, neighbours, repeated_lines, text,
    token_files, toxicity, url_reputation)
from contrail.llm.dartminhash import signatures
from contrail.llm.perfect_hash import PerfectHash
from contrail.llm.pieces import PieceEncoder

SCHEMA = "doc_id long, text string, lang string, source string, id string, size string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(n: int, seed: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list("aeioubcdlmnrst"), 6)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, a near copy, shared lines, nulls, an empty and a long text, a
    repeated row, and columns whose names clash with those the operators use inside."""
    base = words(60, 1)
    near = [*base[:30], "changed", *base[31:]]
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(near)), (4, None), (5, ""),
            (6, "A shared line here\nown six"), (7, "  a SHARED line here\t\nown seven\na shared line here"),
            (8, "short\nshort"), (9, " ".join(words(30_000, 2))), (10, "Ünder the MIT License é"),
            (11, "x under the mit license; Under The MIT License"), (12, "!!! ???"), (12, "!!! ???")]
    return spark.createDataFrame([(i, t, "en", None if i % 3 else "s", "x", "y") for i, t in rows], SCHEMA)


def test_words_and_shingles_match_plain_python():
    texts = ["Hello wörld, hello", "", None, "a b c d e f", "É é x-1"]
    found = text.words(pa.array(texts), fold=False)
    assert np.bincount(found.doc, minlength=5).tolist() == [len(WORD.findall(t or "")) for t in texts]
    assert found.hash[0] == found.hash[2] == text.word_hashes("HELLO")[0]
    doc, _ = text.shingles(found.doc, found.hash)
    assert np.bincount(doc, minlength=5).tolist() == [1, 0, 0, 2, 1]


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    a, b = draw.uniform(0, 3, 200), draw.uniform(0, 3, 200)
    keys = np.arange(200, dtype=np.uint64)
    found = signatures(np.repeat([0, 1], 200), np.tile(keys, 2), np.append(a, b), 2, 4000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_near_duplicate_groups(docs):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [groups[i] for i in range(1, 13)] == [1, 1, 1, *range(4, 13)]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (2, 3)").isEmpty()
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).isEmpty()


def test_copies_edited_separately_stay_with_their_original(spark):
    """Each copy is near the original, whose id lies between theirs, but not near the others."""
    base, rows = words(304, 12), []
    for i in range(11):
        own = list(base)
        for at in range(5 + 2 * i, 300, 60) if i != 5 else []:
            own[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(own)))
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.group_id for r in groups.collect()} == {0}


def test_a_text_pasted_twice_is_a_near_copy(spark):
    once = " ".join(words(400, 13))
    table = spark.createDataFrame([(1, once), (2, f"{once} {once}")], "doc_id long, text string")
    assert {r.group_id for r in near_duplicates.near_duplicate_groups(table).collect()} == {1}


def test_perfect_hash_fills_all_slots():
    keys = text.mix(np.arange(5000))
    table = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(table.slots(keys)) == list(range(5000))


def test_repeated_lines_match_plain_python(docs):
    rows = [(r.doc_id, (r.text or "").split("\n")) for r in docs.collect()]
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders: dict[str, set[int]] = {}
    for i, lines in rows:
        for line in lines:
            holders.setdefault(key(line), set()).add(i)
    want = {}
    for i, lines in rows:
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    found = repeated_lines.drop_repeated_lines(docs)
    assert {r.doc_id: (r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest())
            for r in found.collect()} == want
    assert want[7][1] == 2


def test_pieces_encode_like_the_library():
    draw = np.random.default_rng(4)
    signs = [*"  \n\tabstrvelmd1²é中!<|'", "'s", "'ll", "'re", "<|endoftext|>", "'ve", "'d ", " 'm"]
    texts = ["".join(draw.choice(signs, draw.integers(0, 14))) for _ in range(5000)] + [None]
    ids, counts = PieceEncoder(open(TOKENIZER, encoding="utf-8").read()).encode(pa.array(texts))
    library = Tokenizer.from_file(TOKENIZER)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_numbers_survive_packing():
    numbers = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], np.uint32)
    data, size, _ = token_files.pack(numbers)
    control = np.frombuffer(token_files.control_bytes(size), np.uint8)
    assert token_files.unpack(control, data, len(numbers)).tolist() == numbers.tolist()


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/tokens", TOKENIZER)
    library, start, want = Tokenizer.from_file(TOKENIZER), 0, []
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_file_summary(spark, f"{tmp_path}/tokens").collect())) == want


def test_toxicity_tells_held_out_texts(spark):
    bad, rows = ["vileword", "nastyword", "foulword"], []  # made up for the test
    for i in range(600):
        own = words(40, 100 + i)
        rows.append((i, " ".join([*own, *(bad[: 1 + i % 3] if i % 5 == 0 else [])]), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 400").select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = toxicity.severity(table.where("doc_id >= 400"), model).join(table.select("doc_id", F.col("toxic").alias("t")), "doc_id")
    assert found.where(F.col("toxic") != (F.col("t") == 1)).isEmpty()
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert toxicity.severity(odd, model).where("toxic").isEmpty()
    assert toxicity.without_toxic(table, toxicity.fit(table.limit(0), table)).count() == 600


def test_mix_meets_its_targets(docs, spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    mix = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mix.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"),
                                      F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(abs(r.taken - r.target) <= 7 and r.target <= 2 * r["size"] for r in found)
    assert mixing.mixed(docs).select("doc_id").count() == docs.count()
    assert mixing.mixed(docs.limit(0)).isEmpty()


def test_benchmark_items_are_found(spark):
    item, other = " ".join(words(30, 7)) + ". The answer follows here", " ".join(words(25, 8))
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "Rome, Italy"), (5, "?")], "item_id long, text string")
    filler = words(500, 9)
    rows = [(1, " ".join(filler)), (2, " ".join([*filler, item.upper(), *filler])), (3, None), (4, "the"),
            (5, " ".join(item.split()[:10])), (6, other), (7, f"{' '.join(filler)} in rome (Italy)"), (8, "Italy, Rome")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.benchmark_matches(table, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (6, 2), (7, 4)]
    assert decontamination.benchmark_matches(table, items.limit(0)).isEmpty()


def test_many_repeated_lines_of_one_text_are_dropped_in_linear_time(spark):
    """Lines that look alike but for a number, in two copies of a text, and a line of its own."""
    lines = [f"made-up line {i}" for i in range(60_000)]
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines, "", "own last line"]))], "doc_id long, text string")
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in repeated_lines.drop_repeated_lines(table).collect()}
    assert found == {1: (60_000, 0, "\n".join(lines)), 2: (60_002, 60_000, "\nown last line")}


def test_license_places_match_plain_python(docs):
    found = {r.doc_id: r for r in licenses.license_statements(docs).collect()}
    assert (found[11].n_base, found[11].first_word, found[11].last_word, found[11].labels) == (2, 1, 5, "mit")
    assert (found[10].n_base, found[10].first_word, found[4].n_words, found[9].n_words) == (0, None, 0, 30_000)


def test_usual_file_headers_name_their_license(spark):
    gpl = "under the terms of the GNU {}General Public License\n# as published by the Free Software Foundation"
    headers = [
        ("gpl-3", gpl.format("") + ", either version 3 of the License, or (at your option) any later version."),
        ("gpl-2", gpl.format("") + "; either version 2\n# of the License, or (at your option) any later version."),
        ("gpl-3", gpl.format("") + ", version 3."), ("gpl-2", gpl.format("") + "; version 2 of the License."),
        ("gpl-3", "Licensed under the GNU General Public License version 3"),
        ("gpl-2", "Licensed under the GNU General Public License version 2"),
        ("lgpl", gpl.format("Lesser ") + "; either version 2.1 of the License"),
        ("agpl-3", gpl.format("Affero ") + ", either version 3 of the License"),
        ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        ("apache-2", 'Licensed under the Apache License, Version 2.0 (the "License");'),
        ("mit", "Licensed under the MIT License."),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
        ("cc-by-sa", "This work is licensed under CC BY-SA 4.0"), ("cc-by-nc", "This work is licensed under CC BY-NC 4.0")]
    table = spark.createDataFrame([(i, f"x = 1 # {h}") for i, (_, h) in enumerate(headers)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.license_statements(table).collect()}
    assert [found[i] for i in range(len(headers))] == [label for label, _ in headers]


def test_languages_on_held_out_texts(spark):
    draw = np.random.default_rng(5)
    kinds = {"aa": ["lo", "ka", "mi"], "bb": ["sch", "ung", "er"]}  # invented languages
    rows = [(i, " ".join("".join(draw.choice(kinds[lang], 3)) for _ in range(12)), lang)
            for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb")], "doc_id long, text string, lang string")
    models = languages.learn(table.where("doc_id < 100"))
    found = languages.identify(table, models).join(table.select("doc_id", "lang"), "doc_id")
    assert found.where("doc_id between 100 and 200 and lang != lang_pred").isEmpty()
    assert found.where("doc_id >= 900 and lang_pred = 'und' and score = 0").count() == 2
    every = np.arange(64, dtype=np.int64) | text.word_hashes("x").astype(np.int64)[:1] * 0
    assert models.models[0].probability(every).sum() == pytest.approx(1, abs=1e-6)


def test_every_language_has_a_limit_from_all_its_texts(spark, monkeypatch):
    """Also a rare language that the calibration of scores leaves out."""
    monkeypatch.setattr(languages, "CALIBRATION_ROWS", 1)
    rows = [(i, " ".join(w[:2 + i % 4] for w in words(12, 300 + i)), "rare" if i % 20 == 0 else "usual") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = languages.learn(table)
    assert np.isfinite(models.limits).all()
    found = languages.identify(table, models).join(table.select("doc_id", "lang"), "doc_id").where("lang = lang_pred")
    assert found.where("not accepted").count() <= 2


def test_longest_rule_wins_and_reputation_judges_the_rest(spark):
    urls = ["http://A.com/x", "http://example.com/en/1", "https://www.example.com/en/", "http://a.net/es/1?q", "http://a.net",
            "nothing", None, "http://bad.org/1", "http://bad.org/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_reputation.judge(pages).collect()}
    assert [found[i].rule for i in range(7)] == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None]
    assert (found[3].host, found[3].path, found[5].host, found[6].path) == ("a.net", "/es/1", "", "")
    known = spark.createDataFrame([("bad.org", False)] * 40 + [("good.com", True)] * 40, "host string, good boolean")
    judged = {r.page_id: r.verdict for r in url_reputation.judge(pages, outcomes=known).collect()}
    assert judged[7] == "block" and judged[0] == "allow"


def test_neighbours_reach_most_true_ones(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(4000, 16)) + 2 * draw.normal(size=(10, 16))[draw.integers(0, 10, 4000)]
    vectors[1:30] = vectors[0]  # more copies than are asked for
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    assert set(found.query_id) == set(range(0, 4000, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(4000), -score))[:10]))
    assert hits / len(found) >= 0.9


def test_rows_without_ids_and_clashing_columns(spark):
    """Nulls in every column, and columns named like those that the operators add or use."""
    base = " ".join(words(40, 11))
    extra = ["size", "source_size", "target", "copies", "copy", "id", "group_id", "severity", "toxic", "score",
             "n_lines", "row", "line", "key", "n", "a", "b"]
    rows = [(i, t, None, s, *["own"] * len(extra)) for i, t, s in
            [(None, base, None), (None, None, "s"), (1, base, "s"), (2, base, None), (3, None, None), (4, "x", "s")]]
    odd = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string, source string",
                                                 *(f"{c} string" for c in extra)]))
    items = spark.createDataFrame([(7, base), (None, base), (8, None)], "item_id long, text string")
    groups = near_duplicates.near_duplicate_groups(odd).select("doc_id", "group_id").collect()
    assert sorted(map(tuple, groups), key=str) == [(1, 1), (2, 1), (3, 3), (4, 4), (None, None), (None, None)]
    assert {r.doc_id: r.n_dropped for r in repeated_lines.drop_repeated_lines(odd).collect()} == {None: 0, 1: 0, 2: 1, 3: 0, 4: 0}
    assert sorted(r.doc_id for r in decontamination.benchmark_matches(odd, items).collect()) == [1, 2]
    assert licenses.license_statements(odd).count() == 6
    model = toxicity.fit(odd, spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int"))
    for kept, n in ((toxicity.without_toxic(odd, model), 6), (near_duplicates.without_near_duplicates(odd), 5),
                    (decontamination.without_benchmark(odd, items), 4)):
        assert kept.columns == odd.columns and kept.count() == n
    mix = mixing.mix(odd)
    assert mix.columns == odd.columns and {r["size"] for r in mix.collect()} == {"own"}
    vectors = spark.createDataFrame([(None, [1.0, 2.0]), (0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, None)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, 1, 1, 2.0)]


def test_groups_match_comparing_all_pairs(spark):
    """Made-up families of texts, edited at random so that many pairs lie close to the limit."""
    draw, rows = np.random.default_rng(21), []
    for family in range(12):
        base = words(220, 100 + family)
        for _ in range(12):
            own = list(base)
            for at in draw.choice(220, draw.integers(0, 9), replace=False):
                own[at] = f"edit{draw.integers(1_000_000)}"
            rows.append((len(rows), " ".join(own)))
    sets = [set(zip(*(t.split()[j:] for j in range(5)))) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common >= 0.8 * (len(sets[i]) + len(sets[j]) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.group_id for r in found.orderBy("doc_id").collect()] == group


def test_languages_of_an_empty_table_and_without_anything_to_learn(docs):
    assert languages.identify(docs.limit(0), languages.learn(docs.limit(0))).isEmpty()
    nothing = languages.learn(docs.where("text is null"))
    found = languages.identify(docs, nothing)
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)} and found.count() == docs.count()
    assert found.dtypes == languages.identify(docs, languages.learn(docs)).dtypes
