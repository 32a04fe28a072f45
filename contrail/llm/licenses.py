"""Licence statements in texts, found with a positional index of their rarest words.

Templates are word sequences. The index holds, for each template, its few words with the
highest inverse document frequency in the corpus and their places. A text's words are looked
up there; each hit says where the template would begin. Where enough hits agree on one
beginning, the template's mandatory phrases are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import text

RARE_WORDS = 4


class Template(NamedTuple):
    """A licence's label, its words, and the phrases in them that must stand in the text."""
    label: str
    words: str
    phrases: tuple[str, ...]
    base: bool = False


#: Short names: the phrase is all there is.
BASE = [Template(label, phrase, (phrase,), True) for phrase, label in (
    ("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))]
TEMPLATES = [
    *BASE,
    Template("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Template("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    # The notice that GPL files carry, with and without "or any later version".
    *(Template(f"gpl-{version}", notice, (notice,)) for version in (3, 2) for notice in (
        f"gnu general public license as published by the free software foundation either version {version}",
        f"gnu general public license as published by the free software foundation version {version}")),
    Template("lgpl", "licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    Template("agpl-3", "licensed under the gnu affero general public license", ("gnu affero general public license",)),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             ("permission is hereby granted free of charge", "obtaining a copy of this software")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use in source and binary forms",)),
]


class _Index:
    def __init__(self, templates: list[Template], idf: dict[int, float]):
        self.templates = templates
        words = [text.word_hashes(t.words) for t in templates]
        self.phrases, postings = [], []
        for number, (template, own) in enumerate(zip(templates, words)):
            spans = []
            for phrase in map(text.word_hashes, template.phrases):
                at = next(i for i in range(len(own)) if np.array_equal(own[i:i + len(phrase)], phrase))
                spans.append((at, phrase))
            self.phrases.append(spans)
            # A rare word must lie in a mandatory phrase, else the template could be missed.
            inside = np.concatenate([np.arange(a, a + len(p)) for a, p in spans])
            rare = inside[np.argsort([-idf.get(int(w), np.inf) for w in own[inside]], kind="stable")][:RARE_WORDS]
            postings += [(own[i], number, i, len(rare)) for i in rare]
        self.words = text.HashSet(np.array([p[0] for p in postings], np.uint64))
        self.first = [[p[1:] for p in postings if p[0] == w] for w in self.words.keys]

    def find(self, w: text.Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Template number, verified starting words, and each start's first phrase word."""
        at, word = self.words.find(w.hash)
        starts: dict[int, list[np.ndarray]] = {}
        needs = {}
        for i, postings in enumerate(self.first):
            here = at[word == i]
            for number, place, need in postings:
                starts.setdefault(number, []).append(here - place)
                needs[number] = need
        for number, lists in starts.items():
            start, votes = np.unique(np.concatenate(lists), return_counts=True)
            start = start[votes >= needs[number]]
            for offset, phrase in self.phrases[number]:
                start = start[(start + offset >= 0) & (start + offset + len(phrase) <= len(w.hash))]
                for j, h in enumerate(phrase):
                    start = start[w.hash[start + offset + j] == h]
                start = start[w.doc[start + offset] == w.doc[start + offset + len(phrase) - 1]]
            begin = [start + offset for offset, _ in self.phrases[number]]
            if len(start) and (w.doc[begin[0]] == w.doc[begin[-1]]).any():
                start = start[w.doc[begin[0]] == w.doc[begin[-1]]]
                yield number, start, start + self.phrases[number][0][0]


def _frequencies(vocabulary: np.ndarray):
    words = text.HashSet(vocabulary)

    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words.keys), np.int64)
        for part in text.chunks(batches, "text"):
            w = text.words(part.column("text"), fold=False)
            at, word = words.find(w.hash)
            pairs = np.unique(word * np.int64(part.num_rows) + w.doc[at])
            total += np.bincount(pairs // part.num_rows, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(words.keys.view(np.int64)), pa.array(total)], ["word", "n"])
    return run


_COLUMNS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
            "labels string, score double")


def _scan(index: _Index):
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            n = part.num_rows
            w = text.words(part.column("text"), fold=False)
            zero = np.searchsorted(w.doc, np.arange(n + 1))
            places, first, last = np.zeros(n, np.int64), np.full(n, 2**62), np.full(n, -1)
            names, base_names, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
            for number, start, begin in index.find(w):
                template, doc = index.templates[number], w.doc[begin]
                size = len(text.word_hashes(template.words))
                if template.base:
                    np.add.at(places, doc, 1)
                    np.minimum.at(first, doc, begin - zero[doc])
                    np.maximum.at(last, doc, begin - zero[doc])
                own = text.word_hashes(template.words)
                inside = np.clip(start[:, None] + np.arange(size), 0, len(w.hash) - 1)
                np.maximum.at(score, doc, ((w.hash[inside] == own) & (w.doc[inside] == doc[:, None])).mean(axis=1))
                for i in np.unique(doc):
                    names[i].add(template.label)
                    if template.base:
                        base_names[i].add(template.label)
            none = places == 0
            join = lambda sets: pa.array([",".join(sorted(x)) for x in sets], pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(zero)), pa.array(places), pa.array(first, mask=none),
                 pa.array(last, mask=none), join(base_names), join(names), pa.array(score)],
                ["id", *(c.split()[0] for c in _COLUMNS.split(", "))])
    return run


def license_statements(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       templates: list[Template] | None = None) -> DataFrame:
    """The licence statements of every document.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many places name a licence
    by a base phrase, and where the first and last begin; ``base_labels`` and ``labels``:
    licences named by base phrases, and by any template; ``score``: the largest share of a
    template's words found in place. A null or empty text has no words. Repeated rows stay.
    """
    templates = TEMPLATES if templates is None else templates
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    vocabulary = np.unique(np.concatenate([text.word_hashes(t.words) for t in templates]))
    rows = (own.mapInArrow(_frequencies(vocabulary), "word long, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).collect())  # one row for each word of the templates
    idf = {r.word % 2**64: 1 / (1 + r.n) for r in rows}
    return (own.mapInArrow(_scan(_Index(templates, idf)), f"id long, {_COLUMNS}")
            .withColumnRenamed("id", id_column))
