"""Licence notices and mentions in texts, found through their rarest words.

Every notice and phrase is a template: a row of words.  A text carries a template if, at
one place, enough of its words stand where the template has them, weighted by how rare they
are in the corpus, and if its key phrases stand there in full.

Any such place shares at least one of the template's rarest words with it.  Only these are
indexed, with their position in the template.  A text's licence words, rarest first, give the
places where a template can lie, and each of those is compared as a whole.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.terms import rows_of, terms

#: Part of a template's weight that must stand at its place.
LEAST_SHARE = 0.8
#: Score of a text that names a licence but holds no notice.
MENTION_SCORE = 0.5


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    #: Phrases that must stand in the notice word by word.  Without any, the whole text must.
    key_phrases: tuple[str, ...] = ()


#: Names of licences as texts mention them.
MENTIONS = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

#: Common short notices and the opening terms of permissive licences.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Template("gpl-2.0", "GNU General Public License, version 2", ("gnu general public license version 2",)),
    Template("gpl-3.0", "GNU General Public License, version 3", ("gnu general public license version 3",)),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation", ("gnu general public license",)),
    Template("lgpl", "GNU Lesser General Public License", ("gnu lesser general public license",)),
    Template("agpl", "GNU Affero General Public License", ("gnu affero general public license",)),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2 0",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                    "documentation files (the \"Software\"), to deal in the Software without restriction",
             ("permission is hereby granted free of charge", "without restriction")),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
             ("with or without fee",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                    "following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("cc-by-4.0", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("cc-by-sa", "licensed under CC BY-SA", ("cc by sa",)),
    Template("cc-by-nc", "licensed under CC BY-NC", ("cc by nc",)),
    Template("cc-by-nd", "licensed under CC BY-ND", ("cc by nd",)),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution",)),
    Template("cc0", "CC0 1.0 Universal", ("cc0 1 0",)),
    Template("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software",)),
)


def holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


class RareWordIndex:
    """Templates by the positions of their rarest words."""

    def __init__(self, templates: tuple[Template, ...], rarity: dict[bytes, float]):
        self.rarity = rarity
        self.words = [terms(t.text.encode()) for t in templates]
        self.phrases = [[terms(p.encode()) for p in t.key_phrases] for t in templates]
        self.weight = [sum(rarity[w] for w in words) for words in self.words]
        self.postings: defaultdict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(self.words):
            # Words left out weigh less than the least share, so no place can do with them alone.
            rest, share = self.weight[number], LEAST_SHARE if self.phrases[number] else 1.0
            for place in sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i)):
                if rest < share * self.weight[number] - 1e-9:
                    break
                self.postings[words[place]].append((number, place))
                rest -= rarity[words[place]]

    def find(self, words: list[bytes]) -> dict[tuple[int, int], float]:
        """The share of its weight with which a template, by number, starts at a place in the words."""
        rare = self.postings.keys() & set(words)
        if not rare:
            return {}
        seen: defaultdict[bytes, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            if word in rare:
                seen[word].append(at)
        tried: dict[tuple[int, int], float] = {}
        for word in sorted(rare, key=lambda w: (-self.rarity[w], w)):
            for number, place in self.postings[word]:
                for at in seen[word]:
                    if (number, at - place) not in tried:
                        tried[number, at - place] = self.compare(words, number, at - place)
        return {found: share for found, share in tried.items() if share}

    def compare(self, words: list[bytes], number: int, start: int) -> float:
        """The weight that the template's words have at their places, or 0 where it doesn't count as found."""
        own = self.words[number]
        there = words[max(start, 0):start + len(own)]
        if not self.phrases[number]:
            return float(there == own)
        first = max(-start, 0)
        share = sum(self.rarity[a] for a, b in zip(own[first:], there) if a == b) / self.weight[number]
        return min(share, 1.0) if share >= LEAST_SHARE and all(holds(there, p) for p in self.phrases[number]) else 0.0


def word_rarity(texts: DataFrame, templates: tuple[Template, ...]) -> dict[bytes, float]:
    """For each word of the templates, how rare it is among all texts."""
    vocabulary = {w for t in templates for w in terms(t.text.encode())}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, dict.fromkeys(vocabulary, 0)
        for (data,) in rows_of(batches, "text"):
            total += 1
            for word in vocabulary.intersection(terms(data or b"")):
                found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array([b"", *found], pa.binary()), pa.array([total, *found.values()], pa.int64())], ["word", "n"])

    counts = {bytes(r["word"]): r["n"] for r in texts.select("text").mapInArrow(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((2 * counts.get(b"", 0) + 2) / (2 * counts.get(w, 0) + 1)) for w in sorted(vocabulary)}


def find_licences(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of every text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first and last place of the
    mentions, null without any; ``base_labels`` and ``labels``: those mentioned, and those of notices too,
    sorted and joined by commas; ``score``: the best share of a notice, MENTION_SCORE for mentions
    alone, 0 without either.  Null and empty texts have no words.  Repeated rows each have their result.
    An empty table gives no rows; other columns are not read.
    """
    templates = MENTIONS + NOTICES
    source = df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    rarity = word_rarity(source, templates)
    columns = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
               "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RareWordIndex(templates, rarity)
        for batch in batches:
            rows = []
            for (data,) in rows_of([batch], "text"):
                words = terms(data or b"")
                found = index.find(words)
                places = [at for number, at in found if number < len(MENTIONS)]
                mentioned = {templates[number].label for number, _ in found if number < len(MENTIONS)}
                noticed = {number: share for (number, _), share in found.items() if number >= len(MENTIONS)}
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(mentioned)),
                             ",".join(sorted(mentioned | {templates[n].label for n in noticed})),
                             max(noticed.values(), default=MENTION_SCORE if places else 0.0)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(columns.values()))],
                                             ["key", *columns])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(scan, f"key {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                                   "labels string, score double").withColumnRenamed("key", key)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences of all documents."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
