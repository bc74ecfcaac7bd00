"""Licence texts and notices in documents, found with a suffix automaton.

All templates go into one automaton that knows every run of words in any of
them.  A document streams through it word by word, and after each word the
automaton tells the longest run ending there that some template holds: the
matching statistics.  Runs that cannot be extended are chained while they keep
the template's order and stand close together, so that a licence with changed
names, dates or line breaks is still one span.  A chain that covers enough of a
template gives the document the template's label.

Exact phrases are templates too.  Where one ends, the automaton's state says so,
whatever longer run it is part of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.words import split_words

# Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices and opening terms of common licences.
TEMPLATES = [
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met: Redistributions of source code must retain the above copyright notice,"
            " this list of conditions and the following disclaimer."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
            " Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
            " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
            " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
            " conditions: The above copyright notice and this permission notice shall be included in all copies or"
            " substantial portions of the Software."),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
]

RESULT = (
    "doc_id bigint, n_words bigint, n_phrases bigint, first_word bigint, last_word bigint, phrase_labels array<string>,"
    " spans array<struct<label:string,first_word:bigint,last_word:bigint,covered:double>>, best double"
)


@dataclass
class Automaton:
    """A generalised suffix automaton over words.

    A state stands for runs of words that end at the same places of the
    templates; ``length`` is the longest of them and ``link`` leads to the
    longest shorter run that ends at more places.
    """

    steps: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [0])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[list[tuple[int, int]]] = field(default_factory=list)

    def _state(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.steps.append(dict(steps))
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the run ``state`` + ``word``, set apart from longer ones if need be."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], self.steps[target])
        self.link[target] = copy
        at = state
        while self.steps[at].get(word) == target:
            self.steps[at][word] = copy
            if not at:
                break
            at = self.link[at]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.steps[state]:
            return self._split(state, word)
        new, at = self._state(self.length[state] + 1, 0, {}), state
        while word not in self.steps[at]:
            self.steps[at][word] = new
            if not at:
                return new
            at = self.link[at]
        self.link[new] = self._split(at, word)
        return new

    def add(self, texts: list[list[bytes]]) -> None:
        """Take in all texts and note where in them (text, word) each state ends."""
        last = []
        for text in texts:
            state = 0
            for word in text:
                state = self._extend(state, word)
                last.append(state)
        self.ends = [[] for _ in self.link]
        places = ((number, at) for number, text in enumerate(texts) for at in range(len(text)))
        for state, place in zip(last, places):
            while state:
                self.ends[state].append(place)
                state = self.link[state]

    def below(self, state: int) -> Iterator[int]:
        """The state and all that its link leads to."""
        while state:
            yield state
            state = self.link[state]


class Scanner:
    """Finds phrases and template spans in one text after another."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]], share: float, shortest: int, gap: int):
        known = [*((label, text) for text, label in phrases.items()), *templates]
        texts = [[w for piece in split_words(text) for w in piece] for _, text in known]
        self.labels, self.sizes = [label for label, _ in known], [len(t) for t in texts]
        self.share, self.shortest, self.gap = share, shortest, gap
        self.automaton = Automaton()
        self.automaton.add(texts)
        state_of = {}
        for number in range(len(phrases)):
            state = 0
            for word in texts[number]:
                state = self.automaton.steps[state][word]
            state_of.setdefault(state, []).append((self.sizes[number], number))
        # The phrases that end wherever a state does.
        self.phrases = [
            [p for below in self.automaton.below(state) for p in state_of.get(below, ())]
            for state in range(len(self.automaton.link))
        ]

    def scan(self, text: str) -> tuple:
        """Word count, phrases found, their first and last place, their labels, spans and best coverage."""
        steps, link, lengths, phrases = self.automaton.steps, self.automaton.link, self.automaton.length, self.phrases
        root, at, state, length = steps[0], 0, 0, 0
        places, first, last, named = 0, None, None, set()
        chains: dict[int, list[tuple]] = {}
        spans: dict[int, list[tuple]] = {}
        for piece in split_words(text):
            for word in piece:
                if state:
                    before, old = length, state
                    while state and word not in steps[state]:
                        state = link[state]
                        length = lengths[state]
                    if length < before and before >= self.shortest:
                        self._chain(at - before, at - 1, old, chains, spans)
                if word in steps[state]:
                    state = steps[state][word]
                    length += 1
                    for size, number in phrases[state]:
                        if size <= length:
                            start = at - size + 1
                            places += 1
                            first, last = min(start, at if first is None else first), max(start, last or 0)
                            named.add(number)
                at += 1
        if length >= self.shortest:
            self._chain(at - length, at - 1, state, chains, spans)
        found = [(self.labels[t], s, e, c / self.sizes[t]) for t, own in spans.items() for s, e, c in own]
        best = max((c for *_, c in found), default=0.0)
        kept = sorted(f for f in found if f[3] >= self.share)
        return at, places, first, last, sorted({self.labels[n] for n in named}), kept, 1.0 if named else best

    def _chain(self, start: int, end: int, state: int, chains: dict[int, list[tuple]], spans: dict[int, list[tuple]]) -> None:
        """Join the run from ``start`` to ``end`` to what was found of the same templates shortly before."""
        for template, stop in self.automaton.ends[state]:
            live = [c for c in chains.get(template, ()) if c[1] >= start - self.gap]
            size = end - start + 1
            best = (start, end, stop, size)
            for since, until, reached, covered in live:
                new = min(end - until, stop - reached, size)
                if new > 0 and covered + new > best[3]:
                    best = (since, end, stop, covered + new)
            chains[template] = [*live, best]
            own = spans.setdefault(template, [])
            span = (best[0], end, best[3])
            if own and own[-1][1] >= best[0]:
                own[-1] = max(own[-1], span, key=lambda s: s[2])
            else:
                own.append(span)


def scan_licences(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    share: float = 0.8,
    shortest: int = 3,
    gap: int = 12,
) -> DataFrame:
    """Phrases and template spans of every document; ``docs`` has ``doc_id, text``.

    ``n_phrases`` counts every place where all words of a phrase stand together,
    ``first_word`` and ``last_word`` are the first and last word where one
    starts (null if there is none), counted from 0.  ``spans`` are the stretches
    that cover at least ``share`` of a template, from runs of ``shortest`` or
    more words with at most ``gap`` others between.  ``best`` is the greatest
    share covered of any template, one if a phrase was found.

    Null and empty texts have no words.  Every row gives one row, repeated rows
    and null ids included; further columns are ignored.  Texts are streamed,
    whatever their length.
    """
    scanner = Scanner(phrases, templates, share, shortest, gap)
    kinds = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, places, first, last, named, spans, best = zip(*(scanner.scan(t.as_py() or "") for t in batch.column(1)))
            spans = [[dict(zip(("label", "first_word", "last_word", "covered"), s)) for s in own] for own in spans]
            columns = [*(pa.array(c, pa.int64()) for c in (n, places, first, last)), pa.array(named, pa.list_(pa.string()))]
            columns += [pa.array(spans, pa.list_(kinds)), pa.array(best, pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns],
                ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "spans", "best"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(scan, RESULT)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's licences, to leave out what may not be trained on.

    ``base_labels`` come from exact phrases, ``labels`` from templates too.
    """
    found = scan_licences(spark.read.parquet(f"{root}/documents.parquet"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        joined(F.col("phrase_labels")).alias("base_labels"),
        joined(F.concat("phrase_labels", "spans.label")).alias("labels"),
        F.col("best").alias("score"),
    )
