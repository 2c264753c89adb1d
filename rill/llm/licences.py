"""Licence scan with a generalised suffix automaton of licence notices.

The automaton holds every word sequence that occurs in a set of licence notices.  A text is
streamed through it word by word: at each word the automaton's state and match length are the
matching statistics, that is the longest end of the text so far that occurs in some notice.
Two results come from them:

* **places**: each place where the words of a licence's name stand consecutively;
* **spans**: long matches of one notice, in order and close together, are chained; a chain
  that covers enough of the notice is a licence span, even where words were changed.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.arrow import map_batches, utf8
from rill.llm.words import ALNUM

# Names whose every place is reported.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening or operative sentences of public licences.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("gpl", "You should have received a copy of the GNU General Public License along with this program"),
    ("lgpl", "You should have received a copy of the GNU Lesser General Public License along with this library"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer"),
    ("mpl", "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work"),
    # Variants whose names begin like that of a more permissive licence.
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-nc-nd", "CC BY-NC-ND"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
]

SHORTEST_MATCH = 4
# Notices of fewer words must be matched whole.
SHORTEST_NOTICE = 8
WIDEST_GAP = 8
LEAST_COVERED = 0.6


def words_of(text: bytes) -> list[bytes]:
    return text.translate(ALNUM).split()


@dataclass
class _State:
    length: int = 0
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    #: Where the state's words end in the notices: (notice, index of the last word).
    ends: set[tuple[int, int]] = field(default_factory=set)
    #: Names that the state's words end with: (label, words in the name).
    names: list[tuple[str, int]] = field(default_factory=list)
    #: The longest short notice that the state's words end with: (words in it, its own state).
    short: tuple[int, int] = (0, 0)


class SuffixAutomaton:
    """All word sequences of several notices, each with the places where it ends."""

    def __init__(self, notices: list[tuple[str, str]], names: dict[str, str]) -> None:
        self.states = [_State()]
        self.labels = [label for label, _ in notices]
        self.sizes = []
        phrases = [(words_of(name.encode()), label) for name, label in names.items()]
        for number, sequence in enumerate([words_of(text.encode()) for _, text in notices] + [p for p, _ in phrases]):
            self.sizes.append(len(sequence))
            last = 0
            for position, word in enumerate(sequence):
                last = self._extend(last, word)
                if number < len(notices):
                    self.states[last].ends.add((number, position))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            if state.link > 0:
                self.states[state.link].ends |= state.ends
        for phrase, label in phrases:
            self.states[self._walk(phrase)].names.append((label, len(phrase)))
        for _, text in notices:
            if len(sequence := words_of(text.encode())) < SHORTEST_NOTICE:
                at = self._walk(sequence)
                self.states[at].short = max(self.states[at].short, (len(sequence), at))
        for state in sorted(self.states[1:], key=lambda s: s.length):
            state.names = state.names + self.states[state.link].names
            state.short = max(state.short, self.states[state.link].short)

    def _walk(self, sequence: list[bytes]) -> int:
        at = 0
        for word in sequence:
            at = self.states[at].next[word]
        return at

    def _split(self, parent: int, word: bytes) -> int:
        """The state of parent's words and ``word``, made on its own if it is shared with longer ones."""
        states, target = self.states, self.states[parent].next[word]
        if states[target].length == states[parent].length + 1:
            return target
        clone = len(states)
        states.append(_State(states[parent].length + 1, states[target].link, dict(states[target].next)))
        states[target].link = clone
        while parent != -1 and states[parent].next.get(word) == target:
            states[parent].next[word] = clone
            parent = states[parent].link
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        states = self.states
        if word in states[last].next:
            return self._split(last, word)
        new = len(states)
        states.append(_State(states[last].length + 1))
        while last != -1 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        states[new].link = 0 if last == -1 else self._split(last, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[int, int, int]]]:
        """Places of names as (label, start), and longest matches as (last word, length, state)."""
        states, places, matches = self.states, [], []
        root = states[0].next
        at = length = 0
        for i, word in enumerate(words):
            if word not in root:
                if length >= SHORTEST_MATCH:
                    matches.append((i - 1, length, at))
                at = length = 0
                continue
            following = states[at].next.get(word)
            if following is None:
                if length >= SHORTEST_MATCH:
                    matches.append((i - 1, length, at))
                while following is None:
                    at = states[at].link
                    following = states[at].next.get(word)
                length = states[at].length
            at = following
            length += 1
            if states[at].names:
                places += [(label, i - n + 1) for label, n in states[at].names if n <= length]
            if 0 < states[at].short[0] <= length:
                matches.append((i, *states[at].short))
        if length >= SHORTEST_MATCH:
            matches.append((len(words) - 1, length, at))
        return places, matches

    def spans(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chain matches of one notice into (label, first word, end, covered share)."""
        by_notice = defaultdict(set)
        for last, length, at in matches:
            for notice, position in self.states[at].ends:
                if length >= min(SHORTEST_MATCH, self.sizes[notice]) and (self.sizes[notice] >= SHORTEST_NOTICE or length == self.sizes[notice]):
                    by_notice[notice].add((last - length + 1, last + 1, position - length + 1, position + 1))
        found = []
        for notice, parts in by_notice.items():
            chain = None
            for start, end, at, to in [*sorted(parts), (1 << 62,) * 4]:
                if chain and start - chain[1] <= WIDEST_GAP and 0 <= at - chain[2] <= WIDEST_GAP:
                    chain = (chain[0], end, to, chain[3] + to - at)
                    continue
                if chain and chain[3] >= LEAST_COVERED * self.sizes[notice]:
                    found.append((self.labels[notice], chain[0], chain[1], min(1.0, chain[3] / self.sizes[notice])))
                chain = (start, end, to, to - at)
        # Of the notices that begin at one word the longest counts: CC BY-NC-SA is not CC BY-NC.
        longest = {start: end for _, start, end, _ in sorted(found, key=lambda s: s[2])}
        return sorted((s for s in found if s[2] == longest[s[1]]), key=lambda s: s[1:])


SCHEMA = """doc_id {id}, n_words long, places array<struct<label: string, start: long>>,
    spans array<struct<label: string, start: long, end: long, covered: double>>"""


def licence_scan(documents: DataFrame, notices: list[tuple[str, str]] | None = None,
                 names: dict[str, str] | None = None) -> DataFrame:
    """Scan every whole text: ``doc_id``, ``n_words``, ``places`` of names and covered ``spans``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased, and are
    counted from 0; a span's end is exclusive.  One row comes back per input row, repeated ids
    included; null and empty texts have no words and empty lists.  Other columns are ignored.
    """
    automaton = SuffixAutomaton(NOTICES if notices is None else notices, NAMES if names is None else names)
    schema = SCHEMA.format(id=documents.schema["doc_id"].dataType.simpleString())
    place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("covered", pa.float64())]))

    def scan(batch: pa.RecordBatch) -> dict[str, object]:
        counts, places, spans = [], [], []
        for text in batch["text"]:
            words = words_of(text.as_py())
            at, matches = automaton.scan(words)
            counts.append(len(words))
            places.append([dict(zip(("label", "start"), p, strict=True)) for p in at])
            spans.append([dict(zip(("label", "start", "end", "covered"), s, strict=True))
                          for s in (automaton.spans(matches) if matches else ())])
        return {"doc_id": batch["doc_id"], "n_words": counts, "places": pa.array(places, place),
                "spans": pa.array(spans, span)}

    return map_batches(documents.select("doc_id", utf8("text").alias("text")), scan, schema)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and labels of every document, with the certainty of the best finding."""
    found = licence_scan(spark.read.parquet(f"{root}/documents.parquet"))
    starts = F.col("places.start")

    def labels(*lists: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("places.label")).alias("base_labels"),
        labels(F.col("places.label"), F.col("spans.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
    )
