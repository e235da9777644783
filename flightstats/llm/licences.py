"""Licence notices in texts, by matching statistics of a generalised suffix automaton.

The automaton holds every run of words of all notices. Reading a text word by word, it always knows the longest
run that ends here and occurs in some notice. Runs that cannot grow any more are chained, in the order of the
notice, into spans that cover enough of it. Words that are in no notice reset the automaton, so only stretches of
known words are read one by one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.tasks import map_slices
from flightstats.llm.tokens import NOT_WORD, hashed_words

#: Short phrases; every place where one stands counts.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words or standard notices of common licences.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2.0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-nc-4.0": "licensed under cc by-nc 4.0",
    "cc-by-sa-4.0": "licensed under cc by-sa 4.0",
    "cc0-1.0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v. 2.0",
}
LEAST_RUN, LEAST_COVER, MOST_GAP = 2, 0.75, 5


class Span(NamedTuple):
    label: str
    start: int
    end: int
    cover: float


class Automaton:
    """Suffix automaton of several word sequences. `ends[v]` holds where the runs of state v end in them."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for number, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence):
                state = self._extend(state, word)
                self.ends[state].add((number, at + 1))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _new(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run that ends `state`'s longest run with `word`, apart from longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: list[int]):
        """For every word: the longest known run that ends with it, as (length, state)."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length, state


def _hashed(text: str) -> list[int]:
    return hashed_words(pa.array([text]), NOT_WORD).hashes.tolist()


class Scanner:
    """Finds phrases and notices in hashed words."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> None:
        self.labels = [*phrases.values(), *notices]
        self.n_phrases = len(phrases)
        sequences = [_hashed(text) for text in [*phrases, *notices.values()]]
        self.sizes = [len(s) for s in sequences]
        self.automaton = Automaton(sequences)
        self.known = np.unique(np.array(sum(sequences, []), dtype=np.uint64))

    def scan(self, hashes: np.ndarray) -> tuple[list[Span], list[Span]]:
        """Every place of a phrase, and the covered spans of notices, in places of words."""
        inside = np.searchsorted(self.known, hashes)
        inside = np.concatenate(([False], self.known[np.minimum(inside, len(self.known) - 1)] == hashes, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
        places, runs = [], []
        for start, end in edges[edges[:, 1] - edges[:, 0] >= LEAST_RUN].tolist():
            read = list(self.automaton.statistics(hashes[start:end].tolist()))
            for k, (length, state) in enumerate(read):
                if length < LEAST_RUN:
                    continue
                at = start + k + 1
                grows = k + 1 < len(read) and read[k + 1][0] == length + 1
                for number, stop in self.automaton.ends[state]:
                    if number >= self.n_phrases:
                        if not grows or (number, stop + 1) not in self.automaton.ends[read[k + 1][1]]:
                            runs.append((number, at - min(length, stop), at, stop))
                    elif stop == self.sizes[number] <= length:
                        places.append(Span(self.labels[number], at - stop, at, 1.0))
                places += [] if length <= LEAST_RUN else self._shorter(length, state, at)
        return sorted(set(places), key=lambda s: (s.start, s.end)), self._chained(runs)

    def _shorter(self, length: int, state: int, at: int) -> list[Span]:
        """Phrases that are a proper ending of the run."""
        found, state = [], self.automaton.link[state]
        while state > 0:
            found += [Span(self.labels[n], at - stop, at, 1.0) for n, stop in self.automaton.ends[state] if n < self.n_phrases and stop == self.sizes[n] <= self.automaton.length[state]]
            state = self.automaton.link[state]
        return found

    def _chained(self, runs: list[tuple[int, int, int, int]]) -> list[Span]:
        """Runs of one notice that follow each other in the text and in the notice, joined if they cover it."""
        spans, open_ones = [], {}

        def close(number: int) -> None:
            start, end, _, covered = open_ones.pop(number)
            if covered >= LEAST_COVER * self.sizes[number]:
                spans.append(Span(self.labels[number], start, end, covered / self.sizes[number]))

        for number, start, end, stop in sorted(runs, key=lambda r: (r[2], -r[3])):
            first = stop - (end - start)
            if number in open_ones:
                began, ended, reached, covered = open_ones[number]
                skip = max(0, ended - start, reached - first)
                if skip < end - start and start + skip - ended <= MOST_GAP and stop > reached:
                    open_ones[number] = (began, end, stop, covered + end - start - skip)
                    continue
                if end - start <= covered and start - ended <= MOST_GAP and covered < LEAST_COVER * self.sizes[number]:
                    continue
                close(number)
            open_ones[number] = (start, end, stop, end - start)
        for number in list(open_ones):
            close(number)
        return sorted(spans, key=lambda s: (s.start, s.label))


def find_licences(documents: DataFrame) -> DataFrame:
    """`doc_id`, `n_words`, `phrases` and `notices` for every row: arrays of (label, start, end, cover) in places
    of words, end exclusive. Null and wordless texts have none; other columns are ignored."""
    scanner = Scanner()
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())])

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hashed_words(batch.column("text"), NOT_WORD)
        found = [scanner.scan(words.hashes[a:b]) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
        columns = [pa.array([[s._asdict() for s in f[k]] for f in found], pa.list_(span)) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), *columns], ["doc_id", "n_words", "phrases", "notices"])

    spans = "array<struct<label: string, start: bigint, end: bigint, cover: double>>"
    return map_slices(documents.select("doc_id", F.col("text").cast("string")), scan,
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, phrases {spans}, notices {spans}")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names, and how fully it quotes the best one."""
    found = find_licences(spark.read.parquet(f"{tables}/documents.parquet"))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.least(F.array_max(F.concat("phrases.cover", "notices.cover")), F.lit(1.0)), F.lit(0.0)).alias("score"),
        "notices",
    )
