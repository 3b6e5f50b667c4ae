"""Finding licence notices in texts by their rarest words.

An index lists where each word stands in the known notices. The rarest of a
file's licence words, by how few texts of the corpus hold them, are looked up
there. Where several of them point at the same place for a notice, the place
counts if the notice's key phrases stand there too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.decontamination import normal_words
from dockyard.sources.tables import table_path


@dataclass(frozen=True)
class Notice:
    """A licence text with its label. ``phrases`` must stand in it word for word; without any, the whole text must."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()


# Phrases that tell a licence or a claim by themselves.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Wording of common public licences: short forms, headers of source files and opening sentences.
NOTICES = (
    Notice("agpl-3.0", "gnu affero general public license version 3", ("affero general public license", "version 3")),
    Notice("apache-2.0", "licensed under the apache license version 2.0", ("apache license", "2 0")),
    Notice("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the "
           "license is distributed on an as is basis without warranties or conditions of any kind either express or "
           "implied", ("required by applicable law", "on an as is basis")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met", ("source and binary forms", "conditions are met")),
    Notice("bsd", "licensed under the bsd license", ("bsd license",)),
    Notice("cc-by-4.0", "licensed under cc by 4.0", ("cc by 4 0",)),
    Notice("cc-by-4.0", "licensed under a creative commons attribution 4.0 international license",
           ("creative commons attribution 4 0",)),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4.0", ("cc by nc 4 0",)),
    Notice("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4.0 international license",
           ("creative commons attribution noncommercial 4 0",)),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4.0", ("cc by sa 4 0",)),
    Notice("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4.0 international license",
           ("creative commons attribution sharealike 4 0",)),
    Notice("cc0-1.0", "cc0 1.0 universal public domain dedication", ("cc0 1 0",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2",
           ("gnu general public license", "version 2")),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3",
           ("gnu general public license", "version 3")),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
           "is hereby granted", ("permission to use copy modify", "is hereby granted")),
    Notice("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
           ("permission is hereby granted free of charge", "without restriction")),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2.0", ("mozilla public license", "2 0")),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           ("free and unencumbered software",)),
)

# So many of a file's rarest words of a notice are looked up; this share of them must agree on a place.
RARE_WORDS = 6
MIN_AGREEMENT = 0.6
# Words that may have been put in or left out between a notice's start and a key phrase.
SLACK = 3

_FOUND = "n_words long, places array<struct<label: string, start: long, likeness: double, phrase: boolean>>"


@dataclass
class NoticeIndex:
    """Postings of every notice's words. ``texts_with`` counts the corpus texts that hold a word."""

    notices: tuple[Notice, ...]
    texts_with: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self):
        self.words = [normal_words(n.text) for n in self.notices]
        self.phrases = [[(normal_words(n.text).index(p[0]), p) for t in n.phrases if (p := normal_words(t))]
                        for n in self.notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, words in enumerate(self.words):
            for at, word in enumerate(words):
                self.postings[word].append((k, at))
        # Words that a text needs before a notice is looked for at all.
        self.needed = [frozenset(w for _, p in phrases for w in p) or frozenset(words)
                       for phrases, words in zip(self.phrases, self.words)]

    def licence_words(self, text: str | None) -> list[bytes]:
        return sorted(self.postings.keys() & set(normal_words(text)))

    def find(self, text: str | None) -> tuple[int, list[tuple[str, int, float, bool]]]:
        """Number of words, and ``(label, start, likeness, phrase)`` of each place of a notice, by start.

        ``likeness`` is the share of the notice's words that stand at their
        place; ``phrase`` tells notices that must be there word for word.
        """
        words = normal_words(text)
        present = self.postings.keys() & set(words)
        wanted = {k for k, needed in enumerate(self.needed) if needed <= present}
        if not wanted:
            return len(words), []
        at = defaultdict(list)
        for position, word in enumerate(words):
            if word in present:
                at[word].append(position)
        # The file's licence words from the rarest to the most common one, dealt to the notices that hold them.
        lookups: dict[int, list[bytes]] = defaultdict(list)
        for word in sorted(present, key=lambda w: (self.texts_with.get(w, 0), w)):
            for k in dict.fromkeys(k for k, _ in self.postings[word] if k in wanted):
                if not self.phrases[k] or len(lookups[k]) < RARE_WORDS:
                    lookups[k].append(word)
        out = []
        for k, rare in lookups.items():
            starts = Counter(position - place for word in rare for notice, place in self.postings[word]
                             if notice == k for position in at[word])
            least = len(self.words[k]) if not self.phrases[k] else MIN_AGREEMENT * len(rare)
            places = [s for s, agreeing in starts.items() if agreeing >= least and self._holds(k, s, words)]
            last = None
            for start in sorted(places):
                # Shifted readings of one place count once.
                if self.phrases[k] and last is not None and start - last <= SLACK:
                    continue
                last = start
                alike = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(self.words[k]))
                out.append((self.notices[k].label, max(0, start), alike / len(self.words[k]), not self.phrases[k]))
        return len(words), sorted(out, key=lambda p: (p[1], p[0]))

    def _holds(self, k: int, start: int, words: list[bytes]) -> bool:
        """Whether every key phrase of notice ``k`` stands where it should, give or take a few words."""
        return all(any(words[max(0, p) : max(0, p) + len(phrase)] == phrase
                       for p in range(start + offset - SLACK, start + offset + SLACK + 1))
                   for offset, phrase in self.phrases[k])


def build_index(texts: DataFrame, text_col: str = "text", notices: Iterable[Notice] = PHRASES + NOTICES) -> NoticeIndex:
    """An index of the notices whose words are ranked by how many of all the texts hold them."""
    index = NoticeIndex(tuple(notices))

    def present(column: pd.Series) -> pd.Series:
        return pd.Series([[w.decode() for w in index.licence_words(t)] for t in column], dtype=object)

    counts = texts.select(F.explode(F.pandas_udf(present, "array<string>")(text_col)).alias("word"))
    counts = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()
    return NoticeIndex(index.notices, {r["word"].encode(): r["n"] for r in counts})


def find_licences(docs: DataFrame, index: NoticeIndex, text_col: str = "text", out_col: str = "licences") -> DataFrame:
    """``docs`` with a struct ``out_col``: ``n_words`` and ``places``, every place of a notice in word order.

    A NULL or empty text has no words and no places. A column named ``out_col`` is replaced.
    """

    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [index.find(t) for t in texts]
        names = ("label", "start", "likeness", "phrase")
        return pd.DataFrame({"n_words": [n for n, _ in rows],
                             "places": [[dict(zip(names, p)) for p in places] for _, places in rows]})

    return docs.withColumn(out_col, F.pandas_udf(find, _FOUND)(text_col))


def licence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of every document: places of the telling phrases, all labels, and the likest notice's likeness."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    found = find_licences(docs, build_index(docs)).select("doc_id", "licences.*")
    phrases = F.filter("places", lambda p: p["phrase"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(phrases, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["likeness"])), F.lit(0.0)).alias("score"))
