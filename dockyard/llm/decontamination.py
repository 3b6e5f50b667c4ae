"""Finding and removing benchmark passages in training documents.

The normalised words of all benchmark items form one suffix automaton. A
document's words are streamed through it, which gives at every word the longest
match ending there; a match as long as a window marks the window's words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.columns import unused_name
from dockyard.sources.store import checkpoint_dir
from dockyard.sources.tables import table_path

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words lies in a matched window.
MIN_COVERAGE = 20
# Words of benchmark text that one automaton takes (about 100 MB in a worker). More items take further passes.
WORDS_PER_AUTOMATON = 200_000

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_FOLD = bytes.maketrans(
    bytes(range(0x41, 0x5B)) + bytes(b for b in _SEPARATORS if not 0x41 <= b <= 0x5A),
    bytes(range(0x61, 0x7B)) + b" " * (len(_SEPARATORS) - 26))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_HITS = ("n_words long, n_hit long, item_ids array<string>, contaminated boolean, "
         "spans array<struct<start: int, end: int>>")


def normal_words(text: str | None) -> list[bytes]:
    """Words of digits, letters (A-Z as a-z) and characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


class PassageIndex:
    """Suffix automaton over the words of many items, with the windows that end in each state.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. A unique mark after every item keeps matches inside it.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.step: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        last = 0
        for number, (_, words) in enumerate(items):
            for word in [*words, number]:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            size = min(window, len(words))
            state = 0
            for end, word in enumerate(words, 1):
                state = self.step[state][word]
                if end >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.windows[at][size].add(item)
        self.windows = {state: dict(sizes) for state, sizes in self.windows.items()}
        # The nearest state on the way to the root, itself included, that ends a window; 0 for none.
        self.nearest = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _extend(self, last: int, word) -> int:
        new = len(self.link)
        self.step.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.step[at][word]
            if self.length[target] != self.length[at] + 1:
                copy = len(self.link)
                self.step.append(dict(self.step[target]))
                self.length.append(self.length[at] + 1)
                self.link.append(self.link[target])
                self.link[target] = copy
                while at >= 0 and self.step[at].get(word) == target:
                    self.step[at][word] = copy
                    at = self.link[at]
                target = copy
            self.link[new] = target
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """``(start, end, items)`` of every occurrence of a window in ``words``."""
        step, link, length, nearest = self.step, self.link, self.length, self.nearest
        state = matched = 0
        for end, word in enumerate(words, 1):
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = step[state].get(word)
            if to is None:
                continue
            state = to
            matched += 1
            at = nearest[state]
            while at:
                for size, items in self.windows[at].items():
                    if size <= matched:
                        yield end - size, end, items
                at = nearest[link[at]]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _find(index: PassageIndex, min_coverage: int):
    def find(texts: pd.Series, earlier: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans, found in zip(texts, earlier, known):
            words = normal_words(text)
            spans = [] if spans is None else [(s["start"], s["end"]) for s in spans]
            found = set() if found is None else set(found)
            for start, end, items in index.matches(words):
                spans.append((start, end))
                found |= items
            spans = _joined(spans)
            hit = sum(end - start for start, end in spans)
            rows.append((len(words), hit, sorted(found), hit > 0 and min_coverage * hit >= len(words),
                         [{"start": start, "end": end} for start, end in spans]))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids", "contaminated", "spans"])

    return find


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", out_col: str = "passages",
                  window: int = WINDOW_WORDS, min_coverage: int = MIN_COVERAGE,
                  words_per_automaton: int = WORDS_PER_AUTOMATON) -> DataFrame:
    """``docs`` with a struct column ``out_col`` telling which benchmark passages each text holds.

    Its fields: ``n_words``, ``n_hit`` (words inside an occurring window),
    ``item_ids`` (as sorted strings), ``contaminated`` (one in ``min_coverage``
    words is hit) and ``spans`` (runs of hit words, end exclusive). ``items``
    has columns ``item_id`` and ``text``; items without words are never found, a
    NULL id is read as an empty one. A column named ``out_col`` is replaced.

    The words of the items are counted first. An automaton holds a bounded part
    of them; each further part is a pass of its own over the written result of
    the pass before, so any number of items can be searched.
    """
    words = F.size(F.split(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    total = items.agg(F.sum(words)).first()[0] or 0
    parts = -(-total // words_per_automaton) or 1
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    nothing = F.struct(F.lit(None).cast("array<struct<start: int, end: int>>").alias("spans"),
                       F.lit(None).cast("array<string>").alias("item_ids"))
    docs = docs.withColumn(out_col, nothing)
    for part in range(parts):
        if part:
            checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = PassageIndex([(r.item_id, w) for r in rows if (w := normal_words(r.text))], window)
        find = F.pandas_udf(_find(index, min_coverage), _HITS)
        docs = docs.withColumn(out_col, find(text_col, F.col(out_col)["spans"], F.col(out_col)["item_ids"]))
    return docs


def without_passages(text: str | Column, spans: str | Column) -> Column:
    """The text without the characters from each span's first word to its last; NULL stays NULL."""

    def cut(texts: pd.Series, marked: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, marked):
            if text is None or spans is None or not len(spans):
                out.append(text)
                continue
            at = [m.span() for m in _WORD.finditer(text)]
            kept, end = [], 0
            for span in spans:
                kept.append(text[end : at[span["start"]][0]])
                end = at[span["end"] - 1][1]
            out.append("".join([*kept, text[end:]]))
        return pd.Series(out, dtype=object)

    return F.pandas_udf(cut, "string")(text, spans)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      window: int = WINDOW_WORDS, min_coverage: int = MIN_COVERAGE) -> DataFrame:
    """``docs`` without contaminated documents; the others are returned unchanged."""
    mark = unused_name(docs, "_passages")
    found = find_passages(docs, items, text_col, mark, window, min_coverage)
    return found.filter(~F.col(mark)["contaminated"]).drop(mark)


def benchmark_passages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items and which ones."""
    found = find_passages(
        spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text"),
        spark.read.parquet(table_path(base_dir, "benchmark")))
    hit = F.col("passages")
    return found.select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
        F.size(hit["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", hit["item_ids"]), 256).alias("items_sha256"),
        hit["contaminated"].alias("contaminated"))
