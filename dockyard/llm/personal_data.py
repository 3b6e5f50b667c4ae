"""Finding and redacting personal data with candidate patterns and boosted trees.

Strict patterns with checks find what is certain: e-mail and IP addresses, card
and phone numbers. Loose patterns propose more spans, which may overlap, and end
before another number begins. A proposal that satisfies the strict pattern and
check on its own counts. For other spellings, trees boosted on the grouping and
surroundings of the candidates tell personal data from numbers that fail a check,
and a threshold per kind, set on texts the trees never saw, decides which count.
Spellings that no check settles are judged but not learned from. Everything runs in
DataFrame expressions; only counts per candidate shape reach the training code.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.columns import unused_name
from dockyard.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and starts at the edge of a run keep the search linear on very long words and numbers.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_DOT = r"(?:\.| \. | ?[(\[](?:dot|\.)[)\]] ?)"
# Where a number ends because an IP address or a card number follows it.
_NEXT = r"(?! [0-9]{1,3}+(?:\.[0-9]{1,3}+){3}+| [0-9]{13}| (?:[0-9]{4}[ -]){3}[0-9])"
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| @ | ?[(\[]at[)\]] ?)[A-Za-z0-9-]++"
             rf"(?:{_DOT}[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9])(?<![0-9][.,:_])[0-9]{{1,3}}+(?:(?:[,:_]|{_DOT})[0-9]{{1,3}}+){{3}}+",
    "card": r"(?<![0-9])(?:(?:[0-9]{4}[ ._/-]?){3}[0-9]{4}(?![0-9])|[0-9]{13,19}+"
            rf"|[0-9](?:{_NEXT}[ ._/-]?[0-9]){{11,}}+)",
    "phone": r"(?<![0-9(+])(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ ./-]?[0-9]{3}[ .-][0-9]{4}(?![0-9]|[ .-][0-9]{1,2}(?![0-9.]))"
             rf"|[+(]{{0,2}}[0-9](?:{_NEXT}[ ()./-]{{0,4}}+[0-9]){{6,}}+)",
}

# Words before a span that announce personal data.
HINTS = ("address", "call", "card", "contact", "email", "fax", "ip", "mail", "mobile", "phone", "tel", "visa")

# Nothing that the strict patterns ask for, such as a plus sign: the trees would learn to reject every other spelling.
FEATURES = ("kind", "groups", "before", "after", "hinted")
# Values of each feature. All shapes together are few enough to count every candidate of any corpus.
FEATURE_SIZES = (len(KINDS), 7, 4, 4, 2)

MIN_PRECISION = 0.9
TREES = 12
DEPTH = 3
STEP = 0.5

_SPAN = "array<struct<start: int, rank: int, end: int, value: string, before: string, after: string>>"


def _found(text: Column, worth: Column, pattern: str, rank: int) -> Column:
    """Non-overlapping matches from the left with their code point offsets and the text on both sides.

    Texts that are not ``worth`` a search have none.
    """
    pieces = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(matches.alias("value"), pieces.alias("before"), F.slice(pieces, 2, 1 << 30).alias("after"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"),
                        F.right(part["before"], F.lit(24)).alias("before"), F.left(part["after"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    found = F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()), start, add, lambda state: state["spans"])
    return F.when(worth & text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of card numbers."""
    number = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


_VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(
        "^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & _luhn(v),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _VALID[kind](span["value"])


def _side(char: Column) -> Column:
    """0 for the edge of the text or white space, then letter, digit, anything else."""
    return F.when((char == "") | char.rlike(r"\s"), 0).when(char.rlike(r"\p{L}"), 1).when(char.rlike("[0-9]"), 2).otherwise(3)


def _hinted(span: Column) -> Column:
    return F.lower(F.regexp_extract(span["before"], r"([A-Za-z]+)[^A-Za-z]*$", 1)).isin(*HINTS)


def _groups(value: Column) -> Column:
    return F.least(F.size(F.regexp_extract_all(value, F.lit("[0-9]++"), F.lit(0))), F.lit(FEATURE_SIZES[1] - 1))


def _features(span: Column, kind: str) -> list[Column]:
    return [span["rank"], F.lit(0) if kind == "email" else _groups(span["value"]),
            _side(F.right(span["before"], F.lit(1))), _side(span["after"]), _hinted(span).cast("int")]


# Dates, amounts with thousands and book numbers have as many digits as phone numbers.
_NO_PHONE = (r"^(?:(?:19|20)[0-9]{2}[-./ ][01]?[0-9][-./ ][0-3]?[0-9](?![0-9])|[0-3]?[0-9][-./][0-3]?[0-9][-./](?:19|20)[0-9]{2}(?![0-9])"
             r"|[0-9]{1,3}(?:\.[0-9]{3})+$|97[89][ -]?[0-9])")


def _refuted(span: Column, kind: str) -> Column:
    """Whether a check that holds for any spelling shows that a candidate is no personal data of its kind."""
    value = span["value"]
    if kind == "email":
        return ~value.rlike("[A-Za-z]{2}$")
    in_word = (_groups(value) == 1) & ((_side(F.right(span["before"], F.lit(1))) == 1) | (_side(span["after"]) == 1))
    if kind == "ip":
        return ~_VALID["ip"](F.regexp_replace(value, "[^0-9]+", "."))
    if kind == "card":
        return in_word | ~F.length(_digits(value)).between(12, 19) | ~_luhn(value)
    return in_word | ~_VALID["phone"](value) | value.rlike(_NO_PHONE)


def _verdict(span: Column, kind: str) -> Column:
    """2 for what the strict pattern and check accept on its own, 1 to be judged, 0 for no personal data, -1 for no idea."""
    strict = span["value"].rlike(f"^(?:{STRICT[kind]})$") & _VALID[kind](span["value"])
    # Lists and time codes look like addresses with other marks.
    vague = span["value"].rlike("[,:_]") & ~_hinted(span) if kind == "ip" else F.lit(False)
    return F.when(strict, 2).when(_refuted(span, kind), 0).when(vague, -1).otherwise(1)


def with_candidates(docs: DataFrame, text_col: str, certain: str, possible: str) -> DataFrame:
    """``docs`` with the certain spans and the loosely matched candidates in two new columns."""
    def place(span: Column, *more: Column) -> Column:
        return F.struct(*[span[n].alias(n) for n in ("start", "rank", "end")], *more)

    def judged(kind: str) -> Callable[[Column], Column]:
        return lambda s: place(s, _verdict(s, kind).alias("verdict"), F.array(*_features(s, kind)).alias("features"))

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    flag = unused_name(docs, "_worth")
    # Most texts have no digit and no @ and need one quick look only.
    docs = docs.withColumn(flag, text.rlike("[0-9@]") | text.contains("at)") | text.contains("at]"))
    strict = [F.filter(_found(text, F.col(flag), STRICT[k], r), _valid(k)) for r, k in enumerate(KINDS)]
    loose = [F.transform(_found(text, F.col(flag), LOOSE[k], r), judged(k)) for r, k in enumerate(KINDS)]

    return docs.withColumns({
        certain: F.array_sort(F.transform(F.concat(*strict), lambda s: place(s))),
        possible: F.concat(*loose),
    }).drop(flag)


def _overlaps(span: Column, others: Column, same_kind: bool = False) -> Column:
    def meets(other: Column) -> Column:
        both = (other["start"] < span["end"]) & (span["start"] < other["end"])
        return both & (other["rank"] == span["rank"]) if same_kind else both

    return F.exists(others, meets)


def _leaf(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> float:
    return float(STEP * slope[rows].sum() / (curve[rows].sum() + 1.0))


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, depth: int):
    """A tree as nested ``(feature, limit, low, high)``; a leaf is a number."""
    best = (1e-6, 0, 0)
    whole = slope[rows].sum() ** 2 / (curve[rows].sum() + 1.0)
    for f in range(x.shape[1] if depth else 0):
        values = x[rows, f]
        g = np.bincount(values, slope[rows]).cumsum()
        h = np.bincount(values, curve[rows]).cumsum()
        gain = g**2 / (h + 1.0) + (g[-1] - g) ** 2 / (h[-1] - h + 1.0) - whole
        limit = int(gain[:-1].argmax()) if len(gain) > 1 else 0
        if len(gain) > 1 and gain[limit] > best[0]:
            best = (float(gain[limit]), f, limit)
    if best[0] <= 1e-6:
        return _leaf(rows, slope, curve)
    _, f, limit = best
    low = x[rows, f] <= limit
    return f, limit, _grow(x, slope, curve, rows[low], depth - 1), _grow(x, slope, curve, rows[~low], depth - 1)


def _apply(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    f, limit, low, high = tree
    return np.where(x[:, f] <= limit, _apply(low, x), _apply(high, x))


def boost(x: np.ndarray, count: np.ndarray, hits: np.ndarray) -> list:
    """Boosted trees for the log odds of ``hits`` among ``count`` candidates of each shape in ``x``."""
    total, trees = np.zeros(len(x)), []
    for _ in range(TREES if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        trees.append(_grow(x, hits - count * p, count * p * (1 - p), np.arange(len(x)), DEPTH))
        total += _apply(trees[-1], x)
    return trees


def thresholds(score: np.ndarray, kind: np.ndarray, count: np.ndarray, hits: np.ndarray,
               min_precision: float) -> list[float]:
    """Per kind the lowest score from which at least ``min_precision`` of held-out candidates are hits; else infinite."""
    out = []
    for rank in range(len(KINDS)):
        own = np.flatnonzero(kind == rank)
        own = own[np.argsort(-score[own], kind="stable")]
        precision = hits[own].cumsum() / np.maximum(1, count[own].cumsum())
        last_of_score = np.append(score[own][1:] != score[own][:-1], True)[: len(own)]
        good = np.flatnonzero((precision >= min_precision) & last_of_score)
        out.append(float(score[own[good[-1]]]) if len(good) else float("inf"))
    return out


def train(found: DataFrame, text_col: str, certain: str, possible: str,
          min_precision: float = MIN_PRECISION) -> tuple[list, list[float]]:
    """Trees and thresholds from the candidates of all texts, counted by shape before anything leaves the executors.

    Hits are certain spans, misses are candidates that fail a check. A fifth of the texts, by a hash, only sets the thresholds.
    """
    # A plain explode would add a test for empty arrays in front, which computes the candidates again.
    spans = found.select(F.pmod(F.xxhash64(text_col), F.lit(5)).alias("fold"), certain,
                         F.explode_outer(possible).alias("span")).filter("span IS NOT NULL")
    names = [f"f{i}" for i in range(len(FEATURES))]
    span = F.col("span")
    shapes = spans.select(
        (F.col("fold") == 0).alias("held_out"), _overlaps(span, F.col(certain), same_kind=True).alias("hit"),
        ((span["verdict"] == 0) & ~_overlaps(span, F.col(certain))).alias("miss"),
        *[span["features"][i].alias(n) for i, n in enumerate(names)],
    ).filter("hit OR miss").groupBy("held_out", *names).agg(F.count(F.lit(1)).alias("count"), F.sum(F.col("hit").cast("long")).alias("hits"))
    rows = sorted(shapes.collect())
    table = np.array([[int(v) for v in r] for r in rows], np.int64).reshape(-1, len(names) + 3)
    tests = table[:, 0] == 1
    x, hits = table[:, 1:-2], table[:, -1].astype(float)
    # One in ten unrelated numbers passes the check sum of cards, so nine that fail stand for one that would be judged.
    count = hits + (table[:, -2] - hits) / np.where(x[:, 0] == KINDS.index("card"), 9, 1)
    trees = boost(x[~tests], count[~tests], hits[~tests])
    score = np.sum([_apply(t, x[tests]) for t in trees], axis=0) if trees else np.zeros(tests.sum())
    return trees, thresholds(np.round(score, 9), x[tests, 0], count[tests], hits[tests], min_precision)


def _tree_column(tree, features: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(tree)
    f, limit, low, high = tree
    return F.when(features[f] <= limit, _tree_column(low, features)).otherwise(_tree_column(high, features))


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data",
                       min_precision: float = MIN_PRECISION) -> DataFrame:
    """``docs`` with a struct column ``out_col``: the ``certain`` spans and ``all`` spans, in order of their start.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive).
    NULL is an empty text. Where no text holds certain spans, no other spellings are added.
    """
    docs = docs.drop(out_col)
    certain = unused_name(docs, "_certain")
    possible = unused_name(docs, "_possible")
    found = with_candidates(docs, text_col, certain, possible)
    trees, limits = train(found, text_col, certain, possible, min_precision)

    def chosen(span: Column) -> Column:
        score = F.round(sum((_tree_column(t, span["features"]) for t in trees), F.lit(0.0)), 9)
        limit = F.element_at(F.array(*map(F.lit, limits)), span["rank"] + 1)
        return ~_overlaps(span, F.col(certain)) & ((span["verdict"] == 2) | (span["verdict"] == 1) & (score >= limit))

    def plain(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        return F.transform(spans, lambda s: F.struct(F.element_at(kinds, s["rank"] + 1).alias("kind"),
                                                     s["start"].alias("start"), s["end"].alias("end")))

    more = F.transform(F.filter(possible, chosen), lambda s: F.struct(*[s[n].alias(n) for n in ("start", "rank", "end")]))
    every = F.array_sort(F.concat(F.col(certain), more))
    return found.withColumn(out_col, F.struct(plain(F.col(certain)).alias("certain"), plain(every).alias("all"))).drop(
        certain, possible)


def redacted(text: str | Column, spans: str | Column) -> Column:
    """The text with ``[KIND]`` in place of each span; a span that starts inside an earlier one widens it."""
    text = F.col(text) if isinstance(text, str) else text
    spans = F.col(spans) if isinstance(spans, str) else spans

    def add(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.array(kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], new)).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(spans, start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind; other columns and texts stay as they are."""
    mark = unused_name(docs, "_personal_data")
    found = find_personal_data(docs, text_col, mark)
    return found.withColumn(text_col, redacted(text_col, F.col(mark)["all"])).drop(mark)


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the certain spans and a list of all spans."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs)
    certain, every = F.col("personal_data")["certain"], F.col("personal_data")["all"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(certain), 256).alias("base_sha256"), listed(every).alias("spans"))
