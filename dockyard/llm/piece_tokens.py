"""Exact byte-pair tokens of a SentencePiece model, computed forwards over prefixes instead of by merging.

Among all tokens that end at a position, exactly one can end the encoding of the
prefix up to there: the one that is compatible with the last token of the prefix
before it. Storing that token per prefix gives the encoding by reading backwards.
Candidates come from an Aho-Corasick automaton over the vocabulary.
"""

from __future__ import annotations

import codecs
import functools
import os
import re

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

_LETTERS = "A-Za-zß-öø-ÿ"
_UNITS_REMEMBERED = 200_000

codecs.register_error("replace_each", lambda e: ("\ufffd" * (e.end - e.start), e.end))


@functools.lru_cache(maxsize=2)
def _shared(made_of: tuple) -> PieceTokenizer:
    """A worker's tokenizer, built once and kept from task to task."""
    pieces, byte_ids, special = made_of
    return PieceTokenizer(list(pieces), dict(byte_ids), dict(special))


class PieceTokenizer:
    """Encoder and decoder with the vocabulary of a SentencePiece byte-pair model.

    The model must leave texts as they are but for a leading space, write spaces
    as ``SPACE``, have byte tokens for characters it lacks, no piece with a space
    after another character, and merge runs of spaces after everything else.
    Models of other kinds raise a ``ValueError`` where their pieces show it.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: dict[int, int], special: dict[int, str]):
        self._made_of = (tuple(pieces), tuple(sorted(byte_ids.items())), tuple(sorted(special.items())))
        self._special = special
        self._bytes = {i: b for b, i in byte_ids.items()}
        self._byte_ids = byte_ids
        self._id = {piece: k for k, (piece, _) in enumerate(pieces) if piece}
        self._text = [piece.replace(SPACE, " ").encode() for piece, _ in pieces]
        if any(SPACE in p.lstrip(SPACE) for p in self._id):
            raise ValueError("a piece has a space after another character")
        self._runs = {len(p) for p in self._id if not p.strip(SPACE)}
        if 1 not in self._runs or len({pieces[self._id[SPACE * n]][1] for n in self._runs if n > 1}) > 1:
            raise ValueError("runs of spaces must merge last of all, with the same score")
        # When each token comes about: characters are there from the start, then merges in order of their score.
        words = [p for p in self._id if p.strip(SPACE) or p == SPACE]
        self._rank = {self._id[p]: r for r, p in enumerate(
            sorted(words, key=lambda p: (len(p) > 1, -pieces[self._id[p]][1])))}
        self._halves = {self._id[p]: self._last_merge(p) for p in words if len(p) > 1}
        self._joins = {halves: token for token, halves in self._halves.items()}
        self._fits: dict[tuple[int, int], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in words:
            self._automaton.add_word(piece, (self._id[piece], len(piece)))
        self._automaton.make_automaton()
        # Between a letter and these characters no merge can happen, so texts may be cut there.
        marks = "".join(re.escape(c) for c in ".,!|;:\n" if not any(re.search(f"[{_LETTERS}]{re.escape(c)}", p)
                                                                   for p in self._id))
        self._unit = re.compile(f"{SPACE}*[{_LETTERS}]+(?=[{marks}{SPACE}]|$)|{SPACE}*[^{SPACE}]+|{SPACE}+"
                                if marks else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._known: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_file(cls, path: str) -> PieceTokenizer:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids, special = [], {}, {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                special[i] = " ⁇ " if model.is_unknown(i) else ""
            plain = i not in special and not model.is_byte(i)
            pieces.append((piece if plain else "", model.get_score(i)))
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte tokens")
        return cls(pieces, byte_ids, special)

    def __reduce__(self):
        return _shared, (self._made_of,)

    def _last_merge(self, piece: str) -> tuple[int, int]:
        """The two tokens that a piece is made of: merge its characters in order of rank until two parts are left."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self._rank.get(self._id.get(a + b), len(self._rank)) for a, b in zip(parts, parts[1:])]
            k = ranks.index(min(ranks))
            if ranks[k] == len(self._rank):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        if len(parts) != 2 or not all(p in self._id for p in parts):
            raise ValueError(f"no merges lead to the piece {piece!r}")
        return self._id[parts[0]], self._id[parts[1]]

    def _tokens(self, text: str) -> list[int]:
        """Tokens of ``text``, all of whose characters are pieces."""
        last, start = [0] * (len(text) + 1), [-1] * (len(text) + 1)
        for end, (token, length) in self._automaton.iter(text):
            end += 1
            before = end - length
            if start[end] < 0 and (not before or self._compatible(last[before], token)):
                last[end], start[end] = token, before
        tokens, end = [], len(text)
        while end:
            tokens.append(last[end])
            end = start[end]
        return tokens[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging would leave exactly these two tokens side by side."""
        fits = self._fits.get((left, right))
        if fits is None:
            if len(self._fits) >= 4 * _UNITS_REMEMBERED:
                self._fits.clear()
            fits = self._fits[left, right] = self._stay_apart(left, right)
        return fits

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges on both sides, latest first; a merge across the border that comes earlier rules the pair out."""
        rank, halves = self._rank, self._halves
        limit = len(rank) + 1
        while True:
            across = self._joins.get((left, right))
            if across is not None and rank[across] < limit:
                return False
            a, b = (rank[left] if left in halves else -1), (rank[right] if right in halves else -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, halves[left][1]
            else:
                limit, right = b + 1, halves[right][0]

    def _encode_unit(self, unit: str) -> tuple[int, ...]:
        word = unit.lstrip(SPACE)
        spaces = len(unit) - len(word)
        tokens: list[int] = []
        text = SPACE + word if spaces and word else word
        at = 0
        for k, c in enumerate(text + "\0"):
            if k == len(text) or c not in self._id:
                if k > at:
                    tokens += self._tokens(text[at:k])
                if k < len(text):
                    tokens += [self._byte_ids[b] for b in c.encode()]
                at = k + 1
        # Runs of spaces merge last of all, from the left; the space before a word takes part if no letter took it.
        if spaces and word:
            if tokens[0] == self._id[SPACE]:
                tokens = tokens[1:]
            else:
                spaces -= 1
        runs: list[int] = []
        for _ in range(spaces):
            runs.append(1)
            while len(runs) > 1 and runs[-2] + runs[-1] in self._runs:
                runs[-2:] = [runs[-2] + runs[-1]]
        return tuple([self._id[SPACE * n] for n in runs] + tokens)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text, without begin and end marks; none for an empty text or NULL."""
        if not text:
            return []
        ids: list[int] = []
        known = self._known
        for unit in self._unit.findall(SPACE + text.replace(" ", SPACE)):
            tokens = known.get(unit)
            if tokens is None:
                tokens = self._encode_unit(unit)
                if len(unit) <= 64:
                    if len(known) >= _UNITS_REMEMBERED:
                        known.clear()
                    known[unit] = tokens
            ids += tokens
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; each byte that belongs to no character becomes a replacement character."""
        if not len(ids):
            return ""
        out, text = self._bytes, self._text
        joined = b"".join([bytes((out[i],)) if i in out else self._special[i].encode() if i in self._special
                           else text[i] for i in ids])
        whole = joined.decode(errors="replace_each")
        return whole[1:] if whole.startswith(" ") and ids[0] not in self._special else whole


def encode_and_decode(docs: DataFrame, tokenizer: PieceTokenizer, text_col: str = "text",
                      out_col: str = "pieces") -> DataFrame:
    """``docs`` with a struct column ``out_col``: ``token_ids`` of each text and the ``text`` decoded from them.

    NULL is encoded as an empty text. A column named ``out_col`` is replaced.
    """

    def both(texts: pd.Series) -> pd.DataFrame:
        ids = [tokenizer.encode(t) for t in texts]
        return pd.DataFrame({"token_ids": ids, "text": [tokenizer.decode(i) for i in ids]})

    return docs.withColumn(out_col, F.pandas_udf(both, "token_ids array<int>, text string")(text_col))


def default_model() -> str:
    """Path of the model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def piece_tokens_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    found = encode_and_decode(docs, PieceTokenizer.from_file(default_model()))
    ids = F.col("pieces")["token_ids"]
    return found.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("pieces")["text"], 256).alias("decoded_sha256"))
