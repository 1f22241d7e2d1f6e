"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word in a language is the sum, over all ways to cut it into pieces,
of the products of the pieces' probabilities; a forward pass over the word's bytes
adds them up without listing them. A text's score is the product over its words.
The probabilities are fitted by expectation maximisation: a forward and a backward
pass give how often each piece is expected in a language's words, and these counts
are the next round's probabilities.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import map_arrow, stored
from logsift.llm.words import mix

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")
# Labelled texts per language used for fitting, about; drawn by a hash of the text.
FIT_TEXTS = 1500
ROUNDS = 3
# Longer words are scored in parts of this many bytes, so that probabilities stay in range.
WORD_BYTES = 32
PIECE_BYTES = 12
# Scores of words are kept until the words have about this many characters together.
CACHED_CHARACTERS = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The letter pieces of a vocabulary file of base64 tokens, found by hash in many words at once."""

    def __init__(self, rank_lines: list[bytes]):
        tokens = {base64.b64decode(line.split()[0]) for line in rank_lines if line.strip()}
        tokens |= {bytes([b]) for b in range(256)}
        tokens = [t for t in tokens if len(t) == 1 or (len(t) <= PIECE_BYTES and self._is_letters(t))]
        hashes = []
        for length in range(1, PIECE_BYTES + 1):
            rows = np.frombuffer(b"".join(t for t in tokens if len(t) == length), np.uint8).reshape(-1, length)
            hashes.append(self._hashes(rows, length)[:, 0])
        self.hashes = np.sort(np.concatenate(hashes))
        self.n = len(self.hashes)

    @staticmethod
    def _is_letters(token: bytes) -> bool:
        return token.decode(errors="ignore").strip().isalpha() or token[0] >= 0x80

    @staticmethod
    def _hashes(rows: np.ndarray, length: int) -> np.ndarray:
        """Hash of the `length` bytes at every place of every row."""
        width = rows.shape[1] - length + 1
        out = np.full((len(rows), width), length, np.uint64)
        for i in range(length):
            out = (out + rows[:, i : i + width] + np.uint64(1)) * _BASE
        return mix(out)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Sizes of the words and, per piece length, the piece at each place of each word (`n`: none)."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        rows = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(len(words), -1)
        found = {}
        for length in range(1, min(PIECE_BYTES, rows.shape[1]) + 1):
            hashes = self._hashes(rows, length)
            at = np.minimum(np.searchsorted(self.hashes, hashes), self.n - 1)
            found[length] = np.where(self.hashes[at] == hashes, at, self.n)
        return sizes, found


def _with_none(probabilities: np.ndarray) -> np.ndarray:
    """Adds the entry for "no piece", which has probability 0."""
    return np.concatenate((probabilities, np.zeros((1, probabilities.shape[1]))))


def forward(found: dict[int, np.ndarray], probabilities: np.ndarray) -> np.ndarray:
    """Per word and language, the probability of the first i bytes, for every i."""
    total = np.zeros((found[1].shape[1] + 1, len(found[1]), probabilities.shape[1]))
    total[0] = 1
    for end in range(1, len(total)):
        for length in range(1, min(end, len(found)) + 1):
            total[end] += total[end - length] * probabilities[found[length][:, end - length]]
    return total


def expected_counts(pieces: Pieces, words: list[bytes], weights: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """How often each piece is expected in one language's words, `weights` times each."""
    sizes, found = pieces.find(words)
    table = _with_none(probabilities[:, None])
    ahead = forward(found, table)[..., 0]
    behind = np.zeros_like(ahead)
    behind[sizes, np.arange(len(words))] = weights / ahead[sizes, np.arange(len(words))]
    counts = np.zeros(pieces.n + 1)
    for start in range(len(ahead) - 2, -1, -1):
        for length in range(1, min(len(ahead) - 1 - start, len(found)) + 1):
            piece = found[length][:, start]
            after = table[piece, 0] * behind[start + length]
            behind[start] += after
            counts += np.bincount(piece, ahead[start] * after, pieces.n + 1)
    return counts[:-1]


def word_parts(text: str) -> list[bytes]:
    """Lower-case words of a text in UTF-8, each with a space before, long ones in parts."""
    parts = []
    for word in LETTERS.findall(text.lower()):
        data = b" " + word.encode()
        parts += [data] if len(data) <= WORD_BYTES else [data[i : i + WORD_BYTES] for i in range(0, len(data), WORD_BYTES)]
    return parts


@dataclass
class LanguageModel:
    """Languages, and the probability of each piece (row) in each of them (column)."""

    rank_lines: list[bytes]
    languages: list[str]
    probabilities: np.ndarray
    _state: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_state": {}}

    def score(self, texts: list[str]) -> list[np.ndarray | None]:
        """Log probability of each text in each language; None without letters.

        Words not seen before are scored together, so pass many texts at once.
        """
        if not self._state:
            self._state |= {"pieces": Pieces(self.rank_lines), "table": _with_none(self.probabilities)}
            self._clear()
        state = self._state
        if state["characters"] > CACHED_CHARACTERS:
            self._clear()
        # Anything between two spaces is looked up whole; only what is new is cut into words.
        runs = [text.lower().split() for text in texts]
        missing = list(set().union(*runs) - state["runs"].keys())
        if missing:
            self._add_runs(missing)
        sums, find = state["sums"], state["runs"].__getitem__
        rows = [np.fromiter(map(find, own), np.int64, len(own)) for own in runs]
        return [sums[own].sum(0) if own.any() else None for own in rows]

    def _clear(self) -> None:
        # Row 0 of the sums is for what holds no letter.
        empty = np.zeros((1, len(self.languages)))
        self._state |= {"places": {}, "scores": np.zeros((1024, len(self.languages))), "runs": {}, "sums": empty, "characters": 0}

    def _add_runs(self, runs: list[str]) -> None:
        """Keep the score of each of `runs`, the sum over its words."""
        state = self._state
        parts = [word_parts(run) for run in runs]
        # Words of like length share a table without much padding.
        missing = sorted({part for own in parts for part in own} - state["places"].keys(), key=len)
        for at in range(0, len(missing), 1024):
            self._add(missing[at : at + 1024])
        sizes = np.array([len(own) for own in parts])
        lettered = sizes > 0
        number = np.cumsum(lettered)
        new = np.zeros((int(number[-1]), len(self.languages)))
        places = [state["places"][part] for own in parts for part in own]
        np.add.at(new, np.repeat(number - 1, sizes), state["scores"][places])
        rows = np.where(lettered, number - 1 + len(state["sums"]), 0)
        state["runs"].update(zip(runs, rows.tolist(), strict=True))
        state["sums"] = np.concatenate((state["sums"], new))
        state["characters"] += sum(map(len, runs))

    def _add(self, words: list[bytes]) -> None:
        sizes, found = self._state["pieces"].find(words)
        new = np.log(forward(found, self._state["table"])[sizes, np.arange(len(words))])
        places, scores = self._state["places"], self._state["scores"]
        first = len(places)
        while first + len(words) > len(scores):
            scores = np.concatenate((scores, np.zeros_like(scores)))
        scores[first : first + len(words)] = new
        places.update(zip(words, range(first, first + len(words)), strict=True))
        self._state["scores"] = scores


def fit_languages(labelled: DataFrame, vocabulary_file: str, texts_per_language: int = FIT_TEXTS) -> LanguageModel:
    """Fit piece probabilities to the texts of every non-null `lang` of `labelled`.

    About `texts_per_language` texts of each language are used. The table of counts
    that reaches the driver has one row per piece and language.
    """
    with open(vocabulary_file, "rb") as f:
        rank_lines = f.read().splitlines()
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    # One row per language.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("n") < texts_per_language * (1 << 20)
    drawn = labelled.join(F.broadcast(sizes), "lang").where(draw)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                parts = word_parts(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(parts), pa.string()), pa.array(parts, pa.binary())], ["lang", "word"]
                )

    words = map_arrow(drawn.select("lang", "text"), split, "lang string, word binary")
    words = stored(words.groupBy("lang", "word").agg(F.count("*").alias("n")), "language-words")
    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    n_pieces = Pieces(rank_lines).n
    probabilities = np.full((n_pieces, len(languages)), 1 / n_pieces)
    for _ in range(ROUNDS if languages else 0):

        def count(batches: Iterator[pa.RecordBatch], probabilities: np.ndarray = probabilities) -> Iterator[pa.RecordBatch]:
            pieces, totals = Pieces(rank_lines), np.zeros_like(probabilities)
            for batch in batches:
                names, found, n = (column.to_pylist() for column in batch.columns)
                own = np.array([languages.index(name) for name in names])
                sizes = np.array([len(word) for word in found])
                for at in np.unique(own):
                    chosen = np.flatnonzero(own == at)
                    chosen = chosen[np.argsort(sizes[chosen])]
                    for part in np.array_split(chosen, len(chosen) // 4096 + 1):
                        weights = np.array([n[i] for i in part], float)
                        totals[:, at] += expected_counts(pieces, [found[i] for i in part], weights, probabilities[:, at])
            piece, language = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language), pa.array(totals[piece, language])], ["piece", "language", "n"]
            )

        counted = map_arrow(words, count, "piece long, language long, n double")
        rows = counted.groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        totals = np.full_like(probabilities, 0.1)
        totals[rows["piece"].to_numpy(int), rows["language"].to_numpy(int)] += rows["n"].to_numpy(float)
        probabilities = totals / totals.sum(0)
    return LanguageModel(rank_lines, languages, probabilities)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, `lang_pred` and `score`, the posterior probability under equal priors.

    A null text, one without letters, or any text under a model without languages
    gets `und` with score 0. Only the text counts; repeated rows give equal rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, found = [], [], []
            for at in range(0, batch.num_rows, 256):
                texts = [text or "" for text in batch.column(1).slice(at, 256).to_pylist()]
                found += model.score(texts) if model.languages else [None] * len(texts)
            for logs in found:
                if logs is None:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                else:
                    names.append(model.languages[int(logs.argmax())])
                    scores.append(float(1 / np.exp(logs - logs.max()).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [id_col, "lang_pred", "score"]
            )

    rows = docs.select(docs[id_col], docs[text_col])
    return map_arrow(rows, run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
