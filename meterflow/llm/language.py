"""Language identification with unigram pieces, summed over all segmentations.

The vocabulary of a public tokenizer stays fixed; for each language only the
probabilities of its pieces are learned. A word can be cut into pieces in many
ways. Its probability in a language is the sum over all of them, which a
forward pass over the word gives without listing them.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

VOCABULARY = "piece_bpe_32k.model"
MAX_REMEMBERED = 120_000
LONG = 48
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
_FLOOR = 1e-7


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities by language; the row after the last piece is for unknown characters.

    ``typical`` is the log probability per byte of the texts each language was learned from.
    """

    vocabulary: str
    languages: list[str]
    chances: np.ndarray
    typical: np.ndarray


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, dict[str, int], int]:
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    places = {pieces.id_to_piece(i): i for i in range(pieces.get_piece_size()) if not pieces.is_byte(i)}
    return pieces, places, max(map(len, places))


def _located(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def letter_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII digits and signs; none if the text has no letter."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()
    if words and not any(w[0] < 0x80 or w[-1] < 0x80 for w in words) and not any(map(str.isalpha, text)):
        return []
    return words


def _counted(folder: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _, _ = _pieces(_located(folder))
        totals = defaultdict(lambda: np.zeros(pieces.get_piece_size(), np.int64))

        def add(lang: str, words: Counter) -> None:
            cut = pieces.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
            sizes = np.fromiter(map(len, cut), np.int64, len(cut))
            ids = np.fromiter((i for x in cut for i in x), np.int64, sizes.sum())
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), sizes)
            totals[lang] += np.bincount(ids, times, pieces.get_piece_size()).astype(np.int64)

        waiting: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                words = waiting[lang.as_py()]
                words.update(letter_words(text.as_py()))
                if len(words) > MAX_REMEMBERED:
                    add(lang.as_py(), words)
                    words.clear()
        for lang, words in waiting.items():
            add(lang, words)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                names=["lang", "piece", "n"],
            )

    return run


def learn_languages(docs: DataFrame, folder: str | None = None) -> LanguageModel:
    """Learn piece probabilities from all rows of ``docs`` with a ``text`` and a ``lang``.

    Counts are summed in Spark; the driver gets one number per language and
    piece of the vocabulary (32,000 pieces). ``folder`` holds the vocabulary
    and defaults to the environment variable TOKENIZER_DIR of each process.
    """
    counts = (
        docs.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(_counted(folder), "lang string, piece long, n long")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    size = _pieces(_located(folder))[0].get_piece_size()
    names = counts.column("lang").to_numpy(zero_copy_only=False)
    languages = sorted(set(names.tolist()))
    chances = np.full((size + 1, len(languages)), 0.1)
    for k, lang in enumerate(languages):
        own = names == lang
        chances[counts.column("piece").to_numpy()[own], k] += counts.column("n").to_numpy()[own]
    chances /= chances.sum(axis=0, keepdims=True)
    chances[size] = _FLOOR
    pieces = _pieces(_located(folder))[0]
    # The mark of a word's start stands for the space before it.
    sizes = np.array([len(pieces.id_to_piece(k).replace("▁", " ").encode()) for k in range(size)] + [1])
    typical = (chances * np.log(chances)).sum(axis=0) / (chances * sizes[:, None]).sum(axis=0)
    return LanguageModel(VOCABULARY, languages, chances, typical)


def word_chances(words: list[str], places: dict[str, int], longest: int, chances: np.ndarray) -> np.ndarray:
    """Log probability of words in every language, over all segmentations.

    ``reached`` holds the last ``longest`` places of a forward pass that all words make
    together. It is rescaled on the way, so a word may have any length.
    """
    order = sorted(range(len(words)), key=lambda k: -len(words[k]))
    words = [words[k] for k in order]
    lengths = np.array([len(word) for word in words])
    table = np.vstack([chances, np.zeros(chances.shape[1])])
    unknown, impossible = len(chances) - 1, len(chances)
    reached = np.zeros((longest, len(words), chances.shape[1]))
    reached[0] = 1
    scale, found = np.zeros((2, len(words), chances.shape[1]))
    for end in range(1, lengths[0] + 1):
        going = int(np.searchsorted(-lengths, -end, "right"))
        now = np.zeros((going, chances.shape[1]))
        for size in range(1, min(longest, end) + 1):
            default = unknown if size == 1 else impossible
            ids = np.fromiter((places.get(w[end - size : end], default) for w in words[:going]), np.int64, going)
            if size == 1 or (ids != impossible).any():
                now += reached[(end - size) % longest, :going] * table[ids]
        reached[end % longest, :going] = now
        done = slice(int(np.searchsorted(-lengths, -end, "left")), going)
        found[done] = scale[done] + np.log(now[done])
        if end % 16 == 0:
            top = reached[:, :going].max(axis=0)
            reached[:, :going] /= top
            scale[:going] += np.log(top)
    found[order] = found.copy()
    return found


class _WordScores:
    """Scores of words in every language, remembered for a bounded number of words."""

    def __init__(self, model: LanguageModel, folder: str | None):
        _, self.places, self.longest = _pieces(_located(folder))
        self.chances = model.chances
        self.clear()

    def clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.scores = np.empty((0, self.chances.shape[1]))

    def of(self, words: list[bytes]) -> np.ndarray:
        """Summed scores of the words of one text."""
        return self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)

    def learn(self, words: set[bytes]) -> None:
        """Score the words that are not known yet: those of one length together, and all long ones."""
        if len(self.rows) > MAX_REMEMBERED:
            self.clear()
        new = [w for w in words if w not in self.rows]
        groups = defaultdict(list)
        for k, word in enumerate(new):
            text = "▁" + word.decode("utf-8", "replace")
            groups[min(len(text), LONG)].append((k, text))
        scores = np.zeros((len(new), self.chances.shape[1]))
        for group in groups.values():
            which, texts = zip(*group)
            scores[list(which)] = word_chances(texts, self.places, self.longest, self.chances)
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.scores = np.vstack([self.scores, scores])


def _predicted(model: LanguageModel, folder: str | None):
    names = np.array([*model.languages, "und"], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _WordScores(model, folder)
        for batch in batches:
            column = pc.struct_field(batch.column("row"), "text")
            best, sure, fit = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for at in range(0, batch.num_rows, 512):
                texts = [letter_words(t.as_py()) for t in column.slice(at, 512)]
                scores.learn(set().union(*texts))
                for k, words in enumerate(texts if model.languages else [], at):
                    if words:
                        total = scores.of(words)
                        best[k] = total.argmax()
                        sure[k] = 1 / np.exp(total - total.max()).sum()
                        size = sum(map(len, words)) + len(words)
                        fit[k] = model.typical[best[k]] * size / total.max()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names[best], pa.string()), pa.array(sure), pa.array(fit)],
                names=["row", "lang_pred", "score", "fit"],
            )

    return run


def identified_documents(docs: DataFrame, model: LanguageModel, folder: str | None = None) -> DataFrame:
    """All rows of ``docs`` as a struct ``row``, with ``lang_pred``, ``score`` and ``fit``.

    Only ``text`` is read for a prediction. ``score`` is the probability of the
    predicted language among the learned ones. Texts that are null or hold no
    letter get ``und`` with score 0, as does every text if no language was
    learned. Equal probabilities give the first language by name. ``fit`` tells how
    well that language explains the text at all: about 1 for texts like those it was
    learned from, less the less likely each letter is, and 0 for ``und``.
    """
    rows = docs.select(F.struct("*").alias("row"))
    numbers = [StructField("score", DoubleType()), StructField("fit", DoubleType())]
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), *numbers])
    return rows.mapInArrow(_predicted(model, folder), schema)
