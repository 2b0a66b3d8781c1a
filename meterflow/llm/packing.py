"""Pack tokenized examples into training sequences of a fixed length.

An example takes tokens, one segment and loss-bearing tokens of a sequence,
and each of the three has a limit. Sequences are filled by vector bin packing:
of a window of waiting examples, the one whose demand points most in the
direction of what is left goes in next (largest dot product). Once nothing
fits whole, the rest of the sequence is filled with a piece cut from an
example. Every task packs the rows it reads, so no rows are shuffled.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
MAX_REMEMBERED = 250_000
WINDOW = 512
PART_SIZE = 4_000_000
# ASCII signs but the apostrophe, between a letter or digit and white space.
_SIGNS_AT_END = r"([\p{L}\p{N}])([!-&(-/:-@\[-`{-~]+)(\s)"


class WordTokens(dict):
    """Token ids of words as little-endian bytes, remembered for a bounded number of words.

    For tokenizers that drop white space and cut texts there: the ids of a text
    are then those of its words, one after another. Once ``MAX_REMEMBERED`` words are
    known, only those that occur again stay.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        """Tokenize new words: those of letters all at once, as each closes with its last token."""
        # Lower-case ASCII letters pass normalization and splitting unchanged.
        plain = {word for word in words if word.isalpha() and word.islower()}
        self.update((word, array("I", [t.id for t in self.model.tokenize(word.decode())]).tobytes()) for word in plain)
        letters = [word for word in words - plain if word.decode().isalpha()]
        ids = self.encoded([b" ".join(letters).decode()])[0]
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        if len(ends) == len(letters):
            raw = ids.tobytes()
            self.update((word, raw[start:end]) for word, start, end in zip(letters, [0, *ends], ends))
        other = [word for word in words if word not in self]
        self.update(zip(other, (x.tobytes() for x in self.encoded([word.decode() for word in other]))))

    def of(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Token ids of every text; only distinct words are looked up one by one."""
        # A copy, since ascii_lower misreads arrays that are slices of others.
        texts = pa.array(texts, pa.large_string()).take(np.arange(len(texts)))
        raw = texts.cast(pa.large_binary())
        # Letter case matters only for special tokens and where an accent may join the letter before it.
        cased = reduce(pc.or_, [pc.match_substring(raw, mark) for mark in (b"<|", b"\xcc", b"\xcd")])
        # Signs that end a word are tokens of their own, so splitting them off leaves fewer distinct words.
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), _SIGNS_AT_END, r"\1 \2\3")
        split = pc.ascii_split_whitespace(pc.if_else(cased, texts, apart))
        words = split.flatten().dictionary_encode()
        known = _as_bytes(words.dictionary)
        if len(self) > MAX_REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[b""] = b""  # white space at the ends of a text
        new = {word for word in known if word not in self}
        again = new & self.older.keys()
        self.update((word, self.older[word]) for word in again)
        new -= again
        if new:
            self.learn(new)
        parts = [self[word] for word in known]
        ids = np.frombuffer(b"".join(parts), "<u4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts = np.cumsum(sizes) - sizes
        which = words.indices.to_numpy()
        ends = np.cumsum(sizes[which])
        # Each token's place among the distinct words: where its word starts there, and its place in the word.
        shift = starts[which] - (ends - sizes[which])
        found = ids[np.repeat(shift, sizes[which]) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.r_[0, ends][split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [found[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]


def _as_bytes(strings: pa.Array) -> list[bytes]:
    """Values of a large_string array without nulls, read from its buffers."""
    if not len(strings):
        return []
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset).tolist()
    data = data.to_pybytes() if data else b""
    return [data[start:end] for start, end in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def _word_tokens(path: str) -> WordTokens:
    """One per worker process, so that later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    return WordTokens(path)


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Example:
    """A tokenized example of which the part from ``start`` on still waits."""

    row: int
    ids: bytes
    prompt: int
    start: int = 0

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def demand(self, length: int | None = None) -> tuple[int, int, int]:
        end = self.size if length is None else self.start + length
        return end - self.start, 1, max(0, end - max(self.start, self.prompt))


def fill_sequences(examples: Iterator[Example], limits: Limits) -> Iterator[list[tuple[Example, int, int]]]:
    """Sequences as lists of (example, start, length), from a bounded window of examples.

    All sequences are full as long as examples last and no other limit binds.
    A sequence that cannot be filled ends at a power of two, unless its limits
    force it to stop before.
    """
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    waiting: list[Example] = []
    demands = np.zeros((WINDOW, 3))
    more = True
    while True:
        while more and len(waiting) < WINDOW:
            example = next(examples, None)
            if example is None:
                more = False
            else:
                demands[len(waiting)] = example.demand()
                waiting.append(example)
        if not waiting:
            return
        goal = room.copy()
        total = demands[: len(waiting), 0].sum()
        if total < goal[0]:
            goal[0] = 1 << (int(total).bit_length() - 1)
        left, sequence = goal.copy(), []

        def take(at: int, length: int) -> None:
            example = waiting[at]
            left[:] -= example.demand(length)
            sequence.append((example, example.start, length))
            example.start += length
            if example.start < example.size:
                demands[at] = example.demand()
                return
            last = len(waiting) - 1
            waiting[at], demands[at] = waiting[last], demands[last]
            waiting.pop()

        while waiting and left[0] > 0 and left[1] > 0:
            wants = demands[: len(waiting)]
            score = np.where((wants <= left).all(axis=1), (wants / room) @ (left / room), -1)
            at = int(score.argmax())
            if score[at] >= 0:
                take(at, waiting[at].size - waiting[at].start)
                continue
            # Nothing fits whole: cut the longest piece that the limits allow, a prompt if no loss tokens are left.
            lengths = np.minimum(np.minimum(left[0], wants[:, 0]), wants[:, 0] - wants[:, 2] + left[2])
            at = int((lengths * (room[0] + 1) + np.minimum(wants[:, 0], room[0])).argmax())
            if lengths[at] < 1:
                break
            take(at, int(lengths[at]))
        yield sequence


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a part holds about ``PART_SIZE`` bytes of text, or one row."""
    sizes = [pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy() for name in ("prompt", "text")]
    ends = np.cumsum(np.add(*sizes, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + PART_SIZE, "right")))
        yield batch.slice(start, end - start)
        start = end


def _packed(path: str | None, end: int, limits: Limits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        closing = np.array([end], "<u4").tobytes()

        def examples() -> Iterator[Example]:
            for batch in batches:
                for part in _parts(batch):
                    prompts, texts = (tokens.of(part.column(name).fill_null("")) for name in ("prompt", "text"))
                    for doc_id, before, after in zip(part.column("doc_id").to_pylist(), prompts, texts):
                        yield Example(doc_id, before + after + closing, len(before) // 4)

        first = TaskContext.get().partitionId() << 32
        rows = []

        def batch() -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names
            )

        for number, sequence in enumerate(fill_sequences(examples(), limits)):
            offset = 0
            for example, start, length in sequence:
                ids = example.ids[4 * start : 4 * (start + length)]
                rows.append((example.row, start, length, ids, example.size, first + number, offset))
                offset += length
            if len(rows) >= 4000:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    return run


def packed_sequences(
    docs: DataFrame, limits: Limits = Limits(), tokenizer: str | None = None, end: int = 2, prompt: str | None = None
) -> DataFrame:
    """Tokenize all rows of ``docs`` and pack them into sequences within ``limits``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the
    example, ``ids`` (token ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. An example
    is its prompt, its text and the token ``end``; tokens of the prompt (column
    ``prompt``, if given) bear no loss. Null texts count as empty. Rows that
    repeat a doc_id are packed each by itself. ``tokenizer`` is the path of a
    word-based tokenizer that drops white space; by default it is
    word_bpe_49k.json in the folder TOKENIZER_DIR of each process.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"),
        "text",
    )
    return rows.mapInArrow(
        _packed(tokenizer, end, limits),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
