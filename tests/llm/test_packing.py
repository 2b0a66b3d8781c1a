"""Packed pieces must give back every token of every text once, within the limits."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meterflow.llm.packing import Example, Limits, WordTokens, fill_sequences, packed_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts: odd characters, marks at word ends, special strings, accents apart from their letter.
TEXTS = [
    "Hello, world!! It's 42... don't", "", None, "\n \t", "ÉTÉ e\u0301te\u0301 J\u030C ΣΑΣ ß", "a<|endoftext|>b <|ENDOFTEXT|>",
    "x" * 500, "¿qué? «oui» 3.14 e-mail@example.com", "word. word.. word, Word", "l'été\u00a0d'or\u2003fin", "\u0301 .,",
]


def test_words_give_the_same_ids_as_whole_texts():
    words, whole = WordTokens(PATH), Tokenizer.from_file(PATH)
    for text, found in zip(TEXTS, words.of([text or "" for text in TEXTS])):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found, "<u4").tolist() == ids, text


def test_slices_of_a_batch():
    words, texts = WordTokens(PATH), [t or "" for t in TEXTS] * 3
    assert words.of(pa.array(texts).slice(7, 20)) == words.of(texts[7:27]) == words.of(texts)[7:27]
    assert words.of([]) == []


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choices(["one", "deux", "drei.", "xyzzy"], k=rng.choice([3, 700, 9000]))) for _ in range(60)]
    rows = [(None if k == 3 else k // 2, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = packed_sequences(docs).collect()
    whole = Tokenizer.from_file(PATH)
    want, got, sequences = defaultdict(int), defaultdict(int), defaultdict(list)
    for doc_id, text, _ in rows:
        for place, token in enumerate([*whole.encode(text or "", add_special_tokens=False).ids, 2]):
            want[doc_id, place, token] += 1
    for p in pieces:
        for place, token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start):
            got[p.doc_id, place, token] += 1
        sequences[p.sequence_id].append((p.offset, p.length))
    assert got == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end == 4096 or end & (end - 1) == 0


def test_all_three_limits_hold():
    rng = random.Random(2)
    sizes = [(rng.randint(1, 60), rng.random()) for _ in range(900)]
    examples = [Example(k, bytes(4 * n), int(n * share)) for k, (n, share) in enumerate(sizes)]
    placed = defaultdict(int)
    limits = Limits(tokens=256, segments=8, loss_tokens=100)
    for sequence in fill_sequences(iter(examples), limits):
        assert len(sequence) <= 8 and sum(n for _, _, n in sequence) <= 256
        assert sum(max(0, start + n - max(start, e.prompt)) for e, start, n in sequence) <= 100
        for e, start, n in sequence:
            assert placed[e.row] == start
            placed[e.row] += n
    assert placed == {k: n for k, (n, _) in enumerate(sizes)}


def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
