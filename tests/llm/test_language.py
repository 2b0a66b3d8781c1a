"""Language identification: the forward pass against all segmentations, and held-out accuracy."""

import math
import random
from fractions import Fraction

import numpy as np

from meterflow.llm.language import identified_documents, learn_languages, word_chances

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["the", "ing", "and", "wh"], "bb": ["der", "ung", "sch", "ei"], "cc": ["que", "ción", "los", "ñ"]}


def made_up_texts(seed, count=60):
    rng = random.Random(seed)
    return [
        (k, " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.choice([4, 40]))), lang, "x")
        for k, lang in enumerate(rng.choices(list(SYLLABLES), k=count))
    ]


def test_forward_pass_sums_all_segmentations():
    places = {"a": 0, "b": 1, "ab": 2, "ba": 3, "aba": 4}
    chances = np.random.default_rng(1).random((6, 2))

    def total(word, k):
        if not word:
            return 1.0
        ways = (places.get(word[:n], 5 if n == 1 else None) for n in range(1, min(3, len(word)) + 1))
        return sum(chances[p, k] * total(word[n:], k) for n, p in enumerate(ways, 1) if p is not None)

    words = ["ababab", "a", "aabbxa", "ba"]
    want = [[math.log(total(word, k)) for k in range(2)] for word in words]
    assert np.allclose(word_chances(words, places, 3, chances), want)


def test_forward_pass_over_a_long_word():
    """A word of 200 characters against exact fractions, where doubles alone would underflow."""
    places = {"a": 0, "b": 1, "ab": 2, "ba": 3, "aba": 4}
    exact = [Fraction(k + 1, 10**6) for k in range(6)]
    word = "".join(random.Random(3).choices("abx", k=200))
    ways = [Fraction(1)]
    for end in range(1, 201):
        cuts = [(n, places.get(word[end - n : end], 5 if n == 1 else None)) for n in range(1, min(3, end) + 1)]
        ways.append(sum(ways[end - n] * exact[p] for n, p in cuts if p is not None))
    want = math.log(ways[-1].numerator) - math.log(ways[-1].denominator)
    found = word_chances(["ab", word, "b" * 70], places, 3, np.array([[float(x)] for x in exact]))
    assert math.isclose(found[1, 0], want, rel_tol=1e-12) and math.isclose(found[2, 0], 70 * math.log(2e-6))


def test_a_language_without_labels_fits_badly(spark):
    docs = spark.createDataFrame(made_up_texts(1, 300), SCHEMA)
    found = identified_documents(docs, learn_languages(docs.where("lang != 'cc'"))).collect()
    assert all((r.fit >= 0.6) == (r.row.lang != "cc") for r in found)


def test_held_out_accuracy_and_odd_texts(spark):
    model = learn_languages(spark.createDataFrame([*made_up_texts(1), (99, "x", None, ""), (98, None, "aa", "")], SCHEMA))
    assert model.languages == ["aa", "bb", "cc"]
    fresh = made_up_texts(2)
    odd = [(200, None, "aa", ""), (201, "", "aa", ""), (202, "12 34 !? … “”", None, ""), (203, "ñ" * 5000, None, "")]
    rows = identified_documents(spark.createDataFrame([*fresh, *odd], SCHEMA), model).collect()
    found = {r.row.doc_id: (r.lang_pred, r.score) for r in rows}
    assert sum(found[k][0] == lang for k, _, lang, _ in fresh) >= 0.95 * len(fresh)
    assert [found[k] for k in (200, 201, 202)] == [("und", 0.0)] * 3
    assert found[203][0] == "cc"
    assert all(0 <= score <= 1 for _, score in found.values())


def test_nothing_learned(spark):
    model = learn_languages(spark.createDataFrame([], SCHEMA))
    rows = identified_documents(spark.createDataFrame(made_up_texts(1, 3), SCHEMA), model).collect()
    assert {r.lang_pred for r in rows} == {"und"}
