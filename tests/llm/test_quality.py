"""Document measures against plain counting, and verdicts of good and bad hosts."""

import re
from collections import Counter

from meterflow.llm.quality import judged_documents

PROSE = " ".join(f"word{k}" for k in range(60))
TEXTS = [
    PROSE, "", None, "a b", "x y z " * 30, "one # two $$ <b>\n\nline\nline\n line\n\r\n" + PROSE, "é\u00a0ñ\u2003" * 25,
    PROSE + " tail " + PROSE, "w" * 100_000, " ".join(["same"] * 21), PROSE + "\n" + " ".join(PROSE.split()[:9]),
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(TEXTS)], "doc_id int, text string, source string, kept int")
    for row in judged_documents(docs).collect():
        want = counted(TEXTS[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.base_failed and row.kept)


def test_mild_faults_count_only_on_bad_hosts(spark):
    noisy = PROSE + " #" * 20
    rows = [(k, noisy if k % 10 else PROSE, "bad") for k in range(50)]
    rows += [(100 + k, PROSE if k % 10 else noisy, "good") for k in range(50)]
    rows += [(1000 + k, PROSE, f"other{k % 5}") for k in range(250)]
    rows += [(200, noisy, "new"), (201, PROSE, None)]
    kept = {r.doc_id: r.kept for r in judged_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [k for k in range(50) if kept[k]] == [0, 10, 20, 30, 40]
    assert all(kept[100 + k] for k in range(50)) and kept[200] and kept[201]


def test_empty_table(spark):
    assert judged_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_scripts_without_spaces_have_no_usual_word_length(spark):
    """Made-up pages whose words are whole clauses."""
    clause = lambda k, n: "".join(chr(0x4E00 + (k * 131 + n * 17 + i * 7) % 5000) for i in range(18))
    rows = [(k, " ".join(clause(k, n) for n in range(30)), "cn") for k in range(60)]
    judged = judged_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.kept and not r.mild_fault for r in judged)
