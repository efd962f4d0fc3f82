"""Quality rules against counts made with regular expressions, and odd texts."""

import os
import random
import re
from collections import Counter

import pytest

from tillroll.llm import fertility

WORDS = """the river was high after rain and we walked along its bank until old mill came into view some men near gate spoke
about bread wool salt fish stories winter boats small fire cooked told each other long price town""".split()


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model")]


def counted(text):
    """The same counts, slowly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_word_counts_equal_slow_counts(sf_small):
    import duckdb

    texts = [t for (t,) in duckdb.sql(f"SELECT text FROM '{sf_small}/documents.parquet' WHERE text IS NOT NULL").fetchall()]
    odd = ["", " ", "\n\n", "a", "a b c", "a b c a b c", "a a a a", "x\ty\vz\x1cw v", "l\nl\n l\n\nl", "##|<> é 漢字", "a b c d a b c"]
    for text in texts + odd:
        assert fertility.word_counts(text) == counted(text), text[:80]


def test_script_is_that_of_most_letters():
    assert fertility.script_of("Привет, Anna") == "CYRILLIC"
    assert fertility.script_of("ñandú") == "LATIN"
    assert fertility.script_of("αβ ab") == "GREEK"
    assert fertility.script_of("12 + 3 …") is None


def test_tokens_without_a_whole_character_are_partial(vocabularies):
    for path in vocabularies:
        vocabulary = fertility.read_vocabulary(path)
        assert fertility.fertility("plain words", vocabulary)[1] == 0
        # a letter of an ancient script that no vocabulary holds
        assert fertility.fertility("\U00012000" * 5, vocabulary)[1] > 0.5
        assert fertility.fertility("", vocabulary) is None


def test_verdicts(spark, vocabularies):
    draw = random.Random(1)
    prose = [" ".join(draw.choices(WORDS, k=90)) for _ in range(9)]
    # made-up noise: letters and signs in no usual order, so that nearly every character is a token
    noise = " ".join("".join(draw.choices("qzxjkvw~^{}@\\", k=8)) for _ in range(90))
    han = " ".join(chr(0x4E00 + 37 * k) for k in range(300))
    odd = {100: None, 101: "", 102: "too short", 103: "buy now " * 100, 104: han, 105: noise, 106: "unbroken" * 100_000}
    rows = [(k, t, "x", 1) for k, t in [*enumerate(prose), (0, prose[0]), *odd.items()]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, script string, n_words int")
    found = fertility.quality_rules(spark, documents, vocabularies[:1]).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    kept = {r["doc_id"] for r in found if r["kept"]}
    failed = {r["doc_id"] for r in found if r["base_failed"]}
    assert kept == {*range(9), 104}  # the only text in its script is its script's median
    assert failed == {100, 101, 102, 103, 106}


def test_empty_table(spark, vocabularies):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert fertility.quality_rules(spark, documents, vocabularies).count() == 0
