"""Per-document operators on small rows made up for these tests, odd ones included."""

import itertools
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination, language_id, licenses, personal_data, sampling, toxicity
from marquee.llm.crf import Chain

DOCS = "doc_id long, text string"


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_language_of_held_out_and_odd_texts(spark):
    # Made-up sentences in two languages.
    en = ["the cat sat on the mat and the dog", "where is the house of the king", "this thing is that thing with them"]
    de = ["der hund und die katze sind nicht hier", "ich gehe nicht nach hause zu dir", "das ist ein schönes haus und ein garten"]
    rows = [(i, t, lang) for lang, texts in (("en", en), ("de", de)) for i, t in enumerate(texts)]
    models = language_id.fit_byte_models(spark.createDataFrame(rows + [(9, None, "en"), (10, "x", None)], DOCS + ", lang string"))
    docs = [(1, "the dog is with the king"), (2, "die katze ist nicht ein hund"), (3, None), (4, ""), (5, "12 !"), (6, "the king " * 200_000)]
    found = by_id(spark.createDataFrame(docs, DOCS).select("doc_id", language_id.predicted_language(spark, models, F.col("text")).alias("p")))
    assert [found[i].p.lang for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.p.score <= 1 for r in found.values())
    assert language_id.fit_byte_models(spark.createDataFrame([], DOCS + ", lang string")) is None


def test_samples_hold_the_smallest_hashes(spark):
    # One label has nearly all rows.
    rows = spark.range(30_000).selectExpr("id AS doc_id", "CASE WHEN id % 100 = 0 THEN 'a' WHEN id = 7 THEN NULL ELSE 'b' END AS lang", "'x' AS _n")
    expected = set()
    for lang in "ab":
        expected |= {r.doc_id for r in rows.where(F.col("lang") == lang).orderBy(F.xxhash64("doc_id")).limit(400).collect()}
    found = sampling.sample_by_label(rows.repartition(40), "lang", 400)
    assert found.columns == rows.columns and {r.doc_id for r in found.collect()} == expected and found.count() == 700


def test_chain_marginals_equal_enumeration():
    chain, rng = Chain(), np.random.default_rng(1)
    weights, first = rng.normal(0, 2, 600), np.zeros(600, bool)
    first[[0, 6, 300]] = True
    found, total, mass = chain.marginals(weights, first)[:6], np.zeros(6), 0.0
    for states in itertools.product((0, 1), repeat=6):
        score = chain.start[states[0]] + sum(chain.moves[a, b] for a, b in zip(states, states[1:])) + weights[:6] @ states
        total, mass = total + np.exp(score) * np.array(states), mass + np.exp(score)
    assert np.allclose(found, total / mass)


def test_toxicity_finds_labelled_words_in_new_texts():
    # Harmless made-up words stand for toxic ones.
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeflmno"), 5)) for _ in range(300)]
    clean = [" ".join(rng.choice(words, 30)) for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [f"{t[:60]} zzgrob zzfies {t[60:]}" if bad else t for t, bad in zip(clean, toxic)]
    model = toxicity.ToxicityModel(texts[:300], toxic[:300])
    score, spans = model(texts[300:] + [None, "", "ZZGROB zzfies"])
    assert ((score[:100] >= 0.5) == toxic[300:]).mean() > 0.97
    assert score[100] == score[101] < 0.5 and spans[102] == [(0, 13)]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns():
    rng, automaton = np.random.default_rng(2), personal_data._automaton()
    pieces = ["a@b.co", "@", ".", "1", "25", "300", " ", "-", "+", "x", "é", "4111 1111 1111 1111", "1.2.3.4", "+49 (30) 123-456"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(0, 12)))
        found = personal_data.find_spans(text, automaton)
        for kind, pattern in PATTERNS.items():
            wanted = [m.span() for m in re.finditer(pattern, text) if valid(kind, m[0])]
            assert found[kind] == wanted, (kind, text)


def test_personal_data_behind_schemes_and_cues(spark):
    # The made-up account number has valid check digits.
    text = "See https://example.org/a?b=1. IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], DOCS)
    found = by_id(rows.select("doc_id", personal_data.personal_data_spans(F.col("text")).alias("s")))
    assert [(s.kind, text[s.start : s.end]) for s in found[1].s if s.kind in ("url", "account")] == [
        ("url", "https://example.org/a?b=1"), ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "12345678"),
    ]
    assert found[2].s == found[3].s == []


@pytest.mark.parametrize(
    "text, expected",
    [
        # Made-up account numbers with valid check digits, and one with wrong ones.
        ("IBAN GB82 WEST 1234 5698 7654 32 by Friday", ["GB82 WEST 1234 5698 7654 32"]),
        ("please pay to DE89370400440532013000 or de89 3704 0044 0532 0130 00 today", ["DE89370400440532013000", "de89 3704 0044 0532 0130 00"]),
        ("GB83 WEST 1234 5698 7654 32 and XDE89370400440532013000 and DE8937040044053201300012", []),
        ("DE5 and GB2 meet SE1 7AB", []),
    ],
)
def test_bank_accounts_between_words(text, expected):
    found = personal_data.find_spans(text, personal_data._automaton())["account"]
    assert [text[a:b] for a, b in found] == expected


@pytest.mark.parametrize("mark", ["# ", "// ", " * ", "; "])
@pytest.mark.parametrize(
    "title, needed, expected",
    [
        ("MIT License", ["mit-grant", "mit-notice", "mit-warranty"], "MIT"),
        ("ISC License", ["isc-grant"], "ISC"),
        ("BSD 3-Clause License", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    ],
)
def test_licences_in_comment_headers(spark, title, needed, expected, mark):
    # The copyright holder is made up for the test.
    text = wrapped(title, "Copyright (c) 2020 Jo Example", *(licenses.SENTENCES[i] for i in needed))
    header = "".join(f"{mark}{line}".rstrip() + "\n" for line in text.splitlines()) + "int main() {}\n"
    rows = spark.createDataFrame([(1, header), (2, "/*\n" + header + " */\n")], DOCS)
    found = rows.select(licenses.licences(licenses.licence_sentences(F.col("text"))).alias("l")).collect()
    assert [r.l for r in found] == [[expected]] * 2


@pytest.mark.parametrize("name", sorted(licenses.FULL_TEXTS))
def test_full_licence_texts(spark, name):
    text = wrapped("GNU or Apache terms", *(licenses.SENTENCES[i] for i in licenses.FULL_TEXTS[name]), "0. Definitions.")
    row = spark.createDataFrame([(1, text)], DOCS).select(licenses.licences(licenses.licence_sentences(F.col("text"))).alias("l")).first()
    assert row.l == [name]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Intro line\nReleased under the MIT License.\nMore.", ["MIT"]),
        (" ".join(licenses.SENTENCES[i] for i in ("mit-grant", "mit-notice", "mit-warranty")), ["MIT"]),
        ("# " + licenses.SENTENCES["mit-grant"].replace(", ", ",\n# "), []),
        (" Text. ".join(licenses.SENTENCES[i] for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")), ["BSD-3-Clause"]),
        (" ".join(licenses.SENTENCES[i] for i in ("mit-warranty", "mit-notice", "mit-grant")), []),
        ("# " + licenses.SENTENCES["mpl-subject"].replace("Public ", "Public\n# ") + " If a copy", ["MPL-2.0"]),
        ("Some tool, v. 2.0. It runs.\nVersion: 2.0\n", []),
        ("This program is free software; either version 2 of the License, or (at your option) any later version.", []),
        (" ".join(licenses.SENTENCES[i] for i in ("gpl2-redistribute", "gpl2-terms", "gpl2-version")), ["GPL-2.0"]),
        (None, []),
        ("", []),
    ],
)
def test_licences_need_their_sentences_in_order(spark, text, expected):
    rows = spark.createDataFrame([(1, text)], DOCS)
    assert rows.select(licenses.licences(licenses.licence_sentences(F.col("text"))).alias("l")).first().l == expected


def test_known_licence_sentences_are_whole():
    assert all(len(re.split(licenses._SENTENCE_END, s)) == 1 for s in licenses.SENTENCES.values())


def wrapped(*paragraphs):
    return "\n\n".join(textwrap.fill(p, 78) for p in paragraphs) + "\n"


@pytest.mark.parametrize(
    "title, needed, expected",
    [
        ("MIT License", ["mit-grant", "mit-notice", "mit-warranty"], "MIT"),
        ("ISC License", ["isc-grant"], "ISC"),
        ("BSD 2-Clause License", ["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
        ("BSD 3-Clause License", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    ],
)
def test_wrapped_licence_files(spark, title, needed, expected):
    # The copyright holder is made up for the test.
    text = wrapped(title, "Copyright (c) 2020 Jo Example", *(licenses.SENTENCES[i] for i in needed))
    rows = spark.createDataFrame([(1, text), (2, text.replace("\n", "\r\n"))], DOCS)
    found = rows.select(licenses.licences(licenses.licence_sentences(F.col("text"))).alias("l")).collect()
    assert [r.l for r in found] == [[expected]] * 2


def test_benchmark_questions_with_other_names_and_numbers(spark):
    asked = [(1, "Tom has 12 apples and gives 5 apples to Anna before lunch in Paris"), (2, None), (3, ""), (4, "too short")]
    docs = [
        (1, "So then: Bill has 17 apples and gives 3 apples to Carla before lunch in Rome. The end"),
        (2, "Tom has 12 apples and gives 5 apples to Anna before lunch in Paris"),
        (3, "Bill has 17 pears and takes 17 oranges from someone after dinner, too short"),
        (4, None),
        (5, ""),
    ]
    benchmark = spark.createDataFrame(asked, "item_id long, text string")
    for at_once in (50_000, 1):
        found = decontamination.benchmark_matches(benchmark, F.col("text"), items_at_once=at_once)
        got = by_id(spark.createDataFrame(docs, DOCS).select("doc_id", found.alias("m")))
        assert [[(m.item_id, m.changed) for m in got[i].m] for i in range(1, 6)] == [[(1, True)], [(1, False)], [], [], []]


def test_benchmark_question_among_similar_phrases(spark):
    question = "Tom has 12 apples and gives 5 apples to Anna before lunch in Paris"
    phrases = ["Someone gives 3 apples to Bill before lunch in Rome."] * 6
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = [(1, " ".join([*phrases, question + ".", *phrases])), (2, " ".join(phrases))]
    found = decontamination.benchmark_matches(benchmark, F.col("text"))
    got = by_id(spark.createDataFrame(docs, DOCS).select("doc_id", found.alias("m")))
    assert [tuple(m) for m in got[1].m] == [(1, 1.0, False)] and not got[2].m


def test_very_short_benchmark_questions_are_found_word_for_word(spark):
    asked = [(1, "Who wrote Hamlet?"), (2, "2 + 2 = 4 ?"), (3, "Is Paris in France?"), (4, "Why?")]
    benchmark = spark.createDataFrame(asked, "item_id long, text string")
    docs = [
        (1, "Quiz: who wrote  Hamlet? Nobody said why?"), (2, "He who wrote Hamlet also wrote others."), (3, "Who wrote Macbeth? Is Rome in Italy?"),
        (4, "Is Paris in France?"), (5, "so 2 + 2 = 4 ? yes"),
    ]
    found = decontamination.benchmark_matches(benchmark, F.col("text"))
    got = by_id(spark.createDataFrame(docs, DOCS).select("doc_id", found.alias("m")))
    assert [[tuple(m) for m in got[i].m] for i in range(1, 6)] == [[(1, 1.0, False)], [], [], [(3, 1.0, False)], [(2, 1.0, False)]]


def test_short_benchmark_questions_need_their_own_words(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?")], "item_id long, text string")
    docs = [(1, "Berlin is the capital of Germany."), (2, "They ask: What is the capital of France? Nobody knows.")]
    found = decontamination.benchmark_matches(benchmark, F.col("text"))
    got = by_id(spark.createDataFrame(docs, DOCS).select("doc_id", found.alias("m")))
    assert not got[1].m and [tuple(m) for m in got[2].m] == [(1, 1.0, False)]
