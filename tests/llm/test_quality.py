import math
import re
from collections import Counter
from statistics import median

import pytest
import regex

from roadsignal.llm.quality import (
    CHARACTER_CLASSES,
    QualityRules,
    evaluate_quality,
    language_references,
    quality_report,
)
from tests.llm.corpus import WORD, to_multiset, edge_case_rows, generate_text, table

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_DOCS = [(100 + i, generate_text(60 + 9 * i, seed=100 + i)) for i in range(40)]
# Synthetic low-quality documents that pass the length and repetition checks.
LOW_QUALITY_DOCS = [
    (200, " ".join(word + "$$$" for word in generate_text(120, seed=200).split())),
    (201, generate_text(120, seed=201).upper()),
    (
        202,
        " ".join(
            word for word in generate_text(400, seed=202).split() if len(word) > 4
        ),
    ),
]


def base_metrics_by_brute_force(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def count_char_classes(text):
    patterns = [
        regex.compile(f"[{char_class}]")
        for char_class in [" ", *CHARACTER_CLASSES.values(), r"\s\S"]
    ]
    class_counts = Counter(
        next(i for i, pattern in enumerate(patterns) if pattern.match(c)) for c in text
    )
    return [class_counts[i] for i in range(len(patterns))]


def jensen_shannon(counts, other_counts):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = ([n / sum(values) for n in values] for values in (counts, other_counts))
    return math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )


def test_base_metrics_match_brute_force(spark, either_size):
    distinct_words = [f"w{i}" for i in range(50)]
    rows = (
        edge_case_rows()
        + LOW_QUALITY_DOCS
        + [
            (20, "a <b>\n \na <b>\n \na <b>\r\n"),
            (21, "a a a a"),
            (22, "ab c d a bc d"),
        ]
    )
    rows += [(30 + n, " ".join(distinct_words[:n])) for n in (49, 50)]
    rows += [(30 + n, " ".join(["same"] * n + distinct_words[n:])) for n in (25, 26)]
    result = (
        evaluate_quality(table(spark, rows))
        .select("doc_id", *BASE_COLUMNS, "kept")
        .collect()
    )
    assert to_multiset(row[:-1] for row in result) == to_multiset(
        (i, *base_metrics_by_brute_force(text or "")) for i, text in rows
    )
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in result
    )


def test_distances_match_brute_force_and_reject_only_low_quality_docs(spark):
    texts = [text for _, text in CLEAN_DOCS + LOW_QUALITY_DOCS]
    char_class_freqs = [
        [round(1000 * n / len(text)) for n in count_char_classes(text)]
        for text in texts
    ]
    corpus_counts = Counter(word for text in texts for word in WORD.findall(text))
    common_words = sorted(
        (word for word in corpus_counts if "," not in word),
        key=lambda word: (-corpus_counts[word], word),
    )[:24]

    def to_count_vector(counts):
        return [
            counts.total() - sum(counts[word] for word in common_words),
            *(counts[word] for word in common_words),
        ]

    for row in evaluate_quality(table(spark, CLEAN_DOCS + LOW_QUALITY_DOCS)).collect():
        doc_vector = to_count_vector(Counter(WORD.findall(row.text)))
        assert row.char_distance == pytest.approx(
            jensen_shannon(
                count_char_classes(row.text), [*map(median, zip(*char_class_freqs))]
            )
        )
        assert row.word_distance == pytest.approx(
            jensen_shannon(doc_vector, to_count_vector(corpus_counts))
        )
        assert not row.base_failed and row.kept == (row.doc_id < 200)


def test_quality_report_matches_evaluate_quality(spark):
    docs = table(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + edge_case_rows())
    assert to_multiset(quality_report(docs).collect()) == to_multiset(
        evaluate_quality(docs).drop("text").collect()
    )


def test_common_words_can_include_long_words(spark):
    docs = table(
        spark,
        [(i, text.replace(" of ", " notwithstanding ")) for i, text in CLEAN_DOCS],
    )
    assert "notwithstanding" in language_references(docs).first().common_words[:8]


def test_distances_are_null_for_short_texts_and_unknown_languages(spark):
    references = language_references(table(spark, CLEAN_DOCS))
    docs = table(
        spark, [(1, "$$$ ### %%%"), (None, LOW_QUALITY_DOCS[0][1]), LOW_QUALITY_DOCS[0]]
    )
    result = {
        row.doc_id: row
        for row in evaluate_quality(
            docs, QualityRules(min_words=1), references
        ).collect()
    }
    assert [
        (result[i].char_distance, result[i].word_distance, result[i].kept)
        for i in (1, None)
    ] == [(None, None, True)] * 2
    assert not result[200].kept


def test_classifies_labelled_documents_accurately(spark, medium_data):
    docs, labels = (
        spark.read.parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    evaluated_docs = (
        evaluate_quality(docs).join(labels, "doc_id").where("not base_failed")
    )
    counts = to_multiset(evaluated_docs.select("quality", "kept").collect())
    assert counts[1, True] > 0.99 * (counts[1, True] + counts[1, False])
    assert counts[0, False] > 0.9 * (counts[0, True] + counts[0, False])


def test_filter_runs_in_jvm_and_evaluates_quality_once(spark, small_data, capsys):
    evaluate_quality(spark.read.parquet(f"{small_data}/documents.parquet")).where(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("find_in_set") == 1 and not re.search(
        "Python|Arrow|hashpartitioning", plan
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(table(spark, [])).collect()
        == quality_report(table(spark, [])).collect()
        == []
    )
