import random
import re
from collections import Counter

import pytest

from coppice.llm.host_quality import (
    fit_prior,
    extract_host,
    evaluate_documents,
    text_signals,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents_df, random_text

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_text_signals_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "a ",
        "b ",
        "b ",
        "a\n",
        "#<",
        "\n",
        " \n",
        "\r\n",
        "é\t",
        "𝔘\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(100)]
    texts += [random_text(rng, n_words, vocabulary=2) for n_words in range(60)]
    ngram = random_text(rng, 8)
    long_text = random_text(rng, 100_000)
    texts += [
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        f"{long_text} {long_text[:500]}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result = (
        make_documents_df(spark, rows)
        .select("doc_id", text_signals("text").alias("signals"))
        .collect()
    )
    assert to_multiset(
        (row.doc_id, *(row.signals[name] for name in signal_names)) for row in result
    ) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_drops_low_quality_host_but_smooths_small_host_toward_prior(spark):
    rng = random.Random(1)
    host_counts = {f"site{n}.example": (36 - n % 3, 4) for n in range(30)}
    host_counts |= {
        "https://www.Spam.example/page": (10, 90),
        "tiny.example": (1, 2),
        None: (1, 30),
    }
    rows = [
        (random_text(rng, 40) if n < n_passed else "too short", source)
        for source, (n_passed, n_failed) in host_counts.items()
        for n in range(n_passed + n_failed)
    ]
    result = evaluate_documents(
        spark.createDataFrame([(None, *row) for row in rows], SOURCE_DOCUMENT_SCHEMA)
    ).collect()
    assert len(result) == len(rows)
    kept_counts = Counter(row.source for row in result if row.kept)
    assert kept_counts == {
        source: n_passed
        for source, (n_passed, _) in host_counts.items()
        if "Spam" not in (source or "")
    }
    failure_rates = {row.host: row.host_failure_rate for row in result}
    assert (
        failure_rates["site0.example"]
        < failure_rates["tiny.example"]
        < 0.5
        < failure_rates["spam.example"]
        < 0.9
    )
    assert failure_rates[None] is None


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(2)
    samples = [(rng.randrange(2, 80), rng.betavariate(4, 16)) for _ in range(4000)]
    counts = [
        (size, sum(rng.random() < rate for _ in range(size))) for size, rate in samples
    ]
    prior = fit_prior(
        spark.createDataFrame(counts, "n_documents long, n_failed long"), 1, 1000
    )
    assert prior == (pytest.approx(0.2, abs=0.01), pytest.approx(20, rel=0.2))


def test_extract_host_parses_urls_and_bare_hostnames(spark):
    expected = {
        "HTTPS://me@www.A.example:80/x?y": "a.example",
        " b.example/c ": "b.example",
        "": None,
        None: None,
    }
    sources_df = spark.createDataFrame(
        [(source,) for source in expected], "source string"
    )
    assert (
        dict(sources_df.select("source", extract_host("source")).collect()) == expected
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert (
        evaluate_documents(spark.createDataFrame([], SOURCE_DOCUMENT_SCHEMA)).collect()
        == []
    )
    docs_df = make_documents_df(
        spark,
        [(1, random_text(random.Random(3), 30))] * 2,
        clashing=["source", "row", "signals", "kept", "a.b"],
    )
    result_df = evaluate_documents(docs_df)
    actual = [
        (row.row, row.signals, row["a.b"], row.kept) for row in result_df.collect()
    ]
    assert actual == [("row", "signals", "a.b", True)] * 2
    assert len(set(result_df.columns)) == len(result_df.columns)
