import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_dicts, collect_as_map
from wardlake.llm import language_model
from wardlake.llm.kernels import hmm
from wardlake.llm.kernels.hmm import Hmm
from wardlake.llm.language_model import train_language_model
from wardlake.llm.queries import language_model_scores
from wardlake.sources.files import HadoopFileSystems, base_name
from wardlake.sources.scratch import store

END_TOKEN = b""


def tokens(row):
    return [*(row["text"] or "").encode().lower().split(), END_TOKEN]


@pytest.mark.parametrize("piece", [1, 2, 100])
def test_forward_backward_matches_sum_over_all_paths(monkeypatch, piece):
    monkeypatch.setattr(hmm, "PIECE_SYMBOLS", piece)
    rng = np.random.default_rng(7)
    offsets = np.array([0, 5, 6, 13, 15])
    model = Hmm(rng.dirichlet(np.ones(3), 4), rng.dirichlet(np.ones(4), 3))
    symbols = rng.integers(0, 4, 15)
    expected, actual = (Hmm(np.zeros((4, 3)), np.zeros((3, 4))) for _ in range(2))
    likelihoods = []
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)))
        transition_idx = np.insert(paths[:, :-1], 0, 3, axis=1), paths
        emission_idx = paths, symbols[start:end]
        path_probs = (
            model.transitions[transition_idx] * model.emissions[emission_idx]
        ).prod(axis=1, keepdims=True)
        likelihoods.append(path_probs.sum())
        np.add.at(expected.transitions, transition_idx, path_probs / path_probs.sum())
        np.add.at(expected.emissions, emission_idx, path_probs / path_probs.sum())

    model.add_expected_counts(symbols, offsets, actual)
    assert model.log_likelihoods(symbols, offsets) == pytest.approx(np.log(likelihoods))
    assert actual.transitions == pytest.approx(expected.transitions)
    assert actual.emissions == pytest.approx(expected.emissions)


def test_scores_match_reference_implementation(spark, as_if_large):
    train_rows = [
        *make_document_rows([generate_text(seed, 80) for seed in range(30)]),
        *make_edge_case_rows(),
    ]
    rows = [*train_rows, *make_document_rows(["never seen KA", "x" * 500], 500)]
    model = train_language_model(
        create_documents_df(spark, train_rows), states=3, iterations=2, max_words=50
    )
    counts = Counter(token for row in train_rows for token in tokens(row))
    frequent_words = [word.encode() for word in model.vocabulary.words.to_pylist()]
    token_to_symbol = {END_TOKEN: 0} | {
        word: i for i, word in enumerate(frequent_words, start=2)
    }
    oov_mass = 0.1 + sum(
        n + 0.1 for word, n in counts.items() if word not in token_to_symbol
    )
    total_mass = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected(row):
        state_probs, score = model.hmm.transitions[-1], 0
        for token in tokens(row):
            token_prob = (
                1 if token in token_to_symbol else (counts[token] + 0.1) / oov_mass
            )
            joint = (
                state_probs
                * model.hmm.emissions[:, token_to_symbol.get(token, 1)]
                * token_prob
            )
            state_probs = joint / joint.sum() @ model.hmm.transitions[:-1]
            score += math.log10(joint.sum())
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(tokens(row)),
            "n_known": sum(token in counts for token in tokens(row)),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[t] + 0.1) / total_mass) for t in tokens(row)
            ),
            "score": score,
        }

    assert 0 < len(frequent_words) <= 50
    assert model.hmm.emissions.sum(axis=1) == pytest.approx(1)
    assert_same_rows(
        collect_dicts(model.score(create_documents_df(spark, rows))),
        [compute_expected(row) for row in rows],
    )


def test_states_distinguish_words_when_vocabulary_exceeds_16_bits(spark):
    def make_text(prefix, start):
        return " ".join(f"{prefix} {prefix}{i}" for i in range(start, start + 100))

    texts = [
        make_text(prefix, start) for prefix in "ab" for start in range(0, 35_000, 100)
    ]
    model = train_language_model(
        create_documents_df(spark, make_document_rows(texts * 4))
    )
    eval_df = create_documents_df(
        spark, make_document_rows(["a a7 a a34999 a", "a b7 a b34999 a"])
    )
    same_prefix, mixed_prefix = collect_dicts(model.score(eval_df).orderBy("doc_id"))
    assert same_prefix["base_score"] == pytest.approx(mixed_prefix["base_score"])
    assert same_prefix["score"] > mixed_prefix["score"] + 1


@pytest.mark.parametrize("per_shard", [500, 20])
def test_sharded_emissions_match_full_matrix_in_training_and_scoring(
    spark, monkeypatch, per_shard
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 10)
    monkeypatch.setattr(language_model, "_TOKENS_PER_SHARD", per_shard)
    rows = make_document_rows(
        [*(generate_text(seed, 80) for seed in range(30)), *["x" * 500] * 4, None]
    )
    docs = create_documents_df(spark, rows).repartition(5)
    initial, trained = (
        train_language_model(docs, states=3, iterations=n) for n in (0, 1)
    )
    counts = Counter(token for row in rows for token in tokens(row))
    sharded_words = [
        row["word"]
        for row in collect_dicts(trained.vocabulary.tabled.orderBy("shard", "place"))
    ]
    words = [*trained.vocabulary.words.to_pylist(), *sharded_words]
    token_to_symbol = {END_TOKEN: 0} | {
        word.encode(): i for i, word in enumerate(words, start=2)
    }
    assert sharded_words and token_to_symbol.keys() == {
        word for word, n in counts.items() if n >= 4
    }

    def build_full_hmm(model):
        shards = [
            np.reshape(row.emissions, (-1, 3)).T
            for row in sorted(model.table.collect())
        ]
        return Hmm(model.hmm.transitions, np.hstack([model.hmm.emissions, *shards]))

    symbols = np.array(
        [token_to_symbol.get(token, 1) for row in rows for token in tokens(row)]
    )
    offsets = np.cumsum([0, *(len(tokens(row)) for row in rows)])
    expected = Hmm(np.zeros((4, 3)), np.zeros((3, len(words) + 2)))
    build_full_hmm(initial).add_expected_counts(symbols, offsets, expected)
    oov_counts = {
        word: n + 0.1 for word, n in counts.items() if word not in token_to_symbol
    }
    priors = 0.1 * np.array([1, len(oov_counts) + 1, *[1] * len(words)])
    state_occupancy = expected.emissions.sum(axis=1, keepdims=True) + 1
    weights = expected.emissions + priors * state_occupancy / state_occupancy.sum()
    assert build_full_hmm(trained).emissions == pytest.approx(
        weights / weights.sum(axis=1)[:, None], rel=1e-4
    )

    oov_mass = sum(oov_counts.values()) + 0.1
    total_mass = counts.total() + 0.1 * (len(counts) + 1)
    hmm_scores = build_full_hmm(trained).log_likelihoods(symbols, offsets) / math.log(
        10
    )
    for row, score, actual in zip(
        rows, hmm_scores, sorted(trained.score(docs).collect()), strict=True
    ):
        oov_score = sum(
            math.log10(oov_counts[t] / oov_mass) for t in tokens(row) if t in oov_counts
        )
        unigram_score = sum(
            math.log10((counts[t] + 0.1) / total_mass) for t in tokens(row)
        )
        assert (actual.score, actual.base_score) == pytest.approx(
            (score + oov_score, unigram_score), rel=1e-9
        )
        assert (actual.n_known, actual.train_tokens) == (
            len(tokens(row)),
            counts.total(),
        )


def capture_shuffle_columns(column, iterations, spark, monkeypatch, capsys):
    """Return the input columns of each shuffle that includes `column` in training or scoring."""

    def with_explain(write):
        def explain_and_write(writer, *args, **options):
            writer._df.explain("formatted")
            write(writer, *args, **options)

        return explain_and_write

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_explain(getattr(DataFrameWriter, name))
        )
    docs = create_documents_df(
        spark, make_document_rows([generate_text(seed, 50) for seed in range(20)])
    )
    store(train_language_model(docs, iterations=iterations).score(docs), "scores")
    plans = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    assert f"{column}#" in plans and shuffle_inputs
    return [columns for columns in shuffle_inputs if f"{column}#" in columns]


def test_training_and_scoring_do_not_shuffle_encoded_text(spark, monkeypatch, capsys):
    assert capture_shuffle_columns("codes", 1, spark, monkeypatch, capsys) == []


def test_places_column_is_shuffled_once_each_for_training_and_scoring(
    spark, monkeypatch, capsys
):
    assert len(capture_shuffle_columns("places", 2, spark, monkeypatch, capsys)) == 2


def test_training_cleans_up_intermediate_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "wardlake.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    docs = store(
        create_documents_df(
            spark, make_document_rows([generate_text(seed, 50) for seed in range(20)])
        ),
        "documents",
    )
    fs = HadoopFileSystems(spark)
    scratch_dir = str(tmp_path)
    paths_before = set(fs.children(scratch_dir))
    tables_before = spark.catalog.listTables()
    model = train_language_model(docs, iterations=3)
    paths_after = set(fs.children(scratch_dir))
    new_tables = sorted(
        base_name(path).rpartition("-")[0] for path in paths_after - paths_before
    )
    assert new_tables == [
        "wardlake-state-counts",
        "wardlake-tabled-words",
        "wardlake-word-counts",
    ]
    assert paths_before <= paths_after and spark.catalog.listTables() == tables_before
    assert len(model.score(docs).collect()) == 20


def test_single_state_model_matches_unigram_model(spark):
    docs = create_documents_df(
        spark, make_document_rows([generate_text(seed, 50) for seed in range(20)])
    )
    for row in collect_dicts(
        train_language_model(docs, states=1, iterations=1).score(docs)
    ):
        assert row["score"] == pytest.approx(row["base_score"], rel=1e-5)


def test_sharded_words_are_counted_correctly_in_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 10)
    monkeypatch.setattr(language_model, "_TOKENS_PER_SHARD", 4000)
    docs = create_documents_df(spark, make_edge_case_rows()).repartition(20)
    counts = Counter(token for row in make_edge_case_rows() for token in tokens(row))
    total_mass = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected(row):
        return len(tokens(row)), sum(
            math.log10((counts[t] + 0.1) / total_mass) for t in tokens(row)
        )

    scores = train_language_model(docs, states=1, iterations=1).score(docs).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row["doc_id"] for row in make_edge_case_rows()
    )
    actual = sorted((row.n_known, row.score) for row in scores)
    assert actual == [
        pytest.approx(row, rel=1e-5)
        for row in sorted(map(compute_expected, make_edge_case_rows()))
    ]


def test_contiguous_languages_score_higher_than_interleaved(spark):
    languages = ("ka lo", "tru vex")
    train_rows = make_document_rows(
        [generate_text(i, 60, languages[i % 2]) for i in range(60)]
    )
    words_a, words_b = (
        generate_text(99, 20, language).split() for language in languages
    )
    interleaved = [word for pair in zip(words_a, words_b) for word in pair]
    eval_df = create_documents_df(
        spark, make_document_rows([" ".join(words_a + words_b), " ".join(interleaved)])
    )
    model = train_language_model(create_documents_df(spark, train_rows))
    scores = collect_as_map(model.score(eval_df), "doc_id", "score")
    assert scores[0] > scores[1] + 10


def test_outperforms_unigram_baseline_on_held_out_documents(spark, shared_dir):
    held_out = [
        row
        for row in collect_dicts(language_model_scores(spark, shared_dir))
        if row["held_out"]
    ]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain > 0.15 * sum(row["n_tokens"] for row in held_out)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(create_documents_df(spark, []), iterations=1)
    assert tuple(
        model.score(create_documents_df(spark, make_document_rows(["a b"]))).first()
    ) == (0, 3, 0, 0, 0, 0)
