import hashlib
import re
from collections import Counter
from itertools import compress, pairwise, takewhile
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    write_corpus_dataset,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_shared_dataset_path,
    read_table_rows,
)
from wardlake.llm.kernels.batches import Texts
from wardlake.llm.kernels.suffix_array import (
    build_lcp_array,
    concat_as_symbols,
    build_suffix_array,
)
from wardlake.llm.queries import repeated_string_removal
from wardlake.llm.repeats import remove_repeats

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"ab" * 6, b"b" * 13, b"zyxwvutsrqpo"]
)


def brute_force_keep_masks(rows, length):
    """Yield each row's doc ID, encoded text and per-byte keep mask."""
    texts = [(row["text"] or "").encode() for row in rows]
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for row, text, doc_windows in zip(rows, texts, windows):
        keep_mask = bytearray([1]) * len(text)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                keep_mask[start : start + length] = bytes(length)
        yield row["doc_id"], text, keep_mask


def find_repeated_word_spans(rows, length):
    """Yield each row's maximal byte spans covered by repeated n-grams of `length` words."""
    texts = [(row["text"] or "").encode() for row in rows]
    tokenized = [tuple(text.split()) for text in texts]
    ngrams = [
        [tokens[start : start + length] for start in range(len(tokens) - length + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for text, doc_ngrams in zip(texts, ngrams):
        words, repeat_mask = list(re.finditer(rb"\S+", text)), bytearray(len(text))
        for ngram, first, last in zip(doc_ngrams, words, words[length - 1 :]):
            if counts[ngram] > 1:
                repeat_mask[first.start() : last.end()] = b"x" * (
                    last.end() - first.start()
                )
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


@given(st.lists(st.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join), max_size=5))
@settings(max_examples=400, deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_brute_force(texts):
    symbols = concat_as_symbols(Texts.of(pa.array(texts, pa.binary())))
    symbol_list = symbols.tolist()
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(symbol_list)), key=lambda start: symbol_list[start:]
    )
    expected_lcp = (
        len(
            list(
                takewhile(
                    lambda pair: pair[0] == pair[1] > 1,
                    zip(symbol_list[a:], symbol_list[b:]),
                )
            )
        )
        for a, b in pairwise(suffix_array)
    )
    assert build_lcp_array(symbols, suffix_array).tolist() == [0, *expected_lcp]


def test_removal_report_matches_brute_force(spark, tmp_path):
    passage = generate_text(1, 300, "ka lo mi su ta ri on ul")
    texts = [
        *(f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{passage[500:899]}{delimiter}" for delimiter in "<>"),
        "a" * 401,
        "b" * 400,
        "né " * 2000,
        passage[1000:1200],
        passage[1200:1400],
        passage[1000:1400],
        f"{generate_text(2, 100)} {generate_text(3, 20_000)} {generate_text(2, 100)}",
    ]
    dataset_rows = read_table_rows(get_shared_dataset_path("sf0.001"), "documents")
    rows = [*dataset_rows, *make_document_rows(texts, 5000), *make_edge_case_rows()]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "n_removed": keep_mask.count(0),
            "n_spans": (b"\x01" + keep_mask).count(b"\x01\x00"),
            "kept_sha256": hashlib.sha256(bytes(compress(text, keep_mask))).hexdigest(),
            "n_flagged": sum(end - start for start, end in spans),
        }
        for (doc_id, text, keep_mask), spans in zip(
            brute_force_keep_masks(rows, 400), find_repeated_word_spans(rows, 51)
        )
    ]
    report_df = repeated_string_removal(
        spark, write_corpus_dataset(tmp_path, documents=rows)
    )
    assert_same_rows(collect_dicts(report_df), expected)


@pytest.mark.parametrize(("length", "max_passages"), [(1, 100), (14, 1000), (24, 2)])
def test_splitting_skewed_anchors_finds_all_repeats(
    spark, as_if_large, length, max_passages
):
    rng = Random(length)
    fragments = ["a", "b", "é", "ab", "aaaaaaa", "the same old line"]
    rows = make_document_rows(
        [
            "".join(rng.choices(fragments, [9, 9, 9, 4, 1, 1], k=count))
            for count in range(120)
        ]
    )
    result_df = remove_repeats(create_documents_df(spark, rows), length, max_passages)
    expected = [
        {"doc_id": doc_id, "kept": bytes(compress(text, keep_mask))}
        for doc_id, text, keep_mask in brute_force_keep_masks(rows, length)
    ]
    assert_same_rows(collect_dicts(result_df.select("doc_id", "kept")), expected)


def test_repeat_over_fifty_short_words_is_flagged_but_not_removed(spark, tmp_path):
    passage = generate_text(1, 51)
    fifty_words = generate_text(2, 50)
    num_bytes = len(passage.encode())
    assert num_bytes < 400
    texts = [
        f"{generate_text(3, 80)} one {passage} two",
        "three " + passage.replace(" ", "\n"),
        f"four {fifty_words} five",
        f"six {fifty_words} seven",
        generate_text(4, 200),
    ]
    report_df = repeated_string_removal(
        spark, write_corpus_dataset(tmp_path, documents=make_document_rows(texts))
    )
    actual = sorted(
        map(tuple, report_df.select("doc_id", "n_removed", "n_flagged").collect())
    )
    assert actual == [
        (0, 0, num_bytes),
        (1, 0, num_bytes),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


@pytest.mark.parametrize(("length", "max_passages"), [(1, 100), (9, 1000), (12, 2)])
def test_flagged_spans_match_brute_force(spark, as_if_large, length, max_passages):
    rng = Random(length)
    fragments = [
        "a ",
        "a\r\n",
        "b\t",
        "é ",
        "\x00",
        "a a a a ",
        " the same old line of text ",
    ]
    weights = [9, 2, 9, 9, 2, 1, 2]
    rows = make_document_rows(
        ["".join(rng.choices(fragments, weights, k=count)) for count in range(120)]
    )
    result_df = remove_repeats(
        create_documents_df(spark, rows), max_passages=max_passages, flag_words=length
    )
    flagged_spans = [
        list(map(tuple, row.flagged)) for row in sorted(result_df.collect())
    ]
    assert flagged_spans == list(find_repeated_word_spans(rows, length))


def test_heavily_duplicated_row_is_searched_once(spark):
    docs_df = create_documents_df(
        spark,
        [
            *make_document_rows([generate_text(1, 100)]) * 3000,
            *make_document_rows([generate_text(2, 100)], 1),
        ],
    )
    kept_ratio_df = remove_repeats(docs_df, max_passages=10).selectExpr(
        "doc_id", "length(kept) / n_bytes"
    )
    assert Counter(map(tuple, kept_ratio_df.collect())) == {(0, 0): 3000, (1, 1): 1}


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    result_df = remove_repeats(
        create_documents_df(spark, make_document_rows(["1 abcdé", "2-abcdè"])),
        min_bytes=5,
    )
    assert sorted(row.text for row in result_df.collect()) == ["1 �", "2-�"]
