"""Every text operator takes odd rows, empty tables and columns of any name."""

from __future__ import annotations

import pytest
from ledgerline.llm import alignment, context_mixing, decontaminate, exact_copies, id_shards, language_id, license_scan, line_runs, near_duplicates, piece_encoding, quality_rules, token_counts
from ledgerline.llm.vocabularies import tokenizer_file
from ledgerline.session import scratch_dir

from texts import ODD, table, words


def shards(docs):
    path = scratch_dir(docs.sparkSession, "test-shards")
    id_shards.write_id_shards(docs, tokenizer_file("word_bpe_49k.json"), path)
    return id_shards.read_id_shards(docs.sparkSession, path)


def quality(docs):
    labels = docs.sparkSession.createDataFrame([(4, 1, 0), (6, 0, 0), (None, 1, None)], "doc_id long, quality int, toxic int")
    return quality_rules.quality_verdicts(docs, quality_rules.train_quality(docs, labels))


def leaks(docs):
    items = docs.sparkSession.createDataFrame([(1, None), (2, ""), (3, " ".join(words(6, 40)))], "item_id long, text string")
    return decontaminate.contaminated(docs, items)


OPERATORS = {
    "near duplicates": lambda d: near_duplicates.near_duplicates(d),
    "without near duplicates": near_duplicates.without_near_duplicates,
    "shards": shards,
    "token counts": lambda d: token_counts.token_counts(d, tokenizer_file("byte_bpe_50k.json")),
    "pieces": lambda d: piece_encoding.encoded_and_decoded(d, tokenizer_file("piece_bpe_32k.model")),
    "languages": lambda d: language_id.languages(d, language_id.train_languages(d)),
    "quality": quality,
    "lines": line_runs.without_repeated_lines,
    "scores": lambda d: context_mixing.text_scores(d, context_mixing.learn_texts(d)),
    "licenses": license_scan.license_labels,
    "exact copies": exact_copies.exact_copies,
    "alignments": lambda d: alignment.alignments(d, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    assert OPERATORS[name](table(spark, ODD)).count() == len(ODD)
    assert OPERATORS[name](table(spark, [])).count() == 0


def test_a_leak_among_odd_rows(spark):
    assert [(r.doc_id, r.item_id) for r in leaks(table(spark, ODD)).collect()] == [(6, 3)]
    assert leaks(table(spark, [])).count() == 0


def test_a_benchmark_of_short_items_matches_nothing(spark):
    items = spark.createDataFrame([(1, "two words"), (2, "")], "item_id long, text string")
    assert decontaminate.contaminated(table(spark, ODD), items).count() == 0
    assert decontaminate.contaminated(table(spark, ODD), items.limit(0)).count() == 0
