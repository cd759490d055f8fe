"""Results of the text operators against libraries, plain loops and held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from ledgerline.llm import context_mixing, decontaminate, id_shards, language_id, license_scan, line_runs, near_duplicates, piece_encoding, quality_rules, token_counts
from ledgerline.llm.vocabularies import tokenizer_file
from ledgerline.session import scratch_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowcompare import sf_dir
from texts import table, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(spark):
    base = words(1, 200)
    copies = [(i, " ".join(w if (k * 31 + i * 7) % 199 > i // 3 else f"new{i}" for k, w in enumerate(base))) for i in range(1, 40)]
    rows = [*copies, (50, copies[0][1].upper()), *((60 + i, " ".join(words(60 + i, 90))) for i in range(20))]
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in rows if (w := t.lower().split())}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert {i: r.component_id for i, r in by_id(near_duplicates.near_duplicates(table(spark, rows))).items()} == {i: root(i) for i in sets}


def test_blocks_of_a_large_group_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "SKETCH_BLOCK", 4)
    base = words(2, 300)
    rows = [(i, " ".join([*base, f"tail{i}"])) for i in range(30)]
    assert {r.component_id for r in near_duplicates.near_duplicates(table(spark, rows)).collect()} == {0}


def test_shards_return_the_library_ids(spark, docs, texts):
    path = scratch_dir(spark, "test-shards")
    id_shards.write_id_shards(docs, tokenizer_file("word_bpe_49k.json"), path)
    library, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    for row in id_shards.read_id_shards(spark, path).orderBy("doc_id").collect():
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert (row.start, row.n_tokens, ids) == (start, len(ids), library.encode(texts[row.doc_id], add_special_tokens=False).ids + [2])
        start += len(ids)


def test_any_range_of_a_shard_can_be_read():
    ids = np.random.default_rng(3).integers(0, 9, 5000).astype(np.uint32)
    grammar = id_shards.compress(ids)
    assert len(grammar.symbols) < 0.6 * len(ids)
    for first, last in ((0, 5000), (0, 1), (17, 18), (4999, 5000), (123, 3210)):
        assert np.array_equal(id_shards.expand(grammar, first, last), ids[first:last])


def test_token_counts_match_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = by_id(token_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json")))
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}


@pytest.mark.parametrize("text", ["", " ", "a  b ", "▁x", "\x00é漢字\n", "y" * 300, "<s> </s> <0x41>"])
def test_pieces_match_the_library(text):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        encoder = piece_encoding.PieceEncoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    ids = library.encode(text) + [2]
    assert next(encoder.encode([text])) == (len(ids), " ".join(map(str, ids)), library.decode(ids))
    assert encoder.corrected == 0


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    held = F.col("doc_id") % 4 == 1
    found = language_id.languages(docs.filter(held), language_id.train_languages(docs.filter(~held)))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_verdicts_on_held_out_labels(spark):
    docs, labels = (spark.read.parquet(f"{sf_dir('sf0.1')}/{x}.parquet") for x in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    found = quality_rules.quality_verdicts(docs.filter(held), quality_rules.train_quality(docs, labels.filter(~held)))
    table = {(r.quality, r.kept): r["count"] for r in found.filter("NOT base_failed").join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert table.get((1, False), 0) <= 0.01 * table[1, True] and table.get((0, True), 0) <= 0.05 * table[0, False]


def test_repeated_lines_match_a_plain_loop(spark):
    long = "This line stands in several documents"
    rows = [(i, "\n".join([f"own line of document number {i}", f"  {long.upper()} " if i % 2 else long, "short", "short"])) for i in range(9)] + [(20, "short"), (21, f"{long}\n{long}")]
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[line.strip().lower()].add(i)
    expected = {i: "\n".join(x for x in t.split("\n") if len(k := x.strip().lower()) < 20 or len(holders[k]) < 3 or i == max(holders[k])) for i, t in rows}
    assert {i: r.text for i, r in by_id(line_runs.without_repeated_lines(table(spark, rows))).items()} == expected


def test_scores_are_shares_and_prefer_text_like_the_training(spark, docs, texts):
    found = by_id(context_mixing.text_scores(docs, context_mixing.learn_texts(docs)))
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate({k: k + 32 for k in range(65, 91)})), None] for i, t in texts.items()}
    counts = Counter(w for x in split.values() for w in x)
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, row in found.items():
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / total) for w in split[i]))
    model = context_mixing.learn_texts(docs)
    line = " ".join(next(x for x in split.values() if len(x) > 60)[:50])
    mixed = by_id(context_mixing.text_scores(table(spark, [(1, line), (2, line[::-1])]), model))
    assert mixed[1].score > mixed[2].score


def test_license_texts_with_changed_words(spark):
    notice = license_scan.TEMPLATES["bsd"][0].replace("in source and binary", "in source or binary")
    rows = [(1, f"x y {notice} z"), (2, "Released under the MIT License. Not under  the MIT\nlicense"), (3, "You may obtain a copy of the License at noon"), (4, "Apache License, Version 2")]
    found = by_id(license_scan.license_labels(table(spark, rows)))
    assert [(found[i].base_labels, found[i].labels, found[i].n_base, found[i].first_word) for i in range(1, 5)] == [
        ("", "bsd", 0, None), ("mit", "mit", 2, 1), ("", "", 0, None), ("apache-2", "apache-2", 1, 0)]


def test_paraphrased_benchmark_items_are_found(spark):
    item = words(90, 36)
    changed = [w if k % 4 else f"other{k}" for k, w in enumerate(item)]
    rows = [(1, " ".join([*words(91, 80), *changed, *words(92, 80)])), *((i, " ".join(words(i, 200))) for i in range(100, 130))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(words(93, 30)))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(table(spark, rows), items).collect()] == [(1, 7)]


def test_every_copy_is_found_among_many_items(spark):
    items = [(k, " ".join(words(1000 + k, 40))) for k in range(2000)]
    rows = [(k, " ".join([*words(5000 + k, k % 23), text, *words(8000 + k, 30)])) for k, text in items]
    found = decontaminate.contaminated(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k, _ in items]


@pytest.mark.parametrize("size", [150, 400, 3000])
def test_copies_of_long_items_are_found(spark, size):
    items = [(k, " ".join(words(700 + k, size))) for k in range(5)]
    rows = [*((k, " ".join([*words(720 + k, 7 * k), text, *words(740 + k, 30)])) for k, text in items), *((i, " ".join(words(i, 500))) for i in range(100, 110))]
    found = decontaminate.contaminated(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.common_share) for r in found.collect()) == [(k, k, 1.0) for k, _ in items]


def test_paraphrases_without_the_rare_words_are_found(spark):
    topics = [words(300 + k, 12, "aeioklmnrst") for k in range(12)]

    def text(topic, seed, n):
        """Two words of the topic, then one that occurs nowhere else."""
        rng = random.Random(seed)
        return [f"rare{seed}x{k}" if k % 3 == 2 else rng.choice(topics[topic]) for k in range(n)]

    item = text(3, 1, 30)
    changed = [f"other{k}" if k % 3 == 2 else w for k, w in enumerate(item)]
    item[25:25], changed[25:25] = ["."], ["."]
    rows = [(1, " ".join([*text(5, 2, 60), *changed, *text(7, 3, 60)])), *((i, " ".join(text(i % 12, i, 200))) for i in range(100, 400))]
    found = decontaminate.contaminated(table(spark, rows), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 7)]


def test_latent_space_of_many_files_takes_few_tasks(spark):
    docs = table(spark, [(k, f"alpha beta gamma delta word{k % 7}") for k in range(200)]).repartition(60)
    weights, total = decontaminate.word_weights(docs)
    context = spark.sparkContext
    context.setJobGroup("latent-space", "")
    try:
        few = decontaminate.latent_space(docs, weights, total)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {k for job in tracker.getJobIdsForGroup("latent-space") for k in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for k in stages if (info := tracker.getStageInfo(k))]
    assert len(few.axes) > 1 and tasks and max(tasks) < 60


def test_latent_space_is_that_of_all_passages(spark):
    # Texts made up for the test; the last of them is shorter than a passage.
    texts = [" ".join(words(i % 7, 90)[i % 5 :]) for i in range(60)] + [" ".join(words(3, 11))]
    docs = table(spark, list(enumerate(texts)))
    weights, total = decontaminate.word_weights(docs)
    space = decontaminate.latent_space(docs, weights, total)
    passages = []
    for text in texts:
        own = decontaminate._buckets(decontaminate.tokens(next(decontaminate.pieces(pa.array([text]))), decontaminate.PUNCTUATION).hash)
        for low in range(0, len(own), decontaminate.PASSAGE_WORDS):
            value = np.zeros(len(weights))
            np.add.at(value, own[low : low + decontaminate.PASSAGE_WORDS], np.sqrt(weights[own[low : low + decontaminate.PASSAGE_WORDS]]))
            passages.append(value / np.sqrt(weights[own[low : low + decontaminate.PASSAGE_WORDS]].sum()))
    known = np.flatnonzero(space.places < len(space.axes) - 1)
    matrix = np.array(passages)[:, known]
    axes = space.axes[space.places[known]] / np.sqrt(weights[known])[:, None]
    best = np.linalg.svd(matrix, compute_uv=False)[: axes.shape[1]]
    assert ((matrix @ axes) ** 2).sum() > 0.98 * (best**2).sum()
