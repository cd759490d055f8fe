"""The text model's scores are log-probabilities and regard the order of words."""

import itertools
import random

import pytest
from ledgerline.llm import context_mixing

from texts import ODD, table, words


def scores(spark, texts, model):
    found = context_mixing.text_scores(table(spark, list(enumerate(texts))), model).collect()
    return [r.score for r in sorted(found, key=lambda r: r.doc_id)]


def test_probabilities_of_different_texts_add_up_to_at_most_one(spark):
    letters = "abcdé0"
    short = ["", *letters, *map("".join, itertools.product(letters, repeat=2)), *map(" ".join, itertools.product(letters, repeat=2))]
    training = table(spark, [(k, text) for k, text in enumerate(short * 40)])
    total = sum(10**x for x in scores(spark, short, context_mixing.learn_texts(training)))
    assert 0.5 < total <= 1 + 1e-4


def test_without_training_texts_the_spelling_is_a_uniform_code(spark):
    model = context_mixing.learn_texts(table(spark, []))
    assert 10 ** scores(spark, [""], model)[0] == pytest.approx(0.3 * 2**-10, rel=1e-4)


def test_longer_unknown_words_are_less_likely(spark):
    model = context_mixing.learn_texts(table(spark, [(k, " ".join(words(k, 200))) for k in range(20)]))
    rng = random.Random(5)
    found = scores(spark, ["".join(rng.choices("qxzjkw", k=n)) for n in (4, 60, 600)], model)
    assert found[0] > 5 * found[1] / 10 > found[1] > found[2]


def test_texts_in_the_usual_order_are_more_likely_than_shuffled_ones(spark):
    rng = random.Random(9)
    # Sentences made up of fixed pairs of words, so that the first word tells the second.
    pairs = list(zip(words(1, 60), words(2, 60), strict=True))
    sentence = lambda: [w for pair in rng.choices(pairs, k=60) for w in pair]
    model = context_mixing.learn_texts(table(spark, [(k, " ".join(sentence())) for k in range(300)]))
    fresh = [sentence() for _ in range(10)]
    kept, shuffled = (scores(spark, [" ".join(x) for x in texts], model) for texts in (fresh, [rng.sample(x, len(x)) for x in fresh]))
    assert all(a > b for a, b in zip(kept, shuffled, strict=True))


def test_odd_rows_have_defined_scores(spark):
    found = context_mixing.text_scores(table(spark, ODD), context_mixing.learn_texts(table(spark, ODD))).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(ODD)
    assert by_id[1].score == pytest.approx(by_id[2].score) == pytest.approx(by_id[3].score)
    assert [r.score for r in found if r.doc_id == 7] == pytest.approx([by_id[None].score] * 2)
    assert by_id[1].bits_per_byte is None and by_id[6].n_tokens == 30_001
