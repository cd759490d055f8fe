"""License texts within documents, found by diagonal voting.

Every run of words of a known license text has a place there. Where a document shares such
runs, the difference between the two places is the same along the shared passage, even with
gaps: the runs lie on one diagonal. The scan joins the rolling hashes of all documents with
the places of the templates, counts hits per diagonal, merges neighbouring diagonals that
insertions and deletions split, and verifies that the span covers enough of the template.
Short license phrases that name a license outright are counted word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import PUNCTUATION, Tokens, pieces, shingles, tokens
from ledgerline.llm.storage import stored

#: Phrases that name a license, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening passages of the licenses' own texts, and notices that refer to them, by label.
TEMPLATES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "apache-2": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "licensed under the GNU General Public License, version",
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
}
GRAM_WORDS = 4
#: Diagonals at most this far apart are one match, and a match covers at least this share of the template.
NEIGHBOURS, LEAST_COVER = 3, 0.5


def _words(text: str) -> Tokens:
    return tokens(next(pieces(pa.array([text]))), PUNCTUATION)


def template_places(spark: SparkSession, templates: dict[str, tuple[str, ...]], width: int = GRAM_WORDS) -> DataFrame:
    """(gram, label, template, template_at, template_grams) for every rolling hash of the templates."""
    rows = []
    for template, (label, text) in enumerate((label, text) for label, texts in templates.items() for text in texts):
        names = shingles(_words(text), width)[0].view(np.int64).tolist()
        rows += [(name, label, template, at, len(names)) for at, name in enumerate(names)]
    return spark.createDataFrame(rows, "gram long, label string, template int, template_at int, template_grams int")


def _scan(phrases: dict[str, str]):
    """Per row: n_words, counts and places of the phrases, and the rolling hashes of all words."""
    wanted = [(label, _words(phrase).hash) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                words = tokens(piece, PUNCTUATION)
                places, labels = [], []
                for label, phrase in wanted:
                    n = len(words.hash) - len(phrase) + 1
                    at = np.flatnonzero(np.logical_and.reduce([words.hash[k : k + n] == x for k, x in enumerate(phrase)])) if n > 0 else np.zeros(0, dtype=np.int64)
                    at = at[words.row[at] == words.row[at + len(phrase) - 1]]
                    places.append(at)
                    labels += [label] * len(at)
                place = np.concatenate([*places, np.zeros(0, dtype=np.int64)])
                row = words.row[place]
                start = place - words.bounds[row]
                found = {int(r): (int((row == r).sum()), int(start[row == r].min()), int(start[row == r].max()), sorted({labels[i] for i in np.flatnonzero(row == r)})) for r in np.unique(row)}
                base = [found.get(r, (0, None, None, [])) for r in range(piece.rows)]
                grams, first = shingles(words, GRAM_WORDS)
                cuts = np.searchsorted(first, words.bounds).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.rows), pa.array(np.diff(words.bounds)), *(pa.array(x, t) for x, t in zip(zip(*base, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string())), strict=True)),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(grams.view(np.int64)))],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base", "grams"],
                )

    return scan


def scanned(docs: DataFrame, id_col: str, text_col: str, phrases: dict[str, str]) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _scan(phrases), "doc_id long, n_words long, n_base long, first_word long, last_word long, base array<string>, grams array<long>"
    )


def template_matches(grams: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, label, first_gram, last_gram, cover) of each verified span, from (doc_id, grams)."""
    hits = grams.select("doc_id", F.posexplode("grams").alias("doc_at", "gram")).join(F.broadcast(places), "gram")
    votes = hits.groupBy("doc_id", "label", "template", "template_grams", (F.col("doc_at") - F.col("template_at")).alias("diagonal")).agg(
        F.collect_set("template_at").alias("covered"), F.min("doc_at").alias("first_gram"), F.max("doc_at").alias("last_gram")
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS).cast("int")
    merged = votes.withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("match", F.sum("apart").over(along))
    spans = merged.groupBy("doc_id", "label", "template", "match", "template_grams").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("covered"), F.min("first_gram").alias("first_gram"), F.max("last_gram").alias("last_gram")
    )
    return spans.withColumn("cover", F.col("covered") / F.col("template_grams")).filter(F.col("cover") >= LEAST_COVER).select("doc_id", "label", "first_gram", "last_gram", "cover")


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Per row: doc_id, n_words, phrase places (n_base, first_word, last_word), base_labels, labels and score.

    Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z. score is 1
    with a phrase, else the best cover of a template, else 0. NULL and empty texts have no
    words and no labels. Rows that repeat an id are one document given twice: they share the
    matches. Rows without an id have phrase labels only. Only the two named columns are read."""
    words = scanned(docs, id_col, text_col, phrases)
    places = template_places(docs.sparkSession, templates)
    matches = stored(template_matches(words.select("doc_id", "grams"), places), "license-matches")
    found = matches.groupBy("doc_id").agg(F.collect_set("label").alias("matched"), F.max("cover").alias("cover"))
    labels = F.array_sort(F.array_distinct(F.concat("base", F.coalesce("matched", F.array().cast("array<string>")))))
    return words.drop("grams").join(found, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of the documents table."""
    return license_labels(spark.read.parquet(f"{sf_dir}/documents.parquet"))
