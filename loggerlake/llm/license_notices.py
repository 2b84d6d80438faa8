"""Licence notices in documents, found by diagonal voting.

Every two consecutive words of a document are joined to the places where
notices hold the same two words. A document place minus a notice place is a
diagonal: a notice that stands in the text word for word puts all its votes on
one diagonal, and one with words added or missing puts them on neighbouring
ones. Phrases must fill their diagonal; longer notices need most of their votes
on neighbouring diagonals within a span of about their own length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loggerlake.llm.word_runs import word_runs, words_of

#: Names of licences as they stand in running text, each with its label.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)


class Notice(NamedTuple):
    """Wording of a licence notice; the words of ``name`` within it tell it from the notices of other licences."""

    label: str
    name: str
    text: str


#: Notices as the licences' publishers word them, in lower case without punctuation.
NOTICES = (
    Notice("gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    Notice("gpl", "gnu general public license", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("lgpl", "gnu lesser general public license", "this work is licensed under the gnu lesser general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("agpl", "gnu affero general public license", "this work is licensed under the gnu affero general public license version 3"),
    Notice("agpl", "gnu affero general public license", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("apache", "except in compliance with the license", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    Notice("mpl", "mozilla public license", "licensed under the mozilla public license version 2 0"),
    Notice("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0"),
    Notice("epl", "eclipse public license", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("mit", "to deal in the software without restriction", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    Notice("isc", "for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
    Notice("cc0", "cc0 1 0 universal", "this work is marked with cc0 1 0 universal"),
    Notice("cc-by", "attribution 4 0", "licensed under a creative commons attribution 4 0 international license"),
    Notice("cc-by-sa", "attribution sharealike 4 0", "licensed under a creative commons attribution sharealike 4 0 international license"),
    Notice("cc-by-nc", "attribution noncommercial 4 0", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Notice("cc-by-nd", "attribution noderivatives 4 0", "licensed under a creative commons attribution noderivatives 4 0 international license"),
    Notice("cc-by-nc-sa", "attribution noncommercial sharealike 4 0", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    Notice("cc-by-nc-nd", "attribution noncommercial noderivatives 4 0", "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
    Notice("cc-by-sa", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    Notice("cc-by-nc", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    Notice("cc-by-nd", "cc by nd 4 0", "licensed under cc by nd 4 0"),
    Notice("cc-by-nc-sa", "cc by nc sa 4 0", "licensed under cc by nc sa 4 0"),
    Notice("cc-by-nc-nd", "cc by nc nd 4 0", "licensed under cc by nc nd 4 0"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
)
LEAST_COVER = 0.7
#: Words that may be added or missing within a notice.
DRIFT = 3


def _templates(spark: SparkSession, phrases: tuple, notices: tuple) -> DataFrame:
    """``run``, ``place`` of every two words of each template, with its number, label, kind and number of places.

    ``naming`` tells the places within the name, of which there are ``name_places``.
    """
    rows = []
    for n, (label, name, text) in enumerate([*((label, text, text) for label, text in phrases), *notices]):
        first = len(text[: text.index(name)].split())
        values = {"template": n, "label": label, "phrase": n < len(phrases), "text": text, "first": first, "name_places": len(name.split()) - 1}
        rows.append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()]))
    named = spark.range(1).select(F.inline(F.array(*rows)))
    places = word_runs(named, "template", 2).withColumnRenamed("start", "place")
    length = (F.size(words_of(F.col("text"))) - 1).alias("places")
    naming = (F.col("place") >= F.col("first")) & (F.col("place") < F.col("first") + F.col("name_places"))
    described = named.select("template", "label", "phrase", "first", "name_places", length)
    return places.join(described, "template").withColumn("naming", naming).drop("first")


def license_notices(documents: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """``doc_id``, ``label``, ``phrase``, ``first_word``, ``last_word``, ``cover`` for each place of a licence notice.

    ``phrase`` tells exact names from notices; ``cover`` is the share of the
    notice's word pairs found. Words are numbered from 0. Overlapping finds of
    one notice are reported once for each diagonal that reaches the cover. A
    notice counts only where its ``name`` stands word for word, so that
    licences with nearly the same notice aren't taken for each other.
    Null and empty texts give no row.
    """
    # The templates are the two lists above, several hundred rows, and so can go to every executor.
    templates = F.broadcast(_templates(documents.sparkSession, phrases, notices))
    votes = (
        word_runs(documents, "doc_id", 2)
        .join(templates, "run")
        .groupBy("doc_id", "template", "label", "phrase", "places", "name_places", (F.col("start") - F.col("place")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"), F.min("start").alias("low"), F.max("start").alias("high"), F.count_if("naming").alias("named"))
    )
    near = Window.partitionBy("doc_id", "template").orderBy("diagonal").rangeBetween(0, DRIFT)
    merged = votes.select(
        "*",
        F.sum("votes").over(near).alias("near_votes"),
        F.max("high").over(near).alias("near_high"),
        F.min("low").over(near).alias("near_low"),
        F.max("named").over(near).alias("near_named"),
    )
    whole = F.col("phrase") & (F.col("votes") == F.col("places"))
    most = ~F.col("phrase") & (F.col("near_named") == F.col("name_places")) & (F.col("near_votes") >= F.ceil(F.col("places") * LEAST_COVER))
    compact = F.col("near_high") - F.col("near_low") < F.col("places") + DRIFT
    return merged.where(whole | (most & compact)).select(
        "doc_id",
        "label",
        "phrase",
        F.when(whole, F.col("low")).otherwise(F.col("near_low")).alias("first_word"),
        (F.when(whole, F.col("high")).otherwise(F.col("near_high")) + 1).alias("last_word"),
        F.when(whole, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.col("near_votes") / F.col("places"))).alias("cover"),
    )


def license_summary(documents: DataFrame) -> DataFrame:
    """One row per document: its words, the places of licence names, and labels of names and notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of exact
    names alone (``PHRASES``); ``labels`` adds those of notices, and ``score``
    is the best cover of any. A document without a find has counts and score 0,
    null places and empty labels. Documents with a repeated id share their finds.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    base = F.col("phrase")

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(labels), ",")

    found = (
        license_notices(texts)
        .groupBy("doc_id")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first_word"))).cast("bigint").alias("first_word"),
            F.max(F.when(base, F.col("first_word"))).cast("bigint").alias("last_word"),
            joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
            joined(F.collect_set("label")).alias("labels"),
            F.max("cover").alias("score"),
        )
    )
    words = texts.select("doc_id", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    return words.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
