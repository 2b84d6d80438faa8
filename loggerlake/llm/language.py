"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loggerlake.llm.shingles import scramble
from loggerlake.llm.word_runs import sent_if_small

BUCKETS = 1 << 14
UNDETERMINED = "und"
#: At most about so many texts of each language are fitted on.
TEXTS_PER_LANGUAGE = 5_000
#: A text's evidence counts as so many n-grams at most, so that long mixed texts don't get a certain score.
EVIDENCE = 60
_BLOCK_CHARS = 200_000
_BATCH_TEXTS = 500
#: No letter has a code point beyond this one.
_CODES = 0x33480


class LanguageModel(NamedTuple):
    """``log_probability`` has a row for each n-gram bucket and a column for each language."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Lower-case code of every letter's code point; 0 for what is no letter."""
    codes = np.zeros(_CODES, np.uint64)
    for code in range(_CODES):
        if (letter := chr(code)).isalpha():
            codes[code] = ord(letter.lower()[0])
    return codes


def ngram_buckets(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first and last (exclusive), buckets of all n-grams, and the text each belongs to.

    N-grams are single letters and runs of two and three characters with at
    least one letter, where all other characters count as one blank.
    """
    first = 0
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and (last == first or chars < _BLOCK_CHARS):
            chars += len(texts[last] or "")
            last += 1
        joined = "\n".join([*(t or "" for t in texts[first:last]), ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _letters()[np.minimum(points, _CODES - 1)]
        text_of = np.repeat(np.arange(last - first, dtype=np.int32), [len(t or "") + 1 for t in texts[first:last]])
        letter = codes > 0
        found, owner = [scramble(codes[letter])], [text_of[letter]]
        run = codes
        for size in (1, 2):
            run = run[:-1] * np.uint64(1_000_003) + codes[size:]
            whole = (letter[size:] | letter[size - 1 : -1]) & (text_of[size:] == text_of[: len(run)])
            found.append(scramble(run[whole] + np.uint64(size << 60)))
            owner.append(text_of[size:][whole])
        buckets = (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int32)
        yield first, last, buckets, np.concatenate(owner)
        first = last


def fit_language_model(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled`` rows; rows without either are left out.

    Languages with more than ``texts_per_language`` texts are fitted on about
    that many, chosen by a hash of their text. The model holds one column for
    each language value.
    """
    known = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, texts_per_language / sizes[k])]), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).repartition(16)
    column = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(column), BUCKETS), np.int64)
        for batch in batches:
            own = np.array([column[k] for k in batch.column("lang").to_pylist()])
            for first, _, buckets, owner in ngram_buckets(batch.column("text").to_pylist()):
                totals += np.bincount(own[first + owner] * BUCKETS + buckets, minlength=totals.size).reshape(totals.shape)
        lang, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(totals[lang, bucket])], ["lang", "bucket", "n"])

    counted = sample.mapInArrow(count, "lang bigint, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for row in counted.collect():
        counts[row["bucket"], row["lang"]] += row["n"]
    prior = np.array([sizes[k] for k in languages], np.float64)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(prior / prior.sum()))


def judge_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and how likely it is."""
    names, scores = [], []
    for first, last, buckets, owner in ngram_buckets(texts):
        size = np.bincount(owner, minlength=last - first)
        total = np.stack(
            [np.bincount(owner, column[buckets], minlength=last - first) for column in model.log_probability.T], axis=1
        ) if model.languages else np.zeros((last - first, 0))
        evidence = np.minimum(size, EVIDENCE) / np.maximum(size, 1)
        total = total * evidence[:, None] + model.log_prior
        for n, row in zip(size, total, strict=True):
            if n and len(row):
                best = int(row.argmax())
                names.append(model.languages[best])
                scores.append(1 / np.exp(row - row[best]).sum())
            else:
                names.append(UNDETERMINED)
                scores.append(0.0)
    return names, np.array(scores)


def predict_language(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole ``text``.

    A text that is null or has no letter gets ``und`` and score 0, as does any
    text when the model knows no language. Equal scores go to the language that
    comes first in the alphabet. Only ``doc_id`` and ``text`` are read.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_TEXTS):
                part = batch.slice(start, _BATCH_TEXTS)
                names, scores = judge_texts(part.column("text").to_pylist(), sent.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    rows = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def known_language_texts(texts: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows whose text is in one of the model's languages: neither undetermined nor under ``least_score``.

    Rows with a null ``doc_id`` stay.
    """
    unknown = predict_language(texts, model).where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least_score))
    return texts.join(sent_if_small(unknown.select("doc_id").checkpoint()), "doc_id", "left_anti")
