"""Credentials in texts: patterns propose candidates, a random forest rejects false ones.

The forest sees a candidate's length, how its characters follow each other, how
much of it consists of words of the same text, whether it is part of a path or
address, what words stand before it, and whether it has the form of a known
kind of credential. It is trained on labelled findings. Where none were
reviewed by hand, candidates whose surroundings settle the matter serve as
such (see ``label_by_context``), together with generated examples of every
form, so that a form which is rare in the texts is known all the same.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlake.llm.word_runs import sent_if_small

FEATURES = (
    "length",
    "digits",
    "capitals",
    "hexadecimal",
    "changes",
    "distinct",
    "surprise",
    "in_words",
    "in_path",
    "assigned",
    "quoted",
    "credential_word",
    "known_form",
)
#: Labelled findings that the forest is fitted on at most, of each kind.
FINDINGS_PER_KIND = 5_000
REPLACEMENT = "[secret]"

#: Forms that only credentials have: passwords in URLs, values sent as a bearer's, private keys, and keys with their issuer's prefix.
_KNOWN = re.compile(
    r"""://[^\s:/@"']*+:([^\s/"']+)@"""
    r"""|\b[Bb](?:earer|EARER)\s+(?=[A-Za-z_+/=.~-]*+[0-9])([\w+/=.~-]{8,})"""
    r"""|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:((?:(?!-----)[\s\S]){16,}+)(?=-----END)|\s*([A-Za-z0-9+/=]{16,}+(?:\s+[A-Za-z0-9+/=]{16,}+)*+))"""
    r"""|(?<![A-Za-z0-9])((?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[oprsu]_[A-Za-z0-9]{30,}|github_pat_\w{30,}|glpat-[\w-]{20,}|xox[abeprs]-[\w-]{10,}"""
    r"""|[rs]k_(?:live|test)_\w{16,}|sk-(?=[A-Za-z_-]{0,400}[0-9])[\w-]{20,}|AIza[\w-]{35}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}(?:\.[\w-]*)?)"""
)
#: A part of a value without quotes: it ends at a space, the next name, or punctuation before a space.
_BARE = r"""(?:(?![&,;](?:[\w.-]{0,40}[=:]|\s|\Z)|[.,;)\]}>]{1,9}(?:\s|\Z))[^\s"'=:>]|(?<=[^\s=:>])[=:>])"""
#: A value's first characters. ``_REST`` finds where longer ones end, so that a run with many signs is not read again from each.
_FIRST = 200
#: What follows ``=`` or ``:``, in quotes or up to a space or the next name.
_GIVEN = re.compile(
    rf"""[=:](?=>?[ \t]{{0,4}}(?:(?i:bearer|basic|token)[ \t]+)?(?:"([^"\n]{{{_FIRST}}}|[^"\n]{{4,}}(?="))|'([^'\n]{{{_FIRST}}}|[^'\n]{{4,}}(?='))"""
    r"""|(?!//|[A-Za-z_][\w.]*[(\[]|(?:self|this)\.|(?i:none|null|true|false)\b)"""
    rf"""({_BARE}{{4,{_FIRST}}})))"""
)
_REST = (re.compile(r"""[^"\n]*+(?=")"""), re.compile(r"""[^'\n]*+(?=')"""), re.compile(rf"{_BARE}*+"))
#: Long runs of token characters with a digit.
_LONG = re.compile(r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]*+[0-9])[A-Za-z0-9_+/.-]{16,}={0,2}")
_BEFORE = re.compile(r"""([\w.-]*)["']?\s*([=:]?)>?\s*(?:(?i:bearer|basic|token)\s+)?(["']?)$""")
_CREDENTIAL = re.compile(
    r"(?i)token|secret(?!ar)|passw|passphrase|pass(?![a-z])|pwd|(?:api|access|account|private|encryption|signing).?key|credential|bearer|auth(?!or(?!i[sz]))"
)
_ADDRESS = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
_LINE_END = re.compile(r"[ \t]*(?:[\r\n]|\Z)")
_WORD = re.compile(r"[^\W\d_]{4,}")
_LETTERS_ONLY, _SPACE, _DIGIT = re.compile(r"[^\W\d_]+"), re.compile(r"\s"), re.compile(r"\d")


def _character_kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _is_proposed(text: str, start: int, end: int, nested: bool) -> bool:
    """Whether a value given to a name may be a credential: by its name, or as a longer value that is quoted or has a digit.

    A value ``nested`` in a long one needs a name, as the long one was judged by its characters.
    """
    name, sign, quote = _BEFORE.search(text[max(0, start - 40) : start]).groups()
    if _CREDENTIAL.search(name):
        prose = sign == ":" and not quote and _LETTERS_ONLY.fullmatch(text, start, end)
        return not prose or bool(_LINE_END.match(text, end))
    if nested or end - start < 8 or _SPACE.search(text, start, end):
        return False
    return bool(quote) or bool(_DIGIT.search(text, start, end))


def _given_values(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of every whole value that follows a sign, and whether it lies within a long one before it."""
    long_end = 0
    for found in _GIVEN.finditer(text):
        kind = found.lastindex - 1
        start, end = found.span(found.lastindex)
        nested = kind == 2 and start < long_end
        if nested:
            end = long_end
        elif end - start >= _FIRST:
            rest = _REST[kind].match(text, end)
            if rest is None:  # the quote is not closed on its line
                continue
            end = rest.end()
            long_end = end if kind == 2 else long_end
        yield start, end, nested


def candidate_spans(text: str) -> list[tuple[int, int, bool]]:
    """Start, end and whether the form is a known one, of all candidates in order; none overlap."""
    spans = [(*m.span(m.lastindex), True) for m in _KNOWN.finditer(text)]
    spans += [(a, b, False) for a, b, nested in _given_values(text) if _is_proposed(text, a, b, nested)]
    spans += [(*m.span(), False) for m in _LONG.finditer(text)]
    if len(spans) < 2:
        return spans
    taken, kept = bytearray(len(text)), []
    for a, b, known in spans:
        if taken.find(1, a, b) < 0:
            taken[a:b] = b"\x01" * (b - a)
            kept.append((a, b, known))
    return sorted(kept)


def _is_in_path(text: str, start: int, end: int, assigned: bool, credential: bool) -> bool:
    """Whether ``text[start:end]`` is a path, or part of a URL or mail address; a credential's value may have slashes inside."""
    value = text[start:end]
    slashes = value.count("/")
    in_url = "://" in value or (not assigned and "://" in re.split(r"\s", text[max(0, start - 40) : start])[-1])
    is_path = value.startswith(("/", "./", "../", "~/")) or (slashes > 1 and len(value) < 16 * slashes and not (assigned and credential))
    return in_url or is_path or bool(_ADDRESS.fullmatch(value)) or "@" in (text[start - 1 : start], text[end : end + 1])


def describe(text: str, start: int, end: int, words: set[str], known: bool = False) -> list[float]:
    """The ``FEATURES`` of the candidate ``text[start:end]``; ``words`` are those of the text elsewhere."""
    value, before = text[start:end], text[max(0, start - 40) : start]
    n = len(value)
    kinds = [_character_kind(c) for c in value]
    counts = np.unique(list(value), return_counts=True)[1] / n
    name, sign, quote = _BEFORE.search(before).groups()
    credential = bool(_CREDENTIAL.search(name or before[-20:]))
    parts = [w for w in _WORD.findall(value) if w.lower() in words]
    return [
        float(min(n, 200)),
        kinds.count(0) / max(1, n - kinds.count(3)),
        kinds.count(2) / n,
        float(all(c in "0123456789abcdefABCDEF" for c in value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        len(counts) / n,
        float(-(counts * np.log2(counts)).sum()),
        sum(map(len, parts)) / n,
        float(not known and _is_in_path(text, start, end, bool(sign), credential)),
        float(bool(sign)),
        float(bool(quote)),
        float(credential),
        float(known),
    ]


def described_candidates(text: str) -> list[tuple[int, int, list[float]]]:
    """Start, end and ``FEATURES`` of every candidate in a text."""
    spans = candidate_spans(text)
    if not spans:
        return []
    outside = "".join(text[a:b] for a, b in zip([0, *(e for _, e, _ in spans)], [*(s for s, _, _ in spans), len(text)], strict=True))
    words = {w.lower() for w in _WORD.findall(outside)}
    return [(a, b, describe(text, a, b, words, known)) for a, b, known in spans]


def candidates(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end`` (characters from 0) and ``features`` of every candidate in every whole text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                rows.extend((doc_id, *found) for found in described_candidates(text.as_py() or ""))
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "end", "features"])

    columns = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(find, "doc_id bigint, start bigint, end bigint, features array<double>")


def label_by_context(found: DataFrame) -> DataFrame:
    """``features`` and ``label`` of candidates that their surroundings settle.

    A value of a known form is a secret (1), and so is one given to a name such
    as ``token`` or ``password`` that isn't made of words. A bare number, a part
    of a path or address, and a value that consists of the text's words are
    none (0). All others stay open, as they may be either.
    """
    feature = {name: F.element_at("features", i + 1) for i, name in enumerate(FEATURES)}
    wordy = feature["in_words"] > 0.5
    named = (feature["assigned"] == 1) & (feature["credential_word"] == 1)
    plain = wordy | (feature["in_path"] == 1)
    label = F.when(feature["known_form"] == 1, 1.0).when(plain, 0.0).when(named, 1.0).when(feature["digits"] == 1, 0.0)
    return found.select("features", label.alias("label")).where("label IS NOT NULL")


#: Surroundings of generated examples. ``@`` is the value; the first letter says what it is made of, see ``example_findings``.
_SECRET_FORMS = (
    *("h API_KEY=@", "m access_token: @", "p password: @", "p DB_PASSWORD=@", "p the pwd=@ was set", 'p "password": "@"', "h token = '@'", 'm secret: "@"'),
    *("m Authorization: Bearer @", "h sent with Bearer @ again", "m Authorization: Basic @", "p postgres://app:@@db/main", "p see https://me:@@host.org/a"),
    *("u the key AKIA@ is used", "m ghp_@", "m with sk-@ as key", "m http://host.org/list?api_key=@&page=2"),
)
_OTHER_FORMS = (
    *("d number @ of", "d id: @", "h commit @ was", "h sha256:@", "h checksum = @", "i request id=@", "i @ is its id", "d at /usr/share/lib@/data/file"),
    *("d https://host.org/news/@/page", "w version = @", "w the file @ holds", "w name: @", 'w class="@"', "p user: @", "p host=@"),
    *('p title: "@"', "d write to someone@@mail5.example.com"),
)
_LETTERS, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"


def example_findings(of_each: int = 30) -> list[tuple[list[float], float]]:
    """``features`` and ``label`` of generated values in every surrounding; always the same ones."""
    rng = random.Random(23)
    draw = lambda characters, n: "".join(rng.choices(characters, k=n))
    make = {
        "h": lambda: draw(_DIGITS + "abcdef", rng.choice((32, 40, 64))),
        "m": lambda: draw(_LETTERS + _LETTERS.upper() + _DIGITS, rng.randrange(36, 60)),
        "p": lambda: draw(_LETTERS, rng.randrange(2, 7)).title() + draw(_DIGITS + "!$_", rng.randrange(1, 4)) + draw(_LETTERS + _DIGITS, rng.randrange(3, 8)),
        "u": lambda: draw(_LETTERS.upper() + _DIGITS, 16),
        "d": lambda: draw(_DIGITS, rng.randrange(8, 20)),
        "i": lambda: "-".join(draw(_DIGITS + "abcdef", n) for n in (8, 4, 4, 4, 12)),
        "w": lambda: "".join(draw(_LETTERS, rng.randrange(3, 8)) + rng.choice("_-.") for _ in range(3)) + draw(_DIGITS, 2),
    }
    examples = []
    for forms, label in ((_SECRET_FORMS, 1.0), (_OTHER_FORMS, 0.0)):
        for form in forms * of_each:
            text = form[2:].replace("@", make[form[0]](), 1)
            examples.extend((features, label) for _, _, features in described_candidates(text))
    return examples


def fit_forest(
    labelled: DataFrame, findings_per_kind: int = FINDINGS_PER_KIND, examples: DataFrame | None = None
) -> RandomForestClassificationModel | float:
    """Train on ``features`` and ``label`` (0 or 1) of labelled findings.

    Of either kind at most about ``findings_per_kind`` are used, chosen by a
    hash of their features, and all ``examples``, which are of both kinds. If
    there are none and only one kind occurs, its label is the answer for every
    candidate; without any finding that is 0.
    """
    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2 and examples is None:
        return float(next(iter(sizes), 0.0))
    share = F.when(F.col("label") == 1, findings_per_kind / sizes.get(1.0, 1)).otherwise(findings_per_kind / sizes.get(0.0, 1))
    sample = labelled.where(F.pmod(F.xxhash64("features"), F.lit(1_000_000)) < share * 1_000_000)
    if examples is not None:
        sample = sample.unionByName(examples)
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=20, maxDepth=6, seed=11)
    return forest.fit(sample.select(array_to_vector("features").alias("vector"), "label").coalesce(4))


def judge_candidates(found: DataFrame, forest: RandomForestClassificationModel | float) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``score`` (0 to 1) and ``is_secret`` of every candidate."""
    if isinstance(forest, float):
        scored = found.withColumn("score", F.lit(forest))
    else:
        scored = forest.transform(found.withColumn("vector", array_to_vector("features"))).withColumn(
            "score", vector_to_array("probability").getItem(1)
        )
    return scored.select("doc_id", "start", "end", "score", (F.col("score") > 0.5).alias("is_secret"))


def secret_findings(texts: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of every text with its verdict: see ``judge_candidates``.

    ``labelled`` holds reviewed findings (``features``, ``label``); without
    them, candidates are labelled by context and examples added. Null and empty texts have no
    candidates. Only ``doc_id`` and ``text`` are read; repeated rows stay.
    """
    found = candidates(texts).checkpoint()
    if labelled is not None:
        return judge_candidates(found, fit_forest(labelled))
    examples = texts.sparkSession.createDataFrame(example_findings(), "features array<double>, label double")
    return judge_candidates(found, fit_forest(label_by_context(found), examples=examples))


def without_secrets(texts: DataFrame) -> DataFrame:
    """``texts`` with every secret in ``text`` replaced and ``n_chars`` counted anew where something was replaced.

    All rows stay. ``doc_id`` should be unique.
    """
    spans = "_".join(["spans", *texts.columns])  # no column of texts can have this name
    secret = secret_findings(texts).where("is_secret").groupBy("doc_id")
    found = secret.agg(F.sort_array(F.collect_set(F.struct("start", "end")), asc=False).alias(spans)).checkpoint()

    def replaced(text: Column, span: Column) -> Column:
        return F.overlay(text, F.lit(REPLACEMENT), (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))

    untouched = F.col(spans).isNull()
    cleaned = F.when(untouched, F.col("text")).otherwise(F.aggregate(spans, F.col("text"), replaced))
    joined = texts.join(sent_if_small(found), "doc_id", "left").withColumn("text", cleaned)
    if "n_chars" in texts.columns:
        length = F.length("text").cast(dict(texts.dtypes)["n_chars"])
        joined = joined.withColumn("n_chars", F.when(untouched, F.col("n_chars")).otherwise(length))
    return joined.select(*texts.columns)
