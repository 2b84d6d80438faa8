import hashlib
import random
import re

import numpy as np

from loggerlake.llm.infilling import fit_rank_index, infilling_digests, infilling_texts, line_ends

SCHEMA = "doc_id bigint, text string, form int, n string"


def expected(doc_id, text):
    """The same cut made by plain string handling."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def made_up_texts():
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab é日😀\n\r\t") for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += ["\n" * 3000, "x" * 300_000 + "\n" + "y\n" * 4000 + "é" * 90_000, None, "", "\n", "a<S>b\nc", "a\n<P", "S>\n<<M", "a\r\nb"]
    return texts


def test_cuts_equal_plain_string_handling_and_texts_are_restored(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, 1, None) for i, t in enumerate(texts)], SCHEMA).repartition(2)
    cut = infilling_texts(rows)
    got = {r["doc_id"]: tuple(r)[1:] for r in cut.collect()}
    assert got == {i: expected(i, t) for i, t in enumerate(texts)}
    restored = {r["doc_id"]: r["restored_sha256"] for r in infilling_digests(cut).collect()}
    assert restored == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_index_is_exact_within_its_error_bound():
    rng = np.random.default_rng(2)
    offsets = np.cumsum(np.concatenate([rng.integers(0, 90, 20_000), [10**6], rng.integers(0, 5, 9_000), [0, 0]]))
    for error in (0, 3, 50, 32_000):
        index = fit_rank_index(offsets, error)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
        assert np.abs(index.residuals).max() <= error + 1
    assert len(index.starts) < 10


def test_line_ends_of_joined_texts():
    marks, begins = line_ends(np.frombuffer(b"a\nbc\n\nd", np.uint8), np.array([0, 5, 5, 7]))
    assert marks.tolist() == [0, 2, 5, 5, 5, 6, 7] and begins.tolist() == [0, 3, 4]


def test_rates_missing_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a\nb", 1, None), (1, "a\nb", 1, None), (1, "a\nb", 1, None)], SCHEMA)
    assert {r["form"] for r in infilling_texts(rows, rate_percent=0).collect()} == {"plain"}
    assert {r["form"] for r in infilling_texts(rows, spm_percent=0).collect()} == {"psm"}
    assert infilling_texts(rows).count() == 3 and infilling_texts(rows.limit(0)).collect() == []
