import random
import time

import numpy as np

from loggerlake.llm.corpus_queries import embedding_neighbours
from loggerlake.llm.page_text import main_text, page_blocks
from loggerlake.llm.url_templates import judge_urls
from loggerlake.llm.vector_search import nearest_vectors


def test_rules_judge_hosts_and_subdomains_by_the_longest_fit(spark):
    urls = {
        "http://a.Example.ORG/en/123?q=/es/": ("a.example.org", "/en/123", "example.org/en/1", "block"),
        "https://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "https://notexample.org/es/1#x": ("notexample.org", "/es/1", "org/", "allow"),
        "http://x.com/de/a://b": ("x.com", "/de/a://b", "com/de/", "block"),
        "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.org?y=/": ("x.org", "", None, None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "//x.org/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)] * 2, "page_id bigint, url string, host string")
    got = judge_urls(pages).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        host, path, rule, verdict = list(urls.values())[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0


def test_unruled_urls_follow_their_template(spark):
    rules_fit = [f"http://shop.com/de/{i}" for i in range(40)] + [f"http://news.com/fr/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate([*rules_fit, "http://shop.com/xx/5", "http://news.com/xx/5"])), "page_id bigint, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(pages).collect()}
    assert (verdicts[80], verdicts[81]) == ("block", "allow")


def test_variable_segments_become_wildcards_on_hosts_with_few_urls(spark):
    urls = ["http://s.com/de/first-title", "http://s.com/de/second-title/2", "http://s.com/fr/third-title", "http://s.com/fr/v12.html", "http://t.com/once"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r["page_id"]: r["template"] for r in judge_urls(pages).collect()}
    assert found == {0: "de/*", 1: "de/*/*", 2: "fr/*", 3: "fr/*", 4: "*"}


ARTICLE = "<article><h1>Title &amp; more</h1><p>First  <b>bold</b>\nline<br>next<script>var t='</p>'</script><p>Second &lt;b&gt; &am</p><div class='comments'><p>Nice!</p></div></article>"


def test_declared_article_is_kept_without_its_surroundings(spark):
    page = f"<head><title>No</title></head><body><nav>Menu</nav><div id=cookie-banner>Cookies</div>{ARTICLE}<footer>&copy; us"
    rows = [(1, "http://a.com/1", page), (2, None, None), (3, "", ""), (4, "http://a.com/4", "plain words"), (5, "x", "<p>" + "long " * 30_000)]
    got = {r["page_id"]: r for r in main_text(spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, text string")).collect()}
    assert got[1]["text"] == "Title & more\nFirst bold line next\nSecond <b> &am"
    assert (got[2]["text"], got[2]["n_chars"], got[3]["text"], got[4]["text"]) == ("", 0, "", "plain words")
    assert got[5]["n_chars"] == 5 * 30_000 - 1
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_unmarked_runs_repeated_on_a_host_go(spark):
    notice = "we value your privacy and use many small files to count visits"
    own = [" ".join(f"p{n}w{i}" for i in range(30)) for n in range(4)]
    pages = [(n, f"http://h.com/{n}", f"<div>{notice}</div><div>{text}</div>") for n, text in enumerate(own)]
    pages += [(9, "http://other.com/", f"<div>{notice}</div><p>alone</p>"), (10, "http://h.com/copy", f"<div>{own[0]}</div>")]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [got[n] for n in range(4)] == own
    assert got[9] == f"{notice}\nalone" and got[10] == own[0]


def test_repeated_runs_equal_brute_force(spark):
    """Pages of one host, put together from few shared and many own passages without marks."""
    rng = random.Random(12)
    shared = [" ".join(f"s{k}w{i}" for i in range(rng.randrange(5, 20))) for k in range(6)]
    pages = {}
    for n in range(25):
        blocks = [" ".join(f"p{n}b{k}w{i}" for i in range(rng.randrange(1, 30))) for k in range(3)] + rng.sample(shared, 2)
        blocks.append(f"p{n} " + " ".join(f"long{i}" for i in range(40)) if n % 5 == 0 else " ".join(f"own{n}w{i}" for i in range(45)))
        rng.shuffle(blocks)
        pages[n] = blocks
    streams = {n: " ".join(blocks).split() for n, blocks in pages.items()}
    holders = {}
    for n, words in streams.items():
        for i in range(len(words) - 7):
            holders.setdefault(tuple(words[i : i + 8]), set()).add(n)
    want = {}
    for n, words in streams.items():
        covered = {k for i in range(len(words) - 7) if len(holders[tuple(words[i : i + 8])]) > 1 for k in range(i, i + 8)}
        at, kept = 0, []
        for block in pages[n]:
            own = block.split()
            kept.append(" ".join(w for k, w in enumerate(own, at) if k not in covered))
            at += len(own)
        want[n] = "\n".join(filter(None, kept))
    rows = [(n, f"http://h.com/{n}", "".join(f"<div>{b}</div>" for b in blocks)) for n, blocks in pages.items()]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == want


def test_articles_stay_whole_whatever_other_pages_hold(spark):
    notice = "read more stories like this one in our weekly letter"
    pages = [(n, f"http://h.com/{n}", f"<article><h1>One title</h1><p>text {n}</p><p>{notice}</p><p>so <math>x = 1</math></p></article>") for n in range(9)]
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text(rows).collect()} == {n: f"One title\ntext {n}\n{notice}\nso x = 1" for n in range(9)}
    assert main_text(rows.limit(0)).collect() == []


def test_comment_articles_go():
    page = "<article class='post comments-open'><p>text</p><article class='comment' id=comment-7><p>no</p></article></article><article class='comment even'>no</article>"
    assert [b.text for b in page_blocks(page) if b.article and not b.aside] == ["text"]


def test_broken_markup_takes_linear_time():
    for text in ("<a " * 300_000, "<div>" * 100_000 + "</p>" * 100_000, "<title>" * 100_000, "<!x" * 300_000, "<a \"" * 200_000, "<div class=" * 90_000):
        started = time.monotonic()
        page_blocks(text)
        assert time.monotonic() - started < 10


def test_unclosed_elements_end_with_their_parent():
    texts = [b.text for b in page_blocks("<div><aside>ad</div><p>text") if not b.aside]
    assert texts == ["text"]


def test_names_of_layouts_do_not_hide_an_article():
    shown = lambda html: [b.text for b in page_blocks(html) if not b.aside]
    assert shown('<body class="single no-sidebar"><p>text</p></body>') == ["text"]
    assert shown('<body class="search"><p>text</p></body>') == ["text"]
    assert shown('<div class="elementor-widget-wrap"><p>text</p></div>') == ["text"]
    assert shown('<article class="post comments-open"><p>text</p></article>') == ["text"]
    assert shown('<div class="widget"><article><p>text</p><p class="share">no</p></article><p>no</p></div>') == ["text"]
    assert shown('<article>text</article><div id="comments"><article class="comment">no</article></div><div class="site-footer">no</div>') == ["text"]
    assert shown("<div id=ad-3>no</div><div id=cookie-banner>no</div><p>text</p>") == ["text"]


def test_recall_against_brute_force(spark, root):
    table = spark.read.parquet(f"{root}/embeddings.parquet").toPandas()
    ids, x = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    found = embedding_neighbours(spark, root).toPandas()
    hits = 0
    for query_id, near in found.groupby("query_id"):
        distance = np.sqrt(((x - x[ids == query_id][0]) ** 2).sum(axis=1))
        distance[ids == query_id] = np.inf
        assert len(near) == 10 and np.allclose(near.sort_values("rank")["score"], [distance[ids == v][0] for v in near.sort_values("rank")["vec_id"]])
        hits += len(set(near["vec_id"]) & set(ids[np.lexsort((ids, distance))[:10]]))
    assert hits >= 0.9 * len(found)


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (10, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, rank int")
    got = [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in nearest_vectors(table, every=100, k=2).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert len(nearest_vectors(table, every=100, k=10).collect()) == 3
    assert nearest_vectors(table.limit(0)).count() == 0
