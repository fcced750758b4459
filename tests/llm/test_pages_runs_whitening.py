"""Main texts of pages, periodic runs and whitened vectors. All pages, texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapmart.llm import periodic, queries, styletree, whitening

WORDS = "the river runs past an old mill where two brothers kept bees and sold honey to travellers on the northern road".split()


def sentence(words: int = 12) -> str:
    return " ".join(random.choices(WORDS, k=words))


# ------------------------------------------------------------------ main text

ARTICLES = {
    "<p>One  &amp;\n two<br>three<p><b>Four</b> f<i>iv</i>e</article><p>after": "One & two three\nFour five\nafter",
    "<script>x = '<p>no</p>'</script><style>p{}</style><p>Text<!-- <p>no --> goes on</p>": "Text goes on",
    "<article><h1>Title</h1><p>Body <span class='ad'>buy</span> text</p><div class='reader-comments'><p>First!</p></div></article>": "Title\nBody text",
    "<body class='has-sidebar'><header>Site</header><main><header><h1>T</h1></header>A<aside>B</aside></main><footer>C</footer>": "T\nA",
    "<article><p>Words</p><article><p>A reader's answer</p></article></article>": "Words",
    "<div hidden>no</div><ul><li>one<li>two<ul><li>three</ul></ul><form>no <input> no</form><p>cut <a hre": "one\ntwo\nthree\ncut",
    "1 < 2 &nbsp; &eacute;&#233; &unknown; &lt;b&gt;": "1 < 2 éé &unknown; <b>",
    "<nav><a href='/'>Home</a></nav>": "",
    "": "",
}


@pytest.mark.parametrize("html", ARTICLES)
def test_blocks_of_a_page(html):
    assert "\n".join(block[3] for block in styletree.Page(html).found) == ARTICLES[html]


def test_templates_are_removed(spark):
    random.seed(4)
    rows, want = [], {}
    for i in range(60):
        texts = [sentence() for _ in range(4)]
        site = f"http://site{i % 2}.example.org/{i}"
        # No element says what it is: only the pages' likeness shows the template.
        menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in WORDS[:4])
        body = "".join(f"<p>{t}</p>" for t in texts)
        rows.append((i, site, f"<div class='x1'><ul>{menu}</ul></div><div class='x2'>{body}<p>Read on in our shop.</p></div><div class='x3'>All rights reserved</div>"))
        want[i] = "\n".join(texts)
    # Copies of one article stay whole, and a page of a small host is judged by the tree of all pages.
    for i in range(60, 90):
        rows.append((i, "http://copies.example.org/", f"<article><h1>Bees</h1><p>Two brothers kept bees.</p></article><div>{i}</div>"))
        want[i] = f"Bees\nTwo brothers kept bees.\n{i}"
    rows += [(90, None, None), (91, "nowhere", ""), (92, "http://small.example.org", "<div class='x3'>All rights reserved</div><p>Few words")]
    want |= {90: "", 91: "", 92: "Few words"}
    pages = spark.createDataFrame([(*row, "clash", 1) for row in rows], "page_id long, url string, html string, site string, low int")
    found = styletree.main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    assert {r["page_id"]: r["text"] for r in found.collect()} == want
    assert styletree.main_text(pages.limit(0)).count() == 0


# ------------------------------------------------------------------ periodic runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every period is tried from every place; the smallest period of a stretch counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)]
        start = 0
        while start < len(same):
            end = start
            while end < len(same) and same[end]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((*stretch, period) for stretch, period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    random.seed(8)
    texts = [None, "", " \t ", "a", "a a a a a", "a a a a a a", "a a a\x0ba", "x " + "a b c " * 5 + "a", "same " * 9, "same " * 9]
    for _ in range(300):
        words = [str(random.randrange(random.choice([1, 2, 3, 9]))) for _ in range(random.randint(0, 70))]
        begin, period = random.randrange(len(words) + 1), random.randint(1, 12)
        texts.append(" ".join(words[:begin] + (words[begin : begin + period] * 30)[: len(words)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["found"] for r in docs.select("doc_id", periodic.periodic(F.col("text")).alias("found")).collect()}
    digests = {r["doc_id"]: r for r in queries.run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(run) for run in rows[i]["runs"]] == runs
        kept = [w for at, w in enumerate(words) if not any(s + p <= at < s + n for s, n, p in runs)]
        assert rows[i]["collapsed"] == " ".join(kept)
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None, None, None))
        got = digests[i]
        assert (got["n_runs"], got["start"], got["length"], got["period"]) == (len(runs), *best)
        assert got["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert got["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert got["collapsed_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()


def test_a_long_periodic_text_is_one_run():
    words = [str(i % 7919).encode() for i in range(100_000)]
    assert periodic.block_runs([words]) == [[(0, 100_000, 7919)]]


# ------------------------------------------------------------------ whitening


def test_whitening_equals_plain_numpy(spark):
    random = np.random.default_rng(2)
    values = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) + 40).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)] + [(7, values[7].tolist(), "again")]
    odd = [(400, None, ""), (401, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (402, [float("inf")] * 6, ""), (403, [1.0], ""), (404, [], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string")
    found = whitening.whitened(table, components=4).orderBy("vec_id", "component").collect()
    grid = np.floor(np.array([r[1] for r in rows], np.float64) * 64).astype(int)
    count = len(grid)
    assert len(found) == 4 * count and {r["n"] for r in found} == {count}
    variances, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    order = np.argsort(-variances)[:4]
    want = (grid - grid.mean(0)) @ directions[:, order] / np.sqrt(variances[order])
    by_row = {i: want[i] for i in range(count)}
    apart = ((count * grid - grid.sum(0)) ** 2).sum(1)
    for r in found:
        c = r["component"] - 1
        assert abs(r["whitened"]) == pytest.approx(abs(by_row[r["vec_id"]][c]), abs=1e-9)
        assert int(r["deviation"]) == apart[r["vec_id"]]
        assert r["explained"] == pytest.approx(variances[order[c]] / variances.sum())
        assert r["identity_error"] < 1e-9


def test_degenerate_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    assert whitening.whitened(spark.createDataFrame([], kind)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0])] * 3, kind)).count() == 0
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 0.5])], kind)
    assert {int(r["deviation"]) >= 0 for r in whitening.whitened(huge).collect()} == {True}
