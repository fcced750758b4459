"""The text operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from snapmart.llm import bpe, crf, decontaminate, licenses, likelihood, quality, queries, simhash, surrogates, urls, vectors

WORDS = "the river runs past an old mill where two brothers kept bees and sold honey to travellers on the northern road".split()
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def documents(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], SCHEMA).withColumn("row", F.lit("x"))


# ------------------------------------------------------------------ tokens

ODD = [None, "", " ", "a", "it's  two\n\n lines \t", "ünï ©ode 中文 😀", "<|endoftext|>", "x" * 900, "a" * 30 + " " * 90 + "b's " * 60, "same", "same"]


def test_tokens_equal_the_library_and_round_trip(spark, ranks):
    random.seed(3)
    long = ["".join(random.choices("ab 's're\n12é-", k=700)) for _ in range(30)]
    rows = bpe.encode(documents(spark, ODD + long), ranks, chunk=100, overlap=30).withColumn("back", bpe.decoded(F.col("token_ids"), ranks)).collect()
    assert len(rows) == len(ODD + long)
    for r in rows:
        assert r["token_ids"] == bpe.encoding(ranks).encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()
        assert r["row"] == "x"


def test_digests(spark, ranks):
    row = queries.token_digests(documents(spark, ["two words"]).drop("row"), ranks).first()
    ids = bpe.encoding(ranks).encode_ordinary("two words")
    assert row["n_tokens"] == len(ids)
    assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert row["decoded_sha256"] == hashlib.sha256(b"two words").hexdigest()


# ------------------------------------------------------------------ near-duplicates


def plain_fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    random.seed(5)
    texts = [None, "", "  ", "One", "one", "Two words"]
    for _ in range(12):
        base = random.choices(WORDS, k=150)
        texts += [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, random.randint(1, 60), 7)]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert sorted(r["doc_id"] for r in simhash.one_of_each(documents(spark, texts)).collect()) == sorted(set(group))


def test_one_row_of_each_group_whatever_its_key(spark):
    random.seed(12)
    one, two, three, four = (" ".join(random.choices(WORDS, k=60)) for _ in range(4))
    rows = [(1, one), (1, two), (None, three), (None, four), (None, one), (7, two), (2, three), (None, four)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, one), (1, two), (2, three), (0, four)])


def test_small_tiles_find_the_same_links(spark):
    rng = np.random.default_rng(1)
    start = rng.integers(0, 2**63, 8, dtype=np.uint64)
    prints = np.unique(np.concatenate([start ^ np.uint64(1 << int(b)) for b in range(0, 60, 7)])).view(np.int64)
    df = spark.createDataFrame([(int(x),) for x in prints], "fingerprint long")
    roots = {tile: sorted(map(tuple, simhash.components(simhash.links(df, 3, tile)).collect())) for tile in (4, 1000)}
    assert roots[4] == roots[1000]
    assert len({r for _, r in roots[4]}) == len(start)


# ------------------------------------------------------------------ decontamination


def slow_tiles(a, b, least):
    """Greedy string tiling by its definition: mark the longest common run of unmarked words, again and again."""
    a, b, out = list(a), list(b), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and a[i + n] is not None and b[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return sum(out)
        out.append(n)
        a[i : i + n] = b[j : j + n] = [None] * n


def test_tiles_cover_what_the_definition_covers():
    random.seed(2)
    for _ in range(60):
        item = random.choices(range(1, 30), k=25)
        text = [*random.choices(range(1, 30), k=5), *item[12:], *random.choices(range(1, 30), k=3), *item[:12]]
        assert sum(t[2] for t in decontaminate.tiles(np.array(item), np.array(text), 4)) == slow_tiles(item, text, 4)


def test_reordered_passages_are_found(spark):
    item = " ".join(WORDS)
    turned = " ".join(WORDS[11:]) + ". Then, " + " ".join(WORDS[:11]).upper()
    texts = [None, "", f"Before {item} after", turned, " ".join(WORDS[:9]), " ".join(reversed(WORDS))]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found) == [(2, 7, 1.0), (3, 7, 1.0)]
    assert decontaminate.without_benchmark(documents(spark, texts), benchmark).count() == 4
    assert decontaminate.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


# ------------------------------------------------------------------ personal data

KEY = b"key of the test"


def test_surrogates_are_distinct_and_steady():
    ids = [f"{n:04d}" for n in range(3000)]
    made = [surrogates.surrogate("ssn", x, KEY) for x in ids]
    assert len(set(made)) == len(ids) and not any(a == b for a, b in zip(ids, made, strict=True))
    assert made[5] == surrogates.surrogate("ssn", ids[5], KEY) != surrogates.surrogate("ssn", ids[5], b"other")
    names = surrogates.GIVEN_NAMES[0]
    assert sorted(surrogates.surrogate("name", n, KEY) for n in names) == sorted(names)


def test_masked_text_keeps_its_form(spark):
    text = "Mrs Anna Meyer (a.meyer@shop.example.org, +1 (017) 555-7713) paid with 4111 1111 1111 1111 from 192.168.0.7. Meyer thanks."
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "Nothing here, 12 eggs."), (5, text)], SCHEMA).select("doc_id", surrogates.mask(F.col("text"), KEY).alias("m")).collect()
    one, null, empty, plain, again = (r["m"] for r in sorted(rows))
    for secret in ("Anna", "Meyer", "a.meyer", "555-7713", "4111 1111", "192.168.0.7"):
        assert secret not in one["text"]
    assert len(one["text"]) == len(text) + len(one["text"].split(" from ")[1]) - len(text.split(" from ")[1]) + len(one["text"].split(" (")[0]) - len("Mrs Anna Meyer")
    assert again == one and null["text"] is None and empty["text"] == "" and plain["text"] == "Nothing here, 12 eggs."
    card = next(e["surrogate"] for e in one["entities"] if e["kind"] == "card")
    assert surrogates.luhn(card) and all(one["text"][e["start"] :].startswith(e["surrogate"]) for e in one["entities"])


def test_national_phone_numbers_and_names_beyond_titles():
    for secret in ("415-555-0132", "415.555.0132", "1-415-555-0132", "020 7946 0958", "030/1234567", "01 23 45 67 89"):
        made, found = surrogates.mask_text(f"Call {secret} today.", KEY)
        assert secret not in made and [e["kind"] for e in found] == ["phone"] and len(made) == len(f"Call {secret} today.")
    for text in ("On 01-22-2020 and 2020-01-22 there were 12 345 678 of 001 002 003 004.", "New York and Machine Learning"):
        assert surrogates.mask_text(text, KEY) == (text, [])
    # People made up for the test.
    for text in ("We met Priya Sharma there.", "My name is Xiulan Zhou.", "Xiulan Zhou <xz@shop.example.org> wrote.", "Ask Xiulan Zhou: xiulan.zhou@shop.example.org"):
        made, _ = surrogates.mask_text(f"{text} Thanks.", KEY)
        assert not any(name in made for name in ("Priya", "Sharma", "Xiulan", "Zhou")) and made.endswith(" Thanks.")


def test_names_with_and_without_gendered_endings_never_meet():
    random.seed(3)
    letters = lambda n: "".join(random.choice("bcdfgklmnprst" if i % 2 else "aeiou") for i in range(n))
    names = sorted({(letters(random.choice((1, 2, 3))) + random.choice(("", "ova", "ov", "ska", letters(3)))).capitalize() for _ in range(4000)} | {"Petrova", "Febgimu"})
    names = [n for n in names if len(n) > 1]
    made = [surrogates.surrogate("name", n, KEY) for n in names]
    assert len(set(made)) == len(names)


def test_one_phone_number_in_several_layouts():
    digits = lambda kind: "".join(c for c in surrogates.surrogate("phone", kind, KEY) if c.isdigit())
    ways = ("+1 415-555-0132", "+14155550132", "415-555-0132", "(415) 555-0132", "1-415-555-0132")
    assert len({digits(x)[-10:] for x in ways}) == 1 and digits(ways[0]) == digits(ways[1]) != "14155550132"
    assert digits("+44 20 7946 0958")[2:] == digits("020 7946 0958")[1:] == digits("+44 (0)20 7946 0958")[3:]


def test_account_numbers_stay_valid():
    made = surrogates.surrogate("iban", "DE89 3704 0044 0532 0130 00", KEY)
    assert made != "DE89 3704 0044 0532 0130 00" and surrogates.iban_rest(made.replace(" ", "")) == 1 and made[4] == " "
    assert surrogates.surrogate("iban", "DE89370400440532013000", KEY) == made.replace(" ", "")
    wrong = surrogates.surrogate("iban", "DE88370400440532013000", KEY)
    assert surrogates.iban_rest(wrong) != 1 and wrong != made.replace(" ", "")


def test_common_names_and_texts_with_many_names():
    # People made up for the test.
    for name in ("Mark Wilson", "Grace Turner", "Tom Baker"):
        made, _ = surrogates.mask_text(f"We met {name} there. {name.split()[1]} spoke.", KEY)
        assert not any(w in made for w in name.split())
    family = lambda i: "B" + "".join("abcdefghij"[int(c)] for c in f"{i:05d}")
    text = "\n".join(f"Maria {family(i)} came and {family(i)} went." for i in range(8000))
    start = time.process_time()
    made, found = surrogates.mask_text(text, KEY)
    assert len(found) == 16_000 and time.process_time() - start < 60
    lines = [line.split() for line in made.split("\n")]
    assert all(x[1] == x[4] for x in lines) and len({x[1] for x in lines}) == 8000


# ------------------------------------------------------------------ languages, quality


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(4)
    weights, change = rng.normal(size=(crf.FEATURES, 2)), np.exp(rng.normal(size=(2, 2)))
    model, words = crf.Field(["a", "b"], weights, change, frozenset()), ["one", "two", "three", "four", "one"]
    score = np.exp(np.array([weights[crf.features(w, set())].sum(0) for w in words]))
    total = np.zeros((len(words), 2))
    for code in range(2 ** len(words)):
        path = [code >> i & 1 for i in range(len(words))]
        p = change.sum(0)[path[0]] * np.prod([score[i, x] for i, x in enumerate(path)]) * np.prod([change[x, y] for x, y in zip(path, path[1:], strict=False)])
        total[range(len(words)), path] += p
    assert np.allclose(model.label([words])[0], total / total.sum(1, keepdims=True), atol=1e-4)
    long = (words * 40)[:190]
    forward, backward = crf.messages(np.array([np.exp(weights[crf.features(w, set())].sum(0)) for w in long])[:, None], change)
    both = (forward * backward)[:, 0]
    assert np.allclose(model.label([[], long, words])[1], both / both.sum(1, keepdims=True), atol=1e-4)


def test_languages_of_held_out_documents(spark, data_dir):
    rows = queries.document_languages(spark, f"{data_dir}/sf0.001")
    truth = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "lang")
    held = rows.where("held_out").join(truth, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.95 * len(held)


def test_text_without_letters_and_switching_text(spark):
    random.seed(1)
    german = "der fluss und die alte mühle stehen noch immer nördlich von hier zwischen wiesen wäldern".split()
    docs = spark.createDataFrame([(lang, " ".join(random.choices(words, k=60))) for _ in range(20) for lang, words in (("en", WORDS), ("de", german))], "lang string, text string")
    model = crf.fit(docs)
    texts = [None, "", "12 + ²", " ".join(WORDS), " ".join(WORDS[:12] + german[:12])]
    found = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(crf.identify(F.col("text"), model)).collect()]
    assert [r["lang"] for r in found[:4]] == ["und", "und", "und", "en"] and found[0]["score"] == 0
    assert [r["lang"] for r in found[4]["runs"]] == ["en", "de"]
    assert crf.with_known_language(documents(spark, texts), model).count() == 2
    assert crf.fit(docs.limit(0)).languages == ["und"]


def test_text_in_three_languages_is_kept(spark):
    spoken = {"en": WORDS, "de": "der fluss und die alte mühle stehen noch immer nördlich zwischen wiesen wäldern".split(), "fr": "une rivière coule près du vieux moulin où deux frères élevaient leurs abeilles".split()}
    random.seed(5)
    docs = spark.createDataFrame([(lang, " ".join(random.choices(words, k=60))) for _ in range(20) for lang, words in spoken.items()], "lang string, text string")
    mixed = " ".join(w for words in spoken.values() for w in words[:12])
    model = crf.fit(docs)
    assert documents(spark, [mixed]).select(crf.identify(F.col("text"), model)["score"]).first()[0] < 0.5
    assert crf.with_known_language(documents(spark, [mixed, "12"]), model).count() == 1


def test_rare_languages_and_short_texts_are_learnt(spark):
    random.seed(6)
    rare, short = "der fluss und die alte mühle stehen noch immer nördlich".split(), "une rivière coule près du vieux moulin".split()
    rows = [("en", " ".join(random.choices(WORDS, k=40))) for _ in range(3000)]
    rows += [("de", " ".join(random.choices(rare, k=40))) for _ in range(2)] + [("fr", " ".join(random.choices(short, k=6))) for _ in range(9)]
    model = crf.fit(spark.createDataFrame(rows, "lang string, text string"), sample=40)
    assert model.languages == ["de", "en", "fr"]
    found = documents(spark, [" ".join(rare), " ".join(WORDS), " ".join(short)]).orderBy("doc_id").select(crf.identify(F.col("text"), model)["lang"]).collect()
    assert [r[0] for r in found] == ["de", "en", "fr"]


def test_quality_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = queries.document_quality(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_quality_without_labels(spark):
    docs = documents(spark, [None, "", "text"])
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality.score(F.col("text"), model)).collect()} == {0.5}


# ------------------------------------------------------------------ licenses, URLs


def test_licenses(spark):
    texts = [None, "", "Code here.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC 7.3.", "He lost his driving licence on the way to town last year."]
    found = licenses.scan(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["license"], r["start"]) for r in found) == [(2, "MIT", 11), (3, "CC-BY-NC-4.0", 0)]


def test_licenses_in_other_words():
    known = tuple(licenses.TEMPLATES.items())
    for text, name in {
        "This software is licensed under the MIT License.": "MIT",
        "This file is distributed under the MIT license.": "MIT",
        "All of our own source code here is licensed under the Apache License, Version 2.0, unless noted.": "Apache-2.0",
        "The photos in this long report are licensed under CC BY-SA 4.0 by their authors.": "CC-BY-SA-4.0",
        "You may copy the manual under the GNU General Public License, version 2 if you like.": "GPL-2.0",
    }.items():
        assert [n["license"] for n in licenses.notices(text, known)] == [name], text
    for text in ("This file is not licensed under the MIT license.", "Our tools are all licensed under the Apache License, Version 1.1.", "He wrote a book about the MIT License and its history."):
        assert licenses.notices(text, known) == [], text


FREE = "This {kind} is free software{stop} you can redistribute it and/or modify\nit under the terms of the GNU {name}General Public License as published by\nthe Free Software Foundation{then} either version {version} of the License, or\n(at your option) any later version."
CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_related_licenses_and_wrapped_notices():
    known = tuple(licenses.TEMPLATES.items())
    for text, name in {
        FREE.format(kind="program", stop=":", name="", then=",", version="3"): "GPL-3.0",
        FREE.format(kind="program", stop=";", name="", then=";", version="2"): "GPL-2.0",
        FREE.format(kind="program", stop=":", name="Affero ", then=",", version="3"): "AGPL-3.0",
        FREE.format(kind="library", stop=";", name="Lesser ", then=";", version="2.1"): "LGPL-2.1",
        CLAUSES: "BSD-2-Clause",
        CLAUSES + THIRD: "BSD-3-Clause",
        "# SPDX-License-Identifier: MIT\nimport os": "MIT",
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint main() {}": "GPL-3.0",
        "Licensed under Apache 2.0.": "Apache-2.0",
        "Licensed under the BSD-3-Clause license.": "BSD-3-Clause",
    }.items():
        for around in ("{}", "Some code comes first.\n\n{}\n\nMore text follows here."):
            found = licenses.notices(around.format(text), known)
            assert [n["license"] for n in found] == [name], (text, found)
            assert found[0]["start"] <= around.index("{") + 3


def test_url_rules(spark):
    cases = {
        "https://A.Example.NET/en/1?x=1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "http://example.com/de/1#top": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    rows = urls.judged(pages, queries.URL_RULES, urls.fit(pages.withColumn("label", F.lit(0)))).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == cases


def test_url_trees_learn_the_shape_of_hosts(spark):
    random.seed(6)
    rows = [(f"http://{random.choice(WORDS)}{'-win-' + str(random.randint(10, 99)) if bad else ''}.example.com/{i}", bad) for i in range(400) for bad in (0, 1)]
    labelled = spark.createDataFrame(rows, "url string, label int")
    model = urls.fit(labelled.where(F.crc32("url") % 2 == 0))
    held = model.scored(labelled.where(F.crc32("url") % 2 == 1)).collect()
    assert sum((r["blocked"] >= 0.5) == bool(r["label"]) for r in held) >= 0.95 * len(held)


# ------------------------------------------------------------------ neighbours, likelihood


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 8)) * rng.uniform(0.5, 2, (1500, 1))
    points[40] = points[41]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [1.0] * 7 + [float("nan")]), (5060, [1.0, None] + [0.5] * 6), (5080, [1.0])]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in vectors.neighbours(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r)
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for at, rows in found.items():
        scores = (points * points[at]).sum(1)
        scores[at] = -np.inf
        hits += len({r["vec_id"] for r in rows} & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
        assert [(-r["score"], r["vec_id"]) for r in rows] == sorted((-r["score"], r["vec_id"]) for r in rows)
        assert [r["rank"] for r in rows] == list(range(1, 11))
    assert hits >= 9 * len(found)
    assert vectors.neighbours(df.limit(0), F.lit(True)).count() == 0
    assert vectors.neighbours(df.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_queries_of_a_shard_are_dealt_over_blocks(spark):
    stored = spark.range(30).selectExpr("cast(id % 2 as int) as shard", "id")
    asked = spark.range(1000).selectExpr("cast(if(id < 990, 0, 1) as int) as shard", "id")
    rows, queries_ = vectors.in_blocks(stored, asked, 100)
    sizes = queries_.groupBy("shard", "block").count().collect()
    assert len(sizes) == 11 and max(r["count"] for r in sizes) < 200
    pairs = rows.alias("r").join(queries_.alias("q"), ["shard", "block"]).select("shard", "r.id", "q.id")
    assert pairs.count() == pairs.distinct().count() == 15 * 1000


def test_likelihood_prefers_the_corpus(spark):
    random.seed(8)
    lines = [" ".join(WORDS[i : i + 8]) for i in range(12)]
    docs = documents(spark, [" ".join(random.choices(lines, k=12)) for _ in range(200)])
    model = likelihood.fit(docs)
    shuffled = WORDS * 4
    random.shuffle(shuffled)
    texts = [None, "", " ".join(lines), " ".join(shuffled), "zxq wvk " * 40]
    rows = likelihood.pseudo_likelihood(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows[:2]] == [(0.0, 0), (0.0, 0)]
    like, mixed, foreign = (r["log_likelihood"] / r["words"] for r in rows[2:])
    assert like > max(mixed, foreign) + 2
    nothing = likelihood.fit(docs.limit(0))
    assert likelihood.pseudo_likelihood(docs.limit(0), nothing).count() == 0


def test_likelihood_equals_a_plain_loop(spark):
    """With few leaves most words are told apart by their own counts; repeated rows and null keys are scored, too."""
    random.seed(9)
    texts = [" ".join(random.choices(WORDS, range(1, len(WORDS) + 1), k=30)) for _ in range(40)]
    docs = documents(spark, texts)
    model = likelihood.fit(docs, leaves=5)
    net, counts = model.network, Counter(w for t in texts for w in t.split())
    assert len(net.leaves) == 5 and set(net.leaves) == {w for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5]}

    def plain(words: list[str]) -> float:
        total, edge, each = 0.0, len(net.classes) - 1, len(net.sides) // len(likelihood.SIDES)
        leaves = [net.leaves.get(w, 5 + likelihood.ending(w)) for w in words]
        for i, leaf in enumerate(leaves):
            near = [leaves[i + s] if 0 <= i + s < len(words) else edge for s in likelihood.SIDES]
            hidden = np.tanh(sum(net.sides[each * k + net.classes[x]] for k, x in enumerate(near)))
            for at in range(net.starts[leaf], net.starts[leaf + 1]):
                node = net.nodes[at]
                total -= np.log1p(np.exp(-net.turns[at] * (net.weights[node] @ hidden + net.bias[node, 0])))
            if words[i] not in net.leaves:
                alike = [w for w in counts if w not in net.leaves and likelihood.ending(w) == likelihood.ending(words[i])]
                total += np.log((counts[words[i]] + 1) / (sum(counts[w] + 1 for w in alike) + 1))
        return total

    odd = spark.createDataFrame([(None, texts[0]), (7, texts[1]), (7, texts[1]), (8, "never seen " + texts[2])], SCHEMA)
    found = likelihood.pseudo_likelihood(odd, model).collect()
    expected = [plain(x.split()) for x in (texts[0], texts[1], texts[1], "never seen " + texts[2])]
    assert np.allclose(sorted(r["log_likelihood"] for r in found), sorted(expected), rtol=1e-4)


def test_leaf_probabilities_sum_to_one():
    words = [f"w{i}" for i in range(20)]
    start = likelihood.Network.of(words, [100 - i for i in range(20)] + [1] * likelihood.ENDINGS)
    leaves = np.arange(20 + likelihood.ENDINGS)
    around = np.zeros((len(likelihood.SIDES), len(leaves)), np.int64)
    assert np.allclose(np.exp(start.log_rates(around, leaves))[:20], (100 - leaves[:20]) / (1810 + likelihood.ENDINGS), atol=1e-5)
    trained = start.trained([np.array([1, 2, 3] * 30)], steps=5)
    assert np.isclose(np.exp(trained.log_rates(around, leaves)).sum(), 1, atol=1e-4)


def test_likelihood_learns_from_whole_texts(spark):
    """Words that alternate only at the start of long texts are predicted from each other."""
    docs = documents(spark, ["bees honey " * 50 + "road " * 300] * 60)
    row = likelihood.pseudo_likelihood(documents(spark, ["bees honey " * 20]), likelihood.fit(docs)).first()
    assert row["log_likelihood"] / row["words"] > -0.5  # by their frequencies it would be -2.1
