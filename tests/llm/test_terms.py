"""Spelling variants, ranked search and licences against plain versions that compare everything."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from ledgerlink.llm import lexical_search, licences, spelling
from ledgerlink.session import stage

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(rows):
    n = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(UPPER)
            h = zlib.crc32(f"{doc}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            n[run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 5 * n[w]}
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return out


def test_signatures_of_words_are_not_broadcast(spark, capsys):
    """A stored word list is small, its signatures are not."""
    words = stage(spark.createDataFrame([("letters", 9), ("letter", 50)], "word string, n long"))
    pairs = spelling.near_words(words)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in pairs.collect()] == [("letter", 50, "letters", 9)]


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(5)
    bases = ["".join(rng.choices("abcdeéÀ", k=rng.randint(6, 9))) for _ in range(12)]
    words = []
    for i, base in enumerate(bases):  # chains of ever rarer variants, three steps long
        for times in (700, 130, 24, 5):
            words += [base] * times
            at = rng.randrange(len(base))
            base = rng.choice([base[:at] + base[at + 1:], base[:at] + "b" + base[at:], base[:at] + "a" + base[at + 1:]])
    words += ["ABCDEFG"] * 6 + ["gfedcba"] * 6 + ["short"] * 9
    rng.shuffle(words)
    rows = [(i, " ".join(words[i::400]) + rng.choice([".", "ł", "1"])) for i in range(400)]
    rows += [(1, "x" * 30_000), (2, None), (3, ""), rows[0], (None, "abcdefg")]
    table = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n int")
    found = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    want = plain_variants([("" if d is None else d, t) for d, t in rows])
    assert len(found) == len(set(found)) and set(found) == want
    assert any(f and r != f for _, f, r, *_ in found)  # some chain is longer than one step
    assert spelling.spelling_variants(table.where("false")).count() == 0


def test_words_one_letter_apart_share_a_signature():
    rng = random.Random(6)
    for _ in range(2000):
        a = "".join(rng.choices("abcé", k=rng.randint(6, 8)))
        at = rng.randrange(len(a))
        b = rng.choice([a[:at] + "c" + a[at:], a[:at] + "b" + a[at + 1:]])
        assert set(spelling.signatures(a)) & set(spelling.signatures(b))


def plain_ranks(docs, items, top=50):
    found = [(d, Counter(TERM.findall((t or "").translate(UPPER)))) for d, t in docs]
    sizes = [sum(c.values()) for _, c in found]
    count, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in found for t in c)
    out = set()
    for item, text in items:
        scores = []
        for (doc, counts), size in zip(found, sizes):
            m = 50 + 50 * size * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(TERM.findall((text or "").translate(UPPER))) & counts.keys())
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -less) for rank, (less, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


def test_ranked_search_equals_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(40_000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(3000)]
    docs += [(5000 + i, "Shared Passage, of É many-words!") for i in range(120)]  # equal scores at the cut
    docs += [(9000, None), (9001, ""), (9002, "w1 " * 20_000), (None, "passage"), docs[3]]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 25)))) for i in range(37)]
    items += [(100, "passage É"), (101, None), (102, "unknownword"), (103, "!")]
    documents = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, item int").repartition(5)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, doc_id int")
    found = [tuple(r) for r in lexical_search.rank_documents(documents, asked).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_ranks(docs, items)
    assert lexical_search.rank_documents(documents.where("false"), asked).count() == 0
    assert lexical_search.rank_documents(documents, asked.where("false")).count() == 0


def test_search_passes_over_whole_nodes():
    """Documents that can't reach the best scores any more are not worked out one by one."""
    rng = np.random.default_rng(8)
    items = [np.arange(i, i + 3) for i in range(0, 60, 3)]
    tree = lexical_search.ItemTree(items, np.full(60, 10))
    best = lexical_search.BestScores(len(items), 5)
    strong, weak = (rng.integers(low, low + 50, (60, 1024)) * (rng.random((60, 1024)) < 0.3) for low in (900, 1))
    lexical_search.search_block(tree, best, np.arange(1024), strong)
    assert lexical_search.search_block(tree, best, np.arange(1024, 2048), weak) == 0


def plain_mentions(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    hits = []
    for phrase, label in (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")):
        p = phrase.split()
        hits += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    places = [i for i, _ in hits]
    return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({b for _, b in hits}))


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction")
    texts = ["Licensed under the Apache License,\nVersion 2.0.", "Released under the MIT License. MIT license", "CC BY-NC 4.0 cc_by ccby CC BY",
             "gnu general general public license", "by the mit, apache and other licenses", None, "", "Some words. " * 3000 + mit + " and more",
             mit.replace("free of charge", "at a price"), mit.replace("obtaining a copy", "getting one copy"), "This work is licensed under CC BY 4.0.",
             "This work is licensed under the GNU General Public License, version 3."]
    table = spark.createDataFrame([(i, t, "") for i, t in enumerate([*texts, texts[0]])], "doc_id int, text string, labels string")
    found = {r["doc_id"]: r for r in licences.find_licences(table).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i])[1:6] == plain_mentions(text)
        assert set(filter(None, found[i]["base_labels"].split(","))) <= set(filter(None, found[i]["labels"].split(",")))
        assert 0 <= found[i]["score"] <= 1
    assert [found[i]["labels"] for i in (0, 1, 4, 5, 7, 8, 9, 10, 11, 12)] == [
        "apache,apache-2.0", "mit", "", "", "mit", "", "mit", "cc-by,cc-by-4.0", "gpl,gpl-3.0", "apache,apache-2.0"]
    assert found[7]["score"] == 1 and 0.8 <= found[9]["score"] < 1 and found[1]["score"] == 0.5 and found[5]["score"] == 0
    assert licences.find_licences(table.where("false")).count() == 0
