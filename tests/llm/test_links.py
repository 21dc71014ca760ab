"""Near-duplicates, URL rules, quality rules and line dedup against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starforge.llm import line_frequency, line_windows, multi_index, simhash_trie, url_filter
from starforge.llm.links import smallest_linked
from starforge.operators.components import connected_components

TEXT_SCHEMA = "doc_id long, text string, source string, key string"


def groups_of(ids: list[int], linked: np.ndarray) -> list[int]:
    """Smallest id that links reach, from a full matrix of links."""
    order = np.argsort(ids)
    left, right = np.nonzero(linked[np.ix_(order, order)])
    out = np.empty(len(ids), np.int64)
    out[order] = np.array(ids)[order][smallest_linked(len(ids), left, right)]
    return out.tolist()


@pytest.mark.parametrize("node_rows", [2048, 12])
def test_trie_join_connects_what_brute_force_connects(spark, monkeypatch, node_rows):
    monkeypatch.setattr(simhash_trie, "NODE_ROWS", node_rows)
    rnd = random.Random(2)
    middle = [rnd.getrandbits(64) for _ in range(12)]
    prints = set(middle)
    while len(prints) < 260:
        x = rnd.choice(middle[:3] if rnd.random() < 0.8 else middle)
        for _ in range(rnd.randint(0, 7)):
            x ^= 1 << rnd.randrange(64)
        prints.add(x)
    values = np.array(sorted(prints), np.uint64)
    ids = rnd.sample(range(10_000), len(values))
    frame = spark.createDataFrame([(i, int(v)) for i, v in zip(ids, values.view(np.int64))], "id long, fingerprint long")
    links = simhash_trie.near_links(frame, 2)
    found = {r.id: r.component for r in connected_components(frame.select("id"), links).collect()}
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    assert [found[i] for i in ids] == groups_of(ids, near)


def test_fingerprints_follow_their_definition(spark):
    texts = ["The cat sat on the mat", "the CAT sat on the mat", "one two", "", None, " \t\n", "Ünï ÄÖ x y z w", "a b c a b c a b"]
    frame = spark.createDataFrame([(i, t, "s", "k") for i, t in enumerate(texts)], TEXT_SCHEMA)
    found = {r.doc_id: r for r in simhash_trie.near_duplicates(frame, 3, 2).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i].fingerprint == f"{bits:016x}"
    assert [found[i].component_id for i in (1, 3, 4, 5)] == [0, 3, 3, 3]
    assert sorted(r.doc_id for r in simhash_trie.keep_one_of_each(frame, 3, 2).collect()) == [0, 2, 3, 6, 7]


def test_vectors_link_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "CELL_VECTORS", 40)
    monkeypatch.setattr(multi_index, "BLOCK_VECTORS", 32)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    near = base[rng.integers(0, 12, 150)] + rng.normal(size=(150, 16)) * 0.1
    x = np.concatenate([base, near, base[:20], 3 * base[:5]])
    labels = rng.integers(0, 2, len(x)).tolist()
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[0].tolist(), None), (904, [1.0], 1)]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels))]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in multi_index.near_duplicate_vectors(frame).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(len(x))] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(len(x))] == groups_of(list(range(len(x))), linked)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 905))
    assert multi_index.near_duplicate_vectors(frame.limit(0)).isEmpty()


def test_vectors_of_each_size_link_among_themselves(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "CELL_VECTORS", 20)
    monkeypatch.setattr(multi_index, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(5)
    many, fewer = (rng.normal(size=(n, d))[rng.integers(0, n // 4, n)] + rng.normal(size=(n, d)) * 0.05 for n, d in ((120, 12), (90, 8)))
    vectors = [*many.tolist(), *fewer.tolist(), [1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [0.5], [7.0], [-2.0], [-2.5]]
    padded = np.array([v + [0.0] * (12 - len(v)) for v in vectors])
    unit, size = padded / np.linalg.norm(padded, axis=1)[:, None], np.array([len(v) for v in vectors])
    linked = (unit @ unit.T >= 0.98) & (size[:, None] == size)
    np.fill_diagonal(linked, False)
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn("label", F.lit("a"))
    found = {r.vec_id: r for r in multi_index.near_duplicate_vectors(frame).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == groups_of(list(range(len(vectors))), linked)


def test_urls_take_the_longest_rule(spark):
    rules = {"com/": "allow", "a.com/x/": "block", "www.a.com/x/": "allow", "net/y": "block"}
    urls = [None, "", "no scheme", "http://A.com/x/1?q", "http://www.a.com/x/", "http://b.www.a.com/x/z#/", "https://a.com/x", "https://a.com",
            "ftp://q.net/y", "ftp://q.net/y/", "http://acom/x/", "http://?x", "http://a.com/x/?u=://net/y"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate([*urls, urls[3]])], "page_id long, url string, rule string")
    listed = spark.createDataFrame([*rules.items(), (None, "block")], "url string, verdict string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, listed).collect()}
    assert len(found) == len(urls) + 1
    for i, url in enumerate([*urls, urls[3]]):
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [r for r in rules for h, p in [(r[:r.index("/")], r[r.index("/"):])]
                if (host == h or host.endswith("." + h)) and (path.startswith(p) if p.endswith("/") else path == p)]
        best = max(fits, key=len, default=None)
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, best, rules.get(best, "allow"))
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0), "block").collect()} == {"block"}


def made_up_texts(n: int) -> list[str | None]:
    """Short made-up lines, so that words, lines and passages repeat."""
    rnd = random.Random(8)
    line = lambda: " ".join(rnd.choice("ab cd ef g# \té".split(" ")) for _ in range(rnd.randint(0, 12)))
    pool = [line() for _ in range(40)]
    texts = ["\n".join(rnd.choice(pool) for _ in range(rnd.randint(0, 9))) for _ in range(n)]
    return [*texts, None, "", " \n\n ", "word " * 3000, texts[0]]


def test_base_counts_equal_brute_force(spark):
    texts = made_up_texts(120)
    frame = spark.createDataFrame([(i, t, "s", "k") for i, t in enumerate(texts)], TEXT_SCHEMA)
    found = {r.doc_id: r for r in line_frequency.judge_documents(frame).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) for j in range(8) if windows[tuple(words[k:k + 8])] > 1}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_documents_of_common_lines_are_rejected_but_copies_are_not(spark):
    menu = "home about products prices contact imprint help search login basket news careers"
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, f"{own(i)}\n{menu}", "host") for i in range(12)]
    rows += [(20, f"{menu}\n{menu} \nfew words of its own here", "host")]
    rows += [(100 + i, own(500) + "\n" + own(501), "host") for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in line_frequency.judge_documents(frame, max_line_documents=6, min_left=0.3).collect()}
    assert {i for i, k in kept.items() if not k} == {20}
    stay = line_frequency.keep_good_documents(frame, max_line_documents=6, min_left=0.3)
    assert stay.columns == frame.columns and {r.doc_id for r in stay.collect()} == {i for i, k in kept.items() if k}


def test_kept_documents_lose_the_lines_that_their_host_repeats(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, f"{own(i)}\n\n Imprint and  contact\nLast {i}", "host", 7) for i in range(8)] + [(9, own(9), "host", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in line_frequency.keep_good_documents(frame, max_line_documents=6).collect()}
    want = {i: f"{own(i)}\n\nLast {i}" for i in range(8)}
    assert found == {i: (t, len(t)) for i, t in want.items()} | {9: (own(9), 7)}


def test_many_shared_lines_and_few_own_ones_are_rejected(spark):
    # Made-up pages: 20 lines that all pages of the host have, and two of their own.
    menu = "\n".join(f"menu entry number {k} of this host" for k in range(20))
    rows = [(i, f"{menu}\nown words {i}\nmore own words {i}", "host") for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert line_frequency.judge_documents(frame).where("kept").isEmpty()
    assert line_frequency.judge_documents(frame.where("doc_id < 50")).where("not kept").isEmpty()


def test_repeated_windows_stay_where_they_occur_first(spark):
    texts = made_up_texts(150)
    frame = spark.createDataFrame([(i, t, "s", "k") for i, t in enumerate(texts)], TEXT_SCHEMA)
    found = {r.doc_id: r for r in line_windows.remove_repeated_lines(frame).collect()}
    seen: set[tuple] = set()
    for i, text in enumerate(texts):
        if text is None:
            assert found[i].text is None
            continue
        lines = re.split(r"(?<=\n)|(?<=[.!?] )", text)
        plain = [x.lower().strip(" \n\t\r") for x in lines]
        gone: set[int] = set()
        filled = [k for k, x in enumerate(plain) if x]
        covered: set[int] = set()
        for k in range(len(filled) - 2):
            window = tuple(plain[j] for j in filled[k:k + 3])
            if window in seen:
                covered.update(range(k, k + 3))
            seen.add(window)
        for k in covered:  # with the blank lines up to the next covered one
            gone.update(range(filled[k], filled[k + 1] if k + 1 in covered else filled[k] + 1))
        assert found[i].text == "".join(x for k, x in enumerate(lines) if k not in gone)
        assert found[i].lines_removed == len(gone)
    assert line_windows.remove_repeated_lines(frame.where(F.lit(False))).columns == [*frame.columns, "lines_removed"]


def test_a_copy_with_blank_lines_between_its_paragraphs_is_removed(spark):
    text = "\n\n".join(f"Paragraph {k} has one sentence" for k in range(8))
    frame = spark.createDataFrame([(1, text, "s", "k"), (2, f"Own start\n\n{text}\n\nOwn end", "s", "k")], TEXT_SCHEMA)
    found = {r.doc_id: r.text for r in line_windows.remove_repeated_lines(frame).collect()}
    assert found == {1: text, 2: "Own start\n\n\nOwn end"}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    long = "the quick brown fox jumps over the lazy dog again and again until night falls"
    rows = [(1, long, "a"), (1, "a text that nobody else has, under an id used twice", "b"), (2, long, "c"), (None, long, "d"),
            (3, "a row that is repeated word for word", "e"), (3, "a row that is repeated word for word", "e")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, __gone string")
    frame = frame.withColumnRenamed("__gone", "n")
    kept = simhash_trie.keep_one_of_each(frame, 3, 2)
    assert kept.columns == frame.columns
    assert sorted(r.text for r in kept.collect()) == sorted({text for _, text, _ in rows})
    assert simhash_trie.keep_one_of_each(frame.limit(0), 3, 2).isEmpty()
