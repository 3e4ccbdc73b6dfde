"""Each operator on small made-up rows, odd ones included, against a plain version of its rule."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import decontaminate, lattice, mixing, neardup, quotes, repeats, surrogates, textquality, warc, wrappers

WORDS = [f"w{i}" for i in range(60)]
SCHEMA = "doc_id long, text string, source string, size string, row int"


def _texts(seed: int = 1) -> list[tuple]:
    """Made-up documents: random words, near copies, exact copies, null, empty and very long texts."""
    rng = random.Random(seed)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(12)]
    long = " ".join(rng.choices(WORDS, k=30_000))
    near = [base[3].replace(" ", " X ", 1), base[4] + " end", base[3], base[3].upper(), long, long + " more"]
    texts = base + near + [None, "", "  ", "é" * 60, "one"]
    # The columns size and row clash with names the operators might use themselves.
    return [(i, t, rng.choice(["a", "b", None]), "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).cache()


def _components(ids, links) -> dict:
    near = {i: {i} for i in ids}
    for a, b in links:
        joined = near[a] | near[b]
        for i in joined:
            near[i] = joined
    return {i: min(near[i]) for i in ids}


def test_near_duplicates_equal_comparing_all_sets(docs):
    sets = {}
    for i, text, *_ in _texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    assert links
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, 3, 85).collect()}
    components = _components(sets, links)
    assert found == {i: (len(s), components[i]) for i, s in sets.items()}


def test_few_documents_beside_many_near_copies_are_compared_with_each_once(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SETS", 10)
    sizes = {1: 40, 2: 3, 3: 2}
    rows = [(f"b{bucket}", c * 1000 + i, c) for bucket in (0, 1) for c, n in sizes.items() for i in range(n)]
    members = spark.createDataFrame(rows, "bucket string, id long, component long")
    met = members.join(neardup._largest_components(members), "bucket").select("id", "component", F.explode(neardup._meeting_places()).alias("at")).collect()
    groups = {}
    for r in met:
        groups.setdefault(tuple(r["at"]), set()).add((r.id, r.component))
    together = {(bucket, a, b) for (bucket, *_), ids in groups.items() for a, _ in ids for b, _ in ids}
    assert all((f"b{k}", x, y) in together for k in (0, 1) for _, x, c in rows for _, y, d in rows if c != d)
    # The largest component's rows are there once for each bucket, others once for each of five blocks.
    assert len(met) == 2 * (40 + 5 * 5)


def test_blocks_connect_as_their_links_do():
    import pyarrow as pa
    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([rng.permutation(100)[:rng.integers(80, 100)], rng.integers(100, 400, rng.integers(0, 20))])) for _ in range(80)]
    links = [(i, j) for i in range(80) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    table = neardup._connections(80)(pa.table({"id": np.arange(80), "shingles": pa.array(sets, pa.list_(pa.int64()))}))
    assert _components(range(80), links) == _components(range(80), zip(*(c.to_pylist() for c in table.columns)))


def test_repeats_equal_a_set_of_all_windows(docs):
    seen, expected = set(), {}
    for i, text, *_ in _texts():
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {p for k, w in enumerate(windows) if w in seen for p in range(k, k + 50)}
        seen |= set(windows)
        expected[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == expected


def test_columns_sort_suffixes_and_common_prefixes():
    rows = np.random.default_rng(0).integers(97, 99, (200, 12), dtype=np.uint8)
    for n, (order, common) in enumerate(repeats.sorted_columns(rows), 1):
        suffixes = [bytes(rows[i, 12 - n:]) for i in order]
        assert suffixes == sorted(suffixes)
        for a, b, shared in zip(suffixes, suffixes[1:], common[1:]):
            assert a[:shared] == b[:shared] and a[:shared + 1] != b[:shared + 1] or a == b and shared == n


def test_passages_equal_comparing_all_windows(spark, docs):
    texts = _texts()
    passage = " ".join(texts[5][1].split()[:12]) if len(texts[5][1].split()) >= 12 else texts[5][1]
    items = [(1, passage), (2, "w1 w2"), (3, None), (4, ""), (5, "absent " * 12), (1, passage)]
    found = decontaminate.mark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for r in found:
        own, hit, ids = words(r.row.text), set(), set()
        for item, text in items:
            w = words(text)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for p in range(len(own) - n + 1):
                    if own[p:p + n] == w[k:k + n]:
                        hit |= set(range(p, p + n))
                        ids.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(ids))
    clean = decontaminate.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == docs.columns and clean.count() == sum(r.n_hit == 0 for r in found) > 0


def test_surrogates_are_consistent_distinct_and_keep_format(spark):
    # Made-up personal data.
    rows = [(1, "Ask Mrs. Anna Smith at ann.1@mail.test or +1 (017) 555-7713."), (2, "ANN.1@MAIL.TEST, 10.20.30.40; 4111 1111 1111 1111"),
            (3, "4111111111111111 and bob.2@mail.test"), (4, None), (5, ""), (None, "no data 12"), (6, "version 3.5 of 2024")]
    out = {r.row.doc_id: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert re.fullmatch(r"Ask Mrs\. (\w+) \w+ at [a-z]{3}\.\d@example\.\w+ or \+1 \(\d{3}\) \d{3}-\d{4}\.", out[1].text)
    assert out[1].text.split()[2] in surrogates.NAMES["latin", "f"]
    mail, card = re.search(r"\S+@\S+(?= or)", out[1].text)[0], re.search(r"\d{4} \d{4} \d{4} \d{4}", out[2].text)[0]
    assert out[2].text.startswith(mail.upper()) and out[3].text.startswith(card.replace(" ", ""))
    assert mail not in out[3].text and "4111" not in out[2].text + out[3].text
    assert [out[i].text for i in (4, 5, None, 6)] == [None, "", "no data 12", "version 3.5 of 2024"]


def _surrogated(spark, texts: list[str]) -> list[str]:
    rows = surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()
    return [r.text for r in sorted(rows, key=lambda r: r.row.doc_id)]


def test_all_mentions_of_a_person_get_the_same_names(spark):
    # Made-up persons.
    one, two, three, four, five, six = _surrogated(spark, [
        "Mr Smith met Mr. John Smith. Later Smith's dog and JOHN SMITH left; Berlin was cold.", "Mrs. Anna Smith, then Anna.",
        "Mr McDonald and Mr O'Brien and Frau Schmidt-Rottluff.", "Smith said no.", "Dr. Anna Smith", "господин Иванов и Иванов"])
    surname, given = re.fullmatch(r"Mr (\w+) met Mr\. (\w+) \1\. Later \1's dog and [A-Z]+ [A-Z]+ left; Berlin was cold\.", one).groups()
    assert f"{given.upper()} {surname.upper()} left" in one and given in surrogates.NAMES["latin", "m"] and "Smith" not in one
    anna = re.fullmatch(rf"Mrs\. (\w+) {surname}, then \1\.", two)[1]
    assert anna in surrogates.NAMES["latin", "f"]
    assert not re.search("Donald|Brien|Schmidt|Rottluff|Petit[A-Z]", three) and re.fullmatch(r"Mr \w+ and Mr \w+ and Frau \w+\.", three)
    assert four == "Smith said no." and five.endswith(surname) and "Anna Smith" not in five
    assert re.fullmatch(r"господин (\w+) и \1", six) and "Иванов" not in six


def test_long_numbers_without_a_valid_check_digit_stay(spark):
    texts = ["at 1704067200000 ms", "no card: 4111111111111112", "card 4111111111111111"]
    same, other, card = _surrogated(spark, texts)
    assert [same, other] == texts[:2] and re.fullmatch(r"card \d{16}", card) and card != texts[2]


def test_a_session_without_a_key_draws_its_own(spark):
    before = spark.conf.get(surrogates.KEY_SETTING, None)
    spark.conf.unset(surrogates.KEY_SETTING)
    drawn = surrogates.configured_key(spark)
    assert len(drawn) == 64 and surrogates.configured_key(spark) == drawn
    spark.conf.set(surrogates.KEY_SETTING, before) if before else spark.conf.unset(surrogates.KEY_SETTING)


def test_keys_with_separators_or_without_digits_are_replaced(spark):
    # Made-up keys.
    keys = ["sk_live_" + "aB3dE6gH" * 3, "sk-proj-" + "Ab1_cD2-" * 3 + "x", "xoxb-" + "1234567890-" * 2 + "AbCdEfGhIjKl", "ghp_" + "abCDefGH" * 4, "sk" + "abcdefgh" * 2]
    rows = [(i, f"Use {k} here.") for i, k in enumerate(keys)] + [(9, "An sk-learn-like tool for skilled-worker-programmes.")]
    out = {r.row.doc_id: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    for i, key in enumerate(keys):
        assert out[i].n_replaced == 1 and re.fullmatch("Use " + re.sub("[0-9A-Za-z]", "[0-9A-Za-z]", key) + r" here\.", out[i].text)
        assert not any(part in out[i].text for part in re.split("[-_]", key) if len(part) > 6)
    assert out[9].text == rows[-1][1]


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, s, n, 1.0) for i, (s, n) in enumerate([("a", 10)] * 300 + [("b", 10)] * 300 + [(None, 10)] * 20 + [("c", 0)])]
    items = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    mixed = mixing.sample_mix(items, slice_rows=50).collect()
    assert len(mixed) == len(rows) and sorted(mixed) == sorted(mixing.sample_mix(items, slice_rows=50).collect())
    for source in ("a", "b", None):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.epochs * r["size"] for r in own) - own[0].target) <= 5
        assert max(r.epochs for r in own) <= 3
    assert round(sum({r.source: r.target for r in mixed}.values())) == 6200


def test_mix_is_the_same_however_sources_are_sliced(spark):
    rows = [(i, "a" if i % 3 else "b", 1 + i % 7, 0.05 if i % 4 else 1.0) for i in range(600)]
    items = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    whole, sliced = (sorted(mixing.sample_mix(items, share=0.5, slice_rows=n).collect()) for n in (10_000, 20))
    assert whole == sliced


def test_quality_trees_learn_and_score_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS, k=40)) if i % 2 else "$$$ ".join(rng.choices(WORDS, k=40))) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(250, None)], "doc_id long, quality int")
    scored = textquality.score_quality(docs, textquality.fit_quality(docs, labels)).collect()
    assert all((r.quality_score > 0.5) == bool(r.doc_id % 2) for r in scored if 200 <= r.doc_id < 300)
    assert len(scored) == 302 and all(0 <= r.quality_score <= 1 for r in scored)
    unlabelled = textquality.fit_quality(docs, labels.limit(0))
    assert set(unlabelled.scores(np.zeros((2, len(textquality.FEATURES))))) == {0.5}


@pytest.mark.parametrize("block", [lattice.BLOCK_VECTORS, 3])
def test_vectors_link_as_all_cosines_say(spark, block):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + 0.1 * rng.normal(size=(20, 16)), base[:5], base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, []), (104, [None] * 16)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    components = _components(range(len(unit)), zip(*np.nonzero(near)))
    found = {r.vec_id: (r.n_links, r.component_id) for r in lattice.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=block).collect()}
    assert found == {i: (int(near[i].sum()) - 1, components[i]) for i in components} | {i: (0, i) for i in range(100, 105)}


def test_archives_read_back_what_was_written(spark, scratch_dir):
    rows = [(1, "http://a.test/1", "<p>é</p>"), (2, "http://a.test/2", "<p>é</p>"), (3, None, None), (4, "u\r\nv", ""), (5, "x", "y" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, f"file://{scratch_dir}/archives", frame_bytes=100_000)
    records = {r.record_id: r for r in warc.read_records(index).collect()}
    assert {i: r.record_type for i, r in records.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert records[1].refers_to == 2 and records[3].refers_to == 4
    assert bytes(records[5].payload) == b"y" * 300_000 and records[1].payload_bytes == len("<p>é</p>".encode())
    assert [r.record_id for r in warc.read_records(index.where("record_id = 2")).collect()] == [2]


def test_pages_lose_their_template(spark):
    def page(body, n):
        return f"<html><body><div>Site name</div><nav>menu</nav><div>{body}</div><div class='comment'>reader {n}</div><div>All rights</div></body></html>"
    rows = [(n, f"http://a.test/{n}", page(f"<p>Text&nbsp;{n} &lt;b&gt;<p>more\n {n}", n)) for n in range(6)]
    rows += [(13, "http://c.test", "<div>" * 3000 + "deep"), (14, "http://c.test", "<div>" * 3000 + "low")]
    rows += [(10, "http://b.test", "<nav>x</nav><article><h1>T</h1><p>a<br>b<script>1<2</script><div id='comments'>c</div></article><p>out"), (11, None, None), (12, "x", "")]
    out = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {n: f"Text {n} <b>\nmore {n}" for n in range(6)} | {10: "T\na b", 11: "", 12: "", 13: "deep", 14: "low"}


@pytest.mark.parametrize("around", ['<form id="aspnetForm">{}</form>', '<div class="site no-sidebar">{}</div>', '<div class="nav-left"><form>{}</form></div>'])
@pytest.mark.parametrize("body", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_misleading_containers_keep_their_article(around, body):
    text = "A story that is long enough to be told."
    inner = '<nav>menu</nav><div class="sidebar">latest</div>' + body.format(f"<p>{text}</p><div class='share'>send</div>")
    assert wrappers.main_text(wrappers.parse(around.format(inner)), set()) == text


def test_short_articles_outweigh_long_surroundings():
    page = "<form><article><header><h1>Title</h1></header><p>Brief.</p></article></form><nav>menu</nav><div>" + "All rights reserved. " * 20 + "</div>"
    assert wrappers.main_text(wrappers.parse(page), set()) == "Title\nBrief."


def test_long_discussions_and_teasers_are_no_content():
    page = "<div>A short story.</div><div id='comments'>" + "<p>I disagree.</p>" * 4 + "</div><div class='related'><article>Next</article></div>"
    assert wrappers.main_text(wrappers.parse(page), set()) == "A short story."


@pytest.mark.parametrize("page, text", [
    ("<p title=don't>One two</p><p>it's three</p><p>four</p>", "One two\nit's three\nfour"),
    ('<p>a <img alt="5" screen">b</p>', "a b"),
    ("<header>Site name</header><p>Story</p>", "Story"),
    ("<div>A story of thirty-three letters.</div><div class='cookie-notice'>We use cookies to make this site better.</div>", "A story of thirty-three letters."),
    ("<p>Brief.</p><div id=sidebar>Latest news and many other stories</div>", "Brief."),
    ("<div class='sidebar-left'><p>All text is here.</p></div><div class='cookies'>We use some.</div>", "All text is here."),
    ("<p a = 'x>y' b=\"<p>\" =c>1 < 2</p><!-- > --></ p>3<?php 4 ?><svg/>5<p>6</P>7<a never ends", "1 < 2\n35\n6\n7"),
])
def test_pages_are_read_as_browsers_do(page, text):
    assert wrappers.main_text(wrappers.parse(page), set()) == text


def test_labels_in_articles_are_template_and_repeated_passages_are_not(spark):
    def page(n):
        return (f"<article><h1>Story</h1><div>Print this page</div><p>What happened on day {n}.</p><ul><li>Send</li></ul><p>Thanks to all.</p>"
                f"<div>This passage stands in each article of the site and is read as a part of it.</div></article><div>{n}</div>")
    pages = spark.createDataFrame([(n, f"http://a.test/{n}", page(n)) for n in range(5)], "page_id long, url string, html string")
    passage = "This passage stands in each article of the site and is read as a part of it."
    assert {r.page_id: r.text for r in wrappers.extract_text(pages).collect()} == {
        n: f"Story\nWhat happened on day {n}.\nThanks to all.\n{passage}" for n in range(5)}


def _plain_matching(a, b) -> int:
    """Simple tree matching by its definition."""
    if a.tag != b.tag:
        return 0
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + _plain_matching(x, y))
    return 1 + best[-1][-1]


def test_alignment_equals_plain_tree_matching():
    rng = random.Random(8)

    def tree(depth):
        tag = rng.choice(["div", "section", "ul"])
        return f"<{tag}>{''.join(tree(depth - 1) for _ in range(rng.randrange(4))) if depth else ''}</{tag}>"
    for _ in range(300):
        one, other = (wrappers.parse("".join(tree(3) for _ in range(3)))[0] for _ in range(2))
        assert 1 + sum(1 for _ in wrappers.matching(one, other)) == _plain_matching(one, other)


def _uneven_lists(size: int) -> list:
    """Two pages with a list each, in which every third and every seventh item has other elements."""
    return [wrappers.parse("<ul>" + "".join(f"<li><div>{i}</div><p>x</p></li>" if i % k else f"<li>{i}</li>" for i in range(size)) + "</ul>")[0]
            for k in (3, 7)]


def test_long_lists_match_nearly_as_well_in_windows(monkeypatch):
    one, other = _uneven_lists(600)
    in_windows = sum(1 for _ in wrappers.matching(one, other))
    monkeypatch.setattr(wrappers, "WINDOW", 600)
    assert in_windows >= 0.99 * sum(1 for _ in wrappers.matching(one, other))


def test_odd_and_long_pages_are_read_in_one_pass():
    start = time.monotonic()
    for page in ("<a " * 300_000, "<div>" * 100_000 + "</b>" * 100_000, "<!--" * 200_000, "<p a='" * 100_000):
        assert wrappers.main_text(wrappers.parse(page), set()) == ""
    assert sum(1 for _ in wrappers.matching(*_uneven_lists(20_000))) > 20_000
    assert time.monotonic() - start < 60


def test_quotations_rebuild_conversations(spark):
    # Made-up messages.
    rows = [(1, "First thought.\n\nSecond thought."), (2, "On Monday A wrote:\n> Second\n> thought.\n\nI agree."),
            (3, "> > Second thought.\n> I agree.\n\nSo do I."), (4, None), (5, "> never said\nHello"), (5, "> never said\nHello"), (None, "x")]
    out = [tuple(r) for r in quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()]
    assert out == [(1, 0, 1, None, "First thought.\n\nSecond thought."), (1, 1, 2, 1, "I agree."), (1, 2, 3, 2, "So do I."), (4, 0, 4, None, ""), (5, 0, 5, None, "Hello")]


def test_quotations_belong_to_the_latest_author_and_to_deeper_levels(spark):
    # Made-up messages: two conversations open alike, and message 22 answers one that is missing.
    rows = [(10, "Good morning."), (11, "> Good morning.\nHello."), (20, "Good morning."), (21, "> Good morning.\nHi."),
            (22, "> > Hi.\n> Lost words.\nIndeed.")]
    out = {r.message_id: (r.conversation_id, r.parent_id) for r in quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert out == {10: (10, None), 11: (10, 10), 20: (20, None), 21: (20, 20), 22: (20, 21)}


def test_common_passages_find_their_author_across_ranges(spark):
    rng = random.Random(4)
    rows = [(i, 0 if rng.random() < 0.02 else 1, rng.choice("bbbbbbac"), 5) for i in range(3000)]
    expected, last = {}, {}
    for i, level, passage, _ in rows:
        if level and passage in last:
            expected[i] = last[passage]
        elif not level:
            last[passage] = i
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = quotes.quoted_authors(spark.createDataFrame(rows, "message_id long, level int, passage string, size int")).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert {r.message_id: r.author for r in found} == expected and len(found) == len(expected)


def test_empty_tables_give_empty_results(spark, docs, scratch_dir):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [neardup.near_duplicates(none), repeats.remove_repeats(none), decontaminate.mark_passages(none, spark.createDataFrame([], "item_id long, text string")),
               surrogates.replace_entities(none, "k"), mixing.sample_mix(mixing.measured(none)), wrappers.extract_text(pages),
               lattice.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")), warc.read_records(warc.write_archives(pages, f"file://{scratch_dir}/none"))]
    assert [r.count() for r in results] == [0] * len(results)
