"""Text operators on small rows made up for these tests, most of them against plain Python."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from genoweave.llm import contamination, html_text, language, near_duplicates, packing, pii, quality, repeats, shingles, url_rules
from tests.llm import plain

DOCS = "doc_id long, text string, note string"


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and"] + [f"w{i}" for i in range(300)]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = sentence(1, 80), sentence(2, 30)
    texts = [base, base, base.replace("w1", "x1", 1), base + " tail", passage, f"{sentence(3, 40)} {passage} {sentence(4, 9)}",
             passage.upper() + " é" * 30, None, "", " \n ", "one two", "One  two", "a" * 9000, sentence(5, 3000), "ß é " * 40,
             base[:200] + "é" + base[200:]]
    return [(i, t) for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], DOCS)


def test_near_groups_match_all_pairs(spark, docs):
    out = near_duplicates.near_duplicate_groups(frame(spark, docs))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out.collect()) == plain.near_groups(docs)


def test_hashing_words_is_bounded_in_memory():
    texts = pa.array(["some words of a text " * 200] * 1000)
    tracemalloc.start()
    try:
        shingles.word_hashes(texts)
        assert tracemalloc.get_traced_memory()[1] < 9 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_near_groups_larger_than_a_block_are_found_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = sentence(6, 120).split()
    rows = [(i, " ".join([*words[:3 * i], f"new{i}", *words[3 * i + 1:]])) for i in range(18)]
    out = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.component_id for r in out} == {0} and {r.n_links for r in out} == {17}


def test_repeats_match_plain_python(spark, docs):
    for length in (21, 50):
        out = repeats.remove_repeats(frame(spark, docs), length=length)
        got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out.collect())
        assert got == plain.without_repeats(docs, length)


def test_anchors_with_many_stretches_are_not_sorted_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCHES", 20)
    sizes, find_later = spark.sparkContext.accumulator(0), repeats._find_later

    def watched(group, length):
        largest = max(group.column("anchor").value_counts().field("counts").to_pylist())
        sizes.add(largest > 20)
        return find_later(group, length)

    monkeypatch.setattr(repeats, "_find_later", watched)
    notice = sentence(20, 30)
    rows = [(i, f"{sentence(100 + i, 20)} {notice} {sentence(300 + i % 50, 20)}") for i in range(90)] + [(None, notice)]
    out = repeats.remove_repeats(frame(spark, rows))
    got = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out.collect()}
    assert got == set(plain.without_repeats(rows, 50)) and sizes.value == 0


def test_copies_are_removed_without_moving_their_text(spark, monkeypatch):
    candidates, moved = repeats._candidates, []

    def watched(*args):
        found = candidates(*args)
        moved.append(found.where("stretch is not null").count())
        return found

    monkeypatch.setattr(repeats, "_candidates", watched)
    rows = [(i, sentence(400 + i % 6, 60)) for i in range(18)]
    out = repeats.remove_repeats(frame(spark, rows).repartition(5))
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out.collect())
    assert got == plain.without_repeats(rows, 50) and moved == [0]


def test_contamination_matches_plain_python(spark, docs):
    items = [(1, sentence(2, 30)), (2, "two"), (3, None), (4, "..."), (10, sentence(3, 12)), (11, sentence(9, 20))]
    out = contamination.contaminated_documents(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in out.collect()) == plain.contamination(docs, items)


def test_proximity_matches_allow_moved_words(spark):
    rows = frame(spark, [(1, "alpha beta gamma"), (2, "alpha new beta gamma"), (3, "gamma far far far away alpha beta")])
    phrases = spark.createDataFrame([(["alpha", "beta", "gamma"],)], "terms array<string>")
    index = contamination.build_index(rows, phrases)
    found = {slop: sorted({r.doc_key for r in contamination.find_phrases(index, slop=slop).collect()}) for slop in (0, 1)}
    assert found == {0: [1], 1: [1, 2]}


def test_plain_personal_spans_match_the_patterns():
    rng = random.Random(3)
    pieces = ["a.b@c.de", "@x.yz", "@", ".", "-", " ", "+1 (555) 010-2030", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+", "12", "é", "x", "(", "00001.2.3.4"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert pii.plain_spans(text) == plain.personal_spans(text), text


@pytest.mark.parametrize("text, kind, source", [
    ("write to jane (at) mail (dot) org now", "email", "jane (at) mail (dot) org"),
    ("write jane at mail dot org now", "email", "jane at mail dot org"),
    ("server 10.0.0.\uff11 is up", "ip", "10.0.0.\uff11"),
    ("call +one five five five zero one zero two zero three now", "phone", "+one five five five zero one zero two zero three"),
    ("call +one five five five 010 2030 now", "phone", "+one five five five 010 2030"),
    ("server one two seven dot zero dot zero dot one is up", "ip", "one two seven dot zero dot zero dot one"),
    ("m\u0430x@mail.org", "email", "m\u0430x@mail.org"),
    ("to j\u043ehn.smith@mail.org now", "email", "j\u043ehn.smith@mail.org"),
    ("server 10.0.0.1\uff12 is up", "ip", "10.0.0.1\uff12")])
def test_disguised_data_maps_back_to_the_source(text, kind, source):
    found = [(k, text[a:b]) for k, a, b, disguised in pii.find_spans(text) if disguised]
    assert (kind, source) in found
    assert pii._masked(text) == text.replace(source, f"<{kind}>")


def test_plain_spans_within_disguised_ones_are_kept():
    text = "j\u043ehn.smith@mail.org"  # made up for this test
    assert pii.find_spans(text) == [("email", 0, 19, True), ("email", 2, 19, False)]
    assert pii.find_spans("a@b.cd \u043e") == [("email", 0, 6, False)]


def test_ordinary_words_are_no_disguise():
    assert pii.find_spans("Look at the dot. One of two, at nine.") == []


def test_masking_keeps_the_rest(spark):
    out = frame(spark, [(1, "to a@b.cd, 10.0.0.1!"), (2, None), (3, "")]).orderBy("doc_id").select(pii.mask_text(F.col("text")))
    assert [r[0] for r in out.collect()] == ["to <email>, <ip>!", None, ""]


def test_packed_ids_are_those_of_the_tokenizer(spark, docs):
    import os

    import numpy as np
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack_documents(frame(spark, [*docs, (99, "x <|endoftext|> y")]), folder).orderBy("doc_id", "start").collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 for p in pieces)
    for doc, text in [*docs, (99, "x <|endoftext|> y")]:
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces if p.doc_id == doc), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_sequences_of_one_length_are_brought_together(spark):
    import os
    from itertools import groupby

    rows = frame(spark, [(i, sentence(i, 900 + 7 * i)) for i in range(60)]).repartition(8)
    pieces = packing.pack_documents(rows, os.environ["TOKENIZER_DIR"], longest=64)

    def buckets():
        found = pieces.withColumn("part", F.spark_partition_id()).orderBy("sequence_id").collect()
        return [key for key, _ in groupby((r.part, r.length) for r in found)]

    runs = [length for _, length in buckets()]
    assert len(runs) == len(set(runs)) == 7
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        runs = buckets()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(runs) == len(set(runs)) and sum(length == 64 for _, length in runs) > 1


def test_languages_are_told_apart_and_others_rejected(spark):
    words = {"x": "der die und nicht mit einer", "y": "the of and with from that"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=20)), lang) for i in range(120) for lang in "xy"]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict("und die mit der")[::2] == ("x", False) and model.predict("that of the")[::2] == ("y", False)
    assert model.predict("\u0436\u0449\u044e\u0444 \u0446\u0447\u0448\u044d " * 9)[2]
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0, True)


def test_rules_tell_good_text_from_bad(spark):
    texts = [(sentence(i, 50) + ".", 1.0) if i % 2 else ("BUY!! NOW!! " * (i % 7 + 5), 0.0) for i in range(200)]
    rows = spark.createDataFrame(texts, "text string, label double").select("label", quality.statistics(F.col("text")).alias("s"))
    rows = rows.select("label", "s.*")
    rules = quality.fit_rules(rows)
    assert rules.weights and rows.where((rules.score() >= 0.5) != (F.col("label") == 1)).count() == 0
    assert quality.fit_rules(rows.limit(0)).weights == ()


def test_main_text_leaves_out_what_surrounds_the_article():
    story = "<p>One, two &amp; three,\n four.<p>Five <b>six<br>seven</b>, eight."
    page = f"""<html><head><title>T</title></head><body class="has-sidebar"><nav><p>Menu</nav><header>Top</header>
        <div class="cookie-notice"><p>We use cookies, and more, and more.</p></div><script>var a = "<p>x</p>";</script>
        <div id="story"><h1>Head</h1>{story}<aside>Aside</aside></div>
        <div class="comments"><p>I think, well, that this is long, and so on.</p></div><footer>End</footer></body></html>"""
    assert html_text.extract_text(page) == "Head\nOne, two & three, four.\nFive six seven, eight."
    assert html_text.extract_text(None) == html_text.extract_text("") == html_text.extract_text("<nav>x") == ""


def test_url_verdicts_follow_the_longest_rule(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = ["http://A.com/en/1?x=/", "http://www.a.com/en/", "https://b.a.com/en/2", "http://a.com/fr", "http://xa.com/en/",
            "http://q.net/es/#a", "http://q.net/es", "http://a.com", "a.com/en/", "", None]
    out = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert [(r.rule, r.verdict) for r in out.orderBy("page_id").collect()] == [
        ("a.com/en/", "block"), ("www.a.com/en/", "allow"), ("a.com/en/", "block"), ("com/", "allow"), ("com/", "allow"),
        ("net/es/", "block"), *[(None, "allow")] * 5]


def test_a_cascade_is_exact_over_its_universe(spark):
    import numpy as np

    universe = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("substring(key, -1) = '7'")
    cascade = url_rules.build_cascade(listed, universe)
    hashes = universe.select("key", *url_rules._hashes(F.col("key"))).toPandas()
    first, second = (hashes.iloc[:, i].to_numpy(np.int64).view(np.uint64) for i in (1, 2))
    assert (cascade.contains(first, second) == hashes["key"].str.endswith("7")).all() and len(cascade.levels) > 1


def test_a_cascade_of_very_few_keys_ends(spark):
    universe = spark.range(30000).select(F.concat(F.lit("k"), "id").alias("key"))
    for n in (1, 3, 6):
        assert url_rules.build_cascade(universe.where(F.col("key").isin([f"k{i}" for i in range(n)])), universe).levels


def paragraphs(*words):
    return "".join(f"<p>{' '.join([word] * 30)}, and, so, on.</p>" for word in words)


def lines(*words):
    return [f"{' '.join([word] * 30)}, and, so, on." for word in words]


@pytest.mark.parametrize("page, expected", [
    (f"<main><section>{paragraphs('long', 'more')}</section><section><h2>Short</h2><p>One line.</p></section></main><footer>x</footer>",
     [*lines("long", "more"), "Short", "One line."]),
    (f"<div><section>{paragraphs('long', 'more')}</section><section><p>One line.</p></section><section><a href='/'>Next page</a></section></div>",
     [*lines("long", "more"), "One line."]),
    (f"<body><form action='/'><nav>Menu</nav><div>{paragraphs('long')}</div><button>Go</button></form></body>", lines("long")),
    (f"<body>{paragraphs('long')}<form>Write to us</form></body>", lines("long")),
    (f"<body><div class='header-image article'>{paragraphs('long')}</div><div class='site-header'>Name</div></body>", lines("long"))])
def test_articles_are_kept_whole(page, expected):
    assert html_text.extract_text(page).split("\n") == expected


def test_a_hundred_languages_are_learned(spark):
    rng = random.Random(8)
    letters = {f"l{i:03}": [chr(0x4e00 + 50 * i + k) for k in range(30)] for i in range(100)}
    rows = [(i * 6 + n, " ".join("".join(rng.choice(own) for _ in range(4)) for _ in range(40)), lang)
            for i, (lang, own) in enumerate(letters.items()) for n in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    found = docs.select("lang", language.identify_language(F.col("text"), model)["lang_pred"].alias("found"))
    assert len(set(model.languages)) == 100 and found.where("lang != found").count() < 30


def test_filter_segments_join_to_one_filter(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SEGMENT_BITS", 9)
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    cascade = url_rules.build_cascade(keys.where("id % 7 = 0"), keys)
    assert len(cascade.levels[0].words) * 64 > 4 << 9
    hashes = keys.select("key", *url_rules._hashes(F.col("key"))).toPandas()
    first, second = (hashes.iloc[:, i].to_numpy().view("uint64") for i in (1, 2))
    assert (cascade.contains(first, second) == (hashes["key"].astype(int) % 7 == 0)).all()
