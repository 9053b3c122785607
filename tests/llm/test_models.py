"""Language, quality, page and address operators, on real tables and on rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import url_lists
from reelhouse.llm.groups import join_common
from reelhouse.llm.language import counted_words, distinct_words, identify_languages, keep_identified, learn_languages, load_pieces
from reelhouse.llm.pages import extract_pages
from reelhouse.llm.quality import score_quality
from reelhouse.llm.queries import document_languages, document_quality
from reelhouse.llm.tables import table
from reelhouse.llm.url_lists import filter_captures


def test_a_word_sums_over_all_its_segmentations():
    pieces = load_pieces()
    chances = np.random.default_rng(0).random((len(pieces.numbers) + 1, 2)) / 100
    chances[-1] = 0
    place = {int(n): i for i, n in enumerate(pieces.numbers)}

    def every(word: bytes):
        if not word:
            return np.ones(2)
        cuts = [(int.from_bytes(word[:k], "big"), word[k:]) for k in range(1, min(8, len(word)) + 1)]
        return sum((chances[place[n]] * every(rest) for n, rest in cuts if n in place), np.zeros(2))

    text = "hello über les hello"
    _, _, number, words = next(distinct_words([text], pieces))
    total = words.forward(chances)
    for word, i in zip(text.split(), number):
        assert np.allclose(total[words.starts[i] + words.lengths[i]], every(b" " + word.encode()))


def test_languages_of_documents_held_out(spark, sf_mid):
    rows = document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet"), "doc_id")
    assert rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    rows = spark.createDataFrame([(1, "the cat", "en"), (2, None, "en"), (3, "12 !", None), (4, "", "fr"), (5, "x" * 9000, None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(rows, F.lit(True)).collect()}
    assert [got[i] for i in (2, 3, 4)] == ["und"] * 3 and got[1] == "en"
    assert {r.lang_pred for r in identify_languages(rows, F.lit(False)).collect()} == {"und"}


def test_texts_with_letters_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "Tea", None), (2, "12 %", None), (3, None, None), (4, "чай", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_identified(docs).collect()) == [1, 4]


def test_languages_are_learned_from_every_text(spark):
    texts = [(i, "tea and milk, tea", "en") for i in range(3000)] + [(5000, "Zyzzyva", "en"), (5001, "thé", "fr"), (5002, None, "fr"), (5003, "left out", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    counts = {(r.lang, r.word): r.n for r in counted_words(docs.where("lang is not null")).collect()}
    assert counts == {("en", "tea"): 6000, ("en", "and"): 3000, ("en", "milk"): 3000, ("en", "zyzzyva"): 1, ("fr", "thé"): 1}
    shares = [learn_languages(docs.where(f"doc_id <> {i}")).chances for i in (-1, 5000)]
    assert not np.array_equal(*shares)


def test_quality_of_documents_held_out(spark, sf_mid):
    rows = document_quality(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("held_out")
    shares = rows.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect()
    assert len(shares) == 2 and all(r.right > 0.9 for r in shares)


def test_quality_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels, F.lit(True)).collect()} == {0.5}


def test_main_text_without_what_surrounds_it(spark):
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><div class='site-menu'><a href=x>Home</a></div>"
            "<div class='post-{n}'><h1>Tea &amp; milk</h1><p>First  long\nparagraph of <b>te</b>xt<p>Second one, also long"
            "<div class=comments><p>So true</div></div><footer>Imprint</footer></body>")
    rows = [(i, f"http://a.example/{i}", page.replace("{n}", str(i))) for i in range(3)] + [(7, None, None), (8, "x", "plain &lt;b&gt;"), (8, "x", "")]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = "Tea & milk\n\nFirst long paragraph of text\n\nSecond one, also long"
    assert sorted((r.page_id, r.text) for r in got) == [(0, want), (1, want), (2, want), (7, ""), (8, ""), (8, "plain <b>")]
    assert all(r.n_chars == len(r.text) for r in got)


def test_a_layout_named_after_its_sidebar_keeps_the_article(spark):
    text = "<p>A paragraph that is long enough to be the main one.</p>"
    pages = [f"<body><div class='layout has-sidebar'><article>{text}</article><div class=sidebar>Latest posts</div></div><div>Imprint</div></body>",
             f"<body><div class=content-sidebar-wrap><div id=header-1>{text}</div><div class=sidebar>Latest posts</div></div></body>",
             f"<body><div class=search-result>{text}</div><div class=search-result>{text}</div><div class=newsletter>Write to us</div></body>",
             f"<body><article>{text}</article><div class=related><article>Other</article></div><div class=comments>{text}{text}</div></body>"]
    rows = [(i, f"http://{i}.example/", page) for i, page in enumerate(pages)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    want = text[3:-4]
    assert [r.text for r in got] == [want, want, f"{want}\n\n{want}", want]


def test_wrapped_unclosed_and_deep_pages_keep_their_text(spark):
    text = "<p>A paragraph that is long enough to be the main one.</p>"
    pages = [f"<body><form action=x><div>{text}</div><form><input><button>Go</button></form></form></body>", f"<body><nav><a href=x>Home</a><div class=post>{text}</div></body>",
             f"<body><header>Site</header><article><header><h1>Title</h1></header>{text}</article><form>Your name</form></body>",
             f"<body>{text}{'<div>' * 50_000}</body>"]
    rows = [(i, f"http://{i}.example/", page, 0) for i, page in enumerate(pages)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).orderBy("page_id").collect()
    assert [r.text.removeprefix("Home\n\n") for r in got] == [text[3:-4], text[3:-4], f"Title\n\n{text[3:-4]}", text[3:-4]]
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_letter_noise_goes_and_clean_texts_stay(spark, sf_mid):
    docs = table(spark, sf_mid, "documents")
    draw = np.random.default_rng(2)
    noise = [(-i, " ".join("".join(map(chr, draw.integers(97, 123, 7))) for _ in range(60))) for i in range(1, 9)] + [(-20, "\u00bd \u00b2"), (-21, None)]
    rows = docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(noise, "doc_id long, text string").selectExpr("*", "string(null) as lang"))
    kept = {r.doc_id for r in keep_identified(rows).collect()}
    clean = {r.doc_id for r in docs.where("lang is not null and length(text) > 20").collect()}
    assert min(kept) >= 0 and len(clean - kept) <= len(clean) / 200


def test_main_text_beside_the_container_of_other_pages_stays(spark):
    text, more, links = "Main text. " * 60, "More of it. " * 40, "<aside>" + "Other pages " * 60 + "</aside>"
    rows = [(i, f"http://{kind}.example/{i}", f"<body><{kind}><div class=text>{text}</div>{links}"
             f"{f'<section class=more>{more}</section>' if i == 5 else ''}</{kind}><div>Imprint</div></body>")
            for kind in ("article", "div") for i in range(6)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == (f"{text.strip()}\n\n{more.strip()}" if r.page_id == 5 else text.strip()) for r in got)


def test_captures_are_judged_by_the_entries_active_then(spark):
    entries = spark.createDataFrame([
        ("spam", "bad.example", "2024-02-01", True), ("spam", "bad.example", "2024-03-01", False), ("spam", "bad.example", "2024-05-01", True),
        ("ads", "http://ok.example/ads/", "2024-01-01", True), ("ads", None, "2024-01-01", True), ("ads", "late.example", None, True),
        ("tie", "tie.example", "2024-01-01", True), ("tie", "tie.example", "2024-01-01", False)], "list string, address string, dated string, listed boolean")
    cases = [("http://www.BAD.example/x", "2024-01-31", []), ("http://www.bad.example/x", "2024-02-01", ["spam"]), ("//bad.example", "2024-03-01", []),
             ("https://u@bad.example:80?q", "2024-06-01", ["spam"]), ("http://notbad.example/", "2024-06-01", []), ("http://ok.example/ads/1", "2024-06-01", ["ads"]),
             ("http://ok.example/adsense", "2024-06-01", []), ("http://tie.example", "2024-06-01", ["tie"]), (None, "2024-06-01", []), ("http://bad.example", None, [])]
    captures = spark.createDataFrame([(i, u, t, "old") for i, (u, t, _) in enumerate(cases)], "id int, url string, fetched_at string, lists string")
    dated = entries.withColumn("dated", F.col("dated").cast("timestamp"))
    got = filter_captures(captures.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")), dated).orderBy("id").collect()
    assert [r.lists for r in got] == [x for _, _, x in cases] and all(r.kept == (not r.lists) for r in got)
    assert filter_captures(captures.limit(0), dated.limit(0)).count() == 0


def test_captures_meet_only_entries_of_their_own_paths(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(url_lists, "join_common", lambda rows, facts, *more: joined.append(facts) or join_common(rows, facts, *more))
    pages = spark.range(3000).selectExpr("id", "concat('http://one.example/a/', id) as url", "timestamp'2024-06-01' as fetched_at")
    entries = pages.selectExpr("if(id % 2 = 0, 'even', 'odd') as list", "url as address", "timestamp'2024-01-01' as dated", "true as listed")
    got = filter_captures(pages, entries.unionByName(entries.limit(1).selectExpr("'all' as list", "'one.example/a' as address", "dated", "listed")))
    assert all(r.lists == ["all", "odd" if r.id % 2 else "even"] for r in got.collect())
    assert joined[0].agg(F.max(F.size(joined[0].columns[-1]))).first()[0] == 2
