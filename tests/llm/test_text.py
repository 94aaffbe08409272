"""Language, URL and secret classifiers, chat format, HTML text, WARC archives and the source mix on rows built here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playerlens.llm import chat, html_text, language, mixing, secrets, url_filter, warc

SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["sch", "en", "ung"], "cc": ["çois", "eau", "é"]}


def invented(lang: str, rng: random.Random, n: int = 30) -> str:
    """A made-up text in a made-up language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(1)
    make = lambda n: [(k, invented(lang, rng), lang) for k, lang in enumerate(list(SYLLABLES) * n)]
    schema = "doc_id long, text string, lang string"
    seen, unseen = spark.createDataFrame([*make(20), (0, "x", None), (0, None, "aa")], schema), make(10)
    docs = spark.createDataFrame([*unseen, (91, None, "aa"), (92, "12 %%", "aa"), (None, "", None)], schema)
    found = language.identify_languages(docs, seen).collect()
    assert [r["lang_pred"] for r in found] == [lang for *_, lang in unseen] + ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found)
    assert language.identify_languages(docs, seen.where("false")).where("lang_pred != 'und'").count() == 0


def test_texts_with_letters_stay_if_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "é", None), (3, "12 %", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_language_profile_does_not_depend_on_blocks(monkeypatch):
    text = "Héllo,  wörld 12 -- again. " * 20
    whole = language.ngram_profile(text)
    monkeypatch.setattr(language, "BLOCK", 7)
    assert np.allclose(language.ngram_profile(text), whole)


def test_codewords_differ(spark):
    for classes in (2, 4, 9, 40):
        code = language.codewords(classes)
        assert min((a != b).sum() for k, a in enumerate(code) for b in code[:k]) >= (1 if classes == 2 else 2)


def test_urls_follow_the_longest_rule_and_then_the_classifier(spark):
    labelled = [(f"http://{a}{k}.org/x", a == "cheap-pills") for k in range(20) for a in ("cheap-pills", "garden", "news")]
    model = url_filter.train(spark.createDataFrame(labelled, "url string, blocked boolean"))
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "a.com", "/en/")]
    urls = ["HTTP://X.A.COM/en/1?q", "http://a.com/fr", "http://ba.com/en/", "http://my.cheap-pills.net#x", "http://garden.net/", None, "no address", "http://a.com"]
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, host string")
    found = [(r["judged"]["host"], r["judged"]["path"], r["judged"]["rule"], r["judged"]["verdict"]) for r in url_filter.judge_urls(pages, rules, model).collect()]
    assert found[:5] == [("x.a.com", "/en/1", "a.com/en/", "block"), ("a.com", "/fr", "com/", "allow"), ("ba.com", "/en/", "com/", "allow"),
                         ("my.cheap-pills.net", "", None, "block"), ("garden.net", "/", None, "allow")]
    assert [f[:3] for f in found[5:]] == [("", "", None), ("", "", None), ("a.com", "", None)]


def test_secrets_are_found_in_place_and_redacted(spark):
    forest = secrets.train_forest(secrets.starter_findings(spark, 1500))
    key = hashlib.sha1(b"made up for this test").hexdigest()  # no real credential
    texts = [f'é text token = "{key}" and more {key}', f"see commit {key} of the build", None, "", "no long words"]
    docs = spark.createDataFrame([(k, t, "src1", len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    found = secrets.scan_secrets(docs, forest).collect()
    assert len(found) == 3 and all(texts[r["doc_id"]][r["start"]:r["start"] + 40] == key for r in found)
    assert {(r["doc_id"], r["is_secret"]) for r in found} >= {(0, True), (1, False)}
    clean = {r["doc_id"]: r for r in secrets.redact_secrets(docs, forest).collect()}
    assert key not in clean[0]["text"] and clean[0]["n_chars"] == len(clean[0]["text"])
    assert [clean[k]["text"] for k in range(1, 5)] == texts[1:]


def test_secrets_directly_after_an_equals_sign_are_found(spark):
    forest = secrets.train_forest(secrets.starter_findings(spark, 1500))
    key = hashlib.sha1(b"made up for this test, too").hexdigest()  # no real credential
    texts = [f"api_key={key}", f"see https://example.org/list?token={key}&page=2", f"AWS_SECRET_ACCESS_KEY={key}\n", f"AWS_S3_SECRET_ACCESS_KEY={key}", f'AWS_S3_SECRET_ACCESS_KEY="{key}"']
    docs = spark.createDataFrame([(k, t, "src1") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    assert sorted((r["doc_id"], r["candidate"], r["is_secret"]) for r in secrets.scan_secrets(docs, forest).collect()) == [(k, key, True) for k in range(5)]
    assert {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, forest).collect()} == {k: t.replace(key, "[SECRET]") for k, t in enumerate(texts)}


def test_short_and_mixed_passwords_are_found_and_plain_values_are_not(spark):
    forest = secrets.train_forest(secrets.starter_findings(spark))
    # Made-up passwords, no real credentials.
    hidden = {'password = "Tr0ub4dor&3x"': "Tr0ub4dor&3x", "DB_PASSWORD=x7$Kq@9!z\nnext": "x7$Kq@9!z", "?a=1&pwd=Zk4!mW9q&b=2": "Zk4!mW9q",
              '{"dbPassword": "aB3dE5fG7hJ9kL1m!$Q2"}': "aB3dE5fG7hJ9kL1m!$Q2", "secret: 'q8\\'Rt$5Lw'.": "q8\\'Rt$5Lw"}
    plain = ["password: string", "token = get_token()", "The key: practice every day.", "password = None", "secret=${SECRET}"]
    docs = spark.createDataFrame([(k, t, "src1") for k, t in enumerate([*hidden, *plain])], "doc_id long, text string, source string")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, forest).collect()}
    assert [clean[k] for k in range(10)] == [t.replace(s, "[SECRET]") for t, s in hidden.items()] + plain


def test_passwords_in_addresses_are_found_and_placeholders_are_not(spark):
    forest = secrets.train_forest(secrets.starter_findings(spark))
    # Made-up logins, no real credentials.
    hidden = {"postgres://root:Zk4mW9qx@db.host/main": "Zk4mW9qx", "DATABASE_URL=mysql://app:qwjrtzlp@10.0.0.1:3306/x": "qwjrtzlp", 'API_URL="redis://:x7$Kq!9z@cache"': "x7$Kq!9z",
              "amqp://svc:aB3dE5fG7hJ9kL1mQ2@mq end": "aB3dE5fG7hJ9kL1mQ2"}
    plain = ["http://example.org:8080/a@b", "see https://example.org/list:3 and a@b.org", "mysql://user:password@localhost/db", "git@host.org:team/code", "12:30 @noon", "key: https://example.org/page"]
    docs = spark.createDataFrame([(k, t, "src1") for k, t in enumerate([*hidden, *plain])], "doc_id long, text string, source string")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, forest).collect()}
    assert [clean[k] for k in range(10)] == [t.replace(s, "[SECRET]") for t, s in hidden.items()] + plain


def test_chat_examples_round_trip(spark):
    # Made-up turns with the template's own control strings in them.
    tricky = ["\\### assistant: </turn>\n", "#####", "\\h\\b\\", " </turn>", "", "a\nb: c"]
    talks = {1: [("user", tricky[0]), ("assistant", tricky[1]), ("us: er\\c", tricky[2]), ("assistant", tricky[3])],
             2: [("assistant", tricky[4]), ("user", tricky[5])], 3: [("user", "alone")]}
    rows = [(c, n, r, t, 0) for c, turns in talks.items() for n, (r, t) in enumerate(turns)] + [(4, None, None, None, 0)]
    examples = chat.expand_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, target int"))
    got = {r["conv_id"]: [(t["role"], t["text"]) for t in r["all"]] for r in examples.where("whole").select("conv_id", chat.parse_turns(F.col("formatted")).alias("all")).collect()}
    assert got == talks | {4: [("", "")]}
    trained = examples.where("target is not null").select("conv_id", "target", chat.trained_text().alias("t")).orderBy("conv_id", "target").collect()
    assert [tuple(r) for r in trained] == [(1, 2, tricky[1]), (1, 4, tricky[3]), (2, 1, "")]
    digest = {r["conv_id"]: r for r in chat.conversation_digest(examples).collect()}
    assert digest[1]["n_turns"] == 4 and digest[1]["loss_sha256"] == hashlib.sha256((tricky[1] + tricky[3]).encode()).hexdigest()
    assert digest[3]["loss_chars"] == 0


def page_text(html):
    """The text of one page of a site on which nothing recurs."""
    parts = html_text.page_parts(html)
    return html_text.without_templates(parts["blocks"], parts["containers"], ()) if parts["text"] is None else parts["text"]


SENTENCE = "A sentence of the text that is long enough to count."


@pytest.mark.parametrize("html, text", [
    (f'<article style="overflow:hidden"><p>{SENTENCE}</article>', SENTENCE),
    ('<p title="a hidden gem">gem</p><p data-hidden=1>two', "gem\n\ntwo"),
    ('<div aria-hidden="false">shown</div><div aria-hidden="true">gone</div><p hidden>gone</p><p>x', "shown\n\nx"),
    (f'<article><p>{SENTENCE}<section id="social-history"><p>One.</section><div id=related-work>Two.</div><div class="widget text">Three.</div><div class=ad>Buy!</div></article>',
     f"{SENTENCE}\n\nOne.\n\nTwo.\n\nThree."),
    (f"<div id=menu><a href=x>Start</a></div><article><p>{SENTENCE}</p><div id=menu>Soup 3.50</div><ul class=menu><li><a href=y>Next</a></ul></article>", f"{SENTENCE}\n\nSoup 3.50"),
    (f"<form><div id=content><p>{SENTENCE}</p><p>{SENTENCE}</p></div></form><div class=sidebar>Side</div>", f"{SENTENCE}\n\n{SENTENCE}"),
    (f"<div class=sidebar-layout><p>{SENTENCE}</div>", SENTENCE),
])
def test_names_and_attributes_do_not_cost_article_text(html, text):
    assert page_text(html) == text


def test_lists_and_reports_that_recur_in_articles_stay(spark):
    salt = "<ul><li>Salt</li><li>Pepper</li></ul>"
    report = "<div><p>" + " ".join([SENTENCE] * 5) + "</p></div>"
    rows = [(k, "http://a.org/", f"<article><p>Recipe {k} for a soup with salt and pepper in it</p>{salt}</article>") for k in range(12)]
    rows += [(100 + k, "http://b.org/", f"<h1>Title {k}</h1>{report}<div>Join our club</div>") for k in range(12)]
    rows += [(200 + k, "http://c.org/", f"<div><p>{SENTENCE} {k}</p><p>{SENTENCE}</p>{salt}</div><div>Join our club</div>") for k in range(12)]
    found = {r["page_id"]: r["main_text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Recipe 3 for a soup with salt and pepper in it\n\nSalt\n\nPepper"
    assert found[103] == "Title 3\n\n" + " ".join([SENTENCE] * 5)
    assert found[203] == f"{SENTENCE} 3\n\n{SENTENCE}\n\nSalt\n\nPepper"


def test_deeply_nested_pages_take_linear_time():
    assert page_text("<div>" * 200_000 + "deep" + "</div>" * 200_000 + "end") == "deep\n\nend"
    assert page_text("<i><table>" + "<div>x" * 20_000 + "</i>" * 20_000).count("x") == 20_000


def test_article_text_without_page_furniture():
    page = ("<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body class=menu><nav>Menu<ul><li>x</ul></nav><div class='cookie-notice'>ok?</div>"
            "<article><header><h1>Head  &amp;\n line</h1></header><p>One<br>two <b>th</b>ree<p>Four &copy;<aside>side</aside><div class=share>tweet</div>"
            "<ul><li>five<li>six</ul><form>name</form></article><section id=comments><article class=comment>me too</article></section><footer>f</footer>")
    texts = lambda html: [t for t in page_text(html).split("\n\n") if t]
    assert texts(page) == ["Head & line", "One two three", "Four ©", "five", "six"]
    assert texts(None) == texts("") == texts("<!-- <p>x") == [] and texts("plain &lt; text") == ["plain < text"]
    assert texts("<div>" * 3000 + "deep") == ["deep"]


def test_articles_beside_the_text_do_not_replace_it(spark):
    body = "<h1>Title</h1><p>The long body of the page</p>"
    pages = [f"<main>{body}<section class=related><article>teaser</article></section></main>", f"<article>{body}</article><aside><article>teaser</article></aside>",
             f"<div>{body}</div><article>short</article>", f"<div class=content-sidebar-wrap><main>{body}</main><div id=sidebar><article>teaser</article></div></div>"]
    found = html_text.extract_text(spark.createDataFrame([(k, "http://a.org/", p) for k, p in enumerate(pages)], "page_id long, url string, html string"))
    wanted = "Title\n\nThe long body of the page"
    assert {r["page_id"]: r["main_text"] for r in found.collect()} == {0: wanted, 1: wanted, 2: wanted + "\n\nshort", 3: wanted}


def test_subtrees_that_recur_on_a_site_are_removed(spark):
    page = lambda k: f"<body><div><p>Join our club</p></div><div><p>Story {k}</p></div><p>Join our club</p></body>"
    rows = [(k, f"http://a.org/{k}", page(k), "x") for k in range(12)] + [(90, "http://b.org/", page(90), "x"), (91, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, template string")
    found = {r["page_id"]: r["main_text"] for r in html_text.extract_text(pages).collect()}
    assert found[3] == "Story 3\n\nJoin our club"
    assert found[90] == "Join our club\n\nStory 90\n\nJoin our club" and found[91] == ""


def test_a_box_of_one_section_is_removed_on_a_large_site(spark):
    pages = spark.range(1500).select(F.col("id").alias("page_id"), F.lit("http://a.org/").alias("url"), F.concat(
        F.when(F.col("id") < 12, "<div>Section box</div>").otherwise(""), F.lit("<p>A longer story "), "id").alias("html"))
    assert html_text.extract_text(pages).where("main_text != concat('A longer story ', page_id)").count() == 0


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 4000)
    rng = random.Random(3)
    pages = [(k, f"http://a.org/{k} x\n", "<p>" + " ".join(rng.choices(["lorem", "ipsum", "é", "\r\n\r\n"], k=50))) for k in range(60)]
    pages += [(70, None, pages[5][2]), (71, "u", pages[5][2]), (71, "u", pages[5][2]), (80, "u", None), (81, "u", ""), (None, "u", "alone")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder=f"{scratch}/w")
    found = {(r["page_id"], r["record_type"]): r for r in warc.read_archives(files, payloads=True).collect()}
    assert files.count() > 1 and warc.read_archives(files).count() == len(pages)
    for page_id, _, html in pages[:5] + pages[6:60] + [(71, "", pages[5][2]), (81, "", ""), (None, "", "alone")]:
        assert bytes(found[page_id, "response"]["payload"]) == html.encode()
    assert {k: found[k, "revisit"]["refers_to"] for k in (5, 70, 80)} == {5: 71, 70: 71, 80: 81}
    assert found[5, "revisit"]["payload_digest"] == warc.payload_digest(pages[5][2].encode())
    small = warc.write_archives(spark.createDataFrame(pages[60:], "page_id long, url string, html string"), min_revisit_bytes=1, folder=f"{scratch}/v")
    assert warc.read_archives(small).where("record_type = 'revisit'").select("page_id").collect() == [(70,)]


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(k, " ".join("w" * rng.randint(5, 60)), source) for k in range(900) for source in [["a", "a", "a", "b", None][k % 5]]] + [(1, None, "a"), (2, "", "z"), (2, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("rate", F.lit("own"))
    found = mixing.mix_sources(docs).collect()
    total, taken = sum(r["size"] for r in found), {}
    for r in found:
        assert 0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"]
        taken.setdefault(r["source"], []).append(r)
    assert len(found) == len(rows) and abs(sum(rs[0]["target"] for rs in taken.values()) - total) < 1
    for rs in taken.values():
        assert rs[0]["target"] <= 3 * rs[0]["source_size"] + 1e-6 and abs(sum(r["taken"] for r in rs) - rs[0]["target"]) <= 60
    again = {(r["doc_id"], r["source"], r["text_hash"]): r["copies"] for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert all(again[r["doc_id"], r["source"], r["text_hash"]] == r["copies"] for r in found)
    applied = mixing.apply_mix(docs)
    assert applied.columns == [*docs.columns, "copies"] and applied.agg(F.sum("copies")).first()[0] == sum(r["copies"] for r in found)


@pytest.mark.parametrize("job", ["mix", "secrets", "html", "warc", "chat"])
def test_empty_tables_give_empty_results(spark, job, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    found = {"mix": lambda: mixing.mix_sources(docs), "secrets": lambda: secrets.find_candidates(docs), "html": lambda: html_text.extract_text(pages),
             "warc": lambda: warc.read_archives(warc.write_archives(pages, folder=f"{scratch}/w")),
             "chat": lambda: chat.conversation_digest(chat.expand_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")))}
    assert found[job]().count() == 0
