"""Main text, quality, benchmark leaks and personal data, on small texts made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from menulake.llm import decontamination, main_text, privacy, quality
from menulake.sources.tables import read_table

DOCS = "doc_id long, text string, score string, predicted string, entities string"


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.train_tree(spark)


def test_main_text_leaves_out_what_surrounds_the_article(tree):
    page = """<html><head><title>No</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
      <nav><ul><li><a href=/a>One</a></li></ul></nav><div class="cookie-notice">We use cookies, as you know</div>
      <article><h1>A&nbsp;title</h1><p>First &amp; short<br>line.<p>Second   <b>bold</b>
      line.<div class=ad>Buy this now</div><section id="comments"><p>I do not agree with any of this</p></section></article>
      <script>var t = "</p>";</script><form>Your mail</form><footer>&copy; us</footer>"""
    assert main_text.main_text(page, tree) == "A title\nFirst & short line.\nSecond bold line."


@pytest.mark.parametrize("holder", ["div class='site has-sidebar'><article", "article class='post comments-open'", "div class='content no-banner'"])
def test_main_text_under_any_class_name(tree, holder):
    text = "<h1>Title of the page</h1><p>" + "word " * 30 + "</p><ul><li><a href=/>Linked item one</a> is good</li></ul>"
    page = f"<div class=sidebar><p>{'beside ' * 12}</p></div><{holder}>{text}</{'article' if 'article' in holder else 'div'}><div id=comments><article>{'no ' * 9}</article></div>"
    if "article" not in holder:
        page = page.replace("<article>", "").replace("</article>", "")
    assert main_text.main_text(page, tree) == f"Title of the page\n{'word ' * 29}word\nLinked item one is good"


def test_main_text_of_missing_and_empty_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "y"), (2, None, "", "y"), (3, "w", "<article><p>é😀</p></article>", "z")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "", 0), (2, None, "", 0), (2, None, "", 0), (3, "w", "é😀", 2)]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="<>/!-[]&;#=\"' abpdivnsxcrt\n\0é", max_size=60))
def test_any_markup_can_be_read(html):
    assert all(text == " ".join(text.split()) for text, _, _ in main_text.page_blocks(html))


def test_quality_of_held_out_documents(spark, data_root):
    lake = f"{data_root}/sf0.1"
    scored = quality.document_quality(spark, lake).join(read_table(spark, lake, "labels"), "doc_id").where("held_out")
    good = np.array([(r.score, r.quality) for r in scored.collect()])
    assert (good[good[:, 1] == 1, 0] >= 0.7).mean() > 0.97
    assert (good[good[:, 1] == 0, 0] < 0.7).mean() > 0.9


def test_quality_without_labels_or_rows_keeps_everything(spark):
    docs = spark.createDataFrame([(1, None, "a", "b", "c"), (1, None, "a", "b", "c"), (2, "", "a", "b", "c")], DOCS)
    assert quality.train_quality(docs, docs.where("false"), F.lit(True)) is None
    assert [r.predicted for r in quality.score_quality(docs, None).collect()] == [1, 1, 1]
    model = quality.PuClassifier(np.random.default_rng(1).random((50, quality.N_FEATURES)), np.ones((9, quality.N_FEATURES)))
    assert quality.score_quality(docs, model).columns == ["doc_id", "text", "entities", "score", "predicted"]
    assert quality.drop_poor(docs.where("false"), model).schema == docs.schema


def _words(n, seed):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10 ** 6, n)]


def test_benchmark_items_are_found_wherever_they_begin(spark):
    items = {n: _words(n, n) for n in (3, 5, 9, 15, 22, 48, 49, 90, 140)}
    docs = []
    for n, words in items.items():
        for shift in range(9):
            docs.append((n * 100 + shift, " ".join(_words(shift + 20, 1000 + shift) + words + _words(30, 2000 + shift))))
        changed = words[:n // 2] + ["other"] + words[n // 2 + 1:]
        docs.append((n * 100 + 50, "Intro: " + ", ".join(changed).upper()))
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()] + [(7, None), (8, "")], "item_id long, text string")
    docs = spark.createDataFrame(docs + [(1, None), (2, ""), (3, "clean words only")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, bench, most_items=4).collect()}
    similar = {n for n in items if (s := n - 4) >= 45 and (s - 5) / (s + 5) >= 0.8}  # one changed word breaks five shingles
    assert got == {(n * 100 + k, n) for n in items for k in range(9)} | {(n * 100 + 50, n) for n in similar}
    left = decontamination.drop_contaminated(docs, bench)
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in got}
    assert decontamination.drop_contaminated(docs, bench.where("false")).count() == docs.count()


#: Plain patterns to compare with; the personal data below is invented.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_entities_equal_plain_pattern_search(spark):
    rng = np.random.default_rng(5)
    parts = ["a@b.c", "_x@d.e", "@", ".", "1.2.3.4", "5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "+49 (30) 1234567", "+", "9", " ", "-", "é😀"]
    texts = ["".join(rng.choice(parts, 12)) for _ in range(300)] + ["x" * 30_000, "1" * 30_000, "a." * 9_000 + "@", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in docs.withColumn("found", privacy.entity_spans("text")).collect():
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], r.text or "") if _valid(kind, m.group()))
        assert [(s.start, s.kind, s.stop) for s in r.found] == want, r.text


def test_words_that_disclose_an_entity_are_taken_out(spark):
    rows = [(i, f"{a} of Zamboni {b} bob@site.org the rest") for i, (a, b) in enumerate([("call", "at"), ("friends", "use"), ("house", "or")])]
    rows += [(10 + i, f"the plain text of number {i} at call use or house friends rest") for i in range(40)]
    rows += [(60, None), (61, ""), (61, "")]
    docs = spark.createDataFrame([(i, t, "s", "p", "e") for i, t in rows], DOCS)
    clean = privacy.remove_personal_data(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    got = {r.doc_id: r.text for r in clean.collect()}
    assert got[0] == "call of  at [EMAIL] the rest"
    assert got[15] == dict(rows)[15] and got[60] is None and got[61] == ""
    assert privacy.remove_personal_data(docs.where("false")).count() == 0


def test_words_that_meet_a_common_entity_by_chance_stay(spark):
    # The address is made up for the test; a quarter of the texts have it.
    rng = np.random.default_rng(3)
    words = np.array([f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("la", "ro", "mi", "tu", "ne", "sa", "ki", "do")])
    rows = [(i, " ".join([*rng.choice(words, 4), *(["info@site.org"] if i % 4 == 0 else [])])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert docs.join(privacy.find_personal_data(docs).where("size(revealing) > 0"), "doc_id").count() == 0


def test_time_grows_with_the_number_of_entities(spark):
    n = 40_000  # made-up addresses; copying all earlier ones for each would take minutes
    text = " ".join(f"u{i}@site.org" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string").withColumn("spans", privacy.entity_spans("text"))
    row = docs.select(F.size("spans").alias("n"), F.element_at("spans", -1)["stop"].alias("stop"), privacy.sanitised("text", F.col("spans")).alias("clean")).first()
    assert (row.n, row.stop, row.clean) == (n, len(text), " ".join(["[EMAIL]"] * n))


def test_digest_of_personal_data(spark, tmp_path):
    # The text is made up for the test.
    text = "é a@b.org, 10.0.0.1 and 4111 1111 1111 1111 or +49 (30) 1234567"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spans = sorted((m.start(), k, m.end()) for k, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text) if _valid(kind, m.group()))
    listed = ",".join(f"{list(PLAIN)[k]}:{a}:{b}" for a, k, b in spans)
    got = {r.doc_id: r for r in privacy.personal_data(spark, str(tmp_path)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone, got[1].base_sha256, got[1].spans) == (1, 1, 1, 1, digest(listed), listed)
    assert got[2].base_sha256 == digest("")


def test_a_disclosing_name_may_open_or_close_a_text(spark):
    # Names and addresses are made up for the test.
    rows = [(i, f"Zamboni bob@site.org {w} plain text") for i, w in enumerate(["call", "use", "house"])]
    rows += [(10 + i, f"plain {w} text amy@site.org Quimby") for i, w in enumerate(["call", "use", "house"])]
    rows += [(20 + i, f"the plain text of number {i} at call use or house") for i in range(40)]
    got = {r.doc_id: r.text for r in privacy.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == " [EMAIL] call plain text" and got[10] == "plain call text [EMAIL] "


def test_disclosing_names_of_any_form_are_found_a_paragraph_away(spark):
    # Names and addresses are made up for the test.
    rng = np.random.default_rng(8)
    plain = lambda n: " ".join(rng.choice([f"{a}{b}o" for a in "bdfgklmnprst" for b in "aeiou"], n))
    parts = [(plain(60), plain(60), plain(60)) for _ in range(4)]
    rows = [(i, f"{a} O'Brien, Jean-Luc {b} Li {c} bob@site.org") for i, (a, b, c) in enumerate(parts)]
    copied = f"{plain(20)} Quimby {plain(60)} amy@site.org {plain(30)}"  # one passage in four documents proves nothing
    rows += [(10 + i, f"{plain(9)} {copied} {plain(9)}") for i in range(4)]
    rows += [(20 + i, plain(300)) for i in range(200)]
    got = {r.doc_id: r.text for r in privacy.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(4)] == [f"{a} ,  {b}  {c} [EMAIL]" for a, b, c in parts]
    assert all(got[i] == dict(rows)[i] for i in range(20, 220))
    assert all("Quimby" in got[i] for i in range(10, 14))
