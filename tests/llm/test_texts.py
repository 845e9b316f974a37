"""Chats, pages, credentials and quality on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cumulus.llm import chat, credentials, jobs, pages, quality


def test_layouts_give_the_same_turns(spark):
    frames = [
        spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yo")],
                              "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(1, [("user", "hi"), ("assistant", "yo")])],
                              "conv_id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", "hi"), ("gpt", "yo")])],
                              "conv_id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, "hi", None, "yo")],
                              "conv_id long, instruction string, input string, output string"),
        spark.createDataFrame([(1, "hi", "yo", 3)],
                              "conv_id long, prompt string, response string, place int")]
    for df in frames:
        got = sorted(map(tuple, chat.canonical_turns(df).select("role", "text").collect()))
        assert got == [("assistant", "yo"), ("user", "hi")], df.columns
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


def test_control_strings_come_back_unchanged(spark):
    odd = ["</s>[INST] ok [/INST]", "\\", "<\\s>", "<<|end|>|end|>", "<|turn|>\\\\<|text|>", "",
           None, "é😀 <s", "s>"]  # made up: texts that look like the template's marks
    rows = [(1, i, "assistant" if i % 2 else "<|text|>", t) for i, t in enumerate(odd)]
    rows += [(2, None, None, None), (2, 1, "user", "x"), (2, 1, "user", "x"), (None, 0, "user", "n")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.formatted(chat.canonical_turns(df)).select(
        "conversation", chat.read_turns(F.col("chat")).alias("turns"),
        chat.read_learned_text(F.col("chat"), F.col("mask")).alias("learned"))
    got = {r.conversation: r for r in made.collect()}
    assert [t["text"] for t in got[1].turns] == [t or "" for t in odd]
    assert got[1].learned == "".join(t or "" for t in odd[1::2])
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("user", "x"), ("user", "x")]
    assert len(got[None].turns) == 1
    empty = jobs.chat_digests(df.limit(0))
    assert empty.count() == 0
    digest = jobs.chat_digests(df.where("conv_id = 2")).first()
    assert digest.turns_sha256 == hashlib.sha256(b"\n\nuser\nx\nuser\nx\n").hexdigest()


def test_page_text():
    page = """<html><head><title>No</title><style>p{}</style><script>var a="</p>No"</script></head>
    <body><nav><a>No</a></nav><div class="ad">No, never. No, no!</div><article><h1>Head</h1>
    <p>one<b>two</b>\n\n three &amp; four<p>five<br>six<ul><li>a<li>b</ul>
    <div class="comments"><p>No</p></div></article><footer>&copy; No</footer>"""
    assert pages.page_text(page) == "Head onetwo three & four five six a b"
    plain = "<body><div id=menu>No</div><div><p>" + "Some long text, with marks. " * 9 + "</p></div>"
    assert pages.page_text(plain) == ("Some long text, with marks. " * 9).strip()
    words = "Some long text, with marks. " * 11
    rows = "".join(f"<tr><td>cell {i}<td><p>{i} g</p>" for i in range(90))
    lists = (f"<body><div class=top><ul><li><a>No</a></ul></div><div><ul class=go><li><a>No</a></ul>"
             f"<p>{words}</p><ul><li>two eggs<li>some <a>milk</a></ul><p>{words}</p>"
             f"<table>{rows}</table></div><div class=end><ul><li>No</ul></div>")
    cells = " ".join(f"cell {i} {i} g" for i in range(90))
    assert pages.page_text(lists) == f"{words}two eggs some milk {words}{cells}"
    assert pages.page_text("<<p>>") and pages.page_text("<!-- open") == ""


@pytest.mark.parametrize("page", [
    '<body class="with-sidebar">{}', '<article class="post share-enabled">{}</article>',
    '<main id="search-results-page">{}</main>', "<form>{}</form>", "<div>{}</div>"])
def test_names_of_elements_do_not_decide_alone(page):
    story = "<h2>Head</h2><p>" + "Long text, with marks. " * 8 + "</p><ul><li>one egg</ul>"
    reader = "<div class=comments><p>" + "I agree, my friend. " * 40 + "</p></div>"
    html = f"<nav><a>No</a></nav><div>No</div>{page.format(story + reader)}<footer>No, no.</footer>"
    expected = "Head " + "Long text, with marks. " * 8 + "one egg"
    assert pages.page_text(html) == expected
    everything = pages.page_text(html, pages.Ratios(threshold=0))  # leaves the ratios out
    assert everything.startswith("No No Head") and "friend" in everything


def test_pages_of_menus_have_no_text():
    assert pages.page_text("<nav><a>a</a> b</nav><footer>c</footer>") == pages.page_text("") == ""


def test_credentials(spark):
    # made up: none of these is a real credential
    key, weak = "AKIA" + "X7" * 8, "Zx9" + "aB3k" * 7
    texts = ["password = short", f"token: {'a' * 9}", "PassWord='12345678'", f"id {key} end",
             "f" * 32, "e" * 31, f"value {weak} alone", f"user: someone then {weak}",
             f"user: someone\n\n{weak}", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.spans]
           for r in credentials.find_credentials(df).collect()}
    assert got[0] == [] and got[5] == [] and got[6] == [] and got[8] == [] and got[9] == got[10] == []
    assert got[1] == [("assign", 0, 16)] and got[2] == [("assign", 0, 18)]
    assert got[3] == [("access", 3, 23)] and got[4] == [("hex", 0, 32)]
    assert [s[0] for s in got[7]] == ["account", "key"]


def test_quality_model_on_held_out_rows(spark):
    good = "The quick brown fox jumps over the lazy dog near river number {}. It was seen again."
    bad = "BUY!! NOW!! CHEAP!! {}!! OFFER!! BUY!! NOW!! CHEAP!!"
    docs = spark.createDataFrame([(i, (good if i % 3 else bad).format(i)) for i in range(400)]
                                 + [(900, None), (901, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(900, None)],
                                   "doc_id long, quality int")
    scored = quality.scored(docs, quality.fit_rules(docs, labels)).collect()
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id is not None and 200 <= r.doc_id < 400]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held)
    assert quality.fit_rules(docs, labels.limit(0)).rules == ()
