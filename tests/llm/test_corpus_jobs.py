"""Corpus operators on small made-up rows, against step-by-step versions and round trips."""

import base64
import hashlib
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import bpe, chat, components, decontamination, html_text, parity_join, quality_rules, suffix_dedup, toxicity, warc
from ledgerwatch.llm.text import with_keys

DOCS = "doc_id long, text string, words string, key long"


def made_up(seed: int, n: int = 60) -> list[tuple]:
    """Random words, edited copies, repeated rows and odd rows; the last columns clash with names inside the operators."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(30)) for _ in range(rng.randint(1, 90))) for _ in range(n)]
    for _ in range(n):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "edit"
        texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [None, "", " \n ", texts[0], texts[0].upper(), "one two", "x " * 3000]
    return [(i, t, "w", 7) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicate_classes(spark, size, percent):
    rows = made_up(percent)
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in parity_join.linked(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_document_of_each_class_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e f g", "", 1), (1, "A b c d e f g", "", 1), (None, "a b c d e f g", "", 1),
                                  (5, None, "", 1), (6, None, "", 1)], DOCS)
    left = parity_join.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [1, 5, 6]


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(90)) for c in "abcd")
    rows = [(1, one, "", 1), (1, one, "", 1), (1, two, "", 1), (None, three, "", 1), (None, three, "", 2), (None, four, "", 1),
            (2, one, "", 1), (2, None, "", 1), (2, None, "", 1)]
    left = parity_join.one_of_each(spark.createDataFrame(rows, DOCS))
    found = Counter((r.doc_id, r.text) for r in left.collect())
    assert found == {(1, one): 1, (1, two): 1, (None, three): 1, (None, four): 1, (2, None): 2}
    texts = Counter(r.text or "" for r in suffix_dedup.repeats_removed(left).collect())
    assert texts == {one: 1, two: 1, three: 1, four: 1, "": 2}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_benchmark_items_inside_documents(spark):
    item = "the quick brown fox jumps over the lazy dog near a river"
    long = " ".join(f"w{i}" for i in range(3000))
    docs = [(1, f"{long} {item.upper()}! {long}", "", 1), (2, item.replace("dog", "cat"), "", 1), (3, None, "", 1),
            (4, long, "", 1), (None, item.replace(" ", ", "), "", 1)]
    items = spark.createDataFrame([(10, item), (11, "too short"), (12, None), (10, item)], "item_id long, text string")
    docs = spark.createDataFrame(docs, DOCS)
    got = {(r.doc_id, r.item_id, r.containment) for r in decontamination.contained_items(docs, items).collect()}
    assert got == {(1, 10, 1.0), (None, 10, 1.0)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()} == {2, 3, 4}


def test_quality_counts_and_verdicts(spark):
    prose = " ".join(f"word{i}" for i in range(40)) + "."
    rows = [(1, f"{prose}\nHome | News | Sport | More\n{prose}", "", 1), (2, None, "", 1), (3, "a$b " * 30, "", 1),
            (4, prose, "", 1), (5, "home | news | sport | more | all\n" * 3 + prose[:150], "", 1)]
    got = {r.doc_id: r for r in quality_rules.cleaned(spark.createDataFrame(rows, DOCS)).collect()}
    assert (got[1].n_dup_lines, got[1].n_symbols, got[1].n_repeat_words, got[1].clean_text) == (1, 3, 80, f"{prose}\n{prose}")
    assert (got[3].n_words, got[3].word_chars, got[3].n_symbols, got[3].n_repeat_words) == (30, 90, 30, 30)
    assert got[4].kept and not got[5].kept and got[2].base_failed and got[3].base_failed


def test_repeated_windows_against_counting(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(0, 60))), "", 1) for i in range(80)]
    got = {r.doc_id: r.n_repeat_words for r in quality_rules.cleaned(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text, *_ in rows:
        w = text.split()
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        count = Counter(windows)
        assert got[i] == len({k + j for k, x in enumerate(windows) if count[x] > 1 for j in range(8)})


def small_vocabulary(path) -> str:
    """A made-up vocabulary in the format of the public files: byte symbols and a few merges."""
    letters = bpe.byte_letters()
    merges = [["a", "b"], ["ab", "ab"], ["c", "c</w>"], ["ab", "c</w>"], ["a", "a"], ["aa", "a"]]
    names = letters + [c + "</w>" for c in letters] + [x + y for x, y in merges]
    told = {"version": "1.0", "truncation": None, "padding": None, "post_processor": None, "decoder": None,
            "added_tokens": [{"id": len(names), "content": "<|end|>", "single_word": False, "lstrip": False, "rstrip": False,
                              "normalized": False, "special": True}],
            "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Lowercase"}]},
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
                {"type": "Split", "pattern": {"Regex": r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
            "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                      "end_of_word_suffix": "</w>", "fuse_unk": False, "byte_fallback": False,
                      "vocab": {n: i for i, n in enumerate(names)}, "merges": merges}}
    path.write_text(json.dumps(told), encoding="utf-8")
    return str(path)


def test_token_ids_equal_the_tokenizers_library(spark, tmp_path):
    from tokenizers import Tokenizer

    path = small_vocabulary(tmp_path / "vocabulary.json")
    library, rng = Tokenizer.from_file(path), random.Random(3)
    texts = ["".join(rng.choice("aaabbcc é1!ΑΣ\n") for _ in range(rng.randint(0, 50))) for _ in range(200)]
    texts += [None, "", "a" * 3000, "abc<|end|>ABC <|end|>"]
    rows = bpe.decoded(bpe.encoded(spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], DOCS), path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert [int.from_bytes(r.ids[k:k + 4], "little") for k in range(0, len(r.ids), 4)] == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_chats_read_back_as_written(spark):
    # made-up turns, some of which quote control strings
    odd = ["</s>[INST] ok [/INST]", r"<\|im_end|>", "<|im_end|><|im_start|>user<|im_sep|>", None, "", "é\\", "<|im_sep|>"]
    rows = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(9) for t, role in enumerate(["system", "user", "assistant", "assistant", None])]
    table = spark.createDataFrame(rows + rows[:2], "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.parsed(chat.formatted(table)).collect()}
    for c in range(9):
        mine = sorted((x[1:] for x in rows + rows[:2] if x[0] == c), key=lambda x: x[0])
        assert [(t.role, t.text) for t in got[c].turns] == [(r or "", t or "") for _, r, t in mine]
        assert got[c].learned == "".join(t or "" for _, r, t in mine if r == "assistant")


def test_archives_read_back_with_filters(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é</p>\r\n\r\nWARC/1.1"), (2, None, "<p>é</p>\r\n\r\nWARC/1.1"), (3, "http://c", None), (4, "http://d", "x")]
    path = str(tmp_path / "archives")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.record_id: r for r in warc.read(spark, path).collect()}
    first, second = (rows[f"<urn:page:{i}>"] for i in (1, 2))
    assert (first.record_type, first.refers_to, first.payload) == ("revisit", "<urn:page:2>", None)
    body = pages[0][2].encode()
    assert bytes(second.payload) == body and first.payload_bytes == second.payload_bytes == len(body)
    assert second.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    only = warc.read(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
    assert [r.record_id for r in only.collect()] == ["<urn:page:1>"]
    with pytest.raises(Exception, match="FileNotFoundError"):
        warc.read(spark, str(tmp_path / "missing")).count()


STORY = "<h1>Title of it</h1><p>" + "A long story told in many plain words. " * 6 + "</p>"


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><nav><a>Home</a></nav>{}<footer>Firm</footer></body>',
    '<body><div data-id="menu">{}</div><footer>Firm</footer></body>',
    '<body><form id="aspnetForm"><div class="menu"><a>Home</a></div><div>{}</div></form></body>',
    '<body><aside>More of this<div>{}</div><footer>Firm</footer></body>',
    '<body><article>{}</article><div class="thread"><p>I do not agree with a word of this story</p></div></body>',
    '<body><article>{}</article><div class="zone-9"><p>I do not agree with a word of this story</p></div></body>',
    '<body><div>{}</div><div class="comments"><article class="comment"><p>No, this is all wrong</p></article></div></body>',
    '<body><div class="page with-sidebar"><div>{}</div><div class="sidebar">Read more here</div></div></body>',
])
def test_layout_around_an_article_does_not_hide_it(page):
    # made-up page shapes; without labelled pages, so that only general weights decide
    want = "Title of it\n\n" + ("A long story told in many plain words. " * 6).strip()
    assert html_text.main_text(page.format(STORY), {}) == want
    assert html_text.main_text(page.format(STORY.replace("h1>", "h2>")), {}) == want


def test_main_text_of_made_up_pages(spark):
    page = """<html><head><title>T</title><script>var a = "<p>";</script></head><body><header><p>Site name here</p></header>
      <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="{ad}">Buy this now, it is cheap and good for you</div>
      <article><h1>A  title</h1><p>Running text &amp; more of it,<br>line <b>two</b>.<p>Short.</p>
      <aside>Related: other stories</aside><p>The end of the text.</p></article>
      <section class="comments"><p>I like this text very much indeed</p></section><footer>Imprint</footer>"""
    pages = [(1, page.format(ad="ad")), (2, page.format(ad="advert").replace("article", "div")), (3, None), (4, "<nav>Menu</nav>")]
    got = {r.page_id: r.text for r in html_text.extracted(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    want = "A title\n\nRunning text & more of it, line two.\n\nShort.\n\nThe end of the text."
    assert got == {1: want, 2: want, 3: "", 4: ""}


def test_toxic_wording_is_learned(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rude = ["grobnik", "zwafel", "quarxul"]  # made-up insults
    rows = []
    for i in range(1200):
        words = rng.choices(plain, k=rng.randint(20, 120))
        if i % 4 == 0:
            for _ in range(len(words) // 12 + 1):
                words[rng.randrange(len(words))] = rng.choice(rude)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.trained_on(table.drop("toxic"), table.select("doc_id", "toxic"))
    scored = toxicity.scored(table, model).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(r.score < 0.5 for r in toxicity.scored(odd, model).collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert with_keys(docs).count() == parity_join.linked(docs).count() == quality_rules.cleaned(docs).count() == 0
    assert decontamination.contained_items(docs, items).count() == 0
    assert toxicity.scored(docs, toxicity.trained_on(docs, labels)).count() == 0
    assert html_text.extracted(spark.createDataFrame([], "page_id long, html string")).count() == 0
