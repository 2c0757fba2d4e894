"""The corpus operators against brute-force versions. All texts here are made up for the test."""

import os
import random
import zlib
from collections import Counter, defaultdict
from math import log10

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlens.llm import byte_bpe, decontaminate, fuzzy_lines, host_rules, jaccard_join, language, ppm, repeats, url_rules
from barlens.llm.graph import connected_components
from barlens.llm.html_text import WEIGHTS, content_side, extract_main_text, fit_weights, main_text

SCHEMA = "doc_id long, text string, lang string, source string, extra string, id long, key string"


def some_texts():
    """Random word texts with copies, edits, shared passages, nulls, empty and odd ones."""
    rng = random.Random(7)
    pool = ["the", "of", "Ant", "über", "naïve", "x1", "日本", "long-word"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(pool, k=rng.choice([1, 3, 30, 80, 200]))) for _ in range(60)]
    passage = " ".join(rng.choices(pool, k=45))
    for i in range(0, 40, 4):
        texts.append(texts[i] + "\n" + passage)
        parts = texts[i + 1].split(" ")
        parts[rng.randrange(len(parts))] = "edited"
        texts.append(" ".join(parts))
    return texts + texts[:6] + [None, "", " \t\n", "a", "A\x0bb\r\nc", "no " * 500, "é" * 300, "ende x y"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(some_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, None, -i, "k") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()


def test_repeated_passages(docs, none, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i, w in words.items():
        for s in range(len(w) - 19):
            first.setdefault(tuple(w[s : s + 20]), (i, s))
    for r in repeats.remove_repeats(docs).collect():
        w = words[r.doc_id]
        gone = {p for s in range(len(w) - 19) if first[tuple(w[s : s + 20])] != (r.doc_id, s) for p in range(s, s + 20)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept.encode() == b" ".join(x for p, x in enumerate(w) if p not in gone)
    assert repeats.remove_repeats(none).count() == 0


def test_similar_documents(docs, none, texts):
    sets = {}
    for i, t in texts.items():
        w = lowered(t)
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[b] > root[a]:
                    root[b], changed = root[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard_join.similar_components(none).count() == 0


def test_text_scores(docs, none, texts):
    order = ppm.ORDER
    trained = [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 3]
    after = [defaultdict(Counter) for _ in range(order + 1)]
    for t in trained:
        b = [ppm.START] * order + [*(t or "").encode(), ppm.END]
        for i in range(order, len(b)):
            for k in range(order + 1):
                after[k][tuple(b[i - k : i])][b[i]] += 1

    def score(text):
        b, total = [ppm.START] * order + [*(text or "").encode(), ppm.END], 0.0
        for i in range(order, len(b)):
            gone = set()
            for k in range(order, -1, -1):
                left = {s: n for s, n in after[k].get(tuple(b[i - k : i]), {}).items() if s not in gone}
                if b[i] in left:
                    total += log10((left[b[i]] - 0.5) / sum(left.values()))
                    break
                if left:
                    total += log10(len(left) / 2 / sum(left.values()))
                    gone |= left.keys()
            else:
                total -= log10(256 - len(gone))
        return total

    rows = ppm.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.score == pytest.approx(score(texts[r.doc_id]), rel=1e-9)
        assert r.n_tokens == len(lowered(texts[r.doc_id])) + 1
    assert ppm.score_texts(none, F.lit(True)).count() == 0


def test_text_scores_need_few_shuffles(docs):
    plan = ppm.score_texts(docs, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") <= 4


def test_quality_measures(docs, none, texts):
    for r in host_rules.judge_documents(docs).collect():
        w = (texts[r.doc_id] or "").encode().split()
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        twice = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(twice))
        assert r.base_failed == (len(w) < 50 or 2 * len(twice) > len(w))
    assert host_rules.judge_documents(none).count() == 0


def test_repeated_lines(spark, none):
    base = "The committee met on Tuesday to discuss the new budget for the public library and its opening hours"
    rows = [(1, f"{base}\nshort\n\nown line one"), (2, f"{base}.\nanother line of this text"), (3, base), (4, "short\nowl"), (5, None), (6, ""), (7, "\n \n")]
    rows += [(8, "Opening hours of the reading room are on the notice board."), (9, "Opening hours of the reading zoom are on the notice board.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in fuzzy_lines.remove_repeated_lines(table).collect()}
    assert kept == {1: rows[0][1], 2: "another line of this text", 4: "owl", 5: None, 6: "", 7: "\n \n", 8: rows[7][1]}
    assert fuzzy_lines.remove_repeated_lines(none).count() == 0


def first_of_similar(lines):
    """The numbers of the lines that are linked to an earlier one, by comparing all pairs."""
    n = fuzzy_lines.SHINGLE
    sets = [{x[i : i + n] for i in range(max(1, len(x) - n + 1))} for x in lines]
    head = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if head[a] != head[b] and 100 * len(sets[a] & sets[b]) >= fuzzy_lines.MIN_PERCENT * len(sets[a] | sets[b]):
                low, high = sorted((head[a], head[b]))
                head = [low if h == high else h for h in head]
    return {i for i, h in enumerate(head) if h != i}


def test_near_copies_among_lines_of_one_template(spark):
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3000)]
    lines = []
    for _ in range(300):
        own = rng.sample(pool, 4)
        line = f"Your order {own[0]} was handed to the carrier and will reach {own[1]} within three working days, {own[2]} {own[3]}"
        lines += [line, line.replace(own[3], rng.choice(pool))] if rng.random() < 0.4 else [line]
    rng.shuffle(lines)
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    expected = first_of_similar(lines)
    assert 80 < len(expected) < 200
    assert {r.doc_id for r in fuzzy_lines.repeated_lines(table).collect()} == expected


def test_long_lines_need_more_equal_marks(spark):
    long, differ = 1 << 48, (1 << 16) - 1  # 32 of 48 marks are equal
    rows = [(0, differ), (0, long | differ), (long, long | differ), (long, long | 7)]
    found = spark.createDataFrame(rows, "a long, b long").select(fuzzy_lines._alike("a", "b")).collect()
    assert [r[0] for r in found] == [True, True, False, True]


def test_lines_of_unlike_size_are_not_compared(spark):
    text = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz ", k=400))
    lines = [text, text[:330], text[:250], "abcabc" * 20, "abcabc" * 60]  # the last two have the same three shingles
    table = spark.createDataFrame(list(enumerate(lines)), "key long, line string")
    marks = fuzzy_lines.line_sketches(table).select("key", "mark").distinct()
    pairs = marks.toDF("a", "mark_a").join(marks.toDF("b", "mark_b"), F.col("a") < F.col("b")).where(fuzzy_lines._alike("mark_a", "mark_b"))
    assert {(r.a, r.b) for r in pairs.collect()} == {(0, 1), (3, 4)}


def test_parities_rule_out_only_unlike_lines(spark):
    rng = random.Random(7)
    base = rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400)
    lines = ["".join(base)]
    for edits in range(1, 25):
        line = base.copy()
        for i in rng.sample(range(400), edits):
            line[i] = "#"
        lines.append("".join(line))
    sets = [{x[i : i + 5] for i in range(len(x) - 4)} for x in lines]
    alike = {i for i in range(1, 25) if 100 * len(sets[0] & sets[i]) >= fuzzy_lines.MIN_PERCENT * len(sets[0] | sets[i])}
    rows = spark.createDataFrame(list(enumerate(lines)), "key long, line string")
    pairs = spark.createDataFrame([(0, i) for i in range(1, 25)], "a long, b long")
    left = {r.b for r in fuzzy_lines.possible_pairs(rows, pairs).collect()}
    assert alike <= left and len(left - alike) < 8
    assert {r.b for r in fuzzy_lines.similar_pairs(rows, pairs).collect()} == alike


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_byte_level_bpe_round_trip(docs, none, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.encode_texts(docs, ranks)
    for r in tokens.collect():
        text = texts[r.doc_id] or ""
        assert r.ids == known.encode_ordinary(text)
        assert not text or (r.starts[0] == 0 and r.ends[-1] == len(text))
    assert {r.doc_id: r.bytes.decode() for r in byte_bpe.decode_ids(tokens, ranks).collect()} == {i: t or "" for i, t in texts.items()}
    assert byte_bpe.encode_texts(none, ranks).count() == 0
    both = byte_bpe.encode_and_decode(docs, ranks)
    assert sorted(both.collect()) == sorted(byte_bpe.decode_ids(tokens, ranks).collect())
    workers = [x._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") for x in (both, byte_bpe.decode_ids(tokens, ranks))]
    assert 0 < 2 * workers[0] == workers[1]


def test_languages(spark, none):
    words = {"en": "the house and river walk with what they think", "de": "der Fluß und das Haus schön gehen über nicht", "el": "το σπίτι και ποτάμι είναι"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(list(words) * 20)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 %", None), (902, "𝟏𝟐 𝄞 🏴\U000e0067\U000e007f", None)], "doc_id long, text string, lang string")
    model = language.learn_filter(table.where("doc_id % 4 <> 2"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(table, model).collect()}
    assert found == {i: lang for i, _, lang in rows} | {900: "und", 901: "und", 902: "und"}
    assert language.learn_filter(none).languages == []
    assert {r.lang_pred for r in language.identify_languages(table, language.learn_filter(none)).collect()} == {"und"}


def test_benchmark_search(spark, docs, none, texts):
    items = [(1, "Which river runs through the old town? The green river does."), (2, "One two three four five six."), (3, None), (4, "")]
    items.append((5, "Name the port where both northern kingdoms signed their treaty after the long winter war. Lund."))
    bench = spark.createDataFrame(items, "item_id long, text string")
    leak = f"{texts[2]} {items[0][1].upper()} {texts[3]}"
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(500, leak), (501, "which river runs through the old town, then"), (502, f"{texts[3]} {items[4][1]}&&& {texts[2]}")], "doc_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_items(table, bench).collect()) == [(500, 1), (502, 5)]
    assert decontaminate.find_items(none, bench).count() == decontaminate.find_items(table, bench.limit(0)).count() == 0
    index, rng = decontaminate.ItemIndex([(i, t) for i, t in texts.items() if t]), random.Random(1)
    for _ in range(200):
        terms = set(rng.sample(sorted(index.postings), 40)) | set(decontaminate.hashed(texts[rng.randrange(50)])[:60])
        total = Counter()
        for t in terms & index.postings.keys():
            for item, impact in index.postings[t]:
                total[item] += impact
        assert {i for i, _ in index.search(terms)} == {i for i, s in total.items() if s >= decontaminate.MIN_SCORE - 1e-9}


def test_scores_do_not_depend_on_the_number_of_indexes(docs, spark, texts, monkeypatch):
    bench = spark.createDataFrame([(i % 40, t) for i, t in texts.items() if i < 60] + [(7, texts[7]), (99, None)], "item_id long, text string")

    def found():
        rows = decontaminate.find_items(docs, bench).collect()
        return sorted((r.doc_id, r.item_id, round(r.score, 9), round(r.question_overlap, 9), round(r.answer_overlap, 9)) for r in rows)

    whole = found()
    assert len(whole) > 60
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 9000)
    assert found() == whole


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>News &amp; more</h1><p>One\n two.<p>Short"
            "<div class='comments'><p>Nice post, thanks a lot for it. Really.</div></article><footer>&copy; us</footer></body></html>")
    assert main_text(page) == "News & more\nOne two.\nShort"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<![x <p")], "page_id long, url string, html string")
    assert [r.n_chars for r in extract_main_text(rows).orderBy("page_id").collect()] == [26, 0, 0, 0]


ARTICLE = "<h1>A title</h1><p>The first sentence is here. A second one follows it, and so does a third.</p><p class='share-price'>It rose by two.</p>"


@pytest.mark.parametrize("page", [
    f"<body><div class='page has-sidebar'><nav><a href=/>Home</a></nav><article>{ARTICLE}</article></div></body>",
    f"<html><head><title>T</title><body><article>{ARTICLE}</article></body>",
    f"<body><form action=/><div class=menu><a href=/>Home</a></div>{ARTICLE}</form></body>",
    f"<body><div id='sidebar-wrapper'>{ARTICLE}<div class='sidebar'>Latest news</div></div></body>",
    f"<body>{ARTICLE}<footer>&copy; us</footer></body>",
])
def test_articles_in_odd_pages(page):
    assert main_text(page) == "A title\nThe first sentence is here. A second one follows it, and so does a third.\nIt rose by two."


def test_short_page_without_article():
    assert main_text("<body><nav><a href=/>Home</a></nav><h1>Closed</h1><p>Back soon</body>") == "Closed\nBack soon"


def test_cut_is_a_minimum():
    rng = random.Random(6)
    for _ in range(150):
        n = rng.randrange(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.uniform(0, 2)) for _ in range(rng.randrange(2 * n))] if n > 1 else []

        def cost(side):
            wrong = sum(max(0, -x if kept else x) for x, kept in zip(scores, side, strict=True))
            return wrong + sum(w for a, b, w in edges if side[a] != side[b])

        least = min(cost([i >> j & 1 for j in range(n)]) for i in range(1 << n))
        assert cost(content_side(scores, edges)) == pytest.approx(least)


def test_fitted_classifier(spark):
    pages = [(f"<body><h1>T {i}</h1><p>Body {i}.</p><div><a href=/>more</a> of it</div></body>", f"T {i}\nBody {i}.") for i in range(60)]
    table = spark.createDataFrame([*pages, (None, "x"), ("<p>x", None), ("<p>y", "z")], "html string, text string")
    weights = fit_weights(table)
    assert [main_text(html, weights) for html, _ in pages] == [text for _, text in pages]
    talk = "<ol class=comments><li>Nice post. Thanks a lot for it. It helped me. I will come back to read more of this soon.</ol>"
    assert main_text(f"<article><h1>A</h1><p>One.</p>{talk}</article>", weights) == "A\nOne."
    assert fit_weights(table.limit(0)) == pytest.approx(WEIGHTS)


def test_urls(spark):
    urls = [f"http://spam.test/buy/{i}" for i in range(30)] + [f"http://good.test/read/{i}" for i in range(30)]
    pages = [*urls, "https://A.Example.org/en/12?x=/es/", "http://b.com/de/1", "http://b.com", "nothing", None, "http://c.com/fr/1#top"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    labelled = spark.createDataFrame([(u, "spam" in u) for u in urls] + [(None, None)], "url string, bad boolean")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(table, labelled).orderBy("page_id").collect()]
    assert {x[3] for x in got[:30]} == {"block"} and {x[3] for x in got[30:60]} == {"allow"}
    assert got[60:] == [("a.example.org", "/en/12", "example.org/en/1", "block"), ("b.com", "/de/1", "com/de/", "block"), ("b.com", "", None, "allow"),
                        ("", "", None, "allow"), ("", "", None, "allow"), ("c.com", "/fr/1", "com/fr/", "allow")]
    assert url_rules.judge_urls(table.limit(0), labelled.limit(0)).count() == 0


def test_few_bad_urls_make_no_rule(spark):
    urls = [f"http://h.test/{i}" for i in range(url_rules.MIN_COUNT - 1)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = table.select("url").withColumn("bad", F.lit(True))
    assert {r.verdict for r in url_rules.judge_urls(table, labelled).collect()} == {"allow"}


def test_shingles_of_short_and_wide_lines():
    hashes, first = fuzzy_lines.packed_shingles(pa.array(["abcdef", "ab", "\U0001f600abc", "abcde"]))
    assert first.tolist() == [0, 2, 3, 4, 5]
    assert hashes[0] == hashes[4] and len(set(hashes.tolist())) == 4
