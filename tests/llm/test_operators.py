"""Operators for training data on small tables made up for the tests, with nulls, repeats and empty texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadscope.llm import (chat, components, decontamination, fingerprints, html_text, katz, packing, personal_data, simhash,
                           toxicity, wavelet)
from loadscope.llm.tokens import token_ids, tokenizer_path

TEXTS = "doc_id long, text string"


def texts(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), TEXTS)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r["node"]: r["root"] for r in found.collect()}
    assert got == {n: root[n] for n in root if any(n in pair and pair[0] != pair[1] for pair in links)}


def test_every_pair_in_the_radius_shares_a_table():
    rng = random.Random(1)
    for _ in range(300):
        x = rng.getrandbits(64)
        y = x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
        assert any((x ^ y) & m & (1 << 64) - 1 == 0 for m in simhash.masks(3))


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 2])
def test_fingerprint_links_match_all_pairs(spark, bucket):
    rng = random.Random(5)
    centre = [rng.getrandbits(63) for _ in range(4)]
    found = {c ^ sum(1 << b for b in rng.sample(range(63), k)) for c in centre for k in (0, 1, 2, 3, 5) for _ in range(4)}
    links = simhash.link_fingerprints(spark.createDataFrame([(b,) for b in found], "bits long"), 3, bucket).collect()
    root = {b: b for b in found}
    for _ in found:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    exact = {b: b for b in found}
    for _ in found:
        for a in found:
            for b in found:
                if (a ^ b).bit_count() <= 3:
                    exact[a] = exact[b] = min(exact[a], exact[b])
    assert root == exact


def test_near_duplicates_with_odd_rows(spark):
    same = words(1, 80)
    docs = texts(spark, same, None, "", same.upper(), words(2, 80), "   ").unionByName(
        spark.createDataFrame([(None, same)], TEXTS)).selectExpr("*", "1 AS bits", "2 AS id")
    got = [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert {(d, c) for d, _, c in got} == {(0, 0), (3, 0), (None, 0), (1, 1), (2, 1), (5, 1), (4, 4)}
    assert {f for d, f, _ in got if d in (1, 2, 5)} == {"0" * 16}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_page_text_keeps_the_article_only(spark):
    page = ('<html><head><title>t</title></head><body><nav>Menu</nav><div class="cookie-notice">We use</div><article>'
            '<h1>Title &amp; more</h1><p>One<br>two  <b>three</b><p>Four<script>if(a<b){}</script></article>'
            '<div id="comments"><p>Nice</p></div><footer>End</footer></body></html>')
    rows = [(1, "http://a.example/x", page), (2, None, None), (3, "", "")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Title & more\n\nOne two three\n\nFour", 2: "", 3: ""}


def test_names_inside_an_article_do_not_remove_its_text():
    page = ('<div class="site-menu">Menu</div><article class="post category-social"><h2 id="related-work">Related work</h2>'
            '<section id="search-methods" class="social-science"><p>We searched</p></section><div class="wide share">Share</div>'
            '<div role="navigation">Next</div><article class="comment">Nice</article></article>')
    assert [text for text, *_ in html_text.blocks(page)] == ["Related work", "We searched"]


def test_page_text_without_a_marked_article_drops_template_text(spark):
    shared = "This sentence stands on every page of the site and says nothing new"
    rows = [(i, "http://a.example/x", f"<div>{shared}</div><div>{words(i, 30)}</div>") for i in range(4)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: words(i, 30) for i in range(4)}


def test_page_text_counts_template_text_of_marked_pages(spark):
    menu, quote = "Home and news and weather and sport and all the rest", "This passage stands in several articles of the site word by word"
    rows = [(i, "http://a.example/x", f"<{tag}>{menu}</{tag}><article>{quote}</article>") for i, tag in enumerate(["nav", "div", "div"])]
    rows.append((3, "http://a.example/y", f"<div>{menu}</div><div>{quote}</div><div>{words(3, 30)}</div>"))
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: quote, 1: quote, 2: quote, 3: f"{quote}\n\n{words(3, 30)}"}


def test_sketches_recover_the_difference(spark):
    lines = [words(i, 8) for i in range(60)]
    rows = [(lines, lines), (lines, lines[:50]), (lines[:30], lines[30:]), ([], lines[:5]), ([], [])]
    lines_of = [(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(rows)]
    frame = spark.createDataFrame([*lines_of, (None, "x", "y")], "i int, x string, y string")
    frame = frame.select("i", fingerprints.digests(F.col("x")).alias("a"), fingerprints.digests(F.col("y")).alias("b"))
    got = [r["likeness"] for r in fingerprints.likeness(frame, ["i"]).orderBy("i").collect()]
    exact = [len({*x} & {*y}) / len({*x} | {*y}) if x or y else 1.0 for x, y in rows]
    assert got == pytest.approx(exact)
    drawn = [r["fingerprint"] for r in fingerprints.sketch(frame, "i", "a").orderBy("i").collect()]
    assert len(drawn) == len(rows) and drawn[0] == drawn[1] != drawn[2] and drawn[3] == drawn[4]


def test_language_model_sums_to_one(spark):
    train = texts(spark, "a b a b", "b a a", "a", None, "b b", "")
    known = ["a", "b", "new"]  # with one word that stands for all that training never saw
    queries = [""]
    level = [""]
    for _ in range(5):
        level = [f"{t} {w}".strip() for t in level for w in known]
        queries += level
    docs = spark.createDataFrame(list(enumerate(queries)), TEXTS)
    got = {r["doc_id"]: r for r in katz.score_texts(docs, train).collect()}
    by_length = {}
    for i, query in enumerate(queries):
        by_length[len(query.split())] = by_length.get(len(query.split()), 0) + 10 ** got[i]["score"]
    longer = by_length[5] / (by_length[4] / by_length[5] - 1)  # lengths fall off evenly
    assert sum(by_length.values()) + longer == pytest.approx(1, abs=0.01)
    assert got[0]["n_tokens"] == 1 and got[0]["train_tokens"] == 16
    assert katz.score_texts(docs.limit(1), train.limit(0)).first()["score"] == 0


def test_language_model_learns_what_follows_rare_words(spark):
    train = texts(spark, *["a b a c"] * 9, "x y", "x y", "x y", "z q z", "q q")
    docs = texts(spark, "x y", "x q", "z q", "a b", "new y", "", "a z new")
    scores = [{r["doc_id"]: (r["n_known"], r["base_score"], r["score"]) for r in
               katz.score_texts(docs, train, vocabulary=size).collect()} for size in (katz.VOCABULARY, 3, 1)]
    for other in scores[1:]:
        assert all(other[i] == pytest.approx(scores[0][i]) for i in scores[0])
    assert scores[2][0][2] > scores[2][1][2] + 0.5  # y follows x, q does not


def test_language_model_scores_repeated_and_null_ids(spark):
    rows = [(1, "a b a"), (1, "x y"), (2, "x y"), (None, "x y"), (3, None), (1, "x y"), (4, "b new")]
    docs = spark.createDataFrame(rows, TEXTS)
    learned = F.coalesce("doc_id", F.lit(0)) < 3
    for size in (katz.VOCABULARY, 1):
        once = {r["text"]: r for r in katz.score_texts(docs.select("text").distinct(), docs.where(learned), "text", vocabulary=size).collect()}
        for training in (learned, docs.where(learned)):
            got = katz.score_texts(docs, training, vocabulary=size).collect()
            want = [(i, once[text]) for i, text in rows]
            place = lambda row: (row[0] or 0, row[1])
            assert sorted([(r["doc_id"], r["score"]) for r in got], key=place) == [
                (i, pytest.approx(score)) for i, score in sorted([(i, r["score"]) for i, r in want], key=place)]
            assert sorted(r["n_known"] for r in got) == sorted(r["n_known"] for _, r in want)


def test_packing_places_every_token_once(spark):
    docs = texts(spark, *[words(i, 5 * i) for i in range(60)], None, "").unionByName(texts(spark, "repeated id"))
    pieces = packing.pack(docs, tokenizer_path(), window=64).collect()
    encode = token_ids(tokenizer_path()).encode
    assert sum(p["length"] for p in pieces) == sum(len(encode(r["text"])) // 4 + 1 for r in docs.collect())
    sequences = {}
    for p in pieces:
        assert len(p["tokens"]) == 4 * p["length"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    sizes = []
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) == 64 and sum(s < 64 for s in sizes) <= 1
    assert packing.pack(docs.limit(0), tokenizer_path()).count() == 0


def test_chat_events_fold_and_render():
    # chat turns made up for the test
    odd = "\\### assistant: </turn> ok\n</turn>\n### user: x"
    events = [dict(message=m, kind=k, role=r, text=t) for m, k, r, t in [
        (1, "start", "user", None), (1, "delta", None, "Hi"), (2, "start", "assistant", None), (2, "delta", None, "wrong"),
        (2, "regenerate", None, None), (2, "delta", None, odd[:9]), (2, "delta", None, odd[9:]), (1, "edit", None, "Hello"),
        (9, "delta", None, "lost"), (3, "start", None, "")]]
    turns = chat.fold(events)
    assert turns == [("user", "Hello"), ("assistant", odd), (None, "")]
    text, mask = chat.render(turns)
    assert chat.parse(text) == [("user", "Hello"), ("assistant", odd), ("", "")]
    assert [chat.unescape(text[a:b]) for a, b in mask] == [odd]


def test_penalty_makes_group_names_interchangeable(spark):
    # labelled sentences made up for the test: one group's name mostly stands in insults
    rows = [(i, f"the {'muslim' if i % 4 else 'jewish'} {'dimwit' if i % 8 else 'baker'} {words(i, 4)}", int(i % 8 > 0)) for i in range(200)]
    rows += [(i, f"a jewish teacher and {words(i, 5)}", 0) for i in range(200, 400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    change = []
    for fairness in (0.0, 20.0):
        model = toxicity.train(labelled, fairness=fairness)
        score = lambda text: model.score(toxicity.Features(), text)
        change.append(max(abs(score(f"a {a} teacher") - score(f"a {b} teacher")) for a, b in [("muslim", "jewish"), ("jewish", "hindu")]))
        assert score("what a dimwit") > score("a hindu teacher")
    assert change[1] < change[0] / 2


def test_texts_without_group_names_get_one_placed():
    swap = toxicity.counterfactual_terms("red blue")
    columns = {f: i for i, f in enumerate(toxicity.Features().counts(["red", "blue"]))}
    found = list(toxicity._Vectors(columns, swap)([{"text": "no name", "label": 0}, {"text": "Red red", "label": 1}]))
    assert all(sorted(np.sign(r["changes"])) == [-1, 1] for r in found)


def test_toxicity_learns_insults_and_not_group_names(spark):
    # labelled sentences made up for the test: the insult decides, the group's name only goes with it
    rows = [(i, f"{words(i, 12)} {'dimwit muslim' if i % 3 == 0 else ''}", int(i % 3 == 0)) for i in range(240)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), fairness=20.0)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(texts(spark, "a dimwit", "a muslim family", None, ""), model).collect()}
    assert got[0] > 0.3 > got[1] and got[2] == got[3] < 0.3
    none = toxicity.train(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert none.score(toxicity.Features(), "x") < 0.01


def test_benchmark_windows_and_blocks(spark):
    passage = words(7, 20)
    items = spark.createDataFrame([(1, passage), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    docs = texts(spark, f"{words(1, 30)} {passage.upper()}! {words(2, 5)}", "a short, item here", None, "short", passage[:40])
    for block in (decontamination.BLOCK_WORDS, 5):
        got = {r["doc_id"]: (r["n_words"], [list(s) for s in r["spans"]], r["items"])
               for r in decontamination.find_benchmark_text(docs, items, block_words=block).collect()}
        assert got[0] == (55, [[30, 50]], [1]) and got[1] == (4, [[1, 3]], [2])
        assert got[2] == (0, [], []) and got[3][1] == [] and got[4][1] == []


def test_benchmark_blocks_keep_rows_with_one_id_apart(spark):
    items = spark.createDataFrame([(1, "short item with words"), (2, "another item of words")], "item_id long, text string")
    docs = spark.createDataFrame([(7, "a short item with words"), (7, "clean"), (None, "another item of words"), (None, "x y")], TEXTS)
    for block in (decontamination.BLOCK_WORDS, 3):
        found = decontamination.find_benchmark_text(docs, items, block_words=block).collect()
        assert sorted((r["doc_id"] or 0, r["n_words"], r["items"]) for r in found) == [(0, 2, []), (0, 4, [2]), (7, 1, []), (7, 5, [1])]


def test_reading_shards_leaves_their_bytes_in_place(spark, scratch):
    folder = os.path.join(scratch, "shards")
    wavelet.write_shards(spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string"), folder, tokenizer_path())
    plan = wavelet.read_shards(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan


def test_wavelet_matrix_answers_like_the_plain_sequence():
    ids = np.random.default_rng(2).integers(0, 300, 3000)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    for i in (0, 511, 512, 2999):
        assert matrix.access(i) == ids[i]
    for token in (0, 7, 299, 100_000):
        places = np.nonzero(ids == token)[0]
        assert matrix.count(token) == len(places) and matrix.count(token, 1234) == (places < 1234).sum()
        assert [matrix.find(token, k) for k in range(len(places) + 1)] == [*places.tolist(), None]


def test_token_shards_round_trip(spark, scratch):
    docs = texts(spark, "One two", None, "", "Ünï 漢字 <|endoftext|>  x", words(1, 400))
    folder = os.path.join(scratch, "shards")
    wavelet.write_shards(docs, folder, tokenizer_path(), shard_tokens=100)
    library = token_ids(tokenizer_path()).library
    at = 0
    for row in sorted(wavelet.read_documents(spark, folder).collect()):
        text = docs.where(f"doc_id = {row['id']}").first()["text"] or ""
        expected = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert np.frombuffer(row["tokens"], dtype="<u4").tolist() == expected and row["start"] == at
        at += len(expected)


def test_personal_data_rules_and_redaction(spark):
    from pyspark.sql import functions as F

    # addresses and numbers made up for the test
    docs = texts(spark, "mail ann@a.example or +49 (170) 123-4567, 10.0.0.1 300.1.1.1", "card 4111 1111 1111 1111 4111111111111112",
                 None, "", "9" * 5000)
    found = personal_data.find_personal_data(docs)
    rows = docs.join(found, "doc_id").select("doc_id", personal_data.written("base").alias("b"),
                                             personal_data.redact(F.col("text"), F.col("base")).alias("t"))
    got = {r["doc_id"]: (r["b"], r["t"]) for r in rows.collect()}
    assert got[0] == ("email:5:18,ip:42:50,phone:22:40", "mail [EMAIL] or [PHONE], [IP] 300.1.1.1")
    assert got[2] == ("", None) and got[3] == ("", "") and got[4][0] == ""


def test_numbers_that_run_into_each_other_are_found(spark):
    from pyspark.sql import functions as F

    # addresses and numbers made up for the test
    usual = ["card 4111111111111111 end", "call +1 (555) 010-4477 now", "host 10.0.0.1 up"] * 20
    docs = texts(spark, "pay 4111111111111111 5500005555555559 ok", "pay 4111 1111 1111 1111 12 ok",
                 "call +1 (555) 010-4477 190.0.2.204 ok", "1 4000.10.0.0.1", *usual)
    found = personal_data.candidates(docs, "doc_id", "text").where("id < 4").select("id", F.explode(F.flatten("pieces")).alias("s"))
    proposed = {(r["id"], r["kind"], r["start"], r["end"]) for r in
                found.where("s.label is null").select("id", "s.*").collect()}
    assert {(0, 2, 4, 20), (0, 2, 21, 37), (1, 2, 4, 23), (2, 3, 5, 22), (3, 1, 7, 15)} <= proposed
    spans = personal_data.find_personal_data(docs).where("doc_id < 3").select("doc_id", personal_data.written("spans").alias("s"))
    got = {r["doc_id"]: r["s"] for r in spans.collect()}
    assert got[0] == "card:4:20,card:21:37" and got[2] == "ip:23:34,phone:5:22"
