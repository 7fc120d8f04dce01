"""Corpus operators on small made-up rows, against brute force and with odd rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from feewatch.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules
from feewatch.llm import token_counts, token_store, toxicity, url_filter
from feewatch.llm.quality_attention import AttentionModel, score_quality

SCHEMA = "doc_id long, text string, n_lines string"
WORDS = [a + b for a in "ka lo mi tu re so".split() for b in "n da ri mo st".split()]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up(seed, count=60):
    """Invented word salad with copies, near copies, shared lines and odd rows."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(8, 80))) for _ in range(count)]
    texts += texts[:5] + [t + " end" for t in texts[:20]] + ["Shared LINE \n" + t for t in texts[:12]]
    texts += [None, "", "  \n\t ", "one", "\x1codd\x00 space", "a  b\n\nc", "ßéñ 12½ İx", "x " * 3000,
              "the <|endoftext|> name,<|ENDOFTEXT|>x <|startoftext|> y"]
    return [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no id", "kept"), (3, texts[3], "kept")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(1), SCHEMA).cache()


def test_url_parts_and_rules(spark):
    urls = ["HTTP://WWW.Example.COM/en/A?b#c", "http://x.net/fr/1", "no scheme/en/", None, "", "a://b.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("block", "net", "/fr/")]
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(
        pages, rules, url_filter.UrlModel.fit(spark, steps=20)).collect()}
    assert got[0] == ("www.example.com", "/en/A", "example.com/en/", "block")
    assert got[1] == ("x.net", "/fr/1", "net/fr/", "block")
    assert got[5][:3] == ("b.com", "", None)
    assert all(got[i][:3] == ("", "", None) for i in (2, 3, 4))


# Ordinary sites, and made-up unwanted ones, that the training table does not hold
ORDINARY = """en.wikipedia.org www.bbc.co.uk arxiv.org www.gutenberg.org www.harvard.edu www.lego.com www.wired.com
    www.npr.org www.rijksmuseum.nl www.cambridge.org www.mozilla.org www.nyc.gov www.zeit.de www.latimes.com
    www.penguin.co.uk www.astronomy.com my-knitting-blog.com www.cern.ch www.tennis.com www.yale.edu""".split()
UNWANTED = """www.vegas-casino777.com mega-jackpot-slots.net best-poker-bonus.com www.xxx-videos-free.com
    live-sex-cams.net viagra-pharmacy.net cheap-pills-online.org payday-cash-now.com replica-rolex-watches.com
    free-torrent-movies.org cracked-keygen.net hot-adult-chat.com sportsbetting-bonus.com win-free-prize.com
    banner-adclick.com porn-videos.org instant-loans-online.com buy-cheap-followers.com online-slots-bonus.co.uk
    spam-offers-today.com""".split()


def test_unseen_sites_are_told_apart(spark):
    pages = spark.createDataFrame([(i, f"https://{host}/en/page", label) for i, (host, label) in enumerate(
        [(h, "allow") for h in ORDINARY] + [(h, "block") for h in UNWANTED])], "page_id long, url string, want string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], url_filter.UrlModel.fit(spark)).collect()}
    wrong = [(r.url, got[r.page_id]) for r in pages.collect() if got[r.page_id] != r.want]
    assert len(wrong) <= 0.1 * len(got), wrong


def test_quality_statistics_match_brute_force(docs):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, []).collect()}
    for doc_id, text, _ in made_up(1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        inside = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
        assert (got[doc_id].n_words, got[doc_id].n_repeat_words) == (len(words), len(inside))


def test_decision_list_finds_the_planted_rule():
    rows = [dict.fromkeys(quality_rules.FEATURES, 1.0) | {
        "symbol_share": i % 10 / 10, "label": int(i % 10 < 7), "h": i} for i in range(300)]
    rules = quality_rules.learn_rules(rows)
    assert all((not any(r.covers(x) for r in rules)) == bool(x["label"]) for x in rows)
    assert quality_rules.learn_rules([]) == []


def test_shared_lines_go_in_all_batches(docs):
    got = line_dedup.drop_shared_lines(docs, [docs.where("doc_id < 70"), docs.where(
        "doc_id >= 70 or doc_id is null")]).collect()
    assert len(got) == docs.count()
    assert not any("shared line" in r.text.lower() for r in got)
    assert {r.text for r in got if r.doc_id == 0} == {made_up(1)[0][1]}


def without_shared_lines(texts, least_docs):
    """Each text without the lines that so many texts hold, found by counting every line."""
    blanks = " \t\n\x0b\x0c\r"
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    lines = [(t or "").split("\n") for t in texts]
    counts = Counter(k for some in lines for k in {x.strip(blanks).translate(lower) for x in some} if k)
    return [(t, "\n".join(x for x in some if counts[x.strip(blanks).translate(lower)] < least_docs))
            for t, some in zip(texts, lines)]


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_line_removal_equals_counting_every_line(spark, batches):
    rng = random.Random(batches)
    pool = [f"{rng.choice('  AaBb')}{w} {i % 40}{rng.choice(' ' * 3 + chr(9))}" for i in range(60) for w in WORDS[:4]]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 12))) for _ in range(200)] + [None, "", "\n\n", "İ\nß"]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, _row long").cache()
    parts = [rows.where(f"doc_id % {batches} = {i}") for i in range(batches)]
    got = line_dedup.drop_shared_lines(rows, parts, least_docs=6).orderBy("doc_id").collect()
    expected = without_shared_lines(texts, 6)
    assert [r.text for r in got] == [kept for _, kept in expected]
    assert any(t != kept for t, kept in expected[:200]) and any(kept for _, kept in expected)
    assert [r["_row"] for r in got] == list(range(len(texts)))


def test_settled_lines_are_not_counted_again(spark, monkeypatch):
    batch = spark.createDataFrame([(i, f"common\nrare {i}") for i in range(12)], "doc_id long, text string")
    runs = line_dedup.LineRuns(spark, fanout=3)
    runs.add(batch)
    assert runs.unsettled(batch).count() == 12  # the rare lines alone
    plan = runs.unsettled(batch)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1  # the runs are not shuffled
    monkeypatch.setattr(line_dedup, "HEAVY", 12)
    assert runs.unsettled(batch).count() == 13  # very common lines are counted on
    runs.add(batch)
    assert "Exchange" not in runs._merged(0)._jdf.queryExecution().executedPlan().toString()
    runs.add(batch)
    assert [level["runs"] for level in runs.levels] == [0, 1]
    assert [r.docs for r in runs.frequent().collect()] == [36]
    runs.close()


def test_token_files_round_trip(spark, docs, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    token_store.write_tokens(docs, str(tmp_path / "t"), path, end_id=1)
    direct = Tokenizer.from_file(path)
    want = sorted(np.array(direct.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
                  for _, t, _ in made_up(1))
    got = token_store.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert sorted(bytes(r.ids) for r in got) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert [r.doc_id for r in token_store.read_tokens(spark, str(tmp_path / "t"), [7]).collect()] == [7]


def test_packing_is_gapless_and_whole(docs):
    path = tokenizer("byte_bpe_50k.json")
    direct = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, 0, size=128).collect()
    ids = Counter(i for r in got for i in np.frombuffer(r.ids, "<u4").tolist())
    assert ids == Counter(i for _, t, _ in made_up(1)
                          for i in direct.encode(t or "", add_special_tokens=False).ids + [0])
    texts = {i: t for i, t, _ in made_up(1) if i not in (None, 3)}
    for doc_id, text in texts.items():
        pieces = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in got if r.doc_id == doc_id)
        whole = direct.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist() == whole
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == [0, *np.cumsum([p[2] for p in pieces])[:-1].tolist()]
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 128


def test_plan_equals_best_fit_one_by_one():
    rng = random.Random(3)
    counts = Counter(rng.randrange(1, 65) for _ in range(400))
    room = []
    for length in sorted(counts.elements(), reverse=True):
        fits = [i for i, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits, key=room.__getitem__)] -= length
        else:
            room.append(64 - length)
    plan = packing.plan_sequences(counts, 64)
    used = Counter()
    for length, first, last, each, sequence, _ in plan:
        for k in range(last - first + 1):
            used[sequence + k // each] += length
    assert sorted(64 - u for u in used.values()) == sorted(room)


def test_near_copies_match_all_pairs(docs):
    rows = made_up(1)
    sets = [set(jaccard_join.shingles(t or "").tolist()) for _, t, _ in rows]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    near = [[j for j, b in enumerate(sets) if i == j or a and len(a & b) >= 0.8 * len(a | b)]
            for i, a in enumerate(sets)]
    firsts = [i for i, _, _ in rows]  # the least id among all linked rows, directly or not
    for _ in rows:
        firsts = [min((firsts[j] for j in some), key=lambda n: (n is None, n)) for some in near]
    got = Counter((r.doc_id, r.class_id, r.n_links) for r in jaccard_join.near_copies(docs).collect())
    assert got == Counter((i, first, n) for (i, _, _), first, n in zip(rows, firsts, links))
    left = jaccard_join.drop_near_copies(docs)
    assert left.columns == docs.columns and left.where("text is null").count() == 1


def test_large_groups_are_compared_in_blocks(monkeypatch, docs):
    def found():
        return sorted(map(str, jaccard_join.near_copies(docs).select("doc_id", "class_id", "n_links").collect()))

    before = found()
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    monkeypatch.setattr(jaccard_join, "SHARES", 30)  # some texts are common, others are not
    assert before == found()


def test_token_counts_equal_the_unigram_model(docs):
    path = tokenizer("piece_bpe_32k.model")
    pieces = token_counts.unigram_vocabulary(path)
    direct = Tokenizer(models.Unigram([*pieces, ("<unk>", min(s for _, s in pieces))], len(pieces), False))
    direct.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    want = Counter((i, len(direct.encode(t or "").ids)) for i, t, _ in made_up(1))
    assert Counter(map(tuple, token_counts.count_tokens(docs, path).collect())) == want


def test_changed_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = [" ".join(rng.choices(WORDS, k=40)) for _ in range(30)] + [None, "", "short"]

    texts = ["Before, " + t[:60].upper() + t[60:90] + "zz" + t[91:] + " after" for t in items[:30]]
    clean = [" ".join(rng.choices(WORDS, k=90)) for _ in range(30)] + [None, "", "short"]
    docs = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_items(docs, bench, block=20).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(30)} | {(62, 32)}
    assert all(r.start == 8 and r.edits <= 3 for r in got if r.item_id < 30)
    assert decontamination.drop_leaks(docs, bench.limit(0)).count() == docs.count()


def test_short_items_are_found_as_whole_words(spark):
    items = ["Who wrote it?", "ka lo", "ñan", "no", "no", " "]
    texts = ['He asked: "who\nWROTE it?"', "(ka lo) and ka lo", "ka lon", "eñan", "a ñan", "No", "know", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.find_items(docs, bench).collect())
    assert got == [(0, 0, 11, 13, 0), (1, 1, 1, 5, 0), (4, 2, 2, 4, 0), (5, 3, 0, 2, 0), (5, 4, 0, 2, 0)]


def test_items_cut_off_by_the_start_of_a_text_are_found():
    rng = random.Random(8)
    items = [" ".join(rng.choices(WORDS, k=40)).encode() for _ in range(20)]
    texts = [t[24:] + b" and more" for t in items]
    index = decontamination.ItemIndex(list(enumerate(items)), 0.2)
    assert {(n, i) for n, i, *_ in index.matches(texts)} == {(i, i) for i in range(20)}


@pytest.mark.parametrize("most_edits", [0.1, 0.2, 0.3])
def test_no_item_within_the_allowed_edits_is_missed(most_edits):
    """Made-up items of 32 to 400 bytes with all allowed edits, at random or evenly spread."""
    rng = random.Random(7)
    items = [" ".join(rng.choices(WORDS, k=140))[:size].strip().ljust(size, "x").encode()
             for size in [*range(32, 132), *range(132, 400, 9)]]

    def changed(text, even):
        edits, text = int(most_edits * len(text)), bytearray(text)
        for i in range(edits):
            at = (i * len(text) + len(text) // 2) // edits if even else rng.randrange(len(text))
            kind = 0 if even else rng.randrange(3)
            text[at:at + (kind < 2)] = b"#" * (kind != 1)
        return bytes(text)
    index = decontamination.ItemIndex(list(enumerate(items)), most_edits)
    for even in (True, False):
        texts = [b"before " + changed(t, even) + b" after" for t in items]
        found = {(n, i): edits for n, i, _, _, edits in index.matches(texts)}
        assert all(found[i, i] == decontamination.closest(t, texts[i])[0] for i, t in enumerate(items))


def test_items_far_longer_than_the_texts_do_no_harm():
    rng = random.Random(3)
    long = " ".join(rng.choices(WORDS, k=3000)).encode()
    items = [(1, long), (2, long[-60:])]
    for most_edits in (0.0, 0.01, 0.2):
        found = decontamination.ItemIndex(items, most_edits).matches([long[-60:]])
        assert [r[:2] for r in found] == [(0, 2)]


def test_closest_is_the_edit_distance():
    rng = random.Random(2)
    for _ in range(40):
        a, b = (bytes(rng.choices(b"ab ", k=rng.randrange(1, 9))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert decontamination.closest(a, b)[0] == min(row)


def test_toxicity_learns_made_up_insults(docs):
    rng = random.Random(4)
    # "zorgle" and "fnargh" are insults made up for this test.
    rows = [(" ".join(rng.choices(WORDS, k=30)) + (". you zorgle fnargh." if i % 4 == 0 else ""),
             int(i % 4 == 0)) for i in range(200)]
    model = toxicity.ToxicityModel.fit(rows)
    grammar = toxicity.Grammar(model.stems)
    right = [(np.log1p(grammar.features(t)) @ model.weights + model.bias > 0) == y for t, y in rows]
    assert all(right)
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score < 0.5 for r in scores)


def test_grammar_tells_denied_and_reported_insults():
    grammar = toxicity.Grammar([("zorgle", 1, toxicity.INSULT)])  # made up for this test

    def matched(text):
        return [p for p, n in zip(toxicity.PATTERNS, grammar.features(text)) if n]
    assert matched("A zorgle came.") == [toxicity.INSULT]
    assert matched("You are a zorgle.") == [toxicity.DIRECT]
    assert matched("It is not a zorgle.") == [toxicity.DENIED]
    assert matched("She said zorgle.") == [toxicity.REPORTED]
    assert matched("Nothing here.") == []


def test_attention_model_learns_a_bad_passage(docs):
    rng = random.Random(6)
    rows = []
    for i in range(120):
        parts = [" ".join(rng.choices(WORDS, k=100)) for _ in range(3)]
        if i % 2:
            parts[rng.randrange(3)] = " ".join(w + "###" for w in rng.choices(WORDS, k=100))
        rows.append((" ".join(parts), 1 - i % 2))
    model = AttentionModel.fit(rows[:80])
    held_out = model.score([t for t, _ in rows[80:]])
    assert np.mean((held_out > 0.5) == [bool(y) for _, y in rows[80:]]) >= 0.95
    scores = score_quality(docs, model).collect()
    assert len(scores) == docs.count() and not any(math.isnan(r.score) for r in scores)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.near_copies(none).count() == 0
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert packing.pack_documents(none, tokenizer("byte_bpe_50k.json"), 0).count() == 0


def test_insults_are_learned_beside_more_common_ones():
    """Made-up texts: every toxic one holds the common insult, some a rarer one as well."""
    rng = random.Random(9)
    rows = [(" ".join(rng.choices(WORDS, k=30)), 0) for _ in range(60)]
    for i in range(40):
        words = rng.choices(WORDS, k=30) + ["dummkopf"] + ["blockhead"] * (i % 4 == 0)
        rng.shuffle(words)
        rows.append((" ".join(words), 1))
    stems = {stem for stem, _, _ in toxicity.learn_stems(rows)}
    assert any("blockhead".startswith(s) for s in stems) and any("dummkopf".startswith(s) for s in stems)


def test_clauses_are_read_whole():
    """Made-up insults far behind the word that reports or denies them."""
    grammar = toxicity.Grammar([("zorg", 1, toxicity.INSULT), ("gunk", 1, toxicity.DOUBTFUL)])

    def found(text):
        return {p: n for p, n in zip(toxicity.PATTERNS, grammar.features(text)) if n}

    far = "word " * 3000
    assert found(f"She said that {far} he is a zorgle") == {toxicity.REPORTED: 1}
    assert found(f"She said so. {far} you are a zorgle") == {toxicity.DIRECT: 1}
    assert found(f"said {far} zorgle, {far} zorgle\nzorgle") == {toxicity.REPORTED: 2, toxicity.INSULT: 1}
    assert found("what gunk") == {toxicity.DOUBTFUL: 1} and found("not gunk") == found("he said gunk") == {}
