"""Corpus operators against brute-force versions, on small texts made up for the tests.

Personal data and secrets in them are invented.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import decontaminate, likelihood, mixing, pages, personal, quality, repeats, secrets, simhash, urls
from shelfwatch.llm.tokens import NOT_SPACE, SLICE_BYTES, Words

DRAW = random.Random(7)
#: Few different words, so that runs and repeats of all kinds occur.
SMALL = [" ".join(DRAW.choices("a b c dé".split(), k=DRAW.randrange(0, 60))) for _ in range(60)]
ODD = [None, "", " \t\n", "a", "word " * 3, "x" * 3000, "a a a a " * 40, "Ünï cödé\x0btext " * 30]
TEXTS = [*SMALL, *ODD, *SMALL[:5], " ".join(str(i) for i in range(4000))]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with columns whose names clash with those that operators use inside."""
    rows = [(i, text, "en" if i % 3 else None, f"src{i % 4}" if i % 5 else None, len(text or ""), i, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, start bigint, words string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_hash_of_a_word_is_the_same_everywhere():
    import pyarrow as pa

    long = "y" * (SLICE_BYTES + 5)
    w = Words(pa.array(["ab c", None, f"c {long} ab", long]), NOT_SPACE)
    h = w.hashes()
    assert (h[0], h[1], h[3]) == (h[4], h[2], h[5])
    assert len(set(h.tolist())) == 3 and w.text_of.tolist() == [0, 0, 2, 2, 2, 3]


def test_equal_windows_have_equal_symbols():
    draw = np.random.default_rng(3)
    names = draw.integers(0, 2**63, 4, dtype=np.uint64)
    stream = names[draw.integers(0, 4, 30_000)]
    seen = {}
    whole, symbols = repeats.window_symbols(stream, np.arange(30_000) // 50, 5)
    text = np.arange(30_000) // 50
    for at in np.flatnonzero(text[: len(whole)] == text[4:]):
        assert seen.setdefault(tuple(stream[at : at + 5]), (whole[at], symbols[at])) == (whole[at], symbols[at])


@pytest.mark.parametrize("different", [2, 3])
def test_equal_long_windows_of_few_words_have_equal_symbols(different):
    """Passages of 13 words, each with other words around it, as in tables of numbers."""
    draw = np.random.default_rng(different)
    for _ in range(40):
        names = draw.integers(0, 2**63, different, dtype=np.uint64)
        passages = names[draw.integers(0, different, (60, 13))]
        around = names[draw.integers(0, different, (60, 30, 2, 8))]
        stream = np.concatenate([around[:, :, 0], np.repeat(passages[:, None], 30, axis=1), around[:, :, 1]], axis=2)
        _, symbols = repeats.window_symbols(stream.ravel(), np.arange(stream.size) // 29, 13)
        found = np.append(symbols, np.zeros(12, dtype=np.uint64)).reshape(60, 30, 29)[:, :, 8]
        assert (found == found[:, :1]).all()


def test_repeats_are_removed_from_later_documents(docs, nothing):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        own = words(text)
        windows = [tuple(own[k : k + 13]) for k in range(len(own) - 12)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(13)}
        seen.update(windows)
        want[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeats.remove_repeats(docs, filter_bits=12).collect()}
    assert got == want
    assert repeats.remove_repeats(nothing).count() == 0


def test_contamination_equals_a_plain_search(spark, docs, nothing):
    items = [("i1", TEXTS[3]), ("i2", "c b"), ("i3", None), ("i4", " ".join(words(TEXTS[7])[2:25])), ("i2", "c b"), (None, "a b"), ("i5", "")]
    table = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if size and item else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(item)
    for row in decontaminate.contamination(docs, table).collect():
        own, hit, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[row.doc_id] or "").lower()), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
    assert decontaminate.contamination(nothing, table).count() == 0
    assert decontaminate.drop_contaminated(docs, table.where("false")).count() == len(TEXTS)


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**63, 4, dtype=np.uint64)
    fps = np.unique([c ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, 3, replace=False))) for c in centres for _ in range(40)])
    parent = list(range(len(fps)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(fps)):
        for j in np.flatnonzero(np.bitwise_count(fps ^ fps[i]) <= 3):
            a, b = sorted((root(i), root(int(j))))
            parent[b] = a
    want = {i: root(i) for i in range(len(fps))}
    entries = spark.createDataFrame([(int(f), i) for i, f in enumerate(fps.view(np.int64).tolist())], "fp bigint, rep bigint")
    monkeypatch.setattr(simhash, "NODE_LIMIT", 12)  # nodes are divided again
    found = {r.node: r.component for r in simhash.connected_components(simhash.near_links(entries)).collect()}
    assert {i: found.get(i, i) for i in want} == want


def test_near_copies_of_odd_texts(docs, nothing):
    rows = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    empty = [i for i, text in enumerate(TEXTS) if not words(text)]
    assert {rows[i].fp for i in empty} == {0} and {rows[i].component_id for i in empty} == {min(empty)}
    assert all(rows[60 + len(ODD) + i].component_id == rows[i].component_id for i in range(5))
    assert simhash.drop_near_copies(docs).columns == docs.columns
    assert simhash.simhash_components(nothing).count() == 0


def test_quality_measures(docs, nothing):
    for r in quality.judge(docs).collect():
        own, text = words(TEXTS[r.doc_id]), TEXTS[r.doc_id] or ""
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        repeated = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(8)} if len(own) < 500 else set()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated)), text[:50]
        assert r.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own)) and not (r.base_failed and r.kept)
    assert quality.judge(nothing).count() == 0


def test_common_lines_reject_depleted_documents_but_not_copies(spark):
    """Made-up texts: a licence that 15 documents consist of, and 40 copies of one document."""
    licence = "this text is free to use under the terms of the made up licence number 5 and you may copy it to anyone who asks"
    own = [" ".join(f"w{i}x{k}" for k in range(25)) for i in range(60)]
    rows = [(i, f"{licence}\nn{i}", "s") for i in range(15)] + [(20 + i, f"{licence}\n{own[i]}\n{own[i + 15]}", "s") for i in range(15)]
    rows += [(100 + i, f"{own[50]}\n{own[51]} end{i}", "s") for i in range(40)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert kept == {*range(20, 35), *range(100, 140)}


def test_repeated_rows_do_not_add_up(spark):
    """Made-up texts of which half is a common line; each row stands there three times."""
    licence = " ".join(f"licence{k}" for k in range(20))
    draw = random.Random(2)
    own = [" ".join("".join(draw.choices("abcdefgh", k=8)) for _ in range(20)) for _ in range(40)]
    rows = [(i, f"{licence}\n{own[i]}", "s") for i in range(40)] * 3 + [(None, "short", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert quality.keep_good(docs).count() == 121
    assert {round(r.share_left, 1) for r in quality.judge(docs).where("n_words > 1").collect()} == {0.5}
    assert mixing.mixed(docs, {"origin": "source"}, max_epochs=1).where("doc_id is not null").count() <= 120


def test_personal_data(spark, docs, nothing):
    text = "é a@b.com_x@y.org 1.2.3.4.5.6.7.8 999.1.1.1 +1 (234) 555-0000, 4111 1111-1111 1111 call 4111111111111112"
    odd = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "a@b.c " * 700 + "9" * 5000, "x")], "doc_id bigint, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal.find_personal(odd).collect()}
    assert [(kind, text[a:b]) for kind, a, b in found[1]] == [
        ("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (234) 555-0000")
    ]
    assert found[2] == [] and found[3] == [("email", 6 * i, 6 * i + 5) for i in range(700)]
    clean = {r.doc_id: r.text for r in personal.redact(odd).collect()}
    assert clean[1] == "é <email><email> <ip>.<ip> 999.1.1.1 <phone>, <card> call 4111111111111112" and clean[2] is None
    assert personal.redact(docs).columns == docs.columns and personal.redact(nothing).count() == 0


def test_labelers_are_weighed_by_agreement():
    from collections import namedtuple

    Votes = namedtuple("Votes", "kind form known context size n")
    rows = [Votes(4, 1, 1, 1, 1, 90), Votes(4, 0, 1, 0, 1, 90), Votes(4, 1, 0, 1, 1, 10), Votes(4, 0, 0, 0, 1, 10)]
    _, rate = personal.reliabilities(rows)
    assert rate[0][1] - rate[0][0] > 0.9 and abs(rate[1][1] - rate[1][0]) < 0.2


def test_secrets(docs, nothing):
    key = "Zk4Qw9Lm2Xv7Rt5Yb8Nc1Hd6"  # made up
    text = f'token = "{"0a1b2c3d" * 5}" AKIA{"X1" * 8} id {key} 123e4567-e89b-12d3-a456-426614174000 {"word" * 9} sha256:{key}'
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.secrets_in(text)]
    assert [kind for kind, _ in found] == ["assign", "hex", "access", "entropy"] and found[-1][1] == key
    assert secrets.find_secrets(docs).where(F.size("spans") > 0).count() == 0 and secrets.find_secrets(nothing).count() == 0


def test_secrets_of_letters_only():
    """Made-up keys between long words and names."""
    keys = ["ZkQwLmXvRtYbNcHdJpGs", "qzxvkjwpfhtmgbrnlcdyqk"]
    text = f"{keys[0]} getUserAccountInformation {keys[1]} Rechtsschutzversicherungsgesellschaften src/main/resources/templates abcdefghijklmnopqrstuvwxyz"
    assert [text[a:b] for a, _, b in secrets.secrets_in(text)] == keys


def test_page_text(spark):
    rows = [
        (1, "http://a.de/x", "<header><h1>Site</h1></header><article><h1>T &amp; x</h1><p>Hello <b>wor</b>ld<p>next&nbsp;one<div class=comments><p>no</div><form>no</form></article><footer>no</footer>"),
        (2, None, None),
        (3, "http://b.de/", "<div>one two three four five six seven eight nine</div><p>own text here"),
        (4, "http://b.de/2", "<div>one two three four five six seven eight nine</div><p>other text"),
        (5, "http://a.de/y", "<article><h1>T &amp; x"),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r.text for r in pages.extract_text(df).collect()}
    assert got == {1: "T & x\n\nHello world\n\nnext one", 2: "", 3: "own text here", 4: "other text", 5: "T & x"}
    assert pages.extract_text(df.where("false")).count() == 0


def test_text_outside_an_article_is_judged_by_the_host(spark):
    """A story in a div beside a teaser in an article is kept; a notice that the host repeats is not."""
    notice = "<div>we use small files to make this site work for you and others</div>"
    story = "once there was a made up page whose story stood in a plain block"
    rows = [(i, "http://a.de/", f"{notice}<div>by me</div><div>{story} {i}</div><article>read more</article><p>the end") for i in range(3)]
    rows.append((3, "http://b.de/", rows[0][2]))
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3] == f"{notice[5:-6]}\n\n{story} 0\n\nread more"
    assert {found[i] for i in range(3)} == {"read more"}
    rows = [(i, url, html.replace(story, " ".join(f"{word}{i}" for word in story.split()))) for i, url, html in rows]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[1].split("\n\n")[0].startswith("once1 there1") and found[1].endswith("read more") and "files" not in found[1]


def test_urls(spark):
    rules = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/")]
    rows = [("http://A.example.NET/en/1?x", None), ("http://example.net", None), ("http://b.net/en/", None), (None, None), ("x", None)]
    rows += [("http://bad.com/1", True)] * 30 + [("http://good.com/1", False)] * 300 + [("http://new.com/1", True)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id bigint, url string, bad boolean")
    got = {r.page_id: r for r in urls.judge_urls(df, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(5)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "", None, "allow"), ("b.net", "/en/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow")
    ]
    assert (got[5].verdict, got[100].verdict, got[len(rows) - 1].verdict) == ("block", "allow", "allow")
    assert urls.judge_urls(df.where("false"), rules).count() == 0


def test_mix_moves_shortages_to_siblings_first(spark):
    sizes = spark.createDataFrame([("en", "a", 10), ("en", "b", 1000), ("de", "c", 1000)], "lang string, source string, tokens bigint")
    got = {r.source: r.budget for r in mixing.leaf_budgets(sizes, ["lang", "source"], {"lang": {"en": 3}}, 400, 1).collect()}
    assert got == pytest.approx({"a": 10, "b": 290, "c": 100})


def test_mix_fills_budgets(docs, nothing):
    levels = {"language": "lang", "origin": "source"}
    taken = mixing.mix(docs, levels, max_epochs=2).collect()
    assert max(r.copies for r in taken) <= 2 and len({r.doc_id for r in taken}) == len(taken)
    assert [tuple(r) for r in sorted(taken)] == [tuple(r) for r in sorted(mixing.mix(docs, levels, max_epochs=2).collect())]
    assert mixing.mixed(docs, levels).columns == docs.columns
    assert mixing.mix(nothing, levels).count() == 0


def test_scores_prefer_word_order_of_the_corpus(spark, docs, nothing):
    draw = random.Random(5)
    sentence = "the cat sat on a mat and then it ran off to the old barn".split()
    rows = [(i, " ".join(sentence * 40)) for i in range(40)] + [(100, " ".join(sentence * 5)), (101, " ".join(draw.sample(sentence * 5, 70)))]
    got = {r.doc_id: r.per_word for r in likelihood.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[100] > got[101] + 0.3
    odd = {r.doc_id: (r.n_words, r.log_likelihood, r.per_word) for r in likelihood.score_texts(docs).collect()}
    assert len(odd) == len(TEXTS) and odd[60] == (0, 0.0, None)
    assert likelihood.score_texts(nothing).count() == 0


def test_every_word_has_a_probability_of_its_own(spark):
    """Made-up words, two of which have hashes that agree in the last 18 bits; one is frequent, one rare."""
    import pyarrow as pa

    names = [f"w{i}" for i in range(4000)]
    cells, pair = {}, None
    for name, cell in zip(names, (Words(pa.array([" ".join(names)]), NOT_SPACE).hashes() & np.uint64((1 << 18) - 1)).tolist(), strict=True):
        pair = pair or (cell in cells and (cells[cell], name)) or None
        cells[cell] = name
    rows = [(0, pair[0]), (1, pair[1]), (2, " ".join([pair[0]] * 500)), (3, " ".join(name for name in names if name != pair[1]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.per_word for r in likelihood.score_texts(docs).collect()}
    assert got[0] > got[1] + 2
    assert likelihood.word_counts(docs).count() == 4000
    assert likelihood.class_count(10**8) > likelihood.class_count(10**6) > likelihood.class_count(10**4)


def test_chances_add_up_to_one():
    """All words, with counts at hand or joined later, share a probability of 1."""
    counts = np.sort(np.random.default_rng(0).integers(1, 90, 5000))[::-1]
    words = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    vocabulary = likelihood.Vocabulary(words[:600], counts[:600], np.bincount(words % 8, counts, 8))
    classes, share, known = vocabulary.look_up(words)
    network = likelihood.Network(vocabulary.totals)
    near = likelihood.neighbours(classes, np.zeros(5000), 128)
    network.learn(near, classes)
    chance = share + np.where(known, 0, np.log(counts)) + network.log_chance(np.repeat(near[7:8], 5000, axis=0), classes)
    assert np.exp(chance).sum() == pytest.approx(1, abs=1e-3)
