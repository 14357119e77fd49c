"""Quality, secrets, personal data, mixing and hosts on cases that need care; all texts are made up."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import mixing, personal, quality, secrets, urls


def test_lines_are_counted_by_document(spark):
    """Texts of unrelated words from one small vocabulary, with lines that about 12 documents share."""
    draw = random.Random(11)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    shared = [" ".join(draw.choices(vocabulary, k=30)) for _ in range(5)]
    rows = []
    for i in range(120):
        own = [" ".join(draw.choices(vocabulary, k=draw.choice([8, 12, 40])))]
        rows.append((i, "\n".join(draw.sample(shared, draw.choice([0, 1, 2])) + own), f"host{i % 2}"))
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(30)]  # exact copies count once
    texts = defaultdict(set)
    for _, text, host in rows:
        for line in text.split("\n"):
            texts[host, line].add(text)
    common = {key for key, found in texts.items() if len(found) > 10}
    assert common and len({key for key in texts if key[1] in shared}) > len(common)
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    for i, text, host in rows:
        sizes = {line: len(line.replace(" ", "")) for line in text.split("\n")}
        left = sum(n for line, n in sizes.items() if (host, line) not in common) / sum(sizes.values())
        assert got[i].share_left == pytest.approx(left)
        assert got[i].kept == (not got[i].base_failed and got[i].share_left >= 0.3)


def test_near_copies_do_not_make_lines_common(spark):
    """300 copies of a text of 8 lines, each with a word or two changed, beside a quote of one line."""
    draw = random.Random(3)
    lines = [[f"w{draw.randrange(10**6):x}z" for _ in range(40)] for _ in range(8)]
    rows = []
    for i in range(300):
        copy = [list(line) for line in lines]
        for _ in range(i % 3):
            copy[draw.randrange(8)][draw.randrange(40)] = f"changed{'abcdefghij'[i % 10]}{i}"
        rows.append((i, "\n".join(map(" ".join, copy)), "s"))
    rows.append((999, " ".join(lines[2]) + "\n" + " ".join(f"other{k}" for k in range(50)), "s"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert quality.keep_good(docs).count() == 301


def test_secrets_next_to_known_ones():
    key, known = "Zk4Qw9Lm2Xv7Rt5Yb8Nc1Hd6", "0a1b2c3d" * 5
    for text in (f"{key}/{known}", f"{key}/AKIA{'X1' * 8}", f"{known}/{key}", f"{known}+{key}={known}"):
        assert key in [text[a:b].strip("/+=") for a, k, b in secrets.secrets_in(text) if secrets.KINDS[k] == "entropy"]
    assert [secrets.KINDS[k] for _, k, _ in secrets.secrets_in(f"token={key} {known}")] == ["assign", "hex"]


def test_columns_of_the_caller_are_kept(spark):
    rows = [(1, "write to a@b.com", "s", "mine", "own", 16, 7), (2, None, None, None, "own", None, 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, spans string, cleaned string, n_chars bigint, _copy int")
    docs = docs.withColumn("row", F.lit("r")).withColumn("changed", F.lit("c")).withColumn("copies", F.lit("k"))
    clean = personal.redact(docs)
    assert clean.columns == docs.columns
    assert [tuple(r) for r in clean.orderBy("doc_id").collect()] == [
        (1, "write to <email>", "s", "mine", "own", 16, 7, "r", "c", "k"), (2, None, None, None, "own", None, 8, "r", "c", "k")
    ]
    taken = mixing.mixed(docs, {"origin": "source"}, budget=9, max_epochs=3)
    assert taken.columns == docs.columns and [tuple(r) for r in taken.collect()] == [tuple(docs.first())] * 3


def test_mix_takes_whole_documents_in_seeded_order(spark):
    """Every leaf takes all of its documents in each full pass, then a prefix of a shuffled order."""
    draw = random.Random(4)
    rows = [(i, " ".join("w" * draw.randrange(1, 30)), "hot" if i % 10 else f"s{i % 4}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    tokens = defaultdict(dict)
    for i, text, source in rows:
        tokens[source][i] = len(text.split())
    taken = defaultdict(dict)
    for r in mixing.mix(docs, {"origin": "source"}, max_epochs=4).collect():
        taken[r.origin][r.doc_id] = r.copies
    total, room = sum(sum(t.values()) for t in tokens.values()), {s: 4 * sum(t.values()) for s, t in tokens.items()}
    small = [s for s in tokens if s != "hot"]
    assert all(room[s] < total / len(tokens) for s in small)  # so each small source is used up
    assert all(taken[s] == dict.fromkeys(tokens[s], 4) for s in small)
    budget = total - sum(room[s] for s in small)
    used = sum(tokens["hot"][i] * n for i, n in taken["hot"].items())
    assert budget <= used < budget + 30 and set(taken["hot"].values()) == {1}


def test_domains_under_shared_suffixes(spark):
    want = {"www.shop.co.uk": ("shop.co.uk", "co.uk"), "a.b.example.com": ("example.com", "com"), "co.uk": ("co.uk", "co.uk"), "localhost": ("localhost", "localhost"), "": ("", "")}
    domain, suffix = urls.domain_parts(F.col("host"))
    found = spark.createDataFrame([(h,) for h in want], "host string").select("host", domain.alias("domain"), suffix.alias("suffix"))
    assert {r.host: (r.domain, r.suffix) for r in found.collect()} == want
