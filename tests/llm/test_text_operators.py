"""Text operators on small rows, most against brute force. All texts and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, fingerprints, graphs, mixing, near_dedup, packing, passages, quality, secret_scan, toxicity, warc
from tidemark.session import fresh_dir

SCHEMA = "doc_id long, text string, source string, key string, size int"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (905, "é ß 漢字 😀"), (None, "no id")]


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", "k", 1) for i, t in rows], SCHEMA)


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioustrnl") for _ in range(r.randint(2, 7))) for _ in range(words))


def edited(text, seed, changes=1):
    words, r = text.split(), random.Random(seed)
    for _ in range(changes):
        words[r.randrange(len(words))] = f"changed{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    base = [prose(s, 40 + 5 * s) for s in range(12)]
    texts = base + [edited(base[i % 12], i, 1 + i % 3) for i in range(48)] + [base[3], base[3].replace(" ", "\n "), prose(99, 3000)]
    return [*enumerate(texts), *ODD]


def test_exact_groups_match_brute_force_even_when_tables_spill(spark, corpus):
    want = defaultdict(list)
    for i, t in corpus:
        want[re.sub("[\t-\r ]+", " ", t or "")].append(i)
    for table_bytes in (1 << 20, 2000):
        got = exact_dedup.exact_groups(frame(spark, corpus), table_bytes=table_bytes).collect()
        assert len(got) == len(corpus)
        for row in got:
            group = next(g for g in want.values() if row.doc_id in g)
            assert (row.group_size, row.keep_id) == (len(group), min((i for i in group if i is not None), default=None))
    assert exact_dedup.exact_groups(frame(spark, [])).count() == 0
    kept = exact_dedup.drop_copies(frame(spark, corpus))
    assert kept.columns == frame(spark, []).columns and kept.count() == len(want)


def _sets(rows, size):
    for i, t in rows:
        words = re.findall("[^\t-\r ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        n = min(size, len(words))
        yield i, {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()


def test_near_groups_match_brute_force(spark, corpus):
    sets = {i: s for i, s in _sets(corpus, 3) if i is not None}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: r for r in near_dedup.near_groups(frame(spark, corpus), 3, 85).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert near_dedup.near_groups(frame(spark, [])).count() == 0


def test_shared_passages_cover_what_documents_share(spark):
    shared = prose(500, 60)
    rows = [(1, prose(1, 80) + " " + shared + " " + prose(2, 30)), (2, shared + " " + prose(3, 90)), (3, prose(4, 200)),
            (4, prose(5, 20) + " " + " ".join(shared.split()[:40])), *ODD]
    got = {(r.doc_id, r.start_word, r.end_word, r.other_id) for r in passages.shared_passages(frame(spark, rows)).collect()}
    assert got == {(1, 80, 140, 2), (2, 0, 60, 1)}
    assert passages.shared_passages(frame(spark, [])).count() == 0


def test_passages_ending_in_common_boilerplate_match_brute_force(spark):
    common, r = prose(600, 45), random.Random(7)
    pairs = [prose(700 + i // 2, 10 + i // 2 % 3 * 5) for i in range(80)]
    rows = [(i, f"{prose(800 + i, r.randint(5, 40))} {pairs[i] if i < 80 else ''} {common} {prose(2000 + i, 30)}") for i in range(400)]
    rows += [(500, f"{rows[0][1]} {prose(3000, 60)} {rows[0][1]}")]
    holders, want = defaultdict(set), {}
    texts = {i: t.split() for i, t in rows}
    for i, words in texts.items():
        for at in range(len(words) - 49):
            holders[tuple(words[at:at + 50])].add(i)
    for i, words in texts.items():
        passages_of = []
        for at in range(len(words) - 49):
            if others := holders[tuple(words[at:at + 50])] - {i}:
                if not passages_of or at > passages_of[-1][1]:
                    passages_of.append([at, at, min(others)])
                passages_of[-1][1:] = [at + 50, min(passages_of[-1][2], *others)]
        want.update({(i, start): (end, other) for start, end, other in passages_of})
    got = passages.shared_passages(frame(spark, rows)).collect()
    assert len(want) > 80 and {(r.doc_id, r.start_word): (r.end_word, r.other_id) for r in got} == want


def test_packing_places_every_piece_once(spark):
    r = random.Random(4)
    lengths = [r.choice([1, 7, 30, 64, 100, r.randint(1, 100)]) for _ in range(700)]
    df = spark.createDataFrame(list(enumerate(lengths)), "piece_id long, length int").repartition(5)
    bins = defaultdict(list)
    for row in packing.pack(df, 100).collect():
        bins[row.sequence_id].append((row.offset, row.length))
    first_fit = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, used in enumerate(first_fit) if used + length <= 100), None)
        if at is None:
            first_fit.append(length)
        else:
            first_fit[at] += length
    assert sum(map(len, bins.values())) == 700 and len(bins) <= 1.01 * len(first_fit)
    for pieces in bins.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert packing.pack(df.limit(0), 100).count() == 0


def test_packed_sequences_follow_the_mix(spark):
    import corpus_pipeline

    # The long texts of one source run out halfway through the mix.
    rows = [(i, prose(i, 900), "long") for i in range(100)] + [(i, prose(i, 90), "short") for i in range(1000, 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, {"long": 1.0, "short": 1.0}, block_size=5000).drop("mix_block")
    got = corpus_pipeline.packed(spark, mixed, "").orderBy("sequence_id", "offset").collect()
    assert sorted(r.doc_id for r in got if not r.piece) == [i for i, *_ in rows]
    bins = defaultdict(list)
    for row in got:
        bins[row.sequence_id].append(row)
    total = sum(r.length for r in got)
    assert sorted(bins) == list(range(len(bins))) and len(bins) <= total / 4096 + 2
    for pieces in bins.values():
        assert [r.offset for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1] and sum(r.length for r in pieces) <= 4096
    long = sum(r.length for r in got if r.doc_id < 1000)
    for share in (0.25, 0.5, 0.75):
        read = [r for r in got if r.sequence_id < 2 * share * long / 4096]
        assert abs(sum(r.length for r in read if r.doc_id < 1000) / sum(r.length for r in read) - 0.5) < 0.1


def test_tokens_equal_those_of_the_tokenizer(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = [*corpus, (990, "It's, ok. A<|endoftext|>b <|ENDOFTEXT|> ΟΔΟΣ x,,y 12.5 É, \x1cq\x85z")]
    ids = defaultdict(list)
    for row in packing.tokenize(frame(spark, rows), path, 64, 1).orderBy("doc_id", "piece").collect():
        assert row.start == len(ids[row.doc_id]) and row.length == len(row.ids) <= 64
        ids[row.doc_id] += row.ids
    assert ids == {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}


def test_every_source_gets_its_share_to_within_one_block(spark):
    weights, period = {"s0": 0.55, "s1": 0.3, "s2": 0.15}, 40
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10).alias("text"), F.concat(F.lit("s"), (F.col("id") % 3).cast("string")).alias("source"))
    rows = mixing.mix(docs, weights, block_size=10, period=period).collect()
    assert len(rows) == 600 and len({r.mix_slot for r in rows}) == 600
    order = [r.source for r in sorted(rows, key=lambda r: r.mix_slot) if r.mix_slot < period]
    share = {s: order.count(s) / period for s in weights}
    assert all(abs(share[s] - w) < 0.05 for s, w in weights.items())
    for t, s in itertools.product(range(1, period + 1), weights):
        assert abs(order[:t].count(s) - share[s] * t) < 1
    odd = mixing.in_mixed_order(frame(spark, ODD))
    assert odd.count() == len(ODD) and odd.columns == frame(spark, []).columns
    assert mixing.mix(frame(spark, [])).count() == 0


def test_each_of_many_sources_stays_within_one_block_of_its_target(spark):
    weights = {f"s{i}": 1.0 + i % 7 for i in range(300)} | {"big": 400.0}
    source = F.when(F.col("id") < 2000, F.lit("big")).otherwise(F.concat(F.lit("s"), (F.col("id") % 300).cast("string")))
    docs = spark.range(14_000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), source.alias("source"))
    rows = mixing.mix(docs, weights, block_size=10, period=40).collect()
    assert sorted(r.doc_id for r in rows) == list(range(14_000)) and len({r.mix_slot for r in rows}) == 14_000
    order = [r.source for r in sorted(rows, key=lambda r: r.mix_slot) if r.mix_slot < 3010]
    assert len(order) == 3010
    due, seen = Counter(order), Counter()
    total = sum(weights.values())
    assert all(abs(due[s] - 3010 * w / total) <= 1 for s, w in weights.items())
    for t, s in enumerate(order, 1):
        seen[s] += 1
        assert all(abs(seen[x] - due[x] * t / 3010) < 1 for x in ((s, "big", "s0", "s6") if t % 97 else due))


def test_dropping_copies_judges_each_row_by_itself(spark):
    schema = "doc_id long, text string, _own_row string, _own_place int, kept int"
    far = [prose(i, 40) for i in range(3)]
    rows = [(5, far[0]), (5, far[1]), (3, far[0]), (7, far[2]), (7, far[2]), (None, far[0])]
    docs = spark.createDataFrame([(i, t, "r", 1, 2) for i, t in rows], schema)
    for drop in (exact_dedup.drop_copies, near_dedup.drop_near_copies):
        got = drop(docs)
        assert got.columns == docs.columns
        want = [(3, far[0]), (5, far[1]), (7, far[2]), (None, far[0])]
        assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(want, key=str)


def test_toxic_rows_go_one_by_one(spark):
    # Texts made up for the test; "grumpf" stands for an insult.
    rows = [(i, prose(i, 50) + (f" {prose(i + 900, 1)} grumpf {prose(i + 901, 2)}" if i % 2 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, label int")
    docs = frame(spark, [*rows, (151, "clean words"), *ODD])
    got = toxicity.drop_toxic(docs, labels)
    assert got.columns == docs.columns
    want = [i for i, _ in rows if i % 2 == 0] + [151] + [i for i, _ in ODD]
    assert sorted((r.doc_id for r in got.collect()), key=str) == sorted(want, key=str)


def test_mixing_and_packing_keep_columns_with_their_own_names(spark):
    names = ["_base", "_size", "_own_size", "_row", "_own_row", "entry", "due"]
    docs = frame(spark, [(1, "a"), (2, "b"), (3, None)]).withColumns({n: F.lit(7) for n in names}).withColumn("source", F.when(F.col("doc_id") > 1, F.lit("")))
    mixed = mixing.mix(docs)
    # Null and empty names are two sources, so each has a block 0 in a slot of its own.
    assert {(r.source, r.mix_block) for r in mixed.collect()} == {(None, 0), ("", 0)} and len({r.mix_slot for r in mixed.collect()}) == 2
    pieces = mixed.withColumn("length", F.lit(3))
    for packed in (packing.pack(pieces, 8), packing.pack_in_order(pieces, 8, "mix_slot", "mix_rank")):
        assert set(packed.columns) == {*pieces.columns, "sequence_id", "offset"}
        assert all(r[n] == 7 for r in packed.collect() for n in names)


def test_overlaps_agree_with_comparing_all_spans():
    r = random.Random(1)
    for _ in range(300):
        spans = sorted((s, s + r.randint(1, 9)) for s in (r.randrange(40) for _ in range(r.randrange(6))))
        test = secret_scan.overlaps(spans)
        for start in range(45):
            assert test(start, start + 3) == any(s < start + 3 and start < e for s, e in spans)


def test_archives_give_back_every_page(spark):
    big = "<p>" + prose(1, 400)
    pages = [(1, "u1", big), (2, None, big), (3, "u 3\n", "small"), (4, "u4", "small"), (5, "u5", None), (6, "u6", "é" * 600), (7, "u7", big)]
    folder = "file://" + fresh_dir(spark, "archive").removeprefix("file:")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(df, folder, frame_bytes=2000, bundle_bytes=3000)
    got = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 7) if page_id in (1, 2) else ("response", None))
        assert row.record_type == "revisit" or bytes(row.payload) == data
    assert warc.read_archives(warc.write_archives(df.limit(0), folder), folder).count() == 0


def test_sketches_merge_and_estimate():
    a, b = prose(1, 900), prose(2, 900)
    sketch = fingerprints.sketch
    joined = fingerprints.merge(sketch(a), sketch(b))
    assert abs(fingerprints.resemblance(joined, sketch(a)) - 0.5) < 0.15
    assert fingerprints.containment(sketch(a), joined) > 0.75 > 0.1 > fingerprints.resemblance(sketch(a), sketch(b))
    assert abs(fingerprints.distinct_shingles(sketch(a)) / len({a[i:i + 8] for i in range(len(a) - 7)}) - 1) < 0.3
    assert fingerprints.resemblance(sketch(""), sketch("")) == 1.0 and len(sketch("x" * 10_000)) == 1


def test_secrets_by_pattern_and_by_model(spark):
    r = random.Random(3)
    secret = lambda n, letters: "".join(r.choice(letters) for _ in range(n))
    rows = [(i, f"{prose(i, 60)} password={secret(24, '0123456789abcdef')} {' '.join(prose(j, 12).replace(' ', '') for j in range(9 * i, 9 * i + 9))}") for i in range(60)]
    loose = secret(40, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    rows += [(100, f"é {loose} end"), (101, "Api_Key : 'abcde' token=abcdef AKIA" + "Q" * 16), *ODD]
    got = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.find_secrets(frame(spark, rows)).collect()}
    assert got[100] == [("model", 2, 42)] and got[101] == [("assign", 18, 30), ("access", 31, 51)]
    assert all([k for k, *_ in got[i]] == ["assign", "hex"] for i in range(60)) and not any(got[i] for i, _ in ODD)
    assert secret_scan.find_secrets(frame(spark, [])).count() == 0


def test_lexicon_accepts_exactly_the_words_one_edit_away():
    terms, letters = ["abcab", "bcabca", "aab"], "abc"
    lexicon = toxicity.Lexicon(terms, ["abcac"])

    def near(word, term):
        edits = {word[:i] + x + word[i + k:] for i in range(len(word) + 1) for k in (0, 1) for x in ("", *letters)}
        return term in edits

    for n in range(1, 8):
        for word in map("".join, itertools.product(letters, repeat=n)):
            want = 0 if word in terms else 1 if word != "abcac" and any(len(t) >= 5 and near(word, t) for t in terms) else None
            assert lexicon.edits(word) == want, word
    assert toxicity.context_weight('he said "abcab" once', 9, 14) < toxicity.context_weight("you abcab you", 4, 9)


def test_models_separate_held_out_documents(spark):
    rows = [(i, prose(i, 50) + (f" {prose(i + 900, 1)} grumpf {prose(i + 901, 2)}" if i % 2 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, rows + ODD), labels).collect()}
    assert len(scores) == 200 + len(ODD) and min(scores[i] for i in range(121, 200, 2)) > 0.5 > max(scores[i] for i in range(120, 200, 2))
    rows = [(i, prose(i, 50) if i % 2 else "same " * 50) for i in range(200)]
    scores = {r.doc_id: r.score for r in quality.score_quality(frame(spark, rows + ODD), labels).collect()}
    assert len(scores) == 200 + len(ODD) and min(scores[i] for i in range(121, 200, 2)) > max(scores[i] for i in range(120, 200, 2))
    assert quality.score_quality(frame(spark, []), labels).count() == 0
    assert {r.score for r in toxicity.score_toxicity(frame(spark, ODD), labels.limit(0)).collect()} == {0.0}


def test_components_of_chains_stars_and_random_links(spark):
    r = random.Random(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(299, i) for i in range(200, 240)] + [(7, 7), (9, 8), (8, 9)]
    links += [(r.randrange(400, 600), r.randrange(400, 600)) for _ in range(110)]
    root = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for a, b in links:
        if a != b and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {n: low if x == high else x for n, x in root.items()}
    got = graphs.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(root) and {x.node: x.component for x in got} == root
    assert graphs.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_link_within_uses_complete_sets():
    sets = [np.arange(100, dtype=np.uint64), np.arange(8, 100, dtype=np.uint64), np.arange(16, 100, dtype=np.uint64), np.arange(500, 600, dtype=np.uint64)]
    root = near_dedup.link_within(sets, 85)
    assert root[0] == root[1] == root[2] != root[3]


def test_neighbours_are_found_across_partitions(spark):
    rows = [(i % 7, i, None if i % 5 == 0 else f"t{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "k int, i int, t string").repartition(9)
    got = graphs.with_previous(df, ["k", "i"], ["i", "t"]).collect()
    ordered = sorted(rows)
    before = dict(zip([r[1] for r in ordered], [None, *[(r[1], r[2]) for r in ordered[:-1]]], strict=True))
    assert {r.i: r.previous and tuple(r.previous) for r in got} == before
