"""Text operators against brute-force versions, on small rows that the tests make up.

All texts are invented for the tests, insults and licence notices included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from landfall.llm.contamination import find_benchmark_passages
from landfall.llm.languages import predict_languages, train_languages
from landfall.llm.lattice import Pieces, word_scores
from landfall.llm.licenses import find_licenses
from landfall.llm.likelihood import score_texts
from landfall.llm.near_copies import drop_near_copies, near_copy_groups, shingle_set
from landfall.llm.passages import DIFFERENCE_COVERS, cut_repeated_passages
from landfall.llm.repetition import acceptable, measure_repetition, too_short_or_repetitive
from landfall.llm.substrings import SURROUNDINGS, _by_whole_groups, _gram_hashes, _mark, _surroundings, cut_repeated_strings
from landfall.llm.tokens import SPLIT_PATTERN, decode_ids, encode_texts, rank_file_data, read_ranks
from landfall.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, found_at string, quality string"


@pytest.fixture(scope="module")
def texts():
    """Prose of few words, copies with and without changes, shared passages, and odd rows."""
    pick = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "né", "ru") for b in ("", "ta", "vo", "s", "ß")]
    prose = [" ".join(pick.choices(words, k=pick.randrange(20, 160))) for _ in range(40)]
    prose += [prose[0], prose[0], prose[1] + " end", prose[2].replace("ka", "KA")]
    prose += [f"{prose[3]}\n{prose[4]}\t{prose[3]}", "a " * 300, prose[5][:150] + "  \n" + prose[5][150:]]
    return [*prose, "", None, " \n ", "ka", "x" * 3000, "😀 漢字  b\x1c", "ka lo\r\nka lo\nka lo"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(table):
    return {r.doc_id: r for r in table.collect()}


def test_difference_covers_reach_every_shift():
    for period, members in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in members for b in members} == set(range(period))


def test_repeated_passages(docs, texts, nothing):
    got, seen = by_id(cut_repeated_passages(docs, window=12)), set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 12]) for k in range(len(words) - 11)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(12)}
        seen.update(windows)
        assert (got[i].cut.n_words, got[i].cut.n_removed) == (len(words), len(gone)), i
        assert got[i].cut.text.encode().split() == [w for k, w in enumerate(words) if k not in gone]
    assert cut_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("crowd", [1000, 3, 0])
def test_repeated_strings(docs, texts, nothing, crowd):
    got, count = by_id(cut_repeated_strings(docs, length=60, crowd=crowd)), {}
    data = [(t or "").encode() for t in texts]
    for d in data:
        for k in range(len(d) - 59):
            count[d[k : k + 60]] = count.get(d[k : k + 60], 0) + 1
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 59):
            if count[d[k : k + 60]] > 1:
                gone[k : k + 60] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-1])[: len(d)]).sum())
        cut = got[i].cut
        assert (cut.n_bytes, cut.n_removed, cut.n_spans) == (len(d), int(gone.sum()), spans), i
        assert cut.bytes == bytes(b for b, g in zip(d, gone) if not g)
    assert cut_repeated_strings(nothing).count() == 0


def test_equal_grams_share_a_hash_anywhere():
    values = np.array([3, 1, 4, 1, 5, 9, 2, 6] * 6 + [7] + [3, 1, 4, 1, 5, 9, 2, 6] * 6, np.uint64)
    for size in range(1, 20):
        hashes = _gram_hashes(values, size)
        grams = [tuple(values[i : i + size].tolist()) for i in range(len(values) - size + 1)]
        assert len(hashes) == len(grams) and len({*zip(grams, hashes.tolist())}) == len({*grams}) == len({*hashes.tolist()})


def test_repeated_strings_are_sought_in_small_pieces():
    pick = random.Random(4)
    texts = [pick.randbytes(20_000) for _ in range(60)]
    groups = [(k, 2 * k + j, 0, 20_000 - 59, 0, False, t) for k, t in enumerate(texts) for j in (0, 1)]
    columns = [pa.array(c, t) for c, t in zip(zip(*groups), (pa.int64(), pa.int64(), *3 * [pa.int32()], pa.bool_(), pa.binary()))]
    found = list(_by_whole_groups(60)(iter([pa.RecordBatch.from_arrays(columns, SURROUNDINGS.names)])))
    assert len(found) > 4 and max(b.num_rows for b in found) <= 30
    rows = sorted(tuple(r.values()) for b in found for r in b.to_pylist())
    assert rows == [(i, 0, 20_000 - 59) for i in range(120)]


def test_repeated_strings_of_rows_without_an_id_or_with_a_repeated_one(spark):
    one, two, three = ("".join(random.Random(k).choices("abcdefgh", k=90)) for k in range(3))
    rows = [(None, one), (1, one), (2, two), (2, two), (3, None), (4, ""), (5, three + "-" + three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = cut_repeated_strings(docs, length=60).collect()
    removed = sorted((r.doc_id or 0, r.cut.n_bytes, r.cut.n_removed) for r in got)
    assert removed == [(0, 90, 0), (1, 90, 0), (2, 90, 90), (2, 90, 90), (3, 0, 0), (4, 0, 0), (5, 181, 180)]


def test_a_common_line_is_spread_over_tasks():
    pick = random.Random(3)
    noise = ["".join(pick.choices("abcdefgh", k=100)) for _ in range(600)]
    ids, texts = pa.array(range(300)), pa.array([a + "a line that many texts hold, 50 letters or so long" + b for a, b in zip(noise, noise[300:])])
    (marks,) = _mark(60)(ids, texts)
    crowded = marks["key"][marks["places"] > 20].view(np.uint64)
    places = [marks["position"][marks["doc_id"] == i] for i in range(300)]
    rows = list(_surroundings(60, crowded)(ids, texts, pa.array(places, pa.list_(pa.int32()))))
    _, sizes = np.unique(np.concatenate([r["key"] for r in rows]), return_counts=True)
    assert len(crowded) and sizes.max() <= 20


def test_near_copies(docs, texts, nothing):
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = by_id(near_copy_groups(docs))
    assert [(got[i].n_shingles, got[i].component_id) for i in got] == [(len(sets[i]), root[i]) for i in got]
    kept = drop_near_copies(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*root})
    assert near_copy_groups(nothing).count() == 0


def test_repetition(docs, texts, nothing):
    got = by_id(measure_repetition(docs, into="measured"))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        n, longest = len(words), 0
        for length in range(1, n):
            grams = [tuple(words[k : k + length]) for k in range(n - length + 1)]
            if len(set(grams)) == len(grams):
                break
            longest = length
        assert (got[i].measured.n_words, got[i].measured.longest_repeat) == (n, longest), i
        grams = [tuple(words[k : k + 3]) for k in range(n - 2)]
        again = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = (sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))
        quality = got[i].measured
        assert (quality.word_chars, quality.n_symbols, quality.n_dup_lines, quality.n_repeat_words) == counts, i
    verdicts = measure_repetition(docs, keep=["doc_id"]).select("doc_id", too_short_or_repetitive("quality").alias("failed"), acceptable("quality").alias("kept"))
    for i, row in by_id(verdicts).items():
        quality = got[i].measured
        assert row.failed == (quality.n_words < 50 or 2 * quality.n_repeat_words > quality.n_words) and not (row.failed and row.kept)
    assert measure_repetition(nothing, into="measured").count() == 0


def test_benchmark_passages(spark, docs, texts, nothing):
    items = [(1, " ".join(texts[7].split()[3:25])), (2, "LO, ka"), (3, None), (4, "..."), (2, "ka lo")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    windows = {}
    for name, text in items:
        words = cut(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(name))
    got = by_id(find_benchmark_passages(docs, benchmark))
    for i, text in enumerate(texts):
        words, hit, names = cut(text), set(), set()
        for k in range(len(words)):
            for size in {len(w) for w in windows}:
                if k + size <= len(words) and (found := windows.get(tuple(words[k : k + size]))):
                    hit.update(range(k, k + size))
                    names |= found
        leaks = got[i].leaks
        assert {p for s in leaks.spans for p in range(s.start, s.end)} == hit, i
        assert (leaks.n_words, set(leaks["items"])) == (len(words), names)
    assert find_benchmark_passages(docs, benchmark.limit(0)).where("size(leaks.spans) > 0").count() == 0
    assert find_benchmark_passages(nothing, benchmark).count() == 0
    twice = by_id(find_benchmark_passages(docs, benchmark.union(benchmark)))
    assert all(sorted(twice[i].leaks["items"]) == sorted(set(got[i].leaks["items"])) for i in got)


def test_tokens_equal_the_library_and_decode(docs, texts):
    data = rank_file_data(os.environ["TOKENIZER_DIR"])
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(data), special_tokens={})
    encoded = encode_texts(docs, data, keep=["doc_id"]).select("doc_id", "encoded.*")
    got = by_id(decode_ids(encoded, data, "ids", keep=["doc_id", "ids"]))
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode_ordinary(text or ""), i
        assert bytes(got[i].decoded.text) == (text or "").encode()


def test_license_names_and_notices(spark):
    rows = [
        (1, "x under the Apache License, and the MIT-License; apache license"),
        (2, "Permission is hereby granted, free of charge, to any one person getting a copy of this software"),
        (3, "apache"),
        (4, None),
        (5, "You may not use this file except in compliance with the License." + " the license" * 40),
        (6, "the license " * 40 + "you may not use this file, except in full compliance with the license"),
        (7, "the license " * 60),
    ]
    got = by_id(find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (got[1].license.name_starts, got[1].license.names) == ([3, 7, 9], ["apache", "mit"])
    assert (got[2].license.name_starts, got[2].license.labels) == ([], ["mit"])
    assert got[5].license.labels == got[6].license.labels == ["apache"] and got[7].license.labels == []
    assert got[3].license.labels == [] == got[4].license.labels and got[4].license.n_words == 0


def test_license_names_equal_a_plain_search(spark):
    pick = random.Random(4)
    parts = ["gnu general public license", "Apache License", "cc-by", "CC BY", "mit", "license", "apache", "é", ".", "GNU"]
    rows = [(i, " ".join(pick.choices(parts, k=pick.randrange(12)))) for i in range(200)]
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    got = by_id(find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        found = {(k, label) for name, label in names.items() for k in range(len(words)) if words[k : k + len(name.split())] == name.split()}
        license = got[i].license
        assert (license.n_words, license.name_starts) == (len(words), sorted(k for k, _ in found)), text
        assert license.names == sorted({label for _, label in found}) and {*license.names} <= {*license.labels}


def test_lattice_sums_all_segmentations():
    vocabulary = {b"a": 0, b"b": 1, b"ab": 2, b"ba": 3, b"aba": 4}
    log_p = np.log([0.3, 0.2, 0.25, 0.15, 0.1])

    def plain(word):
        return 1.0 if not word else sum(
            np.exp(log_p[n]) * plain(word[len(p) :]) for p, n in vocabulary.items() if word.startswith(p)
        )

    words = [b"a", b"ab", b"abab", b"bbabaab", b"abaabaaba"]
    bounds = np.append(0, np.cumsum([len(w) for w in words]))
    total, _ = word_scores(Pieces(vocabulary), log_p, np.frombuffer(b"".join(words), np.uint8), bounds)
    assert np.exp(total) == pytest.approx([plain(w) for w in words])


def test_base_scores_count_whole_tokens(docs, texts):
    got = by_id(score_texts(docs, F.col("doc_id") % 5 == 1, rank_file_data()))
    cut = lambda t: [w.lower() for w in (t or "").encode().split()] + [None]
    count = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in cut(t))
    total = sum(count.values())
    for i, text in enumerate(texts):
        words = cut(text)
        base = sum(np.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base)


def test_likelihood_of_odd_texts(spark, docs):
    scored = by_id(score_texts(docs, F.col("doc_id") % 5 == 1, rank_file_data()))
    assert len(scored) == docs.count()
    assert all(r.score < 0 and r.base_score < 0 for r in scored.values())
    empty = [r for r in scored.values() if r.n_tokens == 1]
    assert len({r.score for r in empty}) == 1 and len(empty) == 3


def test_languages_and_toxicity_on_held_out_texts(spark):
    pick = random.Random(2)
    sounds = {"en": "the wh ing th ough", "de": "sch ung ein ich der", "fr": "eau que oux le ment", "es": "cion ado el ñas los"}
    rows = []
    for i in range(400):
        lang = pick.choice(list(sounds))
        words = ["".join(pick.choices(sounds[lang].split(), k=pick.randrange(1, 4))) for _ in range(40)]
        bad = i % 4 == 0
        if bad:
            words[pick.randrange(40)] = pick.choice(["dunderhead", "nincompoop", "blockhead"])
        rows.append((i, " ".join(words), lang, int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learn, judge = table.where("doc_id < 300"), table.where("doc_id >= 300")
    guessed = predict_languages(judge, train_languages(learn))
    assert guessed.where("language.lang = lang").count() >= 97
    model = train_toxicity(learn)
    scored = score_toxicity(judge, model)
    assert scored.where("(toxicity.score >= 0.5) = (toxic = 1)").count() >= 97
    assert train_toxicity(learn.where("toxic = 0")) is None and train_toxicity(learn.where("doc_id < 0")) is None
    assert train_toxicity(learn.withColumn("text", F.lit(" . "))) is None
    insults = ["d.u.n.d.e.r.h.e.a.d", "you b l o c k h e a d", "a b l o c k h e a d!", "N-I-N-C-O-M-P-O-O-P", "block_head"]
    harmless = ["t.h.e.o.u.g.h", "ich s c h u n g", "eau-que", "w h", "a.b c", "1.2.3"]
    spelled = spark.createDataFrame(list(enumerate(insults + harmless)), "doc_id long, text string")
    found = by_id(score_toxicity(spelled, model))
    assert [t for i, t in enumerate(insults + harmless) if found[i].toxicity.score >= 0.5] == insults
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.language.lang for r in predict_languages(odd, train_languages(learn)).collect()} == {"und"}
    assert score_toxicity(odd, None).where("toxicity.score = 0").count() == 3
