"""Corpus operators against brute force, round trips and held-out accuracy, with nulls, empty texts and repeats."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from windrow.llm import (ans_coding, common, cutting_stock, language_id, line_dedup, linking, mixing, packing, quality_rules, shingle_join,
                         token_files, tokens, toxicity, vector_search, web_archive)
from windrow.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
SYLLABLES = {"en": ["the", "and", "ing", "ver", "ou", "sh"], "fr": ["é", "que", "eau", "ai", "les", "ç"]}


def invented(rng, lang="en", words=60):
    """Made-up prose for the tests."""
    parts = SYLLABLES[lang]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents with copies, edited copies, repeated lines, nulls and a column named like a result."""
    rng = random.Random(3)
    rows = []
    for i in range(60):
        lang = "fr" if i % 3 == 0 else "en"
        lines = [invented(rng, lang, rng.randint(15, 40)) for _ in range(3)]
        rows.append((i, "\n".join(lines), lang, f"s{i % 4}"))
    words = rows[5][1].split(" ")
    words[20] = "changed"
    rows += [(100, rows[5][1], "en", "s0"), (101, " ".join(words), "en", None), (102, rows[7][1].upper(), None, "s1"),
             (103, None, "en", "s1"), (104, "", None, None), (105, " \n\t ", "en", "s2"), (106, "one two", "en", "s2"), (107, "one two", "en", "s2"),
             (108, "a b c d e " * 30, "en", "s3"), (109, "x", "en", "s3"), (109, "x", "en", "s3"), (110, "123 456", "en", "s3")]
    return spark.createDataFrame([(*row, None, "own") for row in rows], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets_and_keeps_columns(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes = Counter()
    for row in rows:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", row["row"]["text"] or ""))
        assert 0 <= row["taken"] <= 3 * row["size"]
        sizes[row["source"]] += row["size"]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(row["copies"] for row in rows) == mixing.repeat_documents(docs).count()
    assert mixing.mix_sources(nothing).count() == 0


def test_word_ids_equal_the_tokenizer(spark):
    text = "It's THE end, don't! É è ñ ß ǅ Σ's İx 12a3 !!? áb  x y <|endoftext|> 漢字かな 😀ok _a_ (b) l'eau 'tis"
    ids = tokens.WordIds(tokens.shared_vocabulary(spark).value)
    expected = ids.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids.encode(text.encode()), "<u4").tolist() == expected


@pytest.mark.parametrize("count", [1, 2047, 2048, 70_001])
def test_numeral_coding_round_trip(count):
    ids = (np.random.default_rng(count).pareto(0.7, count) * 5).clip(0, 49_000).astype(np.uint32)
    table = ans_coding.FrequencyTable.of(ids)
    coded = ans_coding.encode(table.positions(ids), table)
    assert (ans_coding.decode(coded, count, table, ans_coding.slot_rows(table)) == ids).all()


def test_token_files_round_trip(spark, docs, nothing):
    path = scratch_path(spark, "test_tokens")
    token_files.write_token_files(docs, path)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    encoder = tokens.WordIds(tokens.shared_vocabulary(spark).value)
    expected = sorted((row["doc_id"], row["text"] or "") for row in docs.collect())
    start = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["ids_crc32"] == zlib.crc32(row["ids"])
        start += len(ids)
    empty = scratch_path(spark, "test_no_tokens")
    token_files.write_token_files(nothing, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_damaged_token_file_is_noticed():
    data = bytearray(token_files.token_file(0, 0, [1], [np.arange(5000, dtype="<u4").tobytes()]))
    data[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_token_file(bytes(data))[3])


def test_cutting_stock_takes_every_piece_with_little_waste():
    demand = np.bincount(np.random.default_rng(1).integers(0, 60, 5000), minlength=64)
    plan = cutting_stock.whole_patterns(demand, 64)
    assert (sum(pattern * bins for pattern, bins in plan) == demand).all()
    assert all((pattern * np.arange(1, 65)).sum() <= 64 for pattern, _ in plan)
    assert sum(bins for _, bins in plan) <= 1.03 * (demand * np.arange(1, 65)).sum() / 64 + 1


def test_packing_places_every_token_once(docs, nothing):
    rows = packing.pack_documents(docs, sequence=64).toPandas()
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 64
    assert sorted(set(rows.sequence_id)) == list(range(rows.sequence_id.max() + 1))
    whole = rows[rows.doc_id != 109].groupby("doc_id")
    assert (whole.length.sum() == whole.doc_tokens.first()).all() and (rows.doc_id == 109).sum() == 2
    assert packing.pack_documents(nothing).count() == 0


def brute_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, marked, lines, repeats = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            marked.update(range(i, i + 5))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(marked)


def test_quality_counts_equal_brute_force(docs, nothing):
    rows = quality_rules.judge_quality(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[1:6]) == brute_quality(row["row"]["text"])
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} >= set(range(60))
    assert quality_rules.judge_quality(nothing).count() == 0


def test_texts_without_common_words_of_their_language_fail(spark):
    """All texts are made up for the test, the one of random letters too."""
    rng = random.Random(6)
    common = {"en": ["the", "of", "and", "to", "in", "is"], "fr": ["de", "la", "et", "les", "en", "des"]}
    prose = lambda lang: " ".join(rng.choice(common[lang]) if rng.random() < 0.25 else invented(rng, lang, 1) + "ver" for _ in range(200))
    letters = lambda: " ".join("".join(rng.choices("bcdfghjklmnpqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(200))
    rows = [(i, prose(lang), lang) for i, lang in enumerate(["en", "fr"] * 40)]
    rows += [(i, " ".join(invented(rng, words=1) + "ingver" for _ in range(200)), "unspaced") for i in range(80, 120)]  # no short words at all
    rows += [(200, letters(), "en"), (201, prose("fr").replace("é", "e"), "en"), (202, letters() + " the", "en"), (203, letters(), "rare")]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {row["doc_id"] for row in found if not row["kept"]} == {200, 201, 202}


def smallest_reachable(links):
    """Each node's smallest reachable node, by union-find."""
    parent = {node: node for link in links for node in link}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in parent}


def random_links(rng, shape, start):
    """A chain, a tree or two hubs with a common neighbour, over randomly numbered nodes."""
    ids = rng.sample(range(start, start + 12), 12)
    if shape == "chain":
        return list(zip(ids, ids[1:]))
    if shape == "tree":
        return [(ids[rng.randrange(i)], ids[i]) for i in range(1, 12)]
    return [(ids[0], other) for other in ids[2:8]] + [(ids[1], other) for other in ids[7:]]


@pytest.mark.parametrize("links", [
    [(1, 5), (5, 3), (3, 6), (6, 2)],
    *[[link for k in range(30) for link in random_links(random.Random(k), shape, 100 * k)] for shape in ("chain", "tree", "hubs")]])
def test_components_equal_union_find(spark, links):
    rows = linking.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((row["node"], row["root"]) for row in rows) == sorted(smallest_reachable(links).items())


def jaccard_groups(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        each = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + each]) for i in range(len(words) - each + 1)} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_shingle_join_equals_brute_force(spark, nothing, width, percent):
    rng, rows = random.Random(width), []
    for i in range(12):
        base = invented(rng, words=rng.choice([4, 12, 60, 200])).split(" ")
        for k in range(8):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"edit{rng.randint(0, 9)}"
            rows.append((100 * i + k, " ".join(words)))
    rows += [(5000, None), (5001, ""), (5002, "a b"), (5003, "A  b\n"), (5004, "\t")]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == jaccard_groups(rows, width, percent)
    assert shingle_join.similar_documents(nothing).count() == 0


def test_one_document_of_each_group_stays(docs):
    kept = shingle_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = {row["doc_id"] for row in kept.collect()}
    assert {5, 7, 106} <= ids and not {100, 101, 102, 107} & ids


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    first, second, third = (invented(random.Random(k), words=30) for k in range(3))
    rows = [(1, first), (1, first), (2, second), (3, second), (3, third), (None, first), (None, "own words"), (None, "own words"), (4, None), (4, None)]
    kept = shingle_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, first), (2, second), (3, third), (None, "own words"), (4, None), (4, None)]))


@pytest.mark.parametrize("keys_of", [line_dedup.segment_keys, line_dedup.segment_pair_keys])
def test_lines_within_edits_share_a_key(spark, keys_of):
    rng, rows = random.Random(2), []
    for _ in range(400):
        line = [rng.choice("abc") for _ in range(rng.randint(8, 30))]
        other = list(line)
        for _ in range(2):
            at = rng.randrange(len(other))
            other[at:at + rng.randint(0, 1)] = rng.choice([[], ["d"]])
        rows.append(("".join(line), "".join(other)))
    pairs = spark.createDataFrame(rows, "a string, b string").where("levenshtein(a, b) <= 2")
    keys = lambda c: keys_of(pairs.select(F.col(c).alias("line"), F.xxhash64("a", "b").alias("node"), F.length(c).alias("length")))
    found = keys("a").join(keys("b"), ["key", "node"]).select("node").distinct()
    assert found.count() == pairs.distinct().count() > 100


def test_repeated_lines_go_and_first_ones_stay(spark, nothing):
    shared = "this passage is found in several of the documents"
    rows = [(1, f"first own line of the document\n{shared}\nshort"), (2, f"{shared}\nshort\nanother line that only this one has"),
            (3, shared.replace("several", "severel")), (4, None), (5, ""), (6, "a line said twice over in one text\na line said twice over in one text")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_lines int")
    texts = {row["row"]["doc_id"]: row["kept_text"] for row in line_dedup.without_repeated_lines(docs).collect()}
    assert texts == {1: rows[0][1], 2: "short\nanother line that only this one has", 3: "", 4: None, 5: "", 6: "a line said twice over in one text"}
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == {1, 2, 4, 5, 6}
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_changed_lines_among_many_with_one_beginning(spark):
    """Made-up notices that begin alike; every tenth is repeated with two edits."""
    rng = random.Random(6)
    notices = ["Copyright 2015 by " + "".join(rng.choice("abcdefgh ") for _ in range(30)) + "." for _ in range(1500)]
    changed = [line[:20] + "X" + line[20:40] + line[41:] for line in notices[::10]]
    docs = spark.createDataFrame(list(enumerate(notices + changed)), "doc_id long, text string")
    removed = {row["row"]["doc_id"] for row in line_dedup.without_repeated_lines(docs).where("n_removed > 0").collect()}
    assert removed == set(range(1500, 1650))


def test_copies_of_a_line_meet_only_those_changed_alike(spark):
    """Made-up copies of one line with a changed word each, some of them repeated with one or two edits more."""
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    words, lines = [letters(rng.randint(3, 8)) for _ in range(60)], set()
    for k in range(700):
        at = rng.randrange(60)
        line = " ".join([*words[:at], letters(7), *words[at + 1:]])
        first, last = sorted(rng.sample(range(len(line)), 2))
        lines |= {line} if k % 7 else {line, line[:first] + line[first + 1:last] + "x" + line[last:]}
    rows = [(k, k, line, len(line)) for k, line in enumerate(sorted(lines))]
    table = spark.createDataFrame(rows, "node long, root long, line string, length int")
    others = table.select(F.col("node").alias("other"), F.col("line").alias("other_line"))
    near = table.join(others, F.expr("node < other and levenshtein(line, other_line, 2) >= 0")).select("node", "other")
    met = line_dedup.pairs_in_crowd(table)
    assert near.count() >= 100 and near.join(met, ["node", "other"], "left_anti").isEmpty()
    assert met.count() < 0.05 * len(rows) * (len(rows) - 1) / 2


@pytest.mark.parametrize("model", ["", "abab abab abab abab", "a" * 12])
def test_lines_within_edits_meet_beside_any_model(spark, model):
    rng = random.Random(10)
    lines = sorted({model[:rng.randint(0, 19)] + "".join(rng.choices("ab ", k=rng.randint(0, 5))) + model[rng.randint(0, 19):] for _ in range(250)})
    table = spark.createDataFrame([(k, k, line, 0, model) for k, line in enumerate(lines)], "node long, root long, line string, model_node long, model string")
    others = table.select(F.col("node").alias("other"), F.col("line").alias("other_line"))
    near = table.join(others, F.expr("node < other and levenshtein(line, other_line, 2) >= 0")).select("node", "other")
    assert near.count() > 50 and near.join(line_dedup.pairs_by_model(table), ["node", "other"], "left_anti").isEmpty()


def test_short_lines_repeat_only_if_equal(spark):
    rows = [(1, "All rights reserved.\n版权所有翻印必究\n- apples\nstep 1 of 9"), (2, "- apples\nAll rights reserved.\nstep 2 of 9\n版权所有翻印必究\n} else {"), (3, "} else {\n苹果")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["row"]["doc_id"]: row["kept_text"] for row in found} == {1: rows[0][1], 2: "- apples\nstep 2 of 9\n} else {", 3: rows[2][1]}


@pytest.mark.parametrize("noise", [0, 1e-4])
def test_copies_leave_room_for_other_neighbours(spark, noise):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 16))
    vectors[:12] = vectors[0] + noise * rng.normal(size=(12, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {row["vec_id"] for row in vector_search.nearest_neighbours(table, table.where("vec_id = 0"), k=20).collect()}
    best = [i for i in np.argsort(-(vectors @ vectors[0])) if i][:20]
    assert len(found) == 20 and len(found & set(best)) >= 18


def test_candidates_share_the_longest_prefixes_with_enough_entries():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(700, 8)) * rng.uniform(0.2, 3, (700, 1))
    vectors[:90] = vectors[0] + 1e-4 * rng.normal(size=(90, 8))
    forest, entries = vector_search.Forest(vectors), 600
    queries = np.concatenate([vectors[:150], rng.normal(size=(10, 8))])
    own, asked = np.empty(forest.order.T.shape, int), forest.strings(queries, np.zeros(len(queries)))
    np.put_along_axis(own, forest.order.T, forest.sorted.T, axis=0)
    for asked_string, shared in zip(asked, forest.candidates(queries, entries)):
        for cut in range(vector_search.BITS + 1):
            equal = own >> cut == asked_string >> cut
            if equal.sum() >= entries and equal.any(axis=1).sum() >= entries // 2 or cut == vector_search.BITS:
                break
        assert (shared == equal.any(axis=1)).all()
    best = forest.vectors @ queries.T
    for query, (rows, scores) in enumerate(forest.nearest(queries, 5, entries)):
        assert len(rows) >= 5 and np.allclose(scores, best[rows, query])
    assert [len(rows) for rows, _ in vector_search.Forest(vectors[:3]).nearest(queries[:2], 5, 768)] == [3, 3]


def test_a_shard_is_copied_once_for_thousands_of_queries(spark):
    table = spark.range(2500).select(F.col("id").alias("vec_id"), F.array(F.cos("id"), F.sin("id")).alias("embedding"))
    plan = vector_search.nearest_neighbours(table, table)._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"pmod\(xxhash64\(vec_id\S+ \d+\), (\d+)\)", plan) == ["1", "1"]  # shards, blocks


def test_copies_of_a_vector_are_sorted_by_hash_first(spark):
    rows = [(i, [0.0, 1.0]) for i in range(6, 3, -1)] + [(1, [-0.0, 1.0]), (2, [1.0, 0.0]), (3, [0.0])]
    found = vector_search.few_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 2)
    assert sorted(row["vec_id"] for row in found.collect()) == [1, 2, 3, 4]
    assert re.search(r"Sort \[_w0#\d+L ASC", found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString())


def test_nearest_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[40:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = total = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(1500), -scores]) if i != query][:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own.vec_id)
        assert np.allclose(own.score, scores[own.vec_id])
        hits, total = hits + len(set(best) & set(own.vec_id)), total + 10
    assert total == 750 and hits / total >= 0.9
    assert vector_search.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_language_of_held_out_texts(spark, docs):
    model = language_id.train_languages(docs.where("doc_id < 40"))
    found = {row["doc_id"]: row for row in language_id.predict_language(docs, model).collect()}
    truth = {row["doc_id"]: row["lang"] for row in docs.where("doc_id between 40 and 59").collect()}
    assert all(found[i]["lang_pred"] == lang for i, lang in truth.items())
    assert all(found[i]["lang_pred"] == "und" for i in (103, 104, 105, 110))
    assert all(0 <= row["score"] <= 1 for row in found.values())
    untrained = language_id.predict_language(docs, language_id.train_languages(docs.limit(0)))
    assert {row["lang_pred"] for row in untrained.collect()} == {"und"}


def test_frozen_costs_are_code_lengths():
    counts = np.random.default_rng(0).poisson(0.02, language_id.SYMBOLS ** 4)
    chances = np.exp2(-language_id.code_lengths(counts).astype(float)).reshape(-1, language_id.SYMBOLS).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-3)


def test_words_of_any_script_share_a_row_with_their_plain_form():
    rows = toxicity.WordBuckets().rows
    assert (rows("Straßen, ÉCOLE! \u2003x Foo-bar) 'Abcdef'".encode()) == rows("straßen école \u2003x foo-bar abcdef".encode())).all()
    assert rows(b"abcdef")[0, 1] == rows(b"ABCDxyz")[0, 1] == zlib.crc32(b"abcd*") % (toxicity.BUCKETS - 1) + 1
    assert rows("éco".encode())[0].tolist() == [zlib.crc32(part.encode()) % (toxicity.BUCKETS - 1) + 1 for part in ("éco", "éco*")]
    assert rows(b"\xff")[0, 0] == rows("\ufffd".encode())[0, 0] and rows(None).shape == rows(b" ").shape == (0, 2)


def test_a_training_step_follows_the_slope_of_the_loss():
    rng = np.random.default_rng(3)
    docs = [rng.integers(1, 40, (n, 2)).astype(np.int32) for n in (0, 1, 5, 30)]
    toxic, weight = np.array([1.0, 0, 1, 0]), np.array([1.0, 2, 1, 2])
    model = toxicity.Classifier()
    model.embed[1:40] = rng.normal(0, 1, (39, toxicity.DIMENSIONS))

    def loss():
        total = 0
        for rows, truth, w in zip(docs, toxic, weight):
            x = model.embed[toxicity.padded(rows)].sum(axis=1)
            best = [max(sum(x[at + k] @ kernel[k][:, f] for k in range(len(kernel))) for at in range(len(x) - len(kernel) + 1))
                    for kernel in model.filters for f in range(toxicity.FILTERS)]
            score = np.maximum(best, 0) @ model.out + model.bias
            assert score == pytest.approx(toxicity.logit(rows, model.weights()), abs=1e-4)
            total += w * (np.log1p(np.exp(score)) - truth * score) / len(docs)
        return total

    def slope(weights, at):
        before, ends = weights[at], []
        for weights[at] in (before - 1e-6, before + 1e-6):
            ends.append(loss())
        weights[at] = before
        return (ends[1] - ends[0]) / 2e-6

    cells = [(int(row), 2) for row in docs[2][:3, 0]]
    expected = [slope(model.embed, at) for at in cells] + [slope(model.filters[2], (k, 1, 3)) + 1e-4 * model.filters[2][k, 1, 3] for k in range(3)]
    memory = {"embed": np.zeros_like(model.embed) + 1e-6, "move": np.zeros_like(model.embed)}
    model.step(docs, toxic, weight, 0.0, memory)
    found = [memory["move"][at] for at in cells] + [np.sqrt(memory[2][k, 1, 3] - 1e-6) for k in range(3)]
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-5) and np.allclose(found[:3], expected[:3], atol=1e-5)


def test_toxic_texts_held_out_are_found(spark):
    """The insults are made up for the test."""
    rng, rows, labels = random.Random(8), [], []
    for i in range(600):
        text, toxic = invented(rng, words=50).split(" "), i % 3 == 0
        for at in rng.sample(range(50), 3 if toxic else 0):
            text[at] = rng.choice(["grobnik", "grobniks!", "Zlamurd", "zlamurds", "vexpig"])
        rows.append((i, " ".join(text), "en"))
        labels.append((i, int(toxic)))
    rows += [(1000, None, None), (1001, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_classifier(toxicity.training_rows(docs, known.where("doc_id < 400")))
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= toxicity.DECISION) == (i % 3 == 0) for i in range(400, 600)]
    assert sum(right) >= 0.95 * len(right)
    assert scores[1000] == scores[1001] < toxicity.DECISION
    blank = toxicity.train_classifier(toxicity.training_rows(docs, known.limit(0)))
    assert all(row["score"] < toxicity.DECISION for row in toxicity.score_toxicity(docs, blank).collect())


def test_training_takes_every_labelled_document(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('word', id % 50) AS text", "'en' AS lang")
    rows = toxicity.training_rows(docs, docs.where("doc_id >= 100").selectExpr("doc_id", "int(doc_id % 9 = 0) AS toxic"))
    assert rows.count() == 8900 and rows.where("toxic = 1").count() == 988


def test_rows_among_marked_ones_and_the_others_are_all_rows(spark):
    rows = spark.range(5000).selectExpr("id", "xxhash64(id) AS node")
    marked = rows.where("id % 100 = 0").select("node")
    among, others = (common.perhaps_among(rows, marked, side) for side in (True, False))
    assert among.where("id % 100 = 0").count() == 50 and among.count() < 100
    assert sorted(row["id"] for row in among.unionAll(others).collect()) == list(range(5000))


def test_toxicity_verdict_follows_the_threshold_of_the_language(spark):
    docs = spark.createDataFrame([(k, "the same words", lang) for k, lang in enumerate(["en", "fr", "de", None])], "doc_id long, text string, lang string")
    model = toxicity.train_classifier(toxicity.training_rows(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    score = toxicity.score_toxicity(docs, model).first()["score"]
    model.thresholds = {"en": score / 2, "fr": score * 2}
    found = {row["doc_id"]: (row["threshold"], row["toxic"]) for row in toxicity.judge_toxicity(docs, model).collect()}
    assert found == {0: (score / 2, True), 1: (score * 2, False), 2: (toxicity.DECISION, False), 3: (toxicity.DECISION, False)}
    model.thresholds = {}
    assert not any(row["toxic"] for row in toxicity.judge_toxicity(docs, model).collect())


def test_archives_round_trip(spark):
    rows = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2\r\nx: y", "<p>é</p>"), (3, None, "<p>é</p>"), (4, "u", None), (5, "u", ""), (6, "u", "a\r\n\r\nb"),
            (None, "u", "<p>é</p>")]
    path = scratch_path(spark, "test_warc")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {row["page_id"]: row for row in web_archive.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        body = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert row["payload"] == (body if row["record_type"] == "response" else None)
    assert {i: row["refers_to"] for i, row in found.items()} == {1: 3, 2: 3, 3: None, 4: 5, 5: None, 6: None, None: 3}


def test_one_page_is_read_from_its_frame():
    bundle = web_archive.Bundle()
    for i in range(300):
        body = bytes([i % 251]) * 9000
        bundle.add(i, web_archive.warc_record(i, "u", body, base64.b32encode(hashlib.sha1(body).digest()).decode(), None, "1970-01-01T00:00:00Z"))
    data = bundle.closed() + web_archive.SEEKABLE_MARK
    record, = web_archive.bundle_records(data, wanted=250)
    assert web_archive.parse_record(record)[0] == 250 and len(bundle.frames) > 1
