"""Corpus operators against brute-force versions and round trips, on rows made up for the tests."""

import hashlib
import json
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from courtcast.llm import byte_bpe, exact_dedup, language_model, packing, simhash, token_shards, tool_chat, toxicity, vector_search, word_pieces
from courtcast.llm.text_batches import tokenizer_file

SCHEMA = "doc_id long, text string, n int, length long, sequence_id long, _row long, fingerprint string"
# Made-up texts: empty, null, repeated, near copies, odd spaces, a long one, repeated ids and a null id.
PROSE = " ".join(f"word{i % 97} and{i % 31}" for i in range(400))
TEXTS = [(1, "Hello  world's\n\nend "), (2, None), (3, ""), (4, PROSE), (5, PROSE), (6, PROSE + " more"), (7, "aaaa " * 30 + " x\0 y"),
         (8, "é\x1cß 日本語 😀"), (9, "one two"), (None, "one two"), (10, "same"), (10, "same"), (11, "long " * 30_000), (12, "ONE two")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, 1, 2, 3, "x") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_token_once(docs, empty):
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    wanted = sorted(zlib.crc32(np.array(ids[a:a + 512], "<u4").tobytes())
                    for ids in (tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t in TEXTS)
                    for a in range(0, len(ids), 512))
    rows = packing.pack_documents(docs, path, 2, 512).toPandas()
    assert sorted(rows.ids_crc32) == wanted
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 512
    assert packing.pack_documents(empty, path, 2, 512).count() == 0


def test_patterns_hold_every_length_and_pack_tightly():
    histogram = {700: 30, 300: 41, 123: 999, 5: 17, 1000: 3}
    patterns = packing.shortest_pack_first(histogram, 1000)
    placed = {n: sum(count * each for count, runs in patterns for length, each in runs if length == n) for n in histogram}
    assert placed == histogram
    assert max(sum(length * each for length, each in runs) for _, runs in patterns) <= 1000
    assert sum(count for count, _ in patterns) <= 1.1 * sum(n * c for n, c in histogram.items()) / 1000 + 1


def test_byte_bpe_equals_tiktoken_and_decodes(docs, empty):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    found = sorted((bytes(r.text_bytes), bytes(r.ids)) for r in rows)
    assert found == sorted(((t or "").encode(), np.array(reference.encode_ordinary(t or ""), "<u4").tobytes()) for _, t in TEXTS)
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_exact_duplicates_keep_the_largest_id(docs, empty):
    rows = exact_dedup.exact_duplicates(docs).collect()
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(hashlib.sha256((t or "").encode()).hexdigest(), []).append(i)
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(i for i in ids if i is not None), len(ids))
    assert sum(r.kept for r in rows) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.keep_id for r in rows if r.kept)
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_fingerprints_are_majority_bits():
    words = PROSE.encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash_text(PROSE.upper().encode(), 4, 42) == wanted
    assert simhash.simhash_text(b" \n", 4, 42) == 0


@pytest.mark.parametrize("node_rows", [1 << 20, 8])
def test_links_reach_all_near_fingerprints(spark, node_rows):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([centres] + [centres ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(9)]))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    position = {int(v): i for i, v in enumerate(values.view(np.int64))}
    links = [(position[r.a], position[r.b]) for r in simhash.fingerprint_links(table, 4, node_rows).collect()]
    found, wanted = np.arange(len(values)), np.arange(len(values))
    simhash.union_pairs(found, *np.array(links).T)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 4)
    simhash.union_pairs(wanted, *near.T)
    assert (found == wanted).all()


def test_near_duplicates_of_odd_rows(docs, empty):
    found = {r.doc_id: r.component_id for r in simhash.simhash_components(docs).collect()}
    assert found[5] == found[4] == 4 and found[2] == found[3] == 2 and found[12] == found[9] == found[None] == 9
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {4, 2, 9, 10, None} <= {r.doc_id for r in kept.collect()}
    assert simhash.simhash_components(empty).count() == 0


def test_language_model_counts_and_beats_word_counts(spark, docs, empty):
    # Endings take turns, which word counts can't tell and the word before can.
    texts = [(i, " ".join(f"w{(i * k) % 7}{('ing', 'est')[(i + k) % 2]}" for k in range(60))) for i in range(200)]
    rows = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 != 1).toPandas()
    held = rows[rows.held_out]
    assert len(rows) == 200 and (rows.n_tokens == 61).all() and held.score.mean() > held.base_score.mean()
    odd = language_model.score_texts(docs, F.col("doc_id") % 2 == 0).toPandas()
    assert len(odd) == len(TEXTS) and np.isfinite(odd.score).all() and (odd[odd.doc_id == 2].n_tokens == 1).all()
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_word_count_columns_follow_their_formulas(spark, docs):
    rows = language_model.score_texts(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), F.col("doc_id") % 2 == 0).toPandas()
    tokens = {i: [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) if w] + [None] for i, t in TEXTS if i}
    counts = Counter(w for i, words in tokens.items() if i % 2 == 0 for w in words)
    total = sum(counts.values())
    assert len(rows) == len(tokens)
    for r in rows.itertuples():
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 2 == 1, len(words), total)
        assert r.n_known == sum(w in counts for w in words) and r.base_score == pytest.approx(base, rel=1e-9)


def neighbour_counts(spark, texts):
    return language_model.count_neighbours(spark.createDataFrame([(t,) for t in texts], "text string"), "text").cache()


def test_weights_learn_from_every_text_in_every_round(spark):
    # Made-up texts, one of them with many copies: in the end, the classes expected over all texts are the observed ones.
    counts = neighbour_counts(spark, ["king ring sat", "the cat sat on a mat"] + ["a dog ran over the hill"] * 40)
    model = language_model.Model(counts, rounds=25)
    expected = sum(language_model.climb(language_model.Words(r.pairs, r.seen), model.shared)[1] for r in counts.collect())
    assert np.abs(expected[0].sum(0) - model.size).max() < 2 and np.abs(expected[1].sum(0) - model.size).max() < 2


def test_probabilities_within_a_class_sum_to_one(spark):
    counts = neighbour_counts(spark, [PROSE, "a dog ran over the hill", ""] * 3)
    model = language_model.Model(counts, rounds=1)
    shares = np.repeat(model.unseen[:, None], language_model.CLASSES, 1)
    for words in (language_model.Words(r.pairs, r.seen) for r in counts.collect()):
        for i in np.flatnonzero(words.count):
            group = words.group[i:i + 1]
            shares[group[0]] += model.share(words.count[i:i + 1], group) * np.exp(model.within(words)[i])
    assert np.allclose(shares, np.exp(model.scale))


def test_rare_words_and_common_words_score_alike(spark, monkeypatch):
    # Words that tasks hold and words that are joined on must give the same scores.
    texts = spark.createDataFrame([(i, f"{PROSE} own{i % 9} word{i % 5}") for i in range(20)] + [(20, None)], "doc_id long, text string")
    scores = []
    for head in (1 << 16, 3):
        monkeypatch.setattr(language_model, "HEAD_WORDS", head)
        scores.append(language_model.score_texts(texts, F.col("doc_id") % 4 != 1).toPandas().sort_values("doc_id"))
    assert np.allclose(scores[0].score, scores[1].score, rtol=1e-6) and (scores[0].n_known == scores[1].n_known).all()


def test_every_word_has_a_row_of_its_own(spark):
    # Made-up texts of two words: 9,000 different first words, the second one, the end and the start.
    counts = neighbour_counts(spark, [f"first{i} second" for i in range(9000)])
    assert language_model.word_weights(counts, language_model.Model(counts, rounds=1)).count() == 9003


def test_context_favours_a_word_over_others_with_its_ending(spark):
    # Made-up texts: "red" is followed by "boating", "blue" by "skating"; both are equally frequent and end alike.
    texts = [(i, "red boating" if i % 2 else "blue skating") for i in range(400)] + [(1000, "red skating"), (1001, "blue boating")]
    rows = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 1000)
    score = {r.doc_id: r.score for r in rows.collect()}
    # Word counts cancel out; what the end of the text makes of the pairs before it stays under 0.2.
    assert score[1] + score[0] > score[1000] + score[1001] + 0.5


def test_training_order_is_a_permutation_and_reads_back(spark, docs, empty, scratch_dir):
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(token_shards.permuted(np.arange(size), size, 9)) == list(range(size))
    sequences = token_shards.token_sequences(docs, tokenizer_file("word_bpe_49k.json"), 2, 64)
    placed = token_shards.write_training_order(sequences, f"{scratch_dir}/shards", 64, 9, shard_rows=100).toPandas().set_index("slot")
    assert sorted(placed.index) == list(range(len(placed)))
    read = {r.slot: bytes(r.ids) for r in token_shards.read_from_slot(spark, f"{scratch_dir}/shards", 130, 64, 100).collect()}
    assert sorted(read) == list(range(130, len(placed)))
    assert all(zlib.crc32(ids[:2 * placed.n_tokens[slot]]) == placed.ids_crc32[slot] for slot, ids in read.items())
    assert token_shards.write_training_order(
        token_shards.token_sequences(empty, tokenizer_file("word_bpe_49k.json"), 2, 64), f"{scratch_dir}/none", 64, 9).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain, a circle, a repeated id, broken JSON, a wrong type and an unknown tool.
    calls = spark.createDataFrame([
        (1, "a", 0, "add", '{"y": 2, "x": 1}', None), (1, "b", 1, "add", '{"x": "1"}', "a"), (1, "c", 2, "add", "{", "b"),
        (1, "a", 9, "none", "{}", None), (2, "a", 0, "none", "{}", "b"), (2, "b", 0, "add", '{"x": 1}', "a"), (None, "z", 0, "add", "{}", None)],
        "conv_id long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", 1, "3 é"), (1, "a", 2, "later"), (3, "q", 1, "lost")], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("add", json.dumps({"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}))], "name string, parameters string")
    rows = {(r.conv_id, r.call_id): r for r in tool_chat.link_tool_calls(calls, results, schemas).collect()}
    assert [rows[1, c].depth for c in "abc"] == [0, 1, 2] and rows[2, "a"].depth is None and len(rows) == 5
    assert rows[1, "a"].exchange == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3 é"}' and rows[1, "a"].problems == []
    assert rows[1, "b"].problems == [".x: not of type integer"] and rows[1, "c"].problems == ["arguments: not JSON"]
    assert rows[2, "a"].problems == ["name: unknown tool"] and not rows[2, "b"].answered


def test_chats_keep_their_messages_around_the_calls(spark):
    # A made-up chat: call "b" of turn 1 builds on "a" of turn 3, so it moves behind it; one message has no role.
    messages = spark.createDataFrame([(1, 0, "system", "é\n"), (1, 2, "user", None), (1, 3, "assistant", "calling"), (1, 4, None, "end")],
                                     "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([(1, "b", 1, "add", "{}", "a"), (1, "a", 3, "add", "{}", None)],
                                  "conv_id long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", 3, "3")], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("add", "{}")], "name string, parameters string")
    rows = tool_chat.format_chats(messages, calls, results, schemas).orderBy("place", "depth", "turn").collect()
    assert [r.entry for r in rows] == [
        '{"content":"é\\n","role":"system"}', '{"content":null,"role":"user"}', '{"content":"calling","role":"assistant"}',
        '{"arguments":{},"id":"a","name":"add","result":"3"}', '{"arguments":{},"id":"b","name":"add","result":null}',
        '{"content":"end","role":null}']


def test_piece_counts_equal_greedy_longest_match(docs, empty):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    vocabulary = set(byte_bpe.read_ranks(path))

    def greedy(word):
        at = pieces = 0
        while at < len(word):
            at = max(end for end in range(at + 1, len(word) + 1) if word[at:end] in vocabulary)
            pieces += 1
        return pieces

    rows = word_pieces.count_word_pieces(docs, path).collect()
    words = [(t or "").encode().split() for _, t in TEXTS]
    assert sorted((r.n_words, r.n_pieces) for r in rows) == sorted((len(w), sum(greedy(b" " + x) for x in w)) for w in words)
    assert word_pieces.count_word_pieces(empty, path).count() == 0


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(400)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [float("inf")]), (404, [2.0]), (405, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select("vec_id", vector_search.scaled_vector(F.col("embedding"), 2).alias("vector"))
    found = vector_search.top_inner_products(table, table.where("vec_id % 50 = 0"), 5, node_rows=40, query_rows=3).collect()
    vectors = {i: np.pad([2 * x for x in v], (0, 6 - len(v))) for i, v in rows + [(404, [2.0]), (405, [])]}
    wanted = [(q, n + 1, i, -s) for q in range(0, 400, 50)
              for n, (s, i) in enumerate(sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5])]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == wanted
    assert vector_search.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_toxicity_separates_held_out_texts(spark, docs, empty):
    # Invented insults in invented prose.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        words = [f"w{x}ort" for x in rng.integers(0, 300, 40)]
        if i % 5 == 0:
            for at in rng.integers(0, 40, 4):
                words[at] = ("blorgon", "fnarkish")[at % 2]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), toxicity.learning_rows(table.select("doc_id", "toxic")))
    scored = model.score(table.where(toxicity.held_out())).toPandas()
    assert ((scored.toxicity >= 0.7) == (scored.toxic == 1)).mean() > 0.95
    odd = model.score(docs)
    assert odd.columns == [*docs.columns, "toxicity"] and odd.where("toxicity between 0 and 1").count() == len(TEXTS)
    unlearned = toxicity.fit_toxicity(empty, table.select("doc_id", "toxic"))
    assert unlearned.score(empty).count() == 0


def test_long_words_merge_like_tiktoken():
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    dice = np.random.default_rng(3)
    words = ["a" * 1_000_000, "ab" * 5000, *("".join(dice.choice(list("aabné"), n)) for n in range(1, 80))]
    for word in words:
        assert byte_bpe.merge_by_rank(word.encode(), ranks) == reference.encode_ordinary(word)


def test_token_offsets_name_characters(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.read_ranks(path)
    rows = byte_bpe.encode_texts(docs.where("text is not null"), path, with_offsets=True, with_decoded=True).collect()
    for r in rows:
        text, at = bytes(r.text_bytes).decode(), 0
        ids = np.frombuffer(bytes(r.ids), "<u4")[:500]
        for token, offset in zip(ids, r.offsets):
            assert offset == len(bytes(r.text_bytes)[:at].decode(errors="ignore"))
            at += len(tokens[token])
        assert len(r.offsets) == len(r.ids) // 4 and text in {t for _, t in TEXTS}


def test_columns_may_have_any_name(spark):
    rows = [(1, "same text", 5, 5, 5, 5.0), (2, "same text", 6, 6, 6, 6.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _sha int, _key int, _doc int, _toxicity double")
    assert [tuple(r) for r in exact_dedup.drop_exact_duplicates(docs).collect()] == rows[1:]
    model = toxicity.ToxicityModel(frozenset(), None, None)
    assert sorted(map(tuple, model.keep_below(docs, 0.5).collect())) == rows
    assert model.score(docs, score_col="_toxicity").columns == docs.columns
    pieces = spark.createDataFrame([(1, 0, 7, 30, 1, 2), (2, 0, 8, 40, 3, 4)], "doc_id long, start long, ids_crc32 long, length long, _first int, _slice int")
    packed = packing.pack_pieces(pieces, 100).toPandas()
    assert sorted(packed["_first"]) == [1, 3] and sorted(packed["_slice"]) == [2, 4] and packed.sequence_id.nunique() == 1


def test_large_vocabularies_do_not_wrap(docs):
    with pytest.raises(Exception, match="16-bit"):
        token_shards.token_sequences(docs, tokenizer_file("word_bpe_49k.json"), end_id=70_000, length=64).count()
