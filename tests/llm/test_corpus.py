"""Groups, mixing, tokens, packing, shards, search and the classifier against brute force."""

import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clinlake.llm import neighbours, packing, quality_model, shards, similar_texts, source_mix, tokens
from clinlake.llm.components import components
from tests.llm.conftest import prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def groups_by_hand(texts: dict) -> dict:
    sets = {k: set(similar_texts.shingle_set(t).tolist()) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in texts}


def test_groups_match_all_pairs(docs, no_docs):
    found = similar_texts.similar_groups(docs).collect()
    expected = groups_by_hand({r.doc_id: r.text for r in docs.collect()})
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert similar_texts.similar_groups(no_docs).isEmpty()


def test_large_regions_join_across_their_parts(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "PART", 5)
    base = prose(1, 100).split()
    texts = {k: " ".join([*base[: 100 - k // 2], *prose(k + 50, k // 2 + 1).split()]) for k in range(40)}
    found = similar_texts.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(texts)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {100: 90, 95: 90}


def test_mix_meets_targets_and_repeats_itself(spark, docs, no_docs):
    rows = [(k, prose(k, 20 + k % 90), "abc"[k % 3 * (k % 2)]) for k in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix_sources(texts).collect()
    for name in "abc":
        own = [r for r in found if r.source == name]
        assert own and abs(sum(r.size * r.copies for r in own) - own[0].target) <= 110
    assert max(r.copies for r in found) <= 3
    again = source_mix.mix_sources(texts.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in found}
    mixed = source_mix.apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == source_mix.mix_sources(docs).agg(F.sum("copies")).first()[0]
    assert source_mix.mix_sources(no_docs).isEmpty()


def test_targets_are_cut_and_shared_again(spark):
    sources = spark.createDataFrame([("a", 700), ("b", 10), (None, 290), ("c", 0)], "source string, source_size long")
    target = {r.source: r.target for r in source_mix.source_targets(sources).collect()}
    # Weights 1, 2, 3 and 1: b gets 30 at most, c nothing, and the rest is shared by a and the null source.
    assert {k: round(v, 6) for k, v in target.items()} == {"a": 485.0, "b": 30.0, "c": 0.0, None: 485.0}


def test_token_counts_match_the_tokenizer(docs, no_docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in tokens.count_tokens(docs, VOCABULARY).collect():
        text = texts[row.doc_id]
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 1024)
    assert tokens.count_tokens(no_docs, VOCABULARY).isEmpty()


def test_packed_pieces_rebuild_every_document(docs, no_docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), VOCABULARY, 256, with_ids=True).toPandas()
    for doc in docs.dropDuplicates(["doc_id"]).collect():
        own = rows[rows.doc_id == doc.doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4")
        assert ids.tolist() == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == np.r_[0, own.length.cumsum()[:-1]].tolist() and (own.length[1:] == 256).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(x) for x in own.ids]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 256 and sequence.offset.tolist() == np.r_[0, sequence.length.cumsum()[:-1]].tolist()
    assert packing.pack_documents(no_docs, VOCABULARY).isEmpty()


def test_corpus_sequences_hold_their_token_ids(spark, docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = corpus_pipeline.pack_into_sequences(spark, docs, "").toPandas()
    held = Counter()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert [len(x) // 4 for x in sequence.ids] == sequence.length.tolist() and sequence.length.sum() <= packing.SEQUENCE
        held.update(np.frombuffer(b"".join(sequence.ids), "<u4").tolist())
    expected = Counter()
    for doc in docs.collect():  # repeated rows count each time
        expected.update([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, packing.SEPARATOR])
    assert held == expected


def test_local_search_empties_a_bin_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    apart = np.array([0, 1, 2, 0, 1, 2, 3])
    found = packing.empty_bins(lengths, apart, 10)
    assert len(np.unique(found)) == 3 and np.bincount(found, lengths).max() <= 10


def test_shards_are_near_equal_and_gapless(spark, docs, no_docs):
    texts = spark.createDataFrame([(k, prose(k % 900, 30)) for k in range(3000)], "doc_id long, text string")
    rows = shards.assign_shards(texts, 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    for frame in (rows, shards.assign_shards(docs, 4).toPandas()):
        for _, own in frame.groupby("shard"):
            assert sorted(own.slot) == list(range(len(own)))
    assert shards.assign_shards(no_docs).isEmpty()


def test_overfull_ranges_are_subdivided(spark):
    # A third of the texts are missing: many rows with hardly any bytes.
    rows = [(k, None if k % 3 == 0 else prose(k, 200)) for k in range(6000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    text_key = F.when(F.col("text").isNull(), F.lit(5)).otherwise(F.crc32("text"))
    id_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << shards.ID_BITS))
    keyed = texts.select(F.lit(1).alias("size"), (F.shiftleft(text_key.cast("long"), shards.ID_BITS) + id_key).alias("key"))
    _, bounds, sizes = shards.divide(keyed, np.empty(0, np.int64), 200)
    assert sizes["rows"].max() <= 400 and sizes["rows"].sum() == 6000 and 5 in shards.divided_texts(bounds)

    found = shards.assign_shards(texts, 8, range_rows=200).toPandas()
    by_id = dict(rows)
    assert sorted(found.doc_id) == sorted(by_id)
    for doc_id, size, crc in zip(found["doc_id"], found["size"], found["text_crc32"], strict=True):
        raw = (by_id[doc_id] or "").encode()
        assert (size, crc) == (len(raw) + 1, zlib.crc32(raw))
    assert found[found.doc_id % 3 == 0].shard.nunique() == 1  # copies stay together though their range was divided
    sums = found.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() - sums.min() <= 0.02 * sums.mean()
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 32))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 32), (5040, [float("nan")] * 32), (5060, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).toPandas()
    assert len(found) == 1500 and found.vec_id.max() < 3000
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(own.vec_id))
        np.testing.assert_allclose(own.sort_values("rank").score, np.sort(score[own.vec_id])[::-1])
    assert hits / 1500 >= 0.9
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_classifier_separates_held_out_junk(spark, no_docs):
    junk = lambda k: prose(k, 60).upper().replace(" ", "!! ")
    texts = spark.createDataFrame([(k, junk(k) if k % 4 == 0 else prose(k, 60)) for k in range(400)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)] + [(900, None)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(texts, labels)
    scored = quality_model.score_quality(texts, model).where(quality_model.held_out(F.col("doc_id"))).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in scored if r.doc_id < 400)
    assert all(0 <= r.score <= 1 for r in scored)
    constant = quality_model.fit_quality_model(texts, labels.limit(0))
    assert constant.score("anything") == 0.5
    assert quality_model.score_quality(no_docs, model).isEmpty()
