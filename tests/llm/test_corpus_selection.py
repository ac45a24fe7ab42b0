import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from inplay.llm import contamination, mixture, near_duplicates, quality, shards

COLUMNS = "doc_id long, text string, source string, lang string, n_chars long"


def some_text(pick, n, words=2000):
    return " ".join(f"w{pick.randrange(words)}" for _ in range(n))


def plain_groups(texts):
    """For each text its group, by smallest number, and its links, from all pairs."""
    said = [tuple((t or "").lower().split()) for t in texts]
    sets = [{w[i : i + 5] for i in range(max(1, len(w) - 4))} if w else set() for w in said]
    group, links = list(range(len(texts))), [0] * len(texts)
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if said[i] == said[j] or both and both >= 0.8 * (len(sets[i]) + len(sets[j]) - both):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (group[i], links[i]) for i in range(len(texts))}


def test_near_duplicates_equal_all_pairs(make_docs):
    pick = random.Random(7)
    long = some_text(pick, 300)
    near = [long + f" tail{i}" for i in range(90)]  # one bucket too large to stay whole
    other = some_text(pick, 200)
    texts = [*near, other, other, other.upper(), other + " and more", some_text(pick, 6), "a b", "A  b", None, "", " ",
             *[some_text(pick, 80) for _ in range(60)]]
    found = near_duplicates.similar_documents(make_docs(texts), recall=0.999999)
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == plain_groups(texts)
    kept = near_duplicates.keep_one_of_each(make_docs(texts))
    assert kept.columns == make_docs([]).columns
    assert {r.doc_id for r in kept.collect()} == {g for g, _ in plain_groups(texts).values()}
    assert near_duplicates.similar_documents(make_docs([])).count() == 0


def test_benchmark_passages_equal_plain_search(spark, make_docs):
    pick = random.Random(11)
    item = some_text(pick, 40)
    items = [("long", item), ("short", "Seven words, of which none is long!"), ("none", None), ("blank", "--"), ("long", item)]
    words = item.split()
    texts = [item, " ".join(words[5:18]), " ".join(words[5:17]), f"x {' '.join(words[20:33]).upper()} y",
             some_text(pick, 3000) + " " + " ".join(words[:20]), "seven words of which none IS long", None, "", "...",
             " ".join(words * 3), some_text(pick, 50)]
    windows = defaultdict(set)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for name, text in items:
        w = split(text)
        for i in range(max(0, len(w) - 13) + 1 if w else 0):
            windows[tuple(w[i : i + 13])].add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in contamination.judge(make_docs(texts), benchmark).collect()}
    for i, text in enumerate(texts):
        w, hit, names = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    names |= windows[tuple(w[at : at + n])]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(names)), text
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    clean = contamination.drop_contaminated(make_docs(texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i in got if not got[i].contaminated}
    assert contamination.judge(make_docs([]), benchmark).count() == 0
    assert contamination.judge(make_docs(texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_passage_words_hold_letters_digits_and_all_beyond_ascii(spark):
    text = "-".join(map(chr, [*range(1, 700), 0x2028, 0x4E2D, 0x1F600])) + "".join(map(chr, range(1, 700)))
    found = spark.createDataFrame([(text,)], "text string").select(contamination._words(F.col("text"))).first()[0]
    assert found == re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
    assert "-" not in contamination.WORD  # ranges of characters take over ten times as long


def test_mix_keeps_to_its_targets(make_docs):
    pick = random.Random(13)
    rows = [(i, some_text(pick, pick.randint(1, 400)), pick.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(600, None, "a"), (601, " ", "b"), (602, some_text(pick, 20_000), "a")]
    docs = make_docs(rows)
    plan = mixture.plan_mix(mixture._measured(docs)).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in plan:
        n = sum((p.end - p.start) * len(p.shards) for p in r.parts)
        assert n <= 2 * r["size"]
        taken[r.source] += n
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert len(plan) == len(rows)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in target:
        assert target[source] <= 2 * size[source]
        assert abs(taken[source] - target[source]) <= 2 * 128
    mixed = mixture.mix_documents(docs)
    assert mixed.columns == docs.columns
    said = Counter()
    for r in mixed.collect():
        said[r.source] += len(r.text.split())
    assert said == taken
    assert mixture.mix_documents(make_docs([])).count() == 0


def test_mix_broadcasts_nothing_that_grows_with_the_documents(make_docs):
    docs = make_docs([(i, "a few words", "a" if i % 2 else "b") for i in range(50)])

    def broadcast(found):
        return found._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")
    assert broadcast(mixture.plan_mix(mixture._measured(docs))) == 3  # where cells begin, for texts and for pieces, and the sources
    assert broadcast(mixture.mix_documents(docs)) == 0


def test_each_time_round_takes_every_block_once(spark):
    for blocks in (1, 2, 7, 1000):
        found = spark.range(2 * blocks).select(mixture.permuted(
            F.col("id") % blocks, F.lit(blocks), F.floor(F.col("id") / blocks)).alias("n"), "id").orderBy("id").collect()
        first, second = ([r.n for r in found[i * blocks : (i + 1) * blocks]] for i in (0, 1))
        assert sorted(first) == sorted(second) == list(range(blocks))
    assert first != second and len(set(np.diff(first))) > 500


def test_shards_draw_their_sources_by_weight(spark):
    sources = spark.createDataFrame([("a", 1_280_000, 2_560_000.0), ("b", 1_280_000, 1_280_000.0), ("none", 0, 0.0)],
                                    "source string, source_size long, target double")
    slots = mixture.draw_blocks(sources, 128, 1000).toPandas()
    assert slots.groupby("source").size().to_dict() == {"a": 20_000, "b": 10_000}
    assert set(slots.groupby(["source", "number"]).size()["a"]) == {2} and set(slots.shard) == set(range(30))
    counts = slots.groupby(["shard", "source"]).size().unstack()
    # Variances of multinomial draws, within the bounds that 30 shards allow.
    for source, n in (("a", 20_000), ("b", 10_000)):
        assert 0.4 < counts[source].var() / (n / 30 * 29 / 30) < 2
    again = mixture.draw_blocks(sources.repartition(3), 128, 1000).toPandas()
    assert sorted(again.itertuples(index=False, name=None)) == sorted(slots.itertuples(index=False, name=None))


def test_targets_go_by_weight_and_hand_on_what_is_too_much(spark):
    sizes = spark.createDataFrame([("d", 1000), ("b", 1000), (None, 1000), ("a", 100), ("c", 1000)],
                                  "source string, source_size long")
    # 150 % of 4,100 words; a, c and null weigh 5, 1 and 2: a stops at 200, b and c go on, d weighs 5 and stops at 2,000.
    found = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    rest = 1.5 * 4100 - 200 - 2000
    assert found == pytest.approx({"a": 200, "d": 2000, "b": rest * 2 / 5, "c": rest / 5, None: rest * 2 / 5})


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, f"some words of text {i}", "s", f"key {i}", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, text_key string, shards int")
    mixed = mixture.mix_documents(docs).collect()
    assert mixed and all(r.text_key == f"key {r.doc_id}" and r.shards == r.doc_id for r in mixed)


def test_cuts_have_the_smallest_largest_shard():
    rng = np.random.default_rng(17)
    for _ in range(200):
        sizes = rng.integers(0, 20, rng.integers(0, 9))
        n = int(rng.integers(1, 5))
        best = {(0, 0): 0}  # (sizes used, shards used) -> smallest largest shard
        for k in range(1, n + 1):
            for end in range(len(sizes) + 1):
                best[end, k] = min((max(best[start, k - 1], int(sizes[start:end].sum()))
                                    for start in range(end + 1) if (start, k - 1) in best))
        cuts = shards.minimax_cuts(sizes, n)
        assert cuts[0] == 0 and cuts[-1] == len(sizes) and (np.diff(cuts) >= 0).all()
        assert max(int(sizes[a:b].sum()) for a, b in zip(cuts[:-1], cuts[1:])) == best[len(sizes), n]


def test_shards_hold_equal_texts_together_without_gaps(make_docs):
    pick = random.Random(19)
    texts = [some_text(pick, pick.randint(1, 30)) for _ in range(800)] + ["copy"] * 300 + [None, None, ""]
    rows = shards.shard_documents(make_docs(texts), 8).collect()
    assert len(rows) == len(texts)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert shards.shard_documents(make_docs([])).count() == 0


def test_classifier_learns_texts_and_shrinks_small_sites(spark, make_docs):
    pick = random.Random(23)
    good = lambda: " ".join(pick.choices(["the", "study", "shows", "results", "method", "clear"], k=40))
    bad = lambda: " ".join(pick.choices(["buy", "now", "free", "click", "win", "cash!!!"], k=40))
    rows = [(i, good() if i % 2 else bad(), "mixed") for i in range(400)]
    rows += [(400 + i, bad(), "spam") for i in range(100)] + [(500, None, None), (501, "", "new")]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0, 300)] + [(999, None, None)],
                                   "doc_id long, quality int, toxic int")
    found = {r.row.doc_id: r for r in quality.classify(make_docs(rows), labels).collect()}
    assert len(found) == len(rows)
    held_out = [found[i].accepted == bool(i % 2) for i in range(300, 400)]
    assert np.mean(held_out) > 0.95
    assert found[400].site_rate < 0.2 < found[1].site_rate
    kept = quality.keep_good(make_docs(rows), labels)
    assert kept.columns == make_docs([]).columns and kept.count() == sum(r.accepted for r in found.values())
    assert quality.classify(make_docs([]), labels).count() == 0
    assert quality.classify(make_docs(rows), labels.limit(0)).where("accepted").count() == len(rows)


def test_site_rates_leave_a_document_out_and_shrink_level_by_level(spark):
    tallies = [(4, 3.0, 2.0), (2, 1.5, 1.0)]  # a host with 3 good ones of 4, and one of its paths
    found = spark.createDataFrame([(tallies, 1.0), (tallies, 0.5)],
                                  "tallies array<struct<n:long,good:double,k:double>>, e double")
    rates = [r[0] for r in found.select(quality.rate_of_others(F.col("tallies"), F.col("e"), 0.5)).collect()]
    # Host: (3 - e + 2 * 0.5) / (3 + 2); path: (1.5 - e + host) / (1 + 1).
    assert rates == pytest.approx([(0.5 + 3 / 5) / 2, (1.0 + 3.5 / 5) / 2])
    rows = [("h", "a", 1.0), ("h", "a", 0.5), ("h", None, 1.0), ("h", None, 0.5), (None, "a", 0.0)]
    sites, mean = quality.site_tallies(spark.createDataFrame(rows, "host string, path string, evidence double"), ("host", "path"))
    assert mean == pytest.approx(0.6)
    assert {(r.host, r.path): [(t.n, t.good) for t in r.tallies] for r in sites.collect()} == {
        ("h", "a"): [(4, 3.0), (2, 1.5)], ("h", None): [(4, 3.0), (2, 1.5)], (None, "a"): [(1, 0.0), (1, 0.0)]}


def test_each_stage_changes_documents_as_it_says(spark, tmp_path):
    pick = random.Random(29)
    item = some_text(pick, 40)
    rows = [(i, some_text(pick, 100), "a", "en", 0) for i in range(60)]
    rows += [(100, rows[0][1], "b", "en", 0), (101, item, "b", "en", 0), (102, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*[c.split()[0] for c in COLUMNS.split(", ")], "shard", "slot"]
    ids = {r.doc_id for r in out.collect()}
    assert ids <= set(range(60)) and len(ids) > 40
