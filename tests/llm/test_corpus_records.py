"""Language labels, spelling variants and manifests, on rows made up for the tests."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from inplay.llm import languages, manifest, spelling

LOWERED = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture
def in_folder(make_docs, tmp_path):
    """A folder with a table ``documents`` of the given rows."""
    def write(texts):
        make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)
    return write


# ---------------------------------------------------------------- manifest

def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes``, and for each the texts left and right of it on its way up."""
    beside, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, joined = [], []
        for a in range(0, len(nodes), 3):
            run = nodes[a:a + 3]
            for j, _ in enumerate(run):
                for i in members[a + j]:
                    beside[i].append(("".join(run[:j]), "".join(run[j + 1:])))
            parents.append(sha(*run))
            joined.append(sum(members[a:a + 3], []))
        nodes, members = parents, joined
    return nodes[0], beside


def plain_manifest(rows):
    """doc_id to leaf, subroot, root, digest of the proof, root of the damaged copy, verified."""
    def leaf(doc_id, source, text, lang, n_chars):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}"
                     for v in (doc_id, source, lang, n_chars, text)])
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[2]].append((row[0], row[2], row[1], "en", len(row[1] or "")))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf(*row) for row in groups[s]]) for s in sources]
    root, above = plain_tree([top for top, _ in trees])
    out = {}
    for source, (top, beside), rest in zip(sources, trees, above):
        for row, near in zip(groups[source], beside):
            text = row[2]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf(row[0], row[1], text, *row[3:])
            for left, right in near + rest:
                folded = sha(left, folded, right)
            proof = sha("".join(left + right for left, right in near + rest))
            out[row[0]] = (leaf(*row), top, root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("rows", [
    [(7, "one\nrow", "a")],
    [(i, [None, "", "no break", "a\nb", "ü\n\n" * 9][i % 5], [None, "", "b", "ä", "a"][i % 5]) for i in range(23)],
    # One source with more rows than a block, than a block of blocks would need, and one beside it.
    [(i * 3 - 900, f"text {i}\n", "hot" if i % 10 else "small") for i in range(820)],
], ids=["one row", "odd rows", "several blocks"])
def test_manifest_equals_plain_tree(spark, in_folder, rows):
    found = manifest.document_manifest(spark, in_folder(rows))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_manifest(rows)


def test_manifest_of_no_rows_and_of_repeated_rows(spark, in_folder, make_docs):
    assert manifest.document_manifest(spark, in_folder([])).count() == 0
    twice = make_docs([(1, "same", "s"), (1, "same", "s"), (2, "other", "s")])
    proofs = manifest.merkle_proofs(twice, manifest.row_digest(twice.doc_id, twice.text), twice.source,
                                    twice.doc_id, twice.doc_id)
    folded = proofs.select("root", manifest.fold(proofs.leaf, proofs.proof)).collect()
    assert len(folded) == 3 and all(root == again for root, again in folded) and len(set(folded)) == 1


# ---------------------------------------------------------------- spelling variants

def plain_spellings(rows):
    count = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWERED)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            count[run] += 1
    count = {w: n for w, n in count.items() if len(w) >= 7 and n > 1}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        longer, shorter = max(a, b, key=len), min(a, b, key=len)
        return shorter in {longer[:i] + longer[i + 1:] for i in range(len(longer))}
    out = {}
    for word, n in count.items():
        others = sorted((-m, w) for w, m in count.items() if near(word, w))
        form = others[0][1] if others and -others[0][0] >= 10 * n else None
        out[word] = [form, word, n, len(others), count.get(form)]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {word: tuple(row) for word, row in out.items()}


def test_spellings_equal_all_pairs(spark, in_folder):
    rng = random.Random(5)
    stems = ["aabbccdd", "Überfall", "straße÷x", "ABCDEFG", "letters"]

    def typo(word):
        i = rng.randrange(len(word))
        return rng.choice([word[:i] + word[i + 1:], word[:i] + word[i] + word[i:], word[:i] + "é" + word[i + 1:]])
    pool = stems + [typo(s) for s in stems for _ in range(12)]
    pool += [typo(w) for w in pool]
    rows = [(i, " ".join(rng.choices(pool, k=60)), "s") for i in range(40)]
    # A chain of forms: each ten times as frequent as the one before it.
    rows += [(100, "chainxx, " * 2 + "chainxy " * 20 + "chainyy\n" * 200 + "chaiyyy " * 2000, "s"),
             (101, None, None), (102, "", "s"), (103, "1234567 --", "s")]
    found = {r[0]: tuple(r)[1:] for r in spelling.document_spellings(spark, in_folder(rows)).collect()}
    assert found == plain_spellings(rows)
    assert found["chainxx"][:2] == ("chainxy", "chaiyyy")


def test_spellings_of_no_rows(spark, in_folder):
    assert spelling.document_spellings(spark, in_folder([])).count() == 0


# ---------------------------------------------------------------- languages

def test_best_path_scores_as_high_as_any(monkeypatch):
    monkeypatch.setattr(languages, "PIECE", 5)
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths = rng.integers(0, 23, 6)
        first = np.concatenate([[0], np.cumsum(lengths)])
        scores = rng.normal(0, 3, (first[-1], rng.integers(1, 5)))
        path = languages._best_path(scores, first, 3.0)
        for a, b in zip(first, first[1:]):
            if a < b:
                best = scores[a]
                for i in range(a + 1, b):
                    best = np.maximum(best, best.max() - 3.0) + scores[i]
                own = scores[np.arange(a, b), path[a:b]].sum() - 3.0 * np.count_nonzero(np.diff(path[a:b]))
                assert own == pytest.approx(best.max())


SAMPLES = {  # made-up sentences to learn from
    "de": "der hund und die katze schlafen nicht auf dem dach weil es heute regnet und der wind weht",
    "en": "the dog and the cat do not sleep on the roof because it rains today and the wind blows",
    "ru": "собака и кошка не спят на крыше потому что сегодня идёт дождь и дует ветер",
    "zh": "狗和猫今天不在屋顶上睡觉因为下雨刮风",
}


@pytest.fixture(scope="module")
def label(spark):
    rows = [(f"{text} {i}", lang) for lang, text in SAMPLES.items() for i in range(5)]
    rows += [(None, "de"), ("text of no language", None), ("", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    return languages.language_labeller(languages.language_counts(docs))


def test_spans_of_mixed_text(spark, label):
    parts = [("the wind and the rain on the roof today", "en"), ("der regen und die katze auf dem dach", "de"),
             ("на крыше дождь", "ru")]
    text = ", ".join(t for t, _ in parts)
    found = spark.createDataFrame([(text,)], "text string").select(label("text").alias("f")).first().f
    assert [(text[s.start:s.end], s.lang) for s in found.spans] == parts
    assert found.lang == "en" and 0 < found.share < 1


def test_texts_without_letters_and_very_long_ones(spark, label):
    texts = [None, "", " 12 + 34 \n", "́", "猫睡觉", "DER HUND UND DIE KATZE", "the cat and the dog " * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", label("text").alias("f"))
    found = [(r.f.lang, r.f.share, len(r.f.spans)) for r in sorted(rows.collect())]
    assert found == [("und", 0.0, 0)] * 4 + [("zh", 1.0, 1), ("de", 1.0, 1), ("en", 1.0, 1)]


def test_nothing_learned_is_undetermined(spark, in_folder):
    folder = in_folder([])
    assert languages.document_languages(spark, folder).count() == 0
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    blank = languages.language_labeller(languages.language_counts(docs))
    assert docs.select(blank("text").alias("f")).first().f.lang == "und"


def test_held_out_documents_are_recognised(spark, data_root):
    found = languages.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held_out = found.join(docs, "doc_id").filter("held_out AND lang IS NOT NULL").select("lang", "lang_pred").collect()
    assert len(held_out) > 100 and sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
