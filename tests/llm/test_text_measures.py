import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inplay.llm import language_model, lines, personal_data, tokens, vector_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_token_counts_equal_the_library(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    special = [t.content for t in Tokenizer.from_file(path).get_added_tokens_decoder().values()]
    texts = [None, "", " \n", "Hello, World!  don't re-enter 12345", "café naïve é", "日本語 и ελληνικά \U0001f600",
             "x" * 5000, "the players " * 3000, "\xa0\t\r\n x\x00y", *[f"a {s} b{s}" for s in special[:3]]]
    pick = random.Random(5)
    # Made-up strings of Latin letters, signs and control characters.
    latin = [chr(c) for c in [*range(0x250), *range(0x2010, 0x2028), 0x20AC]]
    texts += ["".join(pick.choices(latin, k=40)) for _ in range(2000)]
    got = {r.doc_id: r for r in tokens.count_tokens(make_docs(texts), path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].over_limit) == (n, n > 2048)
        assert got[i].n_bytes == len((text or "").encode())
    assert tokens.count_tokens(make_docs([]), path).count() == 0


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
                    or kind == 3 and 9 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_pattern_spans_equal_plain_matching():
    pick = random.Random(3)
    # Made-up fragments that join to addresses, cards and phone numbers, right and wrong ones.
    parts = ["a", ".b", "@", "@c.d", "1", "23", ".4", " ", "-", "+1", "(5) ", "256.", "4111111111111111", "é"]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_field_labels_a_repeated_number_and_keeps_pattern_spans(make_docs):
    # The numbers and the address are made up for the test.
    both = "Call +1 (974) 555-3436 now, or (974) 555-3436 later"
    texts = [both, None, "", "order 12345678 only", "write to a.b@c.org"] + ["Call +1 (974) 555-0000 today"] * 20
    found = {r.doc_id: r for r in personal_data.find_personal_data(make_docs(texts)).collect()}
    assert len(found) == len(texts)
    assert (found[0].n_phone, found[0].base_spans) == (1, "phone:5:22")
    assert found[0].spans == "phone:5:22,phone:31:45"
    assert [found[i].spans for i in (1, 2, 3, 4)] == ["", "", "", "email:9:18"]
    assert personal_data.find_personal_data(make_docs([])).count() == 0


def test_field_labels_repeats_written_as_nowhere_else(make_docs):
    # The numbers are made up for the test.
    known = "Call +1 (743) 555-3824 now"
    repeats = ["743-555-3824", "555-3824", "743.555 3824"]
    texts = [f"{known}, or {r} later" for r in repeats] + [f"Dial {repeats[0]} or {known}" + " or 555.3824" * 30]
    texts += ["part 212-555-0199 is sold out"] * 300  # a form that is common and never labelled
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(make_docs(texts)).collect()}
    for i, repeat in enumerate(repeats):
        at = texts[i].index(repeat, len(known))
        assert found[i] == f"phone:5:22,phone:{at}:{at + len(repeat)}"
    assert found[3].count("phone") == 32
    assert {found[i] for i in range(4, len(texts))} == {""}


def test_scores_equal_the_word_model_and_beat_it_on_held_out_texts(make_docs):
    pick = random.Random(5)
    words = ["".join(pick.choices("etaoinshr", k=pick.randint(2, 8))) for _ in range(3000)]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(400)] + [None, "", "The THE é\x00 the", "a b " * 5000]
    rows = language_model.score_texts(make_docs(texts), F.col("doc_id") % 4 == 1).collect()
    assert len(rows) == len(texts)
    said = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for t in texts]
    seen = Counter(w for i, s in enumerate(said) if i % 4 != 1 for w in s)
    total = sum(seen.values())
    for r in rows:
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in said[r.doc_id])
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert (r.n_tokens, r.n_known) == (len(said[r.doc_id]), sum(w in seen for w in said[r.doc_id]))
        assert (r.train_tokens, r.held_out) == (total, r.doc_id % 4 == 1)
        assert r.score <= 0
    unseen = [r for r in rows if r.held_out and r.doc_id < 400]
    assert np.median([r.bits_per_byte for r in unseen]) < 4
    assert language_model.score_texts(make_docs([]), F.lit(False)).count() == 0


def test_pairs_of_long_words_are_learned_from_all_training_texts(make_docs):
    pick = random.Random(7)
    words = ["".join(pick.choices("etaoinshr", k=4)) + "ing" for _ in range(2000)]
    texts = []
    for _ in range(600):  # each word is always followed by the same one, which its last letters don't tell
        at = pick.randrange(1900)
        texts.append(" ".join(words[at : at + 60]))
    bits = {}
    for most in (60, 600):
        rows = language_model.score_texts(make_docs(texts[:most]), F.col("doc_id") < 40).where("held_out").collect()
        bits[most] = np.mean([r.bits_per_byte for r in rows])
    assert bits[600] < 0.5 < bits[60]


def test_first_weights_follow_from_all_training_texts():
    """Made-up texts: only the later one shows how much the longest context tells of what comes next."""
    pick = np.random.default_rng(3)
    noise, fresh_noise = ("".join(pick.choice(list("etaoin"), 20_000)) for _ in range(2))
    said, fresh = ("".join(pick.choice(["then ", "that ", "those ", "tint "], 20_000)) for _ in range(2))

    def weights(*texts):
        symbols, first = language_model._symbols(pa.array(texts))
        grams, n = np.unique((language_model._contexts(symbols, first) << 5) | symbols, return_counts=True)
        bits = language_model.bit_counts(grams, n)
        return language_model.first_weights(grams, n, *bits), language_model.log_odds(*bits)
    (few, _), (best, table) = weights(noise), weights(noise, said)
    unread = language_model._symbols(pa.array([fresh_noise, fresh]))
    assert language_model.mix_symbols(*unread, table, best).sum() < language_model.mix_symbols(*unread, table, few).sum()


def test_mixer_gives_probabilities_that_add_up():
    """The chances of all symbols after one context sum to one."""
    table = np.random.default_rng(1).normal(size=sum(language_model.TABLE)).astype(np.float32)
    weights = np.array([0.4, 0.6, 0.1, 0.3, 0.6])
    context = np.full(32, 77, np.int64)
    symbols = np.arange(32)
    logit = np.zeros((32, 5))
    bits = np.zeros((32, 5))
    short, middle, long = language_model._slots(context)
    for depth, (node, bit) in enumerate(language_model._paths(symbols)):
        logit[:, depth] = table[short + node] * weights[2] + table[middle + node] * weights[3] + table[long + node] * weights[4]
        bits[:, depth] = 2 * bit - 1
    assert (1 / (1 + np.exp(-logit * bits))).prod(axis=1).sum() == pytest.approx(1)


def test_later_line_windows_go(make_docs):
    notice = "one  line\n two\nthree"
    texts = [f"start\n{notice}\nend", "one line\ntwo\nthree\nfour", None, "", "short", "short", "\n\n\n\n",
             f"a\n{notice}\nb\nc\nd", "a\nb\nc\na\nb\nc"]
    got = {r.row.doc_id: r for r in lines.drop_repeated_lines(make_docs(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        if text is None:
            assert got[i].kept_text is None
            continue
        raw, gone = text.split("\n"), set()
        plain = [" ".join(line.split()) for line in raw]
        for at in range(max(1, len(raw) - 2)):
            window = tuple(plain[at : at + 3])
            if any(window):
                gone |= set(range(at, min(at + 3, len(raw)))) if window in seen else set()
                seen.add(window)
        assert got[i].kept_text == "\n".join(line for j, line in enumerate(raw) if j not in gone)
        assert (got[i].n_lines, got[i].n_removed) == (len(raw), len(gone))
    assert lines.drop_repeated_lines(make_docs([])).count() == 0


def test_long_passages_within_one_line_go(make_docs):
    sentences = ("The gates open at nine.  Bags are searched at the door! No glass is let in, as every year. "
                 "Children under six years of age pay nothing at all, but they need a ticket. ")
    endless = " ".join(f"word{i}" for i in range(40))
    texts = [f"first\n{sentences}\nend", f"other\n  {sentences}But dogs are.\nlast", f"a\n{endless}\nb",
             f"c\n{endless}\nd", f"{endless} more\n\n {endless[::-1]} \t\n",
             "Then Mr. J. R. Hill spoke to all of the guests who had come to the old town hall",
             "Later Mr. J. R. Hill left with some of the people that he knew from his school in the north"]
    got = {r.row.doc_id: r for r in lines.drop_repeated_lines(make_docs(texts)).collect()}
    assert [got[i].kept_text for i in (0, 2)] == [texts[0], texts[2]]
    assert (got[1].kept_text, got[1].n_lines, got[1].n_removed) == ("other\nBut dogs are.\nlast", 3, 0)
    assert (got[3].kept_text, got[3].n_lines, got[3].n_removed) == ("c\nd", 3, 1)
    # The last part of the fifth text's first line differs, so only the two parts before it could repeat.
    assert [got[i].kept_text for i in (4, 5, 6)] == texts[4:]


def test_best_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    held = rng.normal(size=(700, 16))
    held[100:140] = held[100]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(held)]
    odd = [(700, None), (701, [None] * 16), (702, [float("nan")] * 16), (50, rows[50][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.top_products(vectors, F.col("vec_id") % 50 == 0).collect()))
    whole = np.floor(held * 256).astype(np.int64)
    want = []
    for q in range(0, 700, 50):
        score = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(700), -score)) if i != q][:5]
        want += [(q, rank, i, int(score[i])) for rank, i in enumerate(best, 1)]
    assert got == want
    assert vector_search.top_products(vectors.limit(0), F.lit(True)).count() == 0
    assert vector_search.top_products(vectors.where("vec_id = 1"), F.lit(True)).count() == 0
