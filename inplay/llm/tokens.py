"""Token counts of whole texts for a vocabulary file of the ``tokenizers`` library.

Most words of a text are a single token. Which strings are, is proved once, by encoding every entry
of the vocabulary alone; a matching piece of text then counts as one without being encoded, and only
the other pieces are merged by the library."""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from inplay.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY = "word_bpe_49k.json"
# Letters beyond these may be classed by a newer Unicode version in one library than in the other.
BEYOND = regex.compile(r"[^\x00-ɏ‐-‧€]")
MOST_KNOWN = 400_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The strings that the tokenizer turns into exactly one token when they stand alone."""
    ending = tokenizer.model.end_of_word_suffix or ""
    decode = ByteLevel().decode
    texts = sorted({decode([entry.removesuffix(ending)]).strip() for entry in tokenizer.get_vocab()} - {""})
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    alone = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, alone) if len(e.ids) == 1 and len(split(t)) == 1]


def _pattern(spec: dict) -> str:
    """The pattern of the pieces that are merged apart from each other."""
    steps = spec["pre_tokenizer"]["pretokenizers"]
    return next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split" and s["invert"])


def _only_lowers(spec: dict) -> bool:
    """Whether normalising changes nothing in Latin text but capitals and white space."""
    normalizer = spec["normalizer"]
    steps = normalizer.get("normalizers", [normalizer])
    return "Lowercase" in {s["type"] for s in steps} and all(
        s["type"] in ("NFC", "Lowercase") or s.get("pattern") == {"Regex": r"\s+"} and s["content"] == " " for s in steps)


def token_counter(vocabulary: str):
    """A column function that counts the tokens of a text, without added ones; null is empty.

    ``vocabulary`` is the path of a tokenizer file whose pieces are split by a pattern. The file is
    read here; tasks get its content. Special strings inside a text count as the library has them,
    and such texts, like those with letters beyond Latin, are encoded by it as a whole."""
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    known = whole_tokens(Tokenizer.from_str(content))
    special = [t["content"] for t in spec["added_tokens"]]
    pattern, only_lowers = _pattern(spec), _only_lowers(spec)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(content)
        normal = str.lower if only_lowers else tokenizer.normalizer.normalize_str
        pieces_of = regex.compile(pattern).findall
        cost = dict.fromkeys(known, 1)

        def tokens(text: str | None) -> int:
            nonlocal cost
            if not text:
                return 0
            if BEYOND.search(text) or any(s in text for s in special):
                return len(tokenizer.encode(text, add_special_tokens=False).ids)
            pieces = pieces_of(normal(text))
            rest = [p for p in set(pieces) if p not in cost]
            if rest:
                if len(cost) > MOST_KNOWN:
                    cost = dict.fromkeys(known, 1)
                    rest = [p for p in set(pieces) if p not in cost]
                merged = tokenizer.encode_batch(rest, add_special_tokens=False)
                cost.update((p, len(e.ids)) for p, e in zip(rest, merged))
            return sum(map(cost.__getitem__, pieces))

        for texts in batches:
            yield pd.Series([tokens(t) for t in texts], dtype="int64")

    return count


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and whether they are ``over_limit``, for each row."""
    n_bytes: Column = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select("doc_id", n_bytes.alias("n_bytes"), token_counter(vocabulary)("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of ``documents`` for the word vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read_table(spark, folder, "documents"), path)
